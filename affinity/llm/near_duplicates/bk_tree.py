"""Vectorized construction and search of BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints.

A tree is an array of distinct fingerprints, root first, with a parallel array of edges. A node's incoming edge is
encoded as ``parent * SLOTS + distance``, or 0 for the root. A parent has at most one child per Hamming distance, and
every node in that child's subtree is at that distance from the parent. A forest concatenates these arrays and stores
the size of each tree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from affinity.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size

SLOTS = 65
"""Child slots per node, one for each Hamming distance from 0 to 64."""

VISITS_AT_ONCE = 2**20
"""Limit on worst-case node visits per batch of queries, which bounds memory use during search."""


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """A collection of BK-trees stored as flat arrays."""

    nodes: np.ndarray
    edges: np.ndarray
    sizes: np.ndarray

    @classmethod
    def grow(cls, nodes: np.ndarray, sizes: np.ndarray) -> "Forest":
        """Build all trees level by level. The result is the same as inserting each tree's fingerprints in order."""
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        edges = np.zeros(len(nodes), np.int64)
        pending = np.flatnonzero(np.arange(len(nodes)) != roots)
        parents = roots[pending]
        while len(pending):
            slots = parents * SLOTS + hamming(nodes[pending], nodes[parents])
            unique_slots, first_indices, slot_indices = np.unique(
                slots, return_index=True, return_inverse=True
            )
            children = pending[first_indices]
            edges[children] = unique_slots - roots[children] * SLOTS
            is_pending = children[slot_indices] != pending
            pending = pending[is_pending]
            parents = children[slot_indices][is_pending]
        return cls(nodes, edges, sizes)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield ``[queries, matches]`` arrays of the fingerprints within ``radius`` of each query in its tree.

        Exact matches are excluded. The triangle inequality prunes the search: an edge is followed only if its distance
        is within ``radius`` of the query's distance to the current node.
        """
        roots = lengths_to_offsets(self.sizes)[:-1]
        slots = self.edges + np.repeat(roots, self.sizes) * SLOTS
        children = np.argsort(slots)
        slots = slots[children]
        for batch_slice in slice_by_size(self.sizes[tree_indices], VISITS_AT_ONCE):
            active_queries = queries[batch_slice]
            frontier = roots[tree_indices[batch_slice]]
            matches = []
            while len(frontier):
                distance = hamming(active_queries, self.nodes[frontier])
                is_match = (distance > 0) & (distance <= radius)
                matches.append(
                    [active_queries[is_match], self.nodes[frontier[is_match]]]
                )
                low = np.searchsorted(
                    slots, frontier * SLOTS + np.maximum(distance - radius, 1)
                )
                high = np.searchsorted(
                    slots,
                    frontier * SLOTS + np.minimum(distance + radius, SLOTS - 1),
                    "right",
                )
                active_queries = np.repeat(active_queries, high - low)
                frontier = children[concat_ranges(low, high - low)]
            yield np.concatenate(matches, axis=1)
