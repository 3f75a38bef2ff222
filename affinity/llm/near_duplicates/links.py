"""Exact Hamming-radius search over fingerprints using sharded BK-trees."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from affinity.llm.batches import to_list_array, from_list_array, parent_indices
from affinity.llm.near_duplicates.bk_tree import Forest
from affinity.llm.near_duplicates.simhash import BITS
from affinity.operators.graph import local_connected_components
from affinity.plans.joins import sized_join, skew_join
from affinity.plans.staging import release, stage

TREE_NODES = 2048
"""Target tree size. A shard with more fingerprints is split into several trees of about this size."""

STRANGERS_PER_ROW = 128
"""Assumed cost of replicating a fingerprint to one more shard, measured in false-positive candidates per shard."""


def build_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return staged ``(src, dst)`` edges connecting the distinct ``fingerprint`` values within ``radius`` bits.

    Any two such fingerprints are equal under at least one mask from :func:`build_shard_masks`. Each masked value
    therefore defines a shard, and a fingerprint only has to probe the trees in its own shards. The trees are
    broadcast if their node count is small enough; otherwise each is shuffled to the tasks that hold its probes.
    A task emits one edge per linked fingerprint rather than every matching pair.
    """
    if not 0 <= radius < BITS:
        raise ValueError(
            f"the distance must lie between 0 and {BITS - 1} bits, not {radius}"
        )
    trees = stage(
        _group_tree_nodes(fingerprints, radius).mapInArrow(
            _build_trees,
            "shard bigint, tree int, nodes array<bigint>, edges array<bigint>",
        )
    )
    probes = trees.select(
        "shard",
        col("nodes").alias("probes"),
        explode(sequence(lit(0), "tree")).alias("tree"),
    ).repartition("shard", "tree", col("probes")[0])
    probes_with_trees = sized_join(
        probes, trees, ["shard", "tree"], weight=size("nodes")
    )
    edges = stage(
        probes_with_trees.mapInArrow(
            partial(_search_trees, radius=radius), "src bigint, dst bigint"
        )
    )
    release(trees)
    return edges


def build_shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build signed 64-bit masks such that any ``radius`` bits are excluded by at least one mask.

    Following Manku, Jain and Das Sarma (2007), the bits are split into bands and each mask omits ``radius`` bands.
    More bands produce more masks, but each covers more bits and has fewer chance collisions. The band count
    therefore scales with the corpus to keep shards small.
    """

    def estimate_cost(band_count: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            BITS * (band_count - radius) / band_count
        )
        return math.comb(band_count, radius) * (STRANGERS_PER_ROW + expected_collisions)

    n_bands = min(range(radius + 1, BITS + 1), key=estimate_cost)
    band_bounds = [BITS * band // n_bands for band in range(n_bands + 1)]
    bands = [2**end - 2**start for start, end in pairwise(band_bounds)]
    return (
        np.array(
            [sum(combo) for combo in combinations(bands, n_bands - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _group_tree_nodes(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Group fingerprints into ``(shard, tree, nodes)`` rows, skipping singleton shards as they contain no pairs."""
    masks = build_shard_masks(fingerprints.count(), radius)
    shard_keys = [
        xxhash64(lit(index), col("fingerprint").bitwiseAND(mask))
        for index, mask in enumerate(masks)
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    shard_sizes = (
        members.groupBy("shard").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    tree_id = pmod(xxhash64("fingerprint"), ceil(col("size") / TREE_NODES)).cast("int")
    return (
        skew_join(members, shard_sizes, "shard")
        .groupBy("shard", tree_id.alias("tree"))
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = Forest.grow(*from_list_array(batch["nodes"]))
        yield batch.append_column("edges", to_list_array(forest.edges, forest.sizes))


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = Forest(
            from_list_array(batch["nodes"])[0], *from_list_array(batch["edges"])
        )
        probes, probes_per_tree = from_list_array(batch["probes"])
        for pairs in forest.search(probes, parent_indices(probes_per_tree), radius):
            nodes, endpoint_indices = np.unique(pairs, return_inverse=True)
            roots = nodes[
                local_connected_components(
                    *endpoint_indices.reshape(pairs.shape), len(nodes)
                )
            ]
            yield pa.record_batch(
                {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
            )
