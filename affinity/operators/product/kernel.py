"""Per-task sparse product kernel: expand posting lists into pairs, aggregate per pair and filter candidates."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.plans.parallel import register_pickle_by_value

MATCHES_PER_CHUNK = 100_000
"""Target chunk size, small enough for a chunk's arrays to fit in the CPU cache."""

Sums = Mapping[str, tuple[str | None, str | None]]
"""Maps each output column to the left and right columns whose product is summed. None means a factor of 1."""

Shortlist = Callable[[Mapping[str, np.ndarray]], np.ndarray]
"""Candidate filter that takes pairs as columns, sorted by left then right key, and returns a mask or indices.

Keys are encoded as small order-preserving integers, with a shared encoding if both sides have the same type.
"""

register_pickle_by_value(__name__)


def multiply(
    postings: pa.Table,
    left: Sequence[str],
    right: Sequence[str],
    sums: Sums,
    shortlist: Shortlist,
) -> Iterator[pa.RecordBatch]:
    """Compute the product from a table whose rows each hold one term's left and right entries as aligned lists.

    ``left`` and ``right`` name each side's key column, followed by its attribute columns.
    """
    flat = {
        name: pc.list_flatten(postings[name]).combine_chunks()
        for name in postings.column_names
    }
    weight_columns = {name for factors in sums.values() for name in factors if name}
    values = {
        name: flat[name].to_numpy(zero_copy_only=False)
        for name in {*left[1:], *right[1:], *weight_columns}
    }
    values[left[0]], values[right[0]] = _encode_keys(flat[left[0]], flat[right[0]])
    left_ids, left_entry = _compact_ordinals(values[left[0]])
    right_ids, right_entry = _compact_ordinals(values[right[0]])
    lengths = (
        pc.list_value_length(postings[side[0]]).to_numpy().astype(np.intp)
        for side in (left, right)
    )

    for left_idx, fan_out, right_idx in _iter_match_chunks(left_ids, *lengths):
        first_id = left_ids[left_idx[0]]
        width = len(right_entry)
        pair_ids = (
            np.repeat((left_ids[left_idx] - first_id) * width, fan_out)
            + right_ids[right_idx]
        )
        terms = {}
        for name, (left_col, right_col) in sums.items():
            factors = (
                [np.repeat(values[left_col][left_idx], fan_out)] if left_col else []
            )
            terms[name] = reduce(
                np.multiply,
                factors + ([values[right_col][right_idx]] if right_col else []),
            )
        pair_ids, totals = _add_up(pair_ids, terms)

        rows, columns = np.divmod(pair_ids, width)
        source_indices = dict.fromkeys(
            left, left_entry[rows + first_id]
        ) | dict.fromkeys(right, right_entry[columns])
        selected = shortlist(
            {name: values[name][idx] for name, idx in source_indices.items()} | totals
        )
        key_columns = {
            name: flat[name].take(idx[selected]) for name, idx in source_indices.items()
        }
        yield pa.record_batch(
            key_columns | {name: total[selected] for name, total in totals.items()}
        )


def _encode_keys(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
    dictionaries = (
        [pa.chunked_array([left, right])] if left.type == right.type else [left, right]
    )
    dictionaries = [pc.unique(keys).sort() for keys in dictionaries]
    return [
        pc.index_in(left, dictionaries[0]).to_numpy(),
        pc.index_in(right, dictionaries[-1]).to_numpy(),
    ]


def _compact_ordinals(ordinals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign dense IDs to one side's keys. Returns the ID of each entry and a representative entry for each ID."""
    dense_ids = (np.cumsum(np.bincount(ordinals) > 0) - 1)[ordinals]
    entry_by_id = np.empty(dense_ids.max() + 1, dtype=np.intp)
    entry_by_id[dense_ids] = np.arange(len(dense_ids))
    return dense_ids, entry_by_id


def _iter_match_chunks(
    left_ids: np.ndarray, left_lengths: np.ndarray, right_lengths: np.ndarray
) -> Iterator[tuple]:
    """Yield left entry indices, their fan-out and the matching right indices, in chunks that never split a left key."""
    left_idx = np.argsort(left_ids)
    term = np.repeat(np.arange(len(left_lengths)), left_lengths)[left_idx]
    fan_out = right_lengths[term]
    list_end = np.cumsum(right_lengths)[term]
    key_starts = np.flatnonzero(np.diff(left_ids[left_idx], prepend=-1))
    chunk_ids = (np.cumsum(fan_out) - fan_out)[key_starts] // MATCHES_PER_CHUNK
    for start, end in pairwise(
        [*key_starts[np.diff(chunk_ids, prepend=-1) > 0], len(left_idx)]
    ):
        counts = fan_out[start:end]
        right_idx = np.repeat(
            list_end[start:end] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        yield left_idx[start:end], counts, right_idx


def _add_up(
    pair_ids: np.ndarray, terms: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Aggregate by pair ID, returning the sorted distinct IDs with their ``matches`` count and sums of ``terms``."""
    if pair_ids.max() < 4 * len(pair_ids):
        counts = np.bincount(pair_ids)
        distinct = np.flatnonzero(counts > 0)
        counts = counts[distinct]
        totals = {
            name: np.bincount(pair_ids, term)[distinct] for name, term in terms.items()
        }
    elif terms:
        distinct, inverse, counts = np.unique(
            pair_ids, return_inverse=True, return_counts=True
        )
        totals = {name: np.bincount(inverse, term) for name, term in terms.items()}
    else:
        (distinct, counts), totals = np.unique(pair_ids, return_counts=True), {}
    return distinct, {"matches": counts} | totals


def top_k_candidates(
    keys: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices that could rank in the top ``k`` for their key, given score bounds ``[lower, upper]``.

    Keys must be sorted ascending, and ties go to the lower index. Scores are non-negative: a negative ``lower``
    marks a candidate that may be ineligible, and a negative ``upper`` one that is known to be ineligible.
    """

    def pack_sort_keys(scores: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.int64) << 32
            | np.maximum(scores, 0).astype(np.float32).view(np.uint32) & 0x7FFFFFFF
        )

    # A float32 prefilter needs only one integer sort and leaves few candidates for the exact pass.
    kth, has_fewer_than_k = _kth_from_end(keys, k)
    candidates = np.flatnonzero(
        (upper >= 0)
        & (
            has_fewer_than_k
            | (pack_sort_keys(upper) >= np.sort(pack_sort_keys(lower))[kth])
        )
    )

    kth, has_fewer_than_k = _kth_from_end(keys[candidates], k)
    cutoff = candidates[np.lexsort((-candidates, lower[candidates], keys[candidates]))][
        kth
    ]
    meets_cutoff = (upper[candidates] > lower[cutoff]) | (
        (upper[candidates] == lower[cutoff]) & (candidates <= cutoff)
    )
    return candidates[has_fewer_than_k | meets_cutoff]


def _kth_from_end(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of its key's ``k``-th last row and whether the key has fewer than ``k`` rows."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1) > 0)
    counts = np.diff(starts, append=len(keys))
    return np.repeat(starts + np.maximum(counts - k, 0), counts), np.repeat(
        counts < k, counts
    )
