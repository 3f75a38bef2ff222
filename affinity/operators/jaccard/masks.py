"""Compare a tile of query sets with a tile of candidate sets using bitmasks of their hubs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.plans.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def top_k_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return ``(a, b, shared, sizes, known)`` for each query's top ``depth`` candidates scoring at least its ``floor``.

    If candidates have an ``offers`` column, skip those whose offered members are all ``known`` to the query entity.
    """
    candidates = candidates.sort_by("entity")
    overlap = _count_common_hubs(queries["hubs"], candidates["hubs"])
    size_sum = np.add.outer(queries["size"].to_numpy(), candidates["size"].to_numpy())
    scores = overlap / (size_sum - overlap)
    seen_counts = np.zeros_like(overlap)
    if "offers" in candidates.column_names:
        seen_counts = _count_common_hubs(
            queries["seen_hubs"], candidates["offered_hubs"]
        )
        scores[seen_counts >= candidates["offers"].to_numpy()] = 0

    mask = (scores > 0) & (scores >= queries["floor"].to_numpy()[:, None])
    if scores.size:
        k = np.minimum(queries["depth"].to_numpy(), len(candidates))[:, None]
        kth_score = np.take_along_axis(np.sort(scores), -k, axis=1)
        above = scores > kth_score
        tied = scores == kth_score
        mask &= above | tied & (
            tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
        )
    a, b = np.nonzero(mask)
    metrics = {
        "shared": overlap[a, b],
        "sizes": size_sum[a, b],
        "known": seen_counts[a, b],
    }
    return pa.table(
        {"a": queries["entity"].take(a), "b": candidates["entity"].take(b)} | metrics
    )


def _count_common_hubs(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of shared hub counts between every left list and every right list."""
    counts = np.zeros((len(left), len(right)), np.int16)
    for left_word, right_word in zip(_build_bitmasks(left), _build_bitmasks(right)):
        counts += np.bitwise_count(left_word[:, None] & right_word)
    return counts


def _build_bitmasks(hub_lists: pa.ChunkedArray) -> np.ndarray:
    """Encode hub lists as bitmasks, with one row per 64-bit word, one column per list and one bit per hub."""
    words, bits = np.divmod(pc.list_flatten(hub_lists).to_numpy().astype(np.uint64), 64)
    masks = np.zeros((words.max(initial=0) + 1, len(hub_lists)), np.uint64)
    np.bitwise_or.at(
        masks, (words, pc.list_parent_indices(hub_lists).to_numpy()), 1 << bits
    )
    return masks
