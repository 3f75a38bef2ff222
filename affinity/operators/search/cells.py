"""Per-task search kernel: find the exact top-k results for a batch of queries within one shard of the targets.

Each query scans its posting lists in descending score order, stopping once the unread entries cannot add up to its
score threshold, or ``floor`` (Fagin et al., 2001). Targets that could still reach the threshold have their remaining
scores fetched by random access.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.functions.numeric import SCORE_DECIMALS
from affinity.operators.product.kernel import MATCHES_PER_CHUNK, top_k_candidates
from affinity.plans.parallel import register_pickle_by_value

SKIPPED_SHARE_OF_FLOOR = 0.8

TIE_MARGIN = 3 * 10.0**-SCORE_DECIMALS

PROBE_GROWTH = 8
"""An unfinished query scans its posting lists to raise its threshold each time the depth grows by this factor."""

register_pickle_by_value(__name__)


class IndexShard:
    """In-memory posting lists, built from index rows grouped by term and sorted by descending score.

    The input partitions must have disjoint terms. They are dictionary-encoded and sorted one at a time, so a row
    takes about 24 bytes regardless of the length of its term and target.
    """

    def __init__(self, parts: Iterable[pa.Table]) -> None:
        term_counts, targets, scores = zip(*map(_encode_index_part, parts), strict=True)
        self.terms, lengths = pa.concat_arrays(term_counts).flatten()
        self.targets = pc.unique(
            pa.chunked_array([part.dictionary for part in targets])
        ).sort()
        self.target = np.concatenate(
            [
                _lookup_indices(part.dictionary, self.targets)[part.indices]
                for part in targets
            ]
        )
        self.lengths = lengths.to_numpy()
        self.score = np.concatenate(scores)
        self.starts = np.cumsum(self.lengths) - self.lengths
        bounds = [0, *accumulate(map(len, scores))]
        del targets, scores
        pa.default_memory_pool().release_unused()

        self._cells = np.repeat(np.arange(len(self.terms)), self.lengths)
        self._places = np.empty(len(self.target), np.int32)
        for start, end in pairwise(bounds):
            pair_ids = self.cell(self._cells[start:end], self.target[start:end])
            order = np.argsort(pair_ids)
            self._cells[start:end], self._places[start:end] = (
                pair_ids[order],
                start + order,
            )

    def cell(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Encode each ``(term, target)`` or ``(query, target)`` pair as a single integer ID."""
        return rows.astype(np.int64) * len(self.targets) + targets

    def unread_scores(
        self, terms: np.ndarray, targets: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each target's score for its term, or 0 if it is absent or within the first ``depth`` postings."""
        idx, is_found = _search_sorted(self.cell(terms, targets), self._cells)
        positions = self._places[idx]
        return np.where(
            is_found & (positions - self.starts[terms] >= depth),
            self.score[positions],
            0,
        )


class _QueryTerms(NamedTuple):
    """Query terms, sorted by query. ``skipped`` is an upper bound on the score from a term's unread postings."""

    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    skipped: np.ndarray

    def only(self, selection: np.ndarray | slice) -> Self:
        return type(self)(*(column[selection] for column in self))


class ShardSearch:
    """Top-k search over one shard.

    ``queries`` must be grouped by query. ``floors`` holds score thresholds that queries are known to reach elsewhere.
    """

    def __init__(
        self,
        shard: IndexShard,
        k: int,
        queries: pa.Table,
        excluded: pa.Table | None = None,
        floors: pa.Table | None = None,
    ) -> None:
        self._shard = shard
        self._k = k
        self._queries = pc.unique(queries["query"])
        query = _lookup_indices(queries["query"], self._queries)
        term = _lookup_indices(queries["term"], shard.terms)
        self._entries = _QueryTerms(
            query, term, queries["weight"].to_numpy(), np.zeros(len(term))
        ).only(term >= 0)
        self._floor = np.zeros(len(self._queries))
        self._excluded = np.array([-1])
        if floors is not None:
            query = _lookup_indices(floors["query"], self._queries)
            self._floor[query[query >= 0]] = (
                floors["floor"].to_numpy()[query >= 0].clip(0)
            )
        if excluded is not None:
            query = _lookup_indices(excluded["query"], self._queries)
            target = _lookup_indices(excluded["target"], shard.targets)
            self._excluded = np.sort(
                np.append(shard.cell(query, target)[(query >= 0) & (target >= 0)], -1)
            )

    @property
    def most_leaders(self) -> int:
        """The maximum number of result rows."""
        return self._k * len(self._queries)

    def floors(self) -> pa.Table:
        """Return the current score thresholds as ``(query, floor)``, for use when searching another shard."""
        return pa.table({"query": self._queries, "floor": self._floor})

    def merge(self, results: pa.Table) -> pa.Table:
        """Merge results from several shards into each query's top ``k``, raising thresholds to the ``k``-th score."""
        targets = pc.unique(results["target"]).sort()
        query = _lookup_indices(results["query"], self._queries)
        score = results["score"].to_numpy()
        order = np.argsort(
            query.astype(np.int64) * len(targets)
            + _lookup_indices(results["target"], targets)
        )
        top_idx = order[self._best(query[order], score[order])]
        self._raise_floors(query[top_idx], score[top_idx])
        return results.take(top_idx)

    def leaders(self) -> Iterator[pa.RecordBatch]:
        """Yield ``(query, target, score)`` batches with each query's top ``k`` targets that meet its threshold."""
        shard = self._shard
        entries = self._entries
        depth = 0
        next_probe = self._k
        while len(entries.query):
            next_scores = shard.score.take(
                shard.starts[entries.term] + depth, mode="clip"
            )
            entries = entries._replace(
                skipped=(shard.lengths[entries.term] > depth)
                * entries.weight
                * next_scores
            )
            unread_bound = np.bincount(entries.query, entries.skipped, len(self._floor))
            should_scan = unread_bound <= SKIPPED_SHARE_OF_FLOOR * self._floor
            if depth >= next_probe:
                should_scan[:], next_probe = True, depth * PROBE_GROWTH
            scan_entries = entries.only(should_scan[entries.query])
            for chunk in _chunk_by_cost(
                scan_entries.query, np.minimum(shard.lengths[scan_entries.term], depth)
            ):
                yield self._settle(scan_entries.only(chunk), depth, unread_bound)
            entries = entries.only(
                (~should_scan | (unread_bound > self._floor))[entries.query]
            )
            depth = max(1, 2 * depth)

    def _settle(
        self, entries: _QueryTerms, depth: int, unread_bound: np.ndarray
    ) -> pa.RecordBatch:
        """Scan to ``depth``, raise thresholds and return results for queries whose top-k no unseen target can enter."""
        query, target, score, bound_reduction = self._read(entries, depth)
        upper_bound = score + unread_bound[query] - bound_reduction
        candidates = np.flatnonzero(upper_bound >= self._floor[query] - TIE_MARGIN)
        candidates = candidates[
            ~_search_sorted(
                self._shard.cell(query[candidates], target[candidates]), self._excluded
            )[1]
        ]
        query, target, score, upper_bound = (
            column[candidates] for column in (query, target, score, upper_bound)
        )

        seed_idx = top_k_candidates(query, score, score, self._k)
        score[seed_idx] += self._skipped_scores(
            entries, query[seed_idx], target[seed_idx], depth
        )
        self._raise_floors(query[seed_idx], score[seed_idx])

        threshold = self._floor[query]
        is_done = unread_bound[query] <= threshold
        needs_lookup = is_done & (upper_bound >= threshold - TIE_MARGIN)
        needs_lookup[seed_idx] = False
        score[needs_lookup] += self._skipped_scores(
            entries, query[needs_lookup], target[needs_lookup], depth
        )
        eligible_idx = np.flatnonzero(is_done & (score >= threshold))
        top_idx = eligible_idx[self._best(query[eligible_idx], score[eligible_idx])]
        id_columns = {
            "query": self._queries.take(query[top_idx]),
            "target": self._shard.targets.take(target[top_idx]),
        }
        return pa.record_batch(id_columns | {"score": score[top_idx]})

    def _best(self, query: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Return the indices of each query's top ``k`` scores. Pairs must be sorted by query and target."""
        rounded_scores = np.floor(score * 10.0**SCORE_DECIMALS + 0.5)
        return top_k_candidates(query, rounded_scores, rounded_scores, self._k)

    def _raise_floors(self, query: np.ndarray, score: np.ndarray) -> None:
        """Raise the threshold of each query that has ``k`` scores to just below the lowest of them.

        Expects at most ``k`` scores per query, sorted by query.
        """
        query_ids, starts, counts = np.unique(
            query, return_index=True, return_counts=True
        )
        thresholds = np.where(
            counts == self._k, np.minimum.reduceat(score, starts) - TIE_MARGIN, 0
        )
        self._floor[query_ids] = np.maximum(self._floor[query_ids], thresholds)

    def _read(self, entries: _QueryTerms, depth: int) -> tuple[np.ndarray, ...]:
        """Scan the first ``depth`` postings of each term.

        Returns each matched pair's query, target and partial score, and the part of the ``skipped`` bound that no
        longer applies because the target has already been scored for those terms.
        """
        shard = self._shard
        entry_idx, positions = _expand_ranges(
            shard.starts[entries.term], np.minimum(shard.lengths[entries.term], depth)
        )
        pair_ids, pair_idx = np.unique(
            shard.cell(entries.query[entry_idx], shard.target[positions]),
            return_inverse=True,
        )
        scores = np.bincount(
            pair_idx, entries.weight[entry_idx] * shard.score[positions]
        )
        return (
            *np.divmod(pair_ids, len(shard.targets)),
            scores,
            np.bincount(pair_idx, entries.skipped[entry_idx]),
        )

    def _skipped_scores(
        self, entries: _QueryTerms, query: np.ndarray, target: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each pair's score contribution from the postings after the first ``depth``."""
        truncated = entries.only(entries.skipped > 0)
        sums = np.zeros(len(query))
        starts = np.searchsorted(truncated.query, query)
        counts = np.searchsorted(truncated.query, query, "right") - starts
        for chunk in _chunk_by_cost(np.arange(len(query)), counts):
            pair_idx, entry_idx = _expand_ranges(starts[chunk], counts[chunk])
            unread = self._shard.unread_scores(
                truncated.term[entry_idx], target[chunk][pair_idx], depth
            )
            sums[chunk] = np.bincount(
                pair_idx, truncated.weight[entry_idx] * unread, len(sums[chunk])
            )
        return sums


def _encode_index_part(
    part: pa.Table,
) -> tuple[pa.StructArray, pa.DictionaryArray, np.ndarray]:
    """Encode an index partition as term counts, dictionary-encoded targets and scores."""
    targets = part["target"].combine_chunks().dictionary_encode(null_encoding="encode")
    return pc.value_counts(part["term"]), targets, part["score"].to_numpy()


def _lookup_indices(values: pa.Array | pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    """Return the index of each value in ``known``, or -1 if it is missing."""
    return pc.index_in(values, known).fill_null(-1).to_numpy()


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for each value, returning an index and whether it is an exact match."""
    idx = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return idx, sorted_values[idx] == values


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the given ranges, returning the range index and value of every element."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, (starts - np.cumsum(counts) + counts)[range_idx] + np.arange(
        len(range_idx)
    )


def _chunk_by_cost(keys: np.ndarray, costs: np.ndarray) -> Iterator[slice]:
    """Return slices costing about ``MATCHES_PER_CHUNK`` each, never splitting a key and omitting zero-cost slices."""
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    chunk_ids = (np.cumsum(costs) - costs)[key_starts] // MATCHES_PER_CHUNK
    bounds = pairwise([*key_starts[np.diff(chunk_ids, prepend=-1) > 0], len(keys)])
    return (slice(start, end) for start, end in bounds if costs[start:end].any())
