"""Build and traverse the subset of a backoff automaton that is reachable from one block of texts.

Each state is an n-gram seen in training. Consuming a word follows the state's arc for that word. If there is no such
arc, a failure arc drops the oldest context word and applies the backoff weight, and the lookup is retried
(Allauzen, Mohri and Roark, 2003).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from affinity.llm.batches import (
    lengths_to_offsets,
    extend_hashes,
    hash_texts,
    concat_ranges,
    split_words,
)

START, END = 0, 1
"""Boundary symbols added to each text. ``END`` counts as a token; ``START`` is used only as context."""

ROOT = 0
"""The state for the empty n-gram."""

LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing: ``p(w | h) = (c(hw) + a(h) p(w | shorter h)) / (c(h) + a(h))``.

    The recursion ends at an additively smoothed unigram. The mass ``a(h) = strength * c(h) ** growth`` approximates
    how a context's number of distinct successors grows with its count. State weights therefore depend only on raw
    counts, which avoids grouping n-grams by context.
    """

    strength: float = 20.0
    growth: float = 0.6
    unigram_addend: float = 0.5

    def mass(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothing mass ``a(h)`` for the given context counts."""
        return self.strength * np.maximum(counts, 1) ** self.growth

    def unigram(
        self, counts: np.ndarray | int, n_tokens: int, vocabulary: int
    ) -> np.ndarray:
        """Return smoothed unigram probabilities, reserving one extra entry for out-of-vocabulary words."""
        return (counts + self.unigram_addend) / (
            n_tokens + self.unigram_addend * (vocabulary + 1)
        )


class TokenStream(NamedTuple):
    """Texts encoded as one flat sequence of symbol IDs, with each text delimited by ``START`` and ``END``."""

    symbols: np.ndarray
    lengths: np.ndarray
    symbol_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenStream":
        """Split the texts into lowercase words and dictionary-encode them."""
        words, n_words = split_words(texts)
        # Words never contain spaces, so they cannot collide with these two sentinels.
        encoded = pa.concat_arrays(
            [pa.array([" start", " end"]), words]
        ).dictionary_encode()
        offsets = lengths_to_offsets(n_words + 2)
        symbols = np.full(offsets[-1], END, np.int32)
        symbols[offsets[:-1]] = START
        symbols[concat_ranges(offsets[:-1] + 1, n_words)] = encoded.indices.to_numpy()[
            2:
        ]
        return cls(symbols, n_words + 2, hash_texts(encoded.dictionary))


class NgramTrie(NamedTuple):
    """Trie of a stream's distinct n-grams, ordered by length and starting with the empty n-gram.

    Node ``1 + s`` is the unigram for symbol ``s``. ``prefix`` and ``suffix`` point to the n-gram without its last and
    first symbol, respectively. ``hashes`` identify n-grams across blocks. Nodes of length ``n`` occupy the range
    ``levels[n]:levels[n + 1]``.
    """

    prefix: np.ndarray
    symbol: np.ndarray
    suffix: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    levels: list[int]

    @classmethod
    def of(
        cls, stream: TokenStream, is_training: np.ndarray, order: int
    ) -> "NgramTrie":
        """Index n-grams from all texts, counting them only in training texts. The root stores the token count."""
        n_symbols = len(stream.symbol_hashes)
        train_mask = np.repeat(is_training, stream.lengths)
        unigram_counts = np.bincount(stream.symbols[train_mask], minlength=n_symbols)
        roots = np.full(1 + n_symbols, ROOT)
        level_arrays = [
            np.int32(
                [
                    roots,
                    np.arange(-1, n_symbols),
                    roots,
                    [unigram_counts[END:].sum(), *unigram_counts],
                ]
            )
        ]
        hashes = np.concatenate(
            [np.zeros(1, np.uint64), extend_hashes(np.uint64(0), stream.symbol_hashes)]
        )
        levels = [0, 1, len(hashes)]
        node_ids = stream.symbols.astype(np.int64) + 1

        position = concat_ranges(0, stream.lengths)
        for length in range(2, order + 1):
            end_indices = np.flatnonzero(position >= length - 1)
            codes, arcs = pd.factorize(
                node_ids[end_indices - 1] * n_symbols + stream.symbols[end_indices]
            )
            level_array = prefix, symbol, suffix, counts = np.empty(
                (4, len(arcs)), np.int32
            )
            prefix[:], symbol[:] = np.divmod(arcs, n_symbols)
            suffix[codes] = node_ids[end_indices]
            counts[:] = np.bincount(codes[train_mask[end_indices]], minlength=len(arcs))
            node_ids[end_indices] = len(hashes) + codes
            hashes = np.concatenate(
                [hashes, extend_hashes(hashes[prefix], stream.symbol_hashes[symbol])]
            )
            level_arrays.append(level_array)
            levels.append(len(hashes))
        return cls(*np.concatenate(level_arrays, axis=1), hashes, levels)

    @property
    def token_nodes(self) -> slice:
        """The slice of unigram nodes for ``END`` and all words."""
        return slice(1 + END, self.levels[2])


class BackoffAutomaton:
    """Automaton over a trie's n-grams, with log10 arc and failure weights computed from global training counts."""

    def __init__(
        self, trie: NgramTrie, counts: np.ndarray, vocabulary: int, smoothing: Smoothing
    ) -> None:
        self._order = len(trie.levels) - 2
        self._alphabet = trie.levels[2] - 1
        probs = smoothing.unigram(counts, counts[ROOT], vocabulary)
        context_counts = counts[: trie.levels[self._order]]
        mass = smoothing.mass(context_counts)
        for start, end in pairwise(trie.levels[2:]):
            context = trie.prefix[start:end]
            backoff_probs = probs[trie.suffix[start:end]]
            probs[start:end] = (counts[start:end] + mass[context] * backoff_probs) / (
                counts[context] + mass[context]
            )

        seen = np.flatnonzero(counts[1:]) + 1
        self._arcs = pd.Index(
            trie.prefix[seen].astype(np.int64) * self._alphabet + trie.symbol[seen]
        )
        self._arc_weight = np.log10(probs[seen])
        self._arc_target = np.where(
            seen < len(context_counts), seen, trie.suffix[seen]
        ).astype(np.int32)
        self._failure_target = trie.suffix
        self._failure_weight = np.log10(mass / (context_counts + mass))
        # A failed lookup at the root means the word is out of vocabulary.
        self._failure_weight[ROOT] = np.log10(
            smoothing.unigram(0, counts[ROOT], vocabulary)
        )

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Consume the symbols from left to right and return the accumulated log10 weight for each.

        The stream is split into lanes for vectorized traversal. A state depends only on the last ``order - 1``
        symbols, so overlapping the lanes by that many starts each one in the previous lane's final state.
        """
        overlap = self._order - 1
        padded = np.pad(
            symbols, (overlap, -len(symbols) % LANE_TOKENS), constant_values=END
        )
        steps = sliding_window_view(padded, overlap + LANE_TOKENS)[::LANE_TOKENS].T
        states = np.full(steps.shape[1], ROOT, np.int64)
        weights = [self._advance(states, step) for step in steps]
        return np.stack(weights[overlap:], axis=1).ravel()[: len(symbols)]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol in place and return the summed weights of the arcs taken."""
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            arcs = self._arcs.get_indexer(
                states[active_lanes] * self._alphabet + symbols[active_lanes]
            )
            matched = active_lanes[arcs >= 0]
            failed = active_lanes[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            weights[failed] += self._failure_weight[states[failed]]
            active_lanes = failed[states[failed] != ROOT]
            states[active_lanes] = self._failure_target[states[active_lanes]]
        return weights
