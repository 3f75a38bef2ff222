"""Input features for the toxicity network: words, character n-grams and sliding windows of words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.llm.batches import (
    lengths_to_offsets,
    extend_hashes,
    from_utf8_buffers,
    hash_spans,
    parent_indices,
    concat_ranges,
    split_words,
    to_utf8_buffers,
)

WINDOW, STRIDE = 128, 96

NGRAM_BYTE_LENGTHS = (4, 5, 6)

NUM_HASH_BUCKETS = 2**20
"""Number of hash buckets for words and n-grams, which bounds the model size. Bucket 0 is reserved for no feature."""

PADDING = -1

_SEPARATORS_AS_SPACES = np.uint8(
    [code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)]
)


class Words(NamedTuple):
    """The lowercased words of a batch of texts, dictionary-encoded so that each distinct word is processed once.

    ``codes`` holds the concatenated word ids of all texts, and ``counts`` the word count per text. ``gram_slots`` has a
    column per byte position of each distinct word, holding the hash buckets of the n-grams that start there. Words are
    padded with spaces to mark their boundaries.
    """

    codes: np.ndarray
    counts: np.ndarray
    spellings: pa.Array
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace and ASCII punctuation."""
        data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
        words, counts = split_words(
            from_utf8_buffers(_SEPARATORS_AS_SPACES[data], offsets)
        )
        encoded = words.dictionary_encode()
        padded, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(
                " ", encoded.dictionary, " " * max(NGRAM_BYTE_LENGTHS), ""
            )
        )

        ngram_counts = np.maximum(
            pc.binary_length(encoded.dictionary).to_numpy()
            + 3
            - min(NGRAM_BYTE_LENGTHS),
            1,
        )
        starts = concat_ranges(offsets[:-1], ngram_counts)
        hashes = np.zeros(len(starts), np.uint64)
        ngram_buckets = []
        for length in range(1, max(NGRAM_BYTE_LENGTHS) + 1):
            hashes = extend_hashes(hashes, padded[starts + length - 1])
            if length in NGRAM_BYTE_LENGTHS:
                ngram_buckets.append(_hashes_to_buckets(hashes))
        word_buckets = _hashes_to_buckets(hash_spans(padded, offsets[:-1], offsets[1:]))
        codes = encoded.indices.to_numpy()
        return cls(
            codes,
            counts,
            encoded.dictionary,
            word_buckets,
            np.stack(ngram_buckets),
            ngram_counts,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows covering every text, as rows of word ids, and the window count per text.

        The last window is aligned with the end of its text, so only texts shorter than a window are padded.
        Texts without words produce no windows.
        """
        last_starts = np.maximum(self.counts - WINDOW, 0)
        window_counts = np.where(self.counts > 0, 1 + -(-last_starts // STRIDE), 0)
        text_indices = parent_indices(window_counts)
        positions = np.minimum(
            STRIDE * concat_ranges(0, window_counts), last_starts[text_indices]
        )[:, None] + np.arange(WINDOW)
        flat_indices = np.minimum(
            lengths_to_offsets(self.counts)[text_indices, None] + positions,
            len(self.codes) - 1,
        )
        return (
            np.where(
                positions < self.counts[text_indices, None],
                self.codes[flat_indices],
                PADDING,
            ),
            window_counts,
        )

    def evidence(self, bucket_scores: np.ndarray) -> np.ndarray:
        """Return each distinct word's evidence score, along with the maximum and mean scores of its n-grams."""
        ngram_scores = bucket_scores[self.gram_slots].max(axis=0)
        starts = lengths_to_offsets(self.gram_counts)[:-1]
        maxima = np.maximum.reduceat(ngram_scores, starts)
        sums = np.add.reduceat(ngram_scores, starts)
        return np.stack(
            [bucket_scores[self.word_slots], maxima, sums / self.gram_counts],
            axis=1,
            dtype=np.float32,
        )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(
        (hashes >> np.uint64(32)).astype(np.int32) & (NUM_HASH_BUCKETS - 1), 1
    )
