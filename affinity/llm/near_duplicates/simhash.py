"""64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from affinity.llm.batches import (
    lengths_to_offsets,
    hash_spans,
    list_sums,
    map_texts,
    concat_ranges,
    split_words,
    to_utf8_buffers,
)

BITS = 64
SHINGLE_WORDS = 3


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash, setting each bit that is set in more than half of the text's shingle hashes.

    A shingle is a sequence of consecutive lowercased words joined by spaces, and is weighted by its frequency.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words have
    fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, n_words = split_words(texts)
    word_bytes, word_offsets = to_utf8_buffers(
        pc.binary_join_element_wise(words, "", " ")
    )
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    hashes = hash_spans(
        word_bytes,
        word_offsets[starts],
        word_offsets[starts + np.repeat(widths, n_shingles)] - 1,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        set_bit_counts = list_sums((hashes >> bit) & 1, n_shingles)
        fingerprints |= (2 * set_bit_counts > n_shingles).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
