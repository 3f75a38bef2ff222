"""Document fingerprinting and containment scoring using content-defined chunking.

A rolling gear hash is computed over a text's bytes, and a chunk ends where its top bits are zero. Boundaries depend on
the preceding few bytes rather than on offsets, so an insertion changes only nearby chunks. The condition is stricter
below the target size and looser above it, which keeps sizes near the target (normalised chunking; Xia et al., 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from affinity.llm.batches import to_list_array, hash_spans, map_texts, to_utf8_buffers
from affinity.llm.corpus import row_key
from affinity.plans.joins import skew_join
from affinity.plans.staging import stage

WINDOW_BYTES = 16
"""Rolling window size. Equals the gear hash's bit width, since each new byte shifts the hash by one bit."""

LENGTH_MASK = 2**10 - 1
"""Each chunk is packed into a bigint, with its length in these low bits and its digest in the remaining bits."""


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Sizes are in bytes; only a text's last chunk can be shorter than ``smallest``."""

    smallest: int = 16
    target: int = 32
    largest: int = 128

    def __post_init__(self) -> None:
        if (
            not WINDOW_BYTES
            <= self.smallest
            <= self.target
            <= self.largest
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend from {WINDOW_BYTES} to {LENGTH_MASK} at most"
            )

    def ends(self, data: np.ndarray, text_offsets: np.ndarray) -> Iterator[int]:
        """Yield the end offset of each chunk across all texts."""
        hashes = compute_gear_hashes(data)
        bits = self.target.bit_length() - 1
        strict, loose = (
            (hashes >> (WINDOW_BYTES - width) == 0).tobytes()
            for width in (bits + 1, bits - 1)
        )
        for start, text_end in pairwise(text_offsets.tolist()):
            while start < text_end:
                end = (
                    strict.find(1, start + self.smallest - 1, start + self.target - 1)
                    + 1
                    or loose.find(1, start + self.target - 1, start + self.largest) + 1
                    or start + self.largest
                )
                start = end if end < text_end else text_end
                yield start

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Return the packed chunks of each text, in order."""
        data, text_offsets = to_utf8_buffers(texts)
        offsets = np.array([0, *self.ends(data, text_offsets)])
        digests = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
        return to_list_array(
            digests & ~LENGTH_MASK | np.diff(offsets),
            np.diff(np.searchsorted(offsets, text_offsets)),
        )


def build_gear_table() -> np.ndarray:
    """Build a lookup table mapping each byte value to a pseudorandom number."""
    return hash_spans(
        np.arange(256, dtype=np.uint8), np.arange(256), np.arange(1, 257)
    ).astype(np.uint16)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, doubling the covered span on each pass."""
    hashes, span = build_gear_table()[data], 1
    while span < WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Return a text's sorted, distinct chunks. The result is deterministic, and empty for null or empty text."""
    return sort_array(array_distinct(map_texts(chunker.chunks, text, "array<bigint>")))


def fingerprint_documents(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` per row, including duplicates and null ids. Empty input returns no rows."""
    return docs.select("doc_id", fingerprint("text", chunker).alias("fingerprint"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return lower(
        array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of chunks in the ``query`` fingerprint that also occur in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    fraction = try_divide(
        _sum_chunk_lengths(array_intersect(query, reference)), _sum_chunk_lengths(query)
    )
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``(doc_id, containment)``: the fraction of each distinct row of ``docs`` found anywhere in ``corpus``.

    Corpus chunks are deduplicated before the join, so a passage shared by many texts causes no fan-out.
    Null or empty text has a containment of 0.
    """
    corpus_chunks = corpus.select(
        explode(fingerprint("text", chunker)).alias("chunk")
    ).distinct()
    fingerprints = stage(
        docs.select(
            row_key().alias("row"), fingerprint("text", chunker).alias("chunks")
        ).distinct()
    )
    doc_chunks = fingerprints.select("row", explode_outer("chunks").alias("chunk"))
    joined = skew_join(
        doc_chunks, corpus_chunks.withColumn("is_known", lit(True)), "chunk", "left"
    )
    length = col("chunk").bitwiseAND(LENGTH_MASK)
    fraction = coalesce(F.sum(when(col("is_known"), length)) / F.sum(length), lit(0.0))
    return (
        joined.groupBy("row")
        .agg(fraction.alias("containment"))
        .select("row.doc_id", "containment")
    )


def _sum_chunk_lengths(chunks: Column | str) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("bigint"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )
