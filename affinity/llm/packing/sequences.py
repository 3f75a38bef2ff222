"""Pack documents into sequences in a single pass, without shuffling the corpus."""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    crc32,
    floor,
    inline,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from affinity.llm.batches import (
    to_list_array,
    blocks,
    lengths_to_offsets,
    sanitize_text,
    concat_ranges,
    to_utf8_buffers,
)
from affinity.llm.packing.windows import ID_BYTES, OpenWindows, Piece, Window
from affinity.llm.tokens import Encoder, read_tokenizer
from affinity.plans.staging import stage

SEQUENCE_LENGTH = 1024
OPEN_WINDOWS = 64
MAX_PADDING = 8

TEXT_BYTES_PER_BLOCK = 6 * 2**20

PARTITIONS_PER_MERGE = 128
"""Number of partitions whose partially filled windows are merged by a single task."""

_PIECE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "doc_tokens", "start", "length", "offset")
    ]
)
_WINDOWS = pa.schema(
    {"ids": pa.binary(), "pieces": pa.list_(_PIECE), "is_open": pa.bool_()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    open_windows: int = OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
    end_id: int = 0,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences. Every token is packed exactly once.

    Each row has a unique, non-consecutive ``sequence_id``, ``ids`` as little-endian uint32 values, ``n_tokens``,
    ``padded_length``, and ``pieces``, each with ``doc_id``, ``doc_tokens``, ``start``, ``length`` and ``offset``.
    A sequence is padded to ``sequence_length`` unless its own length is a power of two.

    Each partition is packed online using up to ``open_windows`` windows. Windows still open at the end of a
    partition are merged with those from other partitions. Only the last sequence of each merge may be more than
    ``max_padding`` tokens short. With ``max_padding=sequence_length``, documents that fit in one sequence are never
    split.

    A null or empty text produces only ``end_id``. Duplicate rows are each packed, and null document ids are
    preserved. Empty input returns no rows.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError(
            "the sequence length and the number of open windows must be at least 1"
        )
    tokenizer = read_tokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        packer = OpenWindows(sequence_length, open_windows, max_padding)
        for block in blocks(batches, TEXT_BYTES_PER_BLOCK):
            yield _rows(
                window
                for piece in _encode_documents(block, encoder, end_id)
                for window in packer.place(piece)
            )
        yield _rows(packer.windows, is_open=True)

    def merge_open_windows(partial_windows: pa.Table) -> pa.Table:
        packer = OpenWindows(sequence_length, len(partial_windows), max_padding)
        longest_first = sorted(
            _pieces(partial_windows.sort_by("sequence_id")),
            key=lambda piece: -piece.length,
        )
        merged = _rows(
            [
                *(window for piece in longest_first for window in packer.place(piece)),
                *packer.drain(),
            ]
        )
        # Open windows are the last rows of their partitions, so the sequence ids after theirs are unused.
        sequence_ids = (
            partial_windows["sequence_id"].to_numpy().max() + 1 + np.arange(len(merged))
        )
        return pa.table(merged.append_column("sequence_id", pa.array(sequence_ids)))

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).sortWithinPartitions("doc_id")
    packed = texts.mapInArrow(pack_partition, from_arrow_schema(_WINDOWS))
    packed = packed.withColumn("sequence_id", monotonically_increasing_id())
    windows = stage(
        packed.withColumn("merge", floor(spark_partition_id() / PARTITIONS_PER_MERGE))
    )
    merged = (
        windows.where("is_open")
        .groupBy("merge")
        .applyInArrow(merge_open_windows, packed.schema)
    )

    n_tokens = (octet_length("ids") / ID_BYTES).cast("bigint")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    sequences = windows.where(~col("is_open")).drop("merge").unionByName(merged)
    return sequences.select(
        "sequence_id",
        "ids",
        n_tokens.alias("n_tokens"),
        padded_length.alias("padded_length"),
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id``, its token ``ids`` and their CRC-32."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, n_bytes = (
        col(name).cast("int") * ID_BYTES for name in ("offset", "length")
    )
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, n_bytes)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def padded_ids(pad_id: int = 0) -> Column:
    """Decode a packed sequence's token ids into an array, padded to ``padded_length`` with ``pad_id``."""

    def pad(ids: pa.Array, padded_length: pa.Array) -> pa.Array:
        (data, offsets), lengths = to_utf8_buffers(ids), padded_length.to_numpy()
        padded = np.full(lengths.sum(), pad_id, np.int32)
        padded[
            concat_ranges(
                lengths_to_offsets(lengths)[:-1], np.diff(offsets) // ID_BYTES
            )
        ] = data.view("<u4")
        return to_list_array(padded, lengths)

    return arrow_udf(pad, "array<int>")("ids", "padded_length")


def _encode_documents(
    block: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    ids, lengths = encoder.encode(block["text"])
    buffer = memoryview(
        np.insert(ids, np.cumsum(lengths), end_id).astype("<u4").tobytes()
    )
    offsets = lengths_to_offsets(lengths + 1).tolist()
    for doc_id, start, end in zip(block["doc_id"].to_pylist(), offsets, offsets[1:]):
        yield Piece(doc_id, end - start, 0, buffer[start * ID_BYTES : end * ID_BYTES])


def _pieces(windows: pa.Table) -> Iterator[Piece]:
    for ids, pieces in zip(windows["ids"].to_pylist(), windows["pieces"].to_pylist()):
        for piece in pieces:
            token_ids = memoryview(ids)[piece["offset"] * ID_BYTES :][
                : piece["length"] * ID_BYTES
            ]
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], token_ids)


def _rows(windows: Iterable[Window], is_open: bool = False) -> pa.RecordBatch:
    ids, pieces = [], []
    for window in windows:
        placements = zip(
            window.pieces,
            accumulate((piece.length for piece in window.pieces), initial=0),
        )
        ids.append(b"".join(piece.ids for piece in window.pieces))
        pieces.append(
            [
                (piece.doc_id, piece.doc_tokens, piece.start, piece.length, offset)
                for piece, offset in placements
            ]
        )
    return pa.record_batch([ids, pieces, [is_open] * len(ids)], schema=_WINDOWS)
