"""Executor-side helpers for splitting text batches into size-limited blocks and handling flattened list arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from xxhash import xxh64_intdigest

BLOCK_BYTES = 2 * 2**20
"""Bytes of text a task processes at a time. A larger text gets its own block and is never truncated."""

HASH_SEED = 42


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def blocks(
    batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by ``text`` byte size, releasing unused Arrow memory after each block."""
    for batch in batches:
        for block_slice in slice_texts_by_bytes(batch["text"], limit):
            yield batch[block_slice]
            pa.default_memory_pool().release_unused()


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``function`` to blocks of texts in an Arrow UDF, after cleaning them with :func:`sanitize_text`."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[block_slice])
                for block_slice in slice_texts_by_bytes(texts)
            ]
        )

    return arrow_udf(apply_in_blocks, result_type)(sanitize_text(text))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's UTF-8 bytes, along with its offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and the count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), list_sums(
        is_word.astype(np.int64), word_lists.value_lengths().to_numpy()
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each byte span, using the same seed as Spark's ``xxhash64``."""
    raw = data.tobytes()
    hashes = (
        xxh64_intdigest(raw[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(hashes, np.uint64, len(starts))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each text with :func:`hash_spans`."""
    data, offsets = to_utf8_buffers(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each unsigned 64-bit sequence hash with one more symbol."""
    # The multiplier is the odd number nearest to 2^64 divided by the golden ratio.
    mixed = (hashes + symbols + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
