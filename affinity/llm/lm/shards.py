"""Aggregate n-gram counts across blocks and send each block the global counts for its own n-grams.

Most n-grams occur only once, so shuffling one row per n-gram would move several times more data than the text itself.
Instead, each block sends one row per shard with the sorted keys in that shard's range, and receives the totals in the
same order. Shards are range-partitioned on a hash of the full n-gram, so frequent words or contexts do not cause skew.

The number of shards equals the number of blocks. For very large block counts, aggregation takes multiple hops, each
narrowing the key range (a nested butterfly; Zhao and Canny, 2014). This bounds the rows per task at any scale.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from affinity.llm.batches import lengths_to_offsets
from affinity.plans.parallel import group_evenly

KEY_BITS = 60
MAX_FAN_OUT = 8192

TALLY = "receiver bigint, sender bigint, keys binary, counts binary"
REPLY = "receiver bigint, sender bigint, totals binary, vocabulary bigint"


def ngram_keys(hashes: np.ndarray, tokens: slice) -> np.ndarray:
    """Convert n-gram hashes to keys. Single-token keys have the low bit set so shards can count the vocabulary."""
    keys = hashes >> np.uint64(64 - KEY_BITS + 1) << np.uint64(1)
    keys[tokens] |= np.uint64(1)
    return keys


@dataclass(frozen=True)
class Routes:
    """Butterfly routing plan. Each hop replaces one base-``fan_out`` digit of the sender ID with a digit of the key."""

    fan_out: int
    hops: int

    @classmethod
    def between(cls, min_blocks: int) -> "Routes":
        """Return the plan with the fewest hops that supports at least ``min_blocks`` blocks."""
        hops = 1
        while MAX_FAN_OUT**hops < min_blocks:
            hops += 1
        return cls(math.ceil(min_blocks ** (1 / hops)), hops)

    @property
    def blocks(self) -> int:
        """The number of blocks, which is also the number of shards per hop."""
        return self.fan_out**self.hops

    def tallies(
        self, sender: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Range-partition sorted keys and their counts into one ``TALLY`` row per receiver, including empty ranges."""
        stride = self.fan_out ** (self.hops - hop - 1)
        first_shard = sender // (stride * self.fan_out) * self.fan_out
        shards = range(first_shard, first_shard + self.fan_out)
        boundaries = [
            (shard << KEY_BITS) // self.fan_out ** (hop + 1) for shard in shards[1:]
        ]
        split_indices = np.searchsorted(keys, np.array(boundaries, np.uint64))
        return pa.table(
            {
                "receiver": [shard * stride + sender % stride for shard in shards],
                "sender": [sender] * self.fan_out,
                "keys": [
                    _compress_integers(np.diff(chunk, prepend=np.uint64(0)))
                    for chunk in np.split(keys, split_indices)
                ],
                "counts": [
                    _compress_integers(chunk)
                    for chunk in np.split(counts, split_indices)
                ],
            }
        )


def decode_replies(replies: pa.Table) -> tuple[np.ndarray, int]:
    """Return the global counts for a sender's keys, in the order sent, and the training vocabulary size."""
    totals = [
        _decompress_integers(chunk)
        for chunk in replies.sort_by("sender")["totals"].to_pylist()
    ]
    return np.concatenate(totals).view(np.int64), sum(replies["vocabulary"].to_pylist())


def build_count_replies(
    partial_counts: DataFrame, routes: Routes, hop: int = 0
) -> GroupedData:
    """Aggregate partial counts and return the ``REPLY`` rows, grouped by destination block."""

    def aggregate_counts(shard_rows: pa.Table) -> pa.Table:
        merged = _ShardCounts(shard_rows)
        return merged.replies(
            merged.counts,
            np.count_nonzero(merged.keys[merged.counts > 0] & np.uint64(1)),
        )

    def forward_counts(shard_rows: pa.Table) -> pa.Table:
        merged = _ShardCounts(shard_rows)
        return routes.tallies(merged.shard, hop + 1, merged.keys, merged.counts)

    def relay_replies(shard_rows: pa.Table, reply_rows: pa.Table) -> pa.Table:
        return _ShardCounts(shard_rows).replies(*decode_replies(reply_rows))

    counts_by_shard = group_evenly(partial_counts, col("receiver"), routes.blocks)
    if hop + 1 == routes.hops:
        replies = counts_by_shard.applyInArrow(aggregate_counts, REPLY)
    else:
        next_hop_replies = build_count_replies(
            counts_by_shard.applyInArrow(forward_counts, TALLY), routes, hop + 1
        )
        replies = counts_by_shard.cogroup(next_hop_replies).applyInArrow(
            relay_replies, REPLY
        )
    return group_evenly(replies, col("receiver"), routes.blocks)


class _ShardCounts:
    """The partial counts received by one shard, merged into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, shard_rows: pa.Table) -> None:
        self.shard = shard_rows["receiver"][0].as_py()
        self._senders = shard_rows["sender"]
        keys_by_sender = [
            np.cumsum(_decompress_integers(deltas))
            for deltas in shard_rows["keys"].to_pylist()
        ]
        self._cuts = lengths_to_offsets(
            np.array([len(keys) for keys in keys_by_sender])
        )[1:-1]
        self.keys, self._places = np.unique(
            np.concatenate(keys_by_sender), return_inverse=True
        )
        self.counts = np.zeros(len(self.keys), np.uint64)
        np.add.at(
            self.counts,
            self._places,
            np.concatenate(
                [
                    _decompress_integers(chunk)
                    for chunk in shard_rows["counts"].to_pylist()
                ]
            ),
        )

    def replies(self, totals: np.ndarray, vocabulary: int) -> pa.Table:
        payloads = [
            _compress_integers(chunk)
            for chunk in np.split(totals[self._places], self._cuts)
        ]
        return pa.table(
            {
                "receiver": self._senders,
                "sender": [self.shard] * len(payloads),
                "totals": payloads,
                "vocabulary": [vocabulary] * len(payloads),
            }
        )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, least significant first, so that small values take only a few bits."""
    byte_planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join(chunks) + compressor.flush()


def _decompress_integers(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(8, len(byte_planes) // 8).T.ravel().view("<u8")
