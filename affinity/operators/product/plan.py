"""Partitioning and execution planning for a distributed sparse product.

A join followed by an aggregation shuffles one row per match, and there are tens to thousands of matches per input
row. This module instead shuffles each term's entries as packed posting lists, once per task that needs them. Each task
owns a block of left keys and a shard of right keys, so it can fully aggregate its pairs and emit only the candidates.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from affinity.operators.product.kernel import Shortlist, Sums, multiply
from affinity.plans.joins import (
    TILE_SIDE,
    JoinSize,
    filter_by_keys,
    measure_join,
    skew_join,
    tiled_join,
)
from affinity.plans.parallel import group_evenly
from affinity.plans.staging import stage

PACK_ABOVE = 4_000_000
"""Up to this many matches, a plain join is just as fast and needs no Python workers."""

ENTRIES_PER_TASK = 2_000_000
"""Target number of entries per task from each side."""

MATCHES_PER_TASK = 100_000_000

HEAVY_ENTRIES = 200_000
"""A left key that would load more entries than this into its task falls back to the tiled join."""


@dataclass(frozen=True)
class ProductSide:
    """One operand: a row per ``key`` and term, with optional weights. ``traits`` are numeric attributes of the key."""

    rows: DataFrame
    key: str
    traits: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The key and attribute columns that this side contributes to the output."""
        return [self.key, *self.traits]


class PartitionLayout(NamedTuple):
    """The number of left key blocks and right key shards, with one task per combination."""

    blocks: int
    shards: int


def choose_layout(size: JoinSize, cores: int) -> PartitionLayout:
    """Choose the layout that shuffles less data while keeping each task within ``ENTRIES_PER_TASK``.

    A grid replicates each side once per partition of the other, which suits a dense product. A sparse product is
    partitioned by block only, with enough blocks for each block's posting lists to fit in a task. This shuffles at
    most one entry per match.
    """
    blocks, shards = (
        math.ceil(num_rows / ENTRIES_PER_TASK)
        for num_rows in (size.left_rows, size.right_rows)
    )
    if (
        min(blocks, shards) > 1
        and 4 * (size.left_rows * shards + size.right_rows * blocks) > size.pairs
    ):
        return PartitionLayout(
            max(blocks, cores, math.ceil(size.pairs / ENTRIES_PER_TASK)), 1
        )
    scale = math.ceil(max(cores, size.pairs / MATCHES_PER_TASK) / (blocks * shards))
    is_left_small = size.left_rows * cores <= size.right_rows
    return (
        PartitionLayout(blocks, shards * scale)
        if is_left_small
        else PartitionLayout(blocks * scale, shards)
    )


def sparse_product(
    left: ProductSide,
    right: ProductSide,
    on: list[str],
    shortlist: Shortlist,
    sums: Sums | None = None,
    size: JoinSize | None = None,
) -> DataFrame:
    """Return the keys, attributes, ``matches`` count and ``sums`` for key pairs that share a term.

    The result is a superset of the pairs selected by ``shortlist``, so the caller must apply its exact filter
    afterwards. ``shortlist`` may receive only some of a left key's pairs per call, but each pair is always fully
    aggregated. Both sides are read more than once and should be staged.
    """
    product = _Product(left, right, on, sums or {}, shortlist)
    size = size or measure_join(left.rows, right.rows, on)
    if size.pairs <= PACK_ABOVE:
        return product.by_join(size)

    layout = choose_layout(size, left.rows.sparkSession.sparkContext.defaultParallelism)
    if min(size.left_rows, size.right_rows) <= ENTRIES_PER_TASK:
        return product.by_lists(size, layout)
    light, heavy = product.split_off_heavy_keys(layout)
    pairs = light.by_lists(size, layout)
    return pairs if heavy is None else pairs.union(heavy.by_join())


@dataclass(frozen=True)
class _Product:
    left: ProductSide
    right: ProductSide
    on: list[str]
    sums: Sums
    shortlist: Shortlist

    def by_join(self, size: JoinSize | None = None) -> DataFrame:
        """Compute the product with a tiled join: one row per match, distributing even skewed keys and terms."""
        return self._add_up(tiled_join(self.left.rows, self.right.rows, self.on, size))

    def by_lists(self, size: JoinSize, layout: PartitionLayout) -> DataFrame:
        """Compute the product from posting lists: one row per term and task, covering the task's block and shard."""
        num_tasks = layout.blocks * layout.shards
        left_weights, right_weights = (
            sorted({pair[i] for pair in self.sums.values()} - {None}) for i in (0, 1)
        )
        left_columns = self.left.columns + left_weights
        right_columns = self.right.columns + right_weights

        def pack_sides(
            left: DataFrame, right: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            return (
                _pack_posting_lists(
                    left, self.on, left_columns, "block", layout.blocks
                ),
                _pack_posting_lists(
                    right, self.on, right_columns, "shard", layout.shards
                ),
            )

        max_tasks_per_term = min(layout.blocks, size.widest_left) * min(
            layout.shards, size.widest_right
        )
        if (
            max_tasks_per_term <= TILE_SIDE
            and max(size.widest_left, size.widest_right) <= HEAVY_ENTRIES
        ):
            # No term is skewed, so the packing and the join can share a single shuffle by term.
            left, right = pack_sides(
                *(
                    side.rows.repartition(num_tasks, *self.on)
                    for side in (self.left, self.right)
                )
            )
            postings = left.join(right.hint("merge"), self.on)
        else:
            postings = tiled_join(
                *map(stage, pack_sides(self.left.rows, self.right.rows)), self.on
            )

        kernel_args = (self.left.columns, self.right.columns, self.sums, self.shortlist)

        def multiply_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from multiply(
                pa.Table.from_batches(batches).select(left_columns + right_columns),
                *kernel_args,
            )

        schema = self._add_up(self.left.rows.join(self.right.rows, self.on)).schema
        grouped = group_evenly(
            postings.drop(*self.on),
            col("block") * layout.shards + col("shard"),
            num_tasks,
        )
        return grouped.applyInArrow(multiply_group, schema)

    def split_off_heavy_keys(self, layout: PartitionLayout) -> tuple[Self, Self | None]:
        """Split into a product for the left keys that fit in a task and one for the heavy keys, if there are any.

        A key's load is its row count, or its match count when sharding does not bound the posting lists it reads.
        In the latter case, the keys that fit are also assigned a ``block``.
        """
        left = self.left.rows
        right = self.right.rows
        key = self.left.key
        if layout.shards == 1:
            lengths = stage(right.groupBy(*self.on).agg(count("*").alias("entries")))
            right = skew_join(
                right,
                stage(lengths.filter(col("entries") > HEAVY_ENTRIES)),
                self.on,
                "left_anti",
            )
            anchor = F.max(shiftleft("entries", 32) + F.hash(*self.on)).alias("anchor")
            grouped = skew_join(left, lengths, self.on).groupBy(key)
            key_loads = stage(grouped.agg(F.sum("entries").alias("entries"), anchor))
            blocks = _assign_blocks_by_anchor(
                key_loads.filter(col("entries") <= HEAVY_ENTRIES), key, layout.blocks
            )
            left = skew_join(left, blocks, key, "left").fillna({"block": 0})
        else:
            key_loads = left.groupBy(key).agg(count("*").alias("entries"))
        heavy_keys = stage(key_loads.filter(col("entries") > HEAVY_ENTRIES).select(key))
        if heavy_keys.isEmpty():
            return self._with_rows(left, self.right.rows), None
        light = self._with_rows(skew_join(left, heavy_keys, key, "left_anti"), right)
        return light, self._with_rows(
            stage(filter_by_keys(self.left.rows, key, heavy_keys)), self.right.rows
        )

    def _with_rows(self, left: DataFrame, right: DataFrame) -> Self:
        return replace(
            self,
            left=replace(self.left, rows=left),
            right=replace(self.right, rows=right),
        )

    def _add_up(self, matches: DataFrame) -> DataFrame:
        def multiply_columns(factors: tuple[str | None, ...]) -> Column:
            return math.prod(col(factor).cast("double") for factor in factors if factor)

        totals = (
            F.sum(multiply_columns(factors)).alias(name)
            for name, factors in self.sums.items()
        )
        return matches.groupBy(*self.left.columns, *self.right.columns).agg(
            count("*").alias("matches"), *totals
        )


def _assign_blocks_by_anchor(keys: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Return ``(key, block)``, co-locating keys that have the same longest posting list (their ``anchor``).

    Such keys tend to share other terms too, and a block fetches each posting list only once. Anchors whose total
    load exceeds ``HEAVY_ENTRIES`` are salted to keep the blocks balanced.
    """
    salt_counts = keys.groupBy("anchor").agg(
        ceil(F.sum("entries") / HEAVY_ENTRIES).alias("parts")
    )
    salted_hash = xxhash64("anchor", pmod(xxhash64(key), "parts"))
    return skew_join(keys, salt_counts, "anchor").select(
        key, pmod(salted_hash, lit(num_blocks)).alias("block")
    )


def _pack_posting_lists(
    rows: DataFrame,
    on: list[str],
    columns: list[str],
    partition_col: str,
    num_partitions: int,
) -> DataFrame:
    """Collect ``columns`` into aligned lists, with one row per term and partition. The first column must be the key.

    Uses ``partition_col`` if the input has it, and otherwise hash-partitions by key.
    """
    partition_id = pmod(xxhash64(columns[0]), lit(num_partitions)).alias(partition_col)
    grouped = rows.groupBy(
        *on, partition_col if partition_col in rows.columns else partition_id
    )
    entries = grouped.agg(collect_list(struct(*columns)).alias("entries"))
    return entries.withColumns(
        {column: col("entries")[column] for column in columns}
    ).drop("entries")
