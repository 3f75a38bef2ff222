"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from affinity.plans.parallel import MAX_TASKS

TILE_SIDE = 1_000
"""A key with more rows than this on either side of a many-to-many join is split into tiles."""

MAX_TILED_KEYS = 20_000
"""Limit on the broadcast list of tiled keys. Any other key produces under 1/20,000 of the join's output."""

ROWS_PER_TASK = 4_000_000

MAX_BROADCAST_ROWS = 1_000_000
"""Maximum number of narrow rows (a few numeric columns each) that :func:`sized_join` broadcasts."""


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A join adjacent to an aggregate on the same key does not
    qualify and runs the hot key in one task. Joining on the key *and its hash* forces dedicated shuffles,
    so the join can always be split. Spark still broadcasts the lookup side if it is small enough.
    """
    keys = _as_list(on)
    left, right = (
        df.withColumn("_key_hash", F.hash(*keys))
        for df in (rows, _align_key_types(lookup, rows, keys))
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def sized_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
) -> DataFrame:
    """Measure the lookup table and broadcast it if it is small, otherwise fall back to :func:`skew_join`.

    Intended for wide rows, which Spark would shuffle before discovering that the other side is small. ``lookup`` is
    read twice. If its rows contain arrays, ``weight`` gives each row's size as an equivalent number of narrow rows.
    """
    lookup_size = (
        lookup.agg(F.sum(lit(1) if weight is None else weight)).first()[0] or 0
    )
    if lookup_size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), _as_list(on), how)
    return skew_join(rows, lookup, on, how)


def _align_key_types(df: DataFrame, reference: DataFrame, keys: list[str]) -> DataFrame:
    """Cast the join keys to their types in ``reference``, since equal numbers of different widths hash differently."""
    actual, expected = (
        {key: side.schema[key].dataType.simpleString() for key in keys}
        for side in (df, reference)
    )
    casts = {
        key: col(key).try_cast(expected[key])
        for key in keys
        if actual[key] != expected[key]
    }
    return df.withColumns(casts) if casts else df


def filter_by_keys(rows: DataFrame, column: str, keys: DataFrame | None) -> DataFrame:
    """Return the rows whose ``column`` is in the single-column table ``keys``, or all rows if ``keys`` is None."""
    return (
        rows
        if keys is None
        else skew_join(rows, keys.toDF(column), column, "left_semi")
    )


def single_key_table(spark: SparkSession, key: int | str | None) -> DataFrame | None:
    """Wrap a key in a one-row table for :func:`filter_by_keys`. None, meaning all keys, is passed through."""
    return None if key is None else spark.range(1).select(lit(key).alias("key"))


def filter_by_key(rows: DataFrame, column: str, key: int | str | None) -> DataFrame:
    """Filter to one key with a predicate that is pushed down to the scan, or return all rows if ``key`` is None."""
    return rows if key is None else rows.where(col(column) == key)


def with_summary(
    rows: DataFrame, summary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each group's summary columns to its rows. Without ``group_cols``, add the single summary row to all rows."""
    if group_cols:
        return skew_join(rows, summary, group_cols)
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


@dataclass(frozen=True)
class JoinSize:
    """Input and output row counts of a many-to-many join, and the maximum rows per key on each side."""

    left_rows: int
    right_rows: int
    pairs: float
    widest_left: int
    widest_right: int


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    key_id = xxhash64(*keys).alias("_key_id")
    tagged_keys = left.select(key_id, lit(True).alias("is_left")).union(
        right.select(key_id, lit(False))
    )
    return tagged_keys.groupBy("_key_id").agg(
        count_if("is_left").alias("_n_left"),
        count_if(~col("is_left")).alias("_n_right"),
    )


def _pair_count_per_key() -> Column:
    return col("_n_left").cast("double") * col("_n_right")


def measure_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> JoinSize:
    """Compute the size of an inner join from per-key row counts, without running the join."""
    totals = _count_rows_per_key(left, right, _as_list(on)).agg(
        F.sum("_n_left"),
        F.sum("_n_right"),
        F.sum(_pair_count_per_key()),
        F.max("_n_left"),
        F.max("_n_right"),
    )
    return JoinSize(*(total or 0 for total in totals.first()))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    size: JoinSize | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join with tasks balanced by output row count.

    AQE considers only a join's input bytes, so it misses a key whose few thousand rows produce millions
    of pairs. Such a key is salted on both sides into a grid of tiles with about ``TILE_SIDE`` rows per
    side. Each pair is produced by exactly one tile, and the number of tasks scales with the number of pairs.

    Both inputs are read more than once, so they should be staged or cheap to recompute. Pass ``size`` to
    save one scan if the join has already been measured.
    """
    left, right, keys = _tile_join_inputs(
        left, right, _as_list(on), size or measure_join(left, right, on)
    )
    return left.join(right.hint("merge"), keys).drop("_left_tile", "_right_tile")


def tiled_groups(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], size: JoinSize
) -> PandasCogroupedOps:
    """Cogroup the inputs by the tiles of :func:`tiled_join`, for tasks that keep only a few pairs per tile."""
    left, right, keys = _tile_join_inputs(left, right, _as_list(on), size)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _tile_join_inputs(
    left: DataFrame, right: DataFrame, keys: list[str], size: JoinSize
) -> tuple[DataFrame, DataFrame, list]:
    """Repartition both inputs by tile and return them with the key columns that identify a tile."""
    if max(size.widest_left, size.widest_right) > TILE_SIDE:
        hot_keys = (
            _count_rows_per_key(left, right, keys)
            .where(greatest("_n_left", "_n_right") > TILE_SIDE)
            .orderBy(
                (_pair_count_per_key() + col("_n_left") + col("_n_right")).desc(),
                "_key_id",
            )
            .limit(MAX_TILED_KEYS)
        )
        left = _replicate_to_tiles(left, keys, hot_keys, own="left", other="right")
        right = _replicate_to_tiles(right, keys, hot_keys, own="right", other="left")
        keys = [*keys, "_left_tile", "_right_tile"]
    target_partitions = math.ceil(
        (size.pairs + size.left_rows + size.right_rows) / ROWS_PER_TASK
    )
    n_partitions = min(
        max(target_partitions, left.sparkSession.sparkContext.defaultParallelism),
        MAX_TASKS,
    )
    return (
        left.repartition(n_partitions, *keys),
        right.repartition(n_partitions, *keys),
        keys,
    )


def _replicate_to_tiles(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row into a salt bucket on its own side and replicate it for every bucket on the other side."""

    def bucket_count(side: str) -> Column:
        return greatest(ceil(col(f"_n_{side}") / TILE_SIDE), lit(1))

    with_counts = df.withColumn("_key_id", xxhash64(*keys)).join(
        broadcast(hot_keys), "_key_id", "left"
    )
    return with_counts.select(
        *df.columns,
        pmod(xxhash64(*df.columns), bucket_count(own)).alias(f"_{own}_tile"),
        explode(sequence(lit(0).cast("bigint"), bucket_count(other) - 1)).alias(
            f"_{other}_tile"
        ),
    )
