"""Ranking and row numbering without shuffling an entire table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from affinity.plans.joins import skew_join
from affinity.plans.staging import stage

SortOrder = Sequence[Column | str]

_MAP_SIDE_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def _can_limit_map_side(df: DataFrame, k: int | None) -> bool:
    """Return whether ``k`` is small enough for Spark to limit each group to ``k`` rows before the shuffle."""
    if k is not None and k < 1:
        raise ValueError(f"the number of results must be at least 1, not {k}")
    return k is not None and k <= int(
        df.sparkSession.conf.get(_MAP_SIDE_LIMIT_CONF_KEY)
    )


def top_k(
    df: DataFrame, order: SortOrder, k: int | None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or within each ``per`` group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` rows per group, so a skewed group is never shuffled to one task in full.
    A very large ``k``, or None for all rows, falls back to a range-partitioned sort. ``order`` should break all ties.
    """
    if not _can_limit_map_side(df, k):
        ranked = number_rows(df, order, per, "rank")
        top_rows = ranked if k is None else ranked.filter(col("rank") <= k)
        return top_rows.withColumn("rank", col("rank").cast("int"))
    if not per:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*per).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k) if per else ranked


def number_rows(
    df: DataFrame, order: SortOrder, per: Sequence[str] = (), name: str = "seq"
) -> DataFrame:
    """Add consecutive 1-based row numbers, overall or within each ``per`` group.

    A window would sort each group in a single task. Range partitioning keeps partitions balanced regardless of
    group skew. Even duplicate rows are split up, by their source partition ID.
    """
    sort_keys = [*per, *order]
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "_origin"
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys).select(
        *df.columns,
        spark_partition_id().alias("_slice"),
        monotonically_increasing_id().alias("_place"),
    )
    return add_row_numbers_from_slices(stage(sorted_df), per, name).select(
        *df.columns, name
    )


def add_row_numbers_from_slices(
    sorted_df: DataFrame, per: Sequence[str], name: str
) -> DataFrame:
    """Number staged rows using ordered partition IDs (``_slice``) and consecutive positions within each (``_place``).

    The only window function runs over one summary row per group and partition.
    """
    partition_stats = sorted_df.groupBy(*per, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*per).orderBy("_slice"))
    offsets = partition_stats.select(
        *per, "_slice", (running_count - col("_last")).alias("_shift")
    )
    with_offsets = skew_join(sorted_df, offsets, [*per, "_slice"])
    return with_offsets.withColumn(name, col("_place") + col("_shift")).drop(
        "_slice", "_place", "_shift"
    )
