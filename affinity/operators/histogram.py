"""Equal-width histograms whose number of bins follows the Rice rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    cbrt,
    col,
    count,
    explode_outer,
    floor,
    least,
    lit,
    rint,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType

from affinity.plans.joins import with_summary
from affinity.plans.staging import stage


def rice_bin_count(n_values: Column) -> Column:
    """Return the smallest ``k`` with ``k^3 >= 8 * n``, checked in integers because cube roots are inexact."""
    rounded_root = rint(cbrt(8 * n_values)).cast("bigint")
    return rounded_root + (
        rounded_root * rounded_root * rounded_root < 8 * n_values
    ).cast("bigint")


def rice_histogram(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Compute a histogram of finite values per group as ``(*group_by, bin, low, high, bins, n)``, including empty bins.

    ``low`` and ``high`` are the group's minimum and maximum, and ``bins`` is its bin count, which is 1 if all values
    are equal. Integers are binned exactly, other numbers in double precision.

    With ``few_groups``, the per-group statistics are staged first. Spark then knows at planning time that they can be
    broadcast, which avoids shuffling the values.
    """
    values = df.select(*group_by, col(value_col).alias("value"))
    for key in group_by:
        values = values.filter(col(key).isNotNull())
    bins = (
        when(F.min("value") == F.max("value"), 1)
        .otherwise(rice_bin_count(count("*")))
        .cast("int")
    )
    stats = values.groupBy(*group_by).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), bins.alias("bins")
    )
    if few_groups:
        stats = stage(stats)

    scaled_offset = (col("value") - col("low")) * col("bins")
    value_range = col("high") - col("low")
    is_integral = isinstance(values.schema["value"].dataType, IntegralType)
    index = (
        call_function("div", scaled_offset, value_range)
        if is_integral
        else floor(scaled_offset / value_range)
    )
    bin_index = (
        when(col("bins") == 1, 0).otherwise(least(index, col("bins") - 1)).cast("int")
    )

    stats_cols = [*group_by, "low", "high", "bins"]
    binned = with_summary(values, stats, group_by).select(
        *stats_cols, bin_index.alias("bin"), lit(1).alias("n")
    )
    # A plain explode would add a filter to this branch and stop Spark from reusing the shuffle for the statistics.
    all_bins = explode_outer(when(col("bins") > 0, sequence(lit(0), col("bins") - 1)))
    zero_counts = stats.select(
        *stats_cols, all_bins.alias("bin"), lit(0).alias("n")
    ).filter(col("bin").isNotNull())
    return (
        binned.unionByName(zero_counts)
        .groupBy(*group_by, "bin", "low", "high", "bins")
        .agg(F.sum("n").alias("n"))
    )


def bin_edges(unit: float = 1) -> list[Column]:
    """Return the bin edges ``lo`` and ``hi`` for a :func:`rice_histogram` row, in multiples of ``unit``."""

    def compute_edge(bin_index: Column) -> Column:
        return (
            col("low") + bin_index * (col("high") - col("low")) / col("bins")
        ) / unit

    return [
        compute_edge(col("bin")).alias("lo"),
        compute_edge(col("bin") + 1).alias("hi"),
    ]
