"""Test ranking, row numbering and histograms."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when
from affinity.operators.histogram import rice_bin_count, rice_histogram
from affinity.operators.ranking import number_rows, top_k
from tests.helpers import assert_same_rows, get_final_plan, create_df


@pytest.mark.parametrize("k", [1, 3, 1200, None])
@pytest.mark.parametrize("per", [(), ("odd",)])
def test_top_k_supports_small_large_and_unlimited_k(spark, k, per):
    df = spark.range(3000).withColumn("odd", col("id") % 2)
    expected = [(n, n % 2, (2999 - n) // (2 if per else 1) + 1) for n in range(3000)]
    assert_same_rows(
        top_k(df, [desc("id")], k, per),
        [row for row in expected if row[2] <= (k or math.inf)],
    )


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("odd", col("id") % 2), ["id"], 3, ["odd"]
    )
    assert "3, Partial" in get_final_plan(top_df)


def test_top_k_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spark.range(1), ["id"], 0)


def test_number_rows_distributes_duplicates_across_tasks(spark, cluster_like):
    is_duplicate = col("id") % 2 == 0
    df = spark.range(8000, numPartitions=16).select(
        when(is_duplicate, 3).otherwise(col("id") % 7).alias("group"),
        when(~is_duplicate, col("id")).alias("value"),
    )
    numbered = number_rows(df, ["value"], per=["group"])

    group_counts, expected = Counter(), []
    for group, value in sorted(
        df.collect(), key=lambda row: (row.group, row.value or 0)
    ):
        group_counts[group] += 1
        expected.append((group, value, group_counts[group]))
    assert_same_rows(numbered, expected)
    assert (
        max(spark.read.parquet(file).count() for file in numbered.inputFiles()) < 2000
    )


def test_rice_rule_is_exact_near_perfect_cubes(spark):
    sizes = [1, 2, 26, 27, 28, 1000, 1001, 10**15, 10**15 + 1]
    bins = (
        create_df(spark, [(n,) for n in sizes], "n bigint")
        .select("n", rice_bin_count(col("n")))
        .collect()
    )
    assert all((k - 1) ** 3 < 8 * n <= k**3 for n, k in bins)


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    df = create_df(
        spark, [("a", 0), ("a", 1), ("a", 90), ("b", 5), ("b", 5)], "g string, v bigint"
    )
    bins = rice_histogram(df, "v", ["g"]).select("g", "bin", "n")
    assert_same_rows(bins, [("a", 0, 2), ("a", 1, 0), ("a", 2, 1), ("b", 0, 2)])
