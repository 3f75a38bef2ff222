"""Test that joins distribute hot keys across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from affinity.plans import joins
from affinity.plans.joins import (
    JoinSize,
    filter_by_keys,
    measure_join,
    single_key_table,
    skew_join,
    tiled_join,
    with_summary,
)
from tests.helpers import assert_same_rows, get_final_plan, create_df


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, cluster_like, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    min_ids = df.groupBy("key").agg(F.min("id").alias("low"))
    plain_join_df, skew_join_df = (
        joined.groupBy("key").agg(F.sum(col("id") - col("low")))
        for joined in (df.join(min_ids, "key"), skew_join(df, min_ids, "key"))
    )
    assert "skew=true" not in get_final_plan(plain_join_df)
    assert "skew=true" in get_final_plan(skew_join_df)
    assert_same_rows(skew_join_df, plain_join_df)


def test_filter_by_keys_handles_different_integer_widths(spark):
    assert_same_rows(
        filter_by_keys(spark.range(5), "id", single_key_table(spark, 3)), [(3,)]
    )
    int_df = spark.range(5).select(col("id").cast("int"))
    assert_same_rows(
        filter_by_keys(int_df, "id", single_key_table(spark, 2**32 + 3)), []
    )


def test_with_summary_avoids_join(spark):
    df = with_summary(spark.range(3), spark.range(3).agg(F.max("id").alias("top")))
    assert "Join" not in get_final_plan(df)
    assert_same_rows(df, [(0, 2), (1, 2), (2, 2)])


@pytest.mark.parametrize("tiled_keys", [1, 100])
def test_tiled_join_returns_each_pair_exactly_once(spark, monkeypatch, tiled_keys):
    monkeypatch.setattr(joins, "TILE_SIDE", 3)
    monkeypatch.setattr(joins, "MAX_TILED_KEYS", tiled_keys)
    left = [
        (key, i // 2)
        for key, n in {"a": 20, "b": 7, "c": 1, "d": 9, None: 5}.items()
        for i in range(n)
    ]
    right = [
        (key, i)
        for key, n in {"a": 11, "b": 2, "c": 8, "e": 9, None: 5}.items()
        for i in range(n)
    ]
    input_dfs = create_df(spark, left, "key string, x bigint"), create_df(
        spark, right, "key string, y bigint"
    )
    expected = [
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if key == right_key and key is not None
    ]
    assert Counter(map(tuple, tiled_join(*input_dfs, "key").collect())) == Counter(
        expected
    )


def test_tiled_join_distributes_single_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 50)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100_000)
    df = spark.range(1000).withColumn("key", (col("id") / 10_000).cast("int"))
    left = df.toDF("x", "key")
    right = df.toDF("y", "key")
    assert measure_join(left, right, "key") == JoinSize(1000, 1000, 1e6, 1000, 1000)
    partition_sizes = count_rows_per_partition(tiled_join(left, right, "key"))
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 200_000
