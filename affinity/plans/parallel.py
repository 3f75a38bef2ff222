"""Parallelism helpers: repartitioning small inputs, distributing groups evenly and running actions concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from affinity.files import get_file_size, list_input_files

SPLIT_BYTES = 128 * 2**20
MAX_CONCURRENT_ACTIONS = 8
SHARES_PER_TASK = 4
MAX_TASKS = 200_000

Result = TypeVar("Result")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few input splits to use all cores. Large inputs are returned unchanged.

    Intended for scans followed by expensive per-row work, such as parsing or tokenizing.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = list_input_files(df, cores)
    if (
        0 < len(files) < cores
        and sum(get_file_size(spark, file) for file in files) < cores * SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def group_evenly(rows: DataFrame, share: Column, shares: int) -> GroupedData:
    """Group rows by the bucket ID ``share`` (0 to ``shares - 1``), distributing groups evenly across partitions.

    Hash partitioning so few groups would leave some partitions with several and others empty.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(shares, max(cores, shares // SHARES_PER_TASK), MAX_TASKS)
    return (
        rows.withColumn("share", share.cast("int"))
        .repartitionById(n_partitions, "share")
        .groupBy("share")
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors need not import the module."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
