"""Helpers for building array expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, transform


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Build a small DataFrame. Unlike ``createDataFrame``, it starts no Python worker and Spark knows its size."""
    return spark.range(1, numPartitions=1).select(
        inline(constant_array(rows, f"struct<{schema}>"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Without this, the optimizer inlines a column into the lambda that uses it, so it is recomputed for every element.
    """
    return transform(array(value), body)[0]
