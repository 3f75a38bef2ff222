"""Numeric expressions that safely handle nulls, NaN, infinities and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    rint,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

SCORE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Check finiteness: false for infinities and NaN (which Spark sorts above infinity), null for null input."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, and return a double.

    Equivalent to ``round(value)``, but avoids its slow per-row conversion through a decimal string.
    """
    nearest_even = rint(value)
    return when(
        F.abs(value - nearest_even) == 0.5, value + signum(value) * 0.5
    ).otherwise(nearest_even)


def to_bigint(value: Column) -> Column:
    """Cast an integer-valued double to bigint, returning null if it is out of range."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def score_sort_key(score: str) -> Column:
    """Build a sort key with nine-decimal precision, so scores that differ only by summation order tie."""
    return floor(col(score) * 10.0**SCORE_DECIMALS + 0.5)


def deterministic_uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the column values and the seed to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across task retries, reruns and repartitioning.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53
