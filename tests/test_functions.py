"""Tests for column expressions against hand-computed values and Python's standard library."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from affinity.functions import csv_fields, numeric, text, times
from tests.helpers import create_df


def apply(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert apply(spark, function, cases, data_type) == list(cases.values())


def fields_of(line):
    return transform(csv_fields.split_fields(line), csv_fields.as_text)


def test_split_tag_collapses_consecutive_separators(spark):
    cases = {
        "Sci-Fi, DARK": ["sci", "fi", "dark"],
        "(x)": ["", "x", ""],
        "": [""],
        "a_b\\c=d": ["a_b\\c=d"],
        "É" + text.TAG_SEPARATORS + "Ж": ["é", "ж"],
        None: None,
    }
    assert_function_outputs(spark, text.split_tag, cases)


def test_split_title_strips_year_only_after_space(spark):
    cases = {
        "Ab, cd (1999)": ["Ab,", "cd"],
        "Ab(1999)": ["Ab(1999)"],
        "Ab (1999-)": ["Ab", "(1999-)"],
        "A (2001)B  C ": ["A", "B", "C"],
        " (1999)": [],
    }
    assert_function_outputs(spark, text.split_title, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é🎬\t'), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    ),
    st.booleans(),
)
def test_csv_lines_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    parsed = apply(spark, fields_of, buffer.getvalue().splitlines())
    assert parsed == [[field or None for field in record] for record in records]


def test_malformed_quoting_returns_null(spark):
    assert_function_outputs(
        spark,
        fields_of,
        dict.fromkeys(['"a', 'a"b', '"a"b,c', ' "a"', '"a" ', '"""', 'a,"b""']),
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert apply(spark, fields_of, ['1,"' + 'x,""' * 100_000 + '"']) == [
        ["1", 'x,"' * 100_000]
    ]


def test_parsers_accept_only_documented_formats(spark):
    ids = {"007": 7, "9" * 18: 10**18 - 1}
    assert_function_outputs(
        spark,
        csv_fields.as_id,
        ids | dict.fromkeys(["9" * 19, "-1", " 1", "1\n", "１"]),
    )
    numbers = {"4": 4.0, "-0.5": -0.5, ".5": 0.5, "3.": 3.0, "1e2": 100.0}
    assert_function_outputs(
        spark,
        csv_fields.as_number,
        numbers | dict.fromkeys(["NaN", "Infinity", ".", "1e", "1d", "0x1p3", " 1"]),
    )
    invalid_times = [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
    ]
    assert_function_outputs(
        spark,
        csv_fields.as_time,
        dict.fromkeys([*invalid_times, "2023-1-1 00:00:00", "2023-01-01"]),
    )
    assert_function_outputs(
        spark, csv_fields.as_time, {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    )


def test_halves_round_away_from_zero(spark):
    cases = {
        0.5: 1.0,
        2.5: 3.0,
        -2.5: -3.0,
        0.49999999999999994: 0.0,
        2.0**52 + 1: 2.0**52 + 1,
        math.inf: math.inf,
    }
    assert_function_outputs(spark, numeric.round_half_away, cases, "double")


def test_to_bigint_returns_null_on_overflow_or_nan(spark):
    assert_function_outputs(
        spark,
        numeric.to_bigint,
        {-(2.0**63): -(2**63), 2.0**63: None, math.nan: None, 3.0: 3},
        "double",
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            times.floor_hour,
            [
                datetime(2021, 3, 14, 2),
                datetime(1969, 12, 31, 23),
                datetime(1970, 1, 2),
            ],
        ),
        (
            times.ceil_hour,
            [datetime(2021, 3, 14, 3), datetime(1970, 1, 1), datetime(1970, 1, 2)],
        ),
        (times.epoch_seconds, [1615689000, -1, 86400]),
        (times.date_label, ["2021-03-14", "1969-12-31", "1970-01-02"]),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, expected):
    timestamps = ["2021-03-14 02:30:00", "1969-12-31 23:59:59", "1970-01-02 00:00:00"]
    assert (
        apply(spark, lambda value: function(csv_fields.as_time(value)), timestamps)
        == expected
    )
