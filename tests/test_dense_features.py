"""Tests for converting sparse records to dense feature vectors for a given list of items."""

import math

import pytest

from affinity.stays.features import feature_values
from tests.helpers import create_df

RECORDS = [
    None,
    [],
    [("7", 1.5), ("unknown", 9.0), ("3", math.inf), ("5", None)],
    [("7", None), (None, 4.0), ("7", 2.0), ("3", 6.0), ("3", 8.0)],
    [(str(item), -float(item)) for item in range(500)],
]


@pytest.mark.parametrize("n_items", [0, 400])
def test_feature_values_follow_item_order_and_use_first_entry(spark, n_items):
    fill_values = {str(item * 37 % 400): item + 0.5 for item in range(n_items)}
    entries = [
        record and [{"itemid": item, "valuenum": value} for item, value in record]
        for record in RECORDS
    ]
    schema = "features array<struct<itemid: string, valuenum: double>>, cgid_flag int"
    rows = (
        create_df(spark, [(features, 1) for features in entries], schema)
        .select(feature_values(fill_values))
        .collect()
    )
    for record, (values,) in zip(RECORDS, rows, strict=True):
        first_values = dict(reversed(record or []))
        valid_values = {
            item: value
            for item, value in first_values.items()
            if value is not None and math.isfinite(value)
        }
        assert values == [
            valid_values.get(item, default) for item, default in fill_values.items()
        ] + [1.0]
