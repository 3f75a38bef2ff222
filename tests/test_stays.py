"""Test the length-of-stay jobs against exact results where possible, and trained models by held-out accuracy."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from affinity.charts import queries as chart_queries
from affinity.sources.tables import read_table
from affinity.stays import features, queries, sql
from tests import awkward_data
from tests.helpers import assert_same_rows, relative_mae, fetch_sql_rows


def compute_expected_features_and_labels(data_dir):
    """Return the unscaled features, min-max scaled features and labels, each indexed by stay."""
    columns = ["hadm_id", "itemid", "value", "imputed", "los", "cgid_flag"]
    long_pdf = pd.DataFrame(
        fetch_sql_rows(data_dir, sql.FEATURE_MATRIX), columns=columns
    )
    stays_pdf = long_pdf.groupby("hadm_id").first()
    unscaled_pdf = long_pdf.pivot(
        index="hadm_id", columns="itemid", values="value"
    ).assign(cgid_flag=stays_pdf.cgid_flag)
    ranges = unscaled_pdf.max() - unscaled_pdf.min()
    return (
        unscaled_pdf,
        ((unscaled_pdf - unscaled_pdf.min()) / ranges.where(ranges >= 1e-9)).fillna(
            0.5
        ),
        stays_pdf.los,
    )


def compute_split_error_ratio(rows, split):
    return relative_mae((row.los, row.prediction) for row in rows if row.split == split)


def test_wide_feature_matrix(spark, awkward_dir):
    unscaled_pdf, _, los = compute_expected_features_and_labels(awkward_dir)
    wide_df = queries.feature_matrix_wide(spark, awkward_dir)
    assert wide_df.columns == [
        "hadm_id",
        *(f"item_{item}" for item in sorted(awkward_data.ITEMS)),
        "cgid_flag",
        "los",
    ]
    assert_same_rows(wide_df, unscaled_pdf.assign(los=los).itertuples())


def test_wide_feature_matrix_raises_when_max_features_is_exceeded(spark, awkward_dir):
    with pytest.raises(ValueError, match="too many"):
        queries.feature_matrix_wide(
            spark, awkward_dir, max_features=len(awkward_data.ITEMS) - 1
        )


def test_cross_validation(spark, medium_dir):
    rows = queries.los_cross_validate(spark, medium_dir, folds=4).collect()
    assert_same_rows(
        [(row.hadm_id, row.los) for row in rows],
        compute_expected_features_and_labels(medium_dir)[2].items(),
    )
    assert relative_mae((row.los, row.prediction) for row in rows) < 0.85
    for fold in range(4):
        errors = np.array(
            [row.los - row.prediction for row in rows if row.fold == fold]
        )
        expected = (math.sqrt(np.mean(errors**2)), np.mean(abs(errors)))
        assert_same_rows({row[4:] for row in rows if row.fold == fold}, [expected])


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_feature_weights_match_closed_form_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, scaled_pdf, los = compute_expected_features_and_labels(data_dir)
    centred = (scaled_pdf - scaled_pdf.mean()).to_numpy()
    gram = centred.T @ centred / len(los) + 0.001 * np.eye(scaled_pdf.shape[1])
    coefficients = np.linalg.solve(gram, centred.T @ los.to_numpy() / len(los))
    expected = dict(zip(scaled_pdf.columns, coefficients, strict=True)) | {
        "intercept": los.mean() - scaled_pdf.mean() @ coefficients
    }

    weights = dict(queries.los_feature_weights(spark, data_dir).collect())
    assert weights == pytest.approx(expected, abs=1e-7)
    assert {
        weights[name] for name in scaled_pdf if scaled_pdf[name].nunique() == 1
    } == {0.0}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_item_percentiles_are_within_rank_error_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sorted_values_sql = "SELECT itemid, list(valuenum ORDER BY valuenum) FROM chart_events WHERE isfinite(valuenum) GROUP BY 1"
    values_by_item = dict(fetch_sql_rows(data_dir, sorted_values_sql))
    rows = chart_queries.item_value_quantiles_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (item, len(values), values[0], values[-1])
            for item, values in values_by_item.items()
        ],
    )
    for item, n, _, _, *percentiles in rows:
        for quantile, estimate in zip((0.01, 0.5, 0.99), percentiles, strict=True):
            ranks = (
                rank
                for rank, value in enumerate(values_by_item[item], start=1)
                if value == estimate
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1
