"""Check physical plans for problems that would not affect results or run time on small tables."""

import re

import pytest

from affinity.cli import QUERIES
from affinity.documents import scoring
from tests.helpers import get_final_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


@pytest.fixture
def plan_of(spark, small_dir, cluster_like, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name, **options: get_final_plan(
        QUERIES[name](spark, small_dir, **options)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("length_of_stay", {"hadm_id", "charttime"}),
        (
            "first_day_summary",
            {"row_id", "subject_id", "itemid", "charttime", "valuenum"},
        ),
        ("user_seen_movies", {"user_id", "movie_id"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


def test_filters_are_pushed_down(plan_of):
    assert "StringContains(tag,christmas)" in plan_of("title_or_tagged_movies")
    assert "EqualTo(subject_id,7)" in plan_of("patient_slice", subject_id=7)


@pytest.mark.parametrize(
    "name", ["first_window_events", "first_value_per_item", "caregiver_item_quantity"]
)
def test_patient_event_queries_avoid_window_functions(plan_of, name):
    assert "Window" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["los_histogram", "item_count_histogram", "stacked_daily_items", "mutual_follows"],
)
def test_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(("broadcast_bytes", "shuffle_joins"), [(2**25, 0), (2**14, 1)])
def test_document_tfidf_scans_twice_and_broadcasts_frequent_words(
    plan_of, monkeypatch, broadcast_bytes, shuffle_joins
):
    staged_plans, original_stage = [], scoring.stage
    monkeypatch.setattr(
        scoring,
        "stage",
        lambda df: staged_plans.append(get_final_plan(df)) or original_stage(df),
    )
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", broadcast_bytes)
    plan = plan_of("document_tfidf")
    assert "".join([plan, *staged_plans]).count("documents.parquet") == 2
    assert "ShuffledHashJoin" not in plan
    assert (
        plan.count("SortMergeJoin")
        == len(re.findall("BroadcastHashJoin.*LeftAnti", plan))
        == shuffle_joins
    )
