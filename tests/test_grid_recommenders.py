"""Tests that recommenders match their reference SQL when the similarity search runs on a multi-shard grid."""

import pytest

from affinity.catalog import queries, sql
from affinity.operators.jaccard import hubs
from affinity.operators.search import grid, pruning
from tests.helpers import assert_matches_sql


@pytest.fixture(autouse=True)
def on_a_grid(monkeypatch):
    monkeypatch.setattr(pruning, "GRID_ABOVE", 0)
    monkeypatch.setattr(hubs, "HUB_HOLDERS", 9)
    monkeypatch.setattr(grid, "_pieces_and_shards", lambda *_: (3, 5))
    monkeypatch.setattr(
        pruning,
        "best_matches",
        lambda *_: pytest.fail("the lists were joined to the queries"),
    )


def test_related_movies_by_tags_matches_sql(spark, awkward_dir):
    assert_matches_sql(
        queries.related_movies_by_tags(spark, awkward_dir),
        awkward_dir,
        sql.RELATED_MOVIES_BY_TAGS,
    )


def test_recommend_tags_matches_sql(spark, awkward_dir):
    assert_matches_sql(
        queries.recommend_tags(spark, awkward_dir), awkward_dir, sql.RECOMMEND_TAGS
    )


def test_recommend_from_liked_movies_matches_sql(spark, awkward_dir):
    actual_df = queries.recommend_from_liked_movies(spark, awkward_dir)
    assert_matches_sql(actual_df, awkward_dir, sql.RECOMMEND_FROM_LIKED_MOVIES)
