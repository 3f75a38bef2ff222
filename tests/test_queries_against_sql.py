"""Compare each query that has a SQL equivalent with that reference, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from affinity.catalog import sql as catalog_sql
from affinity.charts import sql as chart_sql
from affinity.cli import QUERIES
from affinity.documents import sql as document_sql
from affinity.follows import sql as follow_sql
from affinity.stays import sql as stay_sql
from affinity.streaming import sql as stream_sql
from tests.helpers import assert_matches_sql, check_concurrently

STATEMENTS = {
    name.lower(): statement
    for module in (
        catalog_sql,
        document_sql,
        follow_sql,
        chart_sql,
        stay_sql,
        stream_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in QUERIES
}

SPLITTING_QUERIES = [
    "document_search",
    "follow_paths_of_similar",
    "recommend_by_similarity",
    "recommend_by_user",
    "recommend_follow_by_followed",
    "recommend_follow_by_followers",
    "recommend_from_liked_movies",
    "recommend_tags",
    "similar_movie_groups",
    "similar_tags",
    "similar_users_strong",
    "stream_similar_movies",
    "tag_counts",
    "tag_neighbours",
    "user_neighbours",
    "values_per_time",
]

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently, since running them serially would leave most cores idle."""
    data_dirs = {
        folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES
    }

    def compare(name, folder):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[folder]), data_dirs[folder], STATEMENTS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["folder"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.usefixtures("cluster_like", "packed_products")
def test_large_data_code_paths_match_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("affinity.plans.joins.TILE_SIDE", 25)
    monkeypatch.setattr("affinity.operators.jaccard.hubs.HUB_HOLDERS", 9)
    monkeypatch.setattr("affinity.operators.jaccard.hubs.MAX_HUBS", 15)
    monkeypatch.setattr("affinity.operators.search.pruning.PRUNE_ABOVE", 0)
    monkeypatch.setattr("affinity.follows.recommend.FIRST_DEPTH", 2)

    def check(name):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, STATEMENTS[name]
        )

    check_concurrently(check, SPLITTING_QUERIES)
