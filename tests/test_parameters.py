"""Test that querying a single tag, movie or account matches filtering the full result."""

import pytest

from affinity.cli import QUERIES
from tests.helpers import assert_same_rows, fetch_sql_rows
from tests.test_queries_against_sql import STATEMENTS


@pytest.mark.parametrize(
    ("name", "parameter", "k"),
    [
        ("recommend_by_tag", "tag", 2),
        ("recommend_tags", "movie_id", 2),
        ("recommend_by_similarity", "movie_id", 2),
        ("recommend_by_user", "user_id", 2),
        ("recommend_from_liked_movies", "user_id", 2),
        ("user_neighbours", "user_id", 2),
        ("movie_neighbours", "movie_id", None),
        ("most_significant_doc", "word", None),
        ("recommend_follow_by_followed", "user_id", None),
        ("recommend_follow_by_followers", "user_id", None),
        ("follow_paths_of_similar", "target_id", None),
    ],
)
def test_single_key_query_matches_filtered_result(
    spark, awkward_dir, name, parameter, k
):
    all_rows = fetch_sql_rows(awkward_dir, STATEMENTS[name])
    key = min(row[0] for row in all_rows)
    actual = QUERIES[name](
        spark, awkward_dir, **{parameter: key}, **({"k": k} if k else {})
    )
    assert_same_rows(
        actual,
        [row for row in all_rows if row[0] == key and (k is None or row[1] <= k)],
    )


def test_unknown_key_returns_no_rows(spark, awkward_dir):
    assert QUERIES["recommend_tags"](spark, awkward_dir, movie_id=123_456).isEmpty()
    assert QUERIES["patient_slice"](spark, awkward_dir, subject_id=123_456).isEmpty()


def test_text_query_matches_saved_search(spark, awkward_dir):
    expected = [
        row[1:]
        for row in fetch_sql_rows(awkward_dir, STATEMENTS["recommend_by_tags"])
        if row[0] == 1
    ]
    assert expected
    assert_same_rows(
        QUERIES["recommend_by_tags"](spark, awkward_dir, text="bee bee").drop(
            "search_id"
        ),
        expected,
    )


def test_top_rated_without_limit(spark, medium_dir):
    unlimited_sql = (
        STATEMENTS["top_rated_movies"]
        .replace("QUALIFY rank <= 20", "")
        .replace("num > 20", "num > 3")
    )
    ranked = QUERIES["top_rated_movies"](spark, medium_dir, more_than=3, k=None)
    assert_same_rows(ranked, fetch_sql_rows(medium_dir, unlimited_sql))
