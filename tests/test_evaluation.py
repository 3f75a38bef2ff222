"""Tests for the popularity rank of a held-out movie."""

from affinity.catalog import evaluation
from tests.helpers import assert_same_rows, create_df


def test_popularity_ranks_skip_held_out_movies_that_cannot_reach_top_k(spark):
    liked = [
        (user, movie, 5.0)
        for movie in range(1, 9)
        for user in range(100, 140 - 4 * movie)
    ]
    ratings_df = create_df(
        spark,
        [*liked, (1, 1, 5.0), (2, 1, 5.0)],
        "user_id bigint, movie_id bigint, rating double",
    )
    held_out_df, tags_df = (
        create_df(spark, rows, "user_id bigint, movie_id bigint")
        for rows in ([(1, 4), (2, 8)], [(1, 2)])
    )
    ranks_df = evaluation._compute_popularity_ranks(
        held_out_df, ratings_df, tags_df, spark.range(1, 9).toDF("movie_id"), k=2
    )
    assert_same_rows(ranks_df, [(1, 4, 2)])
