"""Summary tables for tags, ratings and users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from affinity.catalog.similarity import get_seen_movies
from affinity.functions.numeric import finite, is_finite, score_sort_key
from affinity.functions.text import contains_any
from affinity.operators.ranking import number_rows, top_k


def tag_counts(tags: DataFrame) -> DataFrame:
    """Return the count ``n`` of each untokenized tag and its row number ``seq`` in case-insensitive order."""
    counts = (
        tags.filter(col("tag").isNotNull()).groupBy("tag").agg(count("*").alias("n"))
    )
    return number_rows(
        counts.withColumn("folded", lower("tag")), ["folded", "tag"]
    ).drop("folded")


def compute_tag_profile(tags: DataFrame) -> DataFrame:
    """Return the usage count, distinct movies and latest timestamp of each untokenized tag.

    Pre-aggregates by movie, so each movie id is collected only once regardless of how often the tag was applied.
    """
    per_movie = (
        tags.filter(col("tag").isNotNull())
        .groupBy("tag", "movie_id")
        .agg(count("*").alias("n"), F.max("tagged_at").alias("tagged_at"))
    )
    return per_movie.groupBy("tag").agg(
        F.sum("n").alias("n"),
        sort_array(collect_list("movie_id")).alias("movie_ids"),
        F.max("tagged_at").alias("last_tagged_at"),
    )


def compute_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return the count, mean, min and max of the finite ratings for each movie in ``ratings``."""
    rating = finite(col("rating"))
    return ratings.groupBy("movie_id").agg(
        count(rating).alias("num"),
        avg(rating).alias("avg_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )


def get_top_rated_movies(
    movies: DataFrame, ratings: DataFrame, count_threshold: int, k: int | None = None
) -> DataFrame:
    """Rank movies with more than ``count_threshold`` ratings by mean rating, limited to the top ``k`` if given."""
    candidates = (
        compute_rating_stats(ratings)
        .filter(col("num") > count_threshold)
        .join(movies, "movie_id")
    )
    top_movies = top_k(candidates, [score_sort_key("avg_rating").desc(), "movie_id"], k)
    return top_movies.select("rank", "movie_id", "title", "num", "avg_rating")


def filter_movies_by_keywords(
    movies: DataFrame,
    tags: DataFrame,
    tag_keywords: Sequence[str],
    title_keywords: Sequence[str] = (),
) -> DataFrame:
    """Return movies with a tag containing any of ``tag_keywords`` or a title containing any of ``title_keywords``.

    Multiple matches do not duplicate a movie.
    """
    tag_matches = tags.filter(contains_any(col("tag"), tag_keywords)).select(
        "movie_id", lit(True).alias("tagged")
    )
    flagged = movies.join(tag_matches.distinct(), "movie_id", "left")
    return flagged.filter(
        col("tagged") | contains_any(col("title"), title_keywords)
    ).select("movie_id", "title")


def build_rating_lists(ratings: DataFrame) -> DataFrame:
    """Collect each user's finite ratings into two parallel arrays, sorted by movie and rating.

    A user's entire history goes into one row. Use :func:`paginate_ratings` if that row could be too large.
    """
    return _aggregate_rating_arrays(
        ratings.filter(is_finite(col("rating"))), ["user_id"]
    )


def paginate_ratings(ratings: DataFrame, page_size: int) -> DataFrame:
    """Return the arrays of :func:`build_rating_lists` in zero-indexed pages to bound row and task size."""
    if page_size < 1:
        raise ValueError(f"the page size must be at least 1, not {page_size}")
    numbered = number_rows(
        ratings.filter(is_finite(col("rating"))),
        ["movie_id", "rating"],
        per=["user_id"],
    )
    return _aggregate_rating_arrays(
        numbered.withColumn("page", floor((col("seq") - 1) / page_size)),
        ["user_id", "page"],
    )


def _aggregate_rating_arrays(ratings: DataFrame, group_cols: list[str]) -> DataFrame:
    history = sort_array(collect_list(struct("movie_id", "rating"))).alias("history")
    aggregated = ratings.groupBy(*group_cols).agg(history)
    return aggregated.select(
        *group_cols,
        col("history.movie_id").alias("movie_ids"),
        col("history.rating").alias("ratings"),
    )


def build_seen_movie_lists(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Collect each user's distinct movies into three arrays: rated or tagged, rated and tagged, and tagged only."""

    def collect_movie_ids(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("movie_id"))))

    is_rated = col("rated")
    is_tagged = col("tagged")
    per_user = get_seen_movies(ratings, tags).groupBy("user_id")
    return per_user.agg(
        collect_movie_ids(is_rated | is_tagged).alias("seen"),
        collect_movie_ids(is_rated & is_tagged).alias("rated_and_tagged"),
        collect_movie_ids(~is_rated & is_tagged).alias("tagged_only"),
    )
