"""Recommendations from a similarity table precomputed by a batch or streaming job.

The table has one row per unordered pair: the two entity ids first, plus ``i`` (intersection size) and ``ji`` (Jaccard
index). A single-id query filters the table scan and writes nothing. Results match the recommenders that use raw data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    log2,
    min_by,
    struct,
)

from affinity.catalog.recommend import find_top_unseen_movie, count_token_users
from affinity.catalog.similarity import get_seen_movies
from affinity.functions.numeric import is_finite
from affinity.operators.ranking import top_k
from affinity.operators.search.matching import score_all_matches, rank_matches
from affinity.operators.search.pruning import leading_matches
from affinity.plans.joins import MAX_BROADCAST_ROWS, filter_by_key, skew_join
from affinity.plans.staging import stage

BANDS_PER_DOUBLING = 2
"""Resolution of the per-user neighbour histogram, in buckets per doubling of the Jaccard index."""


def get_neighbours(pairs: DataFrame, key: int | str | None = None) -> DataFrame:
    """Return each pair in both directions as ``(a, b, i, ji)``, filtered to ``a == key`` if a key is given."""
    left_col, right_col = pairs.columns[:2]
    if key is not None:
        pairs = pairs.filter((col(left_col) == key) | (col(right_col) == key))
    directions = (
        struct(col(a).alias("a"), col(b).alias("b"))
        for a, b in ((left_col, right_col), (right_col, left_col))
    )
    return filter_by_key(pairs.select(inline(array(*directions)), "i", "ji"), "a", key)


def recommend_by_similar_movies(
    pairs: DataFrame, movies: DataFrame, movie_id: int | None = None, k: int = 10
) -> DataFrame:
    """Return the ``k`` most similar movies present in ``movies``, for one movie or for every movie."""
    neighbours_with_titles = skew_join(
        get_neighbours(pairs, movie_id), movies.withColumnRenamed("movie_id", "b"), "b"
    )
    top_neighbours = _top_k_neighbours(neighbours_with_titles, k).select(
        "a", "rank", "b", "title", "ji"
    )
    return top_neighbours.toDF("movie_id", "rank", "similar_id", "title", "ji")


def recommend_new_tags(
    pairs: DataFrame, tags: DataFrame, movie_id: int | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` new tokens most similar to a movie's existing tokens, for one movie or for every movie."""
    token_similarities = (
        get_neighbours(pairs).select("a", "b", "ji").toDF("term", "target", "score")
    )
    query_terms = count_token_users(filter_by_key(tags, "movie_id", movie_id)).toDF(
        "query", "term", "weight"
    )
    query_terms = stage(query_terms) if movie_id is None else query_terms
    existing_tokens = query_terms.select("query", col("term").alias("target"))
    if movie_id is None:
        top_matches = leading_matches(
            token_similarities, query_terms, k, existing_tokens
        )
    else:
        top_matches = rank_matches(
            score_all_matches(token_similarities, query_terms).join(
                existing_tokens, ["query", "target"], "left_anti"
            ),
            k,
        )
    return top_matches.select("query", "rank", "target", "score").toDF(
        "movie_id", "rank", "token", "sum_ji"
    )


def recommend_by_similar_users(
    pairs: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    user_id: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top-rated unseen movie from each of the ``k`` nearest neighbours with one, for one or all users."""
    seen_movies = get_seen_movies(ratings, tags)
    if user_id is None:
        seen_movies = stage(seen_movies)
        recommendations = find_top_unseen_movie(
            _select_candidate_neighbours(get_neighbours(pairs), seen_movies, k),
            seen_movies,
        )
    else:
        valid_ratings = ratings.filter(is_finite(col("rating"))).select(
            col("user_id").alias("b"), "movie_id", "rating"
        )
        seen_movie_ids = filter_by_key(seen_movies, "user_id", user_id).select(
            "movie_id"
        )
        unseen_ratings = skew_join(
            skew_join(valid_ratings, get_neighbours(pairs, user_id), "b"),
            seen_movie_ids,
            "movie_id",
            "left_anti",
        )
        top_rated_movie = min_by("movie_id", struct(-col("rating"), "movie_id")).alias(
            "movie_id"
        )
        recommendations = unseen_ratings.groupBy("a", "b", "ji").agg(
            top_rated_movie, F.max("rating").alias("rating")
        )
    top_neighbours = _top_k_neighbours(recommendations, k).select(
        "a", "rank", "b", "ji", "movie_id", "rating"
    )
    return top_neighbours.withColumnsRenamed({"a": "user_id", "b": "similar_id"})


def _select_candidate_neighbours(
    neighbours: DataFrame, seen_movies: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest neighbours guaranteed to have an unseen movie, plus any as close that may have one.

    Rows are ``(a, b, ji, known)``, where ``known`` is an upper bound on how many of the movies rated by ``b`` were
    seen by ``a``: at most those that both rated plus those that ``a`` tagged without rating.
    """
    totals = seen_movies.groupBy("user_id").agg(
        count("rating").alias("offers"), count_if(~col("rated")).alias("extra")
    )
    totals = stage(totals)
    neighbours = _prune_neighbours(neighbours, totals, k)
    neighbours = skew_join(
        neighbours,
        totals.select(col("user_id").alias("b"), "offers").filter(col("offers") > 0),
        "b",
    )
    neighbours = skew_join(
        neighbours, totals.select(col("user_id").alias("a"), "extra"), "a"
    )
    neighbours = stage(
        neighbours.withColumn("known", least(col("i") + col("extra"), "offers")).drop(
            "i", "extra"
        )
    )
    is_guaranteed = col("known") < col("offers")
    guaranteed_neighbours = stage(
        _top_k_neighbours(neighbours.filter(is_guaranteed), k)
    )
    thresholds = guaranteed_neighbours.filter(col("rank") == k).select(
        "a", col("ji").alias("floor")
    )
    uncertain_neighbours = skew_join(
        neighbours.filter(~is_guaranteed), thresholds, "a", "left"
    ).filter(col("ji") >= coalesce("floor", lit(0)))
    return guaranteed_neighbours.select("a", "b", "ji", "known").union(
        uncertain_neighbours.select("a", "b", "ji", "known")
    )


def _prune_neighbours(neighbours: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Filter out, during the scan, pairs that rank below ``k`` neighbours guaranteed to have an unseen movie.

    A popular movie makes all of its raters neighbours of each other. To avoid shuffling those pairs, the
    highest-degree users get a similarity threshold from a histogram of their neighbours. Users without a threshold
    keep all their pairs.
    """
    degrees = (
        neighbours.groupBy(col("a").alias("user_id")).count().filter(col("count") > k)
    )
    high_degree_users = (
        degrees.join(totals, "user_id")
        .orderBy(desc("count"), "user_id")
        .limit(MAX_BROADCAST_ROWS)
    )
    high_degree_users = stage(high_degree_users.drop("count"))
    query_users = broadcast(
        high_degree_users.select(col("user_id").alias("a"), "extra")
    )
    candidate_users = broadcast(
        high_degree_users.select(col("user_id").alias("b"), "offers")
    )
    guaranteed_neighbours = (
        neighbours.join(query_users, "a")
        .join(candidate_users, "b")
        .filter(col("i") + col("extra") < col("offers"))
    )
    histogram = guaranteed_neighbours.groupBy(
        "a", floor(BANDS_PER_DOUBLING * log2("ji"))
    )
    histogram = histogram.agg(count("*").alias("n"), F.min("ji").alias("lowest"))
    cumulative_counts = histogram.withColumn(
        "n", F.sum("n").over(Window.partitionBy("a").orderBy(desc("lowest")))
    )
    thresholds = stage(
        cumulative_counts.filter(col("n") >= k)
        .groupBy("a")
        .agg(F.max("lowest").alias("floor"))
    )
    return (
        neighbours.join(broadcast(thresholds), "a", "left")
        .filter(col("ji") >= coalesce("floor", lit(0)))
        .drop("floor")
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, [desc("ji"), "b"], k, per=["a"])
