"""Recommenders that run in batch over all tags, movies or users, or for a single given key."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    collect_list,
    count_distinct,
    desc,
    element_at,
    explode,
    lit,
    min_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from affinity.catalog.relevance import tokenize_tags
from affinity.catalog.similarity import (
    MIN_LIKERS,
    build_movie_liker_sets,
    get_seen_movies,
)
from affinity.functions.numeric import score_sort_key
from affinity.operators.jaccard.index import build_similarity_index
from affinity.operators.jaccard.nearest import (
    nearest_sets,
    nearest_sets_with_unseen_members,
)
from affinity.operators.jaccard.sets import with_set_sizes
from affinity.operators.ranking import number_rows, top_k
from affinity.operators.search.matching import (
    score_all_matches,
    tokenize_queries,
    rank_matches,
    query_from_terms,
)
from affinity.operators.search.pruning import leading_matches
from affinity.plans.joins import (
    filter_by_key,
    filter_by_keys,
    single_key_table,
    skew_join,
)
from affinity.plans.staging import stage

MIN_F_MAX = 10
"""Minimum count of a movie's most frequent token for the movie to be eligible in tag searches."""

MAX_LISTED_MOVIES = 1_000
"""Maximum number of movies in a user history that is collected into a single row."""


def by_tag(
    scores: DataFrame,
    movies: DataFrame,
    tag: str | None = None,
    min_f_max: int = MIN_F_MAX,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` movies per token by ``tfidf_tags`` score, among those with ``f_max >= min_f_max``."""
    candidates = filter_by_key(scores, "token", tag).filter(col("f_max") >= min_f_max)
    sort_keys = [score_sort_key("tf_idf").desc(), "title", "movie_id"]
    top_matches = top_k(
        skew_join(candidates, movies, "movie_id"), sort_keys, k, per=["token"]
    )
    return top_matches.select("token", "rank", "movie_id", "title", "tf_idf")


def recommend_by_search(
    scores: DataFrame,
    movies: DataFrame,
    searches: str | DataFrame,
    min_f_max: int = MIN_F_MAX,
    k: int = 10,
    term: str = "token",
) -> DataFrame:
    """Return the top ``k`` movies per search by TF-IDF summed over its terms. Repeated terms count each time.

    ``searches`` is a ``(search_id, terms)`` DataFrame or a single query string, which gets search ID 0. Terms are
    matched verbatim against the ``scores`` column named by ``term``.
    """
    if isinstance(searches, str):
        query_terms = query_from_terms(scores.sparkSession, searches.split(" "))
    else:
        query_terms = tokenize_queries(searches, "search_id", "terms")
    index = scores.filter(col("f_max") >= min_f_max).select(term, "movie_id", "tf_idf")
    match_scores = score_all_matches(
        index.toDF("term", "target", "score"), query_terms
    ).toDF("search_id", "movie_id", "sum_tf_idf")
    sort_keys = [score_sort_key("sum_tf_idf").desc(), "title", "movie_id"]
    top_matches = top_k(
        skew_join(match_scores, movies, "movie_id"), sort_keys, k, per=["search_id"]
    )
    return top_matches.select("search_id", "rank", "movie_id", "title", "sum_tf_idf")


def recommend_by_similar_movies(
    ratings: DataFrame,
    movies: DataFrame,
    movie_id: int | None = None,
    min_likers: int = MIN_LIKERS,
    k: int = 10,
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours in ``movies`` by the Jaccard index of the users who liked them."""
    liker_sets = build_movie_liker_sets(ratings, min_likers)
    nearest = nearest_sets(
        liker_sets,
        k,
        single_key_table(ratings.sparkSession, movie_id),
        movies.select("movie_id"),
    )
    with_titles = skew_join(nearest, movies.withColumnRenamed("movie_id", "b"), "b")
    return with_titles.select(
        col("a").alias("movie_id"), "rank", col("b").alias("similar_id"), "title", "ji"
    )


def recommend_by_similar_users(
    ratings: DataFrame, tags: DataFrame, user_id: int | None = None, k: int = 10
) -> DataFrame:
    """Recommend the top-rated movie a user has not seen from each of the ``k`` most similar users who have one."""
    seen = stage(get_seen_movies(ratings, tags))
    members = seen.select("user_id", "movie_id", "rated", col("rating").isNotNull())
    members = members.toDF("entity", "member", "held", "offered")
    nearest = nearest_sets_with_unseen_members(
        members, k, single_key_table(ratings.sparkSession, user_id)
    )
    recommendations = find_top_unseen_movie(
        nearest.select("a", "rank", "b", "ji", "known"), seen
    )
    return recommendations.withColumnsRenamed({"a": "user_id", "b": "similar_id"})


def find_top_unseen_movie(pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """For each pair, find the top-rated movie of user ``b`` that user ``a`` has not seen.

    Replaces the ``known`` column with ``movie_id`` and ``rating``. Pairs with no such movie are dropped.

    ``known`` is an upper bound on how many movies of ``b`` user ``a`` has seen, so only the top ``known + 1`` need
    checking. This keeps the cost per pair independent of the size of the neighbour's history.
    """
    heavy_users = stage(
        seen.groupBy("user_id")
        .count()
        .filter(col("count") > MAX_LISTED_MOVIES)
        .select("user_id")
    )
    if heavy_users.isEmpty():
        return _find_top_unseen_with_arrays(pairs, seen)
    pairs = stage(pairs)
    remaining_pairs = skew_join(pairs, heavy_users.toDF("a"), "a", "left_anti")
    heavy_pairs = stage(
        filter_by_keys(pairs, "a", heavy_users).unionByName(
            filter_by_keys(remaining_pairs, "b", heavy_users)
        )
    )
    heavy_pair_users = stage(heavy_pairs.select(explode(array("a", "b"))).distinct())
    array_results = _find_top_unseen_with_arrays(
        pairs, skew_join(seen, heavy_users, "user_id", "left_anti")
    )
    return array_results.unionByName(
        _find_top_unseen_with_rows(
            heavy_pairs, stage(filter_by_keys(seen, "user_id", heavy_pair_users))
        )
    )


def _find_top_unseen_with_arrays(pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """Find the top unseen movie using one row of arrays per pair. Drops pairs with a user missing from ``seen``."""
    candidate = when(
        col("rating").isNotNull(), struct((-col("rating")).alias("negated"), "movie_id")
    )
    agg_exprs = sort_array(collect_list(candidate)).alias("offers"), collect_list(
        "movie_id"
    ).alias("history")
    histories = seen.repartition("user_id").groupBy("user_id").agg(*agg_exprs)
    histories = stage(
        histories.select("user_id", "history", "offers.movie_id", "offers.negated")
    )
    candidates = skew_join(
        pairs, histories.drop("history").withColumnRenamed("user_id", "b"), "b"
    )
    candidates = candidates.withColumns(
        {name: F.slice(name, 1, col("known") + 1) for name in ("movie_id", "negated")}
    )
    joined = skew_join(
        candidates, histories.select(col("user_id").alias("a"), "history"), "a"
    )
    joined = joined.withColumn(
        "favourite", explode(F.slice(array_except("movie_id", "history"), 1, 1))
    )
    rating = -element_at(
        "negated", array_position("movie_id", col("favourite")).cast("int")
    )
    return joined.select(
        *pairs.drop("known").columns,
        col("favourite").alias("movie_id"),
        rating.alias("rating"),
    )


def _find_top_unseen_with_rows(pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """Find the top unseen movie using one row per pair and movie, distributing large histories across partitions."""
    candidate_ranks = pairs.withColumn(
        "place", explode(sequence(lit(1), col("known") + 1))
    )
    rated_movies = seen.filter(col("rating").isNotNull()).select(
        col("user_id").alias("b"), "movie_id", "rating"
    )
    ranked_movies = number_rows(
        rated_movies, [desc("rating"), "movie_id"], per=["b"], name="place"
    )
    unseen = skew_join(candidate_ranks, ranked_movies, ["b", "place"]).join(
        seen.select(col("user_id").alias("a"), "movie_id"),
        ["a", "movie_id"],
        "left_anti",
    )
    return unseen.groupBy(*pairs.drop("known").columns).agg(
        min_by("movie_id", "place").alias("movie_id"), F.max("rating").alias("rating")
    )


def find_related_by_tags(
    scores: DataFrame, movies: DataFrame, movie_id: int | None = None, k: int = 10
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours in ``movies`` by cosine similarity of ``tfidf_tags`` vectors."""
    weights = stage(scores.filter(col("idf") > 0).select("movie_id", "token", "tf_idf"))
    norms = weights.groupBy("movie_id").agg(
        sqrt(F.sum(col("tf_idf") ** 2)).alias("length")
    )
    normalized = skew_join(weights, norms, "movie_id").select(
        "token", "movie_id", col("tf_idf") / col("length")
    )
    normalized = stage(normalized.toDF("term", "target", "score"))
    index = filter_by_keys(normalized, "target", movies.select("movie_id"))
    query_vectors = filter_by_key(
        normalized.toDF("term", "query", "weight"), "query", movie_id
    )

    # Fetch k + 1 results because an indexed movie matches itself. Common tokens yield more candidates per movie as the
    # catalog grows, so replicating the query vectors is always cheaper than shuffling the candidates.
    matches = leading_matches(index, query_vectors, k + 1, max_copies=math.inf).filter(
        col("query") != col("target")
    )
    top_matches = rank_matches(matches.drop("rank"), k).toDF(
        "movie_id", "related_id", "cosine", "rank"
    )
    with_titles = skew_join(
        top_matches, movies.withColumnRenamed("movie_id", "related_id"), "related_id"
    )
    return with_titles.select("movie_id", "rank", "related_id", "title", "cosine")


def from_liked_movies(
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    user_id: int | None = None,
    min_likers: int = MIN_LIKERS,
    k: int = 10,
) -> DataFrame:
    """Recommend the top ``k`` unseen catalog movies by similarity summed over the user's liked movies."""
    liker_sets = build_movie_liker_sets(ratings, min_likers)
    liked = (
        filter_by_key(liker_sets, "member", user_id)
        .select("member", "entity", lit(1))
        .toDF("query", "term", "weight")
    )
    source_movies = None if user_id is None else liked.select("term")
    index, query_terms = build_similarity_index(
        liker_sets, liked, source_movies, movies.select("movie_id")
    )
    seen = filter_by_key(get_seen_movies(ratings, tags), "user_id", user_id).select(
        "user_id", "movie_id"
    )
    seen = stage(seen.toDF("query", "target"))

    top_matches = leading_matches(index, query_terms, k, seen).toDF(
        "user_id", "movie_id", "sum_ji", "rank"
    )
    return skew_join(top_matches, movies, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "sum_ji"
    )


def count_token_users(tags: DataFrame) -> DataFrame:
    """Count distinct users per movie and tag token, returning ``(movie_id, token, users)``."""
    return (
        tokenize_tags(tags)
        .groupBy("movie_id", "token")
        .agg(count_distinct("user_id").alias("users"))
    )


def recommend_new_tags(
    tags: DataFrame, movie_id: int | None = None, k: int = 5
) -> DataFrame:
    """Recommend the top ``k`` new tokens for a movie by similarity to its existing tokens.

    Each existing token is weighted by the number of users who applied it to the movie.
    """
    user_counts = stage(count_token_users(tags))
    existing_tokens = filter_by_key(user_counts, "movie_id", movie_id).toDF(
        "query", "term", "weight"
    )
    token_sets = with_set_sizes(
        user_counts.select("token", "movie_id").toDF("entity", "member")
    )
    index, query_terms = build_similarity_index(
        token_sets,
        existing_tokens,
        None if movie_id is None else existing_tokens.select("term"),
    )
    top_matches = leading_matches(
        index,
        query_terms,
        k,
        excluded=existing_tokens.select("query", col("term").alias("target")),
    )
    return top_matches.select("query", "rank", "target", "score").toDF(
        "movie_id", "rank", "token", "sum_ji"
    )
