"""Catalog job entry points that run on the tables in a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from affinity.catalog import (
    evaluation,
    loading,
    rating_model,
    recommend,
    relevance,
    similarity,
    stored,
    summaries,
    workflow,
)
from affinity.catalog.recommend import MIN_F_MAX
from affinity.catalog.similarity import MIN_LIKERS
from affinity.files import write_json
from affinity.operators.jaccard.minhash import find_similar_pairs_lsh
from affinity.operators.jaccard.nearest import nearest_sets
from affinity.operators.jaccard.pairs import full_similarity_matrix, overlapping_pairs
from affinity.operators.jaccard.strong import strong_pairs
from affinity.plans.joins import single_key_table
from affinity.plans.parallel import run_concurrently
from affinity.plans.staging import create_scratch_dir
from affinity.sources.lines import VALID, HEADER
from affinity.sources.tables import read_parquet, read_table

# Default keywords for the title and tag substring searches.
THEME_IN_TITLE = "Christmas"
THEME_IN_TAG = ("Christmas", "christmas")


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def _read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_tags")


def _resolve_searches(
    spark: SparkSession, data_dir: str, text: str | None
) -> str | DataFrame:
    return read_table(spark, data_dir, "tag_searches") if text is None else text


def catalog_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw catalog CSV lines into typed tables and return the validation result for each non-header line."""
    raw_lines = read_table(spark, data_dir, "catalog_lines")
    lines = loading.load_catalog(
        spark, raw_lines, output_dir or create_scratch_dir(spark), "csv"
    ).lines
    is_valid = col("outcome") == VALID
    value_columns = (
        when(is_valid, col(name)).alias(name) for name in loading.DATA_COLUMNS
    )
    return lines.filter(col("outcome") != HEADER).select(
        "line_id", "kind", is_valid.alias("accepted"), *value_columns
    )


def catalog_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as CSV and Parquet and return the rows read back from CSV."""
    exported = loading.export_catalog(
        spark, data_dir, output_dir or create_scratch_dir(spark)
    )
    return loading.union_tables_with_kind(exported._asdict()).select(
        "kind", *loading.DATA_COLUMNS
    )


def catalog_reload(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Round-trip the catalog through CSV and Parquet using external column names and return the rows from both."""
    work_dir = work_dir or create_scratch_dir(spark)
    loading.export_for_exchange(spark, data_dir, f"{work_dir}/exchange")

    def load_export(fmt: str) -> DataFrame:
        tables = loading.load_catalog(
            spark, f"{work_dir}/exchange", f"{work_dir}/from_{fmt}", fmt
        ).catalog
        combined = loading.union_tables_with_kind(tables._asdict())
        return combined.select(
            lit(fmt).alias("file_format"), "kind", *loading.DATA_COLUMNS
        )

    csv_df, parquet_df = run_concurrently(
        spark, (partial(load_export, fmt) for fmt in ("csv", "parquet"))
    )
    return csv_df.union(parquet_df)


def catalog_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the raw catalog, materialize its scores and similarity pairs once, and run all recommenders on them."""
    raw_lines, searches = (
        read_table(spark, data_dir, name) for name in ("catalog_lines", "tag_searches")
    )
    return workflow.run_all(
        spark, raw_lines, searches, work_dir or create_scratch_dir(spark), "csv"
    )


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tag into lowercase tokens."""
    return relevance.tokenize_tags(_read_tags(spark, data_dir))


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into words, excluding the release year."""
    return relevance.tokenize_titles(_read_movies(spark, data_dir))


def tfidf_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag relevance index of TF-IDF scores per token and movie."""
    return relevance.tfidf_tags(_read_tags(spark, data_dir))


def tfidf_titles_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for title words and tag tokens, on the same scale as the tag index.

    The document count ``N`` includes only tagged movies, so a very common title word can have a negative ``idf``.
    """
    tags = _read_tags(spark, data_dir)
    return relevance.tfidf_titles_and_tags(
        _read_movies(spark, data_dir), tags, tags.filter(col("tag").isNotNull())
    )


def recommend_by_tag(
    spark: SparkSession,
    data_dir: str,
    tag: str | None = None,
    min_f_max: int = MIN_F_MAX,
    k: int = 10,
) -> DataFrame:
    """Rank movies that meet ``min_f_max`` by TF-IDF, for one tag token or all tokens."""
    return recommend.by_tag(
        tfidf_tags(spark, data_dir), _read_movies(spark, data_dir), tag, min_f_max, k
    )


def recommend_by_tags(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    min_f_max: int = MIN_F_MAX,
    k: int = 10,
) -> DataFrame:
    """Rank movies that meet ``min_f_max`` by summed TF-IDF, for one query string or all saved searches."""
    searches = _resolve_searches(spark, data_dir, text)
    return recommend.recommend_by_search(
        tfidf_tags(spark, data_dir),
        _read_movies(spark, data_dir),
        searches,
        min_f_max,
        k,
    )


def search_titles_and_tags(
    spark: SparkSession, data_dir: str, text: str | None = None, k: int = 10
) -> DataFrame:
    """Search both titles and tags, so that untagged movies can also match."""
    movies = _read_movies(spark, data_dir)
    scores = relevance.tfidf_titles_and_tags(movies, _read_tags(spark, data_dir))
    return recommend.recommend_by_search(
        scores,
        movies,
        _resolve_searches(spark, data_dir, text),
        min_f_max=0,
        k=k,
        term="word",
    )


def similar_tags(spark: SparkSession, data_dir: str, min_movies: int = 0) -> DataFrame:
    """Compute the Jaccard index for each pair of tag tokens that co-occur on a movie."""
    pairs = overlapping_pairs(
        similarity.build_token_movie_sets(_read_tags(spark, data_dir), min_movies)
    )
    return pairs.withColumnsRenamed({"a": "t1", "b": "t2"})


def tag_neighbours(
    spark: SparkSession, data_dir: str, token: str | None = None, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of one or all tag tokens by the Jaccard index of their movie sets."""
    nearest = nearest_sets(
        similarity.build_token_movie_sets(_read_tags(spark, data_dir)),
        k,
        single_key_table(spark, token),
    )
    return nearest.select("a", "rank", "b", "ji").toDF(
        "token", "rank", "neighbour", "ji"
    )


def recommend_tags(
    spark: SparkSession, data_dir: str, movie_id: int | None = None, k: int = 5
) -> DataFrame:
    """Recommend new tokens similar to a movie's existing tokens, for one or all tagged movies."""
    return recommend.recommend_new_tags(_read_tags(spark, data_dir), movie_id, k)


def similar_movies(
    spark: SparkSession, data_dir: str, min_likers: int = MIN_LIKERS
) -> DataFrame:
    """Compute the Jaccard index for each pair of movies liked by at least one common user."""
    pairs = overlapping_pairs(
        similarity.build_movie_liker_sets(_read_ratings(spark, data_dir), min_likers)
    )
    return pairs.withColumnsRenamed({"a": "m1", "b": "m2"})


def movie_neighbours(
    spark: SparkSession,
    data_dir: str,
    movie_id: int | None = None,
    pairs: str | None = None,
) -> DataFrame:
    """Look up neighbours of one or all movies in saved ``similar_movies`` output, computing it if no path is given."""
    pairs_df = read_parquet(spark, pairs) if pairs else similar_movies(spark, data_dir)
    return (
        stored.get_neighbours(pairs_df, movie_id)
        .select("a", "b", "ji")
        .toDF("movie_id", "similar_id", "ji")
    )


def related_movies_by_tags(
    spark: SparkSession, data_dir: str, movie_id: int | None = None, k: int = 10
) -> DataFrame:
    """Find the movies with the most similar tags, for one or all tagged movies. Ratings are not required."""
    return recommend.find_related_by_tags(
        tfidf_tags(spark, data_dir), _read_movies(spark, data_dir), movie_id, k
    )


def similar_movies_full_matrix(
    spark: SparkSession,
    data_dir: str,
    n_movies: int = 500,
    min_likers: int = MIN_LIKERS,
) -> DataFrame:
    """Compute the full similarity matrix for the most liked movies, including pairs with no users in common."""
    matrix = full_similarity_matrix(
        similarity.build_movie_liker_sets(_read_ratings(spark, data_dir), min_likers),
        n_movies,
    )
    return matrix.withColumnsRenamed({"a": "m1", "b": "m2"})


def similar_movie_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.2,
    min_likers: int = MIN_LIKERS,
) -> DataFrame:
    """Cluster movies into connected components, linking pairs with a Jaccard index of at least ``threshold``."""
    return similarity.cluster_movies(
        _read_ratings(spark, data_dir), threshold, min_likers
    )


def recommend_by_similarity(
    spark: SparkSession,
    data_dir: str,
    movie_id: int | None = None,
    min_likers: int = MIN_LIKERS,
    k: int = 10,
) -> DataFrame:
    """Recommend the movies liked by the most similar sets of users, for one or all movies."""
    ratings = _read_ratings(spark, data_dir)
    movies = _read_movies(spark, data_dir)
    return recommend.recommend_by_similar_movies(
        ratings, movies, movie_id, min_likers, k
    )


def recommend_from_liked_movies(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    min_likers: int = MIN_LIKERS,
    k: int = 10,
) -> DataFrame:
    """Recommend unseen movies by total similarity to a user's liked movies, for one or all users."""
    ratings = _read_ratings(spark, data_dir)
    tags = _read_tags(spark, data_dir)
    movies = _read_movies(spark, data_dir)
    return recommend.from_liked_movies(ratings, tags, movies, user_id, min_likers, k)


def similar_users(spark: SparkSession, data_dir: str, min_movies: int = 0) -> DataFrame:
    """Compute the Jaccard index for each pair of users with at least one rated movie in common."""
    pairs = overlapping_pairs(
        similarity.build_user_movie_sets(_read_ratings(spark, data_dir), min_movies)
    )
    return pairs.withColumnsRenamed({"a": "u1", "b": "u2"})


def similar_users_strong(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find the exact set of user pairs whose rated movies have a Jaccard index of at least ``threshold``."""
    pairs = strong_pairs(
        similarity.build_user_movie_sets(_read_ratings(spark, data_dir)), threshold
    )
    return pairs.withColumnsRenamed({"a": "u1", "b": "u2"})


def similar_users_approx(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find user pairs that meet a Jaccard threshold using MinHash LSH, which may miss a few pairs."""
    pairs = find_similar_pairs_lsh(
        similarity.build_user_movie_sets(_read_ratings(spark, data_dir)), threshold
    )
    return pairs.select("a", "b", "ji").toDF("u1", "u2", "ji_estimate")


def user_neighbours(
    spark: SparkSession, data_dir: str, user_id: int | None = None, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of one or all users by the Jaccard index of their rated movies."""
    nearest = nearest_sets(
        similarity.build_user_movie_sets(_read_ratings(spark, data_dir)),
        k,
        single_key_table(spark, user_id),
    )
    return nearest.select("a", "rank", "b", "ji").toDF(
        "user_id", "rank", "neighbour_id", "ji"
    )


def recommend_by_user(
    spark: SparkSession, data_dir: str, user_id: int | None = None, k: int = 10
) -> DataFrame:
    """Recommend each nearest neighbour's top-rated movie that the user has not seen, for one or all users."""
    return recommend.recommend_by_similar_users(
        _read_ratings(spark, data_dir), _read_tags(spark, data_dir), user_id, k
    )


def rating_prediction(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and export a rating model, and return its prediction for each rated user-movie pair."""
    return rating_model.train_ratings(
        _read_ratings(spark, data_dir), model_dir or create_scratch_dir(spark)
    )


def recommender_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hide one liked movie per user and return where each recommender ranks it. Saves ``hit_rates.json``."""
    ranks = evaluation.compute_holdout_ranks(
        _read_ratings(spark, data_dir),
        _read_tags(spark, data_dir),
        _read_movies(spark, data_dir),
    )
    write_json(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/hit_rates.json",
        evaluation.compute_hit_rates(ranks),
    )
    return ranks


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each untokenized tag, numbering the tags in case-insensitive order."""
    return summaries.tag_counts(_read_tags(spark, data_dir))


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage, movies and most recent use of each untokenized tag."""
    return summaries.compute_tag_profile(_read_tags(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, minimum and maximum for each rated movie."""
    return summaries.compute_rating_stats(_read_ratings(spark, data_dir))


def top_rated_movies(
    spark: SparkSession, data_dir: str, more_than: int = 20, k: int | None = 20
) -> DataFrame:
    """Return the top-rated movies whose rating count exceeds ``more_than``."""
    return summaries.get_top_rated_movies(
        _read_movies(spark, data_dir), _read_ratings(spark, data_dir), more_than, k
    )


def title_contains_top_rated(
    spark: SparkSession,
    data_dir: str,
    text: str = THEME_IN_TITLE,
    more_than: int = 20,
    k: int | None = 20,
) -> DataFrame:
    """Return the top-rated movies whose title contains ``text``."""
    movies = _read_movies(spark, data_dir).filter(col("title").contains(text))
    return summaries.get_top_rated_movies(
        movies, _read_ratings(spark, data_dir), more_than, k
    )


def tagged_movies(
    spark: SparkSession, data_dir: str, in_tag: Sequence[str] = THEME_IN_TAG
) -> DataFrame:
    """Return movies with a tag that contains any of the ``in_tag`` substrings."""
    return summaries.filter_movies_by_keywords(
        _read_movies(spark, data_dir), _read_tags(spark, data_dir), in_tag
    )


def title_or_tagged_movies(
    spark: SparkSession,
    data_dir: str,
    in_title: str = THEME_IN_TITLE,
    in_tag: Sequence[str] = THEME_IN_TAG,
) -> DataFrame:
    """Return movies whose title contains ``in_title`` or whose tags contain any of the ``in_tag`` substrings."""
    return summaries.filter_movies_by_keywords(
        _read_movies(spark, data_dir), _read_tags(spark, data_dir), in_tag, [in_title]
    )


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating history as parallel lists of movies and ratings."""
    return summaries.build_rating_lists(_read_ratings(spark, data_dir))


def user_rating_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each user's rating history to support histories too large for a single row."""
    return summaries.paginate_ratings(_read_ratings(spark, data_dir), page_size)


def user_seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each user rated or tagged, and the overlap between the two sets."""
    return summaries.build_seen_movie_lists(
        _read_ratings(spark, data_dir), _read_tags(spark, data_dir)
    )
