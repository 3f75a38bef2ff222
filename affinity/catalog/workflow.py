"""End-to-end movie pipeline: load a catalog, precompute scores and similar pairs, and serve recommendation queries.

::

    catalog/   loaded tables and quarantined records
    index/     deduplicated movies, tfidf_tags, similar_movies, similar_tags and similar_users
    answers/   results of all five recommenders for all queries
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from affinity.catalog import recommend, relevance, similarity, stored
from affinity.catalog.loading import LoadedCatalog, load_catalog
from affinity.operators.jaccard.pairs import overlapping_pairs
from affinity.plans.parallel import run_concurrently
from affinity.sources.lines import get_valid_lines
from affinity.sources.schemas import SCHEMAS
from affinity.sources.tables import read_parquet, read_table, table_path, write_parquet


class SavedCatalog:
    """Recommenders backed by the tables in a work directory. Each runs for one key, or for all if none is given."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self._spark, self._work_dir = spark, work_dir

    def recommend_by_tag(self, token: str | None = None, k: int = 10) -> DataFrame:
        """Return the top ``k`` sufficiently tagged movies for a token, ranked by TF-IDF."""
        return recommend.by_tag(
            self._saved("tfidf_tags"), self._saved("movies"), token, k=k
        )

    def recommend_by_tags(self, searches: str | DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` sufficiently tagged movies by summed TF-IDF for a search string or table of searches."""
        return recommend.recommend_by_search(
            self._saved("tfidf_tags"), self._saved("movies"), searches, k=k
        )

    def recommend_by_similarity(
        self, movie_id: int | None = None, k: int = 10
    ) -> DataFrame:
        """Return the ``k`` most similar movies, by Jaccard index of the users who liked them."""
        return stored.recommend_by_similar_movies(
            self._saved("similar_movies"), self._saved("movies"), movie_id, k
        )

    def recommend_tags(self, movie_id: int | None = None, k: int = 5) -> DataFrame:
        """Return the ``k`` new tokens most similar to a movie's existing tokens."""
        return stored.recommend_new_tags(
            self._saved("similar_tags"), self._loaded("movie_tags"), movie_id, k
        )

    def recommend_by_user(self, user_id: int | None = None, k: int = 10) -> DataFrame:
        """Return the top-rated unseen movie from each of a user's nearest neighbours."""
        ratings = self._loaded("movie_ratings")
        tags = self._loaded("movie_tags")
        return stored.recommend_by_similar_users(
            self._saved("similar_users"), ratings, tags, user_id, k
        )

    def _saved(self, name: str) -> DataFrame:
        return read_parquet(self._spark, table_path(f"{self._work_dir}/index", name))

    def _loaded(self, name: str) -> DataFrame:
        return read_table(self._spark, f"{self._work_dir}/catalog", name)


class _RecommenderSpec(NamedTuple):
    """A recommender's query parser and the mapping of its output columns to the ``answers`` table."""

    parse: Callable[[str], int | str]
    asked: str
    answer: str
    score: str
    via: str | None = None


_RECOMMENDER_SPECS = {
    "recommend_by_tag": _RecommenderSpec(str, "token", "movie_id", "tf_idf"),
    "recommend_by_tags": _RecommenderSpec(str, "search_id", "movie_id", "sum_tf_idf"),
    "recommend_by_similarity": _RecommenderSpec(int, "movie_id", "similar_id", "ji"),
    "recommend_tags": _RecommenderSpec(int, "movie_id", "token", "sum_ji"),
    "recommend_by_user": _RecommenderSpec(
        int, "user_id", "movie_id", "ji", via="similar_id"
    ),
}


def build_index(
    spark: SparkSession, source: str | DataFrame, work_dir: str, fmt: str = "parquet"
) -> None:
    """Load a catalog and write its TF-IDF index and three similarity tables, overwriting existing output."""
    loaded = load_catalog(spark, source, f"{work_dir}/catalog", fmt)
    _, ratings, tags = loaded.catalog

    def build_pairs(sets: DataFrame, prefix: str) -> DataFrame:
        return overlapping_pairs(sets).withColumnsRenamed(
            {"a": f"{prefix}1", "b": f"{prefix}2"}
        )

    table_builders = {
        "movies": lambda: _deduplicate_movies(loaded),
        "tfidf_tags": lambda: relevance.tfidf_tags(tags).sortWithinPartitions("token"),
        "similar_movies": lambda: build_pairs(
            similarity.build_movie_liker_sets(ratings), "m"
        ),
        "similar_tags": lambda: build_pairs(
            similarity.build_token_movie_sets(tags), "t"
        ),
        "similar_users": lambda: build_pairs(
            similarity.build_user_movie_sets(ratings), "u"
        ),
    }

    def write_index_table(name: str) -> None:
        write_parquet(table_builders[name](), table_path(f"{work_dir}/index", name))

    run_concurrently(
        spark, (partial(write_index_table, name) for name in table_builders)
    )


def _deduplicate_movies(loaded: LoadedCatalog) -> DataFrame:
    """Deduplicate movies by id, keeping the title from the first source line, or the minimum if there are no lines."""
    if loaded.lines is None:
        return loaded.catalog.movies.groupBy("movie_id").agg(
            F.min("title").alias("title")
        )
    movies = get_valid_lines(loaded.lines).filter(col("kind") == "movies")
    return movies.groupBy("movie_id").agg(min_by("title", "line_id").alias("title"))


def ask(
    spark: SparkSession, work_dir: str, kind: str, about: str, k: int = 10
) -> DataFrame:
    """Query the saved tables for one token, search string or id. Writes nothing; an unknown value returns no rows.

    The kind is recommend_by_tag, recommend_by_tags, recommend_by_similarity, recommend_tags or recommend_by_user.
    """
    if kind not in _RECOMMENDER_SPECS:
        raise ValueError(
            f"the kind must be one of {', '.join(_RECOMMENDER_SPECS)}, not {kind!r}"
        )
    return getattr(SavedCatalog(spark, work_dir), kind)(
        _RECOMMENDER_SPECS[kind].parse(about), k
    )


def answer_all(
    spark: SparkSession, work_dir: str, searches: str | DataFrame
) -> DataFrame:
    """Write recommendations for every token, saved search, movie and user, overwriting existing output.

    Reads the saved tables and returns the written ``(kind, asked, rank, answer, score, via_id)`` rows, with
    ``asked`` and ``answer`` cast to strings.
    """
    catalog = SavedCatalog(spark, work_dir)
    if isinstance(searches, str):
        searches = read_parquet(spark, searches, SCHEMAS["tag_searches"])

    def run_recommender(kind: str, spec: _RecommenderSpec) -> DataFrame:
        return getattr(catalog, kind)(
            searches if kind == "recommend_by_tags" else None
        ).select(
            lit(kind).alias("kind"),
            col(spec.asked).cast("string").alias("asked"),
            "rank",
            col(spec.answer).cast("string").alias("answer"),
            col(spec.score).alias("score"),
            (col(spec.via) if spec.via else lit(None)).cast("bigint").alias("via_id"),
        )

    results = run_concurrently(
        spark,
        (partial(run_recommender, *entry) for entry in _RECOMMENDER_SPECS.items()),
    )
    return write_parquet(reduce(DataFrame.union, results), f"{work_dir}/answers")


def run_all(
    spark: SparkSession,
    source: str | DataFrame,
    searches: str | DataFrame,
    work_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Load a catalog, build its index, and write and return all recommendations. ``searches`` is a Parquet table."""
    build_index(spark, source, work_dir, fmt)
    return answer_all(spark, work_dir, searches)
