"""Weighted query terms and scoring of the targets that match them."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from affinity.functions.arrays import constant_table
from affinity.functions.numeric import SCORE_DECIMALS, score_sort_key
from affinity.functions.text import split_words
from affinity.operators.product.kernel import top_k_candidates
from affinity.operators.product.plan import ProductSide, sparse_product
from affinity.operators.ranking import top_k
from affinity.plans.joins import JoinSize, skew_join


def tokenize_queries(texts: DataFrame, query_col: str, text_col: str) -> DataFrame:
    """Tokenize query texts on single spaces, weighting each term by its frequency in the query."""
    terms = texts.select(
        col(query_col).alias("query"), explode(split_words(col(text_col))).alias("term")
    )
    return terms.groupBy("query", "term").agg(count("*").alias("weight"))


def query_from_terms(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """Build a single query with ID 0 from a list of terms, weighting each term by its frequency."""
    rows = (
        {"query": 0, "term": term, "weight": weight}
        for term, weight in Counter(terms).items()
    )
    return constant_table(spark, rows, "query bigint, term string, weight bigint")


def sum_match_scores(matches: DataFrame) -> DataFrame:
    """Aggregate one row per query, target and matching term into ``(query, target, score)`` by weighted sum."""
    return matches.groupBy("query", "target").agg(
        F.sum(col("weight") * col("score")).alias("score")
    )


def rank_matches(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` targets per query with their ``rank``, breaking ties by ascending target."""
    return top_k(scores, [score_sort_key("score").desc(), "target"], k, per=["query"])


def score_all_matches(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query, target, score)`` for every pair that shares a term. Intended for a few short queries."""
    return sum_match_scores(skew_join(index, queries, "term"))


def best_matches(
    index: DataFrame, queries: DataFrame, k: int, join_size: JoinSize | None = None
) -> DataFrame:
    """Return ``(query, target, score, rank)`` for the top ``k`` targets per query.

    Scales to queries of any number and length. Targets with a negative score are dropped. Both inputs should be staged.
    """

    def select_candidates(pairs: Mapping[str, np.ndarray]) -> np.ndarray:
        sort_keys = np.floor(pairs["score"] * 10.0**SCORE_DECIMALS + 0.5)
        return top_k_candidates(pairs["query"], sort_keys, sort_keys, k)

    sides = (ProductSide(queries, "query"), ProductSide(index, "target"))
    join_keys = term_columns(index)
    scores = sparse_product(
        *sides, join_keys, select_candidates, {"score": ("weight", "score")}, join_size
    )
    return rank_matches(scores.filter(col("score") >= 0).drop("matches"), k)


def term_columns(index: DataFrame) -> list[str]:
    """Return the key columns of a term: ``term``, plus ``vetoes`` after :func:`with_exclusions`."""
    return index.drop("target", "score").columns


def with_exclusions(
    index: DataFrame, queries: DataFrame, excluded: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Extend the index and queries so that the ``(query, target)`` pairs in ``excluded`` score negative infinity.

    Each target gets a unique sentinel term with that score, which is added to every query that excludes the target.
    Terms must be strings or have the same type as the targets.
    """
    if excluded is None:
        return index, queries
    sentinel_cols = {
        "term": col("target").cast(index.schema["term"].dataType),
        "vetoes": lit(True),
    }
    regular_cols = {"vetoes": lit(False)}
    sentinels = (
        index.select("target")
        .distinct()
        .withColumns(sentinel_cols | {"score": lit(-math.inf)})
    )
    exclusions = excluded.withColumns(sentinel_cols | {"weight": lit(1)}).drop("target")
    return index.withColumns(regular_cols).unionByName(sentinels), queries.withColumns(
        regular_cols
    ).unionByName(exclusions)
