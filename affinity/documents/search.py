"""TF-IDF document ranking, search and keyword extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from affinity.documents.scoring import corpus_size, document_tfidf, count_words
from affinity.functions.numeric import score_sort_key
from affinity.functions.text import contains_any
from affinity.operators.ranking import number_rows, top_k
from affinity.operators.search.matching import (
    score_all_matches,
    best_matches,
    tokenize_queries,
    query_from_terms,
)
from affinity.operators.tfidf import idf
from affinity.plans.joins import filter_by_keys, skew_join
from affinity.plans.staging import stage


def extract_keywords(documents: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words per document by TF-IDF, breaking ties by code point order."""
    keywords = top_k(
        document_tfidf(documents).drop("tf", "idf"),
        [score_sort_key("tf_idf").desc(), "word"],
        k,
        ["doc_id"],
    )
    return keywords.select("doc_id", "rank", "word", "tf_idf")


def find_top_document_per_word(documents: DataFrame) -> DataFrame:
    """Find the document with the highest TF-IDF for each word, breaking ties by lowest ``doc_id``.

    Only the lowest ``doc_id`` per ``(word, tf)`` can rank first. Pre-aggregating on that key limits each window
    partition to the word's distinct ``tf`` values, even for a word in every document, and avoids a join.
    """
    tf_groups = count_words(documents).groupBy(
        "word", (col("f") / col("f_max")).alias("tf")
    )
    tf_groups = tf_groups.agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    doc_freq = F.sum("holders").over(Window.partitionBy("word"))
    scored = tf_groups.withColumn("n", doc_freq).withColumn(
        "tf_idf", col("tf") * idf(col("n"), corpus_size(documents))
    )
    top_document = F.min(struct(-score_sort_key("tf_idf"), "doc_id", "tf_idf")).alias(
        "best"
    )
    return (
        scored.groupBy("word")
        .agg(top_document)
        .select("word", "best.doc_id", "best.tf_idf")
    )


def rank_documents(
    documents: DataFrame, words: Sequence[str], k: int | None = None
) -> DataFrame:
    """Rank documents containing any of ``words`` by summed TF-IDF. Return the top ``k``, or all if ``k`` is None."""
    padded_text = concat(lit(" "), "text", lit(" "))
    candidates = documents.filter(
        contains_any(padded_text, (f" {word} " for word in words))
    )
    index, terms = _build_query_index(
        query_from_terms(documents.sparkSession, words), candidates, documents
    )
    scores = score_all_matches(index, terms).select(
        col("target").alias("doc_id"), "score"
    )
    ranked = number_rows(
        scores, [score_sort_key("score").desc(), "doc_id"], name="rank"
    )
    return (ranked if k is None else ranked.filter(col("rank") <= k)).select(
        "doc_id", "rank", "score"
    )


def search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` documents for each query ``(item_id, text)`` by TF-IDF summed over the query terms."""
    index, terms = _build_query_index(
        tokenize_queries(queries, "item_id", "text"), documents, documents
    )
    top_matches = best_matches(index, stage(terms), k)
    return top_matches.select(
        col("query").alias("item_id"), "rank", col("target").alias("doc_id"), "score"
    )


def _build_query_index(
    terms: DataFrame, candidates: DataFrame, corpus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build an inverted index of ``tf`` for the query terms only, and multiply the query weights by ``idf``."""
    counts = filter_by_keys(
        count_words(candidates), "word", terms.select("term").distinct()
    )
    index = stage(
        counts.select("word", "doc_id", col("f") / col("f_max")).toDF(
            "term", "target", "score"
        )
    )
    term_idfs = (
        index.groupBy("term")
        .count()
        .select("term", idf(col("count"), corpus_size(corpus)).alias("idf"))
    )
    weighted_terms = skew_join(terms, term_idfs, "term").withColumn(
        "weight", col("weight") * col("idf")
    )
    return index, weighted_terms.drop("idf")
