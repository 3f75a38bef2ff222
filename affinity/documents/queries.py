"""Document queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from affinity.documents import scoring, search
from affinity.plans.joins import filter_by_key
from affinity.sources.tables import read_table

# Default query terms for document ranking.
DEFAULT_WORDS = ("are", "beautiful", "bee")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw count and normalized term frequency of each word in each document."""
    counts = scoring.count_words(_read_documents(spark, data_dir))
    return counts.select("word", "doc_id", "f", (col("f") / col("f_max")).alias("tf"))


def word_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each word in the vocabulary."""
    return scoring.vocabulary(_read_documents(spark, data_dir))


def word_idf_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's document frequency and IDF for consumers that accept estimates.

    The values are exact because that is cheaper: words are deduplicated within each document, so each word needs
    only one counter per task. A distinct-count sketch per word would shuffle more data and be less accurate.
    """
    return word_idf(spark, data_dir).toDF("word", "n_estimate", "idf_estimate")


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF of each word in each document."""
    return scoring.document_tfidf(_read_documents(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per document by TF-IDF."""
    return search.extract_keywords(_read_documents(spark, data_dir), k)


def most_significant_doc(
    spark: SparkSession, data_dir: str, word: str | None = None
) -> DataFrame:
    """Find the document with the highest TF-IDF for each word, or only for ``word`` if given."""
    return filter_by_key(
        search.find_top_document_per_word(_read_documents(spark, data_dir)),
        "word",
        word,
    )


def most_significant_docs(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = DEFAULT_WORDS,
    k: int | None = None,
) -> DataFrame:
    """Rank documents by TF-IDF summed over ``words``."""
    return search.rank_documents(_read_documents(spark, data_dir), words, k)


def document_search(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the top ``k`` documents for each query in the ``benchmark`` table."""
    return search.search(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k
    )
