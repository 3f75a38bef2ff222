"""TF-IDF: a measure of how well a term characterizes a document.

``f`` is a term's count in a document and ``f_max`` is the document's largest ``f``. ``n`` is the term's document
frequency and ``N`` is the total number of documents. Then ``tf = f / f_max``, ``idf = log2(N / n)`` and
``tf_idf = tf * idf``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2

from affinity.plans.joins import skew_join
from affinity.plans.staging import stage


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, which avoids both an action and a join."""
    return df.agg(count("*")).scalar()


def idf(doc_freq: Column, n_documents: Column) -> Column:
    """Return the inverse document frequency, or null if there are no documents."""
    return log2(n_documents / doc_freq)


def count_terms(occurrences: DataFrame, term_col: str, doc_col: str) -> DataFrame:
    """Count occurrences per term and document as ``f``, ignoring rows where either is null."""
    non_null = occurrences.filter(col(term_col).isNotNull() & col(doc_col).isNotNull())
    return non_null.groupBy(term_col, doc_col).agg(count("*").alias("f"))


def tfidf(
    occurrences: DataFrame, term_col: str, doc_col: str, corpus: DataFrame | None = None
) -> DataFrame:
    """Compute ``(term, document, f, f_max, tf, n, idf, tf_idf)`` from one row per term occurrence.

    ``N`` is the number of distinct documents in ``corpus``, or in ``occurrences`` by default. With a smaller
    corpus, ``idf`` can be negative.
    """
    return tfidf_of_counts(
        stage(count_terms(occurrences, term_col, doc_col)), term_col, doc_col, corpus
    )


def tfidf_of_counts(
    counts: DataFrame, term_col: str, doc_col: str, corpus: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`tfidf` from the materialized output of :func:`count_terms`."""
    counts = counts.filter(col(term_col).isNotNull() & col(doc_col).isNotNull())
    max_counts = counts.groupBy(doc_col).agg(F.max("f").alias("f_max"))
    doc_freqs = counts.groupBy(term_col).agg(count("*").alias("n"))
    if corpus is None:
        # Counting max_counts instead of the distinct documents lets Spark reuse that shuffle.
        n_documents = max_counts.agg(count("f_max")).scalar()
    else:
        n_documents = row_count(corpus.select(doc_col).distinct())
    term_weights = skew_join(
        skew_join(counts, max_counts, doc_col), doc_freqs, term_col
    ).select(
        term_col,
        doc_col,
        "f",
        "f_max",
        (col("f") / col("f_max")).alias("tf"),
        "n",
        idf(col("n"), n_documents).alias("idf"),
    )
    return term_weights.withColumn("tf_idf", col("tf") * col("idf"))
