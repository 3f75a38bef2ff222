"""Word counts, vocabulary and TF-IDF for documents with schema ``(doc_id, text)``.

Text is tokenized on single spaces, and words are compared without normalization. Each document is one row, so
word counts are computed within the row; only the vocabulary needs a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    octet_length,
    sequence,
    sort_array,
    transform,
)

from affinity.functions.text import split_words
from affinity.operators.tfidf import idf, row_count
from affinity.plans.joins import skew_join
from affinity.plans.parallel import ensure_parallelism
from affinity.plans.staging import stage

BROADCAST_BYTES = 32 * 2**20
"""Maximum size of the broadcast vocabulary, including ``BYTES_PER_ENTRY`` of overhead per word."""

BYTES_PER_ENTRY = 32
LONGEST_COMMON_WORD = 96


def _drop_null_texts(documents: DataFrame) -> DataFrame:
    return documents.filter(col("text").isNotNull())


def corpus_size(documents: DataFrame) -> Column:
    """Return the corpus size ``N``, the number of documents with non-null text."""
    return row_count(_drop_null_texts(documents))


def count_words(documents: DataFrame) -> DataFrame:
    """Compute word counts ``(word, doc_id, f, f_max)`` by run-length encoding each document's sorted words."""
    run_ends = F.filter(
        sequence(lit(1), array_size("words")),
        lambda end: ~get("words", end - 1).eqNullSafe(get("words", end)),
    )
    run_lengths = transform(
        "ends", lambda end, i: end - coalesce(get("ends", i - 1), lit(0))
    )
    runs = (
        _drop_null_texts(ensure_parallelism(documents))
        .select("doc_id", sort_array(split_words(col("text"))).alias("words"))
        .withColumn("ends", run_ends)
        .withColumn("lengths", run_lengths)
        .withColumn("f_max", array_max("lengths").cast("bigint"))
        # The arrays are never empty. inline_outer only stops Spark from inferring a filter that recomputes the runs.
        .select(
            "doc_id",
            "words",
            "f_max",
            inline_outer(arrays_zip("ends", "lengths")).alias("end", "f"),
        )
    )
    word = get("words", col("end") - 1).alias("word")
    return runs.select(word, "doc_id", col("f").cast("bigint"), "f_max")


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return ``(word, n, idf)`` for each word, where ``n`` is its document frequency."""
    words = ensure_parallelism(documents).select(
        explode(array_distinct(split_words(col("text")))).alias("word")
    )
    doc_freqs = words.groupBy("word").agg(count("*").alias("n"))
    return doc_freqs.withColumn("idf", idf(col("n"), corpus_size(documents)))


def document_tfidf(documents: DataFrame) -> DataFrame:
    """Compute ``(word, doc_id, tf, idf, tf_idf)`` for each word in each document, in two passes over the corpus.

    If the vocabulary fits in ``BROADCAST_BYTES``, it is broadcast and word counts are not shuffled. Otherwise, the
    most frequent words are broadcast, covering most rows and all hot keys, and only the remaining rows are shuffled.
    """
    # Append a null sentinel to every document; its document frequency equals the corpus size.
    words_with_sentinel = array_append(
        array_distinct(split_words(col("text"))), lit(None).cast("string")
    )
    words = ensure_parallelism(documents).select(
        explode(words_with_sentinel).alias("word")
    )
    doc_freqs = stage(words.groupBy("word").agg(count("*").alias("n")))
    n_documents, vocab_bytes = doc_freqs.agg(
        F.max("n"), F.sum(octet_length("word") + BYTES_PER_ENTRY)
    ).first()

    if (vocab_bytes or 0) <= BROADCAST_BYTES:
        term_stats = count_words(documents).join(broadcast(doc_freqs), "word")
    else:
        short_words = doc_freqs.filter(
            octet_length("word") <= LONGEST_COMMON_WORD
        ).orderBy(desc("n"), "word")
        common_words = broadcast(
            stage(
                short_words.limit(
                    BROADCAST_BYTES // (LONGEST_COMMON_WORD + BYTES_PER_ENTRY)
                )
            )
        )
        counts = stage(count_words(documents))
        rare_term_stats = skew_join(
            counts.join(common_words, "word", "left_anti"), doc_freqs, "word"
        )
        term_stats = counts.join(common_words, "word").unionByName(rare_term_stats)
    tf_col = col("f") / col("f_max")
    idf_col = idf(col("n"), lit(n_documents).cast("bigint"))
    return term_stats.select(
        "word",
        "doc_id",
        tf_col.alias("tf"),
        idf_col.alias("idf"),
        (tf_col * idf_col).alias("tf_idf"),
    )
