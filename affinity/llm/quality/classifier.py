"""Score document perplexity with a model trained on trusted text and apply per-language thresholds."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from affinity.llm.batches import (
    to_list_array,
    blocks,
    lengths_to_offsets,
    list_sums,
    map_texts,
    sanitize_text,
    concat_ranges,
    to_utf8_buffers,
)
from affinity.llm.quality.kneser_ney import MAX_ORDER, KneserNey
from affinity.plans.joins import skew_join
from affinity.plans.staging import release, stage

ORDER = 5
KEEP_QUANTILE = 0.9

HOT_GRAMS = 2**18
"""Number of most frequent n-grams shipped to every task for local lookup, so no remaining n-gram is a hot join key."""

STEPS_PER_DECADE = 10_000
"""Histogram buckets per power of ten. Quantiles are exact up to the bucket width of 0.023%."""

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
START, END = 0xFE, 0xFF


def classify_quality(
    docs: DataFrame,
    trusted: Column,
    order: int = ORDER,
    keep_quantile: float = KEEP_QUANTILE,
) -> DataFrame:
    """Score every row with :func:`compute_perplexities` and flag it with :func:`apply_language_thresholds`."""
    return apply_language_thresholds(
        compute_perplexities(docs, trusted, order), keep_quantile
    )


def compute_perplexities(
    docs: DataFrame, trusted: Column, order: int = ORDER
) -> DataFrame:
    """Return staged ``(doc_id, lang, n_symbols, perplexity)`` per row, using a model trained on ``trusted`` rows.

    A text's symbols are its bytes plus an end marker. The first pass counts n-grams in all texts and in the trusted
    subset. Joins against the sharded counts give each distinct n-gram's log probability. The second pass sums these
    per document, using a map-side lookup for the most frequent n-grams and a join for the rest.

    Null text is treated as empty and null ``trusted`` as false. Duplicate rows are each counted and returned. Null
    ids and languages are preserved. Without trusted text, every perplexity is 256. Empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}, not {order}")
    counts = stage(_count_ngrams(docs, trusted, order))
    model = KneserNey.estimate(
        counts.where(col("trusted") > 0).withColumnRenamed("trusted", "count"), order
    )
    scores = stage(model.log10_probabilities(counts))
    hot_ngrams = counts.orderBy(desc("total"), "gram").limit(HOT_GRAMS).select("gram")
    hot_scores = scores.join(broadcast(hot_ngrams), "gram").toArrow()
    release(counts)

    partial_scores = docs.select(
        "doc_id", "lang", _score_hot_ngrams(hot_scores, order).alias("sums")
    )
    rows = stage(
        partial_scores.select(
            monotonically_increasing_id().alias("row"), "doc_id", "lang", "sums.*"
        )
    )
    cold_scores = skew_join(
        rows.select("row", explode("other_grams").alias("gram")), scores, "gram"
    )
    sums = rows.join(
        cold_scores.groupBy("row").agg(F.sum("log10p").alias("other_sum")),
        "row",
        "left",
    )
    perplexity = F.pow(
        10.0, -(col("hot_sum") + coalesce("other_sum", lit(0.0))) / col("n_symbols")
    )
    result = stage(
        sums.select("doc_id", "lang", "n_symbols", perplexity.alias("perplexity"))
    )
    release(rows, scores)
    return result


def apply_language_thresholds(
    scored: DataFrame, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Add a ``threshold`` per ``lang`` and a ``keep`` flag for rows whose ``perplexity`` does not exceed it.

    The threshold is the lowest bucket boundary that covers ``keep_quantile`` of the language's rows. It is computed
    from a histogram of all rows, which avoids shuffling a dominant language into one partition. Tied rows are kept
    together. A null ``lang`` is treated as a separate language.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError(
            f"the quantile must be above 0 and at most 1, not {keep_quantile}"
        )
    bucket = ceil(log10("perplexity") * STEPS_PER_DECADE)
    bucketed = scored.select(
        struct("*").alias("scored"),
        struct("lang").alias("language"),
        bucket.alias("step"),
    )
    language_window = Window.partitionBy("language")
    cumulative_fraction = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    histogram = (
        bucketed.groupBy("language", "step")
        .count()
        .withColumn("covered", cumulative_fraction)
    )
    cutoffs = (
        histogram.where(col("covered") >= keep_quantile)
        .groupBy("language")
        .agg(F.min("step").alias("limit"))
    )
    return skew_join(bucketed, cutoffs, "language").select(
        "scored.*",
        F.pow(10.0, col("limit") / STEPS_PER_DECADE).alias("threshold"),
        (col("step") <= col("limit")).alias("keep"),
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and the number of n-grams per text."""
    data, text_offsets = to_utf8_buffers(texts)
    lengths = np.diff(text_offsets)
    padded_offsets = lengths_to_offsets(lengths + order)
    symbols = np.full(padded_offsets[-1], START, np.uint8)
    symbols[concat_ranges(padded_offsets[:-1] + order - 1, lengths)] = data
    symbols[padded_offsets[1:] - 1] = END
    ngrams = np.zeros(len(symbols) - order + 1, np.int64)
    for shift in range(order):
        ngrams <<= 8
        ngrams |= symbols[shift : shift + len(ngrams)]
    return ngrams[symbols[order - 1 :] != START], lengths + 1


def _count_ngrams(docs: DataFrame, trusted: Column, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ngrams, lengths = _grams(block["text"], order)
            codes, unique_ngrams = pd.factorize(ngrams, size_hint=2**16)
            is_trusted = np.repeat(
                block["trusted"].to_numpy(zero_copy_only=False), lengths
            )
            trusted_counts = np.bincount(
                codes[is_trusted], minlength=len(unique_ngrams)
            )
            yield pa.record_batch(
                {
                    "gram": unique_ngrams,
                    "total": np.bincount(codes),
                    "trusted": trusted_counts,
                }
            )

    texts = docs.select(
        sanitize_text().alias("text"), coalesce(trusted, lit(False)).alias("trusted")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "gram bigint, total bigint, trusted bigint"
    )
    return partial_counts.groupBy("gram").agg(
        F.sum("total").alias("total"), F.sum("trusted").alias("trusted")
    )


def _score_hot_ngrams(hot_scores: pa.Table, order: int) -> Column:
    """Score each text's hot n-grams with a map-side lookup.

    Returns a struct of ``n_symbols``, the summed log probabilities (``hot_sum``) and the unmatched ``other_grams``.
    """
    hot_index = pd.Index(hot_scores["gram"].to_numpy())
    log10p = np.append(hot_scores["log10p"].to_numpy(), 0.0)

    def score(texts: pa.Array) -> pa.Array:
        ngrams, lengths = _grams(texts, order)
        indices = hot_index.get_indexer(ngrams)
        cold_ngrams = to_list_array(
            ngrams[indices < 0], list_sums((indices < 0).astype(np.int64), lengths)
        )
        columns = [
            pa.array(lengths),
            pa.array(list_sums(log10p[indices], lengths)),
            cold_ngrams,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_symbols", "hot_sum", "other_grams"]
        )

    return map_texts(
        score,
        "text",
        "struct<n_symbols: bigint, hot_sum: double, other_grams: array<bigint>>",
    )
