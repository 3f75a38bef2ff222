"""Evidence scores measuring the association of each word and n-gram with the toxic label, over all labelled texts.

Document-level labels do not locate the abuse within a long text, and abusive words are rare. To compensate, these
scores are used both as input features for the network and to select its training windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from affinity.llm.batches import blocks, parent_indices
from affinity.llm.toxicity.inputs import NUM_HASH_BUCKETS, Words

NUM_FOLDS = 4
"""Training texts use out-of-fold evidence to avoid target leakage, so their features resemble those of unseen texts."""

CONFIDENCE_Z_SCORE = 2.0
PRIOR_COUNT = 2.0

_FOLD_LABEL_COLUMNS = [
    f"fold_{fold}_label_{label}" for fold in range(NUM_FOLDS) for label in (0, 1)
]


def assign_fold() -> Column:
    """Assign a fold by hashing ``text``, so that duplicates are always in the same fold."""
    return pmod(F.hash("text"), NUM_FOLDS)


def count_hashed_features(examples: DataFrame) -> np.ndarray:
    """Count the words and n-grams of ``(label, text)`` rows by fold, label and hash bucket.

    Each word is counted once per text. Counts are pre-aggregated per partition, and the result has a fixed size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(_FOLD_LABEL_COLUMNS), NUM_HASH_BUCKETS), np.int32)
        for block in blocks(batches):
            words = Words.of(block["text"])
            vocab_size = max(len(words.spellings), 1)
            text_indices, word_ids = np.divmod(
                _sorted_unique(parent_indices(words.counts) * vocab_size + words.codes),
                vocab_size,
            )
            group_ids = block["cell"].to_numpy()[text_indices]
            for group_id, bucket_counts in enumerate(counts):
                doc_freqs = np.bincount(
                    word_ids[group_ids == group_id], minlength=len(words.spellings)
                ).astype(np.int32)
                np.add.at(bucket_counts, words.word_slots, doc_freqs)
                for buckets in words.gram_slots:
                    np.add.at(
                        bucket_counts, buckets, np.repeat(doc_freqs, words.gram_counts)
                    )
        nonempty_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonempty_buckets, *np.ascontiguousarray(counts[:, nonempty_buckets])],
            ["slot", *_FOLD_LABEL_COLUMNS],
        )

    texts_df = examples.select("text", (2 * assign_fold() + col("label")).alias("cell"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition,
        ", ".join(
            ["slot bigint", *(f"{column} int" for column in _FOLD_LABEL_COLUMNS)]
        ),
    )
    totals_df = partial_counts_df.groupBy("slot").agg(
        *(F.sum(column).cast("float").alias(column) for column in _FOLD_LABEL_COLUMNS)
    )
    toxic_buckets = totals_df.filter(
        sum(col(column) for column in _FOLD_LABEL_COLUMNS[1::2]) > 1
    ).toArrow()
    counts = np.zeros((len(_FOLD_LABEL_COLUMNS), NUM_HASH_BUCKETS), np.float32)
    for bucket_counts, column in zip(counts, _FOLD_LABEL_COLUMNS):
        bucket_counts[toxic_buckets["slot"].to_numpy()] = toxic_buckets[
            column
        ].to_numpy()
    return counts.reshape(NUM_FOLDS, 2, NUM_HASH_BUCKETS)


def compute_evidence(counts: np.ndarray, without_fold: int | None = None) -> np.ndarray:
    """Score each bucket in [0, 1] with a lower confidence bound on how far its toxic rate exceeds the base rate."""
    clean, toxic = sum(
        fold_counts for fold, fold_counts in enumerate(counts) if fold != without_fold
    )
    total = clean + toxic
    base_rate = (toxic.sum() + 1) / (total.sum() + 2)
    excess = (
        toxic
        - base_rate * total
        - CONFIDENCE_Z_SCORE * np.sqrt(base_rate * (1 - base_rate) * total)
    )
    return np.where(
        toxic > 1, np.maximum(excess, 0) / ((total + PRIOR_COUNT) * (1 - base_rate)), 0
    ).astype(np.float32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]
