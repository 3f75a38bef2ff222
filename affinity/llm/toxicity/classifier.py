"""Train the toxicity classifier on document-level labels and use it to score a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from affinity.llm.batches import (
    to_list_array,
    blocks,
    lengths_to_offsets,
    map_texts,
    parent_indices,
    sanitize_text,
)
from affinity.llm.corpus import SEED, balanced_sample
from affinity.llm.learning import Weights, sigmoid
from affinity.llm.toxicity.evidence import (
    NUM_FOLDS,
    count_hashed_features,
    compute_evidence,
    assign_fold,
)
from affinity.llm.toxicity.inputs import PADDING, WINDOW, Words
from affinity.llm.toxicity.network import (
    BATCH_SIZE,
    STEPS,
    Batch,
    embed,
    train,
    predict_window_logits,
)
from affinity.plans.parallel import ensure_parallelism
from affinity.plans.staging import release

MAX_EXAMPLES = 4_000

MAX_WINDOW_BYTES = 128 * WINDOW
"""Larger windows are skipped during training to bound the example size. The limit does not apply to scoring."""


@dataclass(frozen=True)
class ToxicityModel:
    """Fixed-size network weights and evidence scores per hash bucket. An untrained model scores every text as 0."""

    weights: Weights | None = None
    evidence: np.ndarray | None = None

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the maximum toxicity score across each text's windows."""
        max_logits = np.full(len(texts), -np.inf)
        if self.weights is not None:
            words = Words.of(texts)
            windows, window_counts = words.windows()
            inputs = embed(self.weights, words, words.evidence(self.evidence))
            np.maximum.at(
                max_logits,
                parent_indices(window_counts),
                predict_window_logits(self.weights, inputs, windows),
            )
        return pa.array(sigmoid(max_logits))


def fit_toxicity(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = STEPS
) -> ToxicityModel:
    """Train a model on ``text`` and ``label``, where label 0 means non-toxic. Rows with a null label are dropped.

    Word and n-gram evidence scores are computed over all labelled rows. The network is then trained on at most
    ``max_examples`` distinct texts, with the classes as balanced as the data allows. Each text is reduced on the
    executors to its highest-evidence window: the likeliest reason for a toxic label, or the hardest negative in a
    non-toxic text. If either class has no usable text, an untrained model that scores every text as 0 is returned.
    """
    label = (col("label").cast("int") != 0).cast("int")
    examples = docs.where(label.isNotNull()).select(
        label.alias("label"), sanitize_text().alias("text")
    )
    counts = count_hashed_features(examples)
    evidence_by_fold = [
        compute_evidence(counts, without_fold=fold) for fold in range(NUM_FOLDS)
    ]

    sample_df = balanced_sample(examples, max_examples)
    windows_df = _select_top_evidence_windows(
        ensure_parallelism(sample_df).withColumn("fold", assign_fold()),
        evidence_by_fold,
    )
    train_pdf = (
        windows_df.where(octet_length("text") <= MAX_WINDOW_BYTES).toArrow().to_pandas()
    )
    release(sample_df)
    if train_pdf.label.nunique() < 2:
        return ToxicityModel()
    return ToxicityModel(
        train(list(_iter_batches(train_pdf, evidence_by_fold)), SEED, steps),
        compute_evidence(counts),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score in [0, 1] is the maximum over the text's sliding windows.

    The score depends only on the text. Null texts and texts without words score 0. Duplicate rows and null ids are
    preserved, and an empty input produces no rows. No shuffle is required.
    """
    return docs.select(
        "doc_id", map_texts(model.score, "text", "double").alias("score")
    )


def _select_top_evidence_windows(
    sample_df: DataFrame, evidence_by_fold: list[np.ndarray]
) -> DataFrame:
    """Replace each ``text`` with its highest-evidence window. Texts without words are dropped."""

    def select_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for fold in np.unique(block["fold"]):
                rows = block.filter(block["fold"].to_numpy() == fold)
                words = Words.of(rows["text"])
                windows, window_counts = words.windows()
                scores = np.append(
                    (words.evidence(evidence_by_fold[fold]) ** 4).sum(axis=1), 0
                )[windows].sum(axis=1)
                top_windows = windows[
                    np.lexsort((-scores, parent_indices(window_counts)))[
                        lengths_to_offsets(window_counts)[:-1][window_counts > 0]
                    ]
                ]
                window_words = to_list_array(
                    words.spellings.take(top_windows[top_windows != PADDING]),
                    (top_windows != PADDING).sum(axis=1),
                )
                column_index = rows.schema.get_field_index("text")
                yield rows.filter(window_counts > 0).set_column(
                    column_index, "text", pc.binary_join(window_words, " ")
                )

    return sample_df.mapInArrow(select_windows, sample_df.schema)


def _iter_batches(
    train_pdf: pd.DataFrame, evidence_by_fold: list[np.ndarray]
) -> Iterator[Batch]:
    shuffled_pdf = train_pdf.sort_values(["place", "label"]).sample(
        frac=1, random_state=SEED
    )
    for fold, fold_pdf in shuffled_pdf.groupby("fold"):
        for indices in np.array_split(
            np.arange(len(fold_pdf)), -(-len(fold_pdf) // BATCH_SIZE)
        ):
            words = Words.of(pa.array(fold_pdf.text.iloc[indices]))
            labels = fold_pdf.label.iloc[indices].to_numpy("f4")
            yield Batch(
                words,
                words.evidence(evidence_by_fold[fold]),
                words.windows()[0],
                labels,
            )
