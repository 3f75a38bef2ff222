"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams shared by two texts, summed over all lengths up to ``NGRAM_ORDER``
(a blended spectrum presence-bits kernel; Ionescu, Popescu and Cahill, 2014) and normalized so that self-similarity
is 1. Texts are compared only with a small set of landmarks (the Nystroem method; Williams and Seeger, 2001).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
)

from affinity.llm.batches import (
    extend_hashes,
    map_texts,
    parent_indices,
    sanitize_text,
    slice_by_size,
)
from affinity.llm.corpus import balanced_sample
from affinity.plans.parallel import ensure_parallelism
from affinity.plans.staging import release

UNDETERMINED_LANG = "und"

NGRAM_ORDER = 4
MAX_EXAMPLES = 6_000
NUM_LANDMARKS = 256
LANDMARK_CHARS = 1_000
RIDGE_PENALTY = 0.01
MIN_SCORE = 0.5

LOGIT_SCALE = 12.0
"""Scale factor applied to the regression outputs (fitted to 0/1 targets) before the softmax that yields the score."""

TEXTS_PER_MATMUL = 64
CHARS_PER_MATMUL = 2**18

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


def _iter_presence_matrices(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-gram hashes and the binary text-by-n-gram presence matrix for each n-gram length."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = parent_indices(np.array([len(text) for text in padded]))
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(min(NGRAM_ORDER, len(code_points))):
        hashes = extend_hashes(hashes[:-1], code_points[offset:])
        is_within_text = text_indices[offset:] == text_indices[: len(hashes)]
        columns, ngrams = pd.factorize(hashes[is_within_text], size_hint=2**14)
        matrix = np.zeros((len(texts), len(ngrams)), np.float32)
        matrix[text_indices[offset:][is_within_text], columns] = 1
        yield ngrams, matrix


def _project_texts(
    texts: list[str], lookup_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram."""
    projections = []
    sizes = np.maximum(
        [len(text) for text in texts], CHARS_PER_MATMUL // TEXTS_PER_MATMUL
    )
    for batch_slice in slice_by_size(sizes, CHARS_PER_MATMUL):
        product, n_distinct = 0, 0
        for ngrams, matrix in _iter_presence_matrices(texts[batch_slice]):
            product = product + matrix @ lookup_rows(ngrams)
            n_distinct = n_distinct + matrix.sum(axis=1, keepdims=True)
        projections.append(product / np.sqrt(n_distinct, dtype=np.float64))
    return np.concatenate(projections)


class Landmarks:
    """Reference passages for the Nystroem approximation, stored as a bit-packed n-gram-by-passage matrix."""

    def __init__(self, passages: list[str]) -> None:
        passage_ngrams = [
            np.concatenate([ngrams for ngrams, _ in _iter_presence_matrices([passage])])
            for passage in passages
        ]
        self._norms = np.sqrt([len(ngrams) for ngrams in passage_ngrams])
        self._grams = pd.Index(np.unique(np.concatenate(passage_ngrams)))
        # The extra last row stays all zeros and represents n-grams that appear in no landmark.
        self._bits = np.zeros(
            (len(self._grams) + 1, -(-len(passage_ngrams) // 8)), np.uint8
        )
        for i, ngrams in enumerate(passage_ngrams):
            self._bits[self.rows_of(ngrams), i // 8] |= 128 >> i % 8

    def rows_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in the :meth:`gram_weights` matrix."""
        return self._grams.get_indexer(ngrams)

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _project_texts(
                texts, lambda ngrams: self._unpacked(self._bits[self.rows_of(ngrams)])
            )
            / self._norms
        )

    def gram_weights(self, dual_coef: np.ndarray) -> np.ndarray:
        """Convert dual coefficients to per-n-gram weights, so ``kernel @ dual_coef`` needs only one matrix product."""
        chunks = np.array_split(self._bits, 1 + len(self._bits) // 2**14)
        return np.concatenate(
            [
                self._unpacked(bits) @ (dual_coef / self._norms[:, None])
                for bits in chunks
            ],
            dtype="f4",
        )

    def _unpacked(self, bits: np.ndarray) -> np.ndarray:
        return np.unpackbits(bits, axis=1, count=len(self._norms)).astype(np.float32)


@dataclass(frozen=True)
class LanguageClassifier:
    """One-vs-rest classifier with one regression per language. Model size is bounded by the size of the landmarks."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def outputs(self, texts: list[str]) -> np.ndarray:
        """Return the raw regression outputs for each text."""
        return _project_texts(
            texts, lambda ngrams: self.weights[self.landmarks.rows_of(ngrams)]
        )

    def guess(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and its score for each text."""
        outputs = self.outputs(texts.to_pylist())
        score = 1 / np.exp(
            LOGIT_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(score)], ["lang_pred", "score"]
        )


def fit_language_classifier(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, n_landmarks: int = NUM_LANDMARKS
) -> LanguageClassifier:
    """Fit a classifier on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Training uses the full text of at most ``max_examples`` distinct rows, balanced across languages. Landmark passages
    come from the first ``n_landmarks`` of those rows. Each task computes the kernel for its own rows, and Spark
    aggregates the normal equations. With no training examples, the returned classifier has no languages.
    """
    examples = docs.select(
        col("lang").alias("label"), sanitize_text().alias("text")
    ).where(_has_letter())
    sample = balanced_sample(examples, max_examples)
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageClassifier()

    start = (
        pmod(F.hash("text"), greatest(length("text") - LANDMARK_CHARS, lit(0)) + 1) + 1
    )
    passages_df = sample.select(
        "place", "label", substring("text", start, LANDMARK_CHARS).alias("passage")
    )
    passages = [
        row.passage for row in passages_df.orderBy("place", "label").take(n_landmarks)
    ]
    basis = Landmarks(passages)
    gram, moments = np.split(
        _build_normal_equations(ensure_parallelism(sample), basis, languages),
        [len(passages)],
        axis=1,
    )
    release(sample)

    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(passages))
    is_stable = eigenvalues > 1e-8 * eigenvalues[-1]
    whitener = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    dual_coef = whitener @ np.linalg.solve(
        whitener.T @ gram @ whitener + RIDGE_PENALTY * np.eye(whitener.shape[1]),
        whitener.T @ moments,
    )
    return LanguageClassifier(languages, basis, basis.gram_weights(dual_coef))


def _build_normal_equations(
    sample: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Return ``K'K`` and ``K'Y`` stacked horizontally, for the kernel matrix ``K`` and one-hot targets ``Y``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = basis.kernel(batch["text"].to_pylist())
            targets = batch["label"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            sums = kernel.T @ np.hstack([kernel, targets])
            rows, columns = np.indices(sums.shape)
            yield pa.record_batch(
                {"row": rows.ravel(), "column": columns.ravel(), "value": sums.ravel()}
            )

    partial_sums = sample.mapInArrow(
        compute_partial_sums, "row bigint, column bigint, value double"
    )
    totals_pdf = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    return totals_pdf.pivot(index="row", columns="column", values="value").to_numpy()


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full text. Scores range from 0 to 1.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the classifier has no
    languages. Ties are broken by language sort order. Duplicate rows and null IDs are preserved.
    """
    return docs.select("doc_id", _predict_language(classifier).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    allowed_languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in ``allowed_languages`` with a score of at least ``min_score``.

    All columns are preserved, and every language known to the classifier is allowed by default. Rows that
    :func:`identify_languages` labels ``und`` are always dropped.
    """
    prediction = _predict_language(classifier)
    languages = classifier.languages if allowed_languages is None else allowed_languages
    return docs.where(
        prediction["lang_pred"].isin(sorted({*languages} - {UNDETERMINED_LANG}))
        & (prediction["score"] >= min_score)
    )


def _predict_language(classifier: LanguageClassifier) -> Column:
    undetermined = struct(lit(UNDETERMINED_LANG), lit(0.0)).cast(_PREDICTION_SCHEMA)
    if not classifier.languages:
        return undetermined
    return when(
        _has_letter(), map_texts(classifier.guess, "text", _PREDICTION_SCHEMA)
    ).otherwise(undetermined)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
