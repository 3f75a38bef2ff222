"""Train a secret scanner on labelled findings and apply it to documents."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    left,
    lit,
    pmod,
    right,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from affinity.llm.batches import map_texts
from affinity.llm.learning import Weights, sigmoid
from affinity.llm.secrets.candidates import (
    CERTAIN_KINDS,
    CONTEXT_CHARS,
    KINDS,
    Candidate,
    find_candidates,
)
from affinity.llm.secrets.network import Snippet, predict_logits
from affinity.llm.secrets.training import train_network, build_training_examples
from affinity.plans.staging import release, stage

MIN_RECALL = 0.97
REDACTED = "[REDACTED]"

CALIBRATION_ONE_IN = 4
MIN_SECRETS_PER_KIND = 50
"""Candidate kinds with fewer secrets in the calibration set fall back to the global threshold."""

LOGIT_STEPS = 64
"""Histogram bins per unit of logit. Calibration logits are rounded down to the nearest bin edge."""

HIGH_CONFIDENCE_PROBABILITY = 0.95
"""Upper bound on every threshold, even if the recall target would allow a higher one."""

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "match_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner with network weights, a calibration slope and intercept, and a threshold per candidate kind.

    An untrained scanner reports only rule matches in ``CERTAIN_KINDS``.
    """

    weights: Weights | None = None
    calibration: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the probability that each candidate is a secret, calibrated to the training distribution."""
        if self.weights is None:
            return np.full(len(snippets), 0.5)
        slope, intercept = self.calibration
        return sigmoid(slope * predict_logits(self.weights, snippets) + intercept)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of findings for each text."""
        candidates = find_candidates(texts)
        snippets = [
            (match.before, match.value, match.after)
            for matches in candidates
            for match in matches
        ]
        probabilities = iter(self.probabilities(snippets))
        return pa.array(
            [list(self._accept(matches, probabilities)) for matches in candidates],
            pa.list_(_FINDING_TYPE),
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Redact the findings in each text, merging overlapping spans. Return null for texts without findings."""
        redacted: list[str | None] = [None] * len(texts)
        for row_index, findings in enumerate(self.scan(texts).to_pylist()):
            if findings:
                text = texts[row_index].as_py()
                clean_segments = []
                max_end = 0
                for finding in findings:
                    if not clean_segments or finding["start"] > max_end:
                        clean_segments.append(text[max_end : finding["start"]])
                    max_end = max(max_end, finding["end"])
                redacted[row_index] = REDACTED.join([*clean_segments, text[max_end:]])
        return pa.array(redacted, pa.string())

    def _accept(
        self, candidates: list[Candidate], probabilities: Iterator[float]
    ) -> Iterator[tuple]:
        max_end = 0
        for candidate, probability in zip(candidates, probabilities):
            is_new_finding = (
                candidate.end > max_end
                and probability >= self.thresholds.get(candidate.kind, math.inf)
            )
            if is_new_finding or candidate.kind in CERTAIN_KINDS:
                max_end = max(max_end, candidate.end)
                yield candidate.kind, candidate.start, candidate.end, probability, candidate.match_start


def fit_scanner(findings: DataFrame, min_recall: float = MIN_RECALL) -> SecretScanner:
    """Train a scanner on labelled findings ``(kind, before, value, after, label)``, where label 1 marks a secret.

    All distinct findings are used, with a quarter held out by hash of ``value``. The full holdout set is used to
    calibrate the logits and to select, for each kind, the highest threshold that achieves ``min_recall``.
    Rows with a null label or value are dropped. If either split is missing a class, a rule-only scanner is returned.
    """
    if not 0 < min_recall <= 1:
        raise ValueError(f"the recall must be above 0 and at most 1, not {min_recall}")
    valid_df = findings.dropna(subset=["label", "value"]).fillna(
        "", ["before", "after"]
    )
    before = right("before", lit(CONTEXT_CHARS))
    after = left("after", lit(CONTEXT_CHARS))
    label = (col("label") == 1).cast("int").alias("label")
    staged_df = stage(
        valid_df.select(
            label, "kind", before.alias("before"), "value", after.alias("after")
        ).distinct()
    )
    is_holdout = pmod(xxhash64("value"), CALIBRATION_ONE_IN) == 0
    train_df = build_training_examples(staged_df.where(~is_holdout))
    calibration_df = staged_df.where(is_holdout)
    label_counts = dict(train_df.groupBy("label").count().collect())
    if min(len(label_counts), calibration_df.select("label").distinct().count()) < 2:
        release(staged_df)
        return SecretScanner()
    weights = train_network(train_df, label_counts)
    kinds, is_secret, logits, counts = (
        column.to_numpy()
        for column in _build_logit_histogram(calibration_df, weights).columns
    )
    release(staged_df)

    slope, intercept = fit_platt_scaling(logits, is_secret, counts)
    probs = sigmoid(slope * logits + intercept)
    thresholds = {}
    for kind in KINDS:
        mask = is_secret & (kinds == kind)
        mask = mask if counts[mask].sum() >= MIN_SECRETS_PER_KIND else is_secret
        thresholds[kind] = min(
            recall_threshold(probs[mask], min_recall, counts[mask]),
            HIGH_CONFIDENCE_PROBABILITY,
        )
    return SecretScanner(weights, (slope, intercept), thresholds)


def _build_logit_histogram(findings: DataFrame, weights: Weights) -> pa.Table:
    """Aggregate findings into ``(kind, is_secret, logit, count)``. The logit range bounds the size of the result."""

    def score(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array(
            predict_logits(
                weights,
                list(zip(before.to_pylist(), value.to_pylist(), after.to_pylist())),
            )
        )

    logit = (
        floor(arrow_udf(score, "double")("before", "value", "after") * LOGIT_STEPS)
        / LOGIT_STEPS
    )
    scored_df = findings.select(
        "kind", (col("label") == 1).alias("is_secret"), logit.alias("logit")
    )
    return (
        scored_df.groupBy(scored_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in scored_df.columns])
    )


def fit_platt_scaling(
    logits: np.ndarray, is_positive: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit a logistic regression to smoothed labels (Platt, 1999) and return its slope and intercept.

    Uses Newton's method. ``counts`` gives the frequency of each logit.
    """
    positives = (counts * is_positive).sum()
    negatives = (counts * ~is_positive).sum()
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design_matrix = np.stack([logits, np.ones(len(logits))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            counts * predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (counts * (predicted - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(
    positive_probs: np.ndarray, min_recall: float, counts: np.ndarray | int = 1
) -> float:
    """Return the highest threshold that achieves ``min_recall`` on the positive examples, weighted by ``counts``."""
    order = np.argsort(-positive_probs)
    true_positives = np.cumsum(np.broadcast_to(counts, order.shape)[order])
    return float(
        positive_probs[
            order[
                np.searchsorted(
                    true_positives, math.ceil(min_recall * true_positives[-1])
                )
            ]
        ]
    )


def scan_documents(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``(doc_id, findings)`` per row, with each secret's ``kind``, ``start``, ``end`` and ``probability``.

    Spans are end-exclusive code point offsets, ordered by start and then by rule. Matches in ``CERTAIN_KINDS`` are
    always reported. Other candidates are reported if they meet their threshold and are not contained in an earlier
    finding. A span covers only the secret value; ``match_start`` is the start of the full rule match, which may
    include a prefix such as a setting name.

    Null or empty texts have no findings. Duplicate rows and null ids are preserved. No shuffle is required.
    """
    findings = map_texts(
        scanner.scan, "text", from_arrow_type(pa.list_(_FINDING_TYPE)).simpleString()
    )
    return docs.select("doc_id", findings.alias("findings"))


def redact_documents(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace secrets in ``text`` with ``[REDACTED]``, preserving all rows, other columns, and clean or null texts."""
    return docs.withColumn(
        "text", coalesce(map_texts(scanner.redact, "text", "string"), "text")
    )
