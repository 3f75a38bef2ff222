"""Tests for secret detection rules on known cases and the network on held-out findings. All credentials are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from affinity.llm import queries
from affinity.llm.corpus import read_table
from affinity.llm.learning import sigmoid
from affinity.llm.secrets import network, training
from affinity.llm.secrets.labelling import label_findings
from affinity.llm.secrets.scanner import (
    SecretScanner,
    fit_scanner,
    fit_platt_scaling,
    recall_threshold,
    redact_documents,
    scan_documents,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.gradients import assert_gradient, to_noisy_float64
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "EXAMPLE0" * 2


def scan_text(scanner, text):
    [findings] = scanner.scan(pa.array([text])).to_pylist()
    return [
        (finding["kind"], text[finding["start"] : finding["end"]])
        for finding in findings
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(
        label_findings(
            create_documents_df(
                spark, [*((n, prose(n, 80)) for n in range(200)), *EDGE_CASE_TEXTS]
            )
        )
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🎬 \"API_Key\" :  'abc.de' and passwd=short", [("assign", "abc.de")]),
        (f"token={HEX}", [("assign", HEX), ("hex", HEX)]),
        (f"{HEX[1:]} {ACCESS[:-1]} x{ACCESS}x {HEX.upper()}", [("access", ACCESS)]),
        ("secret=token=abcdef", [("assign", "token=abcdef")]),
        ("secret: token: abcdef", []),
        ("ſecret=abcdef token\n=abcdef", []),
    ],
)
def test_high_confidence_rules(text, expected):
    assert scan_text(SecretScanner(), text) == expected


def test_gradient_matches_finite_differences():
    weights = to_noisy_float64(network.first_weights(np.random.default_rng(0)))
    snippets = [("key = ", "aB3é", ""), ("", "x" * 12, " after"), ("a", "b", "c")]
    output_grads = np.array([1.0, -2.0, 0.5])
    gradients = network.forward(weights, snippets)[1](output_grads)
    assert_gradient(
        lambda params: network.forward(params, snippets)[0] @ output_grads,
        weights,
        gradients,
    )


def test_batched_logits_match_individual_logits():
    weights = network.first_weights(np.random.default_rng(0))
    snippets = [
        ("", "abc", ""),
        ("left ", "Z9" * 40_000, " right"),
        ("", "", ""),
        ("x", "y", "z"),
    ]
    individual_logits = [
        network.predict_logits(weights, [snippet])[0] for snippet in snippets
    ]
    assert network.predict_logits(weights, snippets) == pytest.approx(
        individual_logits, abs=1e-4
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 8, 50_000)
    is_secret = rng.random(50_000) < sigmoid(0.3 * logits - 1)
    assert fit_platt_scaling(logits, is_secret) == pytest.approx((0.3, -1), abs=0.04)


def test_selects_highest_threshold_meeting_target_recall():
    assert [
        recall_threshold(np.arange(10) / 10, recall) for recall in (1, 0.85, 0.8, 0.01)
    ] == [0, 0.1, 0.2, 0.9]


def test_held_out_recall_and_false_positive_rate(spark, scanner):
    rows = label_findings(
        create_documents_df(spark, [(n, prose(n, 80)) for n in range(500, 560)]),
        lines=3_000,
    ).collect()
    probabilities = scanner.probabilities(
        [(row.before, row.value, row.after) for row in rows]
    )
    is_flagged = probabilities >= [scanner.thresholds[row.kind] for row in rows]
    is_secret = np.array([row.label == 1 for row in rows])
    assert is_flagged[is_secret].mean() > 0.95 and is_flagged[~is_secret].mean() < 0.01
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.01)


def test_network_detects_secrets_missed_by_rules_and_ignores_prose(scanner):
    key = "ghp_" + "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9vW1xY3zA5"
    assert scan_text(scanner, f"{prose(1, 30_000)} use {key} now") == [("opaque", key)]
    assert scan_text(scanner, "mysql://root:hX82kqPz01@localhost/db") == [
        ("value", "hX82kqPz01")
    ]
    assert (
        scan_text(
            scanner,
            "Note: internationalization matters, see https://example.org/a/long/path/to/it",
        )
        == []
    )


def test_edge_case_rows_are_scanned_and_redacted(spark, scanner):
    leaks = [(1, f"{ACCESS} é token: {HEX}, ok"), (None, f"{prose(2, 50_000)} {HEX}")]
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS + leaks)
    counts = [
        (row.doc_id, len(row.findings))
        for row in scan_documents(docs_df, scanner).collect()
    ]
    assert counts == [*((key, 0) for key, _ in EDGE_CASE_TEXTS), (1, 3), (None, 1)]

    redacted_df = redact_documents(docs_df, scanner)
    assert redacted_df.dtypes == docs_df.dtypes
    redacted_leaks = [
        (key, text.replace(HEX, "[REDACTED]").replace(ACCESS, "[REDACTED]"))
        for key, text in leaks
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text"), EDGE_CASE_TEXTS + redacted_leaks
    )


def test_empty_input_falls_back_to_rule_based_scanner(spark):
    empty_df = create_documents_df(spark, [])
    assert fit_scanner(label_findings(empty_df)) == SecretScanner()
    assert scan_documents(empty_df, SecretScanner()).collect() == []


def test_secret_spans_matches_reference_regexes(spark, medium_dir):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = (
        queries.secret_spans(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert any(row.spans for row in rows)
    for row in rows:
        matches = [
            (kind, match)
            for kind, (pattern, _) in patterns.items()
            for match in re.finditer(pattern, row.text)
        ]
        valid_spans = [
            (match.span(), kind)
            for kind, match in matches
            if len(match[1]) >= patterns[kind][1]
        ]
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for (start, end), kind in sorted(valid_spans, key=lambda span: span[0][0])
        )
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in patterns] == [
            spans.count(kind) for kind in patterns
        ]


def test_secret_spans_orders_full_matches_by_start_offset(spark, tmp_path):
    texts = [(1, f'🎬 token = "{HEX}"'), (2, f"{HEX}api_key={ACCESS}"), (3, None)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans = {1: "assign:2:35,hex:11:35", 2: "hex:0:25,assign:24:52,access:32:52", 3: ""}
    digests = [
        (key, hashlib.sha256(doc_spans.encode()).hexdigest())
        for key, doc_spans in spans.items()
    ]
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).select("doc_id", "base_sha256"),
        digests,
    )


def test_findings_from_all_documents_are_labelled(spark):
    values = [f"{number:024x}" for number in range(4_000)]
    findings_df = label_findings(
        create_documents_df(spark, list(enumerate(values))), lines=0
    )
    assert_same_rows(
        findings_df.select("value", "label"), [(value, 1) for value in values]
    )


def test_fit_scanner_uses_all_findings(spark, monkeypatch):
    monkeypatch.setattr(training, "STEPS", 20)
    rows = [
        ("value", "", f"{'xK9#' if n % 2 else 'page'}{n}", "", n % 2)
        for n in range(24_000)
    ]

    def fit(findings):
        return fit_scanner(
            create_df(
                spark,
                findings,
                "kind string, before string, value string, after string, label int",
            )
        )

    baseline = fit(rows)
    assert list(baseline.probabilities([row[1:4] for row in rows[:100]]) > 0.5) == [
        row[4] for row in rows[:100]
    ]
    assert (
        fit([*rows, ("value", "", "Z9" * network.CHUNK_CHARS, "", 1)]).calibration
        != baseline.calibration
    )


def test_weighted_calibration_matches_repeated_samples():
    logits = np.array([-2.0, -1, 0, 1, 3])
    is_secret = np.array([0, 1, 0, 1, 1]) > 0
    counts = np.array([9, 1, 4, 2, 7])
    repeated = np.repeat(logits, counts)
    expected = fit_platt_scaling(repeated, np.repeat(is_secret, counts))
    assert fit_platt_scaling(logits, is_secret, counts) == pytest.approx(expected)
    assert all(
        recall_threshold(logits, n / 23, counts) == recall_threshold(repeated, n / 23)
        for n in range(1, 24)
    )
