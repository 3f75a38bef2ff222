"""Tests for the toxicity network: a step-by-step reference, finite-difference gradients and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from affinity.llm import queries
from affinity.llm.corpus import read_table
from affinity.llm.learning import sigmoid
from affinity.llm.toxicity import network
from affinity.llm.toxicity.classifier import ToxicityModel, fit_toxicity, score_toxicity
from affinity.llm.toxicity.inputs import PADDING, STRIDE, WINDOW, Words
from tests.helpers import assert_same_rows
from tests.llm.gradients import assert_gradient, to_noisy_float64
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose

# Synthetic insults in a fictional language.
INSULTS = ["grumblax", "grumblor", "grumblish", "vorzik"]


def make_toxic_text(seed, n_words):
    return " ".join(
        f"{prose(f'{seed} {n}', n_words // 3)} {INSULTS[(seed + n) % 4]}"
        for n in range(3)
    )


@pytest.fixture(scope="module")
def batch():
    words = Words.of(pa.array([prose(1, 200), "Two, WORDS!", "é"]))
    windows = words.windows()[0]
    rng = np.random.default_rng(0)
    evidence = rng.random((len(words.spellings), network.EVIDENCE))
    return network.Batch(words, evidence, windows, np.arange(len(windows)) % 2.0)


@pytest.fixture(scope="module")
def weights():
    return to_noisy_float64(network.first_weights(np.random.default_rng(0)))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, make_toxic_text(n, 30 + n) if n % 4 == 0 else prose(n, 30 + n))
        for n in range(200)
    ]
    label = when(col("doc_id").between(0, 999), col("doc_id") % 4 == 0).when(
        col("doc_id") != 1007, False
    )
    return fit_toxicity(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS).withColumn("label", label),
        steps=60,
    )


def test_windows_overlap_and_cover_every_word():
    words = Words.of(pa.array(["", " ".join(f"w{n}" for n in range(300)), "... a b"]))
    windows, windows_per_text = words.windows()
    assert windows_per_text.tolist() == [0, 3, 1]
    assert windows[:3].tolist() == [
        list(range(start, start + WINDOW)) for start in (0, STRIDE, 300 - WINDOW)
    ]
    assert windows[3].tolist() == [300, 301, *[PADDING] * (WINDOW - 2)]


def test_network_matches_reference_implementation(weights, batch):
    def run_gru(direction, inputs):
        state = np.zeros(network.HIDDEN)
        for word in inputs:
            input_proj = np.split(
                weights["from_input"][direction] @ word
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["from_state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def compute_logit(inputs):
        states = np.hstack(
            [list(run_gru(0, inputs)), list(run_gru(1, inputs[::-1]))[::-1]]
        )
        attention = np.exp(np.tanh(states @ weights["attention"].T) @ weights["query"])
        return (
            attention @ states @ weights["output"] / attention.sum()
            + weights["output_bias"][0]
        )

    inputs = network.embed(weights, batch.words, batch.evidence)
    expected = [
        compute_logit(inputs[window[window != PADDING]]) for window in batch.windows
    ]
    assert network.predict_window_logits(
        weights, inputs, batch.windows
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences(weights, batch):
    def compute_loss(params):
        probs = sigmoid(
            network.predict_window_logits(
                params,
                network.embed(params, batch.words, batch.evidence),
                batch.windows,
            )
        )
        return -np.mean(np.log(np.where(batch.labels, probs, 1 - probs)))

    assert_gradient(compute_loss, weights, network.loss_gradient(weights, batch))


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_spellings(model):
    long_text = prose("long", 20_000)
    new_spellings = (
        f"{prose(1, 20)} GRUMBLY, {prose(2, 20)} grumblaxes {prose(3, 20)} vorziks"
    )
    scores = model.score(
        pa.array([long_text, f"{long_text} {make_toxic_text(999, 60)}", new_spellings])
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [False, True, True]


def test_scores_edge_case_rows(spark, model):
    rows = score_toxicity(create_documents_df(spark, EDGE_CASE_TEXTS), model).collect()
    assert [row.doc_id for row in rows] == [key for key, _ in EDGE_CASE_TEXTS]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert model.score(pa.array(["", "..."])).to_pylist() == [0, 0]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("texts", [[], [(1, "only clean text"), (2, None)]])
def test_scores_zero_when_training_data_lacks_a_class(spark, texts):
    untrained_model = fit_toxicity(
        create_documents_df(spark, texts).withColumn("label", lit(0))
    )
    assert untrained_model == ToxicityModel()
    assert_same_rows(
        score_toxicity(create_documents_df(spark, [(1, "text")]), untrained_model),
        [(1, 0.0)],
    )


def test_held_out_accuracy(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03
