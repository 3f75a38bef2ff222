"""A bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016).

Each word's input concatenates its embedding, the mean embedding of its character n-grams, and the evidence scores of
both. Arrays are laid out as ``[step, direction, unit, window]``, so that one batched matrix multiplication covers both
directions of all windows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from affinity.llm.batches import lengths_to_offsets
from affinity.llm.learning import (
    Weights,
    train_with_adam,
    init_weights,
    sigmoid,
    accumulate_embedding_gradients,
)
from affinity.llm.toxicity.inputs import PADDING, Words

EMBEDDING_ROWS, EMBEDDING, EVIDENCE = 2**15, 4, 3
INPUTS = 2 * EMBEDDING + EVIDENCE
HIDDEN = 12
ATTENTION = 8

EVIDENCE_SCALE = 4.0
EMBEDDING_SCALE = 0.3
"""Scales down the effective learning rate of the embeddings to avoid overfitting to rare words."""

WINDOWS_PER_BATCH = 256
STEPS, BATCH_SIZE, LEARNING_RATE = 160, 48, 0.02


class Batch(NamedTuple):
    """A training batch: words, evidence features per distinct word, windows, and one label per window."""

    words: Words
    evidence: np.ndarray
    windows: np.ndarray
    labels: np.ndarray


def first_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights, with update gate biases spanning timescales from one word to a full window."""
    gate_bias = np.zeros((2, 3 * HIDDEN, 1), np.float32)
    gate_bias[:, :HIDDEN, 0] = np.linspace(1, -4, HIDDEN)
    return {
        "words": np.zeros((EMBEDDING_ROWS, EMBEDDING), np.float32),
        "grams": np.zeros((EMBEDDING_ROWS, EMBEDDING), np.float32),
        "from_input": init_weights(rng, INPUTS, 2, 3 * HIDDEN, INPUTS),
        "from_state": init_weights(rng, 4 * HIDDEN, 2, 3 * HIDDEN, HIDDEN),
        "gate_bias": gate_bias,
        "attention": init_weights(rng, 2 * HIDDEN, ATTENTION, 2 * HIDDEN),
        "query": init_weights(rng, ATTENTION, ATTENTION),
        "output": init_weights(rng, 2 * HIDDEN, 2 * HIDDEN),
        "output_bias": np.zeros(1, np.float32),
    }


def embed(weights: Weights, words: Words, evidence: np.ndarray) -> np.ndarray:
    """Return one input vector per distinct word, followed by a zero vector for padding."""
    ngram_embeddings = sum(
        weights["grams"].take(buckets % EMBEDDING_ROWS, axis=0)
        for buckets in words.gram_slots
    )
    ngram_means = (
        np.add.reduceat(
            ngram_embeddings.T, lengths_to_offsets(words.gram_counts)[:-1], axis=1
        )
        / words.gram_counts
    )
    embeddings = EMBEDDING_SCALE * np.hstack(
        [weights["words"][words.word_slots % EMBEDDING_ROWS], ngram_means.T]
    )
    return np.pad(
        np.hstack([embeddings, EVIDENCE_SCALE * evidence]), ((0, 1), (0, 0))
    ).astype(weights["words"].dtype)


def forward(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the window logits and a backward function that maps logit gradients to weight and input gradients."""
    codes = np.stack([windows.T, windows.T[::-1]], axis=1)
    embedded = inputs.take(codes, axis=0)
    is_word = (codes != PADDING)[:, :, None].astype(inputs.dtype)
    states = np.zeros((len(codes) + 1, 2, HIDDEN, len(windows)), inputs.dtype)
    gates = []
    for step, state in enumerate(states[:-1]):
        input_proj = weights["from_input"] @ embedded[step].mT + weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gate_values = sigmoid(input_proj[:, : 2 * HIDDEN] + state_proj[:, : 2 * HIDDEN])
        update, reset, recurrent_term = (
            gate_values[:, :HIDDEN] * is_word[step],
            gate_values[:, HIDDEN:],
            state_proj[:, 2 * HIDDEN :],
        )
        candidate = np.tanh(input_proj[:, 2 * HIDDEN :] + reset * recurrent_term)
        states[step + 1] = state + update * (candidate - state)
        gates.append((update, reset, recurrent_term, candidate))

    gru_out = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ gru_out)
    attention_scores = np.where(windows.T != PADDING, weights["query"] @ keys, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,suw->uw", attention, gru_out)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention_scores = attention * np.einsum(
            "uw,suw->sw", d_pooled, gru_out - pooled
        )
        d_keys = weights["query"][:, None] * d_attention_scores[:, None] * (1 - keys**2)
        d_gru_out = attention[:, None] * d_pooled + weights["attention"].T @ d_keys
        d_states = np.stack([d_gru_out[:, :HIDDEN], d_gru_out[::-1, HIDDEN:]], axis=1)

        d_input_proj, d_state_proj = np.empty(
            (2, len(codes), 2, 3 * HIDDEN, len(windows)), inputs.dtype
        )
        d_state = 0
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(gates))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1, out=d_state_proj[step]
            )
            d_state = (
                d_state * (1 - update) + weights["from_state"].mT @ d_state_proj[step]
            )
        gradients = {
            "from_input": (d_input_proj @ embedded).sum(axis=0),
            "from_state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": (d_keys @ gru_out.mT).sum(axis=0),
            "query": np.einsum("sw,saw->a", d_attention_scores, keys),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_embedded = (d_input_proj.mT @ weights["from_input"]).reshape(-1, INPUTS)
        return gradients, accumulate_embedding_gradients(
            codes.ravel() % len(inputs), d_embedded, len(inputs)
        )

    return weights["output"] @ pooled + weights["output_bias"], backward


def predict_window_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per window, batching the computation to bound memory use."""
    logits = np.empty(len(windows))
    for start in range(0, len(windows), WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + WINDOWS_PER_BATCH)
        logits[batch_slice] = forward(weights, inputs, windows[batch_slice])[0]
    return logits


def loss_gradient(weights: Weights, batch: Batch) -> Weights:
    """Compute the gradient of the mean logistic loss over a batch."""
    words = batch.words
    logits, backward = forward(
        weights, embed(weights, words, batch.evidence), batch.windows
    )
    gradients, d_inputs = backward((sigmoid(logits) - batch.labels) / len(logits))
    d_words, d_ngram_means = np.split(
        EMBEDDING_SCALE * d_inputs[:-1, : 2 * EMBEDDING], 2, axis=1
    )
    d_ngrams = np.repeat(
        d_ngram_means / words.gram_counts[:, None].astype(np.float32),
        words.gram_counts,
        axis=0,
    )
    return gradients | {
        "words": accumulate_embedding_gradients(
            words.word_slots % EMBEDDING_ROWS, d_words, EMBEDDING_ROWS
        ),
        "grams": sum(
            accumulate_embedding_gradients(
                buckets % EMBEDDING_ROWS, d_ngrams, EMBEDDING_ROWS
            )
            for buckets in words.gram_slots
        ),
    }


def train(batches: Sequence[Batch], seed: int, steps: int = STEPS) -> Weights:
    """Train the network with Adam, reshuffling the batch order every epoch."""
    rng = np.random.default_rng(seed)
    weights = first_weights(rng)
    batch_indices = (
        index for _ in range(steps) for index in rng.permutation(len(batches))
    )
    train_with_adam(
        weights,
        lambda: loss_gradient(weights, batches[next(batch_indices)]),
        steps,
        LEARNING_RATE,
    )
    return weights
