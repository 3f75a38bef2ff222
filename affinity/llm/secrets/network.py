"""A character-level CNN that classifies a secret candidate from its value and surrounding context.

Characters are embedded and convolved. Max and mean pooling are applied separately to the left context, the candidate
and the right context, so candidates can have any length. A hidden layer maps the pooled features to a single logit.
"""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from affinity.llm.batches import lengths_to_offsets, slice_by_size
from affinity.llm.learning import (
    Weights,
    train_with_adam,
    init_weights,
    sigmoid,
    accumulate_embedding_gradients,
)

Snippet = tuple[str, str, str]
"""A candidate's left context, value and right context."""

ALPHABET_SIZE = 129
"""The 128 ASCII characters plus one shared symbol for all non-ASCII characters."""

EMBEDDING, WIDTH, FILTERS, HIDDEN = 10, 5, 32, 24
NUM_SEGMENTS = 3

CHARS_PER_BATCH = 2**15
CHUNK_CHARS = 512
"""Longer candidates are split into overlapping chunks and scored by their maximum chunk logit."""

STEPS, BATCH_SIZE, LEARNING_RATE = 600, 64, 0.01


def first_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights. Characters in the same class, such as digits, start with similar embeddings."""
    predicates = (str.isdigit, str.islower, str.isupper, str.isspace)
    char_classes = np.float32(
        [
            [predicate(chr(code)) for predicate in predicates]
            for code in range(ALPHABET_SIZE)
        ]
    )
    embedding = init_weights(rng, 4, ALPHABET_SIZE, EMBEDDING)
    embedding[:, : len(predicates)] = 2 * char_classes
    pooled_dim = 2 * NUM_SEGMENTS * FILTERS
    return {
        "embedding": embedding,
        "filters": init_weights(rng, WIDTH * EMBEDDING, FILTERS, WIDTH * EMBEDDING),
        "filter_bias": np.zeros((FILTERS, 1), np.float32),
        "hidden": init_weights(rng, pooled_dim, pooled_dim, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN, np.float32),
        "output": init_weights(rng, HIDDEN, HIDDEN),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, snippets: Sequence[Snippet]
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return the logits and a backward function that maps logit gradients to weight gradients."""
    # Pad each side by half the kernel width so that convolution windows never read an adjacent snippet's text.
    pad = "\0" * (WIDTH // 2)
    segments = [
        segment
        for before, value, after in snippets
        for segment in (pad + before, value or "\0", after + pad)
    ]
    lengths = np.array([len(segment) for segment in segments])
    starts = lengths_to_offsets(lengths)[:-1]
    sizes = lengths.astype(np.float32)
    codes = np.minimum(
        np.frombuffer("".join([pad, *segments, pad]).encode("utf-32-le"), np.uint32),
        ALPHABET_SIZE - 1,
    )

    embedded = weights["embedding"][codes].ravel()
    windows = np.ascontiguousarray(
        sliding_window_view(embedded, WIDTH * EMBEDDING)[::EMBEDDING]
    )
    conv_out = np.maximum(weights["filters"] @ windows.T + weights["filter_bias"], 0)
    maxima = np.maximum.reduceat(conv_out, starts, axis=1)
    means = np.add.reduceat(conv_out, starts, axis=1) / sizes
    pooled = np.vstack([maxima, means]).T.reshape(len(snippets), -1)
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(d_logits: np.ndarray) -> Weights:
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        d_maxima, d_means = np.split(
            (d_hidden @ weights["hidden"].T).reshape(len(segments), -1).T, 2
        )
        is_max = (conv_out == np.repeat(maxima, lengths, axis=1)).astype(conv_out.dtype)
        d_conv = is_max * np.repeat(
            d_maxima / np.add.reduceat(is_max, starts, axis=1), lengths, axis=1
        )
        d_conv = (d_conv + np.repeat(d_means / sizes, lengths, axis=1)) * (conv_out > 0)
        d_embedded = np.zeros((EMBEDDING, len(codes)), conv_out.dtype)
        for offset, grad in enumerate(np.split(weights["filters"].T @ d_conv, WIDTH)):
            d_embedded[:, offset : offset + len(windows)] += grad
        return {
            "embedding": accumulate_embedding_gradients(
                codes, d_embedded.T, ALPHABET_SIZE
            ),
            "filters": d_conv @ windows,
            "filter_bias": d_conv.sum(axis=1, keepdims=True),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }

    return hidden @ weights["output"] + weights["output_bias"], backward


def predict_logits(weights: Weights, snippets: Sequence[Snippet]) -> np.ndarray:
    """Return one logit per snippet, batching the computation to bound memory use."""
    snippet_indices, chunks = [], []
    for index, (before, value, after) in enumerate(snippets):
        last_start = max(0, len(value) - CHUNK_CHARS)
        for start in (*range(0, last_start, CHUNK_CHARS - WIDTH), last_start):
            snippet_indices.append(index)
            chunks.append((before, value[start : start + CHUNK_CHARS], after))
    max_logits = np.full(len(snippets), -np.inf)
    for batch_slice in slice_by_size(
        np.array([WIDTH + sum(map(len, chunk)) for chunk in chunks]), CHARS_PER_BATCH
    ):
        np.maximum.at(
            max_logits,
            snippet_indices[batch_slice],
            forward(weights, chunks[batch_slice])[0],
        )
    return max_logits


def train(
    initial_weights: Weights,
    snippets: Sequence[Snippet],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
    learning_rate: float,
    seed: int,
) -> Weights:
    """Minimize the weighted logistic loss on binary labels, sampling without replacement within each epoch."""
    rng = np.random.default_rng(seed)
    weights = {name: layer.copy() for name, layer in initial_weights.items()}
    epoch_indices = [
        rng.permutation(len(labels)) for _ in range(0, steps * BATCH_SIZE, len(labels))
    ]
    batches = iter(
        np.concatenate(epoch_indices)[: steps * BATCH_SIZE].reshape(steps, BATCH_SIZE)
    )

    def compute_gradients() -> Weights:
        batch = next(batches)
        logits, backward = forward(weights, [snippets[index] for index in batch])
        return backward(
            (
                (sigmoid(logits) - labels[batch]) * sample_weights[batch] / BATCH_SIZE
            ).astype(np.float32)
        )

    train_with_adam(weights, compute_gradients, steps, learning_rate)
    return weights
