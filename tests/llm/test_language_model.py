"""Test sharded automaton scores against a pure-Python interpolated n-gram model."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from affinity.llm import queries
from affinity.llm.corpus import read_table
from affinity.llm.lm import scoring, shards
from affinity.llm.lm.automaton import (
    BackoffAutomaton,
    NgramTrie,
    Smoothing,
    TokenStream,
)
from affinity.llm.lm.scoring import score_texts
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose, split_words

TEXTS = [*((n, prose(n, 10 * n)) for n in range(40)), *EDGE_CASE_TEXTS]


def reference_scores(texts, is_training, order=3):
    def extract_ngrams(text):
        tokens = (" start", *split_words(text), " end")
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    counts, context_counts = Counter(), Counter()
    for ngram in (
        ngram
        for doc_id, text in texts
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ):
        counts.update(ngram[start:] for start in range(len(ngram)))
        context_counts.update(ngram[start:-1] for start in range(len(ngram)))
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1))
        backoff_mass = (
            Smoothing.strength * max(context_counts[ngram[:-1]], 1) ** Smoothing.growth
        )
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + backoff_mass
        )

    for doc_id, text in texts:
        ngrams = extract_ngrams(text)
        n_in_vocab = sum(ngram[-1:] in counts for ngram in ngrams)
        base_score, score = (
            math.fsum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield doc_id, is_training(doc_id), len(ngrams), n_in_vocab, context_counts[
            ()
        ], base_score, score


@pytest.mark.parametrize(("order", "fan_out"), [(3, 8192), (1, 8192), (4, 2)])
def test_scores_match_reference_across_orders_and_fan_outs(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(scoring, "TEXT_BYTES_PER_BLOCK", 70_000)
    docs_df = create_documents_df(spark, TEXTS)
    expected = reference_scores(
        TEXTS, lambda doc_id: doc_id is not None and doc_id % 2 == 0, order
    )
    assert_same_rows(score_texts(docs_df, docs_df.doc_id % 2 == 0, order), expected)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    texts = [row[:2] for row in read_table(spark, small_dir, "documents").collect()]
    expected = reference_scores(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows(
        rows,
        [(doc_id, not is_training, *rest) for doc_id, is_training, *rest in expected],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("context", ["", "a", "a b", "c a", "b unknown"])
def test_transition_probabilities_sum_to_one(context):
    train_texts = ["a b c a b a", "b c", ""]
    continuations = [f"{context} {word}" for word in ("a", "b", "c", "", "other")]
    stream = TokenStream.of(pa.array(train_texts + continuations))
    trie = NgramTrie.of(stream, np.arange(len(stream.lengths)) < len(train_texts), 3)
    log_probs = BackoffAutomaton(
        trie, trie.counts, 4, Smoothing(strength=1.5)
    ).traverse(stream.symbols)
    next_token_indices = (
        np.cumsum(stream.lengths)[len(train_texts) - 1 : -1] + 1 + len(context.split())
    )
    assert sum(10 ** log_probs[next_token_indices]) == pytest.approx(1)


def test_plan_reuses_shuffle_and_avoids_broadcast(spark, small_dir):
    plan = get_final_plan(queries.language_model_scores(spark, small_dir))
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "Broadcast" not in plan
    )


def test_empty_training_set_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "two words")])
    empty_df = create_documents_df(spark, [])
    assert_same_rows(
        score_texts(docs_df, docs_df.doc_id < 0), [(1, False, 3, 0, 0, 0.0, 0.0)]
    )
    assert score_texts(empty_df, empty_df.doc_id > 0).collect() == []
