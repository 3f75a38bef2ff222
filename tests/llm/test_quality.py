"""Tests for perplexities against a recursive Python Kneser-Ney model, and thresholds against exact quantiles."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from affinity.llm import queries
from affinity.llm.corpus import read_table
from affinity.llm.quality import classifier
from affinity.llm.quality.classifier import (
    classify_quality,
    compute_perplexities,
    apply_language_thresholds,
)
from affinity.llm.quality.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNey,
    estimate_discounts,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose


def extract_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_model(texts, order):
    counts = {
        order: Counter(gram for text in texts for gram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {
        n: (
            0,
            *estimate_discounts(*(list(freqs.values()).count(k) for k in (1, 2, 3, 4))),
        )
        for n, freqs in counts.items()
    }
    successors = defaultdict(list)
    for freqs in counts.values():
        for gram, count in freqs.items():
            successors[gram[:-1]].append(count)

    @cache
    def probability(gram):
        if not gram:
            return 1 / 256
        successor_counts = successors[gram[:-1]]
        count = counts[len(gram)][gram]
        discount = discounts[len(gram)]
        if not successor_counts:
            return probability(gram[1:])
        backoff_mass = sum(discount[min(freq, 3)] for freq in successor_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(gram[1:])
        ) / sum(successor_counts)

    return probability


def test_estimate_discounts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 0, 20, 10)
        == estimate_discounts(10, 1, 500, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "hot_grams"), [(5, 300), (1, 2**18)])
def test_perplexities_match_reference_including_edge_cases(
    spark, monkeypatch, order, hot_grams
):
    monkeypatch.setattr(classifier, "HOT_GRAMS", hot_grams)
    trusted = [
        (n, prose(n, 40, language)) for n, language in enumerate(["aa", "bb", "cc"] * 5)
    ]
    docs_df = create_documents_df(spark, trusted + EDGE_CASE_TEXTS)
    model = reference_model([text for _, text in trusted], order)
    doc_log_probs = [
        (key, [math.log(model(gram)) for gram in extract_ngrams(text, order)])
        for key, text in trusted + EDGE_CASE_TEXTS
    ]
    expected = [
        (key, None, len(logps), math.exp(-math.fsum(logps) / len(logps)))
        for key, logps in doc_log_probs
    ]
    assert_same_rows(
        compute_perplexities(docs_df, docs_df.doc_id.between(0, 99), order), expected
    )


def test_conditional_probabilities_sum_to_one(spark):
    counts = Counter(
        int.from_bytes(gram) for gram in extract_ngrams(prose(1, 300, "bb"), 3)
    )
    model = KneserNey.estimate(
        create_df(spark, list(counts.items()), "gram bigint, count bigint"), 3
    )
    query_grams = [
        (int.from_bytes(context) << 8 | last,)
        for context in (b"sc", b"?c", b"??")
        for last in range(256)
    ]
    sums = Counter()
    for gram, log10p in model.log10_probabilities(
        create_df(spark, query_grams, "gram bigint")
    ).collect():
        sums[gram >> 8] += 10**log10p
    assert list(sums.values()) == pytest.approx([1, 1, 1])


def test_thresholds_are_computed_per_language(spark):
    rows = (
        [("aa", 1.5 * n) for n in range(1, 11)]
        + [(None, 150.0 * n) for n in range(1, 6)]
        + [("tied", 7.0)] * 4
    )
    actual = apply_language_thresholds(
        create_df(spark, rows, "lang string, perplexity double"), 0.8
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual if not row.keep],
        [("aa", 13.5), ("aa", 15.0), (None, 750.0)],
    )
    assert {row.lang: row.threshold for row in actual} == pytest.approx(
        {"aa": 12, None: 600, "tied": 7}, rel=3e-4
    )


def test_handles_no_trusted_text_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    assert_same_rows(
        compute_perplexities(docs_df, docs_df.doc_id < 0).select("perplexity"),
        [(256.0,), (256.0,)],
    )
    empty_df = create_documents_df(spark, [])
    assert classify_quality(empty_df, empty_df.doc_id > 0).collect() == []


def test_separates_high_and_low_quality_held_out_text(spark, medium_dir):
    scored_df = queries.quality_perplexity(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert np.mean([row.keep for row in rows if row.quality == 1]) > 0.97
    assert np.mean([row.keep for row in rows if row.quality == 0]) < 0.5
