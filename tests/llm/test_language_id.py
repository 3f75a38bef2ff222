"""Test the string kernel and model fit against reference implementations, and check accuracy on held-out texts."""

import math

import numpy as np
import pytest

from affinity.llm import language_id, queries
from affinity.llm.corpus import read_table
from affinity.llm.language_id import (
    Landmarks,
    LanguageClassifier,
    fit_language_classifier,
    identify_languages,
    filter_by_language,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, create_documents_df, prose

EXAMPLES = [
    (language, prose(n, 5 + n, language)) for language in SYLLABLES for n in range(20)
]


def reference_kernel(left, right):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n]
            for n in range(1, language_id.NGRAM_ORDER + 1)
            for i in range(len(padded) - n + 1)
        }

    return len(extract_ngrams(left) & extract_ngrams(right)) / math.sqrt(
        len(extract_ngrams(left)) * len(extract_ngrams(right))
    )


def reference_kernel_matrix(texts, landmarks):
    return np.array(
        [[reference_kernel(text, landmark) for landmark in landmarks] for text in texts]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        *enumerate(text for _, text in EXAMPLES * 2),
        *EDGE_CASE_TEXTS,
        (1, None),
        (2, "123"),
    ]
    languages = (
        [language for language, _ in EXAMPLES * 2]
        + [None] * len(EDGE_CASE_TEXTS)
        + ["zz", "zz"]
    )
    return fit_language_classifier(create_documents_df(spark, texts, languages))


def test_kernel_counts_shared_ngrams():
    passages = ["banana", "Ananas 🍍", "b", *(prose(n, 30) for n in range(8))]
    texts = ["", "a", "BANANA", "漢字\0", *(prose(n, 20 * n) for n in range(70))]
    assert Landmarks(passages).kernel(texts) == pytest.approx(
        reference_kernel_matrix(texts, passages)
    )


def test_scores_equal_kernel_times_dual_coefficients():
    basis = Landmarks([text for _, text in EXAMPLES])
    dual = np.random.default_rng(0).normal(size=(len(EXAMPLES), 3))
    texts = [prose(n, 25, "bb") for n in range(100, 110)]
    outputs = LanguageClassifier(
        tuple(SYLLABLES), basis, basis.gram_weights(dual)
    ).outputs(texts)
    assert outputs == pytest.approx(basis.kernel(texts) @ dual, abs=1e-4)


def test_fit_matches_kernel_ridge_regression_when_all_examples_are_landmarks(
    classifier,
):
    train_texts = [text for _, text in EXAMPLES]
    test_texts = [prose("new", 12, language) for language in SYLLABLES]
    targets = np.array(
        [[language == label for label in SYLLABLES] for language, _ in EXAMPLES]
    )
    dual = np.linalg.solve(
        reference_kernel_matrix(train_texts, train_texts)
        + language_id.RIDGE_PENALTY * np.eye(len(train_texts)),
        targets,
    )
    assert classifier.languages == tuple(SYLLABLES)
    assert classifier.outputs(test_texts) == pytest.approx(
        reference_kernel_matrix(test_texts, train_texts) @ dual, abs=1e-4
    )


def test_classifies_edge_case_documents(spark, classifier):
    rows = identify_languages(
        create_documents_df(spark, EDGE_CASE_TEXTS), classifier
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_TEXTS]
    for row, (_, text) in zip(rows, EDGE_CASE_TEXTS):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)


def test_long_text_is_not_truncated(classifier):
    assert classifier.outputs(["ta " * 50_000 + prose(1, 500, "cc")]).argmax() == 2


def test_filter_drops_unknown_and_unselected_languages(spark, classifier):
    texts = [
        (1, prose(90, 30, "aa")),
        (2, prose(90, 30, "bb")),
        (3, "Привет как дела"),
        (4, None),
        (5, "42"),
    ]
    docs_df = create_documents_df(spark, texts)
    assert filter_by_language(docs_df, classifier).dtypes == docs_df.dtypes
    assert_same_rows(
        filter_by_language(docs_df, classifier).select("doc_id"), [(1,), (2,)]
    )
    assert_same_rows(
        filter_by_language(docs_df, classifier, ["bb", "und"]).select("doc_id"), [(2,)]
    )


def test_untrained_classifier_predicts_undetermined(spark, classifier):
    untrained = fit_language_classifier(create_documents_df(spark, []))
    assert_same_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), untrained),
        [(1, "und", 0.0)],
    )
    assert (
        identify_languages(create_documents_df(spark, []), classifier).collect() == []
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in predictions_df.filter("held_out")
        .select("lang", "lang_pred")
        .collect()
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
