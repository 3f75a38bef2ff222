"""Test TF-IDF against hand-computed values and the three search strategies against a brute-force Python reference."""

import math
import random
from collections import Counter

import pytest

from affinity.documents import scoring, search
from affinity.operators.search import cells, grid, pruning
from affinity.operators.search.matching import score_all_matches, best_matches
from affinity.operators.tfidf import tfidf
from affinity.plans.staging import stage
from tests.helpers import assert_same_rows, create_df

CORPUS = [
    (1, "red red red fox"),
    (2, "red hen"),
    (3, "grey hen hen"),
    (4, "owl"),
    (5, None),
]
SCORES = [
    ("red", 1, 1.0, 1.0, 1.0),
    ("fox", 1, 1 / 3, 2.0, 2 / 3),
    ("red", 2, 1.0, 1.0, 1.0),
    ("hen", 2, 1.0, 1.0, 1.0),
    ("grey", 3, 0.5, 2.0, 1.0),
    ("hen", 3, 1.0, 1.0, 1.0),
    ("owl", 4, 1.0, 2.0, 2.0),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df(spark, CORPUS, "doc_id bigint, text string")


def test_both_tfidf_implementations_match_expected_scores(spark, corpus):
    assert_same_rows(scoring.document_tfidf(corpus), SCORES)
    words_df = create_df(
        spark,
        [(word, doc_id) for doc_id, text in CORPUS for word in (text or "").split()],
        "w string, d bigint",
    )
    assert_same_rows(
        tfidf(words_df, "w", "d").select("w", "d", "tf", "idf", "tf_idf"), SCORES
    )
    subset_scores_df = tfidf(words_df, "w", "d", corpus=words_df.filter("d = 1"))
    assert_same_rows(
        subset_scores_df.filter("d = 1").select("w", "idf"),
        [("red", -1.0), ("fox", 0.0)],
    )


def test_finds_top_document_per_word(corpus):
    expected = [
        ("red", 1, 1.0),
        ("fox", 1, 2 / 3),
        ("hen", 2, 1.0),
        ("grey", 3, 1.0),
        ("owl", 4, 2.0),
    ]
    assert_same_rows(search.find_top_document_per_word(corpus), expected)


def test_scores_are_unchanged_when_vocabulary_exceeds_broadcast_threshold(
    corpus, monkeypatch
):
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 130)
    assert_same_rows(scoring.document_tfidf(corpus), SCORES)


def test_ranking_counts_repeated_words_and_ignores_partial_matches(corpus):
    words = ["hen", "hen", "fox", "ow", "unknown"]
    assert_same_rows(
        search.rank_documents(corpus, words), [(2, 1, 2.0), (3, 2, 2.0), (1, 3, 2 / 3)]
    )
    assert_same_rows(search.rank_documents(corpus, words, k=1), [(2, 1, 2.0)])


@pytest.fixture(scope="module", params=["smooth", "tied"])
def problem(spark, request):
    rng = random.Random(request.param)

    def generate_score():
        return (
            rng.random() ** 6 + 1e-12
            if request.param == "smooth"
            else 1 / rng.choice([1, 3, 3, 30, 300, 300])
        )

    index_rows = [
        (term, target, generate_score())
        for term in range(30)
        for target in rng.sample(range(200), 200 // (term + 1))
    ]
    query_rows = [
        (q, term, rng.randint(1, 3))
        for q in range(80)
        for term in rng.sample(range(32), 1 + q % 9)
    ]
    scores = Counter()
    for query, term, weight in query_rows:
        scores.update(
            {
                (query, target): weight * score
                for index_term, target, score in index_rows
                if index_term == term
            }
        )
    return (
        stage(create_df(spark, index_rows, "term bigint, target bigint, score double")),
        stage(create_df(spark, query_rows, "query bigint, term bigint, weight bigint")),
        [(*pair, total) for pair, total in scores.items()],
    )


def get_expected_top_k(scores, k):
    sorted_rows = sorted(
        scores, key=lambda row: (-math.floor(row[2] * 1e9 + 0.5), row[1])
    )
    top_k_per_query = (
        [row for row in sorted_rows if row[0] == query][:k]
        for query in {row[0] for row in scores}
    )
    return [
        (*row, rank)
        for rows in top_k_per_query
        for rank, row in enumerate(rows, start=1)
    ]


def test_score_all_matches(problem):
    index_df, queries_df, scores = problem
    assert_same_rows(score_all_matches(index_df, queries_df), scores)


@pytest.mark.parametrize("prune_above", [0, math.inf])
def test_top_k_is_exact_with_and_without_pruning(
    spark, problem, packed_products, monkeypatch, prune_above
):
    monkeypatch.setattr(pruning, "PRUNE_ABOVE", prune_above)
    index_df, queries_df, scores = problem
    excluded = {row[:2] for row in get_expected_top_k(scores, 1)} | {
        row[:2] for row in get_expected_top_k(scores, 40) if row[0] % 10 == 0
    }
    top_k_df = pruning.leading_matches(
        index_df,
        queries_df,
        3,
        create_df(spark, excluded, "query bigint, target bigint"),
    )
    assert_same_rows(
        top_k_df,
        get_expected_top_k([row for row in scores if row[:2] not in excluded], 3),
    )


@pytest.mark.parametrize("k", [2, 500])
def test_best_matches(problem, packed_products, k):
    index_df, queries_df, scores = problem
    assert_same_rows(
        best_matches(index_df, queries_df, k), get_expected_top_k(scores, k)
    )
    assert_same_rows(
        best_matches(index_df, queries_df.filter("query < 9"), k),
        get_expected_top_k([row for row in scores if row[0] < 9], k),
    )


@pytest.mark.parametrize(("k", "shards"), [(3, 1), (3, 17), (500, 5)])
def test_large_search_avoids_shuffling_matches_and_candidates(
    spark, problem, monkeypatch, k, shards
):
    monkeypatch.setattr(pruning, "GRID_ABOVE", 0)
    monkeypatch.setattr(grid, "_pieces_and_shards", lambda *_: (4, shards))
    monkeypatch.setattr(cells, "MATCHES_PER_CHUNK", 50)
    monkeypatch.setattr(
        pruning,
        "best_matches",
        lambda *_: pytest.fail("the lists were joined to the queries"),
    )
    index_df, queries_df, scores = problem
    excluded = {row[:2] for row in get_expected_top_k(scores, 1)} | {
        row[:2] for row in get_expected_top_k(scores, 40) if row[0] % 10 == 0
    }
    excluded_df = create_df(
        spark,
        [*excluded, *excluded, (999, 1), (1, 999), (1, None)],
        "query int, target int",
    )
    expected = get_expected_top_k([row for row in scores if row[:2] not in excluded], k)
    assert_same_rows(
        pruning.leading_matches(index_df, queries_df, k, excluded_df), expected
    )


@pytest.mark.parametrize(("room", "returned_per_result"), [(1_000, 2), (0, 8)])
def test_top_k_is_shuffled_once_per_shard_group_when_it_fits_in_a_task(
    spark, problem, monkeypatch, room, returned_per_result
):
    monkeypatch.setattr(pruning, "GRID_ABOVE", 0)
    monkeypatch.setattr(grid, "_pieces_and_shards", lambda *_: (4, 8))
    monkeypatch.setattr(grid, "LEADERS_PER_PIECE", room, raising=False)
    captured_dfs = []
    original_rank_matches = grid.rank_matches
    monkeypatch.setattr(
        grid,
        "rank_matches",
        lambda df, k: captured_dfs.append(stage(df))
        or original_rank_matches(captured_dfs[-1], k),
    )
    index_df, queries_df, scores = problem
    excluded = {row[:2] for row in get_expected_top_k(scores, 2)}
    expected = get_expected_top_k([row for row in scores if row[:2] not in excluded], 3)
    excluded_df = create_df(spark, excluded, "query bigint, target bigint")
    assert_same_rows(
        pruning.leading_matches(index_df, queries_df, 3, excluded_df), expected
    )
    assert sum(df.count() for df in captured_dfs) <= returned_per_result * len(expected)


def test_oversized_query_falls_back_to_joins(problem, monkeypatch):
    monkeypatch.setattr(pruning, "GRID_ABOVE", 0)
    monkeypatch.setattr(grid, "ROWS_PER_SHARD", 8)
    monkeypatch.setattr(
        pruning, "grid_matches", lambda *_: pytest.fail("a task was given too much")
    )
    index_df, queries_df, scores = problem
    assert_same_rows(
        pruning.leading_matches(index_df, queries_df, 3, max_copies=math.inf),
        get_expected_top_k(scores, 3),
    )
