"""Tests for the graph jobs against reference implementations in Python."""

import os
import random
from collections import defaultdict

import pytest

from affinity.follows import queries
from affinity.operators import graph
from tests.helpers import (
    assert_same_rows,
    reference_components,
    create_df,
    fetch_sql_rows,
)

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


def load_followers(data_dir):
    """Map each account to its set of followers, excluding self-follows."""
    followers = {}
    for user, followed in fetch_sql_rows(
        data_dir, "SELECT user_id, follows_id FROM follow_edges"
    ):
        followers.setdefault(user, set())
        followers.setdefault(followed, set()).update({user} - {followed})
    return followers


def reference_pagerank(followers, iterations):
    out_degrees = defaultdict(int)
    for sources in followers.values():
        for src in sources:
            out_degrees[src] += 1
    scores = {node: 1 / len(followers) for node in followers}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(scores)
            + 0.85 * sum(scores[src] / out_degrees[src] for src in sources)
            for node, sources in followers.items()
        }
    return scores.items()


def reference_hop_counts(followers, targets):
    hops, frontier, depth = {}, set(targets), 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            src for node in frontier for src in followers.get(node, ())
        } - set(hops), depth + 1
    return hops


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_influence_rank_matches_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        queries.follow_influence_rank(spark, data_dir),
        reference_pagerank(load_followers(data_dir), 20),
    )


def test_influence_rank_with_high_degree_account(
    spark, awkward_dir, cluster_like, monkeypatch
):
    monkeypatch.setattr(graph, "HOT_DEGREE", 10)
    scores_df = queries.follow_influence_rank(spark, awkward_dir, iterations=7)
    assert_same_rows(scores_df, reference_pagerank(load_followers(awkward_dir), 7))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_reach_matches_reference_bfs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    followers = load_followers(data_dir)
    hops = reference_hop_counts(
        followers, sorted(followers, key=lambda node: (-len(followers[node]), node))[:1]
    )
    assert_same_rows(
        queries.follow_reach(spark, data_dir),
        [(node, hops.get(node)) for node in followers],
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_audience_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    followers = load_followers(data_dir)
    rows = queries.follow_audience_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(node, len(sources)) for node, sources in followers.items() if sources],
    )
    for node, n_followers, estimate in rows:
        audience_size = len(
            followers[node].union(*(followers[src] for src in followers[node])) - {node}
        )
        assert estimate >= n_followers
        assert abs(estimate - audience_size) <= 0.1 * audience_size + 2


def test_shortest_hop_counts_on_long_chain_with_random_edges(spark):
    rng = random.Random(0)
    edges = [(n + 1, n) for n in range(200)] + [
        (n, n + rng.randint(-4, 30)) for n in rng.sample(range(5, 200), 60)
    ]
    followers = defaultdict(set)
    for src, dst in edges:
        followers[dst].add(src)
    actual_df = graph.shortest_hop_counts(
        create_df(spark, edges, "src bigint, dst bigint"), spark.range(1)
    )
    assert_same_rows(actual_df, reference_hop_counts(followers, [0]).items())


def test_connected_components_on_chain_star_and_isolated_nodes(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "12"})
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (7000, 7000),
    ]
    nodes = {node for edge in edges for node in edge} | {-1}
    actual_df = graph.connected_components(
        create_df(spark, [(node,) for node in nodes], "node bigint"),
        create_df(spark, edges, "src bigint, dst bigint"),
    )
    expected = reference_components(nodes, edges)
    labels = list(expected.values())
    assert_same_rows(
        actual_df,
        [(node, label, labels.count(label)) for node, label in expected.items()],
    )


def test_leftover_checkpoint_count_does_not_grow_with_iterations(spark):
    ring_df = create_df(
        spark, [(node, (node + 1) % 5) for node in range(5)], "src bigint, dst bigint"
    )

    def count_leftover_checkpoints(iterations):
        initial_count = len(os.listdir(spark.conf.get("spark.checkpoint.dir")))
        graph.pagerank(ring_df, iterations=iterations).collect()
        return len(os.listdir(spark.conf.get("spark.checkpoint.dir"))) - initial_count

    assert count_leftover_checkpoints(1) == count_leftover_checkpoints(11) == 1
