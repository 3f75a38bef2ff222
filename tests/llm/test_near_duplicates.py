"""Test SimHash near-duplicate groups against a brute-force pairwise comparison in Python."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from affinity.llm.batches import lengths_to_offsets, parent_indices
from affinity.llm.near_duplicates import bk_tree, links
from affinity.llm.near_duplicates.bk_tree import SLOTS, Forest
from affinity.llm.near_duplicates.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, reference_components, create_df
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose, split_words


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(seed, n):
    """Generate chains and dense clusters of fingerprints using random walks that flip one to three bits per step."""
    rng, fingerprints = random.Random(seed), [0]
    while len(set(fingerprints)) < n:
        start = rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(fingerprints)
        fingerprints.append(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted({to_signed_int64(bits) for bits in fingerprints})


def test_edge_labels_equal_hamming_distance_to_each_ancestor():
    nodes = np.array(clustered_fingerprints(1, 300))
    forest = Forest.grow(nodes, np.array([300]))
    assert len(set(forest.edges)) == 300
    for node in range(1, 300):
        ancestor = node
        while ancestor:
            ancestor, label = divmod(int(forest.edges[ancestor]), SLOTS)
            assert hamming_distance(int(nodes[node]), int(nodes[ancestor])) == label


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_forest_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bk_tree, "VISITS_AT_ONCE", 5_000)
    nodes = np.array(clustered_fingerprints(2, 400))
    sizes = np.array([1, 250, 149])
    matches = np.hstack(
        list(Forest.grow(nodes, sizes).search(nodes, parent_indices(sizes), radius))
    )
    trees = [tree.tolist() for tree in np.split(nodes, lengths_to_offsets(sizes)[1:-1])]
    expected = [
        (a, b)
        for tree in trees
        for a in tree
        for b in tree
        if 0 < hamming_distance(a, b) <= radius
    ]
    assert sorted(zip(*matches.tolist())) == sorted(expected)


def test_search_prunes_most_nodes(monkeypatch):
    nodes = np.random.default_rng(0).integers(-(2**63), 2**63, 2048)
    comparison_counts = []
    hamming = bk_tree.hamming
    forest = Forest.grow(nodes, np.array([2048]))
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: comparison_counts.append(len(left)) or hamming(left, right),
    )
    list(forest.search(nodes, np.zeros(2048, int), 2))
    assert sum(comparison_counts) < 0.1 * 2048**2


@pytest.mark.parametrize("radius", [0, 2, 3])
@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**10, 10**12])
def test_shard_masks_guarantee_recall_and_bound_expected_shard_size(
    radius, n_fingerprints
):
    masks = [mask % 2**64 for mask in links.build_shard_masks(n_fingerprints, radius)]
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)
    assert all(
        n_fingerprints / 2 ** mask.bit_count() < links.TREE_NODES for mask in masks
    )


@pytest.mark.parametrize(
    ("tree_nodes", "broadcast_rows", "radius", "strangers"),
    [(2048, 10**6, 2, 128), (16, 0, 3, 128), (64, 10**6, 2, 1e-7)],
)
def test_components_match_brute_force_across_shard_band_and_broadcast_settings(
    spark, monkeypatch, tree_nodes, broadcast_rows, radius, strangers
):
    monkeypatch.setattr(links, "STRANGERS_PER_ROW", strangers)
    monkeypatch.setattr(links, "TREE_NODES", tree_nodes)
    monkeypatch.setattr("affinity.plans.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    nodes = clustered_fingerprints(3, 600)
    edges = links.build_hamming_edges(
        create_df(spark, [(node,) for node in nodes], "fingerprint bigint"), radius
    ).collect()
    reference_edges = [
        pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= radius
    ]
    assert reference_components(nodes, edges) == reference_components(
        nodes, reference_edges
    )


@pytest.fixture(scope="module")
def corpus():
    """Return edge cases, progressively edited copies and unrelated texts, each with its SimHash and expected group."""
    words = prose("original", 3_000).split()
    edited_copies = [
        (n, " ".join(["changed"] * 4 * n + words[4 * n :]).upper()) for n in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_copies,
        *((100 + n, prose(n, 50)) for n in range(20)),
    ]
    simhashes = [reference_simhash(text) for _, text in texts]
    components = reference_components(
        set(simhashes),
        [
            pair
            for pair in combinations(set(simhashes), 2)
            if hamming_distance(*pair) <= 2
        ],
    )
    assert len(set(components.values())) < len(components)
    return [
        (doc_id, text, simhash, components[simhash])
        for (doc_id, text), simhash in zip(texts, simhashes)
    ]


def min_id_in_group(corpus, group):
    return min(
        (
            doc_id
            for doc_id, _, _, doc_group in corpus
            if doc_group == group and doc_id is not None
        ),
        default=None,
    )


def test_groups_are_labeled_by_min_doc_id(spark, corpus):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, [row[:2] for row in corpus])
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, simhash, min_id_in_group(corpus, group))
            for doc_id, _, simhash, group in corpus
        ],
    )


def test_deduplication_keeps_one_full_row_per_group(spark, corpus):
    docs_df = create_documents_df(spark, [row[:2] for row in corpus])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    group_by_text = {text: group for _, text, _, group in corpus}
    expected = [
        (min_id_in_group(corpus, group), group) for group in set(group_by_text.values())
    ]
    assert_same_rows(
        [(row.doc_id, group_by_text[row.text]) for row in deduplicated_df.collect()],
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
