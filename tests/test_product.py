"""Test that sparse product sums match across partition layouts and that pruning preserves the top k."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from affinity.operators.product import kernel, plan
from affinity.operators.product.plan import (
    PartitionLayout,
    ProductSide,
    choose_layout,
    sparse_product,
)
from affinity.plans.joins import JoinSize
from tests.helpers import assert_same_rows, create_df

LAYOUTS = {
    "plain join": ({}, 300),
    "blocks of left keys": ({"PACK_ABOVE": 0}, 300),
    "shards of right keys": ({"PACK_ABOVE": 0}, 10),
    "fetching blocks": ({"PACK_ABOVE": 0, "ENTRIES_PER_TASK": 400}, 100),
    "fetching blocks, hot key and term": (
        {"PACK_ABOVE": 0, "ENTRIES_PER_TASK": 400, "HEAVY_ENTRIES": 60},
        100,
    ),
    "grid, hot key and term": (
        {
            "PACK_ABOVE": 0,
            "ENTRIES_PER_TASK": 400,
            "HEAVY_ENTRIES": 60,
            "choose_layout": lambda *_: PartitionLayout(2, 3),
        },
        100,
    ),
}


def random_entries(seed, keys):
    """Generate skewed entries: the first key has every term, and a third of the keys have term 0."""
    rng = random.Random(seed)
    terms_by_key = {
        key: {*rng.sample(range(1, 150), 3), *([0] if i % 3 == 0 else [])}
        for i, key in enumerate(keys)
    }
    terms_by_key[keys[0]] = set(range(150))
    return [
        (key, len(terms), term, rng.random())
        for key, terms in terms_by_key.items()
        for term in terms
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pair_sums_match_reference(spark, monkeypatch, layout):
    overrides, n_left = LAYOUTS[layout]
    for name, value in overrides.items():
        monkeypatch.setattr(plan, name, value)
    monkeypatch.setattr(kernel, "MATCHES_PER_CHUNK", 50)
    left = random_entries(1, range(-5, n_left))
    right = random_entries(2, [f"é{number}" for number in range(300)])

    counts = Counter()
    xy_sums = Counter()
    y_sums = Counter()
    for a, a_size, term, x in left:
        for b, b_size, _, y in (entry for entry in right if entry[2] == term):
            pair = (a, a_size, b, b_size)
            counts[pair] += 1
            xy_sums[pair] += x * y
            y_sums[pair] += y

    actual = sparse_product(
        ProductSide(
            create_df(spark, left, "a bigint, a_size int, term bigint, x double"),
            "a",
            ["a_size"],
        ),
        ProductSide(
            create_df(spark, right, "b string, b_size int, term bigint, y double"),
            "b",
            ["b_size"],
        ),
        on=["term"],
        shortlist=lambda pairs: pairs["matches"] > 0,
        sums={"xy": ("x", "y"), "y": (None, "y")},
    )
    assert_same_rows(
        actual, [(*pair, n, xy_sums[pair], y_sums[pair]) for pair, n in counts.items()]
    )


def test_keys_with_identical_terms_fetch_posting_lists_once(spark, monkeypatch):
    for name, value in {
        "PACK_ABOVE": 0,
        "ENTRIES_PER_TASK": 400,
        "choose_layout": lambda *_: PartitionLayout(16, 1),
    }.items():
        monkeypatch.setattr(plan, name, value)
    shuffle_inputs, original = [], plan.group_evenly
    monkeypatch.setattr(
        plan,
        "group_evenly",
        lambda df, *args: shuffle_inputs.append(df) or original(df, *args),
    )
    rows = [(key, key % 20 * 5 + term) for key in range(200) for term in range(5)]
    left, right = (
        ProductSide(create_df(spark, rows, f"{key} bigint, term bigint"), key)
        for key in "ab"
    )
    actual = sparse_product(left, right, ["term"], lambda pairs: pairs["matches"] > 0)
    assert_same_rows(
        actual, [(a, b, 5) for a in range(200) for b in range(a % 20, 200, 20)]
    )
    assert shuffle_inputs[0].agg(F.sum(F.size("b"))).first()[0] == len(rows)


@given(st.integers(1, 10**12), st.integers(1, 10**12), st.integers(1, 10**4))
def test_layout_bounds_entries_per_task(left_rows, right_rows, matches_per_row):
    size = JoinSize(
        left_rows, right_rows, left_rows * min(matches_per_row, right_rows), 1, 1
    )
    blocks, shards = choose_layout(size, cores=8)
    assert blocks * shards >= 8
    assert left_rows / blocks <= plan.ENTRIES_PER_TASK
    assert min(right_rows, size.pairs / blocks) / shards <= plan.ENTRIES_PER_TASK


def test_dense_product_shuffles_far_fewer_rows_than_matches():
    size = JoinSize(4_000_000, 13_000_000, 2e10, 50_000, 50_000)
    blocks, shards = choose_layout(size, cores=8)
    assert size.left_rows * shards + size.right_rows * blocks < size.pairs / 20


SCORES = st.sampled_from([-1.0, 0.0, 0.25, 1 / 3, 1 / 3 + 1e-12, 1.0, 4e12])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), SCORES, SCORES, SCORES), min_size=1),
    st.integers(1, 4),
)
def test_top_k_candidates_include_exact_top_k(rows, k):
    keys = np.array(sorted(row[0] for row in rows))
    lower, exact, upper = np.sort([row[1:] for row in rows]).T
    ranked = sorted(np.flatnonzero(exact >= 0), key=lambda i: -exact[i])
    expected = {
        i for key in set(keys) for i in [i for i in ranked if keys[i] == key][:k]
    }
    assert expected <= set(kernel.top_k_candidates(keys, lower, upper, k))
    assert expected == set(kernel.top_k_candidates(keys, exact, exact, k))
