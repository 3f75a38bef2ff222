"""Test the Jaccard operators against worked examples and a brute-force Python reference."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from affinity.catalog import queries, recommend, sql
from affinity.follows.recommend import build_followed_sets, build_follower_sets
from affinity.operators.jaccard import hubs, minhash, nearest, prefixes, strong
from affinity.operators.jaccard import pairs as exact_pairs
from affinity.operators.jaccard.nearest import (
    nearest_sets,
    nearest_sets_with_unseen_members,
)
from affinity.operators.jaccard.pairs import (
    full_similarity_matrix,
    find_neighbours,
    overlapping_pairs,
    score_pairs,
)
from affinity.operators.jaccard.sets import build_sets
from affinity.operators.jaccard.strong import strong_links, strong_pairs
from affinity.plans.joins import measure_join
from tests import awkward_data
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    reference_components,
    create_df,
    check_concurrently,
    fetch_sql_rows,
)

HUB_SETTINGS = {
    "no hubs": (1000, 1000),
    "some hubs": (12, 1000),
    "more hubs than fit": (4, 3),
    "all hubs": (0, 1000),
}


@pytest.fixture(params=HUB_SETTINGS)
def any_hubs(request, monkeypatch, packed_products):
    hub_holders, max_hubs = HUB_SETTINGS[request.param]
    monkeypatch.setattr(hubs, "HUB_HOLDERS", hub_holders)
    monkeypatch.setattr(hubs, "MAX_HUBS", max_hubs)


def random_sets(seed, n_sets=90):
    """Generate small sets with skewed member frequencies, producing many ties and duplicate sets."""
    rng = random.Random(seed)
    weights = [1 / rank**1.3 for rank in range(1, 61)]
    return {
        entity: set(rng.choices(range(60), weights, k=rng.choice([1, 2, 3, 5, 12])))
        for entity in range(n_sets)
    }


def create_sets_df(spark, sets):
    rows = [(entity, member) for entity, members in sets.items() for member in members]
    return build_sets(
        create_df(spark, rows * 2 + [(None, 1), (1, None)], "e bigint, m bigint"),
        "e",
        "m",
    )


def reference_overlaps(sets):
    counts = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
    )
    return [(a, b, i, u, i / u) for a, b, i, u in counts if i]


def reference_top_k(pairs, k):
    ranked = {}
    for pair in sorted(pairs, key=lambda pair: (-pair[4], pair[1])):
        ranked.setdefault(pair[0], []).append(pair)
    return [
        (*pair, rank)
        for group in ranked.values()
        for rank, pair in enumerate(group[:k], start=1)
    ]


def test_similarity_matrix_includes_disjoint_pairs(spark):
    sets_df = create_sets_df(
        spark, {1: {10, 11, 12}, 2: {11, 12, 13, 14}, 3: {14, 15}, 4: {10}}
    )
    assert_same_rows(
        full_similarity_matrix(sets_df, 3),
        [(1, 2, 2, 5, 0.4), (1, 3, 0, 5, 0.0), (2, 3, 1, 5, 0.2)],
    )


def test_followed_and_follower_similarities_match_worked_example(spark):
    follows = {1: (2, 3, 4), 2: (1, 3, 4, 5), 3: (4, 5), 4: (2, 3, 5), 5: (4,)}
    edges = create_df(
        spark,
        [(a, b) for a in follows for b in follows[a]],
        "user_id bigint, follows_id bigint",
    )
    by_followed = [2 / 5, 1 / 4, 2 / 4, 1 / 3, 2 / 4, 2 / 5, 1 / 4, 1 / 4, 1 / 2, 0]
    by_followers = [0, 1 / 3, 1 / 4, 1 / 3, 2 / 3, 1 / 5, 1 / 4, 2 / 5, 2 / 4, 2 / 5]
    for sets_df, expected in (
        (build_followed_sets(edges), by_followed),
        (build_follower_sets(edges), by_followers),
    ):
        assert [
            row.ji for row in sorted(full_similarity_matrix(sets_df, 5).collect())
        ] == pytest.approx(expected)


def test_exact_pair_operators_match_reference(spark):
    sets = random_sets(1)
    sets_df = create_sets_df(spark, sets)
    expected = reference_overlaps(sets)
    assert_same_rows(
        overlapping_pairs(sets_df), [pair for pair in expected if pair[0] < pair[1]]
    )
    assert_same_rows(find_neighbours(sets_df), expected)
    assert_same_rows(
        find_neighbours(sets_df, spark.range(3)),
        [pair for pair in expected if pair[0] < 3],
    )
    candidates = [
        (a, b) for a, b in permutations([*sets, 999], 2) if (a + 2 * b) % 5 == 0
    ]
    scored = score_pairs(sets_df, create_df(spark, candidates, "a bigint, b bigint"))
    assert_same_rows(scored, [pair for pair in expected if pair[:2] in candidates])


def test_strong_pairs_and_link_components_match_reference(spark, any_hubs):
    sets = random_sets(2)
    sets_df = create_sets_df(spark, sets)
    pairs = reference_overlaps(sets)

    def check(case):
        operator, threshold = case
        expected = [
            pair for pair in pairs if pair[0] < pair[1] and pair[4] >= threshold
        ]
        actual = operator(sets_df, threshold).collect()
        if operator is strong_pairs:
            assert_same_rows(actual, expected)
        else:
            assert reference_components(sets, actual) == reference_components(
                sets, [pair[:2] for pair in expected]
            )

    check_concurrently(
        check, [(strong_pairs, 0.2), (strong_pairs, 0.6), (strong_links, 0.7)]
    )


def test_nearest_sets(spark, any_hubs):
    sets = random_sets(4)
    sets_df = create_sets_df(spark, sets)
    pairs = reference_overlaps(sets)

    def check(restricted):
        key_filters = (spark.range(60), spark.range(0, 90, 2)) if restricted else ()
        allowed = [
            pair
            for pair in pairs
            if not restricted or (pair[0] < 60 and pair[1] % 2 == 0)
        ]
        assert_same_rows(
            nearest_sets(sets_df, 3, *key_filters), reference_top_k(allowed, 3)
        )

    check_concurrently(check, [False, True])


def test_nearest_sets_with_unseen_members(spark, any_hubs):
    sets = random_sets(5, 200)

    def check(k):
        rng = random.Random(k)
        offered = {
            entity: {member for member in members if rng.random() < 0.8}
            for entity, members in sets.items()
        }
        seen = {
            entity: sets[entity] | set(rng.sample(range(60), rng.choice([0, 0, 2, 55])))
            for entity in sets
        }
        rows = [
            (e, member, member in sets[e], member in offered[e])
            for e in seen
            for member in seen[e]
        ]
        members_df = create_df(
            spark, rows, "entity bigint, member bigint, held boolean, offered boolean"
        )

        candidates = [
            (a, b, *rest, len(offered[b] & seen[a]))
            for a, b, *rest in reference_overlaps(sets)
            if offered[b] - seen[a]
        ]
        assert_same_rows(
            nearest_sets_with_unseen_members(members_df, k),
            reference_top_k(candidates, k),
        )

    check_concurrently(check, [1, 4])


def test_member_shared_by_all_sets_avoids_join_explosion(spark):
    """A self-join on the shared member would produce five billion rows."""
    members = explode(array(lit(-1), col("id") * 2, floor(col("id") / 2) * 2 + 1))
    sets_df = build_sets(
        spark.range(100_000).select("id", members.alias("member")), "id", "member"
    )
    assert strong_pairs(sets_df, 0.5).count() == 50_000
    actual = (
        nearest_sets(sets_df, 3)
        .filter(col("a").isin(1, 777))
        .select("a", "rank", "b", "ji")
    )
    expected = [
        (1, 1, 0, 0.5),
        (1, 2, 2, 0.2),
        (1, 3, 3, 0.2),
        (777, 1, 776, 0.5),
        (777, 2, 0, 0.2),
        (777, 3, 1, 0.2),
    ]
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def many_hubs(spark):
    """Return sets with 10 of 40 frequent members plus one unique member, and their pairwise intersection sizes."""
    rng = random.Random(7)
    sets = {
        entity: {*rng.sample(range(40), 10), 100 + entity} for entity in range(6_000)
    }
    masks = np.array(
        [
            sum(1 << member for member in members if member < 40)
            for members in sets.values()
        ]
    )
    overlaps = np.bitwise_count(masks[:, None] & masks)
    np.fill_diagonal(overlaps, 0)
    return create_sets_df(spark, sets), overlaps


def spy_on_calls(monkeypatch, module, name):
    """Patch a module's function and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_strong_pairs_prunes_candidates_with_many_hubs(many_hubs, monkeypatch):
    monkeypatch.setattr(hubs, "HUB_HOLDERS", 100)
    (sets_df, overlaps), join_calls = many_hubs, spy_on_calls(
        monkeypatch, strong, "pair_up"
    )
    assert_same_rows(
        strong_pairs(sets_df, 0.5).select("a", "b"),
        np.argwhere(np.triu(overlaps >= 8)).tolist(),
    )
    assert measure_join(*join_calls[0]).pairs < len(overlaps) ** 2 / 2 / 10


@pytest.mark.parametrize(("hub_holders", "threshold"), [(1000, 0.5), (12, 0.25)])
def test_prefix_filter_preserves_all_strong_pairs(
    spark, monkeypatch, hub_holders, threshold
):
    monkeypatch.setattr(hubs, "HUB_HOLDERS", hub_holders)
    monkeypatch.setattr(prefixes, "FILTER_ABOVE", 0)
    monkeypatch.setattr(prefixes, "MATCHES_PER_LOOKUP", 0)
    sets = random_sets(2)
    join_calls = spy_on_calls(monkeypatch, prefixes, "pair_up")
    expected = [
        pair
        for pair in reference_overlaps(sets)
        if pair[0] < pair[1] and pair[4] >= threshold
    ]
    assert_same_rows(strong_pairs(create_sets_df(spark, sets), threshold), expected)
    assert join_calls


def test_prefix_filter_excludes_frequent_non_hub_members(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "OVERHEAD_ROWS", 0)
    sets = {entity: {-1, -2, entity // 2, 1_000 + entity} for entity in range(1_000)}
    join_calls = spy_on_calls(monkeypatch, prefixes, "pair_up")
    assert_same_rows(
        strong_pairs(create_sets_df(spark, sets), 0.6),
        [(a, a + 1, 3, 5, 0.6) for a in range(0, 1_000, 2)],
    )
    assert measure_join(*join_calls[0]).pairs == 2 * len(sets)


def test_nearest_sets_scores_pairs_once_and_limits_shuffle_with_many_hubs(
    many_hubs, monkeypatch
):
    monkeypatch.setattr(hubs, "HUB_HOLDERS", 100)
    (sets_df, overlaps), k, n_tiles = many_hubs, 3, 6
    tile_calls, merge_calls = (
        spy_on_calls(monkeypatch, nearest, name) for name in ("tiled_groups", "_merge")
    )
    nearest_ids = np.argsort(10 - overlaps, axis=1, kind="stable")[:, :k].tolist()
    expected = [
        (a, rank, b)
        for a, neighbours in enumerate(nearest_ids)
        for rank, b in enumerate(neighbours, start=1)
    ]
    assert_same_rows(nearest_sets(sets_df, k).select("a", "rank", "b"), expected)
    assert tile_calls[0][-1].pairs <= len(overlaps) ** 2
    assert merge_calls[0][1].count() <= (k + 1) * len(overlaps) * n_tiles


def test_index_size_is_bounded_with_hub_movie_and_hub_user(
    spark, tmp_path, monkeypatch
):
    """Movie 0 has 600 tokens and user 0 likes 600 movies, so a self-join would produce 359,400 pairs for each."""
    monkeypatch.setattr(hubs, "HUB_HOLDERS", 100)
    users_by_movie = {
        movie: [0, *range(5 * movie + 1, 5 * movie + 10 + movie % 3)]
        for movie in range(600)
    }
    tables = {
        "movies": [(movie, "title") for movie in users_by_movie],
        "movie_ratings": [
            (user, movie, 5.0)
            for movie, users in users_by_movie.items()
            for user in users
        ],
        "movie_tags": [
            (1, movie, f"w{n}", None)
            for n in range(600)
            for movie in (0, 1 + n // 3, 1 + n // 2)
        ],
    }
    data_dir = awkward_data.write_data_dir(tmp_path, tables)
    search_calls = spy_on_calls(monkeypatch, recommend, "leading_matches")

    def check(name):
        assert_matches_sql(
            getattr(queries, name)(spark, data_dir),
            data_dir,
            getattr(sql, name.upper()),
        )

    check_concurrently(check, ["recommend_tags", "recommend_from_liked_movies"])
    assert [index.count() < 600 * 15 for index, *_ in search_calls] == [True, True]


def test_dominant_user_below_hub_threshold_is_indexed_by_class(
    spark, tmp_path, monkeypatch
):
    """User 0 likes 600 movies, so a self-join would produce 359,400 pairs. Other users like at most three."""
    users_by_movie = {
        movie: [0, *range(5 * movie + 1, 5 * movie + 10 + movie % 3)]
        for movie in range(600)
    }
    tables = {
        "movies": [(movie, "title") for movie in users_by_movie],
        "movie_ratings": [
            (user, movie, 5.0)
            for movie, users in users_by_movie.items()
            for user in users
        ],
    }
    data_dir = awkward_data.write_data_dir(tmp_path, tables)
    search_calls = spy_on_calls(monkeypatch, recommend, "leading_matches")
    assert_matches_sql(
        queries.recommend_from_liked_movies(spark, data_dir),
        data_dir,
        sql.RECOMMEND_FROM_LIKED_MOVIES,
    )
    assert len(users_by_movie) < hubs.HUB_HOLDERS
    assert search_calls[0][0].count() < 600 * 15


@pytest.mark.parametrize("crowded", [500, 5])
def test_minhash_has_high_recall_and_no_false_positives(spark, crowded):
    sets = random_sets(6, 200)
    expected = {
        pair
        for pair in reference_overlaps(sets)
        if pair[0] < pair[1] and pair[4] >= 0.5
    }
    actual = list(
        map(
            tuple,
            minhash.find_similar_pairs_lsh(
                create_sets_df(spark, sets), 0.5, crowded_bucket=crowded
            ).collect(),
        )
    )
    assert {pair for pair in expected if pair[4] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_similar_users_approx_has_high_recall_and_no_false_positives(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = {
        (u1, u2, ji)
        for u1, u2, _, _, ji in fetch_sql_rows(data_dir, sql.SIMILAR_USERS_STRONG)
    }
    actual = set(map(tuple, queries.similar_users_approx(spark, data_dir).collect()))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_score_pairs_joins_on_members_only_for_large_sets(spark, monkeypatch):
    monkeypatch.setattr(exact_pairs, "MAX_LISTED_MEMBERS", 4)
    sets = random_sets(3, 30)
    join_calls = spy_on_calls(monkeypatch, exact_pairs, "tiled_join")
    candidates = list(permutations(sets, 2))
    assert_same_rows(
        score_pairs(
            create_sets_df(spark, sets),
            create_df(spark, candidates, "a bigint, b bigint"),
        ),
        reference_overlaps(sets),
    )
    large_set_pairs = [
        (a, b) for a, b in candidates if max(len(sets[a]), len(sets[b])) > 4
    ]
    assert_same_rows(join_calls[0][0].select("a", "b"), large_set_pairs)
