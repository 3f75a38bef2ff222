"""Exact ``k`` nearest neighbours of every set, ordered by ``ji`` descending and then by entity.

Pairs that share a non-hub member are scored exactly. This gives each set a score threshold (``floor``), its ``k``-th
best similarity so far. The remaining candidates share only hubs, and among candidates with the same hubs the
smallest sets always rank highest. Each set is therefore compared only with the first few candidates of each
equivalence class, and only for hubs through which it can still reach its threshold.

With few hubs there are few classes, and the cost is linear. With many, nearly every set forms its own class, and
the number of comparisons is quadratic in the number of sets, as for any exact search. Each pair is then compared once
using a few bitwise operations, and only about ``k`` rows per set and candidate tile are shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    max_by,
    sequence,
    when,
)

from affinity.operators.jaccard.hubs import (
    CandidatePairs,
    suffix_jaccard_upper_bound,
    count_common_hubs,
    deduplicate_pairs,
    hub_suffixes,
    jaccard_bounds,
    find_candidate_pairs,
    max_common_hubs,
)
from affinity.operators.jaccard.masks import top_k_in_tile
from affinity.operators.jaccard.sets import pair_size_sum, jaccard_columns
from affinity.operators.product.kernel import top_k_candidates
from affinity.operators.ranking import top_k
from affinity.plans.joins import filter_by_keys, measure_join, skew_join, tiled_groups
from affinity.plans.staging import stage


def nearest_sets(
    sets: DataFrame,
    k: int,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """For each set ``a``, return the ``k`` most similar other sets ``b`` that overlap it, with their ``rank``.

    ``sources`` and ``targets`` are single-column DataFrames that restrict ``a`` and ``b``.
    """

    def prune_candidates(batch: Mapping[str, np.ndarray]) -> np.ndarray:
        lower, upper = (
            np.where(batch["a"] != batch["b"], bound, -1)
            for bound in jaccard_bounds(batch)
        )
        return top_k_candidates(batch["a"], lower, upper, k)

    candidates, profiles = find_candidate_pairs(
        sets, prune_candidates, sources, targets
    )
    score_cols = jaccard_columns(col("matches") + count_common_hubs(), pair_size_sum())
    pairs = candidates.filter(col("a") != col("b")).select("a", "b", *score_cols)
    if profiles is None:
        return _top_k_neighbours(pairs, k)

    top_pairs = stage(_top_k_neighbours(pairs, k))
    queries = _with_score_threshold(
        filter_by_keys(profiles, "entity", sources), top_pairs, k
    ).withColumn("barred", lit(0))
    hub_pairs = _find_hub_neighbours(
        queries, filter_by_keys(profiles, "entity", targets), k
    )
    return _merge(top_pairs, hub_pairs, k)


def nearest_sets_with_unseen_members(
    members: DataFrame, k: int, sources: DataFrame | None = None
) -> DataFrame:
    """Like :func:`nearest_sets`, but restricted to neighbours that offer a member ``a`` has not seen.

    ``members`` has one row for each ``member`` that an ``entity`` has seen. ``held`` flags members of
    the entity's set, and ``offered`` flags held members that can be recommended to others. The result also has
    ``known``, the number of members offered by ``b`` that ``a`` has seen.
    """
    totals = members.groupBy("entity").agg(
        count_if("held").alias("size"), count_if("offered").alias("offers")
    )
    sets = stage(skew_join(members, totals.filter(col("size") > 0), "entity"))
    pairs, profiles = _find_candidates_with_seen_counts(sets, k, sources)
    has_unseen = col("known") < col("b_offers")
    if profiles is None:
        return _top_k_neighbours(pairs.filter(has_unseen), k).drop("b_offers")

    # Rank each candidate that offers no unseen members in its own group, so the same top-k pass retains all of them.
    ranked = stage(
        _top_k_neighbours(
            pairs.withColumn("spent", when(~has_unseen, col("b"))), k, ["spent"]
        )
    )
    top_pairs = ranked.filter(has_unseen).drop("spent", "b_offers")
    excluded = ranked.filter(~has_unseen).select("a", "b")

    excluded_counts = excluded.groupBy(col("a").alias("entity")).agg(
        count("*").alias("barred")
    )
    queries = _with_score_threshold(
        filter_by_keys(profiles, "entity", sources), top_pairs, k
    )
    queries = skew_join(queries, excluded_counts, "entity", "left").fillna(
        {"barred": 0}
    )
    # Candidates that offer only hubs are interchangeable only if they offer the same hubs.
    only_hubs = when(array_size("offered_hubs") == col("offers"), col("offered_hubs"))
    candidates = profiles.filter(col("offers") > 0).withColumn("only_hubs", only_hubs)
    hub_pairs = _find_hub_neighbours(queries, candidates, k, ["only_hubs"]).join(
        excluded, ["a", "b"], "left_anti"
    )
    return _merge(top_pairs, hub_pairs, k)


def _find_candidates_with_seen_counts(
    sets: DataFrame, k: int, sources: DataFrame | None
) -> CandidatePairs:
    """Find pairs sharing a non-hub member that may rank in the top ``k`` or need excluding from the hub search."""

    def prune_candidates(batch: Mapping[str, np.ndarray]) -> np.ndarray:
        (lower, upper), max_hub_overlap = jaccard_bounds(
            batch, "shared"
        ), max_common_hubs(batch)
        max_unseen = batch["b_offers"] - batch["known"]
        lower = np.where((max_unseen > max_hub_overlap) & (lower > 0), lower, -1)
        upper = np.where((max_unseen > 0) & (upper > 0), upper, -1)
        mask = (max_hub_overlap > 0) & (max_unseen <= max_hub_overlap)
        mask[top_k_candidates(batch["a"], lower, upper, k)] = True
        return mask

    candidates, profiles = find_candidate_pairs(
        sets,
        prune_candidates,
        sources,
        traits=["size", "offers"],
        sums={"shared": ("a_held", "b_held"), "known": (None, "b_offered")},
        hub_lists={
            "hubs": col("held"),
            "seen_hubs": lit(True),
            "offered_hubs": col("offered"),
        },
    )
    score_cols = jaccard_columns(col("shared") + count_common_hubs(), pair_size_sum())
    seen_count = (
        (col("known") + count_common_hubs("a_seen_hubs", "b_offered_hubs"))
        .cast("bigint")
        .alias("known")
    )
    pairs = candidates.filter(col("a") != col("b")).select(
        "a", "b", *score_cols, seen_count, "b_offers"
    )
    return CandidatePairs(pairs.filter(col("i") > 0), profiles)


def _top_k_neighbours(
    pairs: DataFrame, k: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return top_k(pairs, [desc("ji"), "b"], k, per=["a", *extra_keys])


def _with_score_threshold(
    profiles: DataFrame, top_pairs: DataFrame, k: int
) -> DataFrame:
    thresholds = top_pairs.filter(col("rank") == k).select(
        col("a").alias("entity"), col("ji").alias("floor")
    )
    return skew_join(profiles, thresholds, "entity", "left").fillna({"floor": 0.0})


def _find_hub_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, class_keys: Sequence[str] = ()
) -> DataFrame:
    """Pair query sets with the smallest candidates in each equivalence class, scored by shared hubs alone.

    A query needs ``k`` candidates per class, plus one for a possible self-match and one for each excluded
    candidate (counted in ``barred``). Ranks are bucketed into tiers that double in size, so the few queries that
    need a deep search do not increase the search depth of the others.
    """

    def get_tier(rank: Column) -> Column:
        return greatest(ceil(log2(rank / (k + 1))), lit(0))

    probes = hub_suffixes(queries.withColumn("depth", col("barred") + k + 1))
    probes = probes.filter(suffix_jaccard_upper_bound() >= col("floor"))
    probes = stage(
        probes.withColumn("tier", explode(sequence(lit(0), get_tier(col("depth")))))
    )
    max_depth = probes.agg(F.max("depth")).first()[0] or 1
    smallest = top_k(
        hub_suffixes(candidates),
        ["size", "entity"],
        max_depth,
        per=["hub", "hubs", *class_keys],
    )
    smallest = stage(
        smallest.withColumn("tier", get_tier(col("rank"))).drop("rank", *class_keys)
    )

    # Join on each shared hub, unless comparing with every candidate once produces fewer pairs.
    join_keys = ["hub", "tier"]
    plans = [
        (probes, smallest),
        (
            _longest_suffix_per_set(probes, col("tier").alias("asked")),
            _longest_suffix_per_set(smallest),
        ),
    ]
    join_size, sides = min(
        ((measure_join(*sides, join_keys), sides) for sides in plans),
        key=lambda plan: plan[0].pairs,
    )

    def score_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return top_k_in_tile(query_tile, candidate_tile)

    entity_type = queries.schema["entity"].dataType.simpleString()
    schema = f"a {entity_type}, b {entity_type}, shared smallint, sizes bigint, known smallint"
    pairs = (
        tiled_groups(*sides, join_keys, join_size)
        .applyInArrow(score_tile, schema)
        .filter(col("a") != col("b"))
    )
    return pairs.select(
        "a",
        "b",
        *jaccard_columns(col("shared"), col("sizes")),
        col("known").cast("bigint"),
    )


def _longest_suffix_per_set(suffixes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate to one row per set and ``extra_keys`` value, keeping the longest suffix and the lowest tier."""
    per_set = suffixes.groupBy(
        *suffixes.drop("hub", "hubs", "tier").columns, *extra_keys
    )
    merged = per_set.agg(
        max_by("hubs", array_size("hubs")).alias("hubs"), F.min("tier").alias("tier")
    )
    return merged.withColumn("hub", lit(0))


def _merge(top_pairs: DataFrame, hub_pairs: DataFrame, k: int) -> DataFrame:
    top_pairs = top_pairs.drop("rank")
    return _top_k_neighbours(
        deduplicate_pairs(top_pairs.unionByName(hub_pairs.select(*top_pairs.columns))),
        k,
    )
