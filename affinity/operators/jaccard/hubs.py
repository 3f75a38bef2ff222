"""Exclude high-frequency members (hubs) from the similarity join.

A member that occurs in ``n`` sets generates ``n^2`` pairs, so a few hot keys, the *hubs*, would dominate the cost.
:func:`find_candidate_pairs` therefore joins on non-hub members only, and attaches each set's short hub list to
complete the overlap count. Sets that share only hubs can then be compared by equivalence class instead of pairwise.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    when,
)

from affinity.operators.jaccard.prefixes import count_candidate_overlaps
from affinity.operators.jaccard.sets import alias_pair_side, shared_members
from affinity.operators.product.kernel import Shortlist, Sums
from affinity.operators.ranking import top_k
from affinity.plans.joins import JoinSize, filter_by_keys, measure_join, skew_join
from affinity.plans.parallel import register_pickle_by_value
from affinity.plans.staging import stage

HUB_HOLDERS = 4_000
"""A member that occurs in more than this many sets is a hub."""

MAX_HUBS = 1_000
"""Maximum size of the broadcast hub table and of each set's hub list. Remaining members are joined as usual."""

MAX_OUTLIERS = 16
"""An outlier alone generates more than ``1 / MAX_OUTLIERS`` of all matches, so there are at most this many."""

OUTLIER_HOLDERS = 500
"""A member that occurs in at most this many sets is cheaper to join than to handle separately."""

register_pickle_by_value(__name__)


class CandidatePairs(NamedTuple):
    """The ``pairs`` that share a non-hub member, and the ``profiles`` that list each set's hubs.

    Hub IDs are assigned by descending frequency, and lists are sorted rarest first. Without hubs, ``profiles`` is None.
    """

    pairs: DataFrame
    profiles: DataFrame | None


def find_candidate_pairs(
    sets: DataFrame,
    shortlist: Shortlist,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
    *,
    traits: Sequence[str] = ("size",),
    sums: Sums | None = None,
    hub_lists: Mapping[str, Column] | None = None,
    threshold: float | None = None,
    outliers: bool = False,
) -> CandidatePairs:
    """Generate candidate pairs between ``sources`` (as ``a``) and ``targets`` (as ``b``). Both default to all sets.

    The pairs come from ``shared_members`` over non-hub members, with each side's ``hub_lists`` attached. ``hub_lists``
    maps a column name to a predicate selecting the hubs to include; the default is one list, ``hubs``, with all of
    them. ``shortlist`` has no access to the lists, but can use :func:`jaccard_bounds`.

    Use ``threshold`` only for all-pairs searches based on ``matches`` alone. Pairs that cannot reach it, and pairs with
    ``a >= b``, may then be pruned.

    With ``outliers``, the few members that generate a large share of all matches are hubs even below ``HUB_HOLDERS``.
    This is worthwhile when ``shortlist`` keeps nearly every pair.
    """
    hub_lists = hub_lists or {"hubs": lit(True)}

    def get_join_sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
        return filter_by_keys(members, "entity", sources), filter_by_keys(
            members, "entity", targets
        )

    def count_overlaps(
        members: DataFrame, join_size: JoinSize | None = None
    ) -> DataFrame:
        if threshold is None:
            return shared_members(
                *get_join_sides(members),
                shortlist,
                [*traits, "n_hubs"],
                sums,
                join_size,
            )
        return count_candidate_overlaps(
            members, shortlist, [*traits, "n_hubs"], join_size, threshold
        )

    join_size = measure_join(*get_join_sides(sets), "member")
    hub_threshold = HUB_HOLDERS
    if outliers:
        hub_threshold = min(
            hub_threshold,
            max(OUTLIER_HOLDERS, math.isqrt(int(join_size.pairs) // MAX_OUTLIERS)),
        )
    if min(join_size.widest_left, join_size.widest_right) <= hub_threshold:
        pairs = count_overlaps(sets.withColumn("n_hubs", lit(0)), join_size)
        null_hub_cols = {
            f"{side}_{name}": lit(None).cast("array<int>")
            for side in "ab"
            for name in hub_lists
        }
        return CandidatePairs(pairs.withColumns(null_hub_cols), None)

    non_hubs, profiles = _split_hub_members(sets, traits, hub_lists, hub_threshold)
    pairs = count_overlaps(non_hubs)
    for side in "ab":
        pairs = skew_join(
            pairs,
            alias_pair_side(profiles.select("entity", *hub_lists), side),
            side,
            "left",
        )
    return CandidatePairs(pairs, profiles)


def _split_hub_members(
    sets: DataFrame,
    traits: Sequence[str],
    hub_lists: Mapping[str, Column],
    hub_threshold: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the non-hub member rows with their set's ``n_hubs``, and the profiles of sets that contain hubs."""
    frequent_members = (
        sets.groupBy("member").count().filter(col("count") > hub_threshold)
    )
    ranked = top_k(frequent_members, [desc("count"), "member"], MAX_HUBS)
    is_hub = (col("count") > HUB_HOLDERS) | (col("rank") <= MAX_OUTLIERS)
    hubs = ranked.filter(is_hub).select("member", col("rank").alias("hub"))
    tagged = sets.join(broadcast(stage(hubs)), "member", "left")
    hub_list_aggs = (
        sort_array(collect_list(when(predicate, col("hub"))), asc=False).alias(name)
        for name, predicate in hub_lists.items()
    )
    per_set = tagged.filter(col("hub").isNotNull()).groupBy("entity", *traits)
    profiles = stage(
        per_set.agg(count("*").cast("int").alias("n_hubs"), *hub_list_aggs)
    )
    non_hubs = skew_join(
        tagged.filter(col("hub").isNull()),
        profiles.select("entity", "n_hubs"),
        "entity",
        "left",
    )
    return stage(non_hubs.drop("hub").fillna({"n_hubs": 0})), profiles.drop("n_hubs")


def max_common_hubs(pairs: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return an upper bound on each pair's shared hub count, for use in a shortlist callback."""
    return np.minimum(pairs["a_n_hubs"], pairs["b_n_hubs"])


def jaccard_bounds(
    pairs: Mapping[str, np.ndarray], shared: str = "matches"
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's Jaccard index including hubs, for use in a shortlist callback."""
    size_sum = pairs["a_size"] + pairs["b_size"]
    min_overlap = pairs[shared]
    max_overlap = np.minimum(
        min_overlap + max_common_hubs(pairs),
        np.minimum(pairs["a_size"], pairs["b_size"]),
    )
    return min_overlap / (size_sum - min_overlap), max_overlap / (
        size_sum - max_overlap
    )


def count_common_hubs(left: str = "a_hubs", right: str = "b_hubs") -> Column:
    """Count the hubs shared by two array columns, treating null as empty."""
    return coalesce(array_size(array_intersect(left, right)), lit(0))


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the largest overlap because pairs found through hubs may have partial counts."""
    metrics = pairs.drop("a", "b").columns
    return pairs.groupBy("a", "b").agg(
        *((F.min if name == "u" else F.max)(name).alias(name) for name in metrics)
    )


def hub_suffixes(profiles: DataFrame) -> DataFrame:
    """Explode profiles to one row per set and ``hub``, slicing ``hubs`` to that hub and the more frequent ones.

    All hubs shared by two sets lie in the suffixes that start at their rarest shared hub. A set whose suffix is too
    short to reach the required similarity can therefore be skipped for that hub (prefix filtering).
    """
    exploded = profiles.select("*", posexplode("hubs").alias("place", "hub"))
    return exploded.withColumn(
        "hubs", F.slice("hubs", col("place") + 1, MAX_HUBS)
    ).drop("place")


def suffix_jaccard_upper_bound() -> Column:
    """Return the highest Jaccard index that a :func:`hub_suffixes` row can reach through its hubs alone."""
    return array_size("hubs") / col("size")
