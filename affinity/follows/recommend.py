"""Account similarity and follow recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by

from affinity.operators.jaccard.nearest import nearest_sets
from affinity.operators.jaccard.pairs import find_neighbours, score_pairs
from affinity.operators.jaccard.sets import build_sets
from affinity.operators.ranking import top_k
from affinity.plans.joins import filter_by_key, single_key_table, skew_join, tiled_join
from affinity.plans.staging import AppendableTable, release, stage

MIN_SET_SIZE = 20
"""Minimum set size for comparing accounts. Overlap between smaller sets is mostly noise."""

FIRST_DEPTH = 30
DEPTH_GROWTH = 30


def build_followed_sets(edges: DataFrame, min_size: int = 0) -> DataFrame:
    """Build the set of followed accounts for each account."""
    return build_sets(edges, "user_id", "follows_id", min_size)


def build_follower_sets(edges: DataFrame, min_size: int = 0) -> DataFrame:
    """Build the set of followers for each account."""
    return build_sets(edges, "follows_id", "user_id", min_size)


def find_paths_from_similar_accounts(
    edges: DataFrame,
    target_id: int | None = None,
    min_size: int = MIN_SET_SIZE,
    k: int = 100,
) -> DataFrame:
    """Find two-hop paths from the ``k`` accounts most similar to a target, excluding paths that end at the target.

    Only accounts with an id greater than the target's are considered. The target defaults to the lowest id whose
    set meets ``min_size``. ``n_copies`` is the number of input rows for a path's first edge.
    """
    sets = build_followed_sets(edges, min_size)
    target = (
        sets.agg(F.min("entity"))
        if target_id is None
        else single_key_table(edges.sparkSession, target_id)
    )
    similar = top_k(
        find_neighbours(sets, target).filter(col("a") < col("b")), [desc("ji"), "b"], k
    )
    similar = similar.select(col("a").alias("target_id"), col("b").alias("similar_id"))

    hops = edges.select("user_id", "follows_id")
    first_hop = skew_join(hops.toDF("similar_id", "mid_id"), similar, "similar_id")
    first_hop = first_hop.groupBy("target_id", "similar_id", "mid_id").agg(
        count("*").alias("n_copies")
    )
    paths = skew_join(hops.toDF("mid_id", "end_id").distinct(), first_hop, "mid_id")
    return paths.filter(col("end_id") != col("target_id")).select(
        "target_id", "similar_id", "mid_id", "end_id", "n_copies"
    )


def recommend_by_followed(
    edges: DataFrame, user_id: int | None = None, min_size: int = MIN_SET_SIZE
) -> DataFrame:
    """Recommend the accounts followed by each user's most similar followee (``via_id``).

    Only pairs connected by an edge are scored, rather than all pairs that share a followee.
    """
    sets = build_followed_sets(edges, min_size)
    follows = sets.select("entity", "member")
    followed = (
        filter_by_key(follows, "entity", user_id)
        .toDF("a", "b")
        .filter(col("a") != col("b"))
    )
    most_similar = top_k(score_pairs(sets, followed), [desc("ji"), "b"], 1, per=["a"])
    via_accounts = stage(
        most_similar.select("a", "b", "ji").toDF("user_id", "via_id", "ji")
    )
    candidates = tiled_join(
        via_accounts, follows.toDF("via_id", "recommended_id"), "via_id"
    )
    return _exclude_self_and_followed(candidates, follows).select(
        "user_id", "recommended_id", "via_id", "ji"
    )


def recommend_by_followers(
    edges: DataFrame, user_id: int | None = None, min_size: int = MIN_SET_SIZE
) -> DataFrame:
    """Recommend the account whose follower set is most similar to that of each user's most popular followee.

    Many users share the same popular followee (``via_id``), so only its nearest neighbours are candidates. The
    search depth increases only for users who already follow every candidate, which keeps the cost proportional
    to their edge count.
    """
    all_sets = build_follower_sets(edges)
    follows = all_sets.select("member", "entity")
    sets = all_sets.filter(col("size") >= min_size)
    followed = filter_by_key(sets, "member", user_id).filter(
        col("entity") != col("member")
    )
    most_popular = top_k(followed, [desc("size"), "entity"], 1, per=["member"])
    pending = stage(most_popular.select("member", "entity").toDF("user_id", "via_id"))

    recommendations = AppendableTable(edges.sparkSession)
    depth = FIRST_DEPTH
    while True:
        nearest = nearest_sets(sets, depth, pending.select("via_id").distinct())
        nearest = stage(
            nearest.select("a", "b", "ji", "rank").toDF(
                "via_id", "recommended_id", "ji", "rank"
            )
        )
        eligible = _exclude_self_and_followed(
            tiled_join(pending, nearest, "via_id"), follows
        ).groupBy("user_id", "via_id")
        resolved = recommendations.add(
            eligible.agg(
                min_by("recommended_id", "rank").alias("recommended_id"),
                F.max("ji").alias("ji"),
            )
        )
        truncated = nearest.filter(col("rank") == depth).select("via_id")
        stale = pending
        pending = stage(
            skew_join(
                pending.join(resolved, "user_id", "left_anti"), truncated, "via_id"
            )
        )
        release(stale, nearest)
        if pending.isEmpty():
            return recommendations.read()
        depth *= DEPTH_GROWTH


def _exclude_self_and_followed(candidates: DataFrame, follows: DataFrame) -> DataFrame:
    without_self = candidates.filter(col("recommended_id") != col("user_id"))
    return without_self.join(
        follows.toDF("user_id", "recommended_id"),
        ["user_id", "recommended_id"],
        "left_anti",
    )
