"""Exact Jaccard similarity for all overlapping pairs, a full matrix, or specified pairs."""

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from affinity.operators.jaccard.sets import (
    pair_size_sum,
    jaccard_columns,
    shared_members,
)
from affinity.operators.ranking import top_k
from affinity.plans.joins import filter_by_keys, skew_join, tiled_join
from affinity.plans.staging import stage

MAX_LISTED_MEMBERS = 1_000
"""Two sets are compared as arrays if each has at most this many members."""


def overlapping_pairs(sets: DataFrame) -> DataFrame:
    """Return every pair with ``a < b`` that shares a member.

    Only overlapping sets are joined, and a frequent member's pairs are spread across many tasks. The output is
    still quadratic in that member's frequency, so prefer ``strong`` or ``nearest`` when they are sufficient.
    """
    return _compute_overlaps(sets, sets, operator.lt)


def find_neighbours(sets: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Find all other sets ``b`` overlapping each set ``a``. The single-column DataFrame ``sources`` restricts ``a``."""
    return _compute_overlaps(filter_by_keys(sets, "entity", sources), sets, operator.ne)


def _compute_overlaps(
    left: DataFrame, right: DataFrame, predicate: Callable
) -> DataFrame:
    pairs = shared_members(left, right, lambda batch: predicate(batch["a"], batch["b"]))
    score_cols = jaccard_columns(col("matches"), pair_size_sum())
    return pairs.filter(predicate(col("a"), col("b"))).select("a", "b", *score_cols)


def full_similarity_matrix(sets: DataFrame, n_largest: int) -> DataFrame:
    """Score every pair with ``a < b`` among the largest sets (smaller entity breaks ties), including disjoint pairs."""
    sizes = sets.select("entity", "size").distinct()
    largest = stage(top_k(sizes, [desc("size"), "entity"], n_largest))
    earlier_ranks = explode(sequence(lit(1), col("rank") - 1)).alias("rank")
    exploded = (
        largest.filter(col("rank") > 1)
        .select("entity", "size", earlier_ranks)
        .toDF("a", "a_size", "rank")
    )
    all_pairs = exploded.join(largest.toDF("b", "b_size", "rank"), "rank").select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        pair_size_sum().alias("sizes"),
    )
    overlaps = overlapping_pairs(
        filter_by_keys(sets, "entity", largest.select("entity"))
    ).select("a", "b", "i")
    joined = all_pairs.join(overlaps, ["a", "b"], "left")
    return joined.select(
        "a", "b", *jaccard_columns(coalesce("i", lit(0)), col("sizes"))
    )


def score_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the Jaccard index of the given distinct pairs ``(a, b)``, omitting disjoint pairs."""
    return count_shared_members(sets, pairs).select(
        "a", "b", *jaccard_columns(col("matches"), pair_size_sum())
    )


def count_shared_members(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, a_size, b_size, matches)`` for the given distinct pairs, omitting disjoint pairs.

    Members of the smaller set are looked up in the larger, so the cost per pair is bounded by the smaller set.
    They are shuffled as one array per pair, or as one row per member if the larger set exceeds the array size limit.
    """
    sizes = sets.select("entity", "size").distinct()
    with_sizes = skew_join(
        skew_join(pairs, sizes.toDF("a", "a_size"), "a"), sizes.toDF("b", "b_size"), "b"
    )
    smaller = when(col("a_size") <= col("b_size"), col("a")).otherwise(col("b"))
    lookups = stage(
        with_sizes.select("a", "b", "a_size", "b_size", smaller.alias("entity"))
    )

    larger = when(col("entity") == col("a"), col("b")).otherwise(col("a"))
    pair_cols = ["a", "b", "a_size", "b_size"]
    is_small = greatest("a_size", "b_size") <= MAX_LISTED_MEMBERS
    small_sets = sets.filter(col("size") <= MAX_LISTED_MEMBERS).repartition("entity")
    arrays = stage(
        small_sets.groupBy("entity").agg(
            sort_array(collect_list("member")).alias("members")
        )
    )
    joined = skew_join(
        lookups.filter(is_small), arrays.toDF("entity", "sought"), "entity"
    ).withColumn("entity", larger)
    matches = (
        array_size(array_intersect("members", "sought")).cast("bigint").alias("matches")
    )
    small_overlaps = stage(
        skew_join(joined, arrays, "entity").select(*pair_cols, matches)
    ).filter(col("matches") > 0)

    large_pairs = lookups.filter(~is_small)
    if large_pairs.isEmpty():
        return small_overlaps
    members = stage(
        filter_by_keys(
            sets.select("entity", "member"),
            "entity",
            stage(large_pairs.select("entity").distinct()),
        )
    )
    probes = tiled_join(large_pairs, members, "entity").withColumn("entity", larger)
    matched = probes.join(
        sets.filter(col("size") > MAX_LISTED_MEMBERS), ["entity", "member"], "left_semi"
    )
    return small_overlaps.union(
        matched.groupBy(*pair_cols).agg(count("*").alias("matches"))
    )
