"""Exact Jaccard similarity join for a threshold, avoiding a full self-join on hubs (high-frequency members)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from affinity.operators.jaccard.hubs import (
    MAX_HUBS,
    suffix_jaccard_upper_bound,
    count_common_hubs,
    deduplicate_pairs,
    jaccard_bounds,
    find_candidate_pairs,
)
from affinity.operators.jaccard.sets import (
    pair_size_sum,
    jaccard_columns,
    pair_up,
    passes_size_filter,
)
from affinity.plans.joins import (
    JoinSize,
    filter_by_keys,
    measure_join,
    skew_join,
    tiled_join,
)
from affinity.plans.staging import release, stage

PAIRS_PER_ROW = 16
"""Shuffling one extra prefix key row costs about as much as checking this many candidate pairs."""


def strong_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs with ``a < b`` and ``ji >= threshold``."""
    pairs, profiles = _find_similar_non_hub_pairs(sets, threshold)
    if profiles is None:
        return pairs
    members, class_pairs = _find_similar_hub_classes(profiles, threshold)
    left_expanded = stage(tiled_join(class_pairs, members.toDF("first", "a"), "a"))
    expanded = (
        tiled_join(left_expanded, members.toDF("second", "b"), "b")
        .filter((col("a") != col("b")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("a"),
            greatest("first", "second").alias("b"),
            "i",
            "u",
            "ji",
        )
    )
    return deduplicate_pairs(pairs.unionByName(expanded))


def strong_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``(a, b)`` with the connected components of :func:`strong_pairs`, replacing cliques with stars."""
    pairs, profiles = _find_similar_non_hub_pairs(sets, threshold)
    if profiles is None:
        return pairs.select("a", "b")
    members, class_pairs = _find_similar_hub_classes(profiles, threshold)
    linked_members = filter_by_keys(
        members, "leader", class_pairs.select(explode(array("a", "b"))).distinct()
    )
    return (
        pairs.select("a", "b").union(class_pairs.select("a", "b")).union(linked_members)
    )


def _find_similar_non_hub_pairs(
    sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs that meet the threshold and share a non-hub member, along with the sets' hub profiles."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    candidates, profiles = find_candidate_pairs(
        sets,
        lambda pairs: (pairs["a"] < pairs["b"])
        & (jaccard_bounds(pairs)[1] >= threshold),
        threshold=threshold,
    )
    pairs = candidates.filter((col("a") < col("b")) & passes_size_filter(threshold))
    pairs = pairs.select(
        "a",
        "b",
        *jaccard_columns(col("matches") + count_common_hubs(), pair_size_sum()),
    )
    return pairs.filter(col("ji") >= threshold), profiles


def _find_similar_hub_classes(
    profiles: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Compare sets on their hubs only, grouping sets with the same hubs and size into equivalence classes.

    Returns the ``(entity, leader)`` mapping from each set to its class representative, and the pairs of
    representatives, ``a <= b``, whose hub overlap meets the threshold.
    """
    hub_heavy = profiles.filter(suffix_jaccard_upper_bound() >= threshold)
    classes = stage(
        hub_heavy.groupBy("hubs", "size").agg(F.min("entity").alias("entity"))
    )
    members = skew_join(
        hub_heavy, classes.withColumnRenamed("entity", "leader"), ["hubs", "size"]
    )

    keys = prefix_keys(classes, threshold)
    max_overlap = col("a_depth") + least(array_size("a_hubs"), array_size("b_hubs"))
    class_pairs = (
        pair_up(keys, keys, ["key"])
        .filter(
            (col("a") <= col("b"))
            & (max_overlap / (pair_size_sum() - max_overlap) >= threshold)
        )
        .select(
            "a",
            "b",
            *jaccard_columns(col("a_depth") + count_common_hubs(), pair_size_sum()),
        )
        .filter(col("ji") >= threshold)
    )
    return stage(members.select("entity", "leader")), stage(
        deduplicate_pairs(class_pairs)
    )


def prefix_keys(classes: DataFrame, threshold: float) -> DataFrame:
    """Build join keys for prefix filtering: rows with a ``key`` of ``depth`` hubs and the remaining ``hubs``.

    Any two classes that meet the threshold share a key made of their rarest common hubs. A key is generated only if
    enough hubs remain to reach the required overlap. Longer keys produce more rows but fewer false positives, so keys
    are extended while the estimated join cost decreases.
    """
    min_size = classes.agg(F.min("size")).scalar()
    min_overlap = greatest(
        threshold * col("size"), threshold / (1 + threshold) * (col("size") + min_size)
    )
    empty_keys = classes.withColumns(
        {"key": lit(""), "depth": lit(0), "need": ceil(min_overlap - 1e-9)}
    )
    keys = stage(_extend_prefix_keys(empty_keys))
    size = measure_join(keys, keys, "key")
    for depth in count(1):
        frontier = keys.filter(col("depth") == depth)
        if size.pairs <= PAIRS_PER_ROW * (
            frontier.agg(F.sum(_count_prefix_extensions())).first()[0] or 0
        ):
            break
        # Also retain keys that already cover the required overlap.
        extended_keys = stage(
            _extend_prefix_keys(frontier).unionByName(
                keys.filter(col("need") <= col("depth"))
            )
        )
        extended_size = measure_join(extended_keys, extended_keys, "key")
        if _estimate_join_cost(extended_size) >= _estimate_join_cost(size):
            release(extended_keys)
            break
        release(keys)
        keys, size = extended_keys, extended_size
    return keys


def _count_prefix_extensions() -> Column:
    """Count the hubs that can extend a row's key while leaving enough to reach the required overlap (``need``)."""
    remaining = array_size("hubs")
    return greatest(
        least(remaining, col("depth") + remaining - col("need") + 1), lit(0)
    ).cast("int")


def _extend_prefix_keys(keys: DataFrame) -> DataFrame:
    exploded = keys.select(
        "*",
        posexplode(F.slice("hubs", 1, _count_prefix_extensions())).alias(
            "place", "hub"
        ),
    )
    updates = {
        "key": concat_ws(" ", "key", "hub"),
        "hubs": F.slice("hubs", col("place") + 2, MAX_HUBS),
    }
    return exploded.withColumns(updates | {"depth": col("depth") + 1}).drop(
        "place", "hub"
    )


def _estimate_join_cost(size: JoinSize) -> float:
    return size.pairs + PAIRS_PER_ROW * size.left_rows
