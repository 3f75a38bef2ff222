"""Top-k search for large query sets that prunes the long posting lists of common terms.

A common term appears in many queries and many targets, so the full product grows quadratically with the
data. This module follows the threshold algorithms of Fagin et al. (2001) and Cao and Wang (2004):

1. The top entries of each posting list give every query a threshold: a lower bound on its ``k``-th best score.
2. A query skips the low scores of its longest posting lists, as long as the skipped contributions sum to less than
   the threshold. Any target that can reach the threshold is therefore still a candidate.
3. Candidates whose upper bound (partial score plus skipped contributions) reaches the threshold are scored exactly.

Where possible, ``grid`` runs these steps inside its tasks. Here they are joins, which shuffle every candidate but
never hold a whole query or target in one task and replicate neither side.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    struct,
)

from affinity.operators.product.plan import ProductSide, sparse_product
from affinity.operators.ranking import top_k
from affinity.operators.search.cells import SKIPPED_SHARE_OF_FLOOR
from affinity.operators.search.grid import fits_grid, get_score_thresholds, grid_matches
from affinity.operators.search.matching import (
    sum_match_scores,
    best_matches,
    rank_matches,
    term_columns,
    with_exclusions,
)
from affinity.plans.joins import measure_join, skew_join, tiled_join
from affinity.plans.parallel import register_pickle_by_value
from affinity.plans.staging import stage

GRID_ABOVE = 4_000_000
"""Below this number of matches, the plain join is as fast as the grid."""

MAX_COPIES = 64
"""Replication factor at which packed rows roughly equal the joins' shuffle size, given few candidates per query."""

PRUNE_ABOVE = 100
"""Pruning is worthwhile once the full product has this many matches per input row (index plus queries)."""

OVERHEAD_ROWS = 15_000_000
"""Fixed cost of the extra pruning stages, expressed in rows."""

HEAD_PER_RESULT = 4

register_pickle_by_value(__name__)


def leading_matches(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Compute ``best_matches`` without the ``excluded`` pairs, using pruning when it is cheaper.

    Scores and weights must be positive. The grid is used unless its replication factor would exceed ``max_copies``.
    """
    full_index, full_queries = with_exclusions(index, queries, excluded)
    join_size = measure_join(full_queries, full_index, term_columns(full_index))
    if join_size.pairs > GRID_ABOVE and fits_grid(
        index, full_queries, join_size, max_copies
    ):
        return grid_matches(index, queries, k, excluded, join_size)
    if join_size.pairs <= PRUNE_ABOVE * (
        join_size.left_rows + join_size.right_rows + OVERHEAD_ROWS
    ):
        return best_matches(full_index, full_queries, k, join_size)

    top_postings = stage(
        top_k(index, [desc("score"), "target"], HEAD_PER_RESULT * k, per=["term"]).drop(
            "rank"
        )
    )
    query_bands = _bands_to_read(
        index,
        queries,
        get_score_thresholds(
            best_matches(*with_exclusions(top_postings, queries, excluded), k), k
        ),
    )
    partial_scores = sparse_product(
        ProductSide(query_bands, "query", ["floor", "all_skipped"]),
        ProductSide(index.withColumn("band", _score_band()), "target"),
        on=["term", "band"],
        shortlist=_can_reach_threshold,
        sums={"score": ("weight", "score"), "ruled_out": ("skipped", None)},
    )
    candidates = partial_scores.filter(_can_reach_threshold(partial_scores)).drop(
        "floor"
    )
    candidates = stage(
        candidates
        if excluded is None
        else candidates.join(excluded, ["query", "target"], "left_anti")
    )
    with_thresholds = skew_join(
        candidates,
        get_score_thresholds(rank_matches(candidates, k), k),
        "query",
        "left",
    ).fillna({"floor": 0.0})
    final_candidates = stage(
        with_thresholds.filter(_can_reach_threshold(with_thresholds)).select(
            "query", "target"
        )
    )
    return rank_matches(
        sum_match_scores(
            tiled_join(final_candidates, queries, "query").join(
                index, ["term", "target"]
            )
        ),
        k,
    )


def _can_reach_threshold(
    pairs: DataFrame | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    """Check whether the upper bound on each pair's score reaches the query's threshold.

    A target that already matched a term cannot also be in that term's skipped postings.
    """
    return pairs["score"] + pairs["all_skipped"] - pairs["ruled_out"] >= pairs["floor"]


def _score_band() -> Column:
    """Bucket scores into power-of-two bands, so a term has at most a few dozen bands."""
    return floor(log2("score"))


def _bands_to_read(
    index: DataFrame, queries: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return one row per query, term and ``band`` that cannot be pruned.

    A query's pruning budget is split among its terms in proportion to posting list length. ``skipped`` is an upper
    bound on what the term's pruned bands can add to a target's score, and ``all_skipped`` is its sum per query.
    """
    band_stats = index.groupBy("term", _score_band().alias("band")).agg(
        count("*").alias("n"), F.max("score").alias("top")
    )
    term_stats = band_stats.groupBy("term").agg(
        F.sum("n").alias("length"), collect_list(struct("band", "top")).alias("bands")
    )
    query_terms = skew_join(queries, stage(term_stats), "term")
    query_budgets = query_terms.groupBy("query").agg(
        F.sum("length").alias("all_lengths")
    )
    query_budgets = query_budgets.join(thresholds, "query", "left").fillna(
        {"floor": 0.0}
    )

    term_budget = (
        SKIPPED_SHARE_OF_FLOOR * col("floor") * col("length") / col("all_lengths")
    )
    pruned_bands = F.filter(
        "bands", lambda band: band.top * col("weight") < term_budget
    )
    selected_bands = stage(
        skew_join(query_terms, query_budgets, "query")
        .withColumn("unread", pruned_bands)
        .select(
            *queries.columns,
            "floor",
            array_except("bands.band", "unread.band").alias("bands"),
            coalesce(array_max("unread.top") * col("weight"), lit(0)).alias("skipped"),
        )
    )
    skipped_totals = selected_bands.groupBy("query").agg(
        F.sum("skipped").alias("all_skipped")
    )
    return stage(
        skew_join(selected_bands, stage(skipped_totals), "query")
        .withColumn("band", explode("bands"))
        .drop("bands")
    )
