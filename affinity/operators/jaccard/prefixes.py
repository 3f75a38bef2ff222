"""Prefix filtering for similarity joins with a threshold (Xiao et al., 2008).

With every set sorted rarest member first, a pair's overlap is bounded by the members from its first shared one onwards.
A member followed by too few others to reach the threshold cannot be the first shared member of a qualifying pair. Only
the *prefixes* before such members need to be joined, which excludes the frequent members that generate most matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from affinity.operators.jaccard.pairs import count_shared_members
from affinity.operators.jaccard.sets import pair_size_sum, pair_up, shared_members
from affinity.operators.product.kernel import Shortlist
from affinity.operators.ranking import number_rows
from affinity.plans.joins import JoinSize, measure_join, skew_join
from affinity.plans.staging import release, stage

FILTER_ABOVE = 100
"""Prefix filtering is attempted once the full product exceeds this many matches per input row."""

OVERHEAD_ROWS = 5_000_000
"""Fixed cost of the additional stages, expressed in rows."""

MATCHES_PER_LOOKUP = 20
"""Cost of one candidate member lookup (one shuffled row), expressed in matches of the sparse product."""


def count_candidate_overlaps(
    sets: DataFrame,
    shortlist: Shortlist,
    traits: Sequence[str],
    size: JoinSize | None,
    threshold: float,
) -> DataFrame:
    """Return ``(a, b, a_size, b_size, matches)`` for at least the overlapping pairs ``a < b`` that reach the threshold.

    Members included in a set's ``size`` but without a row, such as hubs, are treated as its most frequent. Falls back
    to ``shared_members`` if prefix filtering leaves too many candidates to verify individually.
    """
    size = size or measure_join(sets, sets, "member")
    if size.pairs > FILTER_ABOVE * (size.left_rows + OVERHEAD_ROWS):
        prefixes = _stage_prefixes(sets, threshold)
        if MATCHES_PER_LOOKUP * _estimate_max_lookups(prefixes) < size.pairs:
            max_overlap = least("a_left", "b_left")
            is_candidate = (col("a") < col("b")) & (
                max_overlap / (pair_size_sum() - max_overlap) >= threshold
            )
            candidates = pair_up(prefixes, prefixes, ["member"]).filter(is_candidate)
            return count_shared_members(sets, candidates.select("a", "b").distinct())
        release(prefixes)
    return shared_members(sets, sets, shortlist, traits, size=size)


def _stage_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Stage the prefix members that occur in multiple sets. ``left`` is the suffix length, including the member."""
    with_frequency = skew_join(
        sets, sets.groupBy("member").agg(count("*").alias("holders")), "member"
    )
    ranked = number_rows(
        with_frequency, ["holders", "member"], per=["entity"], name="place"
    )
    suffix_length = col("size") - col("place") + 1
    prefixes = ranked.filter(
        (suffix_length / col("size") >= threshold) & (col("holders") > 1)
    )
    return stage(
        prefixes.select("entity", "member", "size", suffix_length.alias("left"))
    )


def _estimate_max_lookups(prefixes: DataFrame) -> float:
    """Return an upper bound on the member lookups needed to verify all pairs that share a prefix member."""
    per_member = prefixes.groupBy("member").agg(
        ((count("*") - 1) / 2 * F.sum("size")).alias("lookups")
    )
    return per_member.agg(F.sum("lookups")).first()[0] or 0
