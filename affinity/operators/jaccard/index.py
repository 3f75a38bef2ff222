"""A search index for queries that sum Jaccard similarities to several sets, without materialising hub pairs.

The similarity of two sets is split into two terms. The hub-only term depends only on their equivalence classes (hubs
and set size), so it is stored once per class instead of once per set. The residual is non-zero only for pairs that
share a non-hub member. A hub that occurs in ``n`` sets thus adds ``n`` rows per class instead of ``n^2``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    concat,
    concat_ws,
    explode,
    lit,
)

from affinity.operators.jaccard.hubs import count_common_hubs, find_candidate_pairs
from affinity.operators.jaccard.sets import pair_size_sum, pair_up
from affinity.plans.joins import filter_by_keys, skew_join
from affinity.plans.staging import stage


def build_similarity_index(
    sets: DataFrame,
    queries: DataFrame,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return a staged search index and the queries rewritten for it. Input query terms are entities of ``sets``.

    For a target that is not itself a query term, the score is the weighted sum of its similarities to the terms.
    The single-column DataFrames ``sources`` and ``targets`` restrict which terms and targets are indexed.
    """
    pairs, profiles = find_candidate_pairs(
        sets, lambda batch: batch["a"] != batch["b"], sources, targets, outliers=True
    )
    residual_score = _jaccard_index(
        col("matches") + count_common_hubs()
    ) - _jaccard_index(count_common_hubs())
    by_set = (
        pairs.filter(col("a") != col("b"))
        .select("a", "b", residual_score)
        .toDF("term", "target", "score")
    )
    if profiles is None:
        return stage(by_set), queries

    postings = profiles.withColumn("hub", explode("hubs"))
    class_key = concat_ws(" ", lit("class"), "size", col("hubs").cast("array<string>"))
    classes = stage(
        filter_by_keys(postings, "entity", sources)
        .withColumn("entity", class_key)
        .distinct()
    )
    is_min_shared_hub = col("hub") == array_min(array_intersect("a_hubs", "b_hubs"))
    by_class = pair_up(
        classes, filter_by_keys(postings, "entity", targets), ["hub"]
    ).filter(is_min_shared_hub)
    by_class = by_class.select("a", "b", _jaccard_index(count_common_hubs()))

    with_class = skew_join(
        queries,
        profiles.select(col("entity").alias("term"), class_key.alias("class")),
        "term",
    )
    class_queries = with_class.groupBy("query", col("class").alias("term")).agg(
        F.sum("weight").alias("weight")
    )
    by_set, queries = (
        df.withColumn("term", concat(lit("set "), "term")) for df in (by_set, queries)
    )
    return stage(by_set.union(by_class)), stage(queries.unionByName(class_queries))


def _jaccard_index(overlap: Column) -> Column:
    return overlap / (pair_size_sum() - overlap)
