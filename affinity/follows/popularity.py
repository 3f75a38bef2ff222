"""Popularity and connectivity metrics for accounts in the follow graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    desc_nulls_last,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from affinity.operators.graph import (
    shortest_hop_counts,
    get_nodes,
    pagerank,
    simplify_edges,
)
from affinity.operators.ranking import top_k
from affinity.plans.joins import skew_join
from affinity.plans.staging import stage

SKETCH_BITS = 10
"""HyperLogLog precision for audience sketches: 2^10 registers give a standard error of about 3%."""


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("user_id").alias("src"), col("follows_id").alias("dst"))


def top_k_by_degree(
    edges: DataFrame, endpoint_col: str, degree_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` accounts in ``endpoint_col`` by edge count, including duplicate edges."""
    degrees = edges.groupBy(col(endpoint_col).alias("user_id")).agg(
        count("*").alias(degree_col)
    )
    return top_k(degrees, [desc(degree_col), "user_id"], k).select(
        "rank", "user_id", degree_col
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Find the pairs ``u1 < u2`` that follow each other, using a single aggregation instead of a self-join."""
    is_ascending = col("user_id") < col("follows_id")
    pairs = edges.groupBy(
        least("user_id", "follows_id").alias("u1"),
        greatest("user_id", "follows_id").alias("u2"),
    )
    flagged_pairs = pairs.agg(
        (bool_or(is_ascending) & bool_or(~is_ascending)).alias("mutual")
    )
    return flagged_pairs.filter("mutual").select("u1", "u2")


def find_one_way_follows(edges: DataFrame) -> DataFrame:
    """Find the distinct edges that have no reverse edge."""
    distinct_edges = edges.select("user_id", "follows_id").distinct()
    return distinct_edges.subtract(distinct_edges.select("follows_id", "user_id"))


def compute_influence(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute each account's PageRank ``score``, ignoring self-loops."""
    return pagerank(_to_graph_edges(edges), damping, iterations).toDF(
        "user_id", "score"
    )


def compute_hops_to_most_followed(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length, ``hops``, from each account to the most followed one; null if unreachable."""
    simple_edges = stage(simplify_edges(_to_graph_edges(edges)))
    accounts = get_nodes(_to_graph_edges(edges))
    follower_counts = simple_edges.groupBy(col("dst").alias("node")).count()
    accounts = stage(accounts.join(follower_counts, "node", "left"))
    most_followed = (
        accounts.orderBy(desc_nulls_last("count"), "node").limit(1).select("node")
    )
    return (
        accounts.select("node")
        .join(shortest_hop_counts(simple_edges, most_followed), "node", "left")
        .toDF("user_id", "hops")
    )


def estimate_audience(edges: DataFrame) -> DataFrame:
    """Return the exact ``followers`` count and estimated audience within two hops for each followed account.

    Enumerating two-hop paths would produce followers times followees rows for a popular account.
    Instead, each edge is joined to a bounded-size HyperLogLog sketch of the follower and its own followers.
    """
    simple_edges = stage(simplify_edges(_to_graph_edges(edges)))
    # Add self-loops so that each account is counted exactly once in its own sketch, whether or not it is part
    # of a cycle, and can be subtracted at the end.
    edges_with_self_loops = simple_edges.union(
        stage(get_nodes(simple_edges)).select("node", "node")
    )
    follower_sketches = edges_with_self_loops.groupBy(col("dst").alias("src")).agg(
        hll_sketch_agg("src", SKETCH_BITS).alias("circle")
    )
    per_account = skew_join(
        edges_with_self_loops, stage(follower_sketches), "src"
    ).groupBy(col("dst").alias("user_id"))
    audience_counts = per_account.agg(
        (count("*") - 1).alias("followers"),
        (hll_sketch_estimate(hll_union_agg("circle")) - 1).alias("estimate"),
    )
    estimate = greatest("followers", "estimate").alias("audience_estimate")
    return audience_counts.filter(col("followers") > 0).select(
        "user_id", "followers", estimate
    )
