"""Follow graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from affinity.follows import loading, popularity, recommend
from affinity.follows.recommend import MIN_SET_SIZE
from affinity.operators.jaccard.pairs import overlapping_pairs
from affinity.plans.staging import create_scratch_dir
from affinity.sources.tables import read_table


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_edges")


def follow_graph_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw follow CSV files into an edge table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "follow_lines")
    return loading.load_follow_graph(
        spark, lines, output_dir or create_scratch_dir(spark)
    )


def most_followers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by follower count."""
    return popularity.top_k_by_degree(
        _read_edges(spark, data_dir), "follows_id", "followers", k
    )


def most_following(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by number of accounts followed."""
    return popularity.top_k_by_degree(
        _read_edges(spark, data_dir), "user_id", "n_following", k
    )


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of accounts that follow each other."""
    return popularity.mutual_follows(_read_edges(spark, data_dir))


def one_way_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreciprocated follows, which identify each account's follow-back candidates."""
    return popularity.find_one_way_follows(_read_edges(spark, data_dir))


def follow_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank, a popularity score that gives influential followers more weight."""
    return popularity.compute_influence(
        _read_edges(spark, data_dir), damping, iterations
    )


def follow_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each account to the most followed one."""
    return popularity.compute_hops_to_most_followed(_read_edges(spark, data_dir))


def follow_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's two-hop audience: its followers and their followers."""
    return popularity.estimate_audience(_read_edges(spark, data_dir))


def similar_by_followed(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SET_SIZE
) -> DataFrame:
    """Compute the Jaccard index for each pair of accounts that share a followee."""
    pairs = overlapping_pairs(
        recommend.build_followed_sets(_read_edges(spark, data_dir), min_size)
    )
    return pairs.select("a", "b", "ji").toDF("u1", "u2", "ji")


def similar_by_followers(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SET_SIZE
) -> DataFrame:
    """Compute the Jaccard index for each pair of accounts that share a follower."""
    pairs = overlapping_pairs(
        recommend.build_follower_sets(_read_edges(spark, data_dir), min_size)
    )
    return pairs.select("a", "b", "ji").toDF("u1", "u2", "ji")


def follow_paths_of_similar(
    spark: SparkSession,
    data_dir: str,
    target_id: int | None = None,
    min_size: int = MIN_SET_SIZE,
    k: int = 100,
) -> DataFrame:
    """Find the two-hop follow paths that start at the accounts most similar to the target account."""
    return recommend.find_paths_from_similar_accounts(
        _read_edges(spark, data_dir), target_id, min_size, k
    )


def recommend_follow_by_followed(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    min_size: int = MIN_SET_SIZE,
) -> DataFrame:
    """Recommend follows based on each user's most similar followee, optionally for one ``user_id``."""
    return recommend.recommend_by_followed(
        _read_edges(spark, data_dir), user_id, min_size
    )


def recommend_follow_by_followers(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    min_size: int = MIN_SET_SIZE,
) -> DataFrame:
    """Recommend the account most similar to each user's most popular followee, optionally for one ``user_id``."""
    return recommend.recommend_by_followers(
        _read_edges(spark, data_dir), user_id, min_size
    )
