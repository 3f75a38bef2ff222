"""Leave-one-out evaluation: hold out one liked movie per user and check which recommenders retrieve it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, isnotnull, lit, pmod

from affinity.catalog import recommend
from affinity.catalog.similarity import likes
from affinity.operators.ranking import number_rows
from affinity.plans.joins import filter_by_keys, skew_join
from affinity.plans.parallel import run_concurrently
from affinity.plans.staging import stage

RANK_COLUMNS = ("liked_rank", "neighbour_rank", "popular_rank")

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


def select_holdout(ratings: DataFrame) -> DataFrame:
    """Select one holdout ``(user_id, movie_id)`` for each user with ``n >= 2`` liked movies.

    The holdout is the liked movie at zero-based index ``user_id mod n``, ordered by movie ID.
    """
    liked = number_rows(
        likes(ratings).distinct(), ["movie_id"], per=["user_id"], name="place"
    )
    like_counts = (
        liked.groupBy("user_id").agg(F.max("place").alias("n")).filter(col("n") >= 2)
    )
    holdout_positions = like_counts.select(
        "user_id", (pmod("user_id", "n") + 1).alias("place")
    )
    return liked.join(holdout_positions, ["user_id", "place"]).select(*_USER_MOVIE_KEYS)


def compute_holdout_ranks(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Stage ``(user_id, held_id)`` with the holdout movie's rank in each recommender's top ``k``, or null if absent.

    The three recommenders are based on liked movies, similar users and overall popularity.
    To prevent leakage, each user's ratings and tags for their holdout movie are removed from the inputs.
    """
    holdout = stage(select_holdout(ratings))
    ratings, tags = (
        stage(df.join(holdout, _USER_MOVIE_KEYS, "left_anti"))
        for df in (ratings, tags.select(*_USER_MOVIE_KEYS))
    )
    recommenders = [
        lambda: recommend.from_liked_movies(ratings, tags, movies, k=k),
        lambda: recommend.recommend_by_similar_users(ratings, tags, k=k),
        lambda: _compute_popularity_ranks(holdout, ratings, tags, movies, k).filter(
            col("rank") <= k
        ),
    ]
    ranks = holdout
    for name, recommendations in zip(
        RANK_COLUMNS, run_concurrently(holdout.sparkSession, recommenders), strict=True
    ):
        ranks = ranks.join(
            recommendations.groupBy(*_USER_MOVIE_KEYS).agg(
                F.min("rank").cast("int").alias(name)
            ),
            _USER_MOVIE_KEYS,
            "left",
        )
    return stage(ranks.withColumnRenamed("movie_id", "held_id"))


def _compute_popularity_ranks(
    holdout: DataFrame, ratings: DataFrame, tags: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Compute each holdout movie's popularity rank among the movies its user has not seen.

    This is the global rank minus the number of higher-ranked movies the user has seen. Users with too few
    interactions for their holdout movie to reach the top ``k`` are pruned.
    """
    like_counts = filter_by_keys(
        likes(ratings).distinct().groupBy("movie_id").count(),
        "movie_id",
        movies.select("movie_id"),
    )
    global_ranks = number_rows(
        like_counts, [desc("count"), "movie_id"], name="place"
    ).drop("count")
    interactions = ratings.select(*_USER_MOVIE_KEYS).union(
        tags.select(*_USER_MOVIE_KEYS)
    )
    candidates = skew_join(holdout, global_ranks, "movie_id").join(
        interactions.groupBy("user_id").count(), "user_id"
    )
    candidates = stage(
        candidates.filter(col("place") - col("count") <= k).drop("count")
    )
    seen = skew_join(
        filter_by_keys(
            interactions, "user_id", candidates.select("user_id")
        ).distinct(),
        global_ranks,
        "movie_id",
    )
    rank_pairs = skew_join(
        seen.select("user_id", col("place").alias("seen_place")), candidates, "user_id"
    )
    higher_ranked_counts = (
        rank_pairs.filter(col("seen_place") < col("place")).groupBy("user_id").count()
    )
    rank = col("place") - coalesce("count", lit(0))
    return candidates.join(higher_ranked_counts, "user_id", "left").select(
        *_USER_MOVIE_KEYS, rank.alias("rank")
    )


def compute_hit_rates(ranks: DataFrame) -> dict[str, float | None]:
    """Return each recommender's hit rate: the fraction of users whose holdout movie it recommended."""
    hit_rate_exprs = (
        avg(isnotnull(name).cast("int")).alias(name.removesuffix("_rank"))
        for name in RANK_COLUMNS
    )
    return ranks.agg(*hit_rate_exprs).first().asDict()
