"""Streams that keep the catalog's relevance index and movie similarity current."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from affinity.catalog.relevance import tokenize_tags
from affinity.catalog.similarity import MIN_LIKERS, likes
from affinity.operators.jaccard.sets import pair_size_sum, jaccard_columns, pair_up
from affinity.operators.tfidf import tfidf_of_counts
from affinity.plans.joins import filter_by_keys, skew_join
from affinity.plans.staging import release, stage
from affinity.streaming.job import StreamJob
from affinity.streaming.tables import MergeOnReadTable, make_sum_merge


class TagIndex(StreamJob):
    """Maintains a TF-IDF index of tag tokens.

    A single newly tagged movie changes every score, so only term counts are stored and scores are computed on
    read. The cost of a batch therefore depends only on the tags it contains.
    """

    source_table = "movie_tags"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "token string, movie_id bigint, f bigint"
        self.counts = MergeOnReadTable(
            spark, f"{folder}/counts", schema, make_sum_merge("token", "movie_id")
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(
            batch_id,
            tokenize_tags(batch).select("token", "movie_id", lit(1).alias("f")),
        )

    def read(self) -> DataFrame:
        return tfidf_of_counts(self.counts.read(), "token", "movie_id")


class MovieSimilarity(StreamJob):
    """Maintains the Jaccard similarity between movies, based on the users who liked them.

    A like becomes eligible once its movie has ``min_likers``, so earlier likes are backfilled when a movie reaches
    that threshold. Each batch pairs only the newly eligible likes with the same users' other eligible likes.
    Intersection sizes and liker counts are stored separately, so a new like does not rewrite every pair of a popular
    movie. A batch shuffles historical rows only for the affected users and movies.
    """

    source_table = "movie_ratings"

    def __init__(
        self, spark: SparkSession, folder: str, min_likers: int = MIN_LIKERS
    ) -> None:
        super().__init__(spark, folder)
        self.min_likers = min_likers
        self.likes = MergeOnReadTable(
            spark, f"{folder}/likes", "user_id bigint, movie_id bigint"
        )
        self.likers = MergeOnReadTable(
            spark,
            f"{folder}/likers",
            "movie_id bigint, n bigint",
            make_sum_merge("movie_id"),
        )
        self.pairs = MergeOnReadTable(
            spark,
            f"{folder}/pairs",
            "m1 bigint, m2 bigint, i bigint",
            make_sum_merge("m1", "m2"),
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_likes = stage(likes(batch).distinct())
        duplicates = self.likes.read(batch_id - 1, batch_likes)
        new_likes = self.likes.add(
            batch_id, batch_likes.join(duplicates, batch_likes.columns, "left_anti")
        )
        count_deltas = self.likers.add(
            batch_id, new_likes.select("movie_id", lit(1).alias("n"))
        )

        is_eligible = col("n") >= self.min_likers
        eligible = self.likers.read(batch_id, count_deltas.select("movie_id")).filter(
            is_eligible
        )
        with_deltas = eligible.join(count_deltas.toDF("movie_id", "gained"), "movie_id")
        newly_eligible = with_deltas.filter(
            col("n") - col("gained") < self.min_likers
        ).select("movie_id")
        backfill = self.likes.read(batch_id - 1, newly_eligible)
        delta_likes = stage(
            filter_by_keys(
                new_likes, "movie_id", eligible.select("movie_id")
            ).unionByName(backfill)
        )

        history = self.likes.read(batch_id - 1, delta_likes.select("user_id")).join(
            delta_likes, delta_likes.columns, "left_anti"
        )
        history = stage(history)
        prior_movies = (
            self.likers.read(batch_id, history.select("movie_id"))
            .filter(is_eligible)
            .select("movie_id")
        )
        prior_likes = filter_by_keys(history, "movie_id", prior_movies).withColumn(
            "fresh", lit(False)
        )
        user_likes = prior_likes.unionByName(
            delta_likes.withColumn("fresh", lit(True))
        ).withColumnRenamed("movie_id", "entity")
        user_likes = stage(user_likes)

        candidate_pairs = pair_up(user_likes.filter("fresh"), user_likes, ["user_id"])
        deduplicated_pairs = candidate_pairs.filter(
            (col("a") < col("b")) | ~col("b_fresh")
        )
        pair_keys = least("a", "b").alias("m1"), greatest("a", "b").alias("m2")
        self.pairs.add(
            batch_id, deduplicated_pairs.select(*pair_keys, lit(1).alias("i"))
        )
        release(batch_likes, delta_likes, history, user_likes)

    def read(self) -> DataFrame:
        # The pairs table is written last, so its latest batch is also committed in the other tables.
        batch_id = self.pairs.last_batch()
        liker_counts = self.likers.read(batch_id)
        pairs_with_sizes = skew_join(
            self.pairs.read(batch_id), liker_counts.toDF("m1", "a_size"), "m1"
        )
        pairs_with_sizes = skew_join(
            pairs_with_sizes, liker_counts.toDF("m2", "b_size"), "m2"
        )
        return pairs_with_sizes.select(
            "m1", "m2", *jaccard_columns(col("i"), pair_size_sum())
        )
