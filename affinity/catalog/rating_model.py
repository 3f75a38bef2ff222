"""Baseline rating predictor: the global mean plus damped movie and user biases (Koren, 2008).

The model consists of a movie bias table and a user bias table. Training uses aggregations and scoring uses joins.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, struct

from affinity.files import (
    get_latest_export_path,
    write_success_marker,
    get_next_export_path,
    read_json,
    write_json,
)
from affinity.functions.numeric import is_finite
from affinity.operators.sampling import DEFAULT_SEED, EVAL, TRAIN, split_of
from affinity.plans.joins import skew_join
from affinity.plans.parallel import run_concurrently
from affinity.plans.staging import release, stage
from affinity.sources.tables import read_parquet, write_parquet

EVAL_PERCENT = 20.0

DAMPING = 5.0
"""Regularization strength: each bias is estimated as if there were this many extra ratings with zero residual."""


@dataclass(frozen=True)
class RatingModel:
    """Baseline rating model. If the training set was empty, ``mean`` is None and all predictions are null."""

    mean: float | None
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, damping: float = DAMPING, num_iterations: int = 2
    ) -> Self:
        """Fit movie and user biases alternately, each on the residuals of the other."""
        mean = ratings.agg(avg("rating")).first()[0]

        def estimate_biases(key: str, fixed_biases: DataFrame | None) -> DataFrame:
            with_bias = (
                ratings.withColumn("bias", lit(0.0))
                if fixed_biases is None
                else _join_bias(ratings, fixed_biases, "bias")
            )
            residual_sum = F.sum(col("rating") - (mean or 0.0) - col("bias"))
            return stage(
                with_bias.groupBy(key).agg(
                    (residual_sum / (count("*") + damping)).alias("bias")
                )
            )

        movie_biases = estimate_biases("movie_id", None)
        user_biases = estimate_biases("user_id", movie_biases)
        for _ in range(num_iterations - 1):
            previous_biases = (movie_biases, user_biases)
            movie_biases = estimate_biases("movie_id", user_biases)
            user_biases = estimate_biases("user_id", movie_biases)
            release(*previous_biases)
        return cls(mean, movie_biases, user_biases)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest complete export from ``model_dir``."""
        export_path = get_latest_export_path(spark, model_dir)
        if export_path is None:
            raise FileNotFoundError(f"no model has been exported to {model_dir}")
        tables = (
            read_parquet(
                spark, f"{export_path}/{key}s", f"{key}_id bigint, bias double"
            )
            for key in ("movie", "user")
        )
        return cls(read_json(spark, f"{export_path}/model.json")["mean"], *tables)

    def save(
        self, spark: SparkSession, model_dir: str, metrics: dict | None = None
    ) -> None:
        """Export the model and its metrics. The previous export stays active until this one is complete."""
        export_path = get_next_export_path(spark, model_dir)
        tables = {"movies": self.movies, "users": self.users}
        run_concurrently(
            spark,
            (
                partial(write_parquet, df, f"{export_path}/{name}")
                for name, df in tables.items()
            ),
        )
        write_json(spark, f"{export_path}/model.json", {"mean": self.mean})
        write_json(spark, f"{export_path}/metrics.json", metrics or {})
        write_success_marker(spark, export_path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id`` and ``movie_id``. Unknown users and movies get zero bias."""
        with_biases = _join_bias(
            _join_bias(pairs, self.movies, "_movie_bias"), self.users, "_user_bias"
        )
        prediction = (
            lit(self.mean).cast("double") + col("_movie_bias") + col("_user_bias")
        )
        return with_biases.select(*pairs.columns, prediction.alias("prediction"))


def _join_bias(df: DataFrame, biases: DataFrame, output_col: str) -> DataFrame:
    return skew_join(
        df, biases.withColumnRenamed("bias", output_col), biases.columns[0], "left"
    ).fillna({output_col: 0.0})


def train_ratings(
    ratings: DataFrame,
    model_dir: str,
    eval_percent: float = EVAL_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the rated user-movie pairs, fit on the train split, and export the model with its eval RMSE.

    Returns every pair with its highest finite ``rating``, its ``split`` and the exported model's ``prediction``.
    """
    spark = ratings.sparkSession
    split = split_of(struct("user_id", "movie_id"), eval_percent, seed)
    grouped_ratings = ratings.filter(is_finite(col("rating"))).groupBy(
        "user_id", "movie_id"
    )
    pairs = stage(
        grouped_ratings.agg(F.max("rating").alias("rating")).withColumn("split", split)
    )
    model = RatingModel.fit(pairs.filter(col("split") == TRAIN))
    rmse = sqrt(avg((col("prediction") - col("rating")) ** 2))
    model.save(
        spark,
        model_dir,
        {
            "rmse": model.predict(pairs.filter(col("split") == EVAL))
            .agg(rmse)
            .first()[0]
        },
    )
    return RatingModel.load(spark, model_dir).predict(pairs)


def predict_ratings(spark: SparkSession, model_dir: str, pairs: str) -> DataFrame:
    """Score a Parquet table of ``user_id`` and ``movie_id`` with an exported rating model."""
    return RatingModel.load(spark, model_dir).predict(
        read_parquet(spark, pairs, "user_id bigint, movie_id bigint")
    )
