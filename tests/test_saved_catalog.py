"""Test queries against precomputed tables, and the rating model."""

import json
import math
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from affinity.catalog import queries, rating_model, sql, stored, workflow
from affinity.files import get_latest_export_path
from affinity.sources.tables import read_table
from affinity.streaming.queries import stream_similar_movies
from tests.helpers import assert_same_rows, get_final_plan, create_df, fetch_sql_rows


@pytest.fixture(scope="module")
def work_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("saved"))
    workflow.build_index(spark, awkward_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "kind",
    [
        "recommend_by_tag",
        "recommend_by_similarity",
        "recommend_tags",
        "recommend_by_user",
    ],
)
def test_index_lookup_matches_sql_without_writing_checkpoints(
    spark, awkward_dir, work_dir, kind
):
    all_rows = fetch_sql_rows(awkward_dir, getattr(sql, kind.upper()))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    key = min(row[0] for row in all_rows)
    files_before = os.listdir(checkpoint_dir)
    actual = workflow.ask(spark, work_dir, kind, str(key), k=3)
    assert_same_rows(actual, [row for row in all_rows if row[0] == key and row[1] <= 3])
    assert workflow.ask(spark, work_dir, kind, "123456").collect() == []
    assert os.listdir(checkpoint_dir) == files_before


def test_text_query_matches_saved_search(spark, awkward_dir, work_dir):
    expected = [
        row[1:]
        for row in fetch_sql_rows(awkward_dir, sql.RECOMMEND_BY_TAGS)
        if row[0] == 1
    ]
    assert_same_rows(
        workflow.ask(spark, work_dir, "recommend_by_tags", "bee bee").drop("search_id"),
        expected,
    )


def test_id_filter_is_pushed_down_to_pairs_scan(
    spark, awkward_dir, work_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "Or(EqualTo(u1,5),EqualTo(u2,5))" in get_final_plan(
        workflow.ask(spark, work_dir, "recommend_by_user", "5")
    )
    lookup = queries.movie_neighbours(
        spark, awkward_dir, 1, f"{work_dir}/index/similar_movies.parquet"
    )
    assert "Or(EqualTo(m1,1),EqualTo(m2,1))" in get_final_plan(lookup)


def test_streaming_output_supports_recommendation_lookups(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    pairs = stream_similar_movies(spark, awkward_dir)
    movies = read_table(spark, awkward_dir, "movies")
    actual = stored.recommend_by_similar_movies(pairs, movies, 1)
    assert "Or(EqualTo(m1,1),EqualTo(m2,1))" in get_final_plan(actual)
    assert_same_rows(
        actual,
        [
            row
            for row in fetch_sql_rows(awkward_dir, sql.RECOMMEND_BY_SIMILARITY)
            if row[0] == 1
        ],
    )


def test_evaluation_saves_hit_rates(spark, small_dir, tmp_path):
    rows = queries.recommender_evaluation(spark, small_dir, str(tmp_path)).collect()
    recommenders = ("liked", "neighbour", "popular")
    expected = {
        name: np.mean([row[f"{name}_rank"] is not None for row in rows])
        for name in recommenders
    }
    assert json.loads((tmp_path / "hit_rates.json").read_text()) == pytest.approx(
        expected
    )


def test_rating_model_beats_mean_baseline_without_eval_leakage(
    spark, medium_dir, tmp_path
):
    predictions = queries.rating_prediction(spark, medium_dir, str(tmp_path / "model"))
    rows = predictions.collect()
    ratings_sql = "SELECT user_id, movie_id, max(rating) FROM movie_ratings WHERE isfinite(rating) GROUP BY ALL"
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(medium_dir, ratings_sql))
    for split, fraction in (("train", 0.8), ("eval", 0.2)):
        actual, predicted = np.array(
            [(row.rating, row.prediction) for row in rows if row.split == split]
        ).T
        rmse = math.sqrt(np.mean((actual - predicted) ** 2))
        assert (
            abs(len(actual) - fraction * len(rows)) <= 2 * math.sqrt(len(rows))
            and rmse <= 0.94 * actual.std()
        )
    metrics_path = Path(
        get_latest_export_path(spark, str(tmp_path / "model")), "metrics.json"
    )
    assert json.loads(metrics_path.read_text()) == pytest.approx({"rmse": rmse})

    perturbed_df = predictions.withColumn(
        "rating", when(col("split") == "eval", 0.5).otherwise(col("rating"))
    )
    retrained_predictions = rating_model.train_ratings(
        perturbed_df, str(tmp_path / "model")
    )
    assert_same_rows(retrained_predictions.drop("rating"), predictions.drop("rating"))

    spark.sql("SELECT -1L AS user_id, -1L AS movie_id").write.parquet(
        cold_start_path := str(tmp_path / "pairs")
    )
    mean = np.mean([row.rating for row in rows if row.split == "train"]).item()
    assert_same_rows(
        rating_model.predict_ratings(spark, str(tmp_path / "model"), cold_start_path),
        [(-1, -1, mean)],
    )


def test_rating_model_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    assert all(
        math.isfinite(row.prediction)
        for row in queries.rating_prediction(spark, awkward_dir).collect()
    )
    assert queries.rating_prediction(spark, empty_dir).collect() == []


def test_user_pairs_from_popular_movie_are_pruned_before_shuffle(spark, monkeypatch):
    users = range(1, 101)
    rating_rows = [
        (user, 1000 * user + n if n else 0, 3.0)
        for user in users
        for n in range(user + 1)
    ]
    ratings = create_df(
        spark, rating_rows, "user_id bigint, movie_id bigint, rating double"
    )
    pair_rows = [(a, b, 1, 1 / (a + b + 1)) for a in users for b in users if a < b]
    join_inputs, original_join = [], stored.skew_join
    monkeypatch.setattr(
        stored,
        "skew_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    pairs = create_df(spark, pair_rows, "u1 bigint, u2 bigint, i bigint, ji double")
    actual = stored.recommend_by_similar_users(pairs, ratings, ratings.limit(0), k=2)
    expected = [
        (a, b, 1000 * b + 1) for a in users for b in [b for b in users if b != a][:2]
    ]
    assert_same_rows(actual.select("user_id", "similar_id", "movie_id"), expected)
    assert join_inputs[0].count() < len(pair_rows) / 2
