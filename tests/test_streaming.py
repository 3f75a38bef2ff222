"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts or replays."""

import math
import os

import pytest
from pyspark.sql.functions import col, floor, lit, xxhash64
from affinity.charts.sql import LOADED_LINES
from affinity.sources.tables import read_table
from affinity.streaming import queries, sql, tables
from affinity.streaming.catalog import MovieSimilarity, TagIndex
from affinity.streaming.charts import ChartIngest, DailyStatus, StayLengths
from affinity.streaming.tables import MergeOnReadTable, make_sum_merge
from tests import awkward_data
from tests.helpers import assert_same_rows, connect_duckdb, create_df, fetch_sql_rows

PAST_EPOCH_SECONDS = 1_000_000_000


def run_with_crash_recovery(spark, make_job, table_name, base_dir):
    """Stream a table as four files, crashing the job just after it merges the second and resuming with a new job.

    Returns the resumed job and the rows that were readable after the first batch.
    """
    rows = awkward_data.generate_tables()[table_name]
    input_dir = base_dir / "inbox"
    input_dir.mkdir()

    def write_input_file(file_index):
        awkward_data.write_table(
            input_dir / f"{file_index}.parquet", table_name, rows[file_index::4]
        )

    write_input_file(0)
    first_batch_rows = make_job().follow(str(input_dir)).collect()

    write_input_file(1)
    failing_job = make_job()
    original_merge_batch = failing_job.merge_batch

    def merge_then_fail(batch_df, batch_id):
        original_merge_batch(batch_df, batch_id)
        raise OSError("lost the machine")

    failing_job.merge_batch = merge_then_fail
    with pytest.raises(Exception, match="lost the machine"):
        failing_job.follow(str(input_dir))

    write_input_file(2)
    write_input_file(3)
    os.utime(input_dir / "3.parquet", (PAST_EPOCH_SECONDS, PAST_EPOCH_SECONDS))
    job = make_job()
    job.follow(str(input_dir), files_per_batch=1)
    return job, first_batch_rows


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(ChartIngest, LOADED_LINES, id="chart ingest"),
        pytest.param(StayLengths, sql.STREAM_LENGTH_OF_STAY, id="stay lengths"),
        pytest.param(DailyStatus, sql.STREAM_DAILY_STATUS, id="daily status"),
        pytest.param(TagIndex, sql.STREAM_TFIDF_TAGS, id="tag index"),
        pytest.param(MovieSimilarity, sql.STREAM_SIMILAR_MOVIES, id="movie similarity"),
    ],
)
def test_resumed_stream_has_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job_type, statement
):
    table_name = job_type.source_table
    job, first_batch_rows = run_with_crash_recovery(
        spark, lambda: job_type(spark, str(tmp_path / "job")), table_name, tmp_path
    )
    columns = connect_duckdb(awkward_dir).sql(statement).columns
    assert_same_rows(job.read().select(columns), fetch_sql_rows(awkward_dir, statement))

    first_batch_dir = awkward_data.write_data_dir(
        tmp_path, {table_name: awkward_data.generate_tables()[table_name][::4]}
    )
    assert_same_rows(
        [[row[name] for name in columns] for row in first_batch_rows],
        fetch_sql_rows(first_batch_dir, statement),
    )


def test_compaction_preserves_table_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 2)
    schema = "key string, n bigint"
    table = MergeOnReadTable(
        spark, str(tmp_path / "table"), schema, make_sum_merge("key")
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.add(batch_id, create_df(spark, [("a", 10**batch_id)], schema))
        versions = range(max(0, batch_id - 1), batch_id + 1)
        assert [table.read(version).first().n for version in versions] == [
            int("1" * (n + 1)) for n in versions
        ]
    (tmp_path / "table" / "batches-00000005-00000005").mkdir()

    assert [table.read(batch_id).first().n for batch_id in range(1, 5)] == [
        11,
        111,
        1111,
        11111,
    ]
    assert table.last_batch() == 4
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
    assert [path[-10:] for path in table.superseded()] == [
        "0-00000001",
        "2-00000002",
        "3-00000003",
    ]


def test_append_only_table_compacts_and_deletes_only_dirs_it_wrote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 2)
    MergeOnReadTable(spark, str(tmp_path), "id bigint").add(0, spark.range(1))
    table = MergeOnReadTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 10):
        table.add(batch_id, spark.range(batch_id, batch_id + 1))
    assert_same_rows(table.read(), spark.range(10))
    batch_ranges = {
        tuple(map(int, batch_dir.name.split("-")[1:]))
        for batch_dir in tmp_path.iterdir()
    }
    assert batch_ranges == {(0, 0), (0, 7), (8, 8), (9, 9), (8, 9)}


def test_batch_replay_does_not_modify_committed_files(spark, tmp_path):
    def write_batch_and_get_mtimes():
        MergeOnReadTable(spark, str(tmp_path), "id bigint", file_format="json").add(
            0, spark.range(3)
        )
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}

    assert write_batch_and_get_mtimes() == write_batch_and_get_mtimes()


def test_incremental_rating_does_not_shuffle_history(spark, tmp_path, cluster_like):
    def get_shuffle_write_bytes():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark.sparkContext._jsc.sc()
            .statusStore()
            .executorList(True)
            .head()
            .totalShuffleWrite()
        )

    job = MovieSimilarity(spark, str(tmp_path))
    user_col = xxhash64(floor(col("id") / 2)).alias("user_id")
    movie_col = (col("id") % 20_001).alias("movie_id")
    history_df = spark.range(400_000).select(
        user_col, movie_col, lit(5.0).alias("rating")
    )
    job.merge_batch(history_df, 0)
    new_rating_df = create_df(
        spark,
        [(history_df.first().user_id, 7, 5.0)],
        "user_id bigint, movie_id bigint, rating double",
    )
    bytes_before = get_shuffle_write_bytes()
    job.merge_batch(new_rating_df, 1)
    assert (
        bytes_before > 3_000_000 and get_shuffle_write_bytes() - bytes_before < 30_000
    )
    assert_same_rows(
        job.read().filter("m2 = 7 AND m1 < 2").select("m1", "i"), [(0, 1), (1, 1)]
    )
