"""Test that intermediate tables are staged in the shared directory, never on a single cluster node."""

from types import SimpleNamespace

import pytest

from affinity.files import exists
from affinity.plans.staging import AppendableTable, release, get_shared_dir, stage
from tests.helpers import assert_same_rows


def make_mock_session_without_shared_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_stage_writes_files_to_shared_dir(spark):
    staged_df = stage(spark.range(3))
    assert_same_rows(staged_df, [(0,), (1,), (2,)])
    assert staged_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_shared_dir_is_optional_only_in_local_mode():
    assert get_shared_dir(make_mock_session_without_shared_dir("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session_without_shared_dir("yarn"))


def test_release_deletes_only_the_given_staged_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    released_df = stage(spark.range(3))
    retained_df = stage(spark.range(3))
    files = released_df.inputFiles()
    release(source_df, released_df, released_df, retained_df.select("id"))
    assert not any(exists(spark, file) for file in files)
    assert source_df.count() == retained_df.count() == 3


def test_appendable_table_reads_all_appended_rows(spark):
    table = AppendableTable(spark)
    table.add(spark.range(2))
    assert_same_rows(table.add(spark.range(5, 6)), [(5,)])
    assert_same_rows(table.read(), [(0,), (1,), (5,)])
