"""Tests that the CLI forwards typed arguments and rejects unknown commands and options."""

import pytest

from affinity import cli
from tests.helpers import assert_same_rows, fetch_sql_rows
from tests.test_queries_against_sql import STATEMENTS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_saves_query_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "most_followers",
            small_dir,
            "--k",
            "3",
            "--save-to",
            str(tmp_path / "top"),
            "--save-as",
            "json",
        ]
    )
    saved_df = spark.read.json(str(tmp_path / "top" / "most_followers")).select(
        "rank", "user_id", "followers"
    )
    assert_same_rows(
        saved_df, sorted(fetch_sql_rows(small_dir, STATEMENTS["most_followers"]))[:3]
    )


def test_accepts_custom_commands(capsys):
    def greet(spark, name, times: int = 1):
        """Greet someone."""
        return f"hello {name} " * times

    cli.main(["greet", "you", "--times", "2"], {"greet": greet})
    assert capsys.readouterr().out == "hello you hello you \n"


def test_stream_processes_all_available_input(spark, small_dir, tmp_path):
    input_path = f"{small_dir}/chart_events.parquet"
    cli.main(
        [
            "run_stream",
            "daily_status",
            input_path,
            str(tmp_path / "work"),
            "--save-to",
            str(tmp_path),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "run_stream"))
    assert_same_rows(
        saved_df, fetch_sql_rows(small_dir, STATEMENTS["stream_daily_status"])
    )


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        ("top_rated_movies data --k all", "k", None),
        ("ratings_sample data --fraction 0.5", "fraction", 0.5),
        ("most_significant_docs data --words a b", "words", ["a", "b"]),
        ("validate_features data --strict", "strict", True),
        ('stays_train work --options {"steps":5}', "options", {"steps": 5}),
        ("recommend_by_tag data --tag 1999", "tag", "1999"),
    ],
)
def test_arguments_are_parsed_as_parameter_types(arguments, name, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), name) == value


@pytest.mark.parametrize(
    "arguments",
    ["stays_run_all in work --fast", "stays_run_all in work --eval 5", "nothing"],
)
def test_rejects_unknown_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
