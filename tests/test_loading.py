"""Test the output of load and export jobs, and that reruns overwrite it."""

import gzip

import pytest
from pyspark.sql.functions import substring_index

from affinity.catalog import sql as catalog_sql
from affinity.catalog.loading import export_catalog, load_catalog, read_catalog
from affinity.charts import sql as chart_sql
from affinity.charts.report import (
    STANDARD_SERIES,
    Series,
    read_series,
    write_patient_report,
)
from affinity.follows.loading import load_follow_graph
from affinity.sources.lines import read_lines, read_records
from affinity.sources.tables import (
    InvalidInputError,
    read_csv,
    read_parquet,
    read_table,
    write_csv,
)
from tests.helpers import assert_matches_sql, assert_same_rows, create_df

# Synthetic chart events, some deliberately malformed.
EVENT_TEMPLATE = '{},7,70,,42,2022-01-01 10:{}:00,,,"a, ""b""",{},,0,0,,'
CHART_FILE = [
    EVENT_TEMPLATE.format(1, 15, 3.5),
    "",
    EVENT_TEMPLATE.format(2, 61, 1),
    EVENT_TEMPLATE.format("x", 15, 1),
    EVENT_TEMPLATE.format(3, 45, 9.5),
]


def write_input_files(input_dir, files):
    for name, lines in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text("\r\n".join(["header", *lines]) + "\r\n")
    return str(input_dir)


def read_quarantine(spark, path):
    return spark.read.parquet(str(path)).select(
        substring_index("file_name", "/", -2), "line_no", "reason"
    )


def test_read_lines_preserves_line_numbers_when_files_are_split_or_combined(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "b.csv": [f"line {n}" if n % 7 else "" for n in range(500)],
        "a.csv": ["x"],
        "deep/er/c.csv": ["y", "y"],
    }
    input_dir = write_input_files(tmp_path, files)
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"header\nzipped"))

    lines = read_lines(spark, input_dir).orderBy("line_id").collect()
    bodies = [files[name] for name in sorted(files)] + [["zipped"]]
    expected = [
        line for body in bodies for line in enumerate(["header", *body], start=1)
    ]
    assert [(line.line_no, line.raw_line) for line in lines] == expected
    assert len({line.line_id for line in lines}) == len(lines)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é🎬",
        "\0",
        "\ufeff",
        "null",
    ]
    texts = sorted(
        {a + b + c for a in fragments for b in fragments for c in fragments} - {""}
    )
    rows = [
        (text, row_id, text)
        for row_id, text in enumerate([*texts, None, "long " * 100_000])
    ]
    written = write_csv(
        create_df(spark, rows, "first string, id bigint, last string"),
        str(tmp_path / "texts"),
    )
    assert_same_rows(written, rows)


def test_read_csv_infers_types_when_schema_is_omitted(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("id,score\n1,2.5\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [("id", "int"), ("score", "double")]


def test_load_catalog_from_csv(spark, tmp_path):
    files = {
        "drop/movies.csv": ['1,"Up, again (1999)"', "2,"],
        "drop/ratings.csv": ["5,1,4.5", "5,1,NaN", "me,1,3"],
        "drop/tags.csv": ["5,1,Sci-Fi,17", "5,1"],
        "drop/notes.txt": ["skipped"],
    }
    source = write_input_files(tmp_path / "in", files)
    output = tmp_path / "out"
    load_catalog(spark, source, str(output), "csv")
    loaded = load_catalog(spark, source, str(output), "csv")

    assert_same_rows(
        read_table(spark, str(output), "movies"), [(1, "Up, again (1999)")]
    )
    assert_same_rows(loaded.catalog.ratings, [(5, 1, 4.5), (5, 1, None)])
    assert_same_rows(loaded.catalog.tags, [(5, 1, "Sci-Fi", 17)])
    assert_same_rows(loaded.tokens, [(5, 1, "sci"), (5, 1, "fi")])
    assert_same_rows(
        read_quarantine(spark, output / "catalog_quarantine.parquet"),
        [
            ("drop/movies.csv", 3, "no_title"),
            ("drop/ratings.csv", 4, "bad_id"),
            ("drop/tags.csv", 3, "bad_shape"),
        ],
    )


def test_export_overwrites_previous_output_and_round_trips(
    spark, small_dir, awkward_dir, tmp_path
):
    export_catalog(spark, small_dir, str(tmp_path / "export"))
    export_catalog(spark, awkward_dir, str(tmp_path / "export"))
    loaded = load_catalog(
        spark, str(tmp_path / "export" / "parquet"), str(tmp_path / "loaded")
    )
    for table, original in zip(
        loaded.catalog, read_catalog(spark, awkward_dir), strict=True
    ):
        assert_same_rows(table, original)
    assert_matches_sql(loaded.tokens, awkward_dir, catalog_sql.TAG_TOKENS)


def test_csv_export_round_trips(spark, small_dir, tmp_path):
    exported = export_catalog(spark, small_dir, str(tmp_path / "export"))
    loaded = load_catalog(
        spark, str(tmp_path / "export" / "csv"), str(tmp_path / "loaded"), "csv"
    )
    for table, original in zip(loaded.catalog, exported, strict=True):
        assert original.count() > 0
        assert_same_rows(table, original)


def test_multiline_records_require_valid_quoting(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "part-0").write_bytes(
        b'h\r\n1,"a\r\n\n""b""\rc"\r\n2,"cut\n3,x\n4,"cut\n5,"open\n'
    )
    records = read_records(spark, str(tmp_path)).select("line_no", "raw_line")
    single_line_records = [
        (1, "h"),
        (5, '2,"cut'),
        (6, "3,x"),
        (7, '4,"cut'),
        (8, '5,"open'),
    ]
    assert_same_rows(records, [*single_line_records, (2, '1,"a\r\n\n""b""\rc"')])


def test_invalid_input_is_rejected_before_overwriting_output(
    spark, small_dir, tmp_path
):
    output = str(tmp_path / "out")
    counts_before = [
        table.count() for table in load_catalog(spark, small_dir, output).catalog
    ]
    files = {"movies.csv": ["1,Up"], "ratings.csv": ["5,1,4.5"]}
    swapped_columns_dir = write_input_files(tmp_path / "swapped", files)
    (tmp_path / "swapped" / "tags.csv").write_text(
        "movieId,userId,tag,timestamp\n1,5,fun,17\n"
    )
    for name, table in read_catalog(spark, small_dir)._asdict().items():
        table.drop("rating").write.parquet(str(tmp_path / "narrow" / f"{name}.parquet"))
    cases = [
        (write_input_files(tmp_path / "two", files), "csv", "no CSV file of tags"),
        (
            write_input_files(tmp_path / "short", files | {"tags.csv": ["5,1,fun"]}),
            "csv",
            "right number of columns",
        ),
        (swapped_columns_dir, "csv", "has the columns movie_id, user_id"),
        (swapped_columns_dir, "parquet", "no movies.parquet"),
        (str(tmp_path / "narrow"), "parquet", "no column rating"),
    ]
    for source, fmt, expected_error in cases:
        with pytest.raises(InvalidInputError, match=expected_error):
            load_catalog(spark, source, output, fmt)
    assert [table.count() for table in read_catalog(spark, output)] == counts_before


def test_read_parquet_accepts_partition_columns_and_rejects_missing_columns(
    spark, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "year=1999"))
    assert_same_rows(
        read_parquet(spark, str(tmp_path), "id bigint, year int"), [(0, 1999)]
    )
    with pytest.raises(InvalidInputError, match="no column month"):
        read_parquet(spark, str(tmp_path), "id bigint, month int")


def test_load_catalog_does_not_overwrite_its_input(spark, small_dir, tmp_path):
    movie_count = load_catalog(spark, small_dir, str(tmp_path)).catalog.movies.count()
    with pytest.raises(ValueError, match="its own input"):
        load_catalog(spark, f"file://{tmp_path}/", str(tmp_path))
    with pytest.raises(ValueError, match="format"):
        load_catalog(spark, small_dir, str(tmp_path), "xml")
    assert read_table(spark, str(tmp_path), "movies").count() == movie_count


def test_load_follow_graph_from_csv(spark, tmp_path):
    source = write_input_files(
        tmp_path / "in",
        {
            "a/follows.csv": ["1,9000000000", "1,-2"],
            "b/follows.csv": ['"01",9000000000'],
        },
    )
    assert_same_rows(
        load_follow_graph(spark, f"{source}/*/follows.csv", str(tmp_path)),
        [(1, 9_000_000_000, 2)],
    )
    assert_same_rows(
        read_quarantine(spark, tmp_path / "follow_quarantine.parquet"),
        [("a/follows.csv", 3, "bad_id")],
    )


def test_patient_report_contains_all_series_and_is_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    report_dir = str(tmp_path / "report")
    events_path = f"{awkward_dir}/chart_events.parquet"
    assert (
        write_patient_report(spark, events_path, report_dir, subject_id=0).count() == 1
    )
    for name in STANDARD_SERIES:
        statement = (
            f"SELECT * FROM ({getattr(chart_sql, name.upper())}) WHERE subject_id = 0"
        )
        assert_matches_sql(
            read_series(spark, report_dir, name, 0), awkward_dir, statement
        )

    notes = Series(
        lambda events: events.select("subject_id", "value_text"),
        {"n_letters": "length(value_text)"},
    )
    source = write_input_files(tmp_path / "in", {"events.csv": CHART_FILE})
    summary = write_patient_report(
        spark, source, report_dir, contents=STANDARD_SERIES | {"notes": notes}
    )
    assert_same_rows(summary, [(7, 2, 1, 2, 1, 2, 2, 12)])
    assert read_series(spark, report_dir, "item_histogram", 0).isEmpty()
