"""Load and export a movie catalog in CSV or Parquet format."""

import re
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_replace, when
from pyspark.sql.types import StructType

from affinity.catalog.relevance import tokenize_tags
from affinity.files import exists, qualify_path
from affinity.functions.csv_fields import as_id, as_number
from affinity.plans.parallel import run_concurrently, ensure_parallelism
from affinity.plans.staging import stage
from affinity.sources.lines import (
    BAD_ID,
    BAD_SHAPE,
    HEADER,
    Field,
    get_valid_lines,
    list_files,
    parse_lines,
    read_lines,
    read_records,
    get_rejected_lines,
)
from affinity.sources.schemas import SCHEMAS
from affinity.sources.tables import (
    InvalidInputError,
    read_parquet,
    table_path,
    write_csv,
    write_parquet,
)

TABLE_BY_KIND = {"movies": "movies", "ratings": "movie_ratings", "tags": "movie_tags"}
DATA_COLUMNS = ("user_id", "movie_id", "title", "rating", "tag", "tagged_at")

# Equivalent column names in widely used rating datasets.
SOURCE_COLUMN_NAMES = {
    "user_id": "userId",
    "movie_id": "movieId",
    "tagged_at": "timestamp",
}
_COLUMN_BY_ALIAS = {
    alias.lower(): column
    for column in DATA_COLUMNS
    for alias in (column, SOURCE_COLUMN_NAMES.get(column, column))
}

# CSV path patterns for each table kind: raw input files, or part files in a job's output directory.
_RAW_FILE_PATTERNS = {kind: rf"{kind}\.csv(\.gz|\.bz2)?$" for kind in TABLE_BY_KIND}
_PART_FILE_PATTERNS = {
    kind: rf"/({kind}|{table})(\.csv)?/part-[^/]*$"
    for kind, table in TABLE_BY_KIND.items()
}
_PART_FILE_LINE_ID_OFFSET = 2**62

_USER = Field("user_id", as_id, BAD_ID)
_MOVIE = Field("movie_id", as_id, BAD_ID)
LAYOUTS = {
    "movies": (_MOVIE, Field("title", rejects_as="no_title")),
    "ratings": (_USER, _MOVIE, Field("rating", as_number)),
    "tags": (_USER, _MOVIE, Field("tag"), Field("tagged_at", as_id)),
}


class Catalog(NamedTuple):
    """The three typed tables of a catalog."""

    movies: DataFrame
    ratings: DataFrame
    tags: DataFrame


class LoadedCatalog(NamedTuple):
    """The output tables and, for CSV input, every input line with its ``kind`` and ``outcome``."""

    catalog: Catalog
    tokens: DataFrame
    lines: DataFrame | None


def union_tables_with_kind(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, adding a ``kind`` column and filling missing columns with null."""
    labelled_dfs = (df.withColumn("kind", lit(kind)) for kind, df in tables.items())
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def read_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """Read a catalog from a directory of Parquet tables.

    Tables may be named by kind (``ratings``, ``tags``) or as in a data directory (``movie_ratings``, ``movie_tags``).
    Columns may use their canonical names or the ``SOURCE_COLUMN_NAMES`` aliases. A missing table or column
    raises ``InvalidInputError``.
    """

    def read_catalog_table(kind: str, table_name: str) -> DataFrame:
        paths = [
            path
            for name in (kind, table_name)
            if exists(spark, path := table_path(source_dir, name))
        ]
        if not paths:
            raise InvalidInputError(f"{source_dir} has no {kind}.parquet")
        df = read_parquet(spark, paths[0])
        source_columns = {
            _COLUMN_BY_ALIAS.get(name.lower()): name for name in df.columns
        }
        fields = StructType.fromDDL(SCHEMAS[table_name]).fields
        if missing := [
            field.name for field in fields if field.name not in source_columns
        ]:
            raise InvalidInputError(f"{paths[0]} has no column {', '.join(missing)}")
        return df.select(
            *(
                col(source_columns[field.name]).cast(field.dataType).alias(field.name)
                for field in fields
            )
        )

    return Catalog(
        *(
            read_catalog_table(kind, table_name)
            for kind, table_name in TABLE_BY_KIND.items()
        )
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse lines from files ending in ``movies.csv``, ``ratings.csv`` or ``tags.csv``; skip other files."""
    return _parse_lines_by_kind(lines, {kind: rf"{kind}\.csv\z" for kind in LAYOUTS})


def _parse_lines_by_kind(lines: DataFrame, patterns: dict[str, str]) -> DataFrame:
    lines_by_kind = {
        kind: lines.filter(col("file_name").rlike(pattern))
        for kind, pattern in patterns.items()
    }
    return union_tables_with_kind(
        {kind: parse_lines(df, LAYOUTS[kind]) for kind, df in lines_by_kind.items()}
    )


def _parse_files(spark: SparkSession, source: str) -> DataFrame:
    """Parse and stage a directory's CSV files, validating that they contain the expected tables and columns."""
    files, parsed_dfs = list_files(spark, source), []

    def has_files(*patterns: str) -> bool:
        return any(re.search(pattern, file) for pattern in patterns for file in files)

    if missing := [
        kind
        for kind in LAYOUTS
        if not has_files(_RAW_FILE_PATTERNS[kind], _PART_FILE_PATTERNS[kind])
    ]:
        raise InvalidInputError(f"{source} has no CSV file of {', '.join(missing)}")
    if has_files(*_RAW_FILE_PATTERNS.values()):
        parsed_dfs.append(
            _parse_lines_by_kind(
                ensure_parallelism(
                    read_lines(spark, source, "|".join(_RAW_FILE_PATTERNS.values()))
                ),
                _RAW_FILE_PATTERNS,
            )
        )
    if has_files(*_PART_FILE_PATTERNS.values()):
        records = read_records(spark, source, "|".join(_PART_FILE_PATTERNS.values()))
        records = stage(
            records.withColumn("line_id", col("line_id") + _PART_FILE_LINE_ID_OFFSET)
        )
        parsed_dfs.append(_parse_lines_by_kind(records, _PART_FILE_PATTERNS))
    parsed = stage(reduce(DataFrame.union, parsed_dfs))
    _validate_columns(parsed)
    return parsed


def _validate_columns(parsed: DataFrame) -> None:
    """Raise ``InvalidInputError`` if the CSV columns do not match the expected layout.

    Validation fails if a header contains only known columns but differs from the layout, or if a table has a
    header and all of its data rows have the wrong number of columns.
    """
    header_expr = when(
        col("outcome") == HEADER, lower(regexp_replace("raw_line", r"[^\w,]", ""))
    )
    outcomes_by_kind = {kind: set() for kind in LAYOUTS}
    for kind, outcome, header, file in (
        parsed.groupBy("kind", "outcome", header_expr).agg(F.min("file_name")).collect()
    ):
        outcomes_by_kind[kind].add(outcome)
        columns = [_COLUMN_BY_ALIAS.get(name) for name in (header or "").split(",")]
        expected_columns = [field.name for field in LAYOUTS[kind]]
        if all(columns) and columns != expected_columns:
            raise InvalidInputError(
                f"{file} has the columns {', '.join(columns)}, not {', '.join(expected_columns)}"
            )
    if malformed_kinds := [
        kind
        for kind, outcomes in outcomes_by_kind.items()
        if outcomes == {HEADER, BAD_SHAPE}
    ]:
        raise InvalidInputError(
            f"no line of the {', '.join(malformed_kinds)} files has the right number of columns"
        )


def load_catalog(
    spark: SparkSession, source: str | DataFrame, output_dir: str, fmt: str = "parquet"
) -> LoadedCatalog:
    """Load a directory of Parquet or CSV files into a data directory, overwriting any existing catalog.

    Writes ``movies``, ``movie_ratings``, ``movie_tags`` and ``tag_tokens``. CSV input may be files such as
    ``ratings.csv``, part-file directories such as ``ratings.csv/`` and ``ratings/``, or a DataFrame of raw lines.
    Rejected CSV lines are written to ``catalog_quarantine`` with their file name and line number.

    If the source directory is missing a table or column, the job fails before overwriting anything.
    """
    if fmt == "parquet":
        _validate_distinct_paths(spark, source, output_dir)
        parsed, catalog = None, read_catalog(spark, source)
    elif fmt == "csv":
        is_dataframe = isinstance(source, DataFrame)
        parsed = (
            stage(parse_catalog_lines(ensure_parallelism(source)))
            if is_dataframe
            else _parse_files(spark, source)
        )
        catalog = Catalog(*(_select_valid_records(parsed, kind) for kind in LAYOUTS))
    else:
        raise ValueError(f"the format must be 'parquet' or 'csv', not {fmt!r}")

    tables = dict(zip(TABLE_BY_KIND.values(), catalog, strict=True)) | {
        "tag_tokens": tokenize_tags(catalog.tags)
    }
    if parsed is not None:
        tables["catalog_quarantine"] = get_rejected_lines(parsed)
    writes = (
        partial(write_parquet, df, table_path(output_dir, name))
        for name, df in tables.items()
    )
    movies, ratings, tags, tokens, *_ = run_concurrently(spark, writes)
    return LoadedCatalog(Catalog(movies, ratings, tags), tokens, parsed)


def _validate_distinct_paths(spark: SparkSession, source: str, target: str) -> None:
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError(f"the job would replace its own input in {source}")


def _select_valid_records(parsed: DataFrame, kind: str) -> DataFrame:
    return (
        get_valid_lines(parsed)
        .filter(col("kind") == kind)
        .select(*(field.name for field in LAYOUTS[kind]))
    )


def export_catalog(spark: SparkSession, source: str, output_dir: str) -> Catalog:
    """Export a catalog to ``csv/`` and ``parquet/`` under ``output_dir``, overwriting previous exports.

    Returns the tables read back from the CSV export.
    """
    _validate_distinct_paths(spark, source, f"{output_dir}/parquet")
    tables = read_catalog(spark, source)._asdict().items()
    csv_writes = [
        partial(write_csv, df, f"{output_dir}/csv/{kind}") for kind, df in tables
    ]
    parquet_writes = [
        partial(write_parquet, df, table_path(f"{output_dir}/parquet", kind))
        for kind, df in tables
    ]
    return Catalog(
        *run_concurrently(spark, csv_writes + parquet_writes)[: len(csv_writes)]
    )


def export_for_exchange(spark: SparkSession, source: str, output_dir: str) -> None:
    """Export a catalog in the layout external tools expect: ``ratings.csv``, ``ratings.parquet`` and so on.

    Columns are renamed using ``SOURCE_COLUMN_NAMES``. :func:`load_catalog` can read the output in either format.
    """
    _validate_distinct_paths(spark, source, output_dir)
    writes = (
        partial(
            write,
            df.withColumnsRenamed(SOURCE_COLUMN_NAMES),
            f"{output_dir}/{kind}.{fmt}",
        )
        for kind, df in read_catalog(spark, source)._asdict().items()
        for fmt, write in (("csv", write_csv), ("parquet", write_parquet))
    )
    run_concurrently(spark, writes)
