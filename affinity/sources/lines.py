"""Ingestion of raw CSV files as a lines table, so that every line is either loaded or accounted for.

A lines table has the columns ``line_id`` (ingestion order), ``file_name``, ``line_no`` (1-based) and
``raw_line``. Line 1 of a file is its header, and each subsequent row is one record.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
)

from affinity.functions.csv_fields import as_text, split_fields
from affinity.operators.ranking import number_rows, add_row_numbers_from_slices
from affinity.plans.joins import skew_join
from affinity.plans.staging import stage
from affinity.sources.tables import InvalidInputError

HEADER = "header"
BAD_SHAPE = "bad_shape"
BAD_ID = "bad_id"
VALID = "good"

QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, reason string, raw_line string"
)

_LINE_NO_BITS = 36

LineSource = str | list[str] | DataFrame
"""Paths or glob patterns of CSV files, or an existing lines table."""


@dataclass(frozen=True)
class Field:
    """One field of a CSV layout. If ``rejects_as`` is set, lines where it parses to null get that rejection reason."""

    name: str
    read: Callable[[Column], Column] = as_text
    rejects_as: str | None = None


def list_files(spark: SparkSession, source: str | list[str]) -> list[str]:
    """Recursively list the files matching the given paths or glob patterns."""
    return spark.read.text(source, recursiveFileLookup=True).inputFiles()


def read_lines(
    spark: SparkSession,
    source: LineSource,
    file_pattern: str = "",
    line_end: str | None = None,
) -> DataFrame:
    """Read a source as a lines table, using file name order as the ingestion order.

    Directories are searched recursively for files whose path matches ``file_pattern``. Large files are read in splits,
    and line numbers are derived from the cumulative line counts of the splits.
    """
    if isinstance(source, DataFrame):
        return source
    raw_lines = with_file_metadata(
        spark.read.text(source, recursiveFileLookup=True, lineSep=line_end)
    )
    ordered_lines = stage(
        with_read_order(raw_lines.filter(col("file_name").rlike(file_pattern)))
    )
    return number_lines(
        ordered_lines,
        number_rows(
            ordered_lines.select("file_name").distinct(), ["file_name"], name="file_no"
        ),
    )


def read_records(
    spark: SparkSession, source: str | list[str], file_pattern: str = ""
) -> DataFrame:
    """Read machine-generated files like :func:`read_lines`, allowing quoted fields to span lines.

    A multiline record starts and ends on lines with an odd number of quotes, and only those few lines are sorted per
    file. The merged record takes its first line's position. Lines stay unmerged if the result has invalid quoting.
    """
    lines = stage(read_lines(spark, source, file_pattern, line_end="\n"))
    file_window = Window.partitionBy("file_name").orderBy("line_id")
    odd_quote_lines = lines.filter(regexp_count("raw_line", lit('"')) % 2 == 1)
    boundaries = odd_quote_lines.withColumns(
        {
            "nth": row_number().over(file_window),
            "last": lead("line_id").over(file_window),
        }
    )
    multiline_ids = boundaries.filter(col("nth") % 2 == 1).select(
        col("line_id").alias("first"),
        explode(sequence("line_id", "last")).alias("line_id"),
    )
    parts = sort_array(collect_list(struct("line_id", "raw_line"))).alias("parts")
    merged = lines.join(multiline_ids, "line_id").groupBy("first").agg(parts)
    merged = merged.withColumn("record", array_join("parts.raw_line", "\n"))
    well_formed = merged.filter(
        split_fields(_strip_carriage_return("record")).isNotNull()
    )
    replacements = well_formed.select(
        posexplode("parts.line_id").alias("nth", "line_id"), "record"
    ).select("line_id", "nth", when(col("nth") == 0, col("record")).alias("record"))
    records = lines.join(replacements, "line_id", "left").filter(
        coalesce("nth", lit(0)) == 0
    )
    return records.withColumn(
        "raw_line", _strip_carriage_return(coalesce("record", "raw_line"))
    ).select(*lines.columns)


def _strip_carriage_return(record: Column | str) -> Column:
    return regexp_replace(record, r"\r\z", "")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file path and split offset."""
    metadata_cols = col("_metadata.file_path").alias("file_name"), col(
        "_metadata.file_block_start"
    ).alias("_slice")
    return text_df.select(*metadata_cols, col("value").alias("raw_line"))


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add the read order to lines from :func:`with_file_metadata`. Valid only while their partitioning is unchanged."""
    return lines.withColumn("_place", monotonically_increasing_id())


def number_lines(ordered_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Build the lines table by assigning line numbers and IDs, given ``(file_name, file_no)`` in ingestion order."""
    lines = skew_join(
        add_row_numbers_from_slices(ordered_lines, ["file_name"], "line_no"),
        files,
        "file_name",
    )
    line_id = shiftleft("file_no", _LINE_NO_BITS) + col("line_no")
    return lines.select(line_id.alias("line_id"), "file_name", "line_no", "raw_line")


def parse_lines(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse and validate each line against a layout, adding its typed fields and an ``outcome``.

    The outcome is the first match among ``HEADER``, ``BAD_SHAPE`` (malformed quoting or wrong field count),
    the ``rejects_as`` of each unparseable field, and ``VALID``. ``raw_line`` is set to null for valid lines.
    """
    position_cols = ["line_id", "file_name", "line_no"]
    tokenized = lines.select(
        *position_cols, "raw_line", split_fields(col("raw_line")).alias("fields")
    )
    raw_fields = tokenized.select(
        *position_cols,
        "raw_line",
        array_size("fields").alias("width"),
        *(get("fields", index).alias(field.name) for index, field in enumerate(layout)),
    )
    typed_fields = raw_fields.withColumns(
        {field.name: field.read(col(field.name)) for field in layout}
    )

    outcome = when(col("line_no") == 1, HEADER).when(
        ~col("width").eqNullSafe(len(layout)), BAD_SHAPE
    )
    for field in layout:
        if field.rejects_as:
            outcome = outcome.when(col(field.name).isNull(), field.rejects_as)
    validated = typed_fields.withColumn("outcome", outcome.otherwise(VALID)).drop(
        "width"
    )
    return validated.withColumn(
        "raw_line", when(col("outcome") != VALID, col("raw_line"))
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid record."""
    return parsed.filter(col("outcome") == VALID)


def require_records(parsed: DataFrame, source: LineSource) -> None:
    """Raise if a file source yields no valid records, which indicates the wrong format or the wrong files."""
    if not isinstance(source, DataFrame) and get_valid_lines(parsed).isEmpty():
        raise InvalidInputError(f"no line in {source} could be read as a record")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source position, rejection reason and raw text."""
    rejected = parsed.filter(~col("outcome").isin(VALID, HEADER))
    return rejected.select(
        "line_id", "file_name", "line_no", col("outcome").alias("reason"), "raw_line"
    )
