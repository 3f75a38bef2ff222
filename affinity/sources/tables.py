"""Table I/O for Parquet, CSV and JSON Lines. All writers overwrite existing output."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from affinity.files import list_input_files, read_parquet_columns
from affinity.sources.schemas import SCHEMAS

# RFC 4180 with a header. Spark's defaults would trim whitespace and treat the backslash as an escape character.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CSV_RECORDS_PER_FILE = 2_000_000
"""Maximum records per output file. Multiline CSV is not splittable, so each file is read by a single task."""


class InvalidInputError(ValueError):
    """The input is missing a table or column, or is not in the expected format. No output was overwritten."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet with the given schema, defaulting to the schema stored in the files.

    Missing columns, which Spark would read as nulls, raise an error. Only the first file is checked.
    """
    if not schema:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    for file in list_input_files(df, 1):
        partition_cols = re.findall(r"([^/=]+)=[^/]*/", file)
        stored_cols = {
            name.lower() for name in read_parquet_columns(spark, file) + partition_cols
        }
        if missing_cols := [
            name for name in df.columns if name.lower() not in stored_cols
        ]:
            raise InvalidInputError(f"{path} has no column {', '.join(missing_cols)}")
    return df


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header, failing on any malformed record. Types are inferred only if no schema is given.

    Quoted fields may span lines, so each file is read by a single task. For input that may contain malformed
    lines, use :mod:`affinity.sources.lines` instead.
    """
    # With the default charToEscapeQuoteEscaping, the reader drops NUL characters in quoted fields.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, charToEscapeQuoteEscaping='"', mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as CSV and return the written table. Lossless except that empty strings read back as null."""
    rows.write.mode("overwrite").options(
        **_CSV_DIALECT, maxRecordsPerFile=CSV_RECORDS_PER_FILE
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row and return the written table."""
    rows.write.mode("overwrite").json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)
