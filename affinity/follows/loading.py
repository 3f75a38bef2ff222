"""Load the follow graph from CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from affinity.functions.csv_fields import as_id
from affinity.plans.parallel import run_concurrently, ensure_parallelism
from affinity.plans.staging import stage
from affinity.sources.lines import (
    BAD_ID,
    Field,
    LineSource,
    get_valid_lines,
    parse_lines,
    read_lines,
    get_rejected_lines,
    require_records,
)
from affinity.sources.tables import table_path, write_parquet

LAYOUT = (Field("user_id", as_id, BAD_ID), Field("follows_id", as_id, BAD_ID))


def load_follow_graph(
    spark: SparkSession, source: LineSource, output_dir: str
) -> DataFrame:
    """Load CSV files into ``follow_edges`` under ``output_dir``, overwriting it, and return the table.

    Edges are deduplicated, with ``n_lines`` counting the source lines for each edge. Invalid lines are written to
    ``follow_quarantine`` with their file name and line number. Raises an error if the input has no valid lines.
    """
    parsed = stage(parse_lines(ensure_parallelism(read_lines(spark, source)), LAYOUT))
    require_records(parsed, source)
    edges = (
        get_valid_lines(parsed)
        .groupBy("user_id", "follows_id")
        .agg(count("*").alias("n_lines"))
    )
    writes = [
        partial(write_parquet, edges, table_path(output_dir, "follow_edges")),
        partial(
            write_parquet,
            get_rejected_lines(parsed),
            table_path(output_dir, "follow_quarantine"),
        ),
    ]
    return run_concurrently(spark, writes)[0]
