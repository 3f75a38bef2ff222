"""Write and read patient reports, which store each patient's chart data as one table per series."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from affinity.charts import series
from affinity.charts.ingest import read_events
from affinity.plans.joins import filter_by_key
from affinity.plans.parallel import run_concurrently
from affinity.sources.lines import LineSource
from affinity.sources.tables import read_parquet, write_parquet


@dataclass(frozen=True)
class Series:
    """Definition of a report table that is built from events and has a ``subject_id`` column.

    ``tallies`` defines its metrics in the report summary, mapping each column name to a SQL expression that is
    summed per patient.
    """

    build: Callable[[DataFrame], DataFrame]
    tallies: Mapping[str, str] = field(default_factory=dict)


STANDARD_SERIES = {
    "values_per_time": Series(series.values_per_time, {"n_points": "1"}),
    "item_histogram": Series(
        series.item_histogram, {"n_items": "1", "n_events": "n_events"}
    ),
    "los_histogram": Series(series.los_histogram, {"n_stays": "n_stays"}),
    "stacked_daily_items": Series(series.stacked_daily_items, {"n_stacked": "1"}),
    "caregiver_item_quantity": Series(
        series.caregiver_item_quantity, {"n_quantities": "1"}
    ),
}


def write_patient_report(
    spark: SparkSession,
    source: LineSource,
    output_dir: str,
    subject_id: int | None = None,
    fmt: str | None = None,
    *,
    contents: Mapping[str, Series] = STANDARD_SERIES,
) -> DataFrame:
    """Write each series for one or all patients to a directory named after it, overwriting existing output.

    Returns one row per patient with summary counts of the output. Files are sorted by patient to enable data
    skipping in :func:`read_series`.
    """
    events = filter_by_key(
        read_events(spark, source, f"{output_dir}/input", fmt), "subject_id", subject_id
    )

    def write_series(name: str) -> DataFrame:
        series_df = contents[name].build(events).sortWithinPartitions("subject_id")
        metric_cols = (
            F.expr(expr).alias(metric)
            for metric, expr in contents[name].tallies.items()
        )
        return write_parquet(series_df, f"{output_dir}/{name}").select(
            "subject_id", *metric_cols
        )

    series_metrics = run_concurrently(
        spark, (partial(write_series, name) for name in contents)
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), series_metrics
    )
    totals = (
        coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metrics.columns[1:]
    )
    return metrics.groupBy("subject_id").agg(*totals)


def read_series(
    spark: SparkSession, report_dir: str, name: str, subject_id: int | None = None
) -> DataFrame:
    """Read one series from a saved report, optionally filtered to one patient."""
    return filter_by_key(
        read_parquet(spark, f"{report_dir}/{name}"), "subject_id", subject_id
    )
