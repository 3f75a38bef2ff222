"""Filter and aggregate the events in each patient's first observation window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from affinity.functions.numeric import finite
from affinity.functions.times import add_hours, ceil_hour, floor_hour
from affinity.plans.joins import skew_join

WINDOW_HOURS = 1440
"""Length of the observation window used for feature extraction (60 days)."""


def filter_first_window(events: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Return the events in each patient's first ``hours``, flagging caregiver-charted events with ``has_cgid``.

    The window runs from the patient's earliest ``charttime``, rounded down to the hour, to ``hours`` after that
    timestamp, rounded up. Both bounds are exclusive, so an earliest event exactly on the hour is dropped.
    Duplicates are retained; see :func:`deduplicate_events`.
    """
    timestamped_events = events.filter(col("charttime").isNotNull())
    earliest_times = timestamped_events.groupBy("subject_id").agg(
        F.min("charttime").alias("earliest")
    )
    bounds = earliest_times.select(
        "subject_id",
        floor_hour(col("earliest")).alias("opens"),
        add_hours(ceil_hour(col("earliest")), hours).alias("closes"),
    )
    is_in_window = (col("charttime") > col("opens")) & (
        col("charttime") < col("closes")
    )
    window_events = skew_join(timestamped_events, bounds, "subject_id").filter(
        is_in_window
    )
    return window_events.select(
        *events.columns, col("cgid").isNotNull().alias("has_cgid")
    )


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``row_id`` and ``columns``, then drop duplicates. Only the selected columns are shuffled."""
    return events.select("row_id", *columns).distinct()


def filter_stay_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null stay ID (``hadm_id``) and ``charttime``."""
    return events.filter(col("hadm_id").isNotNull() & col("charttime").isNotNull())


def earliest_reading() -> Column:
    """Aggregate to the earliest event's ``(charttime, row_id, valuenum)``, breaking ties by lowest ``row_id``."""
    return F.min(struct("charttime", "row_id", "valuenum"))


def get_first_values(window_events: DataFrame) -> DataFrame:
    """Return the earliest event per stay and item, even if its ``valuenum`` is null."""
    first_events = (
        filter_stay_events(window_events)
        .groupBy("hadm_id", "itemid")
        .agg(earliest_reading().alias("first"))
    )
    return first_events.select(
        "hadm_id", "itemid", "first.row_id", "first.charttime", "first.valuenum"
    )


def summarize_items(window_events: DataFrame) -> DataFrame:
    """Compute the event count and the count, minimum and maximum of finite values per patient and item."""
    readings = deduplicate_events(
        window_events, "subject_id", "itemid", finite(col("valuenum")).alias("value")
    )
    return readings.groupBy("subject_id", "itemid").agg(
        count("*").alias("n_events"),
        count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_item_means(window_events: DataFrame) -> DataFrame:
    """Compute the count and mean of finite values and the number of distinct stays per item."""
    readings = deduplicate_events(
        window_events, "hadm_id", "itemid", finite(col("valuenum")).alias("value")
    )
    return readings.groupBy("itemid").agg(
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        count_distinct("hadm_id").alias("n_stays"),
    )


def compute_stay_flags(window_events: DataFrame) -> DataFrame:
    """Count each stay's events and flag whether all have a caregiver and whether all have a result status."""
    has_status = coalesce(col("resultstatus") != "", lit(False)).alias("has_status")
    per_stay = deduplicate_events(
        filter_stay_events(window_events), "hadm_id", "has_cgid", has_status
    ).groupBy("hadm_id")
    return per_stay.agg(
        count("*").alias("n_events"),
        bool_and("has_cgid").cast("int").alias("cgid_flag"),
        bool_and("has_status").cast("int").alias("resultstatus_flag"),
    )
