"""Descriptive series over all chart events, with no time window filter or deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from affinity.charts.windows import filter_stay_events
from affinity.functions.numeric import is_finite, round_half_away, to_bigint
from affinity.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    date_label,
    epoch_seconds,
    hours_between,
    seconds_between,
)
from affinity.operators.histogram import bin_edges, rice_histogram
from affinity.operators.ranking import number_rows
from affinity.plans.joins import skew_join

NORMAL = "Normal"
WARNING = "Warning"
ERROR = "Error"
OTHER_ITEMS_LABEL = "Others"
NUM_TOP_ITEMS = 10
QUANTITY_LEVELS = 6


def measurement_status() -> Column:
    """Return ``ERROR`` if the error flag is set, else ``WARNING`` if the warning flag is set, else ``NORMAL``."""
    return (
        when(col("error_flag") == "1", ERROR)
        .when(col("warning_flag") == "1", WARNING)
        .otherwise(NORMAL)
    )


def _filter_finite_values(events: DataFrame) -> DataFrame:
    return events.filter(is_finite(col("valuenum")))


def patient_slice(events: DataFrame, subject_id: int | None = None) -> DataFrame:
    """Return one patient's events without ``row_id`` and ``subject_id``. Defaults to the patient with the most rows."""
    top_patient = (
        events.groupBy("subject_id")
        .count()
        .orderBy(desc("count"), "subject_id")
        .limit(1)
    )
    target_id = (
        top_patient.select("subject_id").scalar() if subject_id is None else subject_id
    )
    return events.filter(col("subject_id") == target_id).drop("row_id", "subject_id")


def values_per_time(events: DataFrame) -> DataFrame:
    """Return each patient's timestamped finite values, numbered chronologically and labelled by status."""
    points = _filter_finite_values(events).filter(col("charttime").isNotNull())
    points = points.select(
        "subject_id",
        "charttime",
        "row_id",
        "valuenum",
        measurement_status().alias("status"),
    )
    return number_rows(points, ["charttime", "row_id"], per=["subject_id"]).select(
        "subject_id",
        "seq",
        "row_id",
        epoch_seconds(col("charttime")).alias("epoch_s"),
        date_label(col("charttime")).alias("date_label"),
        "valuenum",
        col("status").alias("measurement"),
    )


def item_histogram(events: DataFrame) -> DataFrame:
    """Count events per patient and item."""
    return events.groupBy("subject_id", "itemid").agg(F.count("*").alias("n_events"))


def item_count_histogram(events: DataFrame) -> DataFrame:
    """Return a per-patient histogram of item event counts, with bin edges ``lo`` and ``hi``."""
    bins = rice_histogram(item_histogram(events), "n_events", ["subject_id"])
    return bins.select("subject_id", "bin", *bin_edges(), col("n").alias("n_items"))


def length_of_stay(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the first and last timestamp of each stay, and the hours between them as ``los``."""
    stays = filter_stay_events(events).groupBy(*per, "hadm_id")
    time_ranges = stays.agg(
        F.min("charttime").alias("first_time"), F.max("charttime").alias("last_time")
    )
    return time_ranges.withColumn(
        "los", hours_between(col("first_time"), col("last_time"))
    )


def los_histogram(events: DataFrame, per: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Return a length-of-stay histogram per patient, or across all stays if ``per`` is empty.

    Durations are binned as integer seconds, so a stay on a bin edge always lands in the same bin. The edges
    ``lo`` and ``hi`` are in hours.
    """
    seconds = seconds_between(col("first_time"), col("last_time"))
    bins = rice_histogram(
        length_of_stay(events, per).withColumn("seconds", seconds), "seconds", per
    )
    return bins.select(
        *per, "bin", *bin_edges(unit=SECONDS_PER_HOUR), col("n").alias("n_stays")
    )


def item_value_histogram(events: DataFrame) -> DataFrame:
    """Return a histogram of each item's finite values."""
    return rice_histogram(
        _filter_finite_values(events), "valuenum", ["itemid"], few_groups=True
    ).select(
        "itemid",
        "bin",
        col("low").alias("value_min"),
        ((col("high") - col("low")) / col("bins")).alias("bin_width"),
        col("n").alias("n_values"),
    )


def item_value_quantiles(
    events: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Return the exact range and the approximate 1st, 50th and 99th percentiles of each item's finite values.

    Each percentile is an observed value whose rank is within ``relative_error * n_values`` of the exact rank.
    """
    percentiles = percentile_approx(
        "valuenum", [0.01, 0.5, 0.99], round(1 / relative_error)
    )
    per_item = _filter_finite_values(events).groupBy("itemid")
    return per_item.agg(
        F.count("*").alias("n_values"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(["p01", "p50", "p99"])
        ),
    )


def _count_by_hour(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    event_hours = events.filter(col("charttime").isNotNull()).select(
        *group_cols, F.hour("charttime").alias("hour")
    )
    counts = array(*(count_if(col("hour") == hour) for hour in range(HOURS_PER_DAY)))
    return event_hours.groupBy(*group_cols).agg(
        counts.alias("hour_counts"), F.count("*").alias("total")
    )


def item_hour_counts(events: DataFrame) -> DataFrame:
    """Count each item's events for each of the 24 hours of the day."""
    return _count_by_hour(events, ["itemid"])


def stacked_daily_items(events: DataFrame, leading: int = NUM_TOP_ITEMS) -> DataFrame:
    """Return hour-of-day counts for each patient's top ``leading`` items, summing the rest as ``OTHER_ITEMS_LABEL``.

    A top item must have more than one event and more events than any excluded item, so items tied at the cutoff
    are all excluded. Every patient gets an ``OTHER_ITEMS_LABEL`` row, even if it is all zeros.
    """
    # The window runs after aggregation, so each partition has one row per item regardless of the event count.
    patient_window = Window.partitionBy("subject_id").orderBy(desc("total"))
    max_rank = F.count("*").over(patient_window)
    is_top_item = (col("total") > 1) & (max_rank <= leading)
    items = _count_by_hour(events, ["subject_id", "itemid"]).withColumn(
        "leads", is_top_item
    )

    # Each top item also emits a zero-weight copy labelled OTHER_ITEMS_LABEL, so that row always exists.
    labels = when(col("leads"), array("itemid", lit(OTHER_ITEMS_LABEL))).otherwise(
        array(lit(OTHER_ITEMS_LABEL))
    )
    exploded = items.select(
        "subject_id", "hour_counts", "total", posexplode(labels).alias("copy", "item")
    )

    def sum_excluding_copies(count: Column) -> Column:
        return F.sum(count * (1 - col("copy")))

    counts = array(
        *(
            sum_excluding_copies(col("hour_counts")[hour])
            for hour in range(HOURS_PER_DAY)
        )
    )
    return exploded.groupBy("subject_id", "item").agg(
        counts.alias("hour_counts"), sum_excluding_copies(col("total")).alias("total")
    )


def caregiver_item_quantity(
    events: DataFrame, levels: int = QUANTITY_LEVELS
) -> DataFrame:
    """Return each finite value with its caregiver and item, quantized to a multiple of the patient's ``base``.

    ``base`` is the step size that divides the patient's value range into about ``levels`` steps. ``quantity`` is
    null when ``base`` is 0.
    """
    finite_events = _filter_finite_values(events)
    step_size = round_half_away((F.max("valuenum") - F.min("valuenum")) / levels).alias(
        "base"
    )
    quantity = col("base") * round_half_away(try_divide("valuenum", "base"))
    return skew_join(
        finite_events, finite_events.groupBy("subject_id").agg(step_size), "subject_id"
    ).select(
        "subject_id",
        "row_id",
        "cgid",
        "itemid",
        to_bigint(col("base")).alias("base"),
        to_bigint(quantity).alias("quantity"),
    )
