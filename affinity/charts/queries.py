"""Entry points that run the chart event jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from affinity.charts import report, series, windows
from affinity.charts.windows import WINDOW_HOURS
from affinity.functions.times import HOURS_PER_DAY
from affinity.plans.staging import create_scratch_dir
from affinity.sources.tables import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_events")


def first_window_events(
    spark: SparkSession, data_dir: str, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return the deduplicated events in each patient's first window, flagged by whether they have a caregiver."""
    window_events = windows.filter_first_window(_read_events(spark, data_dir), hours)
    return windows.deduplicate_events(
        window_events,
        "subject_id",
        "hadm_id",
        "itemid",
        "charttime",
        "valuenum",
        "has_cgid",
    )


def first_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and value range of each item over every patient's first 24 hours."""
    return windows.summarize_items(
        windows.filter_first_window(_read_events(spark, data_dir), HOURS_PER_DAY)
    )


def item_means(
    spark: SparkSession, data_dir: str, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return each item's mean over the first windows, used to impute items missing from a stay."""
    return windows.compute_item_means(
        windows.filter_first_window(_read_events(spark, data_dir), hours)
    )


def first_value_per_item(
    spark: SparkSession, data_dir: str, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return the first measurement of each item in each stay."""
    return windows.get_first_values(
        windows.filter_first_window(_read_events(spark, data_dir), hours)
    )


def stay_flags(
    spark: SparkSession, data_dir: str, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Flag stays where every event has a caregiver, and stays where every event has a result status."""
    return windows.compute_stay_flags(
        windows.filter_first_window(_read_events(spark, data_dir), hours)
    )


def patient_slice(
    spark: SparkSession, data_dir: str, subject_id: int | None = None
) -> DataFrame:
    """Return all events for one patient, defaulting to the patient with the most rows."""
    return series.patient_slice(_read_events(spark, data_dir), subject_id)


def patient_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subject_id: int | None = None,
) -> DataFrame:
    """Write the descriptive series for one or all patients and return summary counts of the output."""
    events = _read_events(spark, data_dir)
    return report.write_patient_report(
        spark, events, output_dir or create_scratch_dir(spark), subject_id
    )


def values_per_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's time series of measurements, labelled Normal, Warning or Error."""
    return series.values_per_time(_read_events(spark, data_dir))


def item_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per patient and item."""
    return series.item_histogram(_read_events(spark, data_dir))


def item_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-patient histogram of item event counts, which separates routine items from one-offs."""
    return series.item_count_histogram(_read_events(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours between the first and last event of each stay."""
    return series.length_of_stay(_read_events(spark, data_dir))


def los_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a length-of-stay histogram for each patient."""
    return series.los_histogram(_read_events(spark, data_dir))


def cohort_los_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single length-of-stay histogram across all stays."""
    return series.los_histogram(_read_events(spark, data_dir), per=())


def item_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's events by hour of day."""
    return series.item_hour_counts(_read_events(spark, data_dir))


def stacked_daily_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-of-day counts for each patient's top items, with the rest grouped as Others."""
    return series.stacked_daily_items(_read_events(spark, data_dir))


def caregiver_item_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with its caregiver and item, quantized to about six levels per patient."""
    return series.caregiver_item_quantity(_read_events(spark, data_dir))


def item_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each item's measured values."""
    return series.item_value_histogram(_read_events(spark, data_dir))


def item_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles for each item, giving a value range that is robust to outliers."""
    return series.item_value_quantiles(_read_events(spark, data_dir))
