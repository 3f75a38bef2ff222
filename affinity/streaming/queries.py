"""Streaming jobs that process all available data from the tables in a data directory and then stop.

When rerun with the same ``work_dir``, a job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from affinity.files import get_latest_export_path
from affinity.plans.staging import create_scratch_dir
from affinity.sources.tables import table_path
from affinity.streaming.catalog import MovieSimilarity, TagIndex
from affinity.streaming.charts import ChartIngest, DailyStatus, StayLengths
from affinity.streaming.job import StreamJob
from affinity.streaming.scoring import RequestScoring


def _process_available_data(job: StreamJob, data_dir: str) -> DataFrame:
    return job.follow(table_path(data_dir, job.source_table))


def stream_chart_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV lines into the typed event table and return each event with its source line ID."""
    events = _process_available_data(
        ChartIngest(spark, work_dir or create_scratch_dir(spark)), data_dir
    )
    return events.select(
        "row_id", "line_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"
    )


def stream_length_of_stay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the length of each stay as chart events arrive."""
    return _process_available_data(
        StayLengths(spark, work_dir or create_scratch_dir(spark)), data_dir
    )


def stream_daily_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update daily counts of normal, warning and error events per item as chart events arrive."""
    return _process_available_data(
        DailyStatus(spark, work_dir or create_scratch_dir(spark)), data_dir
    )


def stream_tfidf_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the tag relevance index as tags arrive."""
    return _process_available_data(
        TagIndex(spark, work_dir or create_scratch_dir(spark)), data_dir
    ).drop("tf", "idf")


def stream_similar_movies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep movie similarity current as ratings arrive."""
    return _process_available_data(
        MovieSimilarity(spark, work_dir or create_scratch_dir(spark)), data_dir
    )
