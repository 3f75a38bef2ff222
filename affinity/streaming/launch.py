"""Entry points for running a streaming job by name on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from affinity.streaming.catalog import MovieSimilarity, TagIndex
from affinity.streaming.charts import (
    ChartFileIngest,
    ChartIngest,
    DailyStatus,
    StayLengths,
)
from affinity.streaming.job import StreamJob
from affinity.streaming.scoring import RequestScoring

STREAMS: dict[str, type[StreamJob]] = {
    "chart_files": ChartFileIngest,
    "chart_ingest": ChartIngest,
    "stay_lengths": StayLengths,
    "daily_status": DailyStatus,
    "tag_index": TagIndex,
    "movie_similarity": MovieSimilarity,
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    work_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Start or resume a stream on a directory. Without a trigger interval, process the available files and stop.

    chart_files reads CSV files. chart_ingest, stay_lengths, daily_status, tag_index and movie_similarity read
    Parquet files.
    """
    if name not in STREAMS:
        raise ValueError(
            f"the stream must be one of {', '.join(STREAMS)}, not {name!r}"
        )
    return STREAMS[name](spark, work_dir).follow(inbox, interval, files_per_batch)


def run_scoring_stream(
    spark: SparkSession,
    model_dir: str,
    inbox: str,
    work_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming requests with an exported model. Without a trigger interval, process available files and stop."""
    return RequestScoring(spark, work_dir, model_dir).follow(
        inbox, interval, files_per_batch
    )
