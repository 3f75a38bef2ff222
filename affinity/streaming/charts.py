"""Streaming jobs for chart files and chart events. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from affinity.charts.ingest import EVENT_COLUMNS, LAYOUT, first_delivery
from affinity.charts.series import ERROR, NORMAL, WARNING, measurement_status
from affinity.charts.windows import filter_stay_events
from affinity.functions.times import hours_between
from affinity.operators.ranking import top_k
from affinity.sources.lines import (
    QUARANTINE_SCHEMA,
    get_valid_lines,
    with_file_metadata,
    number_lines,
    parse_lines,
    get_rejected_lines,
    with_read_order,
)
from affinity.sources.schemas import SCHEMAS
from affinity.streaming.job import StreamJob, deduplicate_stream, held, read_stream
from affinity.streaming.tables import MergeOnReadTable, make_sum_merge

MAX_FILES_PER_BATCH = 1_000
"""Maximum number of CSV files per batch. Remaining files are deferred to later batches."""


class ChartIngest(StreamJob):
    """Upserts events from CSV lines by ``row_id``, keeping the smallest ``line_id`` regardless of arrival order."""

    source_table = "chart_lines"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['chart_events']}, line_id bigint"
        self.events = MergeOnReadTable(
            spark, f"{folder}/events", schema, first_delivery
        )
        self.quarantine = MergeOnReadTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        parallelism = self.spark.sparkContext.defaultParallelism
        lines = (
            batch.repartition(parallelism)
            if batch.rdd.getNumPartitions() < parallelism / 2
            else batch
        )
        with held(parse_lines(lines, LAYOUT)) as parsed:
            self.quarantine.add(batch_id, get_rejected_lines(parsed))
            self.events.add(
                batch_id, get_valid_lines(parsed).select(*EVENT_COLUMNS, "line_id")
            )

    def read(self) -> DataFrame:
        return self.events.read()


class ChartFileIngest(ChartIngest):
    """A :class:`ChartIngest` that reads CSV files directly. Files are ordered by batch and then by name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.files = MergeOnReadTable(
            spark, f"{folder}/files", "file_name string, file_no bigint"
        )

    def source(self, path: str, files_per_batch: int | None) -> DataFrame:
        limit = min(files_per_batch or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH)
        return with_file_metadata(
            read_stream(
                self.spark,
                path,
                "value string",
                limit,
                format="text",
                recursiveFileLookup=True,
            )
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        offset = lit(self.files.read(batch_id - 1).count()).cast("bigint")
        with held(with_read_order(batch)) as lines:
            file_ranks = top_k(
                lines.select("file_name").distinct(), ["file_name"], MAX_FILES_PER_BATCH
            )
            files = self.files.add(
                batch_id,
                file_ranks.select("file_name", (offset + col("rank")).alias("file_no")),
            )
            super().merge_batch(number_lines(lines, files), batch_id)


class StayLengths(StreamJob):
    """Maintains the first and last event time, length and distinct event count of each stay."""

    source_table = "chart_events"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "hadm_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, n_events bigint"
        self.stays = MergeOnReadTable(spark, f"{folder}/stays", schema, self._widen)

    @staticmethod
    def _widen(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("hadm_id").agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_events").alias("n_events"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_stay_events(stream).select("row_id", "hadm_id", "charttime"),
            "row_id",
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        time = col("charttime")
        self.stays.add(
            batch_id,
            batch.withColumns(
                {"first_time": time, "last_time": time, "n_events": lit(1)}
            ),
        )

    def read(self) -> DataFrame:
        los = hours_between(col("first_time"), col("last_time")).alias("los")
        return self.stays.read().select(
            "hadm_id", "first_time", "last_time", los, "n_events"
        )


class DailyStatus(StreamJob):
    """Maintains daily counts of normal, warning and error events per item."""

    source_table = "chart_events"

    COUNTS = {"n_normal": NORMAL, "n_warning": WARNING, "n_error": ERROR}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "chart_date date, itemid string, n_normal bigint, n_warning bigint, n_error bigint"
        self.days = MergeOnReadTable(
            spark, f"{folder}/days", schema, make_sum_merge("chart_date", "itemid")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        chart_date = col("charttime").cast("date").alias("chart_date")
        status = measurement_status().alias("status")
        timestamped = stream.filter(col("charttime").isNotNull())
        return deduplicate_stream(
            timestamped.select("row_id", chart_date, "itemid", status),
            "row_id",
            "itemid",
            "status",
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        indicators = (
            (col("status") == status).cast("bigint").alias(name)
            for name, status in self.COUNTS.items()
        )
        self.days.add(batch_id, batch.select("chart_date", "itemid", *indicators))

    def read(self) -> DataFrame:
        return self.days.read()
