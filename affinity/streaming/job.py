"""Shared streaming components: the file source, exact deduplication and a base class for resumable jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from affinity.files import is_file
from affinity.sources.schemas import SCHEMAS

# Default to the RocksDB state store, which spills to disk and uploads only changes. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None, **options
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema."""
    # By default Spark would skip a file that was last modified a week before the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source accepts only directories and globs, so wrap the file name in braces to make it a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.format("parquet").load(path, **options)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit each row once, in the batch where its key first appears. Rows with the same key must be identical.

    ``dropDuplicates`` would shuffle every duplicate to its key's partition, whereas partial aggregation combines
    them before the shuffle. A key is new if its earliest and latest batch timestamps are equal. There is no
    watermark, since data may arrive arbitrarily late: the state keeps one entry per key, so prune columns first.
    String columns are cheaper as part of the key, since they would otherwise force a sort-based aggregation.
    """
    first_values = (
        first(column).alias(column) for column in stream.drop(*keys).columns
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    aggregated = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(*first_values, is_new)
    )
    return aggregated.filter("is_new").drop("is_new")


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that is reused within a batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``. Restarting with the same path resumes from its checkpoint."""

    source_table: str
    """Name of the job's input table in ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def source(self, path: str, files_per_batch: int | None) -> DataFrame:
        """Return the input stream for ``path``. By default, reads Parquet files with the ``source_table`` schema."""
        return read_stream(
            self.spark, path, SCHEMAS[self.source_table], files_per_batch
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest committed batch. Safe to call while the stream is running."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or process available data and stop."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _use_state_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def follow(
        self, path: str, interval: str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files at ``path`` until the query terminates, then return the result."""
        self.start(self.source(path, files_per_batch), interval).awaitTermination()
        return self.read()
