"""Streaming inference on incoming feature records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from affinity.stays.model import StayModel, prediction_records
from affinity.stays.requests import score_requests
from affinity.streaming.job import StreamJob, deduplicate_stream
from affinity.streaming.tables import MergeOnReadTable


class RequestScoring(StreamJob):
    """Scores and deduplicates requests, appending one JSON line per valid request and quarantining invalid ones."""

    source_table = "score_requests"

    def __init__(self, spark: SparkSession, folder: str, model_dir: str) -> None:
        super().__init__(spark, folder)
        self.model = StayModel.load(spark, model_dir)
        schema = (
            "request_id bigint, los double, missing array<string>, prediction double"
        )
        self.journal = MergeOnReadTable(spark, f"{folder}/journal", schema)
        schema = "request_id bigint, value double, predictions array<double>"
        # Disable compaction: consumers watching this directory would treat compacted files as new predictions.
        self.predictions = MergeOnReadTable(
            spark, f"{folder}/predictions", schema, file_format="json", folds=False
        )
        self.invalid = MergeOnReadTable(
            spark, f"{folder}/invalid", "request_id bigint, missing array<string>"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Repartition first: scoring costs far more than the shuffle, and a batch is often a single file.
        repartitioned = stream.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return deduplicate_stream(
            score_requests(repartitioned, self.model), "request_id"
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = self.journal.add(batch_id, batch)
        is_valid = array_size("missing") == 0
        self.invalid.add(
            batch_id, scored.filter(~is_valid).select("request_id", "missing")
        )
        self.predictions.add(
            batch_id, prediction_records(scored.filter(is_valid), "request_id")
        )

    def read(self) -> DataFrame:
        return self.predictions.read()
