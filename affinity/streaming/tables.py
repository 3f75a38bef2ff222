"""A file-based merge-on-read table for streaming micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.files import ManagedFolder, exists, list_committed_subfolders
from affinity.plans.joins import sized_join

BATCHES_PER_FOLD = 16

_PREFIX = "batches-"
_MARK_COMMITS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def make_sum_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
        )

    return merge


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores each batch as a delta and uses ``merge`` to combine rows by key at read time.

    Each batch is written to a directory named after its ID that is immutable once committed, so a replay after a
    failure neither duplicates nor republishes data, and readers never see partial writes. Without ``merge`` the table
    is append-only.

    If ``folds`` is true, ranges of 16, 256, ... batches are compacted into one directory each to keep reads fast.
    Superseded directories are retained for in-flight readers and deleted at the next compaction.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"
    folds: bool = True
    _made: dict[tuple[int, int], ManagedFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def add(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write a batch's changes idempotently and return the stored rows."""
        if (batch_id, batch_id) in self._runs():
            # A stateful stream commits its state only after the batch is fully consumed, so run a no-op write.
            changes.write.format("noop").mode("append").save()
        else:
            self._write((batch_id, batch_id), changes)
        num_batches = 1
        while self.folds and (batch_id + 1) % (num_batches * BATCHES_PER_FOLD) == 0:
            num_batches *= BATCHES_PER_FOLD
        compaction_range = (batch_id + 1 - num_batches, batch_id)
        if num_batches > 1 and compaction_range not in self._runs():
            for superseded_range in self._made.keys() & self._superseded():
                self._made.pop(superseded_range).remove()
            self._write(compaction_range, self._scan(self._cover(*compaction_range)))
        return self._scan([(batch_id, batch_id)])

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((last for _, last in self._runs()), default=-1)

    def read(
        self, as_of_batch: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table as of the given batch, by default the latest.

        If given, ``keys`` filters the rows with a semi join on its columns. Small key sets are broadcast, so
        unmatched rows are dropped before any shuffle.
        """
        batch_ranges = self._cover(
            0, self.last_batch() if as_of_batch is None else as_of_batch
        )
        df = self._scan(batch_ranges)
        if keys is not None and batch_ranges:
            df = sized_join(df, keys, keys.columns, "left_semi").select(*df.columns)
        return self.merge(df) if self.merge and len(batch_ranges) > 1 else df

    def superseded(self) -> list[str]:
        """List the directories no longer needed by new readers or by a replay of the latest batch.

        A stream deletes only the directories it has written since it started. The rest are left to a retention job.
        """
        return [self._path(run) for run in sorted(self._superseded())]

    def _superseded(self) -> set[tuple[int, int]]:
        latest = self.last_batch()
        return {run for run in self._runs() if run[1] < latest} - {
            *self._cover(0, latest),
            *self._cover(0, latest - 1),
        }

    def _runs(self) -> list[tuple[int, int]]:
        bounds = (
            name.removeprefix(_PREFIX).split("-")
            for name in list_committed_subfolders(self.spark, self.folder)
        )
        return [(int(first), int(last)) for first, last in bounds]

    def _cover(self, start: int, end: int) -> list[tuple[int, int]]:
        """Return the longest committed batch ranges that cover ``start`` through ``end`` without overlap."""
        batch_ranges = []
        for first, last in sorted(self._runs(), key=lambda run: (run[0], -run[1])):
            if start <= first and last <= end:
                batch_ranges.append((first, last))
                start = last + 1
        return batch_ranges

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.folder}/{_batch_range_dir_name(run)}"

    def _write(self, run: tuple[int, int], rows: DataFrame) -> None:
        if not exists(self.spark, self._path(run)):
            self._made[run] = ManagedFolder(
                self.spark, self.folder, _batch_range_dir_name(run)
            )
        merged = self.merge(rows) if self.merge else rows
        merged.write.save(
            self._path(run), self.file_format, "overwrite", **_MARK_COMMITS
        )

    def _scan(self, runs: list[tuple[int, int]]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .load([self._path(run) for run in runs])
        )


def _batch_range_dir_name(run: tuple[int, int]) -> str:
    return f"{_PREFIX}{run[0]:08d}-{run[1]:08d}"
