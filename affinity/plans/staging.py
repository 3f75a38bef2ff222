"""Staging of intermediate tables in the cluster's shared directory.

A result that is read more than once, or that ends a loop iteration, is materialized as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, downstream reads get column pruning, and Spark knows
its actual size when deciding whether to broadcast it.
"""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from affinity.files import ManagedFolder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_STAGED_DIRS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory. It is removed when the application ends."""
    return ManagedFolder(spark, get_shared_dir(spark)).path


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the rows as Parquet and return them as a DataFrame with truncated lineage."""
    spark = rows.sparkSession
    staging_dir = ManagedFolder(spark, get_shared_dir(spark))
    rows.write.parquet(f"{staging_dir.path}/rows")
    staged = spark.read.schema(rows.schema).parquet(f"{staging_dir.path}/rows")
    _STAGED_DIRS[staged] = staging_dir
    return staged


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read afterwards.

    Any other DataFrame is ignored, even one derived from a staged table.
    """
    for df in dfs:
        if staging_dir := _STAGED_DIRS.pop(df, None):
            staging_dir.remove()


class AppendableTable:
    """A staged table that is appended to iteratively and read in a single scan, regardless of the number of parts."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_dir(spark)
        self._paths: list[str] = []
        self._schema = StructType()

    def add(self, rows: DataFrame) -> DataFrame:
        """Append the rows as a new staged part and return that part."""
        path = f"{self._folder}/part-{len(self._paths)}"
        rows.write.parquet(path)
        self._paths.append(path)
        self._schema = rows.schema
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all parts appended so far."""
        return self._spark.read.schema(self._schema).parquet(*self._paths)
