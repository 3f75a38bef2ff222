"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a single UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Save one JSON value, such as fitted parameters."""
    write_text(spark, path, json.dumps(value) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a value saved by :func:`write_json`."""
    return json.loads(read_text(spark, path))


def list_input_files(df: DataFrame, limit: int) -> list[str]:
    """List up to ``limit`` input files. ``DataFrame.inputFiles`` would fetch every path from the JVM one by one."""
    files = df._jdf.inputFiles()
    return [files[i] for i in range(min(limit, len(files)))]


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_committed_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{directory}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write a ``_SUCCESS`` marker to the directory, as Spark does when a write commits."""
    write_text(spark, f"{directory}/_SUCCESS", "")


def get_latest_export_path(spark: SparkSession, directory: str) -> str | None:
    """Return the path of the latest committed export, if any. See :func:`get_next_export_path`."""
    latest_name = max(
        (
            name
            for name in list_committed_subfolders(spark, directory)
            if name.startswith("export-")
        ),
        default=None,
    )
    return latest_name and f"{directory}/{latest_name}"


def get_next_export_path(spark: SparkSession, directory: str) -> str:
    """Return a unique path for the next export version, which supersedes the current one once committed."""
    latest_path = get_latest_export_path(spark, directory)
    version = int(latest_path.split("-")[-2]) + 1 if latest_path else 1
    return f"{directory}/export-{version:06d}-{uuid.uuid4().hex[:8]}"


def is_parquet(spark: SparkSession, uri: str) -> bool:
    """Return whether a file starts with the Parquet magic bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(4)) == b"PAR1"
    finally:
        stream.close()


def read_parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet footer. Unlike schema inference, this does not trigger a Spark job."""
    parquet, (_, hadoop_path) = (
        spark._jvm.org.apache.parquet.hadoop,
        _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri)),
    )
    footer = parquet.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    return [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]


class ManagedFolder:
    """A new directory under ``parent``. Without a ``name``, it gets a random one and is deleted on application exit.

    All deletes in the library go through this class. Existing paths are rejected, so it can only delete
    directories that it created in the same run.
    """

    def __init__(
        self, spark: SparkSession, parent: str, name: str | None = None
    ) -> None:
        self.path = f"{parent}/{name or f'affinity-{uuid.uuid4().hex}'}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        if name is None:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
