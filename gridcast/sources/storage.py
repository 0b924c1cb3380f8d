"""Path utilities and scratch storage for intermediate results on the shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    folder = f"{_get_checkpoint_dir(spark)}/gridcast-{label}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


class ScratchTable:
    """A DataFrame materialized as Parquet in a scratch folder; ``rows`` reads it back."""

    def __init__(self, df: DataFrame, label: str, **write_options: object) -> None:
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, label)
        df.write.options(**write_options).mode("append").parquet(self._folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def release(self) -> None:
        """Delete this table's scratch folder."""
        file_system, path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


_scoped_scratch_tables: ContextVar[list[ScratchTable]] = ContextVar("scratch_tables")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and return a scan of that table.

    Consumers reuse the result, executor loss causes no recomputation, and Spark uses the table's
    actual size when deciding whether to broadcast it in a join.
    """
    table = ScratchTable(df, label)
    _scoped_scratch_tables.get([]).append(table)
    return table.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in a block or function when it exits, not at application exit."""
    token = _scoped_scratch_tables.set([])
    try:
        yield
    finally:
        for table in _scoped_scratch_tables.get():
            table.release()
        _scoped_scratch_tables.reset(token)


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    with scratch_scope():
        table = ScratchTable(build_df(), label)
    _scoped_scratch_tables.get([]).append(table)
    return table.rows


def literal_path(location: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in location)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def is_empty_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is empty, creating it first if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return not file_system.listStatusIterator(path).hasNext()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, which resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def content_fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint a location by file count, size and modification time for change detection."""
    file_system, path = _resolve_hadoop_path(spark, location)
    summary = file_system.getContentSummary(path)
    modified_at = file_system.getFileStatus(path).getModificationTime()
    return f"{location}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
