"""Utilities to start, drain and resume streaming jobs, and to replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridcast.jobs.output import OutputStore
from gridcast.operators.frames import SHUFFLE_PARTITIONS, partition_count
from gridcast.sources.storage import scratch_scope
from gridcast.sources.tables import SCHEMAS, InputTables
from gridcast.sources.versioned import IdempotencyKey, VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries that maintain one ``table``.

    Checkpoints are stored in the same output folder, so a job recreated on that folder resumes
    from them. A batch that is replayed after a restart skips the writes it already committed.
    """

    table: VersionedTable
    sinks: Sequence[DataStreamWriter]

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with a trigger, such as ``processingTime="1 minute"``."""
        with _state_store_defaults(self.table.spark):
            return [
                (sink.trigger(**trigger) if trigger else sink).start()
                for sink in self.sinks
            ]

    def drain(self) -> DataFrame:
        """Process all available data, stop the queries and return the table's contents."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.table.read()


def foreach_batch_sink(
    stream: DataFrame,
    output: OutputStore,
    name: str,
    write_fn: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a sink that calls ``write_fn`` with each batch and a replay-stable idempotency key."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_fn(batch, IdempotencyKey(f"{name}-{batch_id}"))

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", output.path(f"_checkpoints/{name}"))


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using an input table's schema."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in SCHEMAS[table].items())
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_as_stream(
    tables: InputTables, table: str, output: OutputStore, n_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as several micro-batches, to backfill or test a job.

    Each file covers a time range, and the files arrive in no particular order. They are written
    to the job's output only once, so a rerun resumes with the same files.
    """
    spark = tables.spark
    source_df = tables.scan(table)
    timestamp_col = next(
        name for name, dtype in SCHEMAS[table].items() if dtype == "timestamp"
    )
    indexed = source_df.withColumn("_row", F.col("_metadata.row_index"))
    partitioned = indexed.repartitionByRange(
        n_batches * partition_count(spark), timestamp_col, "_row"
    )
    folder = output.export(
        f"replayed_{table}", "replay", partitioned.drop("_row").write.parquet
    )
    n_files = len(spark.read.schema(source_df.schema).parquet(folder).inputFiles())
    return read_file_stream(spark, folder, table, math.ceil(n_files / n_batches))


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for configs that the session has not set.

    A query retains these settings from its first start. RocksDB is used because state without a
    watermark outgrows the heap.
    """
    defaults = {
        _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        SHUFFLE_PARTITIONS: partition_count(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
