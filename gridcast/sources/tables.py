"""Input table schemas and a reader that enforces them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.features import CALENDAR_FEATURES, FEATURES, TARGETS
from gridcast.operators.frames import parallelism, require_columns
from gridcast.sources.storage import content_fingerprint

_EXAMPLE_KEY = {"market_id": "bigint", "origin": "timestamp"}

SCHEMAS: dict[str, dict[str, str]] = {
    "markets": {"market_id": "bigint", "start_date": "date", "end_date": "date"},
    "market_areas": {"area": "string", "market_id": "bigint", "eic": "string"},
    "weather_points": {
        "point_id": "bigint",
        "area": "string",
        "lat": "double",
        "lon": "double",
        "weight": "double",
    },
    "weather_variables": {"var_name": "string"},
    "price_rows": {
        "market_id": "bigint",
        "area": "string",
        "datetime_from": "string",
        "datetime_to": "string",
        "upward": "string",
        "downward": "string",
        "received_at": "timestamp",
    },
    "price_files": {
        "file_id": "bigint",
        "market_id": "bigint",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "dayahead_docs": {
        "doc_id": "bigint",
        "eic": "string",
        "batch_seq": "int",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "weather_docs": {
        "doc_id": "bigint",
        "point_id": "bigint",
        "requested": "array<string>",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "daily_features": _EXAMPLE_KEY
    | {name: "int" if name in CALENDAR_FEATURES else "double" for name in FEATURES},
    "daily_targets": _EXAMPLE_KEY | {name: "double" for name in TARGETS},
    "events": {"event_type": "string", "ts": "timestamp_ntz", "value": "double"},
}

# Parsing a raw feed costs far more than shuffling it. Each feed maps to (minimum partitions per
# core to skip repartitioning, number of consecutive rows per chunk when repartitioning).
_RAW_FEEDS = {
    "price_rows": (0.6, 512),
    "price_files": (1, 1),
    "dayahead_docs": (3, 1),
    "weather_docs": (3, 1),
}
# Skew threshold: partitions are balanced if none exceeds this multiple of the mean rows per core.
_MAX_SHARE = 1.4


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], description: str
) -> DataFrame:
    """Select and cast the schema's columns. Raise on missing columns instead of adding nulls."""
    require_columns(df, schema, description)
    casts = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    )
    return df.selectExpr(*casts)


class InputTables:
    """Reader for a folder of tables, each a Parquet file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table, repartitioning raw feeds when needed.

        A raw feed with too few partitions to use all cores is repartitioned by row position,
        which avoids skew from hot keys. Feeds with enough partitions, or with rows already
        balanced across cores, are not shuffled.
        """
        df = self.scan(name)
        num_cores = parallelism(self.spark)
        if name not in _RAW_FEEDS:
            return df
        min_partitions_per_core, chunk_size = _RAW_FEEDS[name]
        num_partitions = df.rdd.getNumPartitions()
        if num_partitions >= min_partitions_per_core * num_cores:
            return df
        if num_partitions * _MAX_SHARE >= num_cores:
            row_counts = [
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            ]
            if max(row_counts, default=0) * num_cores <= _MAX_SHARE * sum(row_counts):
                return df
        chunk_id = F.floor(F.col("_metadata.row_index") / chunk_size) + F.col(
            "_metadata.file_size"
        )
        return df.repartitionById(num_cores, (chunk_id % num_cores).cast("int"))

    def scan(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without repartitioning."""
        if name not in self._scans:
            raw_df = self.spark.read.parquet(self._path(name))
            self._scans[name] = conform_to_schema(
                raw_df, SCHEMAS[name], f"the table {name}"
            )
        return self._scans[name]

    def stamps(self, *names: str) -> list[str]:
        """Return a fingerprint of each table's files so that reruns can detect stale output."""
        return [content_fingerprint(self.spark, self._path(name)) for name in names]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
