"""Versioned output tables with idempotent, atomic writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.frames import disable_broadcast_if_large
from gridcast.operators.grid import block_of
from gridcast.sources.storage import literal_path, glob_paths

DELETED_COLUMN = "_deleted"
WRITES_PER_COMPACTION = 200

_WRITE = "write"
_ERA = "era"
_BLOCK = "time_block"
_SNAPSHOT = "snapshot"
_APPEND = "append"
_UPSERT = "upsert"


class IdempotencyKey(str):
    """A write label that uniquely identifies a batch, so a table commits it only once."""


class Version(NamedTuple):
    """Metadata for a committed write."""

    number: int
    kind: str
    label: str
    folder: str


class VersionedTable:
    """A table that stores each write as a new subfolder of plain Parquet files.

    A write is committed once Spark adds its ``_SUCCESS`` marker. Files are never modified or
    deleted, so an interrupted write leaves the table intact and an upsert writes only its own
    rows. An append or upsert labeled with an :class:`IdempotencyKey` is skipped if a recent write
    has the same label, which makes batch replays safe. The table compacts periodically and rolls
    over to a new ``era`` folder to avoid listing old ones. Concurrent writers are not supported.

    Args:
        keys: Upsert key columns. Keys need not be unique, but must not contain nulls.
        schema: Optional schema that allows reading the table before its first write.
        by_time: Partition writes by the time block of ``ts``. If ``keys`` are given, they must
            include ``ts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        by_time: bool = False,
    ) -> None:
        self.by_time = by_time
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[Version]:
        """List committed versions, oldest first, back to at least the second-latest snapshot."""
        era_paths = glob_paths(self.spark, self.folder, f"{_ERA}=*")
        versions: list[Version] = []
        for era in [*(int(path.rpartition("=")[2]) for path in reversed(era_paths)), 0]:
            for marker in glob_paths(
                self.spark, self._era_folder(era), f"{_WRITE}=*/_SUCCESS"
            ):
                name = marker.split("/")[-2]
                number, kind, _, label = name.removeprefix(f"{_WRITE}=").split("-", 3)
                versions.append(
                    Version(int(number), kind, label, f"{self._era_folder(era)}/{name}")
                )
            if sum(version.kind == _SNAPSHOT for version in versions) > 1:
                break
        return sorted(versions)

    def ends_with(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        return any(version.label == label for version in self.versions()[-1:])

    def next_folder(self, label: str, kind: str = _SNAPSHOT) -> str:
        """Return the output path for the next write. Each attempt gets a unique folder."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label becomes part of a folder name, so it cannot be {label!r}"
            )
        number = max((version.number for version in self.versions()), default=0) + 1
        era_folder = self._era_folder(number // WRITES_PER_COMPACTION)
        return (
            f"{era_folder}/{_WRITE}={number:09d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
        )

    def replace(self, df: DataFrame, label: str = "full") -> DataFrame:
        """Overwrite the table with a new snapshot and return a scan of the written rows."""
        folder = self.next_folder(label)
        self._write(df, folder)
        return self._files([folder], df.schema)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` and return a scan of the written rows."""
        return self._add(df, _APPEND, label)

    def upsert(self, df: DataFrame, label: str) -> DataFrame:
        """Insert or replace all rows for the keys in ``df`` and return a scan of the written rows.

        A row whose optional ``_deleted`` column is true is a tombstone that deletes its key.
        """
        if not self.keys:
            raise ValueError("An upsert needs the table's keys")
        return self._add(df, _UPSERT, label)

    def read(
        self, *, before: str | None = None, blocks: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before the last write labeled ``before``.

        If ``blocks`` is given, return only those time blocks and prune all other partitions.
        """
        active_versions = self._live(before)
        df = self._scan(active_versions, blocks)
        upserts = [
            version for version in active_versions[1:] if version.kind == _UPSERT
        ]
        if upserts:
            df = self._without_replaced(
                df, self._scan(upserts, blocks, df.drop(DELETED_COLUMN, _WRITE))
            )
        return df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(
            DELETED_COLUMN, _WRITE
        )

    def summarize(self, *aggregates: Column, before: str | None = None) -> DataFrame:
        """Aggregate the rows of :meth:`read` by key, pre-aggregating to avoid skew on hot keys."""
        summary = F.struct(
            *aggregates, F.bool_or(DELETED_COLUMN).alias(DELETED_COLUMN)
        ).alias("summary")
        per_write = (
            self._scan(self._live(before)).groupBy(*self.keys, _WRITE).agg(summary)
        )
        latest = per_write.groupBy(*self.keys).agg(
            F.max_by("summary", _WRITE).alias("summary")
        )
        current = latest.select(*self.keys, "summary.*")
        return current.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(
            DELETED_COLUMN
        )

    def compact(self) -> None:
        """Rewrite the current rows as one snapshot so that readers can skip earlier versions."""
        self.replace(self.read(), "compacted")

    def _add(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        versions = self.versions()
        committed_folders = (
            v.folder
            for v in versions
            if v.label == label and isinstance(label, IdempotencyKey)
        )
        if (folder := next(committed_folders, None)) is None:
            if len(_versions_since_snapshot(versions)) >= WRITES_PER_COMPACTION:
                self.compact()
            folder = self.next_folder(label, kind)
            self._write(df, folder)
        return self._files([folder], df.schema)

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.by_time:
            df = df.withColumn(_BLOCK, block_of("ts")).hint("rebalance", _BLOCK)
        df.write.parquet(folder, partitionBy=_BLOCK if self.by_time else None)

    def _era_folder(self, era: int) -> str:
        return f"{self.folder}/{_ERA}={era:07d}" if era else self.folder

    def _live(self, before: str | None) -> list[Version]:
        versions = self.versions()
        end = max(
            (i for i, version in enumerate(versions) if version.label == before),
            default=None,
        )
        return _versions_since_snapshot(versions[:end])

    def _scan(
        self,
        versions: Sequence[Version],
        blocks: Collection[int] | None = None,
        template_df: DataFrame | None = None,
    ) -> DataFrame:
        if not versions and self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        paths = [version.folder for version in versions]
        schema = (
            self.schema
            or (template_df or self._files(paths, None)).drop(DELETED_COLUMN).schema
        )
        if blocks is not None:
            patterns = ",".join(["part-*", *(f"{_BLOCK}={block}" for block in blocks)])
            paths = [
                match
                for path in paths
                for match in glob_paths(self.spark, path, f"{{{patterns}}}")
            ]
        df = self._files(paths, StructType([*schema]).add(DELETED_COLUMN, "boolean"))
        number = F.substring(
            F.substring_index("_metadata.file_path", f"/{_WRITE}=", -1), 1, 9
        )
        df = df.withColumn(_WRITE, (number if paths else F.lit(0)).cast("long"))
        return df if blocks is None else df.filter(block_of("ts").isin(*blocks))

    def _files(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        escaped_paths = list(map(literal_path, paths))
        return self.spark.read.load(
            escaped_paths, "parquet", schema, recursiveFileLookup=True
        )

    def _without_replaced(self, df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        if not self.keys:
            raise ValueError(
                f"Reading {self.folder} needs its keys, since it has upserts"
            )
        upsert_keys = (
            disable_broadcast_if_large(upserts_df)
            .select(*self.keys, _WRITE)
            .distinct()
            .alias("later")
        )
        key_conditions = [
            F.col(f"row.{key}") == F.col(f"later.{key}") for key in self.keys
        ]
        is_older = F.col(f"row.{_WRITE}") < F.col(f"later.{_WRITE}")
        return df.alias("row").join(
            upsert_keys, [*key_conditions, is_older], "left_anti"
        )


def _versions_since_snapshot(versions: Iterable[Version]) -> list[Version]:
    active_versions: list[Version] = []
    for version in versions:
        active_versions = (
            [version] if version.kind == _SNAPSHOT else [*active_versions, version]
        )
    return active_versions


def compute_changeset(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes to upsert so that ``old_df`` matches ``new_df``."""
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    old = old_df.select(*keys, values.alias("_old"))
    new = new_df.select(*keys, values.alias("_new"))
    return (
        old.join(new, list(keys), "full")
        .filter(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(*keys, "_new.*", F.col("_new").isNull().alias(DELETED_COLUMN))
        .select(*new_df.columns, DELETED_COLUMN)
    )
