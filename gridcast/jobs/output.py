"""Job output storage, with run fingerprints that let reruns skip up-to-date stages."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridcast.sources.storage import create_scratch_folder
from gridcast.sources.versioned import VersionedTable

# Key columns for each table that receives upserts.
TABLE_KEYS = {
    "price_history": ("market_id", "area", "ts"),
    "dayahead_prices": ("area", "ts"),
    "area_weather": ("area", "ts"),
    "target_hourly": ("market_id", "ts"),
    "hourly_prices": ("market_id", "ts"),
    "latest_prices": ("market_id", "area", "interval_start"),
    "midnight_features": ("market_id", "origin"),
    "price_premium": ("area", "ts"),
    "reported_runs": ("market_id", "area"),
    "price_outages": ("market_id", "area", "gap_start"),
    "weekly_errors": ("market_id", "week_start"),
    "observed_spans": ("market_id", "block"),
    "daily_features": ("market_id", "origin"),
    "daily_targets": ("market_id", "origin"),
    "model_versions": ("version",),
    "issued_forecasts": ("market_id", "origin", "horizon"),
}


class OutputStore:
    """An output folder containing one :class:`VersionedTable` per table name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> OutputStore:
        """Create an empty temporary store that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        *,
        by_time: bool = False,
    ) -> VersionedTable:
        """Return a table, which may not exist yet. Pass ``schema`` to read it while it is empty."""
        keys = TABLE_KEYS.get(name, ())
        return VersionedTable(self.spark, self.path(name), keys, schema, by_time)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def stage(
        self, name: str, fingerprint: str, compute_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a table, recomputing it unless its latest version matches ``fingerprint``."""
        table = self.table(name)
        return (
            table.read()
            if table.ends_with(fingerprint)
            else table.replace(compute_fn(), fingerprint)
        )

    def export(
        self, name: str, fingerprint: str, write_fn: Callable[[str], None]
    ) -> str:
        """Like :meth:`stage`, but ``write_fn`` writes files to a folder whose path is returned."""
        table = self.table(name)
        if not table.ends_with(fingerprint):
            write_fn(table.next_folder(fingerprint))
        return table.versions()[-1].folder


def compute_run_fingerprint(*inputs_and_settings: object) -> str:
    """Return a deterministic hash that changes whenever a stage's inputs or settings change."""
    return hashlib.sha256(repr(inputs_and_settings).encode()).hexdigest()[:16]
