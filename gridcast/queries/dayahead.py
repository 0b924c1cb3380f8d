"""Queries on day-ahead prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.features import DAYAHEAD_FEATURES
from gridcast.jobs import ingest
from gridcast.jobs.output import OutputStore
from gridcast.operators.windows import with_window_features
from gridcast.plans import coverage, dayahead, feeds
from gridcast.settings import MARKET
from gridcast.sources.dayahead_xml import document_points
from gridcast.sources.tables import InputTables


def dayahead_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return all price points at their native resolution, with their document's currency."""
    points = document_points(feeds.dayahead_documents(InputTables(spark, folder)))
    return points.select("doc_id", "eic", "ts", "step_minutes", "price", "currency")


def check_dayahead_docs(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Check whether each document is valid and has a known zone; ``strict`` raises on rejects."""
    tables = InputTables(spark, folder)
    documents = feeds.dayahead_documents(tables)
    checked = dayahead.check_documents(documents, tables["market_areas"], strict=strict)
    return checked.drop("eic", "n_undated")


def load_dayahead_prices(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Load day-ahead prices from overlapping documents, deduplicated by area and hour."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    prices = ingest.load_dayahead(
        tables["dayahead_docs"], tables["market_areas"], output
    )
    return prices.select(*MARKET, "area", "ts", "da_price_eur")


def dayahead_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's mean day-ahead price on its hourly grid, forward-filling short gaps."""
    tables = InputTables(spark, folder)
    return dayahead.hourly_dayahead(feeds.dayahead_prices(tables), tables["markets"])


def dayahead_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lags, rolling statistics and differences of the day-ahead price for every hour."""
    hourly = with_window_features(
        dayahead_hourly(spark, folder), MARKET, DAYAHEAD_FEATURES
    )
    return hourly.select(*MARKET, "ts", *DAYAHEAD_FEATURES)


def dayahead_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours where a zone's documents conflict, with the price that was retained."""
    return dayahead.overlap_conflicts(
        feeds.dayahead_documents(InputTables(spark, folder))
    )


def dayahead_sampling_error(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each zone's error from sampling sub-hourly prices on the hour versus averaging."""
    return dayahead.sampling_error(feeds.dayahead_documents(InputTables(spark, folder)))


def dayahead_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests needed to backfill gaps in each area's day-ahead history."""
    tables = InputTables(spark, folder)
    return coverage.refetch_plan(
        feeds.dayahead_prices(tables), feeds.area_windows(tables)
    )
