"""Queries on balancing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import features
from gridcast.jobs import ingest
from gridcast.jobs.output import OutputStore
from gridcast.operators.windows import with_window_features
from gridcast.plans import dataset, feeds, price_audits, prices, profiles
from gridcast.settings import MARKET, MARKET_ZONE, PreparationSettings
from gridcast.sources import price_csv
from gridcast.sources.landing import read_landed
from gridcast.sources.storage import materialize
from gridcast.sources.tables import InputTables


def check_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each price file's delimiter, byte order mark, line count and validation status."""
    inspected = price_csv.inspect_files(InputTables(spark, folder)["price_files"])
    n_lines = F.size("lines").cast("long").alias("n_lines")
    return inspected.select("file_id", "delimiter", "has_bom", n_lines, "status")


def load_price_files(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Write the price exports to the landing folder and load them into one typed table."""
    output = output or OutputStore.scratch(spark)
    landing = ingest.land(InputTables(spark, folder), "price_files", output)
    files = read_landed(spark, landing, "price_files")
    return ingest.load_price_files(files, output).drop("fetched_at")


def clean_prices(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Parse the price history into typed rows, each with its local hour and a single price."""
    return ingest.load_price_rows(
        InputTables(spark, folder)["price_rows"], output or OutputStore.scratch(spark)
    )


def direction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each market's up and down prices always match, which sets its price rule."""
    lines = InputTables(spark, folder)["price_rows"]
    return prices.direction_agreement(prices.read_directions(lines))


def price_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the data dropped or shifted during cleaning, per market."""
    return price_audits.parse_audit(InputTables(spark, folder).scan("price_rows"))


def price_spread_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours where a market's price spread across areas or directions exceeds a cent."""
    ranges = prices.hourly_ranges(feeds.price_lines(InputTables(spark, folder)))
    return prices.spread_breaches(
        materialize(ranges, "ranges"), PreparationSettings().spread_tolerance
    )


def target_hourly(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Return each market's median price on its hourly grid, with short gaps filled."""
    tables = InputTables(spark, folder)
    return ingest.build_target(
        feeds.price_lines(tables),
        tables["markets"],
        output or OutputStore.scratch(spark),
    )


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute target lags, rolling statistics and calendar features for every hour."""
    return dataset.price_features(
        feeds.load_hourly_target(InputTables(spark, folder)), MARKET, MARKET_ZONE
    )


def horizon_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target prices at all 24 horizons for every hour."""
    targets = features.horizon_targets()
    hourly = with_window_features(
        feeds.load_hourly_target(InputTables(spark, folder)), MARKET, targets
    )
    return hourly.select(*MARKET, "ts", *targets)


def fill_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report origins with gap-filled history or targets, and any resulting look-ahead leakage."""
    tables = InputTables(spark, folder)
    return price_audits.fill_leakage(
        feeds.load_hourly_target(tables), tables["markets"]
    )


def point_in_time_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prices known as of each midnight, excluding late-arriving records."""
    tables = InputTables(spark, folder)
    return price_audits.prices_as_of_midnight(
        feeds.price_lines(tables), tables["markets"]
    )


def price_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's price autocorrelation at hourly lags of up to one week."""
    tables = InputTables(spark, folder)
    return profiles.autocorrelation(feeds.hourly_prices(tables), tables["markets"])


def approx_pooled_hourly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate hourly median price across all markets."""
    return profiles.pooled_hourly_median(feeds.price_lines(InputTables(spark, folder)))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly price quantiles per market and direction, for use as spike thresholds."""
    parsed = prices.read_directions(InputTables(spark, folder)["price_rows"])
    return profiles.monthly_quantiles(prices.read_times(parsed, MARKET_ZONE))


def approx_distinct_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's monthly row count and approximate count of distinct intervals."""
    return profiles.monthly_volume(InputTables(spark, folder).scan("price_rows"))
