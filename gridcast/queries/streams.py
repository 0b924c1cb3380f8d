"""Queries that replay stored tables through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs.output import OutputStore
from gridcast.jobs.prepare import DailyMatrices
from gridcast.models.forecaster import BoostedForecaster, fit
from gridcast.operators.splits import train_rows
from gridcast.settings import Holdout
from gridcast.sources.tables import InputTables
from gridcast.streaming import forecasts, prices, target, weather
from gridcast.streaming.runner import replay_as_stream


def stream_price_files(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Parse price files into typed rows, appending them as the files arrive."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    files = replay_as_stream(tables, "price_files", output)
    return prices.clean_files(files, output).drain().drop("fetched_at")


def stream_latest_prices(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Return the latest version of each price interval."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    lines = replay_as_stream(tables, "price_rows", output)
    return prices.latest_prices(lines, output).drain()


def stream_price_outages(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Return each area's price outages that late-arriving records have not resolved."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    lines = replay_as_stream(tables, "price_rows", output)
    return prices.price_outages(lines, output).drain()


def stream_price_premium(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Compute the balancing price's premium over the day-ahead price from the two streams."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    lines = replay_as_stream(tables, "price_rows", output)
    documents = replay_as_stream(tables, "dayahead_docs", output)
    return prices.price_premium(
        lines, documents, tables["market_areas"], output
    ).drain()


def stream_hourly_price(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Compute each market's hourly median price and spread."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    lines = replay_as_stream(tables, "price_rows", output)
    return target.hourly_prices(lines, output).drain()


def stream_midnight_features(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Compute each market's price features at every midnight."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    lines = replay_as_stream(tables, "price_rows", output)
    return target.midnight_features(lines, tables["markets"], output).drain()


def stream_area_weather(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Aggregate weather readings per area and hour."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    points = tables["weather_points"]
    areas = tables["market_areas"]
    return weather.area_weather(
        replay_as_stream(tables, "weather_docs", output), points, areas, output
    ).drain()


def stream_daily_forecast(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Generate a forecast for each incoming origin using pretrained default models."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)

    def train_forecaster() -> BoostedForecaster:
        return fit(train_rows(DailyMatrices.of(tables).examples(), Holdout()))

    features = replay_as_stream(tables, "daily_features", output)
    return forecasts.daily_forecasts(features, train_forecaster, output).drain()


def stream_error_monitor(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Compute weekly baseline errors per market."""
    tables = InputTables(spark, folder)
    output = output or OutputStore.scratch(spark)
    targets = replay_as_stream(tables, "daily_targets", output)
    return forecasts.weekly_errors(targets, output).drain()
