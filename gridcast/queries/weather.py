"""Queries on weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast import features
from gridcast.jobs import ingest
from gridcast.jobs.output import OutputStore
from gridcast.operators.windows import with_window_features
from gridcast.plans import dataset, feeds, weather
from gridcast.settings import MARKET, MARKET_ZONE, PreparationSettings
from gridcast.sources.tables import InputTables


def check_weather_docs(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Validate each response and flag unknown points or variables; ``strict`` raises on rejects."""
    tables = InputTables(spark, folder)
    return weather.check_documents(
        tables["weather_docs"],
        tables["weather_points"],
        tables["weather_variables"],
        strict=strict,
    )


def check_weights(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Validate and normalize point weights per area; ``strict`` raises on invalid weights."""
    return weather.check_weights(
        InputTables(spark, folder)["weather_points"], strict=strict
    )


def weather_point_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each point's responses into one hourly series."""
    return feeds.point_hours(InputTables(spark, folder))


def load_area_weather(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Load each area's hourly weather, applying point weights where available."""
    return ingest.load_weather(
        InputTables(spark, folder), output or OutputStore.scratch(spark)
    )


def area_weather_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's hourly weather as the median of its points, ignoring weights."""
    tables = InputTables(spark, folder)
    points = tables["weather_points"]
    areas = tables["market_areas"]
    members = weather.area_members(points, areas, [], weighted=False)
    settings = PreparationSettings(unweighted="median")
    return weather.area_weather(
        feeds.point_hours(tables, settings, members), members, [], settings
    )


def area_weather_rescaled(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weighted sums biased by missing points with the renormalized weighted means."""
    tables = InputTables(spark, folder)
    members = weather.area_members(tables["weather_points"], tables["market_areas"])
    return weather.underweighted_values(feeds.point_hours(tables), members)


def weather_neighbour_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each missing reading from the other points in its area."""
    tables = InputTables(spark, folder)
    locations = weather.point_locations(tables["weather_points"])
    return weather.neighbour_estimates(
        feeds.point_hours(tables, members=locations), locations
    )


def weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's mean weather on its hourly grid, with short gaps filled."""
    tables = InputTables(spark, folder)
    return weather.hourly_weather(feeds.area_weather(tables), tables["markets"])


def weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lags and rolling statistics of each weather variable for every hour."""
    feature_specs = features.weather_features()
    hourly = with_window_features(weather_hourly(spark, folder), MARKET, feature_specs)
    return hourly.select(*MARKET, "ts", *feature_specs)


def weather_cross_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lags and rolling means of wind speed times sunshine for every origin."""
    return dataset.wind_sun_features(weather_hourly(spark, folder), MARKET, MARKET_ZONE)
