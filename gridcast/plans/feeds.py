"""Load cleaned feeds from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridcast.operators.frames import run_concurrently
from gridcast.plans import dayahead, prices, weather
from gridcast.plans.dataset import InputFeeds
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources import dayahead_xml
from gridcast.sources.tables import InputTables


def price_lines(
    tables: InputTables, settings: PreparationSettings = PreparationSettings()
) -> DataFrame:
    """Load and parse the price history."""
    return prices.clean_lines(tables["price_rows"], MARKET, settings.tz)


def load_lines_with_timestamps(
    tables: InputTables, settings: PreparationSettings = PreparationSettings()
) -> DataFrame:
    """Load the price history, parsing only timestamps to avoid the scan for the price rule."""
    return prices.read_times(tables["price_rows"], settings.tz)


def hourly_prices(
    tables: InputTables, settings: PreparationSettings = PreparationSettings()
) -> DataFrame:
    """Compute the median and range of each market's prices for hours with observations."""
    return prices.hourly_prices(price_lines(tables, settings))


def load_hourly_target(
    tables: InputTables, settings: PreparationSettings = PreparationSettings()
) -> DataFrame:
    """Build the dense hourly target for each market."""
    hours = hourly_prices(tables, settings)
    return prices.hourly_target(hours, tables["markets"], MARKET, settings)


def dayahead_documents(tables: InputTables) -> DataFrame:
    """Parse the day-ahead responses into documents, each with a status."""
    return dayahead_xml.read_documents(tables["dayahead_docs"])


def dayahead_prices(tables: InputTables) -> DataFrame:
    """Load one day-ahead price per area and hour."""
    return dayahead.area_prices(dayahead_documents(tables), tables["market_areas"])


def point_hours(
    tables: InputTables,
    settings: PreparationSettings = PreparationSettings(),
    members: DataFrame | None = None,
) -> DataFrame:
    """Load hourly weather per point, optionally restricted to and joined with ``members``."""
    readings = weather.parse_readings(tables["weather_docs"], settings.variables)
    return weather.point_hours(readings, settings.variables, members)


def area_weather(
    tables: InputTables, settings: PreparationSettings = PreparationSettings()
) -> DataFrame:
    """Load hourly weather aggregated by area."""
    readings, members = run_concurrently(
        tables.spark,
        lambda: weather.parse_readings(tables["weather_docs"], settings.variables),
        lambda: weather.area_members(tables["weather_points"], tables["market_areas"]),
    )
    point_weather = weather.point_hours(readings, settings.variables, members)
    return weather.area_weather(point_weather, members, MARKET, settings)


def area_windows(tables: InputTables) -> DataFrame:
    """Join each area to its market's date range, dropping areas of unknown markets."""
    return tables["market_areas"].join(tables["markets"], list(MARKET))


def load(
    tables: InputTables,
    names: Sequence[str] = ("prices", "dayahead", "weather"),
    settings: PreparationSettings = PreparationSettings(),
) -> InputFeeds:
    """Load the named feeds concurrently (all three by default)."""
    loaders = {
        "prices": lambda: hourly_prices(tables, settings),
        "dayahead": lambda: dayahead_prices(tables),
        "weather": lambda: area_weather(tables, settings),
    }
    feed_dfs = run_concurrently(tables.spark, *(loaders[name] for name in names))
    return InputFeeds(**dict(zip(names, feed_dfs)))
