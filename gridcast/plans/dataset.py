"""Combine the price, day-ahead and weather feeds and build daily feature and target matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import features
from gridcast.functions import clock
from gridcast.functions.numbers import finite
from gridcast.operators.gaps import regularize
from gridcast.operators.grid import expand_hours, grid_bounds
from gridcast.operators.medians import exact_median, compress_for_median
from gridcast.operators.merge import merge_many
from gridcast.operators.placement import by_series_size
from gridcast.operators.windows import (
    Lag,
    RollingMean,
    origin_features,
    with_window_features,
)
from gridcast.plans import dayahead, prices, weather
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources.storage import materialize

WIND_SUN_FEATURES = {
    **{f"wind_sun_lag_{hours}": Lag("wind_sun", hours) for hours in (1, 24, 168)},
    **{
        f"wind_sun_roll_mean_{hours}": RollingMean("wind_sun", hours)
        for hours in (24, 168)
    },
}


@dataclass(frozen=True)
class InputFeeds:
    """The available feeds: hourly price medians, and day-ahead prices and weather by area."""

    prices: DataFrame | None = None
    dayahead: DataFrame | None = None
    weather: DataFrame | None = None

    def per_series(
        self, keys: Sequence[str], settings: PreparationSettings
    ) -> dict[str, DataFrame]:
        """Aggregate each feed to one row per series and timestamp."""
        aggregated = {}
        if self.prices is not None:
            aggregated["price"] = self.prices.select(*keys, "ts", "y")
        if self.dayahead is not None:
            aggregated["dayahead"] = dayahead.mean_over_areas(self.dayahead, keys).drop(
                "n_areas"
            )
        if self.weather is not None:
            aggregated["weather"] = weather.mean_over_areas(
                self.weather, keys, settings.variables
            )
        return aggregated


def hourly_series(
    feeds: InputFeeds,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
    *,
    redistribute: bool = True,
) -> DataFrame:
    """Align ``y``, ``da_mean`` and the weather variables to one hourly grid and fill gaps."""
    observations = list(feeds.per_series(keys, settings).values())
    available_columns = {name for feed in observations for name in feed.columns}
    rules = {
        name: rule
        for feed in (prices, dayahead, weather)
        for name, rule in feed.fill_rules(settings).items()
        if name in available_columns
    }
    grid = expand_hours(
        grid_bounds(windows, keys, settings.tz), redistribute=redistribute
    )
    return regularize(grid, observations, keys, rules, redistribute=redistribute)


def daily_dataset(
    series: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
    *,
    redistribute: bool = True,
) -> DataFrame:
    """Compute all features and price targets at each local midnight of :func:`hourly_series`."""
    targets = features.horizon_targets(settings.horizons)
    window_features = {
        **features.price_features(settings),
        **features.dayahead_features(settings),
        **features.weather_features(settings),
        **targets,
    }
    daily = origin_features(
        series, keys, window_features, settings.tz, redistribute=redistribute
    )
    daily = daily.withColumns(features.calendar_features("origin", settings.tz))
    return daily.select(*keys, "origin", *features.feature_names(settings), *targets)


def build_dataset_from_stored_feeds(
    feeds: InputFeeds,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Build :func:`daily_dataset` from three stored feeds, shuffling small series only once."""

    def build_plan(
        windows_df: DataFrame, *feed_dfs: DataFrame, redistribute: bool
    ) -> DataFrame:
        series = hourly_series(
            InputFeeds(*feed_dfs), windows_df, keys, settings, redistribute=redistribute
        )
        return daily_dataset(series, keys, settings, redistribute=redistribute)

    return by_series_size(
        build_plan, [windows, feeds.prices, feeds.dayahead, feeds.weather], keys
    )


def price_features(target: DataFrame, keys: Sequence[str], tz: str) -> DataFrame:
    """Compute price history and calendar features for each hour of the dense target."""
    hourly = with_window_features(target, keys, features.PRICE_FEATURES)
    hourly = hourly.select(*keys, "ts", *features.PRICE_FEATURES)
    return hourly.withColumns(features.calendar_features("ts", tz))


def midnight_price_features(
    target: DataFrame, keys: Sequence[str], tz: str, horizons: Sequence[int] = ()
) -> DataFrame:
    """Compute :func:`price_features` and any horizon targets at each local midnight."""
    targets = features.horizon_targets(horizons)
    daily = origin_features(target, keys, features.PRICE_FEATURES | targets, tz)
    return daily.withColumns(features.calendar_features("origin", tz)).select(
        *keys, "origin", *features.PRICE_FEATURES, *features.CALENDAR_FEATURES, *targets
    )


def wind_sun_features(
    hourly_weather: DataFrame, keys: Sequence[str], tz: str
) -> DataFrame:
    """Compute lags and rolling means of wind speed times solar radiation at each origin.

    The product is a proxy for renewable supply.
    """
    product = F.col("windspeed_10m") * F.col("shortwave_radiation")
    series = hourly_weather.select(*keys, "ts", product.alias("wind_sun"))
    return origin_features(series, keys, WIND_SUN_FEATURES, tz)


def build_dataset_from_readings(
    readings: DataFrame,
    keys: Sequence[str],
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Build midnight features and targets from any keyed readings (``ts``, ``value``).

    Readings are processed like prices. Each series spans the dates of its first to last reading.
    """
    values = readings.select(
        *keys,
        clock.floor_hour("ts", settings.tz).alias("ts"),
        finite(F.col("value")).alias("value"),
    ).dropna()
    hour_keys = [*keys, "ts"]
    medians = exact_median(
        compress_for_median(values, hour_keys, "value"), hour_keys, "value"
    )
    hours = materialize(medians.withColumnRenamed("median", "y"), "hourly-medians")
    day = clock.local_date("ts", settings.tz)
    windows = hours.groupBy(*keys).agg(
        F.min(day).alias("start_date"), F.max(day).alias("end_date")
    )
    target = prices.hourly_target(hours, windows, keys, settings)
    return midnight_price_features(target, keys, settings.tz, settings.horizons)


def join_feeds(
    feeds: InputFeeds,
    how: str = "outer",
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Join the feeds on series and timestamp, without grid alignment or gap filling.

    Each ``in_<feed>`` flag indicates whether that feed has a matching row.
    """
    # Materialize the inputs because the merge reads each twice, first to validate its join keys.
    flagged_feeds = {
        f"in_{name}": materialize(df, name).withColumn(f"in_{name}", F.lit(True))
        for name, df in feeds.per_series(keys, settings).items()
    }
    merged = merge_many(list(flagged_feeds.values()), [*keys, "ts"], how).fillna(
        False, list(flagged_feeds)
    )
    return merged.select(
        *keys, "ts", "y", "da_mean", *settings.variables, *flagged_feeds
    )
