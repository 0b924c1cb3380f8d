"""Names and definitions of the forecast features and targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from gridcast.functions import clock
from gridcast.operators.scoring import target_column
from gridcast.operators.windows import Diff, Lag, RollingMean, RollingStd, WindowFeature
from gridcast.settings import HORIZONS, HistoryFeatureConfig, PreparationSettings

CALENDAR_FEATURES = {
    "fe_bd_origin_hour": clock.local_hour,
    "fe_bd_origin_dow": clock.local_weekday,
    "fe_bd_origin_is_weekend": clock.weekend_flag,
}
PRICE_PREFIX = "fe_bd_"
DAYAHEAD_PREFIX = "fe_ed_"
WEATHER_PREFIX = "fe_wx_"


def history_features(
    column: str, prefix: str, config: HistoryFeatureConfig
) -> dict[str, WindowFeature]:
    """Return lag, rolling mean, rolling stddev and difference features for an hourly column."""
    features: dict[str, WindowFeature] = {
        f"{prefix}lag_{n}": Lag(column, n) for n in config.lags
    }
    for hours in config.windows:
        features[f"{prefix}roll_mean_{hours}"] = RollingMean(column, hours)
        features[f"{prefix}roll_std_{hours}"] = RollingStd(column, hours)
    return features | {f"{prefix}diff_{n}": Diff(column, n) for n in config.diffs}


def price_features(
    settings: PreparationSettings = PreparationSettings(),
) -> dict[str, WindowFeature]:
    """Return the history features for the balancing price."""
    return history_features("y", PRICE_PREFIX, settings.price_history)


def dayahead_features(
    settings: PreparationSettings = PreparationSettings(),
) -> dict[str, WindowFeature]:
    """Return the history features for the day-ahead price."""
    return history_features("da_mean", DAYAHEAD_PREFIX, settings.dayahead_history)


def weather_features(
    settings: PreparationSettings = PreparationSettings(),
) -> dict[str, WindowFeature]:
    """Return the history features for each weather variable."""
    features: dict[str, WindowFeature] = {}
    for variable in settings.variables:
        features |= history_features(
            variable, f"{WEATHER_PREFIX}{variable}_", settings.weather_history
        )
    return features


def calendar_features(time_col: str, tz: str) -> dict[str, Column]:
    """Return the local hour, weekday and weekend flag expressions for a timestamp column."""
    return {
        name: feature_fn(time_col, tz) for name, feature_fn in CALENDAR_FEATURES.items()
    }


def horizon_targets(horizons: Sequence[int] = HORIZONS) -> dict[str, WindowFeature]:
    """Return one target per horizon: the price ``y`` that many elapsed hours ahead."""
    return {target_column(horizon): Lag("y", -horizon) for horizon in horizons}


def feature_names(
    settings: PreparationSettings = PreparationSettings(),
) -> tuple[str, ...]:
    """Return the feature matrix column names in order."""
    exogenous_features = dayahead_features(settings) | weather_features(settings)
    return (*price_features(settings), *CALENDAR_FEATURES, *exogenous_features)


PRICE_FEATURES = price_features()
DAYAHEAD_FEATURES = dayahead_features()
FEATURES = feature_names()
TARGETS = tuple(horizon_targets())
