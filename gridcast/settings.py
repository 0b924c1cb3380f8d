"""Configuration for data preparation and the train/test split."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

MARKET = ("market_id",)
MARKET_ZONE = "Europe/Riga"
HORIZONS = tuple(range(24))

# Weather variables used for forecasting. Names match those in the weather archive.
WEATHER_VARIABLES = (
    "temperature_2m",
    "windspeed_10m",
    "shortwave_radiation",
    "cloudcover",
    "pressure_msl",
)


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date; 29 February falls back to the 28th in non-leap years."""
    year = day.year - years
    return day.replace(
        year=year, day=min(day.day, calendar.monthrange(year, day.month)[1])
    )


@dataclass(frozen=True)
class HistoryFeatureConfig:
    """Lags, rolling window sizes and differencing periods for a time series, in hours."""

    lags: tuple[int, ...] = ()
    windows: tuple[int, ...] = (24, 168)
    diffs: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if (
            min(self.lags, default=0) < 0
            or min((*self.windows, *self.diffs), default=1) < 1
        ):
            raise ValueError(
                f"Lags start at 0 hours, and windows and differences at 1: {self}"
            )


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for transforming raw feeds into hourly series and daily matrices.

    Attributes:
        tz: Time zone for wall-clock times, calendar features and midnight forecast origins.
        fill_limit: Maximum number of missing hours to fill next to an observation.
        spread_tolerance: Price spread above which an hour is reported.
        variables: Weather variables to read.
        unweighted: Aggregation (``mean`` or ``median``) for points in areas without weights.
        horizons: Target horizons, in hours after the forecast origin.
        price_history: History features for the balancing price, which is only known afterwards.
        dayahead_history: History features for the day-ahead price, which is already known for
            the origin hour.
        weather_history: History features for each weather variable.
    """

    tz: str = MARKET_ZONE
    fill_limit: int = 3
    spread_tolerance: float = 0.01
    variables: tuple[str, ...] = WEATHER_VARIABLES
    unweighted: str = "mean"
    horizons: tuple[int, ...] = HORIZONS
    price_history: HistoryFeatureConfig = HistoryFeatureConfig(lags=(1, 8, 12, 24, 168))
    dayahead_history: HistoryFeatureConfig = HistoryFeatureConfig(
        lags=(0, 1, 24), diffs=(1, 24)
    )
    weather_history: HistoryFeatureConfig = HistoryFeatureConfig(lags=(1, 24, 168))

    def __post_init__(self) -> None:
        if self.unweighted not in ("mean", "median"):
            raise ValueError(
                f"unweighted must be 'mean' or 'median', not {self.unweighted!r}"
            )
        if self.fill_limit < 0:
            raise ValueError("fill_limit must not be negative")


@dataclass(frozen=True)
class Holdout:
    """Train/test split: an inclusive range of local test dates and the preceding training years."""

    test_start: date = date(2024, 9, 1)
    test_end: date = date(2024, 9, 30)
    train_years: int = 1
    tz: str = MARKET_ZONE

    def __post_init__(self) -> None:
        if self.test_end < self.test_start:
            raise ValueError("test_end lies before test_start")
        if self.train_years < 1:
            raise ValueError("train_years must be at least 1")

    @property
    def train_bounds(self) -> tuple[datetime, datetime]:
        """Inclusive start and end timestamps of the training period, in UTC."""
        start = self._instant(years_before(self.test_start, self.train_years), 0)
        return start, self._instant(self.test_start, 0) - timedelta(hours=1)

    @property
    def test_bounds(self) -> tuple[datetime, datetime]:
        """Inclusive start and end timestamps of the test period, in UTC."""
        return self._instant(self.test_start, 0), self._instant(self.test_end, 23)

    def _instant(self, day: date, hour: int) -> datetime:
        return datetime.combine(day, time(hour), ZoneInfo(self.tz)).astimezone(
            timezone.utc
        )
