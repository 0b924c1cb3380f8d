"""Lag, lead, difference and rolling features for dense hourly series.

Each feature has two implementations: ``over`` evaluates it for every hour using a window, and
``at`` evaluates it at one index of an array of the column's values around a forecast origin.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.frames import (
    evaluate_once,
    repartition_for_compute,
    require_columns,
)
from gridcast.operators.grid import BLOCK, time_block

_HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Lag:
    """The value ``hours`` earlier; a negative offset gives a lead."""

    column: str
    hours: int

    def over(self, window: WindowSpec) -> Column:
        return _shifted(self.column, self.hours, window)

    def at(self, position: Column) -> Column:
        return F.get(self.column, position - self.hours)


@dataclass(frozen=True)
class Diff:
    """The current value minus the value ``hours`` earlier."""

    column: str
    hours: int

    def over(self, window: WindowSpec) -> Column:
        return F.col(self.column) - _shifted(self.column, self.hours, window)

    def at(self, position: Column) -> Column:
        return F.get(self.column, position) - F.get(self.column, position - self.hours)


@dataclass(frozen=True)
class _Rolling:
    """Base class for statistics over the preceding ``hours`` values; null if any is missing.

    Spark recomputes a sliding frame for every row. Windows spanning several whole days are
    therefore derived from per-day moments, so a weekly window aggregates 24 rows instead of 168.
    """

    column: str
    hours: int

    def __post_init__(self) -> None:
        if self.hours < 1:
            raise ValueError("A rolling window needs at least one hour")

    @property
    def _part(self) -> int:
        return self.hours if self.hours % _HOURS_PER_DAY else _HOURS_PER_DAY

    def moments(self, window: WindowSpec) -> dict[str, Column]:
        """Return helper columns with the mean and variance of the most recent subwindow."""
        frame = window.rowsBetween(-self._part, -1)
        is_complete = F.count(self.column).over(frame) == self._part
        return {
            self._helper("mean"): F.when(is_complete, F.avg(self.column).over(frame)),
            self._helper("variance"): F.when(
                is_complete, F.var_pop(self.column).over(frame)
            ),
        }

    def _mean_before(
        self, position: Column, transform: Callable[[Column], Column]
    ) -> Column:
        values = F.slice(self.column, position - self.hours + 1, self.hours)
        total = F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + transform(value)
        )
        return F.when(position >= self.hours, total / self.hours)

    def _helper(self, moment: str) -> str:
        return f"_{moment}_{self._part}_{self.column}"

    def _of_parts(self, moment: str, window: WindowSpec) -> list[Column]:
        offsets = range(0, self.hours, self._part)
        return [_shifted(self._helper(moment), offset, window) for offset in offsets]


class RollingMean(_Rolling):
    """The mean of the preceding ``hours`` values; null if any is missing."""

    def over(self, window: WindowSpec) -> Column:
        return _mean(self._of_parts("mean", window))

    def at(self, position: Column) -> Column:
        return self._mean_before(position, lambda value: value)


class RollingStd(_Rolling):
    """The population standard deviation over the same window as :class:`RollingMean`.

    A reference value from the window is subtracted before squaring to avoid losing precision on
    large values.
    """

    def over(self, window: WindowSpec) -> Column:
        means = self._of_parts("mean", window)
        deltas = [mean - means[0] for mean in means]
        between_variance = _mean([delta * delta for delta in deltas]) - F.pow(
            _mean(deltas), 2
        )
        return F.sqrt(_mean(self._of_parts("variance", window)) + between_variance)

    def at(self, position: Column) -> Column:
        reference = F.get(self.column, position - 1)
        mean_delta = self._mean_before(position, lambda value: value - reference)
        mean_squared_delta = self._mean_before(
            position, lambda value: F.pow(value - reference, 2)
        )
        return F.sqrt(mean_squared_delta - F.pow(mean_delta, 2))


WindowFeature = Lag | Diff | RollingMean | RollingStd


def with_window_features(
    series: DataFrame, keys: Sequence[str], features: Mapping[str, WindowFeature]
) -> DataFrame:
    """Add named features to every row of dense hourly series, using one shuffle and one sort."""
    ahead, back = _reach(series, features)
    window = Window.partitionBy(*keys, BLOCK).orderBy("ts")
    moments = {}
    for feature in features.values():
        if isinstance(feature, _Rolling):
            moments.update(feature.moments(window))
    return (
        partition_with_overlap(series, keys, back, ahead)
        .withColumns(moments)
        .withColumns({name: feature.over(window) for name, feature in features.items()})
        .filter(is_original_row())
        .drop(BLOCK, *moments)
    )


def origin_features(
    series: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, WindowFeature],
    tz: str,
    *,
    redistribute: bool = True,
) -> DataFrame:
    """Compute window features only at each forecast ``origin`` (local midnight).

    This is much cheaper than :func:`with_window_features`. Each local day is collected into one
    row and replicated to the origins that need it, so group size is bounded by the features'
    lookback and lookahead. A day is shuffled once per time block of those origins and exploded
    per origin only after the shuffle. ``redistribute`` can be disabled if the input is already
    partitioned by ``keys``.
    """
    ahead, back = _reach(series, features)
    columns = list(dict.fromkeys(feature.column for feature in features.values()))
    hour_struct = F.struct(clock.epoch_hours("ts").alias("_hour"), *columns)
    # Pad by one day on each side to account for 23-hour DST days.
    day_offsets = range(-(ahead // _HOURS_PER_DAY) - 1, back // _HOURS_PER_DAY + 2)
    position = clock.epoch_hours("origin") - F.col("_hours")[0]["_hour"]

    def get_block(day_offset: Column | int) -> Column:
        return time_block((F.unix_date("_day") + day_offset) * _HOURS_PER_DAY)

    daily_df = (
        series.groupBy(*keys, clock.local_date("ts", tz).alias("_day"))
        .agg(F.sort_array(F.collect_list(hour_struct)).alias("_hours"))
        .withColumn(
            BLOCK,
            F.explode(
                F.sequence(get_block(day_offsets[0]), get_block(day_offsets[-1]))
            ),
        )
    )
    origin_windows = (
        (repartition_for_compute(daily_df, *keys, BLOCK) if redistribute else daily_df)
        .withColumn("_shift", F.explode(F.lit(list(day_offsets))))
        .filter(F.col(BLOCK) == get_block(F.col("_shift")))
        .withColumn("origin", clock.local_midnight(F.date_add("_day", "_shift"), tz))
        .withColumn("_on_grid", position == 0)
        .groupBy(*keys, BLOCK, "origin")
        .agg(
            F.flatten(F.sort_array(F.collect_list("_hours"))).alias("_hours"),
            F.bool_or("_on_grid").alias("_on_grid"),
        )
        .filter("_on_grid")
    )
    arrays = {name: F.col("_hours")[name] for name in columns}
    return evaluate_once(
        origin_windows, _position=position.cast("int"), **arrays
    ).select(
        *keys,
        "origin",
        *(
            feature.at(F.col("_position")).alias(name)
            for name, feature in features.items()
        ),
    )


def partition_with_overlap(
    series: DataFrame, keys: Sequence[str], back: int, ahead: int
) -> DataFrame:
    """Partition by series and time block, with ``back`` and ``ahead`` hours of overlap."""
    epoch_hour = clock.epoch_hours("ts")
    blocks = F.sequence(time_block(epoch_hour - ahead), time_block(epoch_hour + back))
    return repartition_for_compute(
        series.withColumn(BLOCK, F.explode(blocks)), *keys, BLOCK
    )


def is_original_row() -> Column:
    """Return a predicate that excludes the row copies added by :func:`partition_with_overlap`."""
    return F.col(BLOCK) == time_block(clock.epoch_hours("ts"))


def _reach(series: DataFrame, features: Mapping[str, WindowFeature]) -> tuple[int, int]:
    """Return the maximum lookahead and lookback in hours; raise if a source column is missing."""
    require_columns(
        series, {feature.column for feature in features.values()}, "the series"
    )
    offsets = [0, *(feature.hours for feature in features.values())]
    return -min(offsets), max(offsets)


def _shifted(column: str, hours: int, window: WindowSpec) -> Column:
    return F.lag(column, hours).over(window) if hours else F.col(column)


def _mean(columns: Sequence[Column]) -> Column:
    return reduce(operator.add, columns) / len(columns)
