"""Audit prices for parsing issues, gap-fill leakage and point-in-time availability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.functions.numbers import is_missing_number
from gridcast.operators.frames import evaluate_once, series_join_keys, union_all
from gridcast.operators.grid import daily_grid
from gridcast.operators.medians import exact_median
from gridcast.plans.prices import DIRECTIONS, is_bad_number, unpivot_price_values
from gridcast.settings import MARKET, MARKET_ZONE
from gridcast.sources.price_csv import REQUIRED_HEADERS
from gridcast.sources.storage import materialize

_HISTORY_HOURS = 168
_TARGET_HOURS = 24
_RECENT_HOURS = 24


def parse_audit(
    lines: DataFrame, keys: Sequence[str] = MARKET, tz: str = MARKET_ZONE
) -> DataFrame:
    """Count raw lines and data quality issues per series.

    Covers unparseable timestamps, DST transition hours, missing or invalid prices, and duplicates.
    """
    line_counts = lines.groupBy(*keys, *REQUIRED_HEADERS, *DIRECTIONS).agg(
        F.count("*").alias("copies")
    )
    wall_time = F.col("wall")

    def count_matches(*conditions: Column) -> Column:
        return F.sum(
            sum(F.when(cond, F.col("copies")).otherwise(0) for cond in conditions)
        )

    return (
        evaluate_once(line_counts, wall=clock.parse_wall_time(F.col("datetime_from")))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("n_rows"),
            count_matches(wall_time.isNull()).alias("n_bad_time"),
            count_matches(clock.is_skipped_hour(wall_time, tz)).alias("n_skipped_hour"),
            count_matches(clock.is_repeated_hour(wall_time, tz)).alias(
                "n_repeated_hour"
            ),
            count_matches(*(is_missing_number(F.col(d)) for d in DIRECTIONS)).alias(
                "n_missing_cells"
            ),
            count_matches(*map(is_bad_number, DIRECTIONS)).alias("n_bad_cells"),
            F.sum(F.col("copies") - 1).alias("n_extra_copies"),
        )
    )


def fill_leakage(
    target: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
) -> DataFrame:
    """Count filled hours in each origin's history and targets, and those with look-ahead leakage.

    A filled history hour leaks if it was interpolated from an observation at or after the origin.
    Only filled hours are processed, each exploded to the few origins it can affect.
    """
    day = clock.local_date("ts", tz)
    day_offsets = F.sequence(
        F.lit(-(_TARGET_HOURS // 24)), F.lit(_HISTORY_HOURS // 24 + 1)
    )
    age = F.col("age")
    in_history = age.between(1, _HISTORY_HOURS)
    has_leakage = in_history & (F.col("hours_to_next") >= age)
    counts = (
        target.filter("is_filled")
        .withColumn("days", F.explode(day_offsets))
        .withColumn("origin", clock.local_midnight(F.date_add(day, F.col("days")), tz))
        .withColumn("age", clock.hours_between("ts", "origin"))
        .groupBy(*keys, "origin")
        .agg(
            F.count_if(has_leakage).cast("int").alias("n_leaking"),
            F.bool_or(has_leakage & (age == 1)).alias("lag_1_leaks"),
            F.count_if(in_history).cast("int").alias("n_filled_past"),
            F.count_if(age.between(1 - _TARGET_HOURS, 0))
            .cast("int")
            .alias("n_filled_targets"),
        )
    )
    origins = daily_grid(windows, keys, tz).select(*keys, "origin")
    return origins.join(counts, [*keys, "origin"], "left").fillna(0).fillna(False)


def prices_as_of_midnight(
    prices: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
) -> DataFrame:
    """Compute the latest hourly price and trailing 24-hour mean from lines received by each origin.

    A line is available from the first midnight that is after its hour and at or after its arrival.
    Lines are matched to origins by that date alone, avoiding a cross join within each series.
    """
    just_before_arrival = F.timestamp_micros(F.unix_micros("received_at") - 1)
    available_date = F.date_add(
        clock.local_date(F.greatest("ts", just_before_arrival), tz), 1
    )
    available_prices = (
        prices.join(windows, series_join_keys(keys))
        .withColumn("known_on", F.greatest(available_date, "start_date"))
        .filter(F.col("known_on") <= F.col("end_date"))
    )
    grouped = unpivot_price_values(available_prices, [*keys, "known_on"]).groupBy(
        *keys, "known_on", "ts", "value"
    )
    value_counts = materialize(grouped.count(), "known-prices")
    day_keys = [*keys, "local_date"]
    daily_dfs = [
        daily_grid(windows, keys, tz).select(*day_keys, "origin"),
        _latest_hour_updates(value_counts, keys),
        _last_day_means(value_counts, keys, tz),
    ]
    daily = (
        union_all(daily_dfs)
        .groupBy(*day_keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("origin", "update", "n_known_24", "mean_24")
            )
        )
        .filter(F.col("origin").isNotNull())
    )
    latest_update = F.last("update", ignorenulls=True).over(
        _cumulative_daily_window(keys)
    )
    return daily.withColumn("latest", latest_update).select(
        *keys,
        "origin",
        F.col("latest.ts").alias("last_ts"),
        F.col("latest.median").alias("last_y"),
        F.coalesce("n_known_24", F.lit(0)).alias("n_known_24"),
        "mean_24",
    )


def _cumulative_daily_window(keys: Sequence[str]) -> WindowSpec:
    """Return a cumulative window over daily rows; one row per date bounds the partition size."""
    return Window.partitionBy(*keys).orderBy("local_date")


def _as_of_medians(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    available_values = values.filter(F.col("known_on") <= F.col("local_date"))
    return exact_median(
        available_values, [*keys, "local_date", "ts"], "value", weight="count"
    )


def _latest_hour_updates(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest available hour and its median, only for dates when either can change."""
    latest_hours = values.groupBy(*keys, F.col("known_on").alias("local_date")).agg(
        F.max("ts").alias("ts")
    )
    updates = latest_hours.withColumn(
        "so_far", F.max("ts").over(_cumulative_daily_window(keys))
    ).filter(F.col("ts") == F.col("so_far"))
    medians = _as_of_medians(values.join(updates, [*keys, "ts"]), keys)
    return medians.select(*keys, "local_date", F.struct("ts", "median").alias("update"))


def _last_day_means(values: DataFrame, keys: Sequence[str], tz: str) -> DataFrame:
    # Around a 23-hour DST day, an hour can fall within the 24-hour lookback of two midnights.
    day = clock.local_date("ts", tz)
    origin_dates = F.explode(F.array(F.date_add(day, 1), F.date_add(day, 2)))
    age = clock.hours_between("ts", clock.local_midnight("local_date", tz))
    recent_values = values.withColumn("local_date", origin_dates).filter(
        age <= _RECENT_HOURS
    )
    return (
        _as_of_medians(recent_values, keys)
        .groupBy(*keys, "local_date")
        .agg(
            F.count("*").cast("int").alias("n_known_24"),
            F.avg("median").alias("mean_24"),
        )
    )
