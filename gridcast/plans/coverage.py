"""Report feed coverage and gaps, find fallback values and plan backfill requests."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.frames import series_join_keys, unpivot_columns, union_all
from gridcast.operators.gaps import filled_flag_name
from gridcast.operators.grid import daily_grid, grid_bounds
from gridcast.operators.runs import build_hourly_runs
from gridcast.operators.windows import Lag, with_window_features
from gridcast.settings import MARKET, MARKET_ZONE

# Maximum date range that the day-ahead service accepts in a single request.
MAX_REQUEST_DAYS = 365
FALLBACK_AGES = (24, 48, 72, 96, 120, 144, 168)


def series_gaps(
    series: DataFrame,
    columns: Sequence[str],
    date_windows: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
) -> DataFrame:
    """Return each run of unobserved hours in gap-filled series, with the number of filled hours.

    ``kind`` is the gap's position on the grid: ``whole``, ``leading``, ``trailing`` or ``inner``.
    """
    column_map = {
        name: {"value": name, "is_filled": filled_flag_name(name)} for name in columns
    }
    unobserved_df = (
        unpivot_columns(series, [*keys, "ts"], "series", column_map)
        .filter(F.col("value").isNull() | F.col("is_filled"))
        .select(
            *keys, "series", "ts", F.col("is_filled").cast("long").alias("n_filled")
        )
    )
    bounds = grid_bounds(date_windows, keys, tz).toDF(*keys, "grid_first", "grid_last")
    is_leading = F.col("first_ts") == F.col("grid_first")
    is_trailing = F.col("last_ts") == F.col("grid_last")
    kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return (
        build_hourly_runs(unobserved_df, [*keys, "series"], totals=["n_filled"])
        .join(bounds, series_join_keys(keys))
        .select(
            *keys,
            "series",
            F.col("first_ts").alias("gap_start"),
            (clock.hours_between("first_ts", "last_ts") + 1).alias("n_hours"),
            "n_filled",
            kind.otherwise("inner").alias("kind"),
        )
    )


def fallback_values(
    series: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = MARKET,
    lag_hours: Sequence[int] = FALLBACK_AGES,
) -> DataFrame:
    """For each remaining null, return the first non-null value at the given lags, if any."""
    lag_features = {
        f"{name}_{lag}": Lag(name, lag) for name in columns for lag in lag_hours
    }
    fallback_cols = {}
    for name in columns:
        available_lags = (
            F.when(F.col(f"{name}_{lag}").isNotNull(), lag) for lag in lag_hours
        )
        fallback_cols[f"{name}_age"] = F.coalesce(*available_lags)
        fallback_cols[f"{name}_fallback"] = F.coalesce(
            *(f"{name}_{lag}" for lag in lag_hours)
        )
    wide_df = with_window_features(series, keys, lag_features).withColumns(
        fallback_cols
    )
    column_map = {
        name: {
            "value": name,
            "fallback": f"{name}_fallback",
            "age_hours": f"{name}_age",
        }
        for name in columns
    }
    return (
        unpivot_columns(wide_df, [*keys, "ts"], "series", column_map)
        .filter(F.col("value").isNull())
        .select(*keys, "series", "ts", "fallback", "age_hours")
    )


def daily_coverage(
    feeds: Mapping[str, DataFrame], area_windows: DataFrame, tz: str = MARKET_ZONE
) -> DataFrame:
    """Count the hours each feed covers per area and local date, against the expected ``n_hours``.

    Args:
        feeds: maps each output count column to its observations (``market_id``, ``area``,
            ``ts``). Duplicates count once, and timestamps that are not on the hour are ignored.
        area_windows: each area with its market and expected date range.
    """
    area_keys = [*MARKET, "area"]
    presence_flags = union_all(
        df.select(*area_keys, "ts", F.lit(1).alias(name)) for name, df in feeds.items()
    )
    counts = (
        presence_flags.groupBy(*area_keys, "ts")
        .agg(*(F.max(name).alias(name) for name in feeds))
        .filter(F.col("ts") == clock.floor_hour("ts", tz))
        .groupBy(*area_keys, clock.local_date("ts", tz).alias("local_date"))
        .agg(*(F.count(name).cast("int").alias(name) for name in feeds))
    )
    is_complete = reduce(
        operator.and_, (F.col(name) == F.col("n_hours") for name in feeds)
    )
    return (
        daily_grid(area_windows, area_keys, tz)
        .join(counts, [*area_keys, "local_date"], "left")
        .fillna(0, list(feeds))
        .select("area", "local_date", *MARKET, "n_hours", *feeds)
        .withColumn("is_complete", is_complete)
    )


def refetch_plan(
    dayahead: DataFrame,
    area_windows: DataFrame,
    tz: str = MARKET_ZONE,
    max_days: int = MAX_REQUEST_DAYS,
) -> DataFrame:
    """Plan backfill requests of at most ``max_days`` for each area's dates with missing prices."""
    areas_with_eic = area_windows.filter(F.col("eic").isNotNull())
    prices_df = dayahead.filter(F.col("da_price_eur").isNotNull())
    incomplete_days = daily_coverage(
        {"n_priced": prices_df}, areas_with_eic, tz
    ).filter(~F.col("is_complete"))
    # These window partitions hold one row per date, regardless of an area's data volume.
    row_number = F.row_number().over(Window.partitionBy("area").orderBy("local_date"))
    index_in_run = (
        F.row_number().over(Window.partitionBy("area", "run").orderBy("local_date")) - 1
    )
    first_date = F.min("local_date")
    last_date = F.max("local_date")
    requests = (
        incomplete_days.withColumn("run", F.unix_date("local_date") - row_number)
        .withColumn("request", F.floor(index_in_run / max_days))
        .groupBy("area", "run", "request")
        .agg(
            first_date.alias("first_date"),
            F.count("*").cast("int").alias("n_days"),
            clock.local_midnight(first_date, tz).alias("from_ts"),
            clock.local_midnight(F.date_add(last_date, 1), tz).alias("to_ts"),
            F.sum(F.col("n_hours") - F.col("n_priced")).alias("n_missing"),
        )
    )
    return requests.join(areas_with_eic.select("area", "eic"), "area").select(
        "area", "first_date", "eic", "n_days", "from_ts", "to_ts", "n_missing"
    )
