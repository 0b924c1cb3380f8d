"""Build dense hourly and daily time grids and align observations to them.

Order-dependent operations are partitioned by series *and* time block, so no task sorts an entire
series, regardless of the history length or the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.frames import (
    repartition_for_compute,
    require_columns,
    series_join_keys,
    union_all,
)

BLOCK = "_block"
BLOCK_HOURS = 12 * 7 * 24


def time_block(epoch_hour: Column) -> Column:
    """Return the index of the twelve-week time block containing an epoch hour."""
    return F.floor(epoch_hour / BLOCK_HOURS)


def block_of(time_col: str) -> Column:
    """Return the time block index for a timestamp column."""
    return time_block(clock.epoch_hours(time_col))


def with_block(series: DataFrame) -> DataFrame:
    """Add the time block column if missing; an existing one is kept to preserve partitioning."""
    if BLOCK in series.columns:
        return series
    return series.withColumn(BLOCK, block_of("ts"))


def expand_hours(spans: DataFrame, *, redistribute: bool = True) -> DataFrame:
    """Explode each span into hourly ``ts`` rows from ``first_ts`` through ``last_ts``.

    Spans are split into blocks first to bound the array size. ``redistribute`` repartitions the
    blocks across all cores, since a few spans can expand into a large number of rows.
    """
    first = F.unix_seconds("first_ts")
    last = F.unix_seconds("last_ts")
    block_seconds = BLOCK_HOURS * clock.SECONDS_PER_HOUR
    block_starts = F.when(first <= last, F.sequence(first, last, F.lit(block_seconds)))
    blocks = spans.withColumn("_start", F.explode(block_starts))
    if redistribute:
        blocks = repartition_for_compute(blocks)
    start = F.col("_start")
    seconds = F.sequence(
        start, F.least(start + block_seconds - 1, last), F.lit(clock.SECONDS_PER_HOUR)
    )
    hourly_df = blocks.withColumn("ts", F.explode(seconds))
    return hourly_df.withColumn("ts", F.timestamp_seconds("ts")).drop("_start")


def grid_bounds(date_windows: DataFrame, keys: Sequence[str], tz: str) -> DataFrame:
    """Convert ``start_date`` and ``end_date`` to inclusive hours ``first_ts`` and ``last_ts``."""
    require_columns(date_windows, [*keys, "start_date", "end_date"], "the date windows")
    exclusive_end = clock.local_midnight(F.date_add("end_date", 1), tz)
    return date_windows.select(
        *keys,
        clock.local_midnight("start_date", tz).alias("first_ts"),
        clock.add_hours(exclusive_end, -1).alias("last_ts"),
    )


def hourly_grid(date_windows: DataFrame, keys: Sequence[str], tz: str) -> DataFrame:
    """Return one row per hour of each series' local dates; DST transition days have 23 or 25."""
    return expand_hours(grid_bounds(date_windows, keys, tz)).select(*keys, "ts")


def daily_grid(date_windows: DataFrame, keys: Sequence[str], tz: str) -> DataFrame:
    """Return a row per series and ``local_date``, with its midnight ``origin`` and ``n_hours``."""
    first = F.unix_date("start_date")
    last = F.unix_date("end_date")
    dates_df = (
        repartition_for_compute(date_windows)
        .select(
            *keys,
            F.explode(F.when(first <= last, F.sequence(first, last))).alias("day"),
        )
        .select(*keys, F.date_from_unix_date("day").alias("local_date"))
    )
    origin = clock.local_midnight("local_date", tz)
    n_hours = clock.hours_between(
        origin, clock.local_midnight(F.date_add("local_date", 1), tz)
    )
    return dates_df.withColumns({"origin": origin, "n_hours": n_hours.cast("int")})


def with_calendar(series: DataFrame, tz: str) -> DataFrame:
    """Add the local date, hour of day, weekday and weekend flag derived from ``ts``."""
    return series.withColumns(
        {
            "local_date": clock.local_date("ts", tz),
            "local_hour": clock.local_hour("ts", tz),
            "dow": clock.local_weekday("ts", tz),
            "is_weekend": clock.weekend_flag("ts", tz),
        }
    )


def align_to_grid(
    grid: DataFrame,
    feeds: Sequence[DataFrame],
    keys: Sequence[str],
    *,
    keep_block: bool = False,
    redistribute: bool = True,
) -> DataFrame:
    """Align feeds to a time grid. Each feed must be unique on ``keys`` and ``ts``.

    As in a chain of left joins, missing hours are null and off-grid rows are dropped, but all
    feeds share one shuffle. With ``keep_block``, gap filling reuses that shuffle too.
    ``redistribute`` can be disabled if the inputs are already partitioned by ``keys``.
    """
    unioned = with_block(
        union_all([grid.select(*keys, "ts", F.lit(True).alias("_on_grid")), *feeds])
    )
    value_cols = [
        name for feed in feeds for name in feed.columns if name not in (*keys, "ts")
    ]
    aligned = (
        (repartition_for_compute(unioned, *keys, BLOCK) if redistribute else unioned)
        .groupBy(*keys, BLOCK, "ts")
        .agg(*(F.max(name).alias(name) for name in ["_on_grid", *value_cols]))
        .filter("_on_grid")
        .drop("_on_grid")
    )
    return aligned if keep_block else aligned.drop(BLOCK)


def time_spans(
    readings: DataFrame, keys: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Return each series' earliest and latest timestamps as ``first_ts`` and ``last_ts``."""
    return readings.groupBy(*keys).agg(
        F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")
    )


def bounding_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the smallest span covering all spans of each series."""
    return spans.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def overall_span_filter(spans: DataFrame, time_col: str = "ts") -> Column:
    """Build a time predicate covering all spans, with literal bounds to enable file skipping."""
    bounds = spans.agg(
        F.unix_seconds(F.min("first_ts")), F.unix_seconds(F.max("last_ts"))
    ).first()
    return F.col(time_col).between(
        *(F.timestamp_seconds(F.lit(bound).cast("long")) for bound in bounds)
    )


def blocks_in_spans(spans: DataFrame) -> set[int]:
    """Collect the time blocks that overlap any span; the date range bounds the result size."""
    blocks = F.explode(F.sequence(block_of("first_ts"), block_of("last_ts")))
    return {row[0] for row in spans.select(blocks).distinct().collect()}


def filter_to_spans(
    series: DataFrame, spans: DataFrame, keys: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Filter each series to its span (at most one, inclusive), dropping series without a span."""
    in_span = F.col(time_col).between(F.col("first_ts"), F.col("last_ts"))
    return (
        series.join(spans, series_join_keys(keys))
        .filter(in_span)
        .select(*series.columns)
    )


def sample_hourly(
    readings: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per hour of each span, averaging the readings at exactly that timestamp.

    If given, ``partition_keys`` and ``ts`` determine the partitioning, so series that share those
    keys can be aggregated per hour without another shuffle.
    """
    grid = expand_hours(spans).select(*keys, "ts", F.lit(True).alias("_on_grid"))
    unioned = union_all([grid, readings.select(*keys, "ts", *values)])
    return (
        (
            repartition_for_compute(unioned, *partition_keys, "ts")
            if partition_keys
            else unioned
        )
        .groupBy(*keys, "ts")
        .agg(
            F.max("_on_grid").alias("_on_grid"),
            *(F.avg(name).alias(name) for name in values),
        )
        .filter("_on_grid")
        .drop("_on_grid")
    )
