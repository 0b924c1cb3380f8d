"""Profiling statistics for selecting lags, features and thresholds, and for monitoring drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.functions.measures import correlation
from gridcast.operators.frames import evaluate_once, union_all
from gridcast.operators.grid import BLOCK, align_to_grid, hourly_grid
from gridcast.operators.scoring import target_column
from gridcast.operators.splits import TEST, TRAIN
from gridcast.operators.windows import is_original_row, partition_with_overlap
from gridcast.plans.prices import DIRECTIONS, unpivot_price_values
from gridcast.settings import HORIZONS, MARKET, MARKET_ZONE

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MIN_STDDEV = 1e-9


def anomalous_days(
    series: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the complete days whose daily mean has an absolute z-score above ``threshold``."""
    daily_means = series.groupBy(
        *keys, clock.local_date("ts", tz).alias("local_date")
    ).agg(
        *(
            F.when(F.count(name) == F.count("*"), F.avg(name)).alias(name)
            for name in columns
        )
    )
    # Each window partition holds only one row per date.
    window = Window.partitionBy(*keys, "series")
    mean = F.avg("day_mean").over(window)
    stddev = F.stddev_pop("day_mean").over(window)
    z_score = F.when(stddev >= _MIN_STDDEV, (F.col("day_mean") - mean) / stddev)
    return (
        daily_means.unpivot([*keys, "local_date"], list(columns), "series", "day_mean")
        .filter(F.col("day_mean").isNotNull())
        .withColumns({"z": z_score, "n_days": F.count("*").over(window)})
        .filter(F.abs(F.round("z", 6)) > threshold)
        .select(*keys, "series", "local_date", "day_mean", "z", "n_days")
    )


def autocorrelation(
    hours: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    max_lag: int = 168,
) -> DataFrame:
    """Compute the autocorrelation of the observed ``y`` per series and ``lag_hours``.

    Each time block is collected into an array, where lagged values are looked up by index.
    """
    dense = align_to_grid(
        hourly_grid(windows, keys, tz), [hours.select(*keys, "ts", "y")], keys
    )
    entry = F.struct("ts", "y", F.when(is_original_row(), F.col("y")).alias("own"))
    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_hours")
    lagged_value = F.get("values", F.col("position") - F.col("lag_hours"))
    correlations = (
        partition_with_overlap(dense, keys, back=max_lag, ahead=0)
        .groupBy(*keys, BLOCK)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .transform(evaluate_once, values=F.col("entries.y"))
        .select(*keys, "values", F.posexplode("entries.own").alias("position", "y"))
        .select("*", lags)
        .select(*keys, "lag_hours", "y", lagged_value.alias("earlier"))
        .filter(F.col("y").isNotNull() & F.col("earlier").isNotNull())
        .groupBy(*keys, "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("y", "earlier").alias("correlation"),
        )
    )
    series_lags = windows.select(*keys, lags)
    return series_lags.join(correlations, [*keys, "lag_hours"], "left").fillna(
        0, ["n_pairs"]
    )


def target_correlations(
    examples: DataFrame, features: Sequence[str], horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Correlate each feature with each horizon's target, using examples where both are present."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    labels = F.array(*map(target_column, horizons))
    # Grouping by index is cheaper than by name, so names are joined back at the end.
    correlations = (
        examples.select(*features, F.posexplode(labels).alias("h", "label"))
        .select("h", "label", F.posexplode(values).alias("f", "value"))
        .dropna()
        .groupBy("f", "h")
        .agg(
            F.count("*").alias("n"), correlation("value", "label").alias("correlation")
        )
    )
    feature_horizons = (
        examples.sparkSession.range(1)
        .select(F.posexplode(F.lit(list(features))).alias("f", "feature"))
        .select("*", F.posexplode(F.lit(list(horizons))).alias("h", "horizon"))
    )
    return (
        feature_horizons.join(correlations, ["f", "h"], "left")
        .fillna(0, ["n"])
        .drop("f", "h")
    )


def feature_drift(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null rate, mean and standard deviation per ``split``.

    ``shift`` is the test mean minus the train mean, divided by the train standard deviation.
    """
    values = [F.col(name).cast("double").alias(name) for name in features]
    unpivoted = examples.select("split", *values).unpivot(
        "split", list(features), "feature", "value"
    )
    # Placeholder rows with no split keep every feature in the output, even with no examples.
    placeholders = examples.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    value = F.col("value")
    statistics = {
        "null_share": (F.avg, value.isNull().cast("double")),
        "mean": (F.avg, value),
        "std": (F.stddev_pop, value),
    }
    aggregates = [
        agg_func(F.when(F.col("split") == split, expr)).alias(f"{split}_{name}")
        for name, (agg_func, expr) in statistics.items()
        for split in (TRAIN, TEST)
    ]
    train_std = F.col("train_std")
    shift = (F.col("test_mean") - F.col("train_mean")) / train_std
    feature_stats = (
        union_all([unpivoted, placeholders]).groupBy("feature").agg(*aggregates)
    )
    return feature_stats.withColumn("shift", F.when(train_std >= _MIN_STDDEV, shift))


def pooled_hourly_median(prices: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the approximate median and exact range per hour across all series.

    The median's relative rank error is at most ``1 / accuracy``.
    """
    return (
        unpivot_price_values(prices, [])
        .groupBy("ts")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.percentile_approx("value", 0.5, accuracy).alias("y"),
        )
    )


def monthly_quantiles(
    prices: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate price quantiles per series, local month and direction.

    The relative rank error is at most ``1 / accuracy``.
    """
    month = F.trunc(clock.local_date("ts", tz), "month").alias("month_start")
    group_keys = [*keys, "month_start", "direction"]
    monthly_stats = (
        prices.select(*keys, month, *DIRECTIONS)
        .unpivot([*keys, "month_start"], list(DIRECTIONS), "direction", "value")
        .dropna()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return monthly_stats.select(*group_keys, "n", *quantile_columns)


def monthly_volume(
    lines: DataFrame, keys: Sequence[str] = MARKET, relative_error: float = 0.01
) -> DataFrame:
    """Count raw lines and estimate distinct intervals per series and UTC month of arrival.

    The estimate uses a HyperLogLog++ sketch, so duplicates and row order do not affect it.
    """
    month = F.trunc(clock.local_date("received_at", "UTC"), "month").alias(
        "month_start"
    )
    has_interval_key = F.col("area").isNotNull() & F.col("datetime_from").isNotNull()
    interval_hash = F.when(has_interval_key, F.xxhash64("area", "datetime_from"))
    return lines.groupBy(*keys, month).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(interval_hash, relative_error).alias("n_intervals"),
    )
