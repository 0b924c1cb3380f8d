"""Seasonal naive price baselines for benchmarking models, and forecast error breakdowns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.scoring import (
    unpivot_horizons,
    forecast_column,
    score,
    target_column,
)
from gridcast.operators.splits import VALIDATE, Fold, with_folds
from gridcast.settings import HORIZONS, MARKET, MARKET_ZONE


def filter_with_lookback(
    targets: DataFrame, start: datetime, end: datetime, days_back: int
) -> DataFrame:
    """Filter targets to a period plus its lookback, using literal bounds for predicate pushdown."""
    dst_margin = timedelta(hours=2)
    return targets.filter(
        F.col("origin").between(start - timedelta(days_back) - dst_margin, end)
    )


def with_seasonal_naive_forecast(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Add forecast columns holding the targets from ``days_back`` local days before each row."""
    forecast_cols = [
        F.col(target_column(h)).alias(forecast_column(h)) for h in horizons
    ]
    lookup_df = targets.select(
        *keys, F.col("origin").alias("_copied_from"), *forecast_cols
    )
    source_origin = clock.add_local_days("origin", -F.col("days_back"), tz)
    joined = df.withColumn("_copied_from", source_origin).join(
        lookup_df, [*keys, "_copied_from"], "left"
    )
    return joined.drop("_copied_from")


def previous_day_forecast(
    targets: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return ``actual``, the previous day's price as ``yhat``, and error per origin and horizon."""
    wide_df = with_seasonal_naive_forecast(
        targets.withColumn("days_back", F.lit(1)), targets, keys, tz, horizons
    )
    return unpivot_horizons(wide_df, keys, horizons).withColumn(
        "error", F.col("yhat") - F.col("actual")
    )


def select_baseline_lag(
    train_df: DataFrame,
    targets: DataFrame,
    folds: Sequence[Fold],
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    horizons: Sequence[int] = HORIZONS,
    max_days_back: int = 7,
) -> DataFrame:
    """Compute cross-validated MAE per horizon and ``days_back``; flag each horizon's best lag."""
    candidate_lags = F.explode(F.sequence(F.lit(1), F.lit(max_days_back))).alias(
        "days_back"
    )
    validation_df = (
        with_folds(train_df, folds)
        .filter(F.col("role") == VALIDATE)
        .select("*", candidate_lags)
    )
    forecasts = with_seasonal_naive_forecast(validation_df, targets, keys, tz, horizons)
    trial_keys = ["horizon", "days_back"]
    scores = score(
        unpivot_horizons(forecasts, ["fold", "days_back"], horizons),
        [*trial_keys, "fold"],
        "mae",
    )

    horizons_df = train_df.sparkSession.range(1).select(
        F.explode(F.lit(list(horizons))).alias("horizon")
    )
    rank_window = Window.partitionBy("horizon").orderBy(
        F.round("cv_mae", 6).asc_nulls_last(), "days_back"
    )
    return (
        horizons_df.select("horizon", candidate_lags)
        .join(scores, trial_keys, "left")
        .groupBy(*trial_keys)
        .agg(F.count("mae").cast("int").alias("n_folds"), F.avg("mae").alias("cv_mae"))
        .withColumn(
            "is_best",
            (F.row_number().over(rank_window) == 1) & F.col("cv_mae").isNotNull(),
        )
    )


def errors_by_time_slot(
    forecasts: DataFrame, keys: Sequence[str] = MARKET, tz: str = MARKET_ZONE
) -> DataFrame:
    """Score each series by local weekday and hour, including MAE relative to its overall MAE."""
    slot_cols = [
        clock.local_weekday("valid_at", tz).alias("dow"),
        clock.local_hour("valid_at", tz).alias("local_hour"),
    ]
    scores = score(
        forecasts.dropna(subset=["actual", "yhat"]),
        [*keys, *slot_cols],
        ["mae", "bias"],
    )
    window = Window.partitionBy(*keys)
    overall_mae = F.sum(F.col("n") * F.col("mae")).over(window) / F.sum("n").over(
        window
    )
    return scores.withColumn("relative_mae", F.try_divide("mae", overall_mae))


def errors_by_grain(
    forecasts: DataFrame,
    keys: Sequence[str] = MARKET,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute error metrics per series for hourly values and for the means of complete days."""
    hourly_pair = F.struct(F.lit("hourly").alias("grain"), "actual", "yhat")
    means = (F.avg(name).alias(name) for name in ("actual", "yhat"))
    daily_pair = F.when(
        F.count("*") == len(horizons), F.struct(F.lit("daily").alias("grain"), *means)
    )
    # Compute both grains in one pass. The arrays stay small: an origin has one pair per horizon.
    pairs = (
        forecasts.dropna(subset=["actual", "yhat"])
        .groupBy(*keys, "origin")
        .agg(
            F.array_compact(
                F.array_append(F.collect_list(hourly_pair), daily_pair)
            ).alias("pairs")
        )
        .select(*keys, F.inline("pairs"))
    )
    return score(pairs, [*keys, "grain"], ["mae", "rmse", "mape"])
