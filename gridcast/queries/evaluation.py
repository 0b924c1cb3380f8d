"""Model-free queries on the daily matrices: splits, baselines, errors and feature screening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.features import FEATURES, TARGETS
from gridcast.operators import splits
from gridcast.operators.scoring import score
from gridcast.plans import baselines, profiles
from gridcast.plans.examples import (
    clean_matrix,
    count_non_null,
    join_features_and_targets,
)
from gridcast.settings import MARKET, Holdout
from gridcast.sources.tables import InputTables


def holdout_split(
    spark: SparkSession, folder: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return the training-year and test-month examples with non-null feature and label counts."""
    return splits.with_split(_load_examples(spark, folder), holdout).select(
        *MARKET,
        "origin",
        "split",
        count_non_null(FEATURES).alias("n_features"),
        count_non_null(TARGETS).alias("n_labels"),
    )


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training example's role in three expanding-window cross-validation folds."""
    train = _load_train_examples(spark, folder)
    folds = splits.expanding_folds(train)
    return splits.with_folds(train, folds).select("fold", *MARKET, "origin", "role")


def baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each actual price with the previous day's price as a naive baseline forecast."""
    return baselines.previous_day_forecast(_load_targets(spark, folder))


def horizon_scores(
    spark: SparkSession, folder: str, metrics: str | Sequence[str] | None = None
) -> DataFrame:
    """Compute baseline error metrics per market, split and horizon."""
    holdout = Holdout()
    targets = baselines.filter_with_lookback(
        _load_targets(spark, folder), holdout.train_bounds[0], holdout.test_bounds[1], 1
    )
    forecasts = splits.with_split(baselines.previous_day_forecast(targets), holdout)
    return score(forecasts, [*MARKET, "split", "horizon"], metrics)


def baseline_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best baseline lag, from one to seven days, for each horizon."""
    train = _load_train_examples(spark, folder)
    folds = splits.expanding_folds(train)
    targets = baselines.filter_with_lookback(
        _load_targets(spark, folder), *Holdout().train_bounds, days_back=7
    )
    return baselines.select_baseline_lag(train, targets, folds, max_days_back=7)


def error_by_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline errors by weekday and hour of day."""
    return baselines.errors_by_time_slot(baseline_forecast(spark, folder))


def daily_vs_hourly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare baseline errors on hourly prices and on daily means."""
    return baselines.errors_by_grain(baseline_forecast(spark, folder))


def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's correlation with each horizon's target over the training year."""
    return profiles.target_correlations(_load_train_examples(spark, folder), FEATURES)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between the training year and the test month."""
    return profiles.feature_drift(
        splits.with_split(_load_examples(spark, folder), Holdout()), FEATURES
    )


def _load_targets(spark: SparkSession, folder: str) -> DataFrame:
    return clean_matrix(InputTables(spark, folder)["daily_targets"])


def _load_examples(spark: SparkSession, folder: str) -> DataFrame:
    tables = InputTables(spark, folder)
    return join_features_and_targets(tables["daily_features"], tables["daily_targets"])


def _load_train_examples(spark: SparkSession, folder: str) -> DataFrame:
    return splits.train_rows(_load_examples(spark, folder), Holdout())
