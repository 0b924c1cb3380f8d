"""Queries that train models."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import forecast as jobs
from gridcast.jobs import lags, registry
from gridcast.jobs.output import OutputStore
from gridcast.jobs.prepare import DailyMatrices
from gridcast.models import adaptive, shapley, tuning, variants
from gridcast.models.forecaster import fit
from gridcast.models.mllib import fit_regressor
from gridcast.models.per_series import forecast_each_series
from gridcast.operators.scoring import forecast_column
from gridcast.operators.splits import held_out_rows, train_rows
from gridcast.settings import HORIZONS, MARKET, Holdout
from gridcast.sources.tables import InputTables


def forecast_default(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast all 24 horizons of each test day using boosted trees with default settings."""
    train, test = _load_train_test_split(spark, folder)
    return (
        fit(train)
        .predict(test)
        .select(*MARKET, "origin", *map(forecast_column, HORIZONS))
    )


def feature_importance(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Return the feature importances of each horizon's default model and export them as CSV."""
    train, _ = _load_train_test_split(spark, folder)
    forecaster = fit(train)
    jobs.export_importances(forecaster, output or OutputStore.scratch(spark), "default")
    return forecaster.importances(spark)


def tune_shared(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Rank ten candidates by validation error across all horizons; refit and save the best."""
    return _tuning_ranking(spark, folder, output, tuning.SHARED)


def tune_per_horizon(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Rank ten candidates by validation error per horizon; refit and save the best for each."""
    return _tuning_ranking(spark, folder, output, tuning.PER_HORIZON)


def forecast_holdout(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Run the full forecasting job and return train and test errors for both tuning strategies."""
    return jobs.evaluate_strategies(_create_tuning_run(spark, folder, output))


def forecast_tuned_ensemble(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Return the test forecasts of both tuning strategies and their ensemble mean."""
    run = _create_tuning_run(spark, folder, output)
    test = held_out_rows(run.examples(), run.holdout)
    return variants.ensemble_forecast(run.forecasters(), test).drop("valid_at")


def feeds_to_forecast(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the raw feeds to each market's test forecasts."""
    return jobs.forecast_from_feeds(
        InputTables(spark, folder), output or OutputStore.scratch(spark)
    )


def select_lags_and_forecast(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Add five price lags selected by autocorrelation; return the test forecasts and lag values."""
    return lags.forecast_with_chosen_lags(
        InputTables(spark, folder), output or OutputStore.scratch(spark)
    )


def register_and_promote_models(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Register a model version per feed combination; report errors and the promoted version."""
    return registry.compare_feeds(
        _load_matrices(spark, folder), output or OutputStore.scratch(spark)
    )


def forecast_from_saved_models(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Return each market's latest forecast, using saved and reloaded models."""
    matrices = _load_matrices(spark, folder)
    output = output or OutputStore.scratch(spark)
    loaded_models = jobs.train_models(matrices, output)
    forecasts = jobs.issue_forecasts(
        loaded_models, matrices.features, output, matrices.run
    )
    return forecasts.select(*MARKET, "horizon", "origin", "valid_at", "yhat")


def forecast_per_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return test forecasts from models trained separately for each market."""
    return forecast_each_series(_load_matrices(spark, folder).examples())


def rolling_retrain_backtest(
    spark: SparkSession, folder: str, output: OutputStore | None = None
) -> DataFrame:
    """Backtest over the test month with weekly retraining."""
    return jobs.backtest_retraining(
        _load_matrices(spark, folder), output or OutputStore.scratch(spark)
    )


def boosting_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return each horizon's learning curve up to early stopping."""
    train, _ = _load_train_test_split(spark, folder)
    return tuning.early_stopping_curves(train)


def adaptive_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trials of an adaptive hyperparameter search that prunes weak candidates early."""
    train, _ = _load_train_test_split(spark, folder)
    return adaptive.adaptive_search(train)


def forecast_asymmetric_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return test forecasts, penalizing overprediction three times as much as underprediction."""
    return variants.cautious_forecast(*_load_train_test_split(spark, folder)).drop(
        "valid_at"
    )


def forecast_log_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return test forecasts from models trained on log-transformed prices to dampen spikes."""
    return variants.log_scale_forecast(*_load_train_test_split(spark, folder)).drop(
        "valid_at"
    )


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return test forecasts with 80% prediction intervals, flagging actual prices outside them."""
    return variants.interval_forecast(*_load_train_test_split(spark, folder))


def forecast_shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-feature Shapley values for each test forecast of the default models."""
    train, test = _load_train_test_split(spark, folder)
    return shapley.explain(fit(train), test)


def ridge_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return train and test errors for MLlib ridge regression, a linear baseline for the trees."""
    examples = _load_matrices(spark, folder).examples()
    ridge = LinearRegression(regParam=1.0, solver="normal")
    return fit_regressor(train_rows(examples, Holdout()), ridge).evaluate(
        examples, by=["split"]
    )


def _load_matrices(spark: SparkSession, folder: str) -> DailyMatrices:
    return DailyMatrices.of(InputTables(spark, folder))


def _load_train_test_split(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    examples = _load_matrices(spark, folder).examples()
    return train_rows(examples, Holdout()), held_out_rows(examples, Holdout())


def _create_tuning_run(
    spark: SparkSession, folder: str, output: OutputStore | None
) -> jobs.TuningRun:
    return jobs.TuningRun(
        _load_matrices(spark, folder), output or OutputStore.scratch(spark)
    )


def _tuning_ranking(
    spark: SparkSession, folder: str, output: OutputStore | None, strategy: str
) -> DataFrame:
    run = _create_tuning_run(spark, folder, output)
    run.forecasters([strategy])
    return run.tuning().ranking(strategy)
