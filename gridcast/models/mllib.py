"""Per-horizon forecasting with any ``pyspark.ml`` regressor."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite
from gridcast.models.forecaster import Forecaster, ForecastProblem
from gridcast.operators.frames import run_concurrently, require_columns
from gridcast.operators.scoring import forecast_column, target_column
from gridcast.sources.storage import materialize

_FEATURES_COLUMN = "_features"


class RegressorForecaster(Forecaster):
    """One fitted regressor per horizon, with the training means used to impute null features."""

    def __init__(
        self, means: dict[str, float], models: dict[int, Transformer | None]
    ) -> None:
        self.means = means
        self.models = models
        self.horizons = tuple(models)

    def predict(self, examples: DataFrame) -> DataFrame:
        df = _assemble_features(examples, self.means)
        for horizon, model in self.models.items():
            if model is None:
                df = df.withColumn(forecast_column(horizon), F.lit(None).cast("double"))
            else:
                df = model.transform(df)
        return df.drop(_FEATURES_COLUMN)


def fit_regressor(
    examples: DataFrame,
    regressor: Estimator | Mapping[int, Estimator],
    problem: ForecastProblem = ForecastProblem(),
) -> RegressorForecaster:
    """Fit a model on each horizon's labelled examples, using a shared or per-horizon estimator.

    Supports ``GBTRegressor``, ``RandomForestRegressor``, ``LinearRegression`` and third-party
    estimators with the same column parameters. These reject nulls, so missing features are
    imputed with their training means.
    """
    label_cols = list(map(target_column, problem.horizons))
    require_columns(examples, [*problem.features, *label_cols], "the examples")
    summary = examples.agg(
        *(F.avg(finite(F.col(name))).alias(name) for name in problem.features),
        *(F.count(finite(F.col(name))).alias(name) for name in label_cols),
    ).first()
    means = {name: summary[name] or 0.0 for name in problem.features}
    train_df = materialize(
        _assemble_features(examples, means).select(_FEATURES_COLUMN, *label_cols),
        "vectors",
    )

    def fit_horizon(horizon: int) -> Transformer | None:
        label_col = target_column(horizon)
        prediction_col = forecast_column(horizon)
        if not summary[label_col]:
            return None
        estimator = (
            regressor if isinstance(regressor, Estimator) else regressor[horizon]
        )
        params = {
            "featuresCol": _FEATURES_COLUMN,
            "labelCol": label_col,
            "predictionCol": prediction_col,
        }
        labelled_df = train_df.filter(finite(F.col(label_col)).isNotNull())
        return estimator.fit(
            labelled_df,
            {estimator.getParam(name): column for name, column in params.items()},
        )

    fit_tasks = (partial(fit_horizon, horizon) for horizon in problem.horizons)
    models = run_concurrently(examples.sparkSession, *fit_tasks)
    return RegressorForecaster(means, dict(zip(problem.horizons, models)))


def _assemble_features(examples: DataFrame, means: Mapping[str, float]) -> DataFrame:
    require_columns(examples, means, "the features to forecast from")
    imputed = {
        f"_{name}": F.coalesce(finite(F.col(name)), F.lit(means[name]))
        for name in means
    }
    assembler = VectorAssembler(inputCols=list(imputed), outputCol=_FEATURES_COLUMN)
    return assembler.transform(examples.withColumns(imputed)).drop(*imputed)
