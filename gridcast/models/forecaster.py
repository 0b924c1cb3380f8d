"""Training, prediction, evaluation and persistence for per-horizon forecast models."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.features import FEATURES
from gridcast.models.arrays import from_matrix, to_matrix, to_double_array
from gridcast.models.settings import BoostSettings
from gridcast.models.training import BLOCK_ROWS, ModelSpec, train
from gridcast.models.trees import Booster, predict_all
from gridcast.operators.frames import require_columns
from gridcast.operators.scoring import (
    unpivot_horizons,
    forecast_column,
    score,
    target_column,
)
from gridcast.settings import HORIZONS, MARKET
from gridcast.sources.versioned import VersionedTable

HorizonSettings = BoostSettings | Mapping[int, BoostSettings]

_SAVED_MODEL_SCHEMA = pa.schema(
    {
        "horizon": pa.int32(),
        "features": pa.list_(pa.string()),
        "settings": pa.string(),
        "n_train": pa.int64(),
        "booster": pa.binary(),
    }
)


@dataclass(frozen=True)
class ForecastProblem:
    """The features and horizons to train on, for a table with one row per ``keys`` and ``origin``.

    Label columns are named ``target_<horizon>``. ``block_rows`` is the approximate maximum number
    of rows per task.
    """

    features: tuple[str, ...] = FEATURES
    horizons: tuple[int, ...] = HORIZONS
    keys: tuple[str, ...] = MARKET
    block_rows: int = BLOCK_ROWS

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, "origin"]


class Forecaster(ABC):
    """Base class for models that add a ``yhat_t<horizon>`` column for each horizon."""

    horizons: tuple[int, ...]

    @abstractmethod
    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the examples with forecast columns added."""

    def timeline(
        self, examples: DataFrame, id_cols: Sequence[str] = MARKET
    ) -> DataFrame:
        """Return ``actual`` and ``yhat``, with one row per labelled example and horizon."""
        return unpivot_horizons(self.predict(examples), id_cols, self.horizons)

    def evaluate(
        self,
        examples: DataFrame,
        metrics: str | Sequence[str] | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute error metrics on labelled examples, grouped by horizon and the ``by`` columns."""
        return score(self.timeline(examples, by), [*by, "horizon"], metrics)


@dataclass(frozen=True)
class HorizonModel:
    """One horizon's booster (``None`` without labelled rows) and its training metadata."""

    settings: BoostSettings
    n_train: int
    booster: Booster | None


class BoostedForecaster(Forecaster):
    """Boosted trees for each horizon. Model size depends on the settings, not on the data."""

    def __init__(
        self, features: Sequence[str], models: Mapping[int, HorizonModel]
    ) -> None:
        self.features = tuple(features)
        self.models = dict(models)
        self.horizons = tuple(models)
        self.boosters = [model.booster for model in models.values()]

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add forecasts to a batch or streaming DataFrame without a shuffle.

        Feature columns are resolved by name and may contain nulls.
        """
        require_columns(examples, self.features, "the features to forecast from")
        boosters = self.boosters

        @F.arrow_udf("array<double>")
        def forecast(vectors: pa.Array) -> pa.Array:
            return from_matrix(predict_all(boosters, to_matrix(vectors)))

        # Mark the UDF nondeterministic so Catalyst evaluates it once per row, not per reference.
        forecasts = forecast.asNondeterministic()(to_double_array(self.features))
        columns = {
            forecast_column(h): F.col("_yhat")[i] for i, h in enumerate(self.horizons)
        }
        return (
            examples.withColumn("_yhat", forecasts).withColumns(columns).drop("_yhat")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return gain-based feature importances for each horizon.

        ``importance`` is the fraction of total gain; ``scaled`` is relative to the top feature.
        """
        zero_gains = np.zeros(len(self.features))
        gains = [
            booster.gain_by_feature() if booster else zero_gains
            for booster in self.boosters
        ]
        data = {
            "horizon": np.repeat(np.array(self.horizons, np.int32), len(self.features)),
            "feature": self.features * len(self.horizons),
            "gain": np.concatenate(gains),
        }
        window = Window.partitionBy("horizon")
        importance = F.coalesce(
            F.try_divide("gain", F.sum("gain").over(window)), F.lit(0.0)
        )
        scaled = F.try_divide("gain", F.max("gain").over(window))
        return spark.createDataFrame(pa.table(data)).select(
            "horizon", "feature", importance.alias("importance"), scaled.alias("scaled")
        )

    def save(self, table: VersionedTable, label: str = "models") -> None:
        """Overwrite the table with the models, their feature names and their settings."""
        rows = [
            {
                "horizon": horizon,
                "features": self.features,
                "settings": json.dumps(asdict(model.settings)),
                "n_train": model.n_train,
                "booster": model.booster and model.booster.to_bytes(),
            }
            for horizon, model in self.models.items()
        ]
        models_df = table.spark.createDataFrame(
            pa.Table.from_pylist(rows, _SAVED_MODEL_SCHEMA)
        )
        table.replace(models_df.coalesce(1), label)

    @classmethod
    def load(cls, table: VersionedTable) -> BoostedForecaster:
        """Load a forecaster from a table written by :meth:`save`, with one row per horizon."""
        rows = sorted(table.read().collect(), key=lambda row: row.horizon)
        models = {
            row.horizon: _deserialize_horizon_model(
                BoostSettings(**json.loads(row.settings)), row.n_train, row.booster
            )
            for row in rows
        }
        return cls(rows[0].features, models)


def fit(
    examples: DataFrame,
    settings: HorizonSettings = BoostSettings(),
    problem: ForecastProblem = ForecastProblem(),
) -> BoostedForecaster:
    """Fit one global model per horizon across all series, with shared or per-horizon settings.

    Horizons missing from a settings mapping use the defaults.
    """
    return fit_strategies(examples, {"only": settings}, problem)["only"]


def fit_strategies(
    examples: DataFrame,
    strategies: Mapping[str, HorizonSettings],
    problem: ForecastProblem = ForecastProblem(),
    filters: Mapping[str, Column] | None = None,
) -> dict[str, BoostedForecaster]:
    """Fit several forecasters in shared passes over the data, deduplicating identical models.

    If ``filters`` is given, each strategy trains only on the examples that match its filter.
    """
    views = [F.when(filters[name], False) for name in strategies] if filters else []
    strategy_specs = {
        name: {
            h: ModelSpec(
                target_column(h),
                _get_horizon_settings(h, settings),
                view if filters else 0,
            )
            for h in problem.horizons
        }
        for view, (name, settings) in enumerate(strategies.items())
    }
    specs = list(
        dict.fromkeys(
            spec
            for by_horizon in strategy_specs.values()
            for spec in by_horizon.values()
        )
    )
    results_df = train(
        examples, problem.features, specs, problem.row_key, views, problem.block_rows
    )
    models = {
        specs[row.model]: _deserialize_horizon_model(
            specs[row.model].settings, row.n_rows, row.booster
        )
        for row in results_df.select("model", "n_rows", "booster").collect()
    }
    return {
        name: BoostedForecaster(
            problem.features, {h: models[spec] for h, spec in by_horizon.items()}
        )
        for name, by_horizon in strategy_specs.items()
    }


def _get_horizon_settings(horizon: int, settings: HorizonSettings) -> BoostSettings:
    return (
        settings
        if isinstance(settings, BoostSettings)
        else settings.get(horizon, BoostSettings())
    )


def _deserialize_horizon_model(
    settings: BoostSettings, n_train: int, booster: bytes | None
) -> HorizonModel:
    return HorizonModel(
        settings, n_train, Booster.from_bytes(booster) if booster else None
    )
