"""Pair forecasts with actuals and compute error metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.frames import require_columns, unpivot_columns

TARGET_PREFIX = "target_"
FORECAST_PREFIX = "yhat_t"

METRICS = ("mae", "mse", "rmse", "bias", "mape")
DEFAULT_METRICS = ("mae", "mse", "rmse")
_MIN_MAPE_DENOMINATOR = 1e-6


def target_column(horizon: int) -> str:
    """Return the target column name for ``horizon`` hours after the origin."""
    return f"{TARGET_PREFIX}{horizon}"


def forecast_column(horizon: int) -> str:
    """Return the forecast column name for ``horizon`` hours after the origin."""
    return f"{FORECAST_PREFIX}{horizon}"


def unpivot_horizons(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    horizons: Sequence[int],
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot per-horizon columns into rows with ``origin``, ``horizon`` and ``valid_at``.

    ``prefixes`` maps each output column to its source column prefix, by default ``actual`` to the
    targets and ``yhat`` to the forecasts. Columns are matched by name, not by position.
    """
    prefixes = prefixes or {"actual": TARGET_PREFIX, "yhat": FORECAST_PREFIX}
    column_map = {
        h: {name: f"{prefix}{h}" for name, prefix in prefixes.items()} for h in horizons
    }
    require_columns(
        wide_df,
        [name for cols in column_map.values() for name in cols.values()],
        "the forecasts",
    )
    valid_at = clock.add_hours("origin", F.col("horizon")).alias("valid_at")
    long_df = unpivot_columns(wide_df, [*id_cols, "origin"], "horizon", column_map)
    return long_df.select(*id_cols, "origin", "horizon", valid_at, *prefixes)


def resolve_metric_names(metrics: str | Sequence[str] | None) -> tuple[str, ...]:
    """Normalize metric names to a tuple, using defaults if none are given; reject unknown names."""
    names = (
        (metrics,) if isinstance(metrics, str) else tuple(metrics or DEFAULT_METRICS)
    )
    unknown = [name for name in names if name not in METRICS]
    if unknown:
        raise ValueError(f"Unknown metrics {unknown}; choose from {METRICS}")
    return names


def score(
    forecasts: DataFrame,
    group_cols: Sequence[str | Column],
    metrics: str | Sequence[str] | None = None,
) -> DataFrame:
    """Compute error metrics per group over the ``n`` rows with both ``actual`` and ``yhat``.

    Positive ``bias`` means forecasts are too high. ``mape`` excludes near-zero actuals.
    """
    error = F.col("yhat") - F.col("actual")
    abs_actual = F.abs("actual")
    aggregates = {
        "mae": F.avg(F.abs(error)),
        "mse": F.avg(error * error),
        "rmse": F.sqrt(F.avg(error * error)),
        "bias": F.avg(error),
        "mape": 100
        * F.avg(F.when(abs_actual > _MIN_MAPE_DENOMINATOR, F.abs(error) / abs_actual)),
    }
    metric_exprs = [
        aggregates[name].alias(name) for name in resolve_metric_names(metrics)
    ]
    return forecasts.groupBy(*group_cols).agg(F.count(error).alias("n"), *metric_exprs)
