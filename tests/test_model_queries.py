"""Tests for the tuning and explainability queries with production settings on edge-case tables."""

import shutil

import numpy as np
import pandas as pd
import pytest

from gridcast.features import FEATURES
from gridcast.models.settings import DEFAULT_GRID
from gridcast.operators.frames import run_concurrently
from gridcast.queries.catalog import QUERIES
from tests.builders import midnight
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def run(spark, awkward):
    """Return a function that runs two queries concurrently; the second may read other tables."""

    def run_query_pair(first_query, second_query, second_dir=awkward):
        return run_concurrently(
            spark,
            lambda: QUERIES[first_query](spark, awkward).toArrow(),
            lambda: QUERIES[second_query](spark, second_dir).toArrow(),
        )

    return run_query_pair


@pytest.fixture(scope="module")
def other_test_month(awkward, tmp_path_factory):
    """Copy the input tables, perturbing features and prices from the test month onward."""
    tables_dir = shutil.copytree(awkward, tmp_path_factory.mktemp("other") / "tables")
    for path in tables_dir.glob("daily_*.parquet"):
        matrix = pd.read_parquet(path)
        in_test_period = matrix.origin >= midnight("2024-09-01")
        matrix.loc[in_test_period, matrix.select_dtypes("float").columns] *= -50
        matrix.to_parquet(path)
    return str(tables_dir)


def test_holdout_month_does_not_leak_into_models(run, other_test_month):
    importances, perturbed = run(
        "feature_importance", "feature_importance", other_test_month
    )
    assert len(importances) == 24 * len(FEATURES)
    assert_same_rows(importances, perturbed)


def test_tuning_strategies_rank_same_cv_scores_regardless_of_holdout(
    run, other_test_month
):
    shared, per_horizon = run("tune_shared", "tune_per_horizon", other_test_month)
    shared = shared.to_pandas().set_index("candidate").sort_index()
    per_horizon = per_horizon.to_pandas()
    assert (
        len(per_horizon) == 240
        and len(shared[list(DEFAULT_GRID)].drop_duplicates()) == 10
    )
    np.testing.assert_allclose(
        shared.cv_mae, per_horizon.groupby("candidate").cv_mae.mean()
    )
    assert list(shared.index[shared.is_best]) == [shared.cv_mae.idxmin()]
    assert set(per_horizon.index[per_horizon.is_best]) == set(
        per_horizon.groupby("horizon").cv_mae.idxmin()
    )


def test_shapley_values_sum_to_default_forecasts(run):
    results = run("forecast_shapley_values", "forecast_default")
    shapley_values, forecasts = (result.to_pandas() for result in results)
    by_forecast = shapley_values.groupby(["market_id", "origin", "horizon"])
    assert (by_forecast.size() == len(FEATURES)).all()
    reconstructed = (
        by_forecast.base_value.first() + by_forecast.contribution.sum()
    ).unstack()
    forecasts = forecasts.set_index(["market_id", "origin"]).sort_index()
    np.testing.assert_allclose(reconstructed, forecasts, equal_nan=False)
