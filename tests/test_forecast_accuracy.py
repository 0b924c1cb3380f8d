"""Accuracy tests for the forecasting queries, using production settings and the holdout month."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from gridcast.jobs.output import OutputStore
from gridcast.queries.catalog import QUERIES, expected_sql
from tests.builders import midnight
from tests.oracle import run_sql

JOIN_KEYS = ["market_id", "origin", "horizon"]
TRAINING_QUERIES = (
    "adaptive_search",
    "select_lags_and_forecast",
    "register_and_promote_models",
    "rolling_retrain_backtest",
    "boosting_early_stop",
    "forecast_per_market",
    "forecast_default",
    "stream_daily_forecast",
    "forecast_from_saved_models",
    "forecast_intervals",
    "forecast_asymmetric_loss",
    "forecast_log_target",
    "feeds_to_forecast",
    "ridge_holdout_scores",
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    """Yield a query result getter. Queries run concurrently, as small training jobs mostly idle."""
    search_store = OutputStore(spark, tmp_path_factory.mktemp("search"))

    def run_query(name, *output):
        return QUERIES[name](spark, str(folder), *output).toArrow().to_pandas()

    def run_ensemble_with_cached_search():
        futures["forecast_holdout"].result()
        return run_query("forecast_tuned_ensemble", search_store)

    with ThreadPoolExecutor(6) as pool:
        futures = {
            "forecast_holdout": pool.submit(run_query, "forecast_holdout", search_store)
        }
        futures |= {name: pool.submit(run_query, name) for name in TRAINING_QUERIES}
        futures["forecast_tuned_ensemble"] = pool.submit(
            run_ensemble_with_cached_search
        )
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def labels(folder):
    targets = run_sql(expected_sql("target_cells"), folder).to_pandas()
    examples = run_sql(expected_sql("holdout_split"), folder).to_pandas()
    return targets.merge(examples).rename(columns={"actual": "label"})


@pytest.fixture(scope="module")
def train(labels):
    return labels[labels.split == "train"]


@pytest.fixture(scope="module")
def held_out(labels, train):
    df = labels[labels.split == "test"]
    return df.assign(train_mean=df.horizon.map(train.groupby("horizon").label.mean()))


def join_forecasts_with_labels(forecasts, held_out):
    df = held_out.merge(forecasts, on=JOIN_KEYS, validate="one_to_one")
    assert len(df) == len(held_out) == len(forecasts)
    return df


def relative_mae(df, forecast_col="yhat"):
    assert np.isfinite(df[forecast_col]).all()
    return (df[forecast_col] - df.label).abs().mean() / (
        df.train_mean - df.label
    ).abs().mean()


def to_long_format(wide_df):
    long_df = pd.wide_to_long(
        wide_df, "yhat_t", ["market_id", "origin"], "horizon"
    ).reset_index()
    return long_df.rename(columns={"yhat_t": "yhat"})


@pytest.fixture(scope="module")
def default_forecasts(run):
    return to_long_format(run("forecast_default"))


def test_default_forecast(default_forecasts, held_out):
    assert relative_mae(join_forecasts_with_labels(default_forecasts, held_out)) < 0.7


def test_streamed_and_issued_forecasts_use_same_models(run, default_forecasts):
    streamed = to_long_format(run("stream_daily_forecast"))
    assert (
        streamed.after_training == (streamed.origin >= midnight("2024-09-01"))
    ).all()
    issued = run("forecast_from_saved_models")
    latest_origins = streamed.groupby("market_id").origin.max()
    assert (
        len(issued) == 24 * len(latest_origins)
        and (issued.origin == issued.market_id.map(latest_origins)).all()
    )
    for forecasts in (default_forecasts, issued):
        assert len(forecasts.merge(streamed, on=[*JOIN_KEYS, "yhat"])) == len(forecasts)


def test_tuned_strategies_beat_baseline_and_ensemble_averages_them(run, held_out):
    df = join_forecasts_with_labels(run("forecast_tuned_ensemble"), held_out)
    np.testing.assert_allclose(df.yhat, (df.yhat_shared + df.yhat_per_horizon) / 2)
    assert (
        max(relative_mae(df, name) for name in ("yhat_shared", "yhat_per_horizon"))
        < 0.7
    )


def test_both_strategies_beat_baseline_on_holdout(run, labels, held_out):
    scores = run("forecast_holdout").set_index(["strategy", "split", "horizon"])
    scores = scores.sort_index()
    assert len(scores) == 96 and (scores.mae <= scores.rmse).all()
    for strategy in ("shared", "per_horizon"):
        assert list(scores.n[strategy]) == list(
            labels.groupby(["split", "horizon"]).label.count()
        )
        baseline_mae = (held_out.train_mean - held_out.label).abs().mean()
        assert scores.mae[strategy, "test"].mean() < 0.7 * baseline_mae


def test_adaptive_search_selects_best_unpruned_trial(run, train):
    trials = run("adaptive_search")
    (best_trial,) = trials[trials.is_best].itertuples()
    assert list(trials["round"].value_counts()) == [4, 4, 4] and trials.is_dropped.any()
    assert (trials.n_folds == np.where(trials.is_dropped, 1, 3)).all()
    assert best_trial.cv_mae == trials.cv_mae[~trials.is_dropped].min()
    assert best_trial.cv_mae < 0.7 * (train.label - train.label.mean()).abs().mean()


def test_all_feed_combinations_beat_baseline_and_best_is_promoted(run, held_out):
    versions = run("register_and_promote_models").groupby("version").mean()
    assert list(versions.n_features) == [56, 12, 21, 47]
    assert list(versions.index[versions.is_promoted > 0]) == [
        versions.valid_mae.idxmin()
    ]
    assert (
        versions.test_mae < 0.7 * (held_out.train_mean - held_out.label).abs().mean()
    ).all()


def test_ridge_regression(run, held_out):
    scores = run("ridge_holdout_scores").query("split == 'test'").sort_values("horizon")
    assert list(scores.n) == list(held_out.groupby("horizon").label.count())
    assert scores.mae.mean() < 0.7 * (held_out.train_mean - held_out.label).abs().mean()


def test_log_target(run, held_out):
    df = join_forecasts_with_labels(run("forecast_log_target"), held_out)
    np.testing.assert_allclose(
        df.actual_z, np.sign(df.label) * np.log1p(df.label.abs())
    )
    assert relative_mae(df) < 0.7


def test_asymmetric_loss(run, held_out, train):
    df = join_forecasts_with_labels(run("forecast_asymmetric_loss"), held_out).dropna(
        subset="label"
    )

    def asymmetric_loss(forecast):
        return np.maximum(3 * (forecast - df.label), df.label - forecast)

    lower_quartile = df.horizon.map(train.groupby("horizon").label.quantile(0.25))
    np.testing.assert_allclose(df.loss, asymmetric_loss(df.yhat))
    assert 0.10 < (df.yhat > df.label).mean() < 0.42
    assert df.loss.mean() < 0.8 * asymmetric_loss(lower_quartile).mean()


def test_prediction_intervals(run, held_out, train):
    df = join_forecasts_with_labels(run("forecast_intervals"), held_out)
    assert ((df.low <= df.yhat) & (df.yhat <= df.high)).all()
    assert (df.is_outside.isna() == df.label.isna()).all()
    assert 0.05 < df.is_outside.mean() < 0.40
    labels_by_horizon = train.groupby("horizon").label
    baseline_width = (
        labels_by_horizon.quantile(0.9) - labels_by_horizon.quantile(0.1)
    ).mean()
    assert (df.high - df.low).mean() < 0.8 * baseline_width


def test_models_per_market(run, held_out, train):
    market_stats = train.groupby(["market_id", "horizon"]).label.agg(
        train_mean="mean", n="count"
    )
    df = join_forecasts_with_labels(
        run("forecast_per_market"), held_out.drop(columns="train_mean")
    )
    df = df.merge(market_stats.reset_index(), how="left")
    assert (df.n_train == df.n.fillna(0)).all()
    assert relative_mae(df[df.n_train >= 300]) < 1.1


def test_weekly_retraining(run, held_out, labels):
    df = join_forecasts_with_labels(run("rolling_retrain_backtest"), held_out)
    assert relative_mae(df) < 0.7
    assert (df.origin - df.trained_at).dt.days.between(0, 6).all()
    for days in range(0, 30, 7):
        train_start = midnight("2023-09-01", days)
        trained_at = midnight("2024-09-01", days)
        train_df = labels[
            labels.origin.between(train_start, trained_at, inclusive="left")
        ]
        week_df = df[df.trained_at == trained_at]
        assert len(week_df) > 0
        assert (
            week_df.n_train
            == week_df.horizon.map(train_df.groupby("horizon").label.count())
        ).all()


def test_learning_curves(run):
    curves = run("boosting_early_stop").sort_values("n_trees").groupby("horizon")
    assert curves.ngroups == 24
    for _, curve in curves:
        best_n_trees = curve.n_trees[curve.valid_mae.idxmin()]
        assert list(curve.n_trees) == list(range(1, min(best_n_trees + 10, 100) + 1))
        assert list(curve.n_trees[curve.is_best]) == [best_n_trees]
        assert curve.fit_mse.iloc[-1] < curve.fit_mse.iloc[0]
