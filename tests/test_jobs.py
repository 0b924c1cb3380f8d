"""Tests for batch job outputs, idempotency and recovery after interruption."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.cli import main
from gridcast.errors import RejectedInputError
from gridcast.jobs import lags, registry
from gridcast.jobs.output import OutputStore
from gridcast.jobs.prepare import DailyMatrices, prepare_matrices
from gridcast.models.forecaster import BoostedForecaster, ForecastProblem
from gridcast.models.settings import BoostSettings
from gridcast.operators.scoring import score
from gridcast.plans import prices
from gridcast.settings import WEATHER_VARIABLES, Holdout, PreparationSettings
from gridcast.sources.tables import InputTables
from tests.builders import (
    column,
    make_df,
    from_pandas,
    synthetic_examples,
    price_line,
    sorted_tuples,
    utc,
)
from tests.stops import Stopped, fail_before_write

PROBLEM = ForecastProblem(("signal", "patchy"), horizons=(0, 5))
FAST_SETTINGS = BoostSettings(n_trees=3, max_depth=2)
HEADER = "datetime_from;datetime_to;area;Upward;Downward\n"


def count_table_versions(output, *names):
    return [len(output.table(name).versions()) for name in names]


def make_price_file_row(file_id, fetched_at, *prices_at_midnight):
    lines = "".join(
        f"2024-09-01 0:00;;north;{price};{price}\n" for price in prices_at_midnight
    )
    return file_id, 1, utc(fetched_at), HEADER + lines


@pytest.fixture
def matrices(spark):
    examples_df = from_pandas(spark, synthetic_examples())
    key_cols = ["market_id", "origin"]
    targets_df = examples_df.select(*key_cols, "target_5", "target_0")
    return DailyMatrices(
        examples_df.select(*key_cols, *PROBLEM.features), targets_df, "planted"
    )


@pytest.fixture
def feeds(spark, tmp_path):
    """Provide a factory that writes inputs for one market, area and point and returns their path."""

    def write_tables(lines=(), files=(), dayahead=(), weather=()):
        tables = {
            "markets": [(1, date(2024, 8, 31), date(2024, 9, 1))],
            "market_areas": [("north", 1, "Z1" if dayahead else "Z 1+")],
            "weather_points": [(1, "north", 57, 24, None)],
            "weather_variables": zip(WEATHER_VARIABLES),
            "price_rows": lines,
            "price_files": files,
            "dayahead_docs": dayahead,
            "weather_docs": weather,
        }
        for name, rows in tables.items():
            make_df(spark, name, rows).write.parquet(f"{tmp_path}/feeds/{name}.parquet")
        return f"{tmp_path}/feeds"

    return write_tables


def test_cli_end_to_end_from_feeds_to_issued_forecasts(
    spark, awkward, tmp_path, capsys
):
    output = OutputStore(spark, tmp_path)
    fast_args = ["--horizons", "0", "7", "--boost", '{"n_trees": 2}']

    def run_cli(job, input_path, *options):
        main([job, "--input", input_path, "--output", output.folder, *options], spark)
        return capsys.readouterr().out

    with fail_before_write("forecasts"), pytest.raises(Stopped):
        run_cli("run", awkward, *fast_args)
    assert "yhat" in run_cli("run", awkward, *fast_args)
    run_cli("prepare", awkward, "--horizons", "0", "7", "--csv")
    assert count_table_versions(
        output, "area_weather", "daily_features", "targets_csv"
    ) == [1, 1, 1]
    assert ("zoneless", "count_mismatch") in sorted_tuples(
        output.read("quarantined_areas")
    )
    assert ("malformed",) in sorted_tuples(
        output.read("quarantined_weather_docs"), "reason"
    )

    grid_args = ["--grid", '{"max_depth": [1, 2]}', "--folds", "1", "--metrics", "mae"]
    assert "per_horizon" in run_cli("evaluate", output.folder, *fast_args, *grid_args)
    run_cli("train", output.folder, *fast_args)
    run_cli("issue", output.folder, "--models", output.path("models"))
    n_markets = output.read("daily_features").select("market_id").distinct().count()
    assert output.read("issued_forecasts").count() == 2 * n_markets


def test_cli_loads_csv_files_and_runs_queries(spark, awkward, tmp_path):
    (tmp_path / "prices.csv").write_text(
        make_price_file_row(0, "2024-09-02", "1 234,5")[-1]
    )
    output = OutputStore(spark, tmp_path / "output")
    main(["load-csv", "--input", f"{tmp_path}/*.csv", "--output", output.folder], spark)
    assert sorted_tuples(output.read("file_prices"), "price") == [(1234.5,)]
    query_args = [
        "query",
        "check_weights",
        "--input",
        awkward,
        "--output",
        output.folder,
    ]
    main(query_args, spark)
    assert "share" in output.read("check_weights").columns
    with pytest.raises(RejectedInputError):
        main([*query_args, "--strict"], spark)


def test_cli_trains_with_custom_lags_and_persists_query_outputs(spark, feeds, tmp_path):
    output = OutputStore(spark, tmp_path / "output")
    path_args = [
        "--input",
        feeds([price_line("2024-08-31 21:00", "5", "?")]),
        "--output",
        output.folder,
    ]
    main(["query", "clean_prices", *path_args], spark)
    assert sorted_tuples(output.read("quarantined_price_rows"), "reason") == [
        ("unreadable downward",)
    ]
    main(
        [
            "prepare",
            *path_args,
            "--price-lags",
            "3",
            "--price-windows",
            "--horizons",
            "0",
        ],
        spark,
    )
    assert column(output.read("daily_features"), "fe_bd_lag_3", "origin") == [None, 5]
    fast_args = ["--horizons", "0", "--boost", '{"n_trees": 1}']
    main(
        ["train", "--input", output.folder, "--output", output.folder, *fast_args],
        spark,
    )
    assert output.read("models").first().features[:2] == [
        "fe_bd_lag_3",
        "fe_bd_origin_hour",
    ]


def test_lag_selection_uses_only_training_period(spark):
    train_rows = [
        (1, utc("2024-08-01", hour), float(hour % 50 == 0)) for hour in range(700)
    ]
    holdout_rows = [
        (1, utc("2024-09-01", hour), 1000.0 * (hour % 2)) for hour in range(700)
    ]
    hourly_df = make_df(
        spark, "market_id bigint, ts timestamp, y double", train_rows + holdout_rows
    )
    scores = lags.score_lags(
        hourly_df, make_df(spark, "markets", [(1, date(2024, 8, 1), date(2024, 9, 30))])
    )
    assert lags.select_best_lags(scores, known=(100,), count=2) == [50, 150]


def test_forecast_with_chosen_lags_materialises_examples_once(
    spark, feeds, output, monkeypatch
):
    original_examples = DailyMatrices.examples
    calls = []
    monkeypatch.setattr(
        DailyMatrices,
        "examples",
        lambda *args: calls.append(args) or original_examples(*args),
    )
    lines = [
        price_line("2024-08-31 0:00", "5", "5"),
        price_line("2024-09-01 0:00", "7", "7"),
    ]
    tables = InputTables(spark, feeds(lines))
    preparation = PreparationSettings(horizons=(0,))
    forecasts_df = lags.forecast_with_chosen_lags(
        tables, output, 1, preparation, settings=FAST_SETTINGS
    )
    assert sorted_tuples(forecasts_df, "horizon", "actual", "yhat") == [(0, 7, 5)]
    assert len(calls) == 1


def test_best_version_is_promoted_and_rollback_restores_it(matrices, output):
    def compare_versions():
        versions = {"patchy": ("patchy",), "both": ("patchy", "signal")}
        return registry.compare_feeds(
            matrices, output, Holdout(), FAST_SETTINGS, PROBLEM, versions
        )

    with fail_before_write("promotions"), pytest.raises(Stopped):
        compare_versions()
    scores = sorted_tuples(
        compare_versions().where("horizon = 0"),
        "version",
        "n_fit",
        "n_valid",
        "n_test",
        "is_promoted",
    )
    assert scores == [("both", 360, 120, 120, True), ("patchy", 360, 120, 120, False)]
    assert count_table_versions(
        output, "versions/both", "model_versions", "promoted_forecasts"
    ) == [1, 2, 1]
    model_registry = registry.ModelRegistry(output)
    model_registry.promote("patchy")
    assert model_registry.load(model_registry.promoted()).features == ("patchy",)
    model_registry.roll_back()
    assert model_registry.promoted() == "both"


def test_model_registration_predicts_only_evaluated_examples(
    matrices, output, monkeypatch
):
    original_predict = BoostedForecaster.predict
    row_counts = []

    def spy_predict(forecaster, examples):
        row_counts.append(examples.count())
        return original_predict(forecaster, examples)

    monkeypatch.setattr(BoostedForecaster, "predict", spy_predict)
    scores_df = registry.compare_feeds(
        matrices, output, Holdout(), FAST_SETTINGS, PROBLEM, {"all": ("",)}
    )
    assert sorted_tuples(
        scores_df.where("horizon = 0"), "n_fit", "n_valid", "n_test"
    ) == [(360, 120, 120)]
    assert row_counts == [240, 120]
