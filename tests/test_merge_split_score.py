"""Tests for merge validation, time-series splits and error metrics."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridcast.errors import MergeError, MissingColumnError
from gridcast.operators import splits
from gridcast.operators.merge import key_report, merge_many
from gridcast.operators.scoring import unpivot_horizons, score
from gridcast.settings import Holdout, years_before
from tests.builders import make_df, midnight, sorted_tuples, utc


def make_input_dfs(spark, *key_lists):
    return [
        make_df(spark, f"k int, v{n} int", [(k, n) for k in keys])
        for n, keys in enumerate(key_lists)
    ]


@pytest.mark.parametrize(
    "how, keys",
    [("left", [1, 2]), ("inner", [2]), ("right", [2, 4]), ("outer", [1, 2, 3, 4])],
)
def test_merge_join_types(spark, how, keys):
    merged_df = merge_many(make_input_dfs(spark, [1, 2], [2, 3], [2, 4]), ["k"], how)
    assert merged_df.columns == ["k", "v0", "v1", "v2"]
    assert [row[0] for row in sorted_tuples(merged_df)] == keys


@pytest.mark.parametrize(
    "validate, keys, message",
    [
        ("one_to_one", ([1], [1], [1, 1]), "step 3 .* right"),
        ("one_to_one", ([1, 1], [1], [1, 1]), "step 2 .* left"),
        ("one_to_many", ([1], [1, 1], [1]), "step 3 .* left"),
        ("many_to_one", ([1, 1], [2, 2]), "step 2 .* right"),
    ],
)
def test_merge_error_reports_failing_step(spark, validate, keys, message):
    with pytest.raises(MergeError, match=message):
        merge_many(make_input_dfs(spark, *keys), ["k"], validate=validate)


def test_merge_accepts_duplicate_keys_when_cardinality_allows(spark):
    assert (
        merge_many(
            make_input_dfs(spark, [1, 1], [1]), ["k"], validate="many_to_one"
        ).count()
        == 2
    )
    assert (
        merge_many(
            make_input_dfs(spark, [1, 1], [1, 1]), ["k"], validate="many_to_many"
        ).count()
        == 4
    )


def test_merge_rejects_invalid_arguments(spark):
    single_input = make_input_dfs(spark, [1])
    for dfs, *options in (
        [[]],
        [single_input, "cross"],
        [single_input, "left", "1:1"],
        [single_input * 2],
    ):
        with pytest.raises(ValueError):
            merge_many(dfs, ["k"], *options)


def test_strict_key_report_identifies_first_input_with_duplicates(spark):
    unique_df = make_df(
        spark, "area string, ts timestamp", [("a", utc("2024-01-01")), (None, None)]
    )
    duplicated_df = unique_df.union(unique_df)
    assert key_report([unique_df], ["area"], strict=True).first().is_unique
    with pytest.raises(MergeError, match="Input 2"):
        key_report([unique_df, duplicated_df, duplicated_df], ["area"], strict=True)


@pytest.fixture
def days(spark):
    return make_df(
        spark, "origin timestamp", [(midnight("2023-08-01", n),) for n in range(450)]
    )


def test_default_holdout_has_one_training_year_and_one_test_month(days):
    counts_df = splits.with_split(days, Holdout()).groupBy("split").count()
    assert sorted_tuples(counts_df) == [("test", 30), ("train", 366)]


def test_training_window_shifts_with_test_dates(days):
    holdout = Holdout(date(2024, 8, 10), date(2024, 8, 11))
    ranges_df = (
        splits.with_split(days, holdout)
        .groupBy("split")
        .agg(F.min("origin"), F.max("origin"))
    )
    assert sorted_tuples(ranges_df) == [
        ("test", midnight("2024-08-10"), midnight("2024-08-11")),
        ("train", midnight("2023-08-10"), midnight("2024-08-09")),
    ]


def test_history_window_uses_calendar_years(spark):
    assert years_before(date(2024, 2, 29), 1) == date(2023, 2, 28)
    window_df = splits.with_history_window(spark.range(1), Holdout(), 5)
    assert sorted_tuples(window_df, "start_date", "end_date") == [
        (date(2019, 9, 1), date(2024, 9, 30))
    ]


def test_folds_use_expanding_windows(days):
    train_df = splits.train_rows(days, Holdout())
    folds_df = splits.with_folds(
        train_df, splits.expanding_folds(train_df.union(train_df))
    )
    counts = [row[2] for row in sorted_tuples(folds_df.groupBy("role", "fold").count())]
    assert counts == [93, 184, 275, 91, 91, 91]


def test_too_few_origins_produce_no_folds(days):
    folds = splits.expanding_folds(days.limit(3))
    assert folds == [] and splits.with_folds(days, folds).count() == 0


def test_metrics(spark):
    pairs = [(10, 12), (20, 18), (30, 36), (None, 1), (1, None)]
    forecasts_df = make_df(spark, "actual double, yhat double", pairs)
    assert sorted_tuples(score(forecasts_df, []))[0] == pytest.approx(
        (3, 10 / 3, 44 / 3, (44 / 3) ** 0.5)
    )
    assert sorted_tuples(score(forecasts_df, [], ["bias", "mape"]))[0] == pytest.approx(
        (3, 2, 50 / 3)
    )
    assert score(forecasts_df, [], "rmse").columns == ["n", "rmse"]
    with pytest.raises(ValueError, match="r2"):
        score(forecasts_df, [], ["mae", "r2"])


def test_unpivot_horizons_matches_forecasts_to_actuals_by_column_name(spark):
    schema = "origin timestamp, yhat_t7 double, target_2 double, target_7 double, yhat_t2 double"
    wide_df = make_df(spark, schema, [(utc("2024-01-01"), 70, 2, 7, 20)])
    assert sorted_tuples(
        unpivot_horizons(wide_df, [], [2, 7]), "valid_at", "actual", "yhat"
    ) == [
        (utc("2024-01-01", 2), 2, 20),
        (utc("2024-01-01", 7), 7, 70),
    ]
    with pytest.raises(MissingColumnError, match="target_3"):
        unpivot_horizons(wide_df, [], [3])
