"""Tests for reports against hand-computed results."""

from datetime import date

import pytest

from gridcast.operators.gaps import Fill, regularize
from gridcast.operators.grid import hourly_grid
from gridcast.operators.splits import expanding_folds
from gridcast.plans import baselines, coverage, price_audits, prices, profiles, weather
from gridcast.settings import MARKET
from tests.builders import RIGA, make_df, midnight, price_line, sorted_tuples, utc

FIRST_HOUR = "2024-08-31 21:00"


def make_september_market_df(spark, n_days):
    return make_df(spark, "markets", [(1, date(2024, 9, 1), date(2024, 9, n_days))])


def make_observations_df(spark, values_by_hour):
    rows = [
        (1, utc(FIRST_HOUR, hour), value, 1) for hour, value in values_by_hour.items()
    ]
    return make_df(
        spark, "market_id bigint, ts timestamp, y double, n_values bigint", rows
    )


def filled(spark, values_by_hour, n_days):
    grid_df = hourly_grid(make_september_market_df(spark, n_days), MARKET, RIGA)
    return regularize(
        grid_df, [make_observations_df(spark, values_by_hour)], MARKET, {"y": Fill()}
    )


def test_prices_as_of_midnight_exclude_late_arriving_lines(spark):
    lines = [
        price_line("2024-09-01 10:00", "10", "10", received="2024-09-01 12:00"),
        price_line("2024-09-01 23:00", "30", "30", received="2024-09-01 21:00"),
        price_line("2024-09-01 23:00", "50", "50", received="2024-09-01 21:01"),
    ]
    cleaned_df = prices.clean_lines(make_df(spark, "price_rows", lines))
    as_of_df = price_audits.prices_as_of_midnight(
        cleaned_df, make_september_market_df(spark, 3)
    )
    assert sorted_tuples(as_of_df, "origin", "last_y", "n_known_24", "mean_24") == [
        (midnight("2024-09-01"), None, 0, None),
        (midnight("2024-09-02"), 30, 2, 20),
        (midnight("2024-09-03"), 40, 0, None),
    ]


def test_only_gaps_spanning_midnight_cause_leakage(spark):
    markets_df = make_september_market_df(spark, 2)
    target_df = prices.hourly_target(
        make_observations_df(spark, {18: 1, 21: 1, 25: 1}), markets_df
    )
    audit_df = price_audits.fill_leakage(target_df, markets_df).drop(
        "market_id", "origin"
    )
    assert sorted_tuples(audit_df) == [
        (0, False, 0, 3 + 2 + 2),
        (2, True, 3 + 2 + 2, 1 + 3),
    ]


def test_gap_report_includes_kind_and_filled_hours(spark):
    gaps_df = coverage.series_gaps(
        filled(spark, {4: 1, 13: 1, 21: 1}, 1),
        ["y"],
        make_september_market_df(spark, 1),
    )
    assert sorted_tuples(gaps_df, "gap_start", "n_hours", "n_filled", "kind") == [
        (utc(FIRST_HOUR), 4, 3, "leading"),
        (utc(FIRST_HOUR, 5), 8, 6, "inner"),
        (utc(FIRST_HOUR, 14), 7, 6, "inner"),
        (utc(FIRST_HOUR, 22), 2, 2, "trailing"),
    ]


def test_fallback_uses_latest_observed_day_without_chaining(spark):
    values = {
        hour: float(hour) if hour == 5 or hour % 24 != 5 else None
        for hour in range(9 * 24)
    }
    actual = sorted_tuples(
        coverage.fallback_values(make_observations_df(spark, values), ["y"]),
        "age_hours",
        "fallback",
    )
    assert actual == [(None, None), *((24 * days, 5) for days in range(1, 8))]


def test_single_outlier_in_seventeen_days_has_z_score_of_four(spark):
    values = {hour: 17.0 * (hour // 24 == 2) for hour in range(18 * 24)} | {
        18 * 24 - 1: None
    }
    actual = profiles.anomalous_days(make_observations_df(spark, values), ["y"])
    assert sorted_tuples(actual) == [
        (1, "y", date(2024, 9, 3), 17, pytest.approx(4), 17)
    ]


def test_neighbour_estimates_use_inverse_square_distance_weights(spark):
    locations = [("north", 0), ("north", 1), ("north", -2), ("south", 0.5), ("east", 0)]
    points_df = make_df(
        spark,
        "weather_points",
        [(n, *location, 24, None) for n, location in enumerate(locations)],
    )
    readings = [
        (n, utc(FIRST_HOUR), value) for n, value in enumerate([None, 10, 20, 99, None])
    ]
    hourly_df = make_df(spark, "point_id bigint, ts timestamp, rain double", readings)
    actual = weather.neighbour_estimates(hourly_df, points_df, ["rain"])
    expected = [(0, 2, pytest.approx(12)), (4, 0, None)]
    assert sorted_tuples(actual, "point_id", "n_neighbours", "estimate") == expected


def test_baseline_selects_three_day_lag_for_three_day_seasonality(spark):
    rows = [(1, midnight("2024-03-10", day), float(day % 3)) for day in range(36)]
    targets_df = make_df(
        spark, "market_id bigint, origin timestamp, target_0 double", rows
    )
    actual = baselines.select_baseline_lag(
        targets_df, targets_df, expanding_folds(targets_df), horizons=[0]
    )
    out_of_phase_mae = pytest.approx(4 / 3)
    assert sorted_tuples(actual, "days_back", "cv_mae", "is_best") == [
        (days, 0 if days % 3 == 0 else out_of_phase_mae, days == 3)
        for days in range(1, 8)
    ]
