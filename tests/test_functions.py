"""Tests for column expressions, checked against hand-computed values and pandas."""

import csv
import math
from datetime import datetime

import pandas as pd
import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from gridcast.functions import clock, numbers
from tests.builders import RIGA, column, make_df, utc


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"n int, v {data_type}", enumerate(values))
    return column(df.withColumn("result", function(F.col("v"))), "result", "n")


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_european_decimal(spark):
    valid_cases = {
        "1 234,5": 1234.5,
        "1\u00a0234,50": 1234.5,
        "-12,50": -12.5,
        "+.5": 0.5,
        "\t7.": 7,
    }
    invalid_inputs = [
        "",
        " ",
        "nan",
        "1.234,56",
        "−5",
        "1d",
        "0x1p3",
        "Infinity",
        "1e999",
        "١٢",
        None,
    ]
    assert_function_outputs(
        spark,
        numbers.parse_european_decimal,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_decimal_rejects_commas(spark):
    assert_function_outputs(
        spark,
        numbers.parse_decimal,
        {" 12.5 ": 12.5, "1E2": 100, "12,5": None, "1 2": None},
    )


def test_distinguishes_missing_from_invalid_numbers(spark):
    cases = {None: True, "\u00a0 ": True, "N aN": True, "n/a": False, "3": False}
    assert_function_outputs(spark, numbers.is_missing_number, cases)


def test_non_finite_numbers_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_wall_time(spark):
    valid_cases = {
        "2024-09-01 0:00": datetime(2024, 9, 1),
        "2024-2-9 3:5": datetime(2024, 2, 9, 3, 5),
    }
    invalid_inputs = [
        "2024-09-01 24:00",
        "2023-02-29 1:00",
        "2024-09-01",
        "2024-09-01 1:00:00",
        None,
    ]
    invalid_inputs += [
        " 2024-09-01 1:00",
        "2024-09-01 1:00\n",
        "0000-01-01 0:00",
        "2024-09-01 1:60",
    ]
    assert_function_outputs(
        spark, clock.parse_wall_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_utc_time(spark):
    valid_inputs = ["2024-03-10T02:30Z", "2024-03-10T02:30:00Z", "2024-03-10T02:30"]
    invalid_inputs = ["pending", "2024-13-01T00:00", "2024-03-10"]
    cases = dict.fromkeys(valid_inputs, utc("2024-03-10 02:30")) | dict.fromkeys(
        invalid_inputs
    )
    assert_function_outputs(spark, clock.parse_utc_time, cases)


@pytest.mark.parametrize("tz", [RIGA, "America/New_York", "Asia/Kolkata"])
def test_localize_hour_matches_pandas_for_full_year(spark, tz):
    wall_times = pd.date_range("2024-01-01", "2025-01-01", freq="50min")
    expected = wall_times.floor("h").tz_localize(
        tz, nonexistent="shift_forward", ambiguous="NaT"
    )
    actual = apply_column_function(
        spark, lambda v: clock.localize_hour(v, tz), wall_times, "timestamp_ntz"
    )
    assert pd.DatetimeIndex(actual).tz_convert(tz).equals(expected)


def test_detects_skipped_and_repeated_dst_hours(spark):
    wall_times = [
        datetime(2024, 3, 31, 3, 30),
        datetime(2024, 10, 27, 3, 30),
        datetime(2024, 10, 27, 4),
    ]
    skipped = apply_column_function(
        spark, lambda v: clock.is_skipped_hour(v, RIGA), wall_times, "timestamp_ntz"
    )
    repeated = apply_column_function(
        spark, lambda v: clock.is_repeated_hour(v, RIGA), wall_times, "timestamp_ntz"
    )
    assert (skipped, repeated) == ([True, False, False], [False, True, False])


def test_local_day_differs_from_24_hours_across_dst(spark):
    start = utc("2024-03-30 22:00")
    assert_function_outputs(
        spark,
        lambda v: clock.add_hours(v, 24),
        {start: utc("2024-03-31 22:00")},
        "timestamp",
    )
    next_day = {start: utc("2024-03-31 21:00")}
    assert_function_outputs(
        spark, lambda v: clock.add_local_days(v, 1, RIGA), next_day, "timestamp"
    )


def test_floor_hour_uses_local_time(spark):
    cases = {
        utc("2024-01-01 10:10"): utc("2024-01-01 09:30"),
        utc("1969-06-01 00:00"): utc("1969-05-31 23:30"),
    }
    assert_function_outputs(
        spark, lambda v: clock.floor_hour(v, "Asia/Kolkata"), cases, "timestamp"
    )
