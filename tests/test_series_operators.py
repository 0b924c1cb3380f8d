"""Tests for grids, gap filling, window features, medians and runs against known results and pandas."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.errors import MissingColumnError
from gridcast.operators import grid
from gridcast.operators.gaps import Fill, fill_gaps
from gridcast.operators.grid import BLOCK_HOURS
from gridcast.operators.medians import exact_median, compress_for_median
from gridcast.operators.runs import build_hourly_runs
from gridcast.operators.windows import (
    Diff,
    Lag,
    RollingMean,
    RollingStd,
    origin_features,
    with_window_features,
)
from tests.builders import RIGA, column, make_df, from_pandas, sorted_tuples, utc

_ = None
BLOCK_BOUNDARY = 235 * BLOCK_HOURS


def hour(offset):
    """Return the timestamp `offset` hours from a time block boundary in early 2024."""
    return utc("1970-01-01", BLOCK_BOUNDARY + offset)


def make_series_df(spark, values, start=-5):
    rows = [(hour(offset), value) for offset, value in enumerate(values, start)]
    return make_df(spark, "ts timestamp, x double", rows)


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def test_grids_handle_dst_transitions(spark):
    date_ranges_df = make_df(
        spark,
        "id int, start_date date, end_date date",
        [
            (1, date(2024, 3, 30), date(2024, 4, 1)),
            (2, date(2024, 10, 26), date(2024, 10, 28)),
            (3, date(2024, 3, 31), date(2024, 3, 31)),
            (4, date(2024, 10, 27), date(2024, 10, 27)),
            (5, date(2019, 9, 1), date(2024, 9, 30)),
            (6, date(2024, 5, 2), date(2024, 5, 1)),
        ],
    )
    expected = [(1, 71), (2, 73), (3, 23), (4, 25), (5, 44_568)]
    grid_df = grid.hourly_grid(date_ranges_df, ["id"], RIGA)
    assert sorted_tuples(grid_df.distinct().groupBy("id").count()) == expected
    assert (
        sorted_tuples(
            grid.daily_grid(date_ranges_df, ["id"], RIGA).groupBy("id").sum("n_hours")
        )
        == expected
    )


def test_align_to_grid_adds_missing_hours_and_drops_off_grid_rows(spark):
    observed_df = make_df(
        spark, "ts timestamp, x double", [(hour(-1), 1), (hour(0.5), 2), (hour(1), 3)]
    )
    grid_df = make_series_df(spark, [_, _, _], start=0).select("ts")
    assert column(grid.align_to_grid(grid_df, [observed_df], []), "x") == [_, 3, _]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (
            Fill(3),
            [_, 10, 10, 10, 10, 20, 30, 40, _, _, 70, 80, 90, 100, 100, 100, 100, _],
        ),
        (
            Fill(3, False),
            [_, _, _, _, 10, 20, 30, 40, _, _, _, _, _, 100, 100, 100, 100, _],
        ),
        (Fill(0), [_, _, _, _, 10, _, _, _, _, _, _, _, _, 100, _, _, _, _]),
    ],
)
def test_fill_limit_caps_filled_hours_not_gap_length(spark, rule, expected):
    values = [_, _, _, _, 10, _, _, _, _, _, _, _, _, 100, _, _, _, _]
    rows = sorted_tuples(
        fill_gaps(make_series_df(spark, values), [], {"x": rule}),
        "ts",
        "x",
        "x_is_filled",
    )
    assert [row[1:] for row in rows] == [
        (new, new != old) for new, old in zip(expected, values)
    ]


NEAR_BLOCK_BOUNDARIES = st.sets(
    st.tuples(st.integers(0, 4), st.integers(-5, 4)), max_size=5
)


@settings(max_examples=3)
@given(observed=st.lists(NEAR_BLOCK_BOUNDARIES, min_size=24, max_size=24))
def test_gap_filling_matches_pandas_across_empty_blocks(spark, observed):
    offsets = np.arange(-5, 4 * BLOCK_HOURS + 5)
    values = np.full((len(observed), len(offsets)), np.nan)
    for row, positions in zip(values, observed):
        for block, offset in positions:
            row[block * BLOCK_HOURS + offset + 5] = (block * 37 + offset * 11) % 23
    pdf = pd.DataFrame(
        {
            "id": np.repeat(np.arange(12), len(offsets)),
            "ts": list(pd.date_range(hour(-5), periods=len(offsets), freq="h")) * 12,
            "a": values[:12].ravel(),
            "b": values[12:].ravel(),
        }
    )
    rules = {"a": Fill(3), "b": Fill(2, backward=False)}
    actual = to_sorted_pandas(
        fill_gaps(from_pandas(spark, pdf), ["id"], rules), "id", "ts"
    )
    groups = pdf.groupby("id")
    expected_a = groups.a.transform(
        lambda x: x.interpolate(limit=3, limit_direction="both")
    )
    np.testing.assert_allclose(actual.a, expected_a)
    np.testing.assert_allclose(
        actual.b, groups.b.transform(lambda x: x.interpolate(limit=2))
    )


def test_window_features_on_short_series(spark):
    cases = {
        "lag": (Lag("x", 1), [_, 1, 3, 7, _, 9, 15]),
        "mean": (RollingMean("x", 2), [_, _, 2, 5, _, _, 12]),
        "std": (RollingStd("x", 2), [_, _, 1, 2, _, _, 3]),
        "diff": (Diff("x", 1), [_, 2, 4, _, _, 6, 5]),
        "lead": (Lag("x", -1), [3, 7, _, 9, 15, 20, _]),
    }
    features = {name: feature for name, (feature, _values) in cases.items()}
    actual = with_window_features(
        make_series_df(spark, [1, 3, 7, _, 9, 15, 20]), [], features
    )
    actual = actual.toArrow().sort_by("ts").select(list(cases)).to_pydict()
    assert actual == {name: values for name, (_feature, values) in cases.items()}


def test_hourly_and_midnight_features_match_pandas(spark):
    size = 2 * BLOCK_HOURS + 500
    x = pd.Series(1000 + np.random.default_rng(1).normal(size=size))
    x[[700, BLOCK_HOURS + 290]] = np.nan
    pdf = pd.DataFrame(
        {"ts": pd.date_range(hour(-300), periods=size, freq="h"), "x": x}
    )
    cases = {
        "lag": (Lag("x", 168), x.shift(168)),
        "lead": (Lag("x", -23), x.shift(-23)),
        "diff": (Diff("x", 24), x.diff(24)),
        "week_mean": (RollingMean("x", 168), x.rolling(168).mean().shift()),
        "week_std": (RollingStd("x", 168), x.rolling(168).std(ddof=0).shift()),
        "odd_std": (RollingStd("x", 30), x.rolling(30).std(ddof=0).shift()),
    }
    features = {name: feature for name, (feature, _values) in cases.items()}
    df = from_pandas(spark, pdf)
    hourly = to_sorted_pandas(with_window_features(df, [], features), "ts")
    daily = to_sorted_pandas(origin_features(df, [], features, RIGA), "origin")
    is_midnight = pdf.ts.dt.tz_convert(RIGA).dt.hour == 0
    for name, (_feature, expected) in cases.items():
        np.testing.assert_allclose(hourly[name], expected, atol=1e-8, rtol=0)
        np.testing.assert_allclose(
            daily[name], expected[is_midnight], atol=1e-8, rtol=0
        )


def test_rolling_std_of_constant_series_is_exactly_zero(spark):
    actual = with_window_features(
        make_series_df(spark, [1013.3] * 169), [], {"s": RollingStd("x", 168)}
    )
    assert column(actual, "s")[-2:] == [None, 0.0]


def test_window_features_raise_on_missing_column(spark):
    with pytest.raises(MissingColumnError, match="y"):
        with_window_features(make_series_df(spark, [1]), [], {"lag": Lag("y", 1)})


def test_medians_match_numpy_with_and_without_compression(spark):
    rng = np.random.default_rng(2)
    sizes = [1, 2, 3, 4, 51, 52, 3000, 3001]
    groups = [rng.normal(size=n) for n in sizes] + [
        rng.integers(0, 3, n) * 1.0 for n in sizes
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in [*values, None]
    ]
    values_df = make_df(spark, "id int, v double", [*rows, (99, None)]).repartition(5)
    compressed_df = compress_for_median(values_df, ["id"], "v", accuracy=50)
    expected = [
        (group_id, len(group), np.median(group))
        for group_id, group in enumerate(groups)
    ]
    for df in (values_df, compressed_df):
        assert (
            sorted_tuples(exact_median(df, ["id"], "v"), "id", "n_values", "median")
            == expected
        )
    assert compressed_df.where(F.col("id") == 7).distinct().count() < 3001 / 5


def test_runs_merge_across_blocks_and_bridge_short_gaps(spark):
    offsets = [-3, -2, -2, -1, 0, 1, 5, 10]
    hourly_df = make_df(
        spark, "ts timestamp, n int", [(hour(offset), 1) for offset in offsets]
    )
    unbridged_runs = [
        (hour(-3), hour(1), 6),
        (hour(5), hour(5), 1),
        (hour(10), hour(10), 1),
    ]
    assert (
        sorted_tuples(build_hourly_runs(hourly_df, [], totals=["n"])) == unbridged_runs
    )
    assert sorted_tuples(build_hourly_runs(hourly_df, [], bridge=3)) == [
        (hour(-3), hour(5)),
        (hour(10), hour(10)),
    ]
