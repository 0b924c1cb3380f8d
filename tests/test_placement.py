"""Tests that results match whether a series is in one partition (small) or several (large)."""

import re

import pytest
from pyspark.sql import functions as F
from gridcast.plans import feeds, prices
from gridcast.sources.storage import materialize
from gridcast.sources.tables import InputTables
from tests.oracle import assert_same_rows


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that extracts the distinct shuffle keys from a DataFrame's plan."""

    def get_shuffle_keys(df):
        df.explain()
        keys = re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
        )
        return {re.sub(r"#\d+L?", "", key) for key in keys}

    return get_shuffle_keys


def test_hourly_medians_shuffle_pruned_columns_by_market_only(
    spark, awkward, shuffles_of
):
    tables = InputTables(spark, awkward)
    parsed_df = prices.parse_price_lines(tables["price_rows"], details=False)
    assert set(parsed_df.columns) == {
        "market_id",
        "ts",
        "upward",
        "downward",
        "unreadable",
    }
    hourly_df = prices.hourly_prices_from_stored_lines(prices.price_lines(parsed_df))
    assert shuffles_of(hourly_df) == {"market_id"}
    assert_same_rows(hourly_df, feeds.hourly_prices(tables))
