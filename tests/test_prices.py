"""Tests for parsing price files and lines into the hourly target. All data is synthetic."""

from datetime import date

import pytest

from gridcast.errors import MissingColumnError
from gridcast.plans import prices
from gridcast.sources import price_csv
from tests.builders import column, make_df, price_line, sorted_tuples, utc

HEADER = "datetime_from;datetime_to;area;Upward;Downward"
HOUR = "2024-09-01 0:00"


def make_price_files_df(spark, *payloads):
    rows = [
        (file_id, 1, utc("2024-09-02"), payload)
        for file_id, payload in enumerate(payloads)
    ]
    return make_df(spark, "price_files", rows)


def clean_price_lines(spark, *lines):
    return prices.clean_lines(make_df(spark, "price_rows", lines))


def test_price_rule_is_selected_per_market(spark):
    matching = [price_line(HOUR, "5", "5"), price_line(HOUR, None, "7")]
    differing = [
        price_line(HOUR, up, down, 2)
        for up, down in [("5", "5"), ("", "7"), ("2", "4")]
    ]
    actual = sorted_tuples(
        clean_price_lines(spark, *matching, *differing), "market_id", "price"
    )
    assert actual == [(1, None), (1, 5), (2, 3), (2, 5), (2, 7)]


def test_single_series_requires_no_key_columns(spark):
    lines = [
        price_line(HOUR, "100,00", "0,00"),
        price_line(HOUR, "20,00", "10,00", area="south"),
        price_line("2024-09-01 1:00", "1 234,50", ""),
    ]
    cleaned_df = prices.clean_lines(
        make_df(spark, "price_rows", lines).drop("market_id"), keys=[]
    )
    hourly_df = prices.hourly_prices(cleaned_df, [])
    date_range_df = make_df(
        spark, "start_date date, end_date date", [(date(2024, 9, 1),) * 2]
    )
    target_df = prices.hourly_target(hourly_df, date_range_df, [])
    assert column(target_df, "y") == [17.5] + [1234.5] * 4 + [None] * 19
    breaches_df = prices.spread_breaches(hourly_df, 0.01, [])
    assert sorted_tuples(breaches_df, "spread", "market_breaches", "market_hours") == [
        (100, 1, 2)
    ]


def test_single_price_column_is_supported(spark):
    schema = "datetime_from string, datetime_to string, area string, Target string"
    lines_df = make_df(
        spark, schema, [(HOUR, HOUR, "a", "12.5"), (HOUR, HOUR, "b", "12,5")]
    )
    actual = sorted_tuples(prices.clean_lines(lines_df, []), "area", "price", "upward")
    assert actual == [("a", 12.5, None), ("b", None, None)]


@pytest.mark.parametrize("dropped", ["area", "datetime_to", "downward"])
def test_missing_column_raises(spark, dropped):
    with pytest.raises(MissingColumnError, match=dropped):
        prices.clean_lines(make_df(spark, "price_rows", []).drop(dropped))


def test_unpivot_matches_price_columns_case_insensitively(spark):
    rows = [
        (utc("2024-01-01"), "3", 4),
        (utc("2024-01-01"), "junk", float("nan")),
        (None, "1", 1),
    ]
    df = make_df(spark, "ts timestamp, TARGET string, Price double", rows)
    assert sorted_tuples(prices.unpivot_price_values(df, []), "value") == [(3,), (4,)]
    with pytest.raises(MissingColumnError):
        prices.unpivot_price_values(df.select("ts"), [])


def test_only_unparseable_lines_are_quarantined(spark):
    lines = [price_line(HOUR, "nan", ""), price_line(HOUR, "1.234,56", "1")]
    lines += [price_line("?", "1", "1")]
    quarantined_df = prices.unparseable_lines(
        prices.parse_price_lines(make_df(spark, "price_rows", lines))
    )
    assert sorted_tuples(quarantined_df, "upward", "reason") == [
        ("1", "unreadable datetime_from, unreadable datetime_to"),
        ("1.234,56", "unreadable upward"),
    ]


def test_file_statuses(spark):
    cases = {
        None: "empty",
        "\ufeff\r\n" + HEADER: "empty",
        HEADER.replace("area", "Area"): "missing_column",
        HEADER.replace(";area", "; area"): "missing_column",
        HEADER.replace(";Downward", ""): "no_price",
        HEADER.replace("Downward", "Target"): "ok",
        HEADER + "\r\n": "ok",
    }
    inspected_df = price_csv.inspect_files(make_price_files_df(spark, *cases))
    assert column(inspected_df, "status", "file_id") == list(cases.values())


def test_parsing_is_independent_of_csv_dialect_and_column_order(spark):
    payloads = [
        f'{HEADER}\n{HOUR};;" a;""b";1,5;2,5',
        f'\ufeff"Downward",area,Upward,datetime_to,datetime_from\r\n'
        + f'"2,5"," a;""b",1.5,"",{HOUR}\r\n',
        f'x|Upward|Upward|Downward|area|datetime_from|datetime_to\n\n|1,5|9|2,5| a;"b|{HOUR}\n',
        HEADER.replace(";", "\t") + f'\n{HOUR}\t\t a;"b\t1,5\t2,5\tsurplus',
    ]
    lines_df = prices.clean_files(
        price_csv.inspect_files(make_price_files_df(spark, *payloads))
    )
    expected = (' a;"b', utc("2024-08-31 21:00"), None, 2.0, 1.5, 2.5)
    assert sorted_tuples(lines_df, *prices.PRICE_COLUMNS) == [expected] * len(payloads)


@pytest.mark.parametrize("n_lines", [1, 1000, 2001])
def test_last_line_of_long_file_can_determine_price_rule(spark, n_lines):
    lines = [";;north;;7"] * (n_lines - 1) + [";;north;6;8"]
    inspected_df = price_csv.inspect_files(
        make_price_files_df(spark, "\n".join([HEADER, *lines]))
    )
    assert sorted_tuples(prices.clean_files(inspected_df), "price") == [(7,)] * n_lines
