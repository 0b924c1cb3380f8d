"""Tests for parsing day-ahead XML into hourly prices. All documents, valid or not, are synthetic."""

import re
from datetime import date

import pytest

from gridcast.errors import RejectedInputError
from gridcast.plans import coverage, dayahead
from gridcast.sources.dayahead_xml import (
    document_points,
    hourly_candidates,
    read_documents,
)
from tests.builders import (
    column,
    dayahead_doc,
    make_df,
    sorted_tuples,
    utc,
    xml_document,
    xml_period,
)

START = "2024-08-31T21:00Z"
PERIOD = xml_period(START, [10.5, None, -2])
VALID_DOCUMENT = xml_document(PERIOD)


def parse_payloads(spark, *payloads):
    rows = [
        (doc_id, "Z1", 0, utc("2024-09-01"), payload)
        for doc_id, payload in enumerate(payloads)
    ]
    return read_documents(make_df(spark, "dayahead_docs", rows))


@pytest.fixture
def areas(spark):
    return make_df(
        spark,
        "market_areas",
        [("north", 1, "Z1"), ("south", 1, "Z1"), ("east", 1, None)],
    )


def test_classifies_document_status(spark):
    malformed = [
        None,
        "",
        "timed out",
        VALID_DOCUMENT[:-3],
        VALID_DOCUMENT + "x",
        VALID_DOCUMENT + VALID_DOCUMENT,
        "<a/>x",
        "<a>&b;</a>",
    ]
    malformed += [
        "<a><a></a>x</a></a>",
        "<a><a/></a><a/>",
        "<p:a/>",
        '<a p:b="1"/>',
        "<a/><![CDATA[]]>",
    ]
    cases = dict.fromkeys(malformed, "malformed") | {
        "<Acknowledgement/>": "empty",
        "<a><a>nested</a></a>": "empty",
        xml_document(xml_period("soon", [1])): "empty",
        xml_document(xml_period(START, [1], "P1D")): "empty",
        xml_document(xml_period(START, [1], "")): "empty",
        xml_document(PERIOD, xml_period("2024-08-31T23:00Z", [-2])): "repeated_time",
        xml_document(PERIOD, head="<!-- </Prices> -->"): "ok",
        xml_document(PERIOD, head="<note><![CDATA[</Prices> <p:a>]]></note>"): "ok",
        xml_document(
            PERIOD, head='<Prices a=">"/><Prices xml:lang="en">x:y=1</Prices>'
        ): "ok",
        f'<?xml version="1.0"?>\n<!-- <a> -->{VALID_DOCUMENT}\n<!-- end -->': "ok",
    }
    assert (
        dict(zip(cases, column(parse_payloads(spark, *cases), "status", "doc_id")))
        == cases
    )


def test_parsing_ignores_namespace_prefixes_attributes_and_whitespace(spark):
    payloads = [
        VALID_DOCUMENT,
        re.sub("<(/?)", r"<\1p:", VALID_DOCUMENT).replace("xmlns", "xmlns:p"),
        VALID_DOCUMENT.replace("><", ">\n  <").replace("10.5", " 10.5\n"),
        VALID_DOCUMENT.replace("<price.amount>", '<price.amount unit="x">'),
        VALID_DOCUMENT.replace("PT60M", "PT1H"),
        VALID_DOCUMENT.replace("<resolution>PT60M</resolution>", ""),
    ]
    points_df = document_points(parse_payloads(spark, *payloads))
    assert sorted_tuples(points_df.groupBy("ts", "step_minutes", "price").count()) == [
        (utc("2024-08-31 21:00"), 60, 10.5, len(payloads)),
        (utc("2024-08-31 23:00"), 60, -2, len(payloads)),
    ]


def test_points_with_invalid_positions_are_skipped(spark):
    positions = ["1.5", "", "third", "9" * 30, "2000000000"]
    payloads = [
        VALID_DOCUMENT.replace("<position>3<", f"<position>{position}<")
        for position in positions
    ]
    assert sorted_tuples(
        document_points(parse_payloads(spark, *payloads)), "price"
    ) == [(10.5,)] * len(payloads)


def test_large_positions_are_parsed_or_reported(spark, areas):
    minute_document = VALID_DOCUMENT.replace("PT60M", "PT1M")
    payloads = [
        minute_document.replace("<position>3<", f"<position>{n}<")
        for n in (3 * 10**9, 10**20)
    ]
    parsed_df = parse_payloads(
        spark, *payloads, VALID_DOCUMENT.replace("PT60M", "PT10000000M")
    )
    assert column(dayahead.check_documents(parsed_df, areas), "n_points", "doc_id") == [
        2,
        1,
        2,
    ]
    assert sorted_tuples(dayahead.rejected_documents(parsed_df, areas)) == [
        (1, "Z1", "undated_points")
    ]


def test_currency_falls_back_to_unit_then_euro(spark):
    unit_xml = (
        "<price_Measure_Unit.name>MWH</price_Measure_Unit.name><currency_Unit.name/>"
    )
    next_series_xml = (
        "</TimeSeries><TimeSeries><currency_Unit.name>XTS</currency_Unit.name>"
    )
    payloads = [
        xml_document(PERIOD, head=head)
        for head in (unit_xml + next_series_xml, unit_xml, "")
    ]
    assert column(parse_payloads(spark, *payloads), "currency", "doc_id") == [
        "XTS",
        "MWH",
        "EUR",
    ]


def test_hourly_prices_are_sampled_not_averaged(spark):
    quarter_hour_document = xml_document(
        xml_period(START, [1, 2, 3, 4, 5, 6, 7, 8, None, 10], "PT15M")
    )
    assert column(
        hourly_candidates(parse_payloads(spark, quarter_hour_document)), "price"
    ) == [1, 5, None]
    assert column(
        hourly_candidates(parse_payloads(spark, VALID_DOCUMENT)), "price"
    ) == [10.5, None, -2]


def test_deduplication_keeps_earliest_chunk_even_with_null_price(spark, areas):
    rows = [
        dayahead_doc(1, [9] * 4, batch=1),
        dayahead_doc(2, [1, None, 3]),
        dayahead_doc(3, [7]),
    ]
    prices_df = dayahead.area_prices(
        read_documents(make_df(spark, "dayahead_docs", rows)), areas
    )
    assert column(prices_df.filter("area = 'south'"), "da_price_eur") == [1, None, 3, 9]


def test_strict_mode_fails_only_on_rejected_documents(spark, areas):
    assert (
        dayahead.check_documents(
            parse_payloads(spark, VALID_DOCUMENT), areas, strict=True
        ).count()
        == 1
    )
    with pytest.raises(RejectedInputError, match="malformed"):
        dayahead.check_documents(
            parse_payloads(spark, VALID_DOCUMENT, "x"), areas, strict=True
        )


def test_long_gaps_are_split_into_multiple_requests(spark):
    schema = "market_id bigint, area string, eic string, start_date date, end_date date"
    window_df = make_df(
        spark, schema, [(1, "north", "Z1", date(2022, 1, 1), date(2024, 1, 2))]
    )
    empty_df = make_df(
        spark, "market_id bigint, area string, ts timestamp, da_price_eur double", []
    )
    assert sorted_tuples(
        coverage.refetch_plan(empty_df, window_df), "first_date", "n_days", "n_missing"
    ) == [
        (date(2022, 1, 1), 365, 8760),
        (date(2023, 1, 1), 365, 8760),
        (date(2024, 1, 1), 2, 48),
    ]
