"""Tests for weather JSON parsing and area aggregation. All documents are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from gridcast.errors import RejectedInputError
from gridcast.plans import weather
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources.weather_json import read_documents
from tests.builders import column, make_df, sorted_tuples, utc

VARIABLES = ("temperature_2m",)


def make_weather_docs_df(spark, *payloads):
    rows = [
        (doc_id, 1, None, utc("2024-09-01"), payload)
        for doc_id, payload in enumerate(payloads)
    ]
    return make_df(spark, "weather_docs", rows)


def make_weather_points_df(spark, *weights):
    return make_df(
        spark,
        "weather_points",
        [(n, "north", 57, 24, w) for n, w in enumerate(weights)],
    )


def test_read_documents_assigns_parse_status(spark):
    valid_json = '{"hourly": {"time": ["x", null], "rain": [{}, []]}}'
    malformed = [None, "", "null", "3", f"[{valid_json}]", valid_json[:-1]]
    malformed += [valid_json + "x", valid_json + "]", f"{valid_json},{valid_json}"]
    malformed += [
        valid_json + ',{"_end":true}] junk',
        valid_json[:-1] + ', "elevation": NaN}',
    ]
    invalid_arrays = ("[1,NaN]", "[Infinity,2]", "[None,1]", "[1 2]")
    malformed += [valid_json.replace("[{}, []]", array) for array in invalid_arrays]
    cases = dict.fromkeys([*malformed, valid_json.replace('"', "'")], "malformed") | {
        "{}": "no_hourly",
        '{"hourly": 3}': "no_hourly",
        '{"hourly": {"time": "[]"}}': "no_hourly",
        '{"Hourly": {"time": []}}': "no_hourly",
        '{"hourly": {"Time": []}}': "no_hourly",
        '{"hourly": {"rain": 3, "time": ["x"]}}': "ragged",
        '{"hourly": {"time": ["x"], "rain": null}}': "ragged",
        '{"hourly": {"time": ["x"], "rain": []}}': "ragged",
        '{"hourly": {"time": []}}': "ok",
        f" {valid_json}\n": "ok",
        valid_json[:-1] + ', "unit": 1, "unit": 2}': "ok",
    }
    statuses = column(
        read_documents(make_weather_docs_df(spark, *cases)), "status", "doc_id"
    )
    assert dict(zip(cases, statuses)) == cases


def test_duplicate_timestamps_are_averaged_and_invalid_values_become_null(spark):
    payload = """{"hourly": {
        "time": ["2024-09-01T02:00", "2024-09-01T00:00", "2024-09-01T00:00",
                 "2024-09-01T00:30", "?"],
        "temperature_2m": ["bad", 10, "14", 99, 99],
        "windspeed_10m": [5, 3, true, 99, 99]}}"""
    variables = ["temperature_2m", "windspeed_10m", "rain"]
    readings_df = weather.parse_readings(
        make_weather_docs_df(spark, payload), variables
    )
    hourly_df = weather.point_hours(readings_df, variables)
    values = [row[1:] for row in sorted_tuples(hourly_df, "ts", *variables)]
    assert values == [(12, 3, None), (None, None, None), (None, 5, None)]


@pytest.mark.parametrize(
    "weights, unweighted, rescale, expected",
    [
        ((0.55, 0.30, 0.15), "mean", False, [20.5, 14.5, 0]),
        ((1.10, 0.60, 0.30), "median", False, [20.5, 14.5, 0]),
        ((0.55, 0.30, 0.15), "mean", True, [20.5, 14.5 / 0.7, None]),
        ((None, None, None), "mean", False, [30, 35, None]),
        ((None, None, None), "median", False, [20, 35, None]),
    ],
)
def test_area_weather_aggregates_point_readings(
    spark, weights, unweighted, rescale, expected
):
    readings = [(10, 20, 60), (10, None, 60), (None, None, None)]
    rows = [
        (point_id, utc("2024-09-01", hour), value)
        for hour, values in enumerate(readings)
        for point_id, value in enumerate(values)
    ]
    hourly_df = make_df(
        spark, "point_id bigint, ts timestamp, temperature_2m double", rows
    )
    areas_df = make_df(spark, "market_areas", [("north", 1, None)])
    members_df = weather.area_members(make_weather_points_df(spark, *weights), areas_df)
    settings = PreparationSettings(variables=VARIABLES, unweighted=unweighted)
    actual_df = weather.area_weather(
        hourly_df, members_df, MARKET, settings, rescale=rescale
    )
    assert column(actual_df, "temperature_2m") == pytest.approx(expected)


def make_three_point_weather_df(spark):
    readings = [(0, 0, 10), (1, 0, 16), (1, 0, 24), (2, 0, 60), (0, 2, 10), (2, 2, 60)]
    rows = [
        (point_id, utc("2024-09-01", hour), value) for point_id, hour, value in readings
    ]
    return make_df(spark, "point_id bigint, ts timestamp, temperature_2m double", rows)


def find_timestamp_shuffles(df, capsys):
    df.explain()
    return re.findall(r"Exchange hashpartitioning\(.*\bts#", capsys.readouterr().out)


def test_area_medians_shuffle_once_unless_points_exceed_group_size(
    spark, capsys, monkeypatch
):
    areas_df = make_df(spark, "market_areas", [("north", 1, None)])
    members_df = weather.area_members(
        make_weather_points_df(spark, None, None, None), areas_df
    )
    settings = PreparationSettings(variables=VARIABLES, unweighted="median")

    def compute_medians():
        hourly_df = weather.point_hours(
            make_three_point_weather_df(spark), VARIABLES, members_df
        )
        return weather.area_weather(hourly_df, members_df, MARKET, settings)

    assert len(find_timestamp_shuffles(compute_medians(), capsys)) == 1
    assert column(compute_medians(), "temperature_2m") == [20, None, 35]
    monkeypatch.setattr(weather, "POINTS_PER_GROUP", 2)
    assert len(find_timestamp_shuffles(compute_medians(), capsys)) > 1
    assert column(compute_medians(), "temperature_2m") == [20, None, 35]


@pytest.mark.parametrize("points_per_group", [2, 3])
def test_neighbour_estimates_scan_hourly_input_once(
    spark, monkeypatch, points_per_group
):
    monkeypatch.setattr(weather, "POINTS_PER_GROUP", points_per_group)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def read_and_count(point_id):
        read_count.add(1)
        return [10.0, None, 30.0][point_id]

    hourly_df = spark.range(3, numPartitions=1).toDF("point_id")
    hourly_df = hourly_df.withColumns(
        {"ts": F.lit(utc("2024-09-01")), "rain": read_and_count("point_id")}
    )
    actual_df = weather.neighbour_estimates(
        hourly_df, make_weather_points_df(spark, 1, 1, 1), ["rain"]
    )
    assert sorted_tuples(actual_df, "point_id", "n_neighbours", "estimate") == [
        (1, 2, 20)
    ]
    assert read_count.value == 3


def test_area_weather_over_time_range_shuffles_once(spark, capsys):
    areas_df = make_df(spark, "market_areas", [("north", 1, None)])
    members_df = weather.area_members(
        make_weather_points_df(spark, None, None, None), areas_df
    )
    time_ranges = [
        (point_id, utc("2024-09-01", 1), utc("2024-09-01", 2)) for point_id in range(3)
    ]
    ranges_df = make_df(
        spark, "point_id bigint, first_ts timestamp, last_ts timestamp", time_ranges
    )
    hourly_df = weather.point_hours(
        make_three_point_weather_df(spark), VARIABLES, members_df, ranges_df
    )
    actual_df = weather.area_weather(
        hourly_df, members_df, MARKET, PreparationSettings(variables=VARIABLES)
    )
    assert len(find_timestamp_shuffles(actual_df, capsys)) == 1
    assert column(actual_df, "temperature_2m") == [None, 35]


def test_skewed_area_hour_join_is_spread_across_partitions(spark):
    skewed_df = spark.range(2000).selectExpr(
        "'north' AS area", "timestamp'2024-09-01' AS ts", "id"
    )
    sites_df = skewed_df.selectExpr("area", "ts", "id / 100 AS lat", "24d AS lon")
    pairs_df = weather.join_sites_to_donors(sites_df, skewed_df.filter("id < 3"))
    partition_sizes = [
        size
        for _, size in sorted_tuples(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000 * 3 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    "weights, reason",
    [((1, 1, None), "count_mismatch"), ((0.1, 0.2, -0.3), "zero_sum")],
)
def test_strict_mode_reports_area_with_invalid_weights(spark, weights, reason):
    with pytest.raises(RejectedInputError, match=f"north.*{reason}"):
        weather.check_weights(make_weather_points_df(spark, *weights), strict=True)


def test_negative_weights_are_accepted(spark):
    validated_df = weather.check_weights(
        make_weather_points_df(spark, 3, -1), strict=True
    )
    assert sorted_tuples(validated_df, "share") == [(-0.5,), (1.5,)]


def test_unknown_variables_and_invalid_documents_raise(spark):
    catalogue_df = make_df(spark, "weather_variables", [("rain",)])
    weather.require_variables(["rain"], catalogue_df)
    with pytest.raises(RejectedInputError, match="Rain"):
        weather.require_variables(["rain", "Rain"], catalogue_df)
    with pytest.raises(RejectedInputError, match="no_hourly"):
        weather.check_documents(
            make_weather_docs_df(spark, "{}"),
            make_weather_points_df(spark, 1),
            catalogue_df,
            strict=True,
        )
