"""Streaming tests with late and out-of-order data, a restart per batch, and mid-batch failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridcast.features import FEATURES
from gridcast.models.forecaster import ForecastProblem, fit
from gridcast.models.settings import BoostSettings
from gridcast.operators.grid import BLOCK_HOURS
from gridcast.settings import PreparationSettings
from gridcast.streaming import forecasts, prices, target, weather
from gridcast.streaming.runner import read_file_stream
from tests.builders import (
    column,
    dayahead_doc,
    make_df,
    midnight,
    price_line,
    sorted_tuples,
    utc,
    weather_doc,
)
from tests.stops import fail_before_write


class StreamingInputDir:
    """A Parquet directory used as the streaming source for an input table."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.table = table
        self.folder = base_dir / table
        self.folder.mkdir()

    @property
    def stream(self):
        return read_file_stream(self.spark, str(self.folder), self.table)

    def deliver(self, *rows):
        make_df(self.spark, self.table, rows).coalesce(1).write.parquet(
            str(self.folder), "append"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamingInputDir(spark, tmp_path, table)


def drain_with_write_failure(table, job):
    with fail_before_write(table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.drain()


def at(hour, upward="1", downward="1", **kwargs):
    return price_line(f"2024-09-01 {hour}:00", upward, downward, **kwargs)


def test_replayed_batch_appends_file_exactly_once(inbox, output):
    file_source = inbox("price_files")
    payload = "datetime_from,datetime_to,area,Target\n,,north,5\n,,north,5"
    file_source.deliver(
        (1, 1, utc("2024-09-02"), payload), (2, 1, utc("2024-09-02"), None)
    )
    drain_with_write_failure(
        "quarantined_price_files", prices.clean_files(file_source.stream, output)
    )
    assert sorted_tuples(
        prices.clean_files(file_source.stream, output).drain(), "price"
    ) == [(5,), (5,)]
    assert sorted_tuples(
        output.read("quarantined_price_files"), "file_id", "reason"
    ) == [(2, "empty")]


def test_late_older_version_does_not_overwrite_latest_price(inbox, output):
    price_source = inbox("price_rows")
    for row in (
        at("0", None, "2", received="2024-09-05"),
        at("00", "9", received="2024-09-04"),
    ):
        price_source.deliver(row)
        latest_df = prices.latest_prices(price_source.stream, output).drain()
    assert sorted_tuples(latest_df, "upward", "downward", "n_rows") == [(None, 2, 2)]


def test_late_rows_split_and_close_outages(inbox, output):
    price_source = inbox("price_rows")

    def collect_outage_hours():
        return column(
            prices.price_outages(price_source.stream, output).drain(),
            "n_hours",
            "gap_start",
        )

    price_source.deliver(at(0), at(12), at(6, None, "junk"))
    assert collect_outage_hours() == [11]
    price_source.deliver(at(5), at(12))
    drain_with_write_failure(
        "price_outages", prices.price_outages(price_source.stream, output)
    )
    assert collect_outage_hours() == [4, 6]
    price_source.deliver(at(1), at(8))
    assert collect_outage_hours() == []


def test_late_document_without_price_removes_premium(spark, inbox, output):
    price_source = inbox("price_rows")
    dayahead_source = inbox("dayahead_docs")
    areas_df = make_df(spark, "market_areas", [("north", 1, "Z1")])

    def collect_premiums():
        job = prices.price_premium(
            price_source.stream, dayahead_source.stream, areas_df, output
        )
        return column(job.drain(), "premium")

    dayahead_source.deliver(dayahead_doc(1, [10, 10, 10], batch=1), dayahead_doc(2, []))
    price_source.deliver(at(0, "20", "40"), at(1, "15", None), at(1, market=2))
    assert collect_premiums() == [20, 5]
    dayahead_source.deliver(dayahead_doc(3, [25, "n/a"]))
    assert collect_premiums() == [5]
    assert sorted_tuples(
        output.read("quarantined_dayahead_docs"), "doc_id", "reason"
    ) == [(2, "empty")]


def test_rule_change_recomputes_earlier_hours(inbox, output):
    price_source = inbox("price_rows")

    def collect_hourly_prices():
        rows = sorted_tuples(
            target.hourly_prices(price_source.stream, output).drain(),
            "ts",
            "n_values",
            "y",
        )
        return [row[1:] for row in rows]

    price_source.deliver(at(0, "0", "0"), at(0, None, "8"), at(0, None, "8"))
    assert collect_hourly_prices() == [(5, 0)]
    price_source.deliver(at(9, "1", "3"))
    drain_with_write_failure(
        "hourly_prices", target.hourly_prices(price_source.stream, output)
    )
    assert collect_hourly_prices() == [(7, 8), (3, 2)]
    price_source.deliver(at(10, None, "4"))
    assert collect_hourly_prices() == [(7, 8), (3, 2), (2, 4)]


def test_row_after_midnight_updates_earlier_interpolated_hour(spark, inbox, output):
    price_source = inbox("price_rows")
    markets_df = make_df(spark, "markets", [(1, date(2024, 9, 1), date(2024, 9, 3))])

    def build_job():
        return target.midnight_features(price_source.stream, markets_df, output)

    assert column(build_job().drain(), "fe_bd_origin_dow", "origin") == [6, 0, 1]
    price_source.deliver(at(21, "10", "10"))
    assert column(build_job().drain(), "fe_bd_lag_1", "origin") == [None, 10, None]
    price_source.deliver(price_line("2024-09-03 1:00", "38", "38"))
    drain_with_write_failure("midnight_features", build_job())
    assert column(build_job().drain(), "fe_bd_lag_1", "origin") == [None, 12, 36]


def test_single_hour_batch_prunes_old_time_block_partitions(spark, inbox, output):
    price_source = inbox("price_rows")
    markets_df = make_df(spark, "markets", [(1, date(2023, 9, 1), date(2024, 9, 3))])
    price_source.deliver(price_line("2023-09-01 5:00", "1", "1"), at(19, "4", "4"))
    target.midnight_features(price_source.stream, markets_df, output).drain()
    batch_block = int(utc("2024-09-01").timestamp()) // 3600 // BLOCK_HOURS
    for file in Path(output.folder).glob("*/*/time_block=*/*.parquet"):
        if int(file.parent.name.partition("=")[2]) < batch_block - 1:
            file.write_bytes(b"damaged on purpose, so that opening it fails")
    price_source.deliver(at(22, "7", "7"))
    features_df = target.midnight_features(
        price_source.stream, markets_df, output
    ).drain()
    assert column(features_df, "fe_bd_lag_1", "origin")[-2] == 7


def test_late_weather_updates_averages_fills_gaps_and_shifts_time_grid(
    spark, inbox, output
):
    weather_source = inbox("weather_docs")
    points_df = make_df(
        spark, "weather_points", [(1, "north", 57, 24, 1), (2, "north", 58, 24, 1)]
    )
    areas_df = make_df(spark, "market_areas", [("north", 1, None)])

    def build_job():
        settings = PreparationSettings(variables=("temperature_2m",))
        return weather.area_weather(
            weather_source.stream, points_df, areas_df, output, settings
        )

    def collect_temperatures():
        return {
            f"{ts:%H:%M}": value
            for ts, value in sorted_tuples(build_job().drain(), "ts", "temperature_2m")
        }

    weather_source.deliver(
        weather_doc(1, 1, {"02:00": 10}), weather_doc(2, 2, {"02:00": 2})
    )
    assert collect_temperatures() == {"02:00": 6}
    weather_source.deliver(
        weather_doc(3, 1, {"04:00": 8}), weather_doc(4, 2, {"02:00": 6})
    )
    drain_with_write_failure("area_weather", build_job())
    assert collect_temperatures() == {"02:00": 7, "03:00": 0, "04:00": 4}
    weather_source.deliver(
        weather_doc(5, 1, {"01:30": 6}), weather_doc(6, 9, {"01:00": 1})
    )
    assert collect_temperatures() == {"01:30": 3, "02:00": 2, "02:30": 0, "03:30": 0}
    quarantined = sorted_tuples(
        output.read("quarantined_weather_docs"), "doc_id", "reason"
    )
    assert quarantined == [(6, "unknown_point")]


def test_restarted_stream_reuses_models_and_forecasts_each_origin_once(
    spark, inbox, output
):
    feature_source = inbox("daily_features")
    rows = [(1, midnight("2024-08-30", n), *[n] * len(FEATURES)) for n in range(4)]
    features_df = make_df(spark, "daily_features", rows)
    training_df = features_df.withColumn("target_0", features_df.fe_bd_lag_1)
    forecaster = fit(
        training_df, BoostSettings(n_trees=3), ForecastProblem(horizons=(0,))
    )
    remaining_forecasters = [forecaster]
    for batch in (rows[2:], rows[:3]):
        feature_source.deliver(*batch)
        actual_df = forecasts.daily_forecasts(
            feature_source.stream, remaining_forecasters.pop, output
        ).drain()
    expected_df = forecaster.predict(features_df)
    assert sorted_tuples(actual_df, "origin", "yhat_t0") == sorted_tuples(
        expected_df, "origin", "yhat_t0"
    )
    assert column(actual_df, "after_training", "origin") == [False, False, True, True]


def test_weekly_errors_handle_out_of_order_days_across_week_boundary(inbox, output):
    target_source = inbox("daily_targets")
    sunday, monday = (
        (1, midnight("2024-10-27", n), *[3.0 * n] * 23, None) for n in (0, 1)
    )
    target_source.deliver(monday)
    assert forecasts.weekly_errors(target_source.stream, output).drain().count() == 0
    target_source.deliver(sunday, monday)
    actual_df = forecasts.weekly_errors(target_source.stream, output).drain()
    assert sorted_tuples(actual_df) == [(1, date(2024, 10, 28), 23, 3, 3)]
