"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from gridcast.operators.gaps import Fill, fill_gaps
from gridcast.plans import dataset, feeds, weather
from gridcast.plans.examples import join_matrix_cells
from gridcast.queries.catalog import QUERIES
from gridcast.sources.tables import InputTables


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 9999,
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield get_physical_plan
    for name in overrides:
        spark.conf.unset(name)


def assert_plan_is_scalable(plan):
    for node in ("Python", "InArrow", "Cartesian", "Broadcast", "SinglePartition"):
        assert node not in plan
    for partitioning in re.findall(r"windowspecdefinition\(([^(]*)", plan):
        assert re.match(r"market_id#\d+L, (_block|_group|ts)#\d+L?,", partitioning)


def test_daily_dataset_parses_once_and_avoids_whole_series_partitions(
    spark, awkward, plan_of
):
    tables = InputTables(spark, awkward)
    series = dataset.hourly_series(feeds.load(tables), tables["markets"])
    plan = plan_of(dataset.daily_dataset(series))
    assert_plan_is_scalable(plan)
    assert plan.count("from_xml(") == 1
    assert "price_rows.parquet" not in plan and plan.count("gridcast-typed-lines") == 1


@pytest.mark.parametrize("name", ["horizon_scores", "baseline_selection"])
def test_date_filters_are_pushed_down_to_all_target_scans(
    spark, awkward, plan_of, name
):
    scans = re.findall(
        r"daily_targets.parquet.*", plan_of(QUERIES[name](spark, awkward))
    )
    pushed_filters = [scan.partition("PushedFilters")[2] for scan in scans]
    assert len(pushed_filters) == 2 and all(
        "GreaterThanOrEqual(origin" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["price_features", "weather_features", "price_autocorrelation"]
)
def test_hourly_windows_are_partitioned_by_time_block(spark, awkward, plan_of, name):
    assert_plan_is_scalable(plan_of(QUERIES[name](spark, awkward)))


def test_weather_aggregates_to_market_means_in_one_shuffle(spark, awkward, plan_of):
    plan = plan_of(
        weather.mean_over_areas(feeds.area_weather(InputTables(spark, awkward)))
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*\bts#", plan)) == 1


def test_gap_filling_shuffles_neighbours_only_for_null_values(spark, plan_of):
    series_df = spark.range(9).selectExpr(
        "id % 2 AS k", "timestamp(id * 3600) AS ts", "ln(id) AS y"
    )
    plan = plan_of(fill_gaps(series_df, ["k"], {"y": Fill()}))
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning\(k#\d+L, _group.*\n(.*)", plan
    )
    assert "_seen_y" not in shuffle_input
    assert (
        len(re.findall(r"WHEN isnull\(y#\d+\) THEN _(?:before|after)_y", shuffle_input))
        == 2
    )


def test_days_are_exploded_to_origins_after_last_shuffle(spark, plan_of):
    series_df = spark.range(99).selectExpr("timestamp(id * 3600) AS ts", "ln(id) AS y")
    plan = plan_of(dataset.midnight_price_features(series_df, [], "UTC"))
    assert re.search(r"Generate explode.*\[_shift#", plan.partition("Exchange")[0])


def test_matrix_join_unpivots_cells_after_shuffle(spark, plan_of):
    old_df, new_df = (
        spark.range(n, n + 2).selectExpr("id", f"{n} AS x") for n in (0, 1)
    )
    cells_df = join_matrix_cells(old_df, new_df, ["id"])
    assert "Generate" not in plan_of(cells_df).partition("Exchange")[2]
    assert sorted(cells_df.collect()) == [
        (0, "x", 0, None),
        (1, "x", 0, 1),
        (2, "x", None, 1),
    ]


def test_holdout_date_filters_are_pushed_down_to_both_scans(spark, awkward, plan_of):
    plan = plan_of(QUERIES["holdout_split"](spark, awkward))
    assert (
        len(re.findall(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(origin", plan)) == 2
    )


def test_unused_columns_are_pruned(spark, awkward, plan_of):
    plan = plan_of(QUERIES["expanding_folds"](spark, awkward))
    schemas = set(re.findall(r"ReadSchema: (.*)", plan))
    assert schemas == {"struct<market_id:bigint,origin:timestamp>"}
