"""Transform per-point weather responses into hourly series per area and market."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.errors import RejectedInputError
from gridcast.functions.measures import great_circle_km
from gridcast.functions.numbers import finite
from gridcast.operators.frames import (
    evaluate_once,
    fail_on_rejects,
    repartition_for_compute,
    prepare_for_skew_join,
    require_columns,
    unpivot_columns,
)
from gridcast.operators.gaps import Fill, regularize
from gridcast.operators.grid import hourly_grid, sample_hourly, time_spans
from gridcast.operators.medians import column_medians, small_median
from gridcast.settings import MARKET, WEATHER_VARIABLES, PreparationSettings
from gridcast.sources.storage import materialize
from gridcast.sources.weather_json import document_readings, read_documents

REJECTED_WEIGHT_STATUSES = ("count_mismatch", "zero_sum")
GAP_SITES_PER_TASK = 256
# Maximum number of points whose readings for one hour are grouped into a single task.
POINTS_PER_GROUP = 10_000

_MIN_WEIGHT_SUM = 1e-12
_MIN_DISTANCE_KM = 1.0


def require_variables(variables: Sequence[str], catalogue: DataFrame) -> None:
    """Raise if any requested variable is not a ``var_name`` in the archive's catalogue."""
    supported = (
        catalogue.filter(F.col("var_name").isin(*variables))
        .select("var_name")
        .distinct()
    )
    unknown = set(variables) - {row.var_name for row in supported.collect()}
    if unknown:
        raise RejectedInputError(
            f"The weather archive has no variables {sorted(unknown)}"
        )


def check_documents(
    documents: DataFrame,
    points: DataFrame,
    catalogue: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate raw weather documents.

    Return each document's status, timestamp count, number of unsupported variables requested, and
    whether its point is known. With ``strict``, raise if any status is not ``ok``.
    """
    summary = read_documents(documents).select(
        "doc_id", "point_id", "status", "n_times"
    )
    if strict:
        rejects = summary.filter(F.col("status") != "ok").select("doc_id", "status")
        fail_on_rejects(rejects, "weather documents")
    unsupported = (
        documents.select(
            "doc_id", F.explode(F.array_distinct("requested")).alias("var_name")
        )
        .join(catalogue, "var_name", "left_anti")
        .groupBy("doc_id")
        .agg(F.count("var_name").alias("n_unsupported"))
    )
    return (
        _with_known_point_flag(summary.join(unsupported, "doc_id", "left"), points)
        .fillna(0, ["n_unsupported"])
        .select("doc_id", "status", "n_times", "n_unsupported", "known_point")
    )


def parse_readings(
    documents: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Parse raw documents once and materialize the readings for reuse by downstream steps."""
    return materialize(
        document_readings(read_documents(documents), variables), "weather-readings"
    )


def rejected_documents(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Return documents that are invalid or reference an unknown point, each with its ``reason``."""
    documents = readings.filter("is_first").select("doc_id", "point_id", "status")
    reason = F.when(F.col("status") != "ok", F.col("status"))
    reason = reason.when(~F.col("known_point"), "unknown_point").alias("reason")
    checked = _with_known_point_flag(documents, points).select(
        "doc_id", "point_id", reason
    )
    return checked.filter(F.col("reason").isNotNull())


def check_weights(points: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return each point's area ``status`` and, if ``ok``, its normalized weight as ``share``.

    An area with no weights is ``unweighted``. Otherwise it is rejected if it has fewer weights than
    points (``count_mismatch``) or if they sum to zero (``zero_sum``). With ``strict``, raise if any
    area is rejected.
    """
    weights = points.select("point_id", "area", finite(F.col("weight")).alias("weight"))
    totals = weights.groupBy("area").agg(
        F.count("*").alias("n_points"),
        F.count("weight").alias("n_weights"),
        F.sum("weight").alias("total"),
    )
    status = (
        F.when(F.col("n_weights") == 0, "unweighted")
        .when(F.col("n_weights") < F.col("n_points"), "count_mismatch")
        .when(F.abs("total") < _MIN_WEIGHT_SUM, "zero_sum")
        .otherwise("ok")
    )
    share = F.when(F.col("status") == "ok", F.col("weight") / F.col("total"))
    checked = weights.join(
        prepare_for_skew_join(totals.withColumn("status", status)), "area"
    ).select(
        "point_id", "area", "n_points", "n_weights", "status", share.alias("share")
    )
    if strict:
        fail_on_rejects(rejected_areas(checked), "weights")
    return checked


def rejected_areas(checked_weights: DataFrame) -> DataFrame:
    """Return the areas with invalid weights, each with its ``reason``."""
    rejected = checked_weights.filter(F.col("status").isin(*REJECTED_WEIGHT_STATUSES))
    return rejected.select("area", F.col("status").alias("reason")).distinct()


def area_members(
    points: DataFrame,
    areas: DataFrame,
    keys: Sequence[str] = MARKET,
    *,
    weighted: bool = True,
) -> DataFrame:
    """Return the points of known, non-rejected areas; ``share`` is null in unweighted areas.

    With ``weighted=False``, all weights are ignored, so no area is rejected.
    """
    if not weighted:
        points = points.withColumn("weight", F.lit(None).cast("double"))
    valid_points = check_weights(points).filter(
        ~F.col("status").isin(*REJECTED_WEIGHT_STATUSES)
    )
    members = valid_points.join(areas, "area").select(
        "point_id", *keys, "area", "n_points", "share"
    )
    # Materialize so Spark has size statistics and can broadcast instead of shuffling hourly rows.
    return materialize(members, "area-members")


def point_hours(
    readings: DataFrame,
    variables: Sequence[str] = WEATHER_VARIABLES,
    members: DataFrame | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Sample each point every 60 minutes from its first reading, averaging duplicate timestamps.

    Args:
        members: the points to keep, with their ``area`` and any other columns to join on.
            Unless a group is too large, the points of a market or area are co-located in one
            partition per hour, so aggregating them needs no further shuffle.
        spans: each point's ``first_ts`` and ``last_ts``, overriding the range of its readings.
    """
    timestamped = readings.filter(F.col("ts").isNotNull())
    spans = time_spans(timestamped, ["point_id"]) if spans is None else spans
    if members is None:
        return sample_hourly(timestamped, spans, ["point_id"], variables)
    for partition_keys in (MARKET, ["area"]):
        if set(partition_keys) <= set(members.columns) and not _has_oversized_group(
            members, partition_keys
        ):
            joined_dfs = (df.join(members, "point_id") for df in (timestamped, spans))
            return sample_hourly(
                *joined_dfs, members.columns, variables, partition_keys
            )
    return sample_hourly(timestamped, spans, ["point_id"], variables).join(
        members, "point_id"
    )


def area_weather(
    hours: DataFrame,
    members: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
    *,
    rescale: bool = False,
) -> DataFrame:
    """Aggregate :func:`point_hours` per area; ``n_points`` counts the points present in each hour.

    Weighted areas sum value times share. Missing values count as zero, unless ``rescale``
    renormalizes by the shares of the non-null values. Unweighted areas use the mean or the median.
    """
    group_keys = [*keys, "area", "ts"]
    enriched = _with_member_columns(hours, members)
    has_weights = F.count("share") > 0

    def aggregate_points(
        points: DataFrame, unweighted_agg: Callable[[str], Column]
    ) -> DataFrame:
        weighted_agg = _rescaled_mean if rescale else _weighted_sum
        return points.groupBy(*group_keys).agg(
            F.count("*").alias("n_points"),
            *(
                F.when(has_weights, weighted_agg(name))
                .otherwise(unweighted_agg(name))
                .alias(name)
                for name in settings.variables
            ),
        )

    if settings.unweighted == "mean":
        return aggregate_points(enriched, F.avg)
    if not _has_oversized_group(members, ["area"]):
        return aggregate_points(enriched, small_median)
    enriched = materialize(enriched, "area-points")
    medians = column_medians(
        enriched.filter(F.col("share").isNull()), group_keys, settings.variables
    )
    combined = aggregate_points(enriched, lambda name: F.lit(None)).unionByName(
        medians, allowMissingColumns=True
    )
    return combined.groupBy(*group_keys).agg(
        *(F.max(c).alias(c) for c in ("n_points", *settings.variables))
    )


def mean_over_areas(
    weather: DataFrame,
    keys: Sequence[str] = MARKET,
    variables: Sequence[str] = WEATHER_VARIABLES,
) -> DataFrame:
    """Compute each variable's unweighted mean across areas, per series and timestamp."""
    require_columns(weather, [*keys, "ts", *variables], "the area weather")
    return weather.groupBy(*keys, "ts").agg(
        *(F.avg(name).alias(name) for name in variables)
    )


def fill_rules(settings: PreparationSettings) -> dict[str, Fill]:
    """Build rules that fill each variable's gaps independently, in both directions."""
    return {name: Fill(settings.fill_limit) for name in settings.variables}


def hourly_weather(
    weather: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Align the mean weather to each series' dense hourly grid and fill short gaps."""
    means = mean_over_areas(weather, keys, settings.variables)
    dense = regularize(
        hourly_grid(windows, keys, settings.tz), [means], keys, fill_rules(settings)
    )
    return dense.select(*keys, "ts", *settings.variables)


def underweighted_values(
    hours: DataFrame, members: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Return the ``shrunk`` sum and ``rescaled`` mean where a weighted area has missing values."""
    aggregations = {
        "n_present": F.count,
        "present_share": _non_null_weight_sum,
        "shrunk": _weighted_sum,
        "rescaled": _rescaled_mean,
    }
    wide_df = (
        hours.join(members.filter(F.col("share").isNotNull()), "point_id")
        .groupBy("area", "ts", "n_points")
        .agg(
            *(
                agg_fn(v).alias(f"{name}_{v}")
                for v in variables
                for name, agg_fn in aggregations.items()
            )
        )
    )
    unpivot_spec = {
        v: {name: f"{name}_{v}" for name in aggregations} for v in variables
    }
    long_df = unpivot_columns(
        wide_df, ["area", "ts", "n_points"], "var_name", unpivot_spec
    )
    return long_df.filter(F.col("n_present") < F.col("n_points")).drop("n_points")


def point_locations(points: DataFrame) -> DataFrame:
    """Select each point's area and coordinates."""
    return points.select("point_id", "area", "lat", "lon")


def neighbour_estimates(
    hours: DataFrame, points: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Impute missing values from the area's other points by inverse squared distance weighting.

    Only hours with a gap are joined to neighbours, and only within the same hour. Points with the
    same coordinates collapse into one site on both sides of the join, and the pairs are aggregated
    without being materialized.
    """
    site_keys = ["area", "ts", "lat", "lon"]
    missing_vars = F.array_compact(
        F.array(*(F.when(F.col(v).isNull(), v) for v in variables))
    )
    gap_hours = _filter_hours_with_gaps(hours, point_locations(points), variables)
    gaps = gap_hours.select(
        "point_id", *site_keys, F.explode(missing_vars).alias("var_name")
    )
    gaps = materialize(gaps, "weather-gaps")

    donor_coords = F.col("lat").alias("donor_lat"), F.col("lon").alias("donor_lon")
    donors = gap_hours.groupBy("area", "ts", *donor_coords).agg(
        *(F.count(v).alias(f"n_{v}") for v in variables),
        *(F.sum(v).alias(f"sum_{v}") for v in variables),
    )
    distance = great_circle_km(*map(F.col, ("lat", "lon", "donor_lat", "donor_lon")))
    pairs = evaluate_once(
        join_sites_to_donors(gaps.select(*site_keys).distinct(), donors),
        pull=F.pow(F.greatest(distance, F.lit(_MIN_DISTANCE_KM)), -2),
    )

    def interpolate(name: str) -> Column:
        weighted_sums = (
            F.sum(F.col("pull") * F.col(f"{stat}_{name}")) for stat in ("sum", "n")
        )
        return F.try_divide(*weighted_sums).alias(f"estimate_{name}")

    wide_df = pairs.groupBy(*site_keys).agg(
        *(F.sum(f"n_{v}").alias(f"n_{v}") for v in variables),
        *map(interpolate, variables),
    )
    unpivot_spec = {
        v: {"n_neighbours": f"n_{v}", "estimate": f"estimate_{v}"} for v in variables
    }
    estimates = unpivot_columns(wide_df, site_keys, "var_name", unpivot_spec).hint(
        "merge"
    )
    return gaps.join(estimates, [*site_keys, "var_name"]).select(
        "point_id", "ts", "var_name", "n_neighbours", "estimate"
    )


def join_sites_to_donors(sites: DataFrame, donors: DataFrame) -> DataFrame:
    """Join sites to donors on area and hour.

    Area-hours with many sites are salted to limit skew, with the donors replicated per salt value.
    """
    join_keys = ["area", "ts"]
    n_salts = F.col("n_shares")
    sites = materialize(sites, "gap-sites")
    salt_counts = sites.groupBy(join_keys).agg(
        F.ceil(F.count("*") / GAP_SITES_PER_TASK).alias("n_shares")
    )
    skewed_hours = materialize(salt_counts.filter(n_salts > 1), "large-hours")
    sites, donors = (
        df.join(skewed_hours, join_keys, "left").fillna(1, "n_shares")
        for df in (sites, donors)
    )
    salted_sites = sites.withColumn("share", F.pmod(F.xxhash64("lat", "lon"), n_salts))
    replicated_donors = donors.withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return repartition_for_compute(salted_sites, *join_keys, "share").join(
        replicated_donors.drop("n_shares"), [*join_keys, "share"]
    )


def _filter_hours_with_gaps(
    hours: DataFrame, locations: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Keep all rows of the area-hours that have a missing value. ``hours`` is scanned once."""
    enriched = _with_member_columns(hours, locations)
    group_keys = ["area", "ts"]
    has_gap = reduce(operator.or_, map(F.isnull, variables), F.lit(False))
    if _has_oversized_group(locations, ["area"]):
        enriched = materialize(enriched, "placed-hours")
        return enriched.join(
            enriched.filter(has_gap).select(group_keys), group_keys, "left_semi"
        )
    flagged = enriched.withColumn(
        "_has_gap", F.bool_or(has_gap).over(Window.partitionBy(group_keys))
    )
    return materialize(
        flagged.filter("_has_gap AND area IS NOT NULL").drop("_has_gap"), "gap-hours"
    )


def _with_member_columns(hours: DataFrame, members: DataFrame) -> DataFrame:
    """Add the ``members`` columns. If already present, skip the join to preserve partitioning."""
    return (
        hours
        if set(members.columns) <= set(hours.columns)
        else hours.join(members, "point_id")
    )


def _has_oversized_group(members: DataFrame, group: Sequence[str]) -> bool:
    return (
        not members.groupBy(*group)
        .count()
        .filter(F.col("count") > POINTS_PER_GROUP)
        .isEmpty()
    )


def _with_known_point_flag(documents: DataFrame, points: DataFrame) -> DataFrame:
    known_points = points.select("point_id", F.lit(True).alias("known_point"))
    return documents.join(known_points, "point_id", "left").fillna(
        False, ["known_point"]
    )


def _weighted_sum(name: str) -> Column:
    return F.coalesce(F.sum(F.col(name) * F.col("share")), F.lit(0.0))


def _non_null_weight_sum(name: str) -> Column:
    return F.sum(F.when(F.col(name).isNotNull(), F.col("share")).otherwise(0.0))


def _rescaled_mean(name: str) -> Column:
    weight_sum = _non_null_weight_sum(name)
    return F.when(
        F.abs(weight_sum) >= _MIN_WEIGHT_SUM, _weighted_sum(name) / weight_sum
    )
