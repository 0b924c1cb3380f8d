"""Incrementally recompute a stored hourly target and its features for late-arriving prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.features import PRICE_FEATURES
from gridcast.functions import clock
from gridcast.operators.frames import series_join_keys, union_all
from gridcast.operators.gaps import fill_gaps, filled_flag_name
from gridcast.operators.grid import time_spans, filter_to_spans
from gridcast.plans import prices
from gridcast.plans.dataset import midnight_price_features
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources.storage import materialize

TARGET_COLUMNS = ("ts", "y", "is_filled", "n_values")

_MAX_FEATURE_LOOKBACK_HOURS = max(feature.hours for feature in PRICE_FEATURES.values())


def find_stale_hours(
    lines: DataFrame, is_new: Column, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Find the hours whose median may have changed because of new cleaned lines.

    These are the hours with new lines and, if a series' directions differ for the first time,
    every hour with a line whose price changes under the new price rule.
    """
    rule_changes = (
        lines.filter(prices.directions_differ())
        .groupBy(*keys)
        .agg(F.bool_and(is_new).alias("is_first_difference"))
        .filter("is_first_difference")
    )
    rule_changes = materialize(rule_changes, "flipped-rules")
    repriced = lines.filter(~F.col("price").eqNullSafe(F.col("upward")))
    affected_dfs = [
        lines.filter(is_new),
        repriced.join(rule_changes, series_join_keys(keys), "left_semi"),
    ]
    return union_all(df.select(*keys, "ts") for df in affected_dfs).dropna().distinct()


def recompute_target(
    stored_target: DataFrame,
    changed_hours: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Apply new or revised hourly prices to a dense target and return the rows that change.

    Gap filling depends only on the nearest observations, so each series is refilled only between
    the stored observations that bound its changes.
    """
    # Materialize the spans; otherwise Spark would broadcast the hourly side of the join.
    joined = stored_target.join(
        materialize(time_spans(changed_hours, keys), "changed-spans"),
        series_join_keys(keys),
    )
    observed_ts = F.when(F.col("n_values") > 0, F.col("ts"))
    prev_observed_ts = F.max(F.when(F.col("ts") < F.col("first_ts"), observed_ts))
    next_observed_ts = F.min(F.when(F.col("ts") > F.col("last_ts"), observed_ts))
    spans = joined.groupBy(*keys).agg(
        F.coalesce(prev_observed_ts, F.min("ts")).alias("first_ts"),
        F.coalesce(next_observed_ts, F.max("ts")).alias("last_ts"),
    )
    spans = materialize(spans, "enclosing-spans")
    value_columns = TARGET_COLUMNS[1:]
    existing = filter_to_spans(stored_target, spans, keys).select(
        *keys, "ts", F.struct(*value_columns).alias("old")
    )
    merged = existing.join(
        changed_hours.select(*keys, "ts", "y", "n_values"), [*keys, "ts"], "left"
    )
    merged = merged.withColumns(
        {
            "y": F.coalesce("y", F.when(F.col("old.n_values") > 0, F.col("old.y"))),
            "n_values": F.coalesce("n_values", "old.n_values"),
        }
    )
    return (
        fill_gaps(merged, keys, prices.fill_rules(settings))
        .withColumnRenamed(filled_flag_name("y"), "is_filled")
        .filter(~F.col("old").eqNullSafe(F.struct(*value_columns)))
        .select(*keys, *TARGET_COLUMNS)
    )


def target_recompute_spans(
    observed_spans: DataFrame,
    changed_hours: DataFrame,
    keys: Sequence[str],
    settings: PreparationSettings,
) -> DataFrame:
    """Return a time span per series covering all rows that :func:`recompute_target` needs.

    Each of ``observed_spans`` (e.g. one per time block) must start and end with an observation.
    """
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")
    endpoint = F.col("at")
    endpoints = observed_spans.select(
        *keys, F.explode(F.array(first_ts, last_ts)).alias("at")
    )
    lower_bound = F.coalesce(
        F.max(F.when(endpoint < first_ts, endpoint)),
        clock.add_hours(F.min(first_ts), -settings.fill_limit),
    )
    upper_bound = F.coalesce(
        F.min(F.when(endpoint > last_ts, endpoint)),
        clock.add_hours(F.max(last_ts), settings.fill_limit),
    )
    joined = time_spans(changed_hours, keys).join(
        endpoints, series_join_keys(keys), "left"
    )
    return joined.groupBy(*keys).agg(
        lower_bound.alias("first_ts"), upper_bound.alias("last_ts")
    )


def feature_recompute_spans(revised_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target time span per series that :func:`recompute_origin_features` needs."""
    offsets = {
        "first_ts": -_MAX_FEATURE_LOOKBACK_HOURS,
        "last_ts": _MAX_FEATURE_LOOKBACK_HOURS,
    }
    return time_spans(revised_rows, keys).withColumns(
        {name: clock.add_hours(name, offset) for name, offset in offsets.items()}
    )


def recompute_origin_features(
    target: DataFrame, revised_rows: DataFrame, keys: Sequence[str], tz: str
) -> DataFrame:
    """Recompute price features for midnight origins whose lookback overlaps the revised span."""
    input_spans = materialize(
        feature_recompute_spans(revised_rows, keys), "feature-spans"
    )
    affected_spans = input_spans.withColumn(
        "first_ts", clock.add_hours("first_ts", _MAX_FEATURE_LOOKBACK_HOURS)
    )
    origins = midnight_price_features(
        filter_to_spans(target, input_spans, keys), keys, tz
    )
    return filter_to_spans(origins, affected_spans, keys, "origin")
