"""Deduplicate overlapping day-ahead documents into one price per area and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.frames import (
    fail_on_rejects,
    prepare_for_skew_join,
    require_columns,
)
from gridcast.operators.gaps import Fill, filled_flag_name, regularize
from gridcast.operators.grid import hourly_grid
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources.dayahead_xml import document_points, hourly_candidates


def check_documents(
    documents: DataFrame, areas: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Summarize each parsed document's status, point count and time range.

    ``known_zone`` flags documents whose zone maps to an area. With ``strict``, raise an error if
    any status is not ``ok``.
    """
    summary = documents.select(
        "doc_id",
        "eic",
        "status",
        F.size("points").cast("long").alias("n_points"),
        "n_undated",
        F.timestamp_seconds(F.array_min("points.at")).alias("first_ts"),
        F.timestamp_seconds(F.array_max("points.at")).alias("last_ts"),
    )
    if strict:
        rejects = summary.filter(F.col("status") != "ok").select("doc_id", "status")
        fail_on_rejects(rejects, "day-ahead documents")
    zones = areas.select("eic", F.lit(True).alias("known_zone")).distinct()
    return summary.join(prepare_for_skew_join(zones), "eic", "left").fillna(
        False, ["known_zone"]
    )


def rejected_documents(documents: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the ``reason`` for each document with a bad status, unknown zone or undated points."""
    reason = F.when(F.col("status") != "ok", F.col("status"))
    reason = reason.when(~F.col("known_zone"), "unknown_zone")
    reason = reason.when(F.col("n_undated") > 0, "undated_points")
    checked = check_documents(documents, areas).select(
        "doc_id", "eic", reason.alias("reason")
    )
    return checked.filter(F.col("reason").isNotNull())


def candidate_precedence(price: str = "price") -> Column:
    """Build a sort key that ranks candidates by earliest batch, then lowest document ID.

    Deduplication keeps the candidate with the smallest key, even if its price is null.
    """
    return F.struct("batch_seq", "doc_id", F.col(price).alias("da_price_eur"))


def area_prices(
    documents: DataFrame, areas: DataFrame, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return one ``da_price_eur`` per area and sampled hour, with its source document.

    Overlaps are deduplicated per zone, before the join fans rows out to the zone's areas.
    """
    deduplicated = (
        hourly_candidates(documents)
        .groupBy("eic", "ts")
        .agg(F.min(candidate_precedence()).alias("winner"))
        .select("eic", "ts", "winner.*")
    )
    return deduplicated.join(areas, "eic").select(
        *keys, "area", "ts", "da_price_eur", "batch_seq", "doc_id"
    )


def mean_over_areas(prices: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Compute the mean (``da_mean``) and count of area prices per series and timestamp."""
    require_columns(prices, [*keys, "ts", "da_price_eur"], "the day-ahead prices")
    return prices.groupBy(*keys, "ts").agg(
        F.avg("da_price_eur").alias("da_mean"), F.count("da_price_eur").alias("n_areas")
    )


def fill_rules(settings: PreparationSettings) -> dict[str, Fill]:
    """Return rules that fill day-ahead gaps only after an observation."""
    return {"da_mean": Fill(settings.fill_limit, backward=False)}


def hourly_dayahead(
    prices: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Align ``da_mean`` to each series' hourly grid and fill short gaps."""
    grid = hourly_grid(windows, keys, settings.tz)
    dense = regularize(
        grid, [mean_over_areas(prices, keys)], keys, fill_rules(settings)
    )
    return dense.select(
        *keys,
        "ts",
        "da_mean",
        F.col(filled_flag_name("da_mean")).alias("is_filled"),
        F.coalesce("n_areas", F.lit(0)).alias("n_areas"),
    )


def overlap_conflicts(documents: DataFrame) -> DataFrame:
    """Return zone-hours with conflicting prices; a null conflicts with any non-null price."""
    hourly_stats = (
        hourly_candidates(documents)
        .groupBy("eic", "ts")
        .agg(
            F.count("*").alias("n_docs"),
            F.count("price").alias("n_prices"),
            F.min(candidate_precedence()).alias("winner"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    is_partly_null = F.col("n_prices").between(1, F.col("n_docs") - 1)
    kept_price = F.col("winner.da_price_eur").alias("kept_price")
    return hourly_stats.filter((F.col("low") < F.col("high")) | is_partly_null).select(
        "eic", "ts", "n_docs", "winner.doc_id", kept_price, "low", "high"
    )


def sampling_error(documents: DataFrame) -> DataFrame:
    """Compare on-the-hour prices with the mean of each hour's sub-hourly prices, per zone."""
    subhourly_points = document_points(
        documents.filter(F.col("status") == "ok")
    ).filter((F.col("step_minutes") < 60) & F.col("price").isNotNull())
    sampled_price = F.max(
        F.when(F.unix_seconds("ts") % clock.SECONDS_PER_HOUR == 0, F.col("price"))
    )
    hourly_errors = subhourly_points.groupBy(
        "eic", "doc_id", clock.epoch_hours("ts")
    ).agg((sampled_price - F.avg("price")).alias("error"))
    return hourly_errors.groupBy("eic").agg(
        F.count("*").alias("n_hours"),
        F.count_if(F.col("error").isNull()).alias("n_unsampled"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )
