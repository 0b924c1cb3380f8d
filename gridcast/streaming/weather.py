"""Streaming aggregation of per-point weather responses into area weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.jobs.output import OutputStore
from gridcast.operators.frames import run_concurrently
from gridcast.operators.grid import (
    bounding_spans,
    time_spans,
    blocks_in_spans,
    filter_to_spans,
)
from gridcast.plans import weather
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources.storage import materialize
from gridcast.sources.versioned import compute_changeset
from gridcast.sources.weather_json import document_readings, read_documents
from gridcast.streaming.runner import StreamJob, foreach_batch_sink

_POINT_KEYS = ["point_id"]
_SPANS_SCHEMA = "point_id bigint, first_ts timestamp, last_ts timestamp"


def area_weather(
    documents: DataFrame,
    points: DataFrame,
    areas: DataFrame,
    output: OutputStore,
    settings: PreparationSettings = PreparationSettings(),
) -> StreamJob:
    """Maintain ``area_weather`` and append rejected documents to ``quarantined_weather_docs``.

    The state is ``weather_readings`` and the ``weather_spans`` that they cover. Each batch
    recomputes only the affected time span of each area, reads only the time blocks in those
    spans, and upserts the hours that changed.
    """
    members = weather.area_members(points, areas)
    readings_stream = document_readings(read_documents(documents), settings.variables)
    readings = output.table("weather_readings", readings_stream.schema, by_time=True)
    spans = output.table("weather_spans", _SPANS_SCHEMA)
    quarantine = output.table("quarantined_weather_docs")

    def aggregate_by_area(
        point_readings: DataFrame, point_spans: DataFrame
    ) -> DataFrame:
        readings_in_span = filter_to_spans(point_readings, point_spans, _POINT_KEYS)
        hours = weather.point_hours(
            readings_in_span, settings.variables, members, point_spans
        )
        return weather.area_weather(hours, members, MARKET, settings).drop("n_points")

    schema = aggregate_by_area(readings.read(blocks=()), spans.read()).schema
    table = output.table("area_weather", schema, by_time=True)

    def write_batch(batch: DataFrame, batch_key: str) -> None:
        new_readings = readings.append(batch, batch_key)
        new_spans, _ = run_concurrently(
            output.spark,
            lambda: spans.append(
                time_spans(new_readings, _POINT_KEYS).dropna(), batch_key
            ),
            lambda: quarantine.append(
                weather.rejected_documents(new_readings, points), batch_key
            ),
        )
        affected = _affected_spans(
            bounding_spans(spans.read(before=batch_key), _POINT_KEYS), new_spans
        )
        stale_spans = materialize(
            bounding_spans(affected.join(members, _POINT_KEYS), ["area"]), "stale-areas"
        )
        point_spans = _clip_spans(
            bounding_spans(spans.read(), _POINT_KEYS), stale_spans.join(members, "area")
        )
        point_spans = materialize(point_spans, "stale-points")
        blocks = blocks_in_spans(stale_spans)
        recomputed = aggregate_by_area(readings.read(blocks=blocks), point_spans)
        existing = filter_to_spans(table.read(blocks=blocks), stale_spans, ["area"])
        table.upsert(compute_changeset(existing, recomputed, table.keys), batch_key)

    return StreamJob(
        table,
        [foreach_batch_sink(readings_stream, output, "area_weather", write_batch)],
    )


def _affected_spans(existing_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return each point's new span, extended across any gap to its existing span.

    A new earliest reading that is misaligned with the existing hourly grid shifts the grid, which
    invalidates every hour for that point.
    """
    new_first = F.col("first_ts")
    old_first = F.col("old_first")
    old_last = F.col("old_last")
    lead_seconds = F.unix_seconds(old_first) - F.unix_seconds(new_first)
    shifts_grid = (lead_seconds > 0) & (lead_seconds % clock.SECONDS_PER_HOUR != 0)
    return new_spans.join(
        existing_spans.toDF(*_POINT_KEYS, "old_first", "old_last"), _POINT_KEYS, "left"
    ).select(
        *_POINT_KEYS,
        F.least(new_first, old_last).alias("first_ts"),
        F.greatest("last_ts", old_first, F.when(shifts_grid, old_last)).alias(
            "last_ts"
        ),
    )


def _clip_spans(spans: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clip each point's span to its bounds, keeping the start aligned to the point's hourly grid."""
    bounds = bounds.select(*_POINT_KEYS, "first_ts", "last_ts").toDF(
        *_POINT_KEYS, "earliest", "latest"
    )
    hours_to_skip = F.greatest(-clock.hours_between("earliest", "first_ts"), F.lit(0))
    return spans.join(bounds, _POINT_KEYS).select(
        *_POINT_KEYS,
        clock.add_hours("first_ts", hours_to_skip).alias("first_ts"),
        F.least("last_ts", "latest").alias("last_ts"),
    )
