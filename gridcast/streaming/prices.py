"""Streaming price jobs: cleaned prices, latest versions, outages and premiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.jobs.output import OutputStore
from gridcast.operators.frames import run_concurrently, union_all
from gridcast.operators.runs import build_hourly_runs, merge_runs
from gridcast.plans import dayahead, prices
from gridcast.plans.prices import DIRECTIONS
from gridcast.settings import MARKET, MARKET_ZONE
from gridcast.sources import dayahead_xml, price_csv
from gridcast.sources.storage import materialize
from gridcast.sources.versioned import DELETED_COLUMN, compute_changeset
from gridcast.streaming.runner import StreamJob, foreach_batch_sink

_AREA_KEYS = [*MARKET, "area"]
_RUNS_SCHEMA = "market_id bigint, area string, first_ts timestamp, last_ts timestamp"


def parse_timed_lines(lines: DataFrame, tz: str) -> DataFrame:
    """Parse prices and timestamps from raw lines, dropping rows without a valid timestamp."""
    return prices.read_times(prices.read_directions(lines), tz).filter(
        F.col("ts").isNotNull()
    )


def clean_files(
    files: DataFrame, output: OutputStore, tz: str = MARKET_ZONE
) -> StreamJob:
    """Append valid files to ``file_prices`` and rejected files to ``quarantined_price_files``."""
    inspected = price_csv.inspect_files(files)
    table = output.table("file_prices", prices.FILE_PRICES_SCHEMA)
    quarantine = output.table("quarantined_price_files")

    def write_batch(batch: DataFrame, batch_key: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: table.append(prices.clean_files(batch, tz), batch_key),
            lambda: quarantine.append(price_csv.rejected_files(batch), batch_key),
        )

    return StreamJob(
        table, [foreach_batch_sink(inspected, output, "file_prices", write_batch)]
    )


def latest_prices(
    lines: DataFrame, output: OutputStore, tz: str = MARKET_ZONE
) -> StreamJob:
    """Upsert each interval's latest received version and version count into ``latest_prices``.

    Ties on ``received_at`` are broken by the highest upward price, then the highest downward price.
    """
    version = F.struct("received_at", *DIRECTIONS)
    latest = (
        parse_timed_lines(lines, tz)
        .filter(F.col("area").isNotNull())
        .groupBy(*_AREA_KEYS, "interval_start")
        .agg(F.max(version).alias("line"), F.count("*").alias("n_rows"))
        .select("*", "line.*")
        .select(*_AREA_KEYS, "interval_start", *DIRECTIONS, "received_at", "n_rows")
    )
    table = output.table("latest_prices", latest.schema)
    return StreamJob(
        table,
        [foreach_batch_sink(latest, output, "latest_prices", table.upsert, "update")],
    )


def price_outages(
    lines: DataFrame, output: OutputStore, tz: str = MARKET_ZONE, max_gap_hours: int = 3
) -> StreamJob:
    """Maintain ``price_outages``: gaps longer than ``max_gap_hours`` between reported prices.

    The only state is ``reported_runs``, which stores each area's outage-free time spans. New hours
    can only extend or merge runs, which shortens, splits or deletes the outages between them.
    """
    runs = output.table("reported_runs", _RUNS_SCHEMA)
    table = output.table("price_outages", _gaps_between_runs(runs.read()).schema)

    def write_batch(batch: DataFrame, batch_key: str) -> None:
        new_runs = materialize(
            build_hourly_runs(batch.distinct(), _AREA_KEYS, bridge=max_gap_hours),
            "new-runs",
        )
        existing_runs = runs.read().join(new_runs, _AREA_KEYS, "left_semi")
        merged = merge_runs(
            existing_runs.unionByName(new_runs), _AREA_KEYS, bridge=max_gap_hours
        )
        merged = runs.upsert(merged, batch_key)
        existing_outages = table.read().join(merged, _AREA_KEYS, "left_semi")
        table.upsert(
            compute_changeset(existing_outages, _gaps_between_runs(merged), table.keys),
            batch_key,
        )

    reported = parse_timed_lines(lines, tz).filter(F.coalesce(*DIRECTIONS).isNotNull())
    hours = reported.select(*_AREA_KEYS, "ts").dropna()
    return StreamJob(
        table, [foreach_batch_sink(hours, output, "price_outages", write_batch)]
    )


def price_premium(
    lines: DataFrame,
    documents: DataFrame,
    areas: DataFrame,
    output: OutputStore,
    tz: str = MARKET_ZONE,
) -> StreamJob:
    """Maintain ``price_premium``: each area-hour's mean balancing price minus its day-ahead price.

    Both streams are unioned into one stateful aggregation per area-hour, which holds a sum, a count
    and the highest-precedence day-ahead candidate. A stream-stream join would have to keep every
    input row in state.
    """
    balancing = parse_timed_lines(lines, tz).join(areas, _AREA_KEYS, "left_semi")
    balancing = balancing.select(
        *_AREA_KEYS, "ts", F.explode(F.array(*DIRECTIONS)).alias("value")
    )
    parsed_docs = dayahead_xml.read_documents(documents)
    candidates = dayahead_xml.hourly_candidates(parsed_docs).join(areas, "eic")
    candidates = candidates.select(
        *_AREA_KEYS, "ts", dayahead.candidate_precedence().alias("candidate")
    )
    premiums = (
        union_all([balancing, candidates])
        .groupBy("area", "ts", *MARKET)
        .agg(
            F.avg("value").alias("balancing"),
            F.min("candidate")["da_price_eur"].alias("da_price_eur"),
        )
        .withColumn("premium", F.col("balancing") - F.col("da_price_eur"))
    )
    table = output.table("price_premium", premiums.schema)
    quarantine = output.table("quarantined_dayahead_docs")

    def write_batch(batch: DataFrame, batch_key: str) -> None:
        # Only hours with a balancing price can have a stored row to delete when the premium is null.
        priced_hours = batch.filter(F.col("balancing").isNotNull())
        table.upsert(
            priced_hours.withColumn(DELETED_COLUMN, F.col("premium").isNull()),
            batch_key,
        )

    def quarantine_rejected(batch: DataFrame, batch_key: str) -> None:
        quarantine.append(dayahead.rejected_documents(batch, areas), batch_key)

    return StreamJob(
        table,
        [
            foreach_batch_sink(
                premiums, output, "price_premium", write_batch, "update"
            ),
            foreach_batch_sink(
                parsed_docs, output, "dayahead_quarantine", quarantine_rejected
            ),
        ],
    )


def _gaps_between_runs(runs: DataFrame) -> DataFrame:
    resumed_at = F.lead("first_ts").over(
        Window.partitionBy(*_AREA_KEYS).orderBy("first_ts")
    )
    gap_start = clock.add_hours("last_ts", 1)
    return (
        runs.select(
            *_AREA_KEYS, gap_start.alias("gap_start"), resumed_at.alias("resumed_at")
        )
        .filter(F.col("resumed_at").isNotNull())
        .withColumn("n_hours", clock.hours_between("gap_start", "resumed_at"))
    )
