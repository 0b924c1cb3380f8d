"""Streaming jobs for hourly median prices, the gap-filled target and midnight features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.features import PRICE_FEATURES, calendar_features
from gridcast.jobs.output import OutputStore
from gridcast.operators.frames import run_concurrently, union_all
from gridcast.operators.grid import (
    block_of,
    daily_grid,
    grid_bounds,
    hourly_grid,
    bounding_spans,
    time_spans,
    blocks_in_spans,
    filter_to_spans,
)
from gridcast.operators.medians import exact_median
from gridcast.plans import prices, revisions
from gridcast.settings import MARKET, PreparationSettings
from gridcast.sources.storage import materialize
from gridcast.sources.versioned import VersionedTable
from gridcast.streaming.runner import StreamJob, foreach_batch_sink

_HOUR_KEY_SCHEMA = "market_id bigint, ts timestamp"
_COUNTS_SCHEMA = (
    f"{_HOUR_KEY_SCHEMA}, value double, if_agreeing bigint, if_differing bigint"
)
_SPANS_SCHEMA = "market_id bigint, block bigint, first_ts timestamp, last_ts timestamp"


class HourlyPrices:
    """Maintains ``hourly_prices``: each market-hour's count, exact median and spread.

    State is stored in ``price_counts`` as one row per market, hour and value, so it scales to any
    number of values per hour. A market's pricing rule can switch once, on the first line whose
    upward and downward prices differ. Each value is therefore counted under both rules, so the
    switch does not require reprocessing earlier lines.
    """

    def __init__(self, output: OutputStore, tz: str) -> None:
        schema = f"{_HOUR_KEY_SCHEMA}, n_values bigint, y double, spread double"
        self.table = output.table("hourly_prices", schema, by_time=True)
        self._counts = output.table("price_counts", _COUNTS_SCHEMA, by_time=True)
        self._differing = output.table("differing_markets", "market_id bigint")
        self._tz = tz

    def upsert(self, lines: DataFrame, batch_key: str) -> DataFrame:
        """Upsert hourly prices from a batch of raw lines and return the hours that may have changed."""
        market_keys = list(MARKET)
        hour_keys = self.table.keys
        parsed = prices.read_times(prices.read_directions(lines), self._tz)
        parsed = materialize(parsed.select(*hour_keys, *prices.DIRECTIONS), "lines")
        prior_differing = self._differing.read(before=batch_key)
        batch_differing = (
            parsed.filter(prices.directions_differ()).select(market_keys).distinct()
        )
        new_counts, switched_markets = run_concurrently(
            self.table.spark,
            lambda: self._counts.append(_count_values(parsed), batch_key),
            lambda: self._differing.append(
                batch_differing.join(prior_differing, market_keys, "left_anti"),
                batch_key,
            ),
        )
        stale_hours = (
            union_all([new_counts, *self._repriced(switched_markets)])
            .select(hour_keys)
            .distinct()
        )
        counts = self._counts.read(blocks=blocks_in_spans(_block_spans(stale_hours)))
        all_differing = prior_differing.unionByName(switched_markets).withColumn(
            "differs", F.lit(True)
        )
        # Force a sort-merge join: the stale hours grow with the batch even when their files are small.
        weighted = (
            counts.join(stale_hours.hint("merge"), hour_keys, "left_semi")
            .join(all_differing, market_keys, "left")
            .withColumn("n", F.nvl2("differs", "if_differing", "if_agreeing"))
        )
        medians = exact_median(weighted.filter("n > 0"), hour_keys, "value", "n")
        updates = medians.selectExpr(
            *hour_keys, "n_values", "median AS y", "high - low AS spread"
        )
        return self.table.upsert(updates, batch_key)

    def _repriced(self, switched_markets: DataFrame) -> list[DataFrame]:
        """Return stored counts affected by a pricing rule switch, skipping the scan if none occurred."""
        if switched_markets.isEmpty():
            return []
        rule_dependent_counts = self._counts.read().filter(
            "if_agreeing != if_differing"
        )
        return [rule_dependent_counts.join(switched_markets, list(MARKET), "left_semi")]


def hourly_prices(
    lines: DataFrame,
    output: OutputStore,
    settings: PreparationSettings = PreparationSettings(),
) -> StreamJob:
    """Maintain each market's hourly median price and spread in ``hourly_prices``."""
    hourly = HourlyPrices(output, settings.tz)
    return StreamJob(
        hourly.table,
        [foreach_batch_sink(lines, output, "hourly_prices", hourly.upsert)],
    )


def midnight_features(
    lines: DataFrame,
    markets: DataFrame,
    output: OutputStore,
    settings: PreparationSettings = PreparationSettings(),
) -> StreamJob:
    """Maintain ``midnight_features`` and the upstream ``hourly_prices`` and ``target_hourly``.

    Each step emits only changed rows, and the next step recomputes only the time range around them.
    ``observed_spans`` stores each market's first and last observation per time block, so that range
    can be determined without reading the target.
    """
    hourly = HourlyPrices(output, settings.tz)
    initial_target = hourly_grid(markets, MARKET, settings.tz).selectExpr(
        "*", "double(NULL) AS y", "false AS is_filled", "0L AS n_values"
    )
    initial_features = (
        daily_grid(markets, MARKET, settings.tz)
        .select(*MARKET, "origin")
        .withColumns(dict.fromkeys(PRICE_FEATURES, F.lit(None).cast("double")))
        .withColumns(calendar_features("origin", settings.tz))
    )
    target, features = run_concurrently(
        output.spark,
        lambda: _initialize_table(initial_target, output, "target_hourly"),
        lambda: _initialize_table(initial_features, output, "midnight_features"),
    )
    observed_spans = output.table("observed_spans", _SPANS_SCHEMA)
    market_bounds = grid_bounds(markets, MARKET, settings.tz)

    def write_batch(batch: DataFrame, batch_key: str) -> None:
        changed = filter_to_spans(
            hourly.upsert(batch, batch_key), market_bounds, MARKET
        )
        existing_spans = observed_spans.read(before=batch_key)
        new_spans = _block_spans(changed)
        blocks = blocks_in_spans(
            revisions.target_recompute_spans(existing_spans, changed, MARKET, settings)
        )
        target_updates = revisions.recompute_target(
            target.read(blocks=blocks), changed, MARKET, settings
        )
        target_updates = target.upsert(target_updates, batch_key)
        feature_inputs = target.read(
            blocks=blocks_in_spans(
                revisions.feature_recompute_spans(target_updates, MARKET)
            )
        )
        feature_updates = revisions.recompute_origin_features(
            feature_inputs, target_updates, MARKET, settings.tz
        )
        combined_spans = existing_spans.join(
            new_spans, observed_spans.keys, "left_semi"
        ).unionByName(new_spans)
        run_concurrently(
            output.spark,
            lambda: features.upsert(feature_updates, batch_key),
            lambda: observed_spans.upsert(
                bounding_spans(combined_spans, observed_spans.keys), batch_key
            ),
        )

    return StreamJob(
        features, [foreach_batch_sink(lines, output, "midnight_features", write_batch)]
    )


def _count_values(parsed: DataFrame) -> DataFrame:
    """Compute each value's weighted count per market-hour under both pricing rules."""
    up, down = map(F.col, prices.DIRECTIONS)
    value_weights = [(up, 2, 1), (down, 1, 1), (prices.mean_of_directions(), 0, 1)]
    stacked = F.stack(
        F.lit(len(value_weights)),
        *(F.lit(field) for entry in value_weights for field in entry),
    )
    rules = ("if_agreeing", "if_differing")
    values = parsed.select(*MARKET, "ts", stacked.alias("value", *rules)).dropna()
    return values.groupBy(*MARKET, "ts", "value").agg(
        *(F.sum(rule).alias(rule) for rule in rules)
    )


def _block_spans(hours: DataFrame) -> DataFrame:
    return time_spans(hours.withColumn("block", block_of("ts")), [*MARKET, "block"])


def _initialize_table(df: DataFrame, output: OutputStore, name: str) -> VersionedTable:
    table = output.table(name, df.schema, by_time="ts" in df.columns)
    if not table.versions():
        table.replace(df, "empty")
    return table
