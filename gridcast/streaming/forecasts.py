"""Streaming jobs that forecast from incoming features and compute errors as actuals arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.functions.numbers import finite
from gridcast.jobs.output import OutputStore
from gridcast.models.forecaster import BoostedForecaster
from gridcast.operators.frames import repartition_for_compute
from gridcast.operators.grid import overall_span_filter, time_spans
from gridcast.operators.scoring import forecast_column, score, target_column
from gridcast.plans.examples import clean_matrix
from gridcast.settings import HORIZONS, MARKET, MARKET_ZONE, Holdout
from gridcast.streaming.runner import StreamJob, foreach_batch_sink


def daily_forecasts(
    features: DataFrame,
    train: Callable[[], BoostedForecaster],
    output: OutputStore,
    holdout: Holdout = Holdout(),
) -> StreamJob:
    """Append a forecast to ``live_forecasts`` for each new (market, origin) key.

    ``train`` is called only on the first run. Its models are saved to ``live_models`` and reloaded
    on restart. ``after_training`` flags origins later than the training period.
    """
    models_table = output.table("live_models")
    if not models_table.versions():
        train().save(models_table)
    forecaster = BoostedForecaster.load(models_table)
    keys = [*MARKET, "origin"]

    def predict(df: DataFrame) -> DataFrame:
        after_training = (F.col("origin") >= holdout.test_bounds[0]).alias(
            "after_training"
        )
        forecast_cols = map(forecast_column, forecaster.horizons)
        return forecaster.predict(df).select(*keys, after_training, *forecast_cols)

    table = output.table("live_forecasts", predict(features).schema)

    # Deduplicate with an anti join against the output table. Unlike a streaming dropDuplicates,
    # this is stateless and removes duplicates before they are shuffled.
    def write_batch(batch_df: DataFrame, label: str) -> None:
        in_batch_range = overall_span_filter(
            time_spans(batch_df, [], "origin"), "origin"
        )
        new_df = clean_matrix(batch_df).join(
            table.read().filter(in_batch_range), keys, "left_anti"
        )
        table.append(predict(repartition_for_compute(new_df, *keys)), label)

    return StreamJob(
        table, [foreach_batch_sink(features, output, "live_forecasts", write_batch)]
    )


def weekly_errors(
    targets: DataFrame,
    output: OutputStore,
    tz: str = MARKET_ZONE,
    horizons: Sequence[int] = HORIZONS,
) -> StreamJob:
    """Upsert each market's weekly MAE and RMSE for a previous-day baseline into ``weekly_errors``.

    The state for a week is the set of its days plus the preceding Sunday. This bounds it to eight
    entries, removes duplicates and allows consecutive days to arrive out of order.
    """
    day = clock.local_date("origin", tz)
    weeks = F.array_distinct(
        F.array(clock.week_start(day), clock.week_start(F.date_add(day, 1)))
    )
    prices = F.array(*(finite(F.col(target_column(horizon))) for horizon in horizons))
    entry = F.struct(day.alias("day"), prices.alias("prices"))
    state_df = (
        targets.select(
            *MARKET, entry.alias("entry"), F.explode(weeks).alias("week_start")
        )
        .groupBy(*MARKET, "week_start")
        .agg(F.sort_array(F.collect_set("entry")).alias("days"))
    )
    table = output.table("weekly_errors", _compute_weekly_metrics(state_df).schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(_compute_weekly_metrics(batch_df), label)

    return StreamJob(
        table,
        [foreach_batch_sink(state_df, output, "weekly_errors", write_batch, "update")],
    )


def _compute_weekly_metrics(state_df: DataFrame) -> DataFrame:
    group_keys = [*MARKET, "week_start"]
    current = F.col("today")
    previous = F.get("days", F.col("position") - 1)
    pairs = F.arrays_zip(
        current["prices"].alias("actual"), previous["prices"].alias("yhat")
    )
    forecasts = (
        state_df.select("*", F.posexplode("days").alias("position", "today"))
        .filter(F.date_add(previous["day"], 1) == current["day"])
        .select(*group_keys, F.inline(pairs))
    )
    return score(forecasts, group_keys, ["mae", "rmse"]).filter(F.col("n") > 0)
