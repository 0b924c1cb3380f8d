"""Group consecutive hours into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.grid import BLOCK, with_block


def build_hourly_runs(
    hourly_df: DataFrame,
    keys: Sequence[str],
    *,
    bridge: int = 0,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Group each series' hourly ``ts`` values into maximal runs from ``first_ts`` to ``last_ts``.

    Runs are built within each time block first, so the per-series merge processes runs instead
    of hourly rows. See :func:`merge_runs` for ``bridge`` and ``totals``.
    """
    unit_runs = with_block(hourly_df).withColumns(
        {"first_ts": F.col("ts"), "last_ts": F.col("ts")}
    )
    block_runs = merge_runs(unit_runs, [*keys, BLOCK], bridge=bridge, totals=totals)
    return merge_runs(block_runs, keys, bridge=bridge, totals=totals)


def merge_runs(
    runs: DataFrame, keys: Sequence[str], *, bridge: int = 0, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge runs that overlap or have a gap of at most ``bridge`` hours, summing ``totals``."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    max_prior_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "_breaks", clock.hours_between(max_prior_end, "first_ts") > bridge + 1
        )
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in totals),
        )
        .drop("_run")
    )
