"""Gap filling for hourly series, using linear interpolation near observations."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.operators.grid import BLOCK, align_to_grid, time_block, with_block


@dataclass(frozen=True)
class Fill:
    """Fill up to ``limit`` hours after an observation and, if ``backward``, before one."""

    limit: int = 3
    backward: bool = True


def filled_flag_name(column: str) -> str:
    """Return the name of the flag column that marks filled values of ``column``."""
    return f"{column}_is_filled"


def hours_to_next_name(column: str) -> str:
    """Return the name of the column holding each filled value's look-ahead in hours."""
    return f"{column}_hours_to_next"


def regularize(
    grid: DataFrame,
    feeds: Sequence[DataFrame],
    keys: Sequence[str],
    rules: Mapping[str, Fill],
    *,
    redistribute: bool = True,
) -> DataFrame:
    """Align hourly observations to a grid and fill their short gaps."""
    aligned = align_to_grid(
        grid, feeds, keys, keep_block=True, redistribute=redistribute
    )
    return fill_gaps(aligned, keys, rules, redistribute=redistribute)


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Fill],
    *,
    redistribute: bool = True,
) -> DataFrame:
    """Fill nulls in dense hourly series according to per-column rules.

    Values are linearly interpolated between the previous and next observations, however far apart
    they are. If only one exists, its value is used. The limit applies to the number of hours
    filled, so a long gap is filled at its ends and stays null in the middle. Each column gets two
    metadata columns, named by :func:`filled_flag_name` and :func:`hours_to_next_name`.

    Neighbours are first resolved within each time block. Only the few boundary rows per block are
    then grouped by series, to find neighbours across any number of empty blocks.
    Set ``redistribute=False`` if the input is already partitioned by ``keys``.
    """
    frame = with_block(series).withColumn("_hour", clock.epoch_hours("ts"))
    observation_cols = {f"_seen_{name}": _observation_struct(name) for name in rules}
    frame = frame.withColumns(observation_cols).withColumns(
        _neighbour_observations(rules, [*keys, BLOCK])
    )

    is_boundary = reduce(
        operator.or_,
        (_is_block_boundary_row(name, rule) for name, rule in rules.items()),
    )
    frame = frame.withColumn(
        "_group", F.when(is_boundary, None).otherwise(F.col(BLOCK))
    )
    # Keep neighbours only for missing values, to reduce the shuffle size.
    pruned_neighbours = {
        f"_{side}_{name}": F.when(F.col(name).isNull(), F.col(f"_{side}_{name}"))
        for name in rules
        for side in ("before", "after")
    }
    frame = frame.withColumns(pruned_neighbours).drop(*observation_cols)
    frame = (frame.repartition(*keys, "_group") if redistribute else frame).withColumns(
        observation_cols
    )
    cross_block_neighbours = _neighbour_observations(rules, [*keys, "_group"])
    frame = frame.withColumns(
        {name: F.coalesce(name, col) for name, col in cross_block_neighbours.items()}
    )

    filled_cols = {}
    for name, rule in rules.items():
        filled_cols.update(_filled_columns(name, rule))
    input_cols = [name for name in series.columns if name != BLOCK]
    return frame.withColumns(filled_cols).select(
        *dict.fromkeys([*input_cols, *filled_cols])
    )


def _observation_struct(name: str) -> Column:
    observation = F.struct(F.col("_hour").alias("hour"), F.col(name).alias("value"))
    return F.when(F.col(name).isNotNull(), observation)


def _neighbour_observations(
    rules: Mapping[str, Fill], partition_cols: Sequence[str]
) -> dict[str, Column]:
    """Return the previous and next observation of each column, using a single sort for both."""
    window = Window.partitionBy(*partition_cols).orderBy("_hour")
    return {
        f"_{side}_{name}": F.expr(f"{function}(`_seen_{name}`) IGNORE NULLS").over(
            window
        )
        for name in rules
        for side, function in (("before", "lag"), ("after", "lead"))
    }


def _is_block_boundary_row(name: str, rule: Fill) -> Column:
    """Flag rows that lack an in-block neighbour and may provide or need one across blocks."""
    hour = F.col("_hour")
    before = F.col(f"_before_{name}")
    after = F.col(f"_after_{name}")
    near_observation = (
        F.least(hour - before["hour"], after["hour"] - hour) <= rule.limit
    )
    near_other_block = time_block(hour - rule.limit) != time_block(hour + rule.limit)
    is_relevant = F.col(name).isNotNull() | near_observation | near_other_block
    return (before.isNull() | after.isNull()) & is_relevant


def _filled_columns(name: str, rule: Fill) -> dict[str, Column]:
    before = F.col(f"_before_{name}")
    after = F.col(f"_after_{name}")
    hours_since = F.col("_hour") - before["hour"]
    hours_until = after["hour"] - F.col("_hour")
    distance = F.least(hours_since, hours_until) if rule.backward else hours_since
    is_filled = F.col(name).isNull() & F.coalesce(distance <= rule.limit, F.lit(False))
    interpolated = (
        before["value"]
        + (after["value"] - before["value"]) / (hours_since + hours_until) * hours_since
    )
    fill_value = F.coalesce(interpolated, before["value"], after["value"])
    return {
        name: F.when(is_filled, fill_value).otherwise(F.col(name)),
        filled_flag_name(name): is_filled,
        hours_to_next_name(name): F.when(is_filled, hours_until),
    }
