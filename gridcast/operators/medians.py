"""Compute exact medians without holding all of a large group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.frames import series_join_keys
from gridcast.sources.storage import materialize

_SKETCH_ACCURACY = 10_000


def exact_median(
    values: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute ``n_values``, ``low``, ``high`` and the exact ``median`` for each group.

    Nulls are ignored and all-null groups are omitted. For an even count, the median is the mean
    of the two middle values. Duplicates are pre-aggregated into counts before the shuffle by
    group, and the distinct values are ranked by a sort that can spill to disk. For
    high-cardinality groups, see :func:`compress_for_median`. ``weight`` names an optional column
    of frequency weights.
    """
    value, frequency = F.col(column), F.col("_copies")
    count_expr = F.sum(weight) if weight else F.count("*")
    value_counts = (
        values.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(count_expr.alias("_copies"))
    )
    window = Window.partitionBy(*keys).orderBy(column)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum(frequency).over(running_frame) - F.sum(frequency).over(
        full_frame
    )
    lower = F.min(F.when(F.col("_past_middle") >= 0, value))
    upper = F.min(F.when(F.col("_past_middle") > 0, value))
    return (
        value_counts.withColumn("_past_middle", midpoint_offset)
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("n_values"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (lower / 2 + upper / 2).alias("median"),
        )
    )


def small_median(column: str) -> Column:
    """Return an exact median aggregate expression for groups that are known to be small."""
    sorted_values = F.sort_array(F.collect_list(column))
    count = F.count(column)
    lower, upper = (
        F.get(sorted_values, F.floor(n / 2).cast("int")) for n in (count - 1, count)
    )
    return lower / 2 + upper / 2


def column_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median for groups of any size, omitting all-null groups."""
    group_keys = [*keys, "_column"]
    long_df = df.unpivot(list(keys), list(columns), "_column", "_value")
    medians = exact_median(
        compress_for_median(long_df, group_keys, "_value"), group_keys, "_value"
    )
    return medians.groupBy(*keys).pivot("_column", list(columns)).max("median")


def compress_for_median(
    values: DataFrame,
    keys: Sequence[str],
    column: str,
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Reduce the cardinality of large groups while preserving their count, range and median.

    For each group with more than ``accuracy`` values, a quantile sketch brackets the median and
    all values except the minimum and maximum are clamped to that interval. About ``6 / accuracy``
    of the group stays distinct, which limits the data sent to the task that ranks it.
    """
    # The sketch's rank error is at most 1 / accuracy; the extra margin covers both middle ranks.
    margin = 3 / accuracy
    non_null_df = values.filter(F.col(column).isNotNull())
    large_groups = materialize(
        non_null_df.groupBy(*keys).count().filter(F.col("count") > accuracy), "large"
    )
    if large_groups.isEmpty():
        return non_null_df
    aggs = [
        F.min(column),
        F.percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy),
    ]
    bounds = (
        non_null_df.join(large_groups, series_join_keys(keys), "left_semi")
        .groupBy(*keys)
        .agg(*aggs, F.max(column))
        .toDF(*keys, "_lowest", "_bracket", "_highest")
    )
    value, (low, high) = F.col(column), (F.col("_bracket")[i] for i in (0, 1))
    is_extreme = (value == F.col("_lowest")) | (value == F.col("_highest"))
    return (
        non_null_df.join(
            materialize(bounds, "median-brackets"), series_join_keys(keys), "left"
        )
        .withColumn(
            column,
            F.when(is_extreme, value).otherwise(F.least(F.greatest(value, low), high)),
        )
        .select(*values.columns)
    )
