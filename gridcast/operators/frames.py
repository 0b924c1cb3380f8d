"""Helpers for validating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.errors import MissingColumnError, RejectedInputError

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_ROWS = 250_000

_MAX_REJECTS_IN_MESSAGE = 5
_MAX_CONCURRENT_ACTIONS = 8


def require_columns(frame: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast if the DataFrame is missing a required column. Matching is case-insensitive."""
    present = {column.lower() for column in frame.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"Missing in {description}: {', '.join(missing)}")


def fail_on_rejects(rejects: DataFrame, description: str) -> None:
    """Raise if there are any rejected rows, listing the first few in the error message."""
    sample = rejects.orderBy(*rejects.columns).take(_MAX_REJECTS_IN_MESSAGE)
    if sample:
        raise RejectedInputError(
            f"Rejected {description}: {[row.asDict() for row in sample]}"
        )


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression only once per row.

    Catalyst inlines a projected column's expression into every filter that it pushes down, which
    would reparse a document for each predicate. Using a generator blocks this predicate pushdown.
    """
    passthrough_cols = [name for name in frame.columns if name not in columns]
    struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select(*passthrough_cols, F.inline(F.array(struct)))


def unpivot_columns(
    frame: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    mappings: Mapping[object, Mapping[str, str]],
) -> DataFrame:
    """Unpivot groups of columns into multiple value columns.

    ``mappings`` maps each value of the new column ``label_col`` to ``{new column: source column}``.
    """
    structs = [
        F.struct(
            F.lit(value).alias(label_col),
            *(F.col(old).alias(new) for new, old in mapping.items()),
        )
        for value, mapping in mappings.items()
    ]
    return frame.select(*id_cols, F.inline(F.array(*structs)))


def map_lookup(values: Mapping[Any, Any], key: Column) -> Column:
    """Look up each row's key in a small Python mapping."""
    return F.create_map(*(F.lit(part) for entry in values.items() for part in entry))[
        key
    ]


def series_join_keys(keys: Sequence[str]) -> list[str] | None:
    """Return the join keys for a per-series aggregate, or None for a single series."""
    return list(keys) or None


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to possibly skewed rows on its grouping keys.

    Otherwise Spark reuses the aggregate's partitioning for the join and cannot split a hot key.
    A small extra shuffle enables skew handling and lets Spark decide whether to broadcast.
    """
    return aggregated_df.hint("rebalance")


def disable_broadcast_if_large(stored_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a stored table has too many rows to broadcast.

    Spark estimates table size from file size, which is misleading because regular hourly keys
    compress extremely well.
    """
    return stored_df.hint("merge") if stored_df.count() > BROADCAST_ROWS else stored_df


def sort_series(frame: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort a DataFrame for output, nulls last. Rows with equal sort keys may span many files."""
    with_partition_id = frame.withColumn("_source", F.spark_partition_id())
    return with_partition_id.orderBy(*map(F.asc_nulls_last, sort_cols), "_source").drop(
        "_source"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, with at least one partition per core.

    In local mode, Spark's default of 200 is unnecessarily high and is ignored.
    """
    is_default = spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    if is_default and spark.sparkContext.master.startswith("local"):
        return parallelism(spark)
    return max(parallelism(spark), int(spark.conf.get(SHUFFLE_PARTITIONS)))


def repartition_for_compute(
    frame: DataFrame, *partition_cols: str | Column
) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small partitions."""
    return frame.repartition(partition_count(frame.sparkSession), *partition_cols)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        wrapped = (partial(copy_context().run, action) for action in actions)
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in wrapped
        ]
        return [future.result() for future in futures]
