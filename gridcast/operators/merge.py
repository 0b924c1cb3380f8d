"""Join multiple DataFrames and validate the uniqueness of their join keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridcast.errors import MergeError
from gridcast.operators.frames import require_columns, union_all

JOIN_TYPES = ("left", "inner", "right", "outer")
CARDINALITIES = ("one_to_one", "one_to_many", "many_to_one", "many_to_many")


def merge_many(
    dfs: Sequence[DataFrame],
    join_keys: Sequence[str],
    how: str = "left",
    validate: str = "one_to_one",
) -> DataFrame:
    """Join DataFrames from left to right, validating the join cardinality.

    Every side that ``validate`` declares as "one" is checked for uniqueness in a single Spark
    action. A duplicate key raises a :class:`MergeError` naming the first affected step, where
    step ``n`` joins the ``n``-th DataFrame.
    """
    if not dfs:
        raise ValueError("There is nothing to merge")
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if validate not in CARDINALITIES:
        raise ValueError(f"validate must be one of {CARDINALITIES}, not {validate!r}")
    _validate_columns(dfs, join_keys)
    joined_dfs = list(
        accumulate(dfs, lambda left, right: left.join(right, list(join_keys), how))
    )

    checks = []
    for step in range(2, len(dfs) + 1):
        # Unique inputs give a unique result, so one-to-one joins only need their inputs checked.
        if validate == "one_to_many" or (validate == "one_to_one" and step == 2):
            checks.append((step, "left", joined_dfs[step - 2]))
        if validate.endswith("to_one"):
            checks.append((step, "right", dfs[step - 1]))
    duplicate = (
        _find_first_duplicate_key([df for _, _, df in checks], join_keys)
        if checks
        else None
    )
    if duplicate:
        step, side, _ = checks[duplicate.step - 1]
        key = {name: duplicate[name] for name in join_keys}
        raise MergeError(
            f"Merge step {step} is not {validate}: its {side} side repeats {key}"
        )
    return joined_dfs[-1]


def key_report(
    dfs: Sequence[DataFrame], keys: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Report duplicate timestamp counts and the earliest duplicate per input and series.

    ``step`` is the 1-based input index. Rows with a null key or timestamp are ignored. With
    ``strict``, the first input containing a duplicate raises a :class:`MergeError`.
    """
    join_keys = [*keys, "ts"]
    dfs = [df.select(*join_keys).dropna() for df in dfs]
    duplicate = _find_first_duplicate_key(dfs, join_keys) if strict else None
    if duplicate:
        key = {name: duplicate[name] for name in join_keys}
        raise MergeError(f"Input {duplicate.step} repeats {key}")
    is_duplicate = F.col("n_rows") > 1
    return (
        _count_rows_per_key(dfs, join_keys)
        .groupBy("step", *keys)
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if(is_duplicate).alias("n_repeated_keys"),
            F.max("n_rows").alias("max_rows"),
            F.min(F.when(is_duplicate, F.col("ts"))).alias("first_repeat"),
            (~F.bool_or(is_duplicate)).alias("is_unique"),
        )
    )


def _validate_columns(dfs: Sequence[DataFrame], join_keys: Sequence[str]) -> None:
    seen: set[str] = set()
    for step, df in enumerate(dfs, start=1):
        require_columns(df, join_keys, f"merge input {step}")
        value_cols = set(df.columns) - set(join_keys)
        if value_cols & seen:
            raise ValueError(
                f"Merge step {step} repeats the columns {sorted(value_cols & seen)}"
            )
        seen |= value_cols


def _count_rows_per_key(
    dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(step).alias("step"), *join_keys)
        for step, df in enumerate(dfs, 1)
    )
    return (
        union_all(tagged_dfs)
        .groupBy("step", *join_keys)
        .agg(F.count("*").alias("n_rows"))
    )


def _find_first_duplicate_key(
    dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> Row | None:
    return (
        _count_rows_per_key(dfs, join_keys)
        .filter(F.col("n_rows") > 1)
        .orderBy("step", *join_keys)
        .first()
    )
