"""Build labeled examples from the features and target prices of each forecast origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite
from gridcast.settings import MARKET


def clean_matrix(matrix: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Deduplicate by series and origin, and replace NaN and infinite values with null.

    Rows with the same key are assumed to be identical.
    """
    float_columns = [
        name for name, dtype in matrix.dtypes if dtype in ("double", "float")
    ]
    deduplicated = matrix.dropDuplicates([*keys, "origin"])
    return deduplicated.withColumns(
        {name: finite(F.col(name)) for name in float_columns}
    )


def join_features_and_targets(
    features: DataFrame, targets: DataFrame, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Clean both matrices and inner join them on series and origin."""
    return clean_matrix(features, keys).join(
        clean_matrix(targets, keys), [*keys, "origin"]
    )


def unpivot_matrix(matrix: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Unpivot to one ``value`` per series, origin and ``column_name``, keeping nulls."""
    cells = matrix.unpivot([*keys, "origin"], None, "column_name", "value")
    return cells.withColumn("value", F.col("value").cast("double"))


def join_matrix_cells(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join two matrices, then unpivot to each cell's ``old_value`` and ``new_value``."""
    value_columns = [name for name in new.columns if name not in join_keys]
    values = F.array(*(F.col(name).cast("double") for name in value_columns))
    joined = old.select(*join_keys, values.alias("old")).join(
        new.select(*join_keys, values.alias("new")), list(join_keys), "full"
    )
    cells = joined.select(
        "*", F.posexplode(F.lit(value_columns)).alias("position", "column_name")
    )
    cell_values = (
        F.col(side)[F.col("position")].alias(f"{side}_value") for side in ("old", "new")
    )
    return cells.select(*join_keys, "column_name", *cell_values)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return F.size(
        F.array_compact(F.array(*(F.col(name).cast("double") for name in columns)))
    )
