"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-7


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Register each Parquet table in `data_dir` as a DuckDB view and run the SQL statement."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows. Floats may differ by TOLERANCE; nulls must match."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            is_equal = pc.less_equal(pc.abs(pc.subtract(left, right)), TOLERANCE)
        else:
            is_equal = pc.equal(left, right)
        is_equal = pc.coalesce(is_equal, pc.and_(left.is_null(), right.is_null()))
        mismatches = np.flatnonzero(~is_equal.to_numpy())[:2]
        assert not len(mismatches), (
            name,
            [table.take(mismatches).to_pylist() for table in (actual, expected)],
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {
            name: column.cast(_normalize_string_type(column.type))
            for name, column in zip(table.column_names, table)
        }
    )
    exact_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    # The small offset moves round prices off rounding boundaries, where float error could reorder rows.
    rounded_columns = {
        name: pc.round(pc.add(table[name], 1.234e-5), 4)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _normalize_string_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us", "UTC" if dtype.tz else None)
    return (
        pa.string()
        if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
        else dtype
    )
