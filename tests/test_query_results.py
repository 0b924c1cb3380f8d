"""Compare SQL-expressible queries with DuckDB and check error bounds of approximate queries."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridcast.queries.catalog import QUERIES
from tests.oracle import run_sql


def test_approx_distinct_intervals_are_within_five_percent(spark, awkward):
    exact_rows = run_sql(
        """
        SELECT market_id, date_trunc('month', received_at)::DATE AS month, count(*) AS n_rows,
            count(DISTINCT area || '@' || datetime_from) AS n_intervals
        FROM price_rows GROUP BY ALL ORDER BY ALL
        """,
        awkward,
    ).to_pylist()
    approx_rows = sorted(QUERIES["approx_distinct_intervals"](spark, awkward).collect())
    assert [row[:3] for row in approx_rows] == [
        tuple(row.values())[:3] for row in exact_rows
    ]
    for row, expected in zip(approx_rows, exact_rows):
        assert row.n_intervals == pytest.approx(
            expected["n_intervals"], rel=0.05, abs=2
        )
