"""Registry of named queries and their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from gridcast.queries import (
    dataset,
    dayahead,
    evaluation,
    forecasts,
    prices,
    streams,
    updates,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        prices,
        dayahead,
        weather,
        dataset,
        updates,
        evaluation,
        forecasts,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Build one DuckDB statement that computes a query's expected result from input table views.

    A SQL file can declare dependencies with a ``-- uses: a, b`` line; they are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
