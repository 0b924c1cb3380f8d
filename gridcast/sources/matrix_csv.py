"""CSV I/O for daily matrices and feature importances, compatible with spreadsheets and pandas."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.frames import union_all
from gridcast.sources.storage import literal_path
from gridcast.sources.tables import SCHEMAS, conform_to_schema

# Local time with UTC offset, such as 2024-09-01 00:00:00+03:00.
ORIGIN_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

_UNNAMED_FIRST_COLUMN = "_c0"


def write_matrix(matrix: DataFrame, folder: str, tz: str) -> None:
    """Write a matrix to a new folder as CSV with a header and ``origin`` as the first column."""
    other_cols = [name for name in matrix.columns if name != "origin"]
    writer = matrix.select("origin", *other_cols).write.option("timeZone", tz)
    writer.csv(folder, header=True, timestampFormat=ORIGIN_FORMAT)


def read_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Read a matrix with any set of feature or target columns.

    Columns are matched by name across files. Single-series pandas exports are also supported:
    an unnamed first column is read as ``origin``, and a missing ``market_id`` column defaults to 0.
    """
    lines = spark.read.text(location).select(
        "value", F.col("_metadata.file_path").alias("path")
    )
    headers = (
        lines.where("trim(value) != ''")
        .groupBy("path")
        .agg(F.first("value").alias("header"))
    )
    dfs = []
    for _, paths in sorted(
        headers.groupBy("header").agg(F.collect_list("path")).collect()
    ):
        df = spark.read.csv(
            [literal_path(unquote(path)) for path in paths], header=True
        )
        df = df.withColumnRenamed(_UNNAMED_FIRST_COLUMN, "origin")
        dfs.append(
            df if "market_id" in df.columns else df.withColumn("market_id", F.lit("0"))
        )
    if not dfs:
        raise FileNotFoundError(f"There is no CSV file with a header at {location}")
    raw_df = union_all(dfs)
    columns = ["market_id", "origin", *raw_df.columns]
    schema = {name: SCHEMAS["daily_features"].get(name, "double") for name in columns}
    return conform_to_schema(raw_df, schema, f"the matrix at {location}")


def write_importances(
    importances: DataFrame, folder: str, horizons: Sequence[int], *, scaled: bool = True
) -> None:
    """Write one CSV file with a row per feature and a column ``t<horizon>`` per horizon."""
    value = F.col("scaled" if scaled else "importance")
    columns = [
        F.max(F.when(F.col("horizon") == h, value)).alias(f"t{h}") for h in horizons
    ]
    pivoted = importances.groupBy("feature").agg(*columns)
    pivoted.coalesce(1).sortWithinPartitions("feature").write.csv(folder, header=True)
