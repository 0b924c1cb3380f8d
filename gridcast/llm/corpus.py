"""Shared helpers for document tables, which have nullable ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.frames import parallelism


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few partitions; otherwise avoid the shuffle."""
    min_partitions = parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def whole_text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a join key of id and text hash, usable even when ids are null or duplicated."""
    # Match the nullable type of a stored key so that joins need no extra cast or shuffle.
    return F.struct(doc_id(), F.xxhash64(whole_text())).cast(
        "struct<doc_id long, checksum long>"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    columns = {field: F.col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def attach_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left-join findings as the array column ``name``, replacing any existing column of that name.

    ``findings`` has two columns: a unique :func:`row_key` and that row's array. Unmatched rows get
    an empty array.
    """
    key_col = unique_column_name(docs, "row")
    joined = (
        docs.drop(name)
        .withColumn(key_col, row_key())
        .join(findings.toDF(key_col, name), key_col, "left")
    )
    return joined.drop(key_col).withColumn(name, F.coalesce(name, F.array()))
