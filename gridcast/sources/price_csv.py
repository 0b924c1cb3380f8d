"""Parse balancing price exports: CSV files with varying delimiters, quoting and column order.

Each input row holds one file's contents in ``payload``. All other columns are file metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.delimited import cell_text, detect_delimiter, split_cells
from gridcast.operators.frames import (
    evaluate_once,
    repartition_for_compute,
    require_columns,
)

# Expected header names in a price export.
REQUIRED_HEADERS = ("datetime_from", "datetime_to", "area")
DIRECTION_HEADERS = ("Upward", "Downward")
SINGLE_PRICE_HEADER = "Target"

FILE_COLUMNS = ("file_id", "market_id", "fetched_at")

_LINES_PER_CHUNK = 1_000
_BYTE_ORDER_MARK = "\ufeff"


def read_exports(spark: SparkSession, location: str, market_id: int) -> DataFrame:
    """Read one market's CSV exports from a file, folder or glob; ``file_id`` is a path hash."""
    return spark.read.text(location, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(market_id).cast("long").alias("market_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("payload"),
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Add ``has_bom``, ``delimiter``, the ``header`` names, the data ``lines`` and a ``status``.

    ``status`` is the first match among ``empty``, ``missing_column``, ``no_price`` (the file has
    neither both direction columns nor a single price column) and ``ok``.
    """
    require_columns(files, ["payload"], "the price files")
    text = F.coalesce("payload", F.lit(""))
    with_lines = evaluate_once(
        files,
        has_bom=text.startswith(_BYTE_ORDER_MARK),
        _all_lines=F.split(
            F.regexp_replace(text, f"^{_BYTE_ORDER_MARK}", ""), r"\r?\n"
        ),
    )
    first_line = F.col("_all_lines")[0]
    inspected = evaluate_once(
        evaluate_once(with_lines, delimiter=detect_delimiter(first_line)),
        header=F.transform(split_cells(first_line, F.col("delimiter")), cell_text),
        lines=F.filter("_all_lines", lambda line, index: (index > 0) & (line != "")),
    )
    status = (
        F.when(first_line == "", "empty")
        .when(~_has_headers(*REQUIRED_HEADERS), "missing_column")
        .when(
            ~_has_headers(*DIRECTION_HEADERS) & ~_has_headers(SINGLE_PRICE_HEADER),
            "no_price",
        )
        .otherwise("ok")
    )
    return inspected.withColumn("status", status).drop("_all_lines")


def rejected_files(inspected: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their raw payload and rejection ``reason``."""
    rejected = inspected.filter(F.col("status") != "ok")
    return rejected.select(*FILE_COLUMNS, F.col("status").alias("reason"), "payload")


def parse_file_lines(inspected: DataFrame) -> DataFrame:
    """Parse the ``ok`` files into one row per data line, keeping cell values as strings.

    Cells are mapped by header name to lowercase columns; missing cells are null.
    ``has_directions`` indicates whether the file has both direction columns. Lines are
    repartitioned in chunks before splitting, so a large file isn't processed by a single task.
    """
    headers = (*REQUIRED_HEADERS, *DIRECTION_HEADERS, SINGLE_PRICE_HEADER)
    metadata_cols = [*FILE_COLUMNS, "has_directions"]
    positions = F.struct(
        *(
            (F.array_position("header", name) - 1).cast("int").alias(name)
            for name in headers
        )
    )
    starts = F.sequence(F.lit(1), F.size("lines") + 1, F.lit(_LINES_PER_CHUNK))
    chunk = F.explode(
        F.transform(starts, lambda start: F.slice("lines", start, _LINES_PER_CHUNK))
    )
    chunks = (
        inspected.filter(F.col("status") == "ok")
        .withColumns(
            {"has_directions": _has_headers(*DIRECTION_HEADERS), "positions": positions}
        )
        .select(*metadata_cols, "positions", "delimiter", chunk.alias("lines"))
    )
    lines = (
        repartition_for_compute(chunks)
        .withColumn("line", F.explode("lines"))
        .drop("lines")
    )
    with_cells = evaluate_once(
        lines, cells=split_cells(F.col("line"), F.col("delimiter"))
    )
    cells = (cell_text(F.get("cells", F.col("positions")[name])) for name in headers)
    return with_cells.select(
        *metadata_cols, *(c.alias(n.lower()) for c, n in zip(cells, headers))
    )


def _has_headers(*names: str) -> Column:
    return F.size(F.array_intersect("header", F.lit(list(names)))) == len(names)
