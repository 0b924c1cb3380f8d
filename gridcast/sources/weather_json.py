"""Parse weather responses: JSON documents with a timestamp array and one array per variable.

Each input row holds one document in ``payload``. Parsing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.functions.numbers import parse_decimal
from gridcast.operators.frames import evaluate_once, require_columns

# Read elements as strings so one invalid value doesn't null the whole array.
HOURLY_SCHEMA = "map<string, array<string>>"

_TIMES_SCHEMA = "hourly struct<time: array<string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_documents(documents: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``status``, ``n_times`` and an ``hourly`` map of arrays.

    ``status`` is the first match among ``malformed``, ``no_hourly`` (no timestamp array),
    ``ragged`` (an ``hourly`` field is not an array of length ``n_times``) and ``ok``.
    """
    require_columns(documents, ["payload"], "the weather documents")
    document = F.from_json("payload", f"hourly {HOURLY_SCHEMA}", _STRICT_JSON_OPTIONS)
    is_well_formed = F.col("_is_whole")
    hourly = F.col("hourly")
    parsed = evaluate_once(
        documents,
        _is_whole=_is_single_json_object(F.col("payload")),
        hourly=document["hourly"],
    )
    # A non-array field nulls the whole map; only those documents are parsed a second time.
    times = F.coalesce(
        hourly["time"],
        F.from_json("payload", _TIMES_SCHEMA, _STRICT_JSON_OPTIONS)["hourly"]["time"],
    )
    with_counts = evaluate_once(
        parsed, n_times=F.when(is_well_formed, F.array_size(times)).cast("long")
    )
    lengths_match = F.forall(
        F.map_values(hourly), lambda arr: F.array_size(arr) == F.col("n_times")
    )
    status = (
        F.when(~is_well_formed, "malformed")
        .when(F.col("n_times").isNull(), "no_hourly")
        .when(lengths_match, "ok")
        .otherwise("ragged")
    )
    return with_counts.withColumn("status", status).drop("payload", "_is_whole")


def document_readings(documents: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Explode parsed documents into readings with ``ts`` and a nullable number per variable.

    A rejected document yields one row to preserve its ``status``. ``ts`` is null for that row and
    for readings with an unparseable timestamp. ``is_first`` flags the first row of each document.
    """
    arrays = [
        F.coalesce(F.col("hourly")[name], F.array()).alias(name)
        for name in ("time", *variables)
    ]
    metadata_cols = ["doc_id", "point_id", "status"]
    entries = F.when(F.col("status") == "ok", F.arrays_zip(*arrays))
    exploded = documents.select(
        *metadata_cols, F.posexplode_outer(entries).alias("_position", "_entry")
    )
    return exploded.select(*metadata_cols, "_position", "_entry.*").select(
        *metadata_cols,
        (F.coalesce("_position", F.lit(0)) == 0).alias("is_first"),
        clock.parse_utc_time(F.col("time")).alias("ts"),
        *(parse_decimal(F.col(name)).alias(name) for name in variables),
    )


def _is_single_json_object(payload: Column) -> Column:
    """Check that a payload is a single, strictly valid JSON object with no trailing content.

    Spark's parsers ignore text after the first value. To detect it, the payload is wrapped in an
    array with its own checksum appended as a sentinel, which the payload itself cannot forge.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), F.md5(payload), F.lit('"]'))
    elements = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.coalesce(
        payload.rlike(r"^\s*\{") & (F.get(elements, 1) == F.md5(payload)), F.lit(False)
    )
