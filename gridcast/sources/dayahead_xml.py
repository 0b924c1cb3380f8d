"""Parse day-ahead price responses: XML documents of time series, periods and points.

Each input row holds one document in ``payload``. Parsing is done per row, so it needs no
shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import clock
from gridcast.functions.numbers import parse_decimal
from gridcast.operators.frames import evaluate_once, require_columns
from gridcast.operators.grid import expand_hours

# Read leaf fields as strings so an invalid amount nulls one price, not the whole document.
DOCUMENT_SCHEMA = """
    TimeSeries array<struct<
        `currency_Unit.name`: array<string>,
        `price_Measure_Unit.name`: array<string>,
        Period: array<struct<
            timeInterval: struct<start: string>,
            resolution: string,
            Point: array<struct<position: string, `price.amount`: string>>>>>>,
    _corrupt string
"""
DEFAULT_CURRENCY = "EUR"
DEFAULT_STEP_MINUTES = 60

_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_corrupt",
}
# Valid timestamp range (years 1 to 9999), in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
# Matches comments, processing instructions and CDATA. CDATA leaves a "!" as a text placeholder.
_NON_MARKUP_PATTERN = r"(?s)<!--(?:[^-]++|-(?!-))*+-->|<\?.*?\?>|<(!)\[CDATA\[.*?\]\]>"
_ROOT_NAME_PATTERN = (
    r"(?s)^\ufeff?\s*+(?:<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>\s*+)?<([^\s/>\\]+)"
)
_TAG_PATTERN = r"""</?\Q%s\E(?=[\s/>])(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""
_USED_PREFIX_PATTERN = r"<[\w.-]++:|\s[\w.-]++:[\w.-]++\s*+=(?=[^<>]*+>)"
_DECLARED_PREFIX_PATTERN = r"xmlns:([\w.-]++)\s*+="


def read_documents(documents: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``status``, ``currency``, a ``points`` array and ``n_undated``.

    Each point has ``at`` (epoch seconds), ``step_minutes`` and ``price``. ``n_undated`` counts
    points dropped because their position or resolution puts them outside the years 1 to 9999.
    ``status`` is the first match among ``malformed``, ``empty``, ``repeated_time`` and ``ok``.
    """
    require_columns(documents, ["payload"], "the day-ahead documents")
    parsed = evaluate_once(
        documents,
        _xml=F.from_xml("payload", DOCUMENT_SCHEMA, _XML_OPTIONS),
        _markup=F.regexp_replace("payload", _NON_MARKUP_PATTERN, "$1"),
    )
    xml, markup = F.col("_xml"), F.col("_markup")
    is_parsed = xml.isNotNull() & xml["_corrupt"].isNull()
    is_well_formed = is_parsed & _has_single_root(markup) & _declares_prefixes(markup)
    series = xml["TimeSeries"]
    extracted = evaluate_once(
        evaluate_once(parsed, _is_whole=is_well_formed),
        currency=_extract_currency(series),
        _points=F.coalesce(
            F.when(F.col("_is_whole"), _extract_points(series)), F.array()
        ),
    )
    valid_points = F.filter(
        "_points", lambda point: point["at"].between(*_EPOCH_SECONDS_RANGE)
    )
    with_points = evaluate_once(extracted, points=valid_points)
    status = (
        F.when(~F.col("_is_whole"), "malformed")
        .when(F.size("points") == 0, "empty")
        .when(F.size(F.array_distinct("points.at")) < F.size("points"), "repeated_time")
        .otherwise("ok")
    )
    with_status = with_points.withColumns(
        {"n_undated": F.size("_points") - F.size("points"), "status": status}
    )
    return with_status.drop("payload", "_xml", "_markup", "_is_whole", "_points")


def document_points(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per point, keeping the original resolution."""
    points = documents.select("*", F.inline("points"))
    return points.withColumn("ts", F.timestamp_seconds("at")).drop("points", "at")


def hourly_candidates(documents: DataFrame) -> DataFrame:
    """Resample each ``ok`` document to 60-minute intervals from its first point to its last.

    ``price`` comes from the point at exactly ``ts``, or is null. Points in between are dropped.
    """
    valid_documents = evaluate_once(
        documents.filter(F.col("status") == "ok"),
        _first=F.array_min("points.at"),
        _last=F.array_max("points.at"),
    )
    hourly_points = F.filter(
        "points", lambda p: (p["at"] - F.col("_first")) % clock.SECONDS_PER_HOUR == 0
    )
    sampled = evaluate_once(valid_documents, points=F.sort_array(hourly_points))

    def build_span(point: Column, index: Column) -> Column:
        end = F.coalesce(F.get("points", index + 1)["at"] - 1, F.col("_last"))
        return F.struct(
            F.timestamp_seconds(point["at"]).alias("first_ts"),
            F.timestamp_seconds(end).alias("last_ts"),
            point["price"].alias("price"),
        )

    metadata_cols = [
        name for name in documents.columns if name not in ("points", "status")
    ]
    spans = sampled.select(*metadata_cols, F.inline(F.transform("points", build_span)))
    price = F.when(F.col("ts") == F.col("first_ts"), F.col("price"))
    return expand_hours(spans, redistribute=False).select(
        *metadata_cols, "ts", price.alias("price")
    )


def _has_single_root(markup: Column) -> Column:
    """Check that no text or element follows the root element, where ``from_xml`` stops parsing."""

    def track_depth(acc: Column, tag: Column) -> Column:
        delta = (
            F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        )
        depth = acc["depth"] + delta
        return F.struct(
            depth.alias("depth"), (acc["ends"] + (depth == 0).cast("int")).alias("ends")
        )

    pattern = F.format_string(
        _TAG_PATTERN, F.regexp_extract(markup, _ROOT_NAME_PATTERN, 1)
    )
    tags = F.regexp_extract_all(markup, pattern, 0)
    state = F.aggregate(
        tags, F.expr("named_struct('depth', 0, 'ends', 0)"), track_depth
    )
    ends_with_root = F.rtrim(markup, F.lit(" \t\r\n")).endswith(
        F.try_element_at(tags, F.lit(-1))
    )
    return F.coalesce(
        (state == F.expr("named_struct('depth', 0, 'ends', 1)")) & ends_with_root,
        F.lit(False),
    )


def _declares_prefixes(markup: Column) -> Column:
    """Check that every namespace prefix is declared, which ``from_xml`` doesn't validate."""
    matches = F.array_distinct(
        F.regexp_extract_all(markup, F.lit(_USED_PREFIX_PATTERN), 0)
    )
    used = F.transform(
        matches, lambda match: F.substring_index(F.substr(match, F.lit(2)), ":", 1)
    )
    declared = F.concat(
        F.regexp_extract_all(markup, F.lit(_DECLARED_PREFIX_PATTERN)),
        F.lit(["xml", "xmlns"]),
    )
    return F.size(F.array_except(used, declared)) == 0


def _flatten_non_null(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))


def _extract_currency(series: Column) -> Column:
    names = F.concat(
        _flatten_non_null(series["currency_Unit.name"]),
        _flatten_non_null(series["price_Measure_Unit.name"]),
    )
    return F.coalesce(
        F.get(F.filter(names, lambda name: name != ""), 0), F.lit(DEFAULT_CURRENCY)
    )


def _extract_points(series: Column) -> Column:
    periods = F.transform(
        _flatten_non_null(series["Period"]),
        lambda period: F.struct(
            F.unix_seconds(clock.parse_utc_time(period["timeInterval"]["start"])).alias(
                "start"
            ),
            _parse_step_minutes(period["resolution"]).alias("step"),
            period["Point"].alias("points"),
        ),
    )
    points = F.transform(
        periods,
        lambda period: F.transform(
            period["points"], lambda point: _point(period, point)
        ),
    )
    return F.array_compact(_flatten_non_null(points))


def _point(period: Column, point: Column) -> Column:
    """Parse a point; return null if it lacks an integer position, period start or resolution."""
    position = F.when(
        point["position"].rlike(r"^[+-]?\d+\z"), point["position"].cast("double")
    )
    epoch_seconds = period["start"] + (position - 1) * 60 * period["step"]
    step_minutes = period["step"].try_cast("int")
    return F.when(
        epoch_seconds.isNotNull(),
        F.struct(
            F.when(step_minutes.isNotNull(), epoch_seconds.try_cast("long")).alias(
                "at"
            ),
            step_minutes.alias("step_minutes"),
            parse_decimal(point["price.amount"]).alias("price"),
        ),
    )


def _parse_step_minutes(resolution: Column) -> Column:
    """Convert e.g. ``PT15M`` or ``PT1H`` to minutes; use the default if absent, null if invalid."""
    amount = F.regexp_extract(resolution, r"^PT(\d+)[MH]\z", 1).try_cast("double")
    minutes = F.when(resolution.endswith("H"), amount * 60).otherwise(amount)
    return F.when(resolution.isNull(), DEFAULT_STEP_MINUTES).otherwise(minutes)
