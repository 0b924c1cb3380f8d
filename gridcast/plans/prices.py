"""Parse raw balancing price lines and aggregate them into the hourly target ``y``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.errors import MissingColumnError
from gridcast.functions import clock
from gridcast.functions.numbers import (
    finite,
    is_missing_number,
    parse_decimal,
    parse_european_decimal,
    normalize_number_separators,
)
from gridcast.operators.frames import (
    evaluate_once,
    prepare_for_skew_join,
    require_columns,
    series_join_keys,
)
from gridcast.operators.gaps import (
    Fill,
    filled_flag_name,
    hours_to_next_name,
    regularize,
)
from gridcast.operators.grid import hourly_grid
from gridcast.operators.medians import exact_median, compress_for_median
from gridcast.operators.placement import by_series_size
from gridcast.settings import MARKET, MARKET_ZONE, PreparationSettings
from gridcast.sources import price_csv
from gridcast.sources.storage import materialize

DIRECTIONS = ("upward", "downward")
FILE_PRICES_SCHEMA = (
    "file_id bigint, market_id bigint, fetched_at timestamp, area string, ts timestamp, "
    "datetime_to timestamp_ntz, price double, upward double, downward double"
)
PRICE_COLUMNS = ("area", "ts", "datetime_to", "price", *DIRECTIONS)

# Upward and downward prices that differ by less than this are treated as equal.
AGREEMENT_TOLERANCE = 1e-9

_POOLED_COLUMNS = ("target", "price", *DIRECTIONS)


def directions_differ() -> Column:
    """Return whether the upward and downward prices are both non-null and differ."""
    abs_diff = F.abs(F.col("upward") - F.col("downward"))
    return F.coalesce(abs_diff >= AGREEMENT_TOLERANCE, F.lit(False))


def mean_of_directions() -> Column:
    """Return the mean of a line's upward and downward prices, ignoring nulls."""
    return F.coalesce(F.col("upward") / 2 + F.col("downward") / 2, *DIRECTIONS)


def with_unified_price(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``price``: the upward price if a series' directions always agree, otherwise their mean.

    Choosing the rule takes an initial scan of the two direction columns. The result is
    materialized so that Spark can broadcast it when small, avoiding a shuffle of the lines.
    """
    rules = materialize(
        direction_agreement(parsed, keys).select(*keys, "agree"), "price-rules"
    )
    price = F.when(F.col("agree"), F.col("upward")).otherwise(mean_of_directions())
    return (
        parsed.join(rules, series_join_keys(keys), "left")
        .withColumn("price", price)
        .drop("agree")
    )


def read_directions(lines: DataFrame) -> DataFrame:
    """Parse the ``upward`` and ``downward`` columns as numbers."""
    normalized = lines.withColumns(
        {name: normalize_number_separators(F.col(name)) for name in DIRECTIONS}
    )
    return evaluate_once(
        normalized, **{name: parse_decimal(F.col(name)) for name in DIRECTIONS}
    )


def read_times(lines: DataFrame, tz: str) -> DataFrame:
    """Parse the interval timestamps.

    Adds ``interval_start``, the wall-clock time of ``datetime_from``, and ``ts``, its local hour.
    """
    parsed = evaluate_once(
        lines, interval_start=clock.parse_wall_time(F.col("datetime_from"))
    )
    parsed = evaluate_once(parsed, ts=clock.localize_hour(F.col("interval_start"), tz))
    return parsed.withColumn("datetime_to", clock.parse_wall_time(F.col("datetime_to")))


def parse_price_lines(
    lines: DataFrame,
    keys: Sequence[str] = MARKET,
    tz: str = MARKET_ZONE,
    *,
    details: bool = True,
) -> DataFrame:
    """Parse raw price lines once and materialize the result for all downstream steps.

    Lines must have either both direction columns or a single price column, ``target``. If a
    timestamp or direction cannot be parsed, ``unreadable`` holds the raw fields and a ``reason``.
    With ``details=False``, only the keys, hour, prices and ``unreadable`` are stored.
    """
    require_columns(lines, [*keys, *price_csv.REQUIRED_HEADERS], "the price lines")
    renames = {
        name: name.lower() for name in lines.columns if name.lower() in _POOLED_COLUMNS
    }
    lines = lines.withColumnsRenamed(renames)
    missing_directions = {
        name: F.lit(None).cast("string")
        for name in DIRECTIONS
        if name not in lines.columns
    }
    if missing_directions and "target" not in lines.columns:
        raise MissingColumnError(
            "Missing in the price lines: upward and downward, or target"
        )
    parsed = read_times(
        read_directions(
            lines.withColumns({"raw": F.struct("*"), **missing_directions})
        ),
        tz,
    )
    single_price = parse_decimal(F.col("target"))
    parsed = (
        parsed.withColumn("target", single_price)
        if missing_directions
        else parsed.drop("target")
    )

    errors = {
        "datetime_from": F.isnull("interval_start"),
        "datetime_to": F.isnull("datetime_to"),
    }
    for name in DIRECTIONS:
        if name not in missing_directions:
            errors[name] = F.isnull(name) & ~is_missing_number(F.col("raw")[name])
    reason = F.concat_ws(
        ", ", *(F.when(failed, f"unreadable {n}") for n, failed in errors.items())
    )
    corrupt_record = F.when(reason != "", F.col("raw").withField("reason", reason))
    parsed = parsed.withColumn("unreadable", corrupt_record).drop("raw")
    core_columns = (*keys, "ts", *_POOLED_COLUMNS, "unreadable")
    selected_columns = [name for name in parsed.columns if name in core_columns]
    return materialize(
        parsed if details else parsed.select(selected_columns), "typed-lines"
    )


def price_lines(parsed: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Assign one ``price`` to each line from :func:`parse_price_lines`. No lines are dropped."""
    if "target" in parsed.columns:
        return parsed.drop("unreadable", "price").withColumnRenamed("target", "price")
    return with_unified_price(parsed.drop("unreadable"), keys)


def clean_lines(
    lines: DataFrame, keys: Sequence[str] = MARKET, tz: str = MARKET_ZONE
) -> DataFrame:
    """Parse raw price lines and assign each an hour ``ts`` and one ``price``."""
    return price_lines(parse_price_lines(lines, keys, tz), keys)


def clean_files(inspected_files: DataFrame, tz: str = MARKET_ZONE) -> DataFrame:
    """Parse the lines of inspected price files, choosing the price rule per file."""
    parsed = materialize(
        read_directions(price_csv.parse_file_lines(inspected_files)), "file-lines"
    )
    single_price = parse_decimal(F.col("target"))
    price = F.when(F.col("has_directions"), F.col("price")).otherwise(single_price)
    priced_lines = with_unified_price(parsed, ["file_id"]).withColumn("price", price)
    return read_times(priced_lines, tz).select(*price_csv.FILE_COLUMNS, *PRICE_COLUMNS)


def unparseable_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`parse_price_lines` failed to parse, with a ``reason``."""
    return parsed.filter(F.col("unreadable.reason").isNotNull()).select("unreadable.*")


def is_bad_number(cell: str) -> Column:
    """Return whether a direction value is present but cannot be parsed as a number."""
    return parse_european_decimal(F.col(cell)).isNull() & ~is_missing_number(
        F.col(cell)
    )


def direction_agreement(parsed: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Check whether upward and downward prices always ``agree`` within each series.

    If they do, ``n_lost`` counts the downward-only values lost by using the upward price.
    """
    abs_diff = F.abs(F.col("upward") - F.col("downward"))
    n_differ = F.count_if(directions_differ())
    n_downward_only = F.count_if(
        F.col("upward").isNull() & F.col("downward").isNotNull()
    )
    return parsed.groupBy(*keys).agg(
        F.count(abs_diff).alias("n_both"),
        n_differ.alias("n_differ"),
        F.coalesce(F.max(abs_diff), F.lit(0.0)).alias("max_gap"),
        (n_differ == 0).alias("agree"),
        F.when(n_differ == 0, n_downward_only).otherwise(0).alias("n_lost"),
    )


def unpivot_price_values(
    prices: DataFrame, id_columns: Sequence[str] = MARKET
) -> DataFrame:
    """Unpivot the available target, price, upward and downward columns into ``value``.

    Rows with a null ``ts`` or a null or non-finite value are dropped.
    """
    columns = [name for name in prices.columns if name.lower() in _POOLED_COLUMNS]
    if not columns:
        raise MissingColumnError(
            f"Missing in the prices: any of {', '.join(_POOLED_COLUMNS)}"
        )
    values = F.explode(F.array(*(F.col(name).try_cast("double") for name in columns)))
    unpivoted = prices.filter(F.col("ts").isNotNull()).select(
        *id_columns, "ts", values.alias("value")
    )
    return unpivoted.filter(finite(F.col("value")).isNotNull())


def hourly_prices(prices: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Compute median ``y``, ``n_values``, ``low`` and ``high`` per series and observed hour."""
    values = unpivot_price_values(prices, keys)
    hour_keys = [*keys, "ts"]
    medians = exact_median(
        compress_for_median(values, hour_keys, "value"), hour_keys, "value"
    )
    return medians.withColumnRenamed("median", "y")


def hourly_prices_from_stored_lines(
    prices: DataFrame, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Compute :func:`hourly_prices` from stored lines, shuffling small series only once."""

    def build_plan(lines: DataFrame, *, redistribute: bool) -> DataFrame:
        if redistribute:
            return hourly_prices(lines, keys)
        medians = exact_median(
            unpivot_price_values(lines, keys), [*keys, "ts"], "value"
        )
        return medians.withColumnRenamed("median", "y")

    return by_series_size(build_plan, [prices], keys)


def hourly_ranges(prices: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Compute :func:`hourly_prices` without the median, which takes only one shuffle."""
    return (
        unpivot_price_values(prices, keys)
        .groupBy(*keys, "ts")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def spread_breaches(
    hours: DataFrame, tolerance: float, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return the hours whose price spread exceeds ``tolerance``, with per-series totals."""
    spreads = hours.select(*keys, "ts", "n_values", "low", "high")
    spreads = spreads.withColumn("spread", F.col("high") - F.col("low"))
    is_breach = F.col("spread") > tolerance
    totals = spreads.groupBy(*keys).agg(
        F.count_if(is_breach).alias("market_breaches"),
        F.count_if(F.col("n_values") > 0).alias("market_hours"),
    )
    return spreads.filter(is_breach).join(
        prepare_for_skew_join(totals), series_join_keys(keys)
    )


def fill_rules(settings: PreparationSettings) -> dict[str, Fill]:
    """Return rules that fill gaps in the target both forward and backward."""
    return {"y": Fill(settings.fill_limit)}


def hourly_target(
    hours: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = MARKET,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Build the dense target: align :func:`hourly_prices` to each series' grid and fill short gaps.

    Returns ``y``, ``is_filled``, ``n_values`` and, for filled hours, ``hours_to_next``: the
    distance to the next observation used for interpolation.
    """
    grid = hourly_grid(windows, keys, settings.tz)
    observations = hours.select(*keys, "ts", "y", "n_values")
    dense = regularize(grid, [observations], keys, fill_rules(settings))
    return dense.select(
        *keys,
        "ts",
        "y",
        F.col(filled_flag_name("y")).alias("is_filled"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.col(hours_to_next_name("y")).alias("hours_to_next"),
    )
