"""Numeric parsing for feed text. Invalid and non-finite values become null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_THOUSANDS_SEPARATORS = " \u00a0"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through aggregations."""
    return F.when(_is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a number in decimal-point or scientific notation, such as ``-12.5`` or ``1e3``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & _is_finite(number), number)


def parse_european_decimal(text: Column) -> Column:
    """Parse a number like ``1 234,50``, with a decimal comma or point and space-grouped thousands."""
    return parse_decimal(normalize_number_separators(text))


def is_missing_number(text: Column) -> Column:
    """Return whether a value is missing (null, blank or ``nan``), as opposed to malformed."""
    return text.isNull() | normalize_number_separators(text).rlike(r"(?i)^(?:nan)?\z")


def normalize_number_separators(text: Column) -> Column:
    """Remove spaces used as thousands separators and replace decimal commas with points."""
    for separator in _THOUSANDS_SEPARATORS:
        text = F.replace(text, F.lit(separator))
    return F.replace(text, F.lit(","), F.lit("."))


def _is_finite(number: Column) -> Column:
    # Spark treats NaN as greater than infinity, so this also excludes NaN.
    return F.abs(number) < float("inf")
