"""Column expressions for timestamps, time zone conversion and local calendar fields.

Spark's ``hour``, ``to_date`` and interval arithmetic depend on the session time zone. These
expressions use epoch seconds instead, so the only time zone that applies is their ``tz`` argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?\z"
_UTC_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?Z?\z"


def parse_wall_time(text: Column) -> Column:
    """Read ``2024-09-01 0:00`` as a time without zone; other text and impossible times are null."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_utc_time(text: Column) -> Column:
    """Parse ``2024-08-31T22:00`` (seconds and ``Z`` optional) as UTC; invalid input is null."""
    ts_ntz = F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return localize_utc(F.when(text.rlike(_UTC_TIME_PATTERN), ts_ntz))


def localize_utc(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(_ntz_epoch_seconds(ts_ntz))


def localize_hour(ts_ntz: Column, tz: str) -> Column:
    """Floor a ``timestamp_ntz`` to the hour and convert it from ``tz`` to a UTC timestamp.

    The nonexistent hour at the spring DST transition shifts forward to the next hour. The repeated
    hour at the autumn transition is ambiguous and returns null.
    """
    hour_start = _floor_hour_as_utc(ts_ntz)
    return F.when(~is_repeated_hour(ts_ntz, tz), F.to_utc_timestamp(hour_start, tz))


def is_skipped_hour(ts_ntz: Column, tz: str) -> Column:
    """Return whether the local hour does not exist in ``tz`` (DST gap)."""
    hour_start = _floor_hour_as_utc(ts_ntz)
    return F.from_utc_timestamp(F.to_utc_timestamp(hour_start, tz), tz) != hour_start


def is_repeated_hour(ts_ntz: Column, tz: str) -> Column:
    """Return whether the local hour occurs twice in ``tz`` (DST overlap)."""
    hour_start = _floor_hour_as_utc(ts_ntz)
    return (
        F.from_utc_timestamp(add_hours(F.to_utc_timestamp(hour_start, tz), 1), tz)
        == hour_start
    )


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return F.timestamp_seconds(
        F.unix_seconds(instant) + F.lit(hours).cast("long") * SECONDS_PER_HOUR
    )


def epoch_hours(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole elapsed hours from ``start`` to ``end``."""
    return F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / SECONDS_PER_HOUR)


def floor_hour(instant: Column | str, tz: str) -> Column:
    """Floor a timestamp to its local hour, including in zones with fractional-hour UTC offsets."""
    seconds_past_hour = F.pmod(
        _local_epoch_seconds(instant, tz), F.lit(SECONDS_PER_HOUR)
    )
    return F.timestamp_seconds(F.unix_seconds(instant) - seconds_past_hour)


def local_date(instant: Column | str, tz: str) -> Column:
    """Return the local date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(instant, tz) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(instant: Column | str, tz: str) -> Column:
    """Return the local hour of day (0 to 23) of a timestamp."""
    return F.floor(
        F.pmod(_local_epoch_seconds(instant, tz), F.lit(SECONDS_PER_DAY))
        / SECONDS_PER_HOUR
    ).cast("int")


def local_weekday(instant: Column | str, tz: str) -> Column:
    """Return the local weekday of a timestamp, where Monday is 0."""
    return F.weekday(local_date(instant, tz))


def weekend_flag(instant: Column | str, tz: str) -> Column:
    """Return 1 if the timestamp falls on a local Saturday or Sunday, otherwise 0."""
    return (local_weekday(instant, tz) >= 5).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def local_midnight(day: Column | str, tz: str) -> Column:
    """Return the timestamp at which the date starts in ``tz``."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY), tz
    )


def add_local_days(instant: Column | str, days: Column | int, tz: str) -> Column:
    """Add calendar days, preserving the local time of day. With DST, a day has 23 to 25 hours."""
    shifted_seconds = (
        _local_epoch_seconds(instant, tz) + F.lit(days).cast("long") * SECONDS_PER_DAY
    )
    return F.to_utc_timestamp(F.timestamp_seconds(shifted_seconds), tz)


def _local_epoch_seconds(instant: Column | str, tz: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(instant, tz))


def _ntz_epoch_seconds(ts_ntz: Column) -> Column:
    return (ts_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def _floor_hour_as_utc(ts_ntz: Column) -> Column:
    """Floor a ``timestamp_ntz`` to the hour and label it UTC, as Spark's zone conversions expect."""
    return F.timestamp_seconds(
        F.floor(_ntz_epoch_seconds(ts_ntz) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
