"""Timestamp arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. Unlike ``date_trunc``, ``timestampdiff`` and
``unix_micros``, these functions never convert through the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    extract,
    floor,
    length,
    lit,
    make_dt_interval,
    substring,
    trim,
    trunc,
    when,
    year,
)

DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365

# A date with an optional time, which may end in Z or a UTC offset of at most 18 hours.
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN}({_OFFSET_PATTERN})?)?\z"

# Years outside this range are sentinel values, such as 0001-01-01 and 9999-12-31.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_interval(days: int | Column) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, floored so that minus one hour gives -1."""
    interval = end - start
    truncated_days = extract(lit("DAY"), interval)
    return truncated_days - (interval < day_interval(truncated_days)).cast("long")


def elapsed_months(start: Column, end: Column) -> Column:
    """Count 30-day periods from ``start`` to ``end``, floored."""
    return floor(elapsed_days(start, end) / DAYS_PER_MONTH)


def later_of(first: Column, second: Column) -> Column:
    """Return the later of two timestamps, or null if either is null."""
    return when(first >= second, first).when(first < second, second)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its calendar month."""
    return trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")


def quarter_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its calendar quarter."""
    return trunc(timestamp.cast("date"), "quarter").cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a manually entered ISO date or date-time to UTC, returning null for invalid input."""
    text = trim(text)
    local_ts = substring(text, 1, 19).try_cast("timestamp_ntz")
    zone_suffix = substring(text, 20, 6)
    offset = when(length(zone_suffix) == 6, zone_suffix).try_cast(
        "interval hour to minute"
    )
    is_valid = text.rlike(_TIMESTAMP_PATTERN) & year(local_ts).between(
        _FIRST_YEAR, _LAST_YEAR
    )
    return when(is_valid, local_ts - coalesce(offset, day_interval(0)))
