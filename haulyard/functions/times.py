"""UTC timestamp and date expressions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timezone
from itertools import pairwise

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    expr,
    floor,
    lag,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

_COMPLETE_ISO_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_ISO_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would use the session time zone and interpret "10:15" as a time on today's date.
    """
    delimited = (
        f"regexp_replace({column}, r'{_LENIENT_ISO_PATTERN}', '$1-$2-$3T$4:$5:$6.$7$8')"
    )
    zero_filled = rf"regexp_replace({delimited}, r'(?<=[T:.])(?!\d)', '00')"
    with_zone = rf"regexp_replace({zero_filled}, r'(\.\d+)$', '$1Z')"
    return expr(
        f"""try_cast(CASE WHEN {column} RLIKE r'{_COMPLETE_ISO_PATTERN}' THEN {column}
                          WHEN {column} RLIKE r'{_LENIENT_ISO_PATTERN}' THEN {with_zone} END AS timestamp)"""
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str | date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    if isinstance(day, date):
        return lit(datetime.combine(day, time(), timezone.utc))
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def last_date_before(timestamp: Column | str) -> Column:
    """Return the last UTC date of an interval, given its exclusive end timestamp."""
    return utc_date(timestamp_micros(unix_micros(timestamp) - 1))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds, which unlike hours can be summed without rounding error."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return unrounded elapsed hours, negative if `end` precedes `start`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def previous_month_value(
    value_column: str, window: WindowSpec, month_column: str = "month_start"
) -> Column:
    """Return the value for the previous calendar month, or null if that month has no row."""
    is_consecutive = lag(month_column).over(window) == add_months(month_column, -1)
    return when(is_consecutive, lag(value_column).over(window))


def build_period_filters(
    timestamp_column: str, cutoffs: Sequence[date]
) -> list[Column]:
    """Build one filter condition per period delimited by the ascending UTC `cutoffs`."""
    on_or_after = [col(timestamp_column) >= utc_midnight(cutoff) for cutoff in cutoffs]
    return [
        started & ~ended
        for started, ended in pairwise([lit(True), *on_or_after, lit(False)])
    ]
