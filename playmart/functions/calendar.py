"""UTC calendar arithmetic on epoch times.

Arguments are column names or SQL expressions. Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_HOURS = 168
# Timestamps count microseconds in 64 bits.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def epoch_millis(day: date) -> int:
    """The start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """A UTC wall-clock time as a timestamp without zone."""
    return expr(f"timestamp_ntz'{moment.isoformat(sep=' ')}'")


def from_epoch_seconds(seconds: str) -> Column:
    """Epoch seconds as a timestamp without zone; null beyond the range of timestamps."""
    return expr(
        f"timestamp_ntz'1970-01-01 00:00:00' + try_multiply(interval '1' second, {seconds})"
    )


def from_epoch_millis(millis: str) -> Column:
    """Epoch milliseconds as a timestamp, with the fraction of the second cut off."""
    return from_epoch_seconds(f"({millis}) div 1000")


def fits_timestamp(millis: str) -> Column:
    """Whether :func:`whole_second` gives a timestamp for the time."""
    return expr(f"abs(({millis}) div 1000) <= {_MAX_EPOCH_SECONDS}")


def period_index(millis: str, period_ms: int) -> Column:
    """The number of the period since 1970 that holds the time; negative before 1970."""
    return expr(f"({millis}) div {period_ms} - int(({millis}) % {period_ms} < 0)")


def utc_date(millis: str) -> Column:
    """The UTC date of epoch milliseconds."""
    return date_from_unix_date(period_index(millis, DAY_MS).try_cast("int"))


def week_start(day: Column | str) -> Column:
    """The Monday of a date's week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """The first day of a date's month."""
    return trunc(day, "month")


_CALENDAR_PARTS = {
    "hour": "hour({})",
    "day": "day({})",
    "week": "weekofyear({})",
    "month": "month({})",
    "year": "year({})",
    "weekday": "dayofweek({}) - 1",
}


def calendar_parts(timestamp: str, *parts: str) -> list[Column]:
    """The named parts of a timestamp, or all six.

    ``week`` is the ISO week while ``year`` is the calendar year, and ``weekday`` is 0 for Sunday.
    """
    return [
        expr(f"{_CALENDAR_PARTS[part].format(timestamp)} AS `{part}`")
        for part in parts or _CALENDAR_PARTS
    ]
