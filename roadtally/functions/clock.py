"""Timestamp arithmetic and calendar features for local wall-clock time (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall into a daylight-saving gap. These helpers avoid them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Hours of the day in each travel period.
TRAVEL_PERIODS = {
    "Overnight": range(0, 6),
    "Morning commute": range(6, 10),
    "Midday": range(10, 15),
    "Evening commute": range(15, 19),
    "Evening": range(19, 24),
}

_REPORTED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_REQUESTED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"


def parse_reported_time(text: Column) -> Column:
    """Parse ``Y-M-D H:M:S`` with optional zero padding. Return null for other formats or invalid timestamps."""
    return F.when(text.rlike(_REPORTED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_requested_time(text: Column) -> Column:
    """Parse exactly ``YYYY-MM-DD HH:MM``. Return null for other formats or invalid timestamps."""
    return F.when(text.rlike(_REQUESTED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr(f"INTERVAL {count} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, including fractional seconds."""
    whole_seconds = (end - start).cast("bigint")
    microseconds = (
        (end - start - whole_seconds.cast("interval second")) * 1_000_000
    ).cast("bigint")
    return whole_seconds + microseconds / 1_000_000


def day_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return day_start(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def format_to_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM``."""
    return F.substring(timestamp.cast("string"), 1, 16)


def hour_of_week(timestamp: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(timestamp) * 24 + F.hour(timestamp)


def is_weekend(timestamp: Column) -> Column:
    return F.weekday(timestamp) >= 5


def day_name(day_of_week: Column) -> Column:
    """Return the English weekday name (0 is Monday), regardless of locale."""
    return F.get(F.expr(f"array{DAY_NAMES}"), day_of_week)


def travel_period(timestamp: Column) -> Column:
    period_by_hour = tuple(
        name for name, hour_range in TRAVEL_PERIODS.items() for _ in hour_range
    )
    return F.get(F.expr(f"array{period_by_hour}"), F.hour(timestamp))


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the calendar dimensions used to report traffic patterns and prediction errors."""
    return {
        "hour": F.hour(timestamp),
        "day_of_week": F.weekday(timestamp),
        "day_name": day_name(F.weekday(timestamp)),
        "month": F.month(timestamp),
        "is_weekend": is_weekend(timestamp),
        "travel_period": travel_period(timestamp),
    }
