"""Date parts and durations of local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.money import rounded_ratio

SECONDS_PER_DAY = 86_400


def is_before(timestamp: Column | str, day: Column | date) -> Column:
    """Return whether the timestamp is before the start of `day`."""
    return F.to_date(timestamp) < F.lit(day)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as `yyyy-MM`."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end` across years, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def weekday_number(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in `date_trunc`."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: str, end: str) -> Column:
    """Return exact wall-clock seconds between two columns; negative if `end` precedes `start`."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to 24-hour days, without rounding."""
    return seconds.cast("double") / SECONDS_PER_DAY


def days_between(start: str, end: str) -> Column:
    return seconds_to_days(seconds_between(start, end))


def rounded_days(seconds: Column, count: Column | int = 1) -> Column:
    """Convert seconds to days, averaged over `count` durations and rounded to one decimal place."""
    return rounded_ratio(seconds, F.lit(count) * SECONDS_PER_DAY, places=1).cast(
        "double"
    )
