"""Date arithmetic. Months are identified by their last day; timestamps are interpreted in UTC."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    last_day,
    lit,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def end_of_month(day: date, months: int = 0) -> date:
    """Return the last day of the month that is ``months`` months after ``day``."""
    return add_months(day.replace(day=1), months + 1) - timedelta(days=1)


def last_complete_month(as_of: date) -> date:
    """Return the last day of the latest month that ended before ``as_of``."""
    return end_of_month(as_of, -1)


def shifted_month_end(day: Column | str, months: Column | int) -> Column:
    """Return the last day of the month that is ``months`` months after ``day``, as a column."""
    return last_day(F.add_months(day, months))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for range frames and calendar-month differences."""
    return F.year(day) * 12 + F.month(day)


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC, regardless of the session time zone."""
    return timestamp_seconds(lit(calendar.timegm(day.timetuple())))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
