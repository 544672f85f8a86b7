"""Date and time arithmetic on timezone-naive timestamps.

Several built-ins (``date_trunc``, ``timestampdiff``, a ``datetime`` literal) convert through the session time
zone, so their results shift around daylight-saving transitions. These functions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_diff,
    date_sub,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    unix_date,
    weekday,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def instant(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(None if moment is None else moment.isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal, rounded down to whole seconds."""
    return expr(f"INTERVAL {duration // timedelta(seconds=1)} SECONDS")


def epoch_day(time: Column) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(time.cast("date"))


def time_bucket(time: Column, bucket_width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing ``time``. The width is rounded down to whole minutes."""
    epoch_minutes = epoch_day(time).cast("long") * 1440 + hour(time) * 60 + minute(time)
    return floor(epoch_minutes / (bucket_width // timedelta(minutes=1)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar days: 23:00 to 01:00 the next day is one day."""
    return date_diff(end.cast("date"), start.cast("date"))


def calendar_years_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar years: 2006-12-31 to 2024-01-01 is 18 years."""
    return year(end) - year(start)


def completed_years_between(start: Column, end: Column) -> Column:
    """Return full years elapsed: 2006-12-31 to 2024-01-01 is 17. In non-leap years, 29 February rolls to 1 March."""
    before_anniversary = month(end) * 100 + F.day(end) < month(start) * 100 + F.day(
        start
    )
    return calendar_years_between(start, end) - before_anniversary.cast("int")


def week_start(time: Column) -> Column:
    """Return the Monday on or before the date of ``time``."""
    day = time.cast("date")
    return date_sub(day, weekday(day))


def in_time_range(time: Column, start: datetime | None, end: datetime) -> Column:
    """Check whether ``start <= time < end``. If ``start`` is None, there is no lower bound."""
    before_end = time < instant(end)
    return before_end if start is None else (time >= instant(start)) & before_end
