"""Date and time arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def start_of_day(day: datetime.date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch.

    `timestamp_diff` would interpret it in the session time zone and shift times in a DST gap.
    """
    return ((timestamp - _epoch()).cast("decimal(19, 6)") * 1_000_000).cast("long")


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to an instant (`TimestampType`), as watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to a UTC `timestamp_ntz`. The inverse of `to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month. Cheaper to group by than `month_label`."""
    return F.trunc(date, "month")


def month_label(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(date.cast("string"), "-", 2)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _epoch() -> Column:
    return start_of_day(datetime.date(1970, 1, 1))
