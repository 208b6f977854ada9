"""Arithmetic on timezone-naive timestamps and dates.

Timestamps are `timestamp_ntz` values interpreted as UTC. `date_trunc`, `unix_timestamp` and `timestampdiff` would
apply the session time zone; these helpers avoid that, so results are the same in every session.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(ts).cast("date")


def epoch_hours(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, rounding down."""
    return F.unix_date(day_of(ts)).cast("long") * 24 + F.hour(ts)


def epoch_minutes(ts: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch, rounding down."""
    return epoch_hours(ts) * 60 + F.minute(ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(19, 6)")


def seconds_to_units(seconds: Column, unit: timedelta) -> Column:
    """Convert seconds to the given time unit without rounding. `unit` must be positive."""
    if unit <= timedelta(0):
        raise ValueError(f"a unit of time must be positive, not {unit}")
    return seconds.cast("double") / unit.total_seconds()


def epoch_seconds(ts: Column | str) -> Column:
    """Return exact seconds since the Unix epoch, as a decimal that can be compared with any bigint without overflow."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def duration(hours: int = 0, minutes: int = 0) -> Column:
    """Build a day-time interval to add to a timestamp."""
    return F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def business_day_number(day: Column | str) -> Column:
    """Return a sequential business day index. Weekends map to the preceding Friday."""
    weeks = F.floor(F.unix_date(week_start(day)) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(4))


def tenure_days(created_at: Column | str, last_login_epoch: Column | str) -> Column:
    """Return the days from signup to last login, rounded down. The result can be negative.

    A null or 0 last login means the user never logged in and returns 0. A null signup time defaults to 1970-01-01.
    """
    elapsed_seconds = F.nullifzero(last_login_epoch) - F.zeroifnull(
        epoch_seconds(created_at)
    )
    return F.zeroifnull(F.floor(elapsed_seconds / SECONDS_PER_DAY).cast("long"))
