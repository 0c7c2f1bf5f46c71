"""Date, time and duration helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Default as-of time for queries that run against a data directory.
SNAPSHOT_TIME = datetime(2024, 4, 30, 3, tzinfo=timezone.utc)


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(moment: date | datetime) -> Column:
    """Return a timestamp literal that allows Parquet predicate pushdown. Dates map to midnight UTC."""
    return F.lit(
        to_utc(
            moment if isinstance(moment, datetime) else datetime.combine(moment, time())
        )
    )


def utc_date(moment: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(moment: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(moment), "week")


def utc_month(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(moment), "month")


def utc_hour(moment: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(moment), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def truncate_to_hour(moment: ColumnOrName) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional days."""
    return micros_between(start, end) / MICROS_PER_DAY


def mean_minutes(micros: ColumnOrName) -> Column:
    """Return an aggregate that averages integer microsecond durations, then converts once to minutes."""
    return F.avg(micros) / MICROS_PER_MINUTE


def explode_date_range(start: date | Column, end: date | Column) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(
        F.unix_date(F.lit(start)), F.unix_date(F.lit(end)), F.lit(1)
    )
    return F.explode(F.transform(epoch_days, lambda day: F.date_from_unix_date(day)))
