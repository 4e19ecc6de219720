"""Date, hour and time window helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NO_LIMIT = timedelta(0)

# Minimum and maximum epoch seconds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), 86_400) / 3_600).cast("int")


def is_recent(timestamp: str, as_of: datetime, max_age: timedelta) -> Column:
    """Check whether ``as_of - max_age < timestamp <= as_of``. A ``max_age`` of zero disables both bounds."""
    if max_age == NO_LIMIT:
        return F.lit(True)
    return (F.col(timestamp) > timestamp_literal(as_of - max_age)) & (
        F.col(timestamp) <= timestamp_literal(as_of)
    )


def is_in_date_range(timestamp: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is within an inclusive date range, in a form that allows predicate pushdown."""
    return (F.col(timestamp) >= utc_midnight(start_date)) & (
        F.col(timestamp) < utc_midnight(end_date + DAY)
    )
