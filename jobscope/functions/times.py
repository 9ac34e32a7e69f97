"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Several built-in functions, such as `date_trunc` and `date_format`, convert their argument through the
session time zone and shift timestamps that fall into a daylight-saving gap. These helpers avoid that.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    sequence,
    transform,
    unix_micros,
)

HOUR = timedelta(hours=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC TIMESTAMP_NTZ literal. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column, session_timezone: str) -> Column:
    """Convert a timezone-aware timestamp to UTC TIMESTAMP_NTZ. Predicate pushdown is preserved in a UTC session."""
    if session_timezone in ("UTC", "Etc/UTC"):
        return timestamp.cast("timestamp_ntz")
    return timestamp_literal(datetime(1970, 1, 1)) + lit(
        timedelta(microseconds=1)
    ) * unix_micros(timestamp)


def lookback_cutoff(now: datetime, hours: int | Column) -> Column:
    """Return the timestamp `hours` before `now`."""
    return timestamp_literal(now) - make_dt_interval(hours=lit(hours))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return (end - start).cast("long")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal, so that sums do not depend on row order."""
    return (end - start).cast("decimal(18, 6)")


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round `timestamp` down to the start of its bucket. Buckets have length `step` and restart at midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + lit(step) * floor(
        whole_seconds_between(midnight, timestamp) / step.total_seconds()
    )


def time_sequence(start: Column, count: Column | int, step: timedelta) -> Column:
    """Return an array of `count` timestamps spaced `step` apart, beginning at `start`. `count` must be at least 1."""
    return transform(
        sequence(lit(0), lit(count) - 1), lambda index: start + lit(step) * index
    )
