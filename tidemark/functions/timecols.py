"""Time helpers that do not depend on the session time zone.

Timestamps are instants. The UTC calendar date, hour and minute are derived
from the microsecond count since the epoch, so results are the same whatever
``spark.sql.session.timeZone`` a caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def floor_to(ts: str | Column, micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``micros`` since the epoch (UTC)."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def utc_minute(ts: str | Column) -> Column:
    """Timestamp truncated to its UTC minute."""
    return floor_to(ts, MICROS_PER_MINUTE)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Integer bucket number of width ``seconds`` (used to split hot keys by time)."""
    return F.floor(F.unix_micros(_col(ts)) / (seconds * MICROS_PER_SECOND)).cast("long")


def is_weekday(d: str | Column) -> Column:
    """Monday to Friday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(_col(d)).between(2, 6)
