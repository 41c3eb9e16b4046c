"""Epoch-millisecond time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(_c(ts))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(DAY_MS)).cast("int"))


def week_monday(ms: Column | str) -> Column:
    """The Monday (UTC) on or before the date of an epoch-millisecond value."""
    days = F.floor(_c(ms) / F.lit(DAY_MS)).cast("int")
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def hour_start(ms: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as a timestamp."""
    return F.timestamp_millis(F.floor(_c(ms) / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


def lookback_cutoff(as_of_ms: int, days: int) -> int:
    """Epoch ms ``days`` whole days before ``as_of_ms``."""
    return int(as_of_ms) - int(days) * DAY_MS
