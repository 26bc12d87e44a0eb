"""Time column helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``; a time on the hour starts its own hour."""
    return utc_floor(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts`` as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * _MICROS_PER_SECOND)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of DATE ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero (BIGINT)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(_MICROS_PER_SECOND)).cast("long")


def seconds_diff_double(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a DOUBLE, keeping fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` plus a number of seconds."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + secs.cast("long") * F.lit(_MICROS_PER_SECOND))


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as ``"1 hour"``, ``"15 minutes"`` or ``"2 days"``."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * scale
