"""Event-time helpers: epoch seconds to timestamps and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.config import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000, "week": 7 * 86_400_000_000,
}


def duration_micros(duration: str) -> int:
    """Parse ``"5 minutes"``, ``"1 day"``, ``"90 seconds"`` into microseconds."""
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_MICROS:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(float(amount) * _UNIT_MICROS[unit])


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds (double) to a UTC timestamp rounded to the microsecond.

    NULL for NaN, infinities and instants outside years 1 to 9999, so that
    millisecond values given as seconds never produce a timestamp."""
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).cast("bigint")))


def bucket_start(ts: Column, duration: str) -> Column:
    """Start of the tumbling, epoch-aligned, half-open bucket holding ``ts``."""
    d = F.lit(duration_micros(duration))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, d))


def bucket_end(start: Column, duration: str) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(duration)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)
