"""Live signals that late messages proved wrong or missing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import config as C


def closed_until(records: DataFrame, delay: str) -> datetime | None:
    """The time up to which a stream over ``records`` has closed its windows: its latest event less ``delay``."""
    seen = records.where(F.col("kind").isin(C.TICK, C.NEWS_SENTIMENT))
    return seen.agg((F.date_trunc("millisecond", F.max("ts")) - F.expr(f"interval {delay}")).alias("until")).first().until


def corrections(live: DataFrame, right: DataFrame, until: datetime | Column | None) -> DataFrame:
    """The ``right`` signal of each window for which the ``live`` one differs or is missing.

    Both hold one signal per ``stock`` and ``window_start``.  Windows that end after
    ``until`` are still open and left out; without ``until`` all are.  With these rows
    put in place, the live signals equal the right ones."""
    then = live.select("stock", "window_start", F.col("action").alias("live_action"), F.col("reason").alias("live_reason"))
    same = F.col("live_action").eqNullSafe(F.col("action")) & F.col("live_reason").eqNullSafe(F.col("reason"))
    closed = right.where(F.col("window_end") <= F.lit(until).cast("timestamp"))
    return closed.join(then, ["stock", "window_start"], "left").where(~same).select(
        "stock", "window_start", "live_action", "live_reason", "action", "reason", "timestamp")
