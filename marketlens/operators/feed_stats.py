"""Feed monitoring and dashboard aggregates over validated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions.time import bucket_end, bucket_start, utc_day
from marketlens.operators.indicators import ORDER


def rejection_counts(validated: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival day and error message.

    ``validated`` carries seq, arrived_at and error.  Copies sharing a seq are
    counted once; map-side partial aggregation keeps the shuffle to distinct
    (day, error, seq) keys."""
    rejected = validated.where(F.col("error").isNotNull()).select(
        utc_day(F.col("arrived_at")).alias("day"), "error", "seq")
    return rejected.groupBy("day", "error").agg(F.count_distinct("seq").alias("n_messages"))


def late_tick_counts(ticks: DataFrame, duration: str = C.WINDOW, delay_seconds: float = 120.0) -> DataFrame:
    """Per UTC event day: ticks, ticks arriving more than ``delay_seconds``
    after their window closed, and the largest arrival delay in seconds.

    ``ticks`` carries seq, ts and arrived_at; copies sharing a seq are
    identical and counted once."""
    t = ticks.dropDuplicates(["seq"])
    end = bucket_end(bucket_start(F.col("ts"), duration), duration)
    late = F.col("arrived_at") > end + F.expr(f"make_dt_interval(0, 0, 0, {float(delay_seconds)})")
    delay = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return t.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Daily OHLCV bar per symbol and UTC day from deduplicated ticks.

    Copies sharing a seq are dropped first (a shuffle on seq, even whatever
    the skew); the bar aggregate then combines map-side, so a hot symbol costs
    one small partial row per task and day."""
    order = F.struct(*[F.col(c) for c in ORDER])
    return ticks.dropDuplicates(["seq"]).groupBy(utc_day(F.col("ts")).alias("day"), "stock_symbol").agg(
        F.min_by("opening_price", order).alias("opening_price"),
        F.max(F.when(~F.isnan("high"), F.col("high"))).alias("high"),
        F.min(F.when(~F.isnan("low"), F.col("low"))).alias("low"),
        F.max_by("closing_price", order).alias("closing_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def latest_by_event_time(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``, the fields of the record with the greatest (ts, seq)."""
    order = F.struct(*[F.col(c) for c in ORDER])
    latest = F.max_by(F.struct(*[F.col(f) for f in fields + ORDER]), order).alias("_latest")
    return records.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{f}").alias(f) for f in fields + ORDER])

