"""Trades on the prices that follow a signal, and their returns.

Finding the next price at or after a time is a forward as-of join.  Prices and
times of a symbol meet in slices of an hour, sorted once; where a slice holds no
later price, the first one of the next slice that has any is carried back.  The
slices' first prices grow with time, not with the number of ticks, so a symbol
with a large share of the ticks is spread over its hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions.time import bucket_start
from marketlens.session import written

#: Length of a slice.
SLICE = "1 hour"


def usable_price() -> Column:
    """Whether ``close`` is a price to trade on: finite and above zero."""
    return (F.col("close") > 0) & (F.col("close") < float("inf"))


def prices(ticks: DataFrame) -> DataFrame:
    """``stock, ts, seq, price`` of the ticks with a usable close; copies of a tick may repeat."""
    return ticks.where((F.col("kind") == C.TICK) & usable_price()).select(F.col("stock_symbol").alias("stock"), "ts", "seq", F.col("close").alias("price"))


def next_prices(times: DataFrame, price_rows: DataFrame) -> DataFrame:
    """``times(stock, at, ...)`` with ``next``, the first ``(ts, seq, price)`` of the stock at or after ``at``, or null."""
    own = [c for c in times.columns if c not in ("stock", "at")]
    asked = times.select("stock", "at", F.struct(F.lit(0).alias("present"), *own).alias("row"), F.lit(None).cast("struct<ts:timestamp,seq:bigint,price:double>").alias("price"))
    known = price_rows.select("stock", F.col("ts").alias("at"), F.lit(None).cast(asked.schema["row"].dataType).alias("row"), F.struct("ts", "seq", "price").alias("price"))
    both = asked.union(known).withColumn("slice", bucket_start(F.col("at"), SLICE))

    # Backwards in time, so that the last price met is the next one; those at the same time come first.
    back = Window.partitionBy("stock", "slice").orderBy(F.desc("at"), F.col("row").isNotNull(), F.desc("price.seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = both.withColumn("near", F.last("price", ignorenulls=True).over(back)).where("row is not null")

    firsts = both.groupBy("stock", "slice").agg(F.min("price").alias("first"))
    later = Window.partitionBy("stock").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select("stock", "slice", F.last("first", ignorenulls=True).over(later).alias("carried"))
    return met.join(carried, ["stock", "slice"], "left").select("stock", "at", *[F.col(f"row.{c}").alias(c) for c in own], F.coalesce("near", "carried").alias("next"))


def trade_signals(signals: DataFrame, price_rows: DataFrame, hold: str = "1 hour", keep: tuple[str, ...] = ()) -> DataFrame:
    """One trade per BUY or SELL signal of ``signals(stock, window_start, window_end, action, reason)``.

    It opens at the stock's first price at or after ``window_end`` and closes at its
    first one ``hold`` or more after that.  ``trade_return`` is the gain of the price,
    or its loss for a SELL.  What has no price yet is null.  ``keep`` names more columns
    of the signals to return."""
    chosen = signals.where(F.col("action").isin(C.BUY, C.SELL)).select("stock", F.col("window_end").alias("at"), "window_start", "action", "reason", *keep)
    opened = next_prices(chosen, price_rows).withColumn("entry", F.col("next")).withColumn("at", F.col("next.ts") + F.expr(f"interval {hold}")).drop("next")
    opened = written(opened, "entries")  # finding the exits reads them twice
    # A trade without an entry has no time to close at, and finds no price.
    closed = next_prices(opened, price_rows).withColumn("exit", F.when(F.col("entry").isNotNull(), F.col("next")))
    gain = F.col("exit.price") / F.col("entry.price") - 1
    return closed.select(
        "stock", "window_start", "action", "reason", F.col("entry.ts").alias("entry_ts"), F.col("entry.price").alias("entry_price"),
        F.col("exit.ts").alias("exit_ts"), F.col("exit.price").alias("exit_price"), F.when(F.col("action") == C.BUY, gain).otherwise(-gain).alias("trade_return"), *keep)


def returns_by_reason(trades: DataFrame) -> DataFrame:
    """Closed trades per reason, the share of them with a gain, and their mean return."""
    return trades.where("trade_return is not null").groupBy("reason").agg(
        F.count("*").alias("n_trades"), F.avg((F.col("trade_return") > 0).cast("double")).alias("gain_share"), F.avg("trade_return").alias("mean_return"))
