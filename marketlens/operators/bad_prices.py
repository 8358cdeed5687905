"""Prices far off those around them, and the signals that they caused.

A price's neighbours may lie in other hours.  Prices are ordered within slices of an
hour, so that a busy stock is spread over its hours; what a slice lacks at its edges
comes from a small table of each slice's first and last prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import bucket_start
from marketlens.operators.trades import SLICE

#: Neighbours on each side.
NEAR = 3


def last_of(prices: Column) -> Column:
    return F.slice(prices, F.greatest(F.size(prices) - NEAR, F.lit(0)) + 1, F.lit(NEAR))


def bad_prices(price_rows: DataFrame, percent: float = 5.0) -> DataFrame:
    """``stock, ts, seq, price, median`` of prices that differ by more than ``percent`` from their neighbours' median.

    Neighbours are up to three prices before and three after, bad ones included; with
    fewer than three in all, no price is bad.  Copies of a tick count once."""
    slices = price_rows.withColumn("slice", bucket_start(F.col("ts"), SLICE)).repartition("stock", "slice")
    ticks = slices.groupBy("stock", "slice", "ts", "seq").agg(F.first("price").alias("price"))
    order = Window.partitionBy("stock", "slice").orderBy("ts", "seq")
    near = ticks.select("*", F.collect_list("price").over(order.rowsBetween(-NEAR, -1)).alias("before"), F.collect_list("price").over(order.rowsBetween(1, NEAR)).alias("after"),
                        F.row_number().over(order).alias("place"))

    # The first price has the next ones after it, the last has the previous ones before it.
    edges = near.groupBy("stock", "slice").agg(
        F.min_by(F.concat(F.array("price"), "after"), "place").alias("first"), F.max_by(F.concat("before", F.array("price")), "place").alias("last"))
    by_time = Window.partitionBy("stock").orderBy("slice")
    # Each slice holds a price, so that three of them hold enough.
    around = edges.select("stock", "slice", F.flatten(F.collect_list("last").over(by_time.rowsBetween(-NEAR, -1))).alias("earlier"),
                          F.flatten(F.collect_list("first").over(by_time.rowsBetween(1, NEAR))).alias("later"))

    both = F.array_sort(F.concat(last_of(F.concat("earlier", "before")), F.slice(F.concat("after", "later"), 1, NEAR)))
    size = F.size("near")
    median = (F.get("near", F.floor((size - 1) / 2).cast("int")) + F.get("near", F.floor(size / 2).cast("int"))) / 2
    # A difference of exactly the limit may come out a little larger.
    far = F.abs(F.col("price") - F.col("median")) > F.col("median") * (percent / 100 * (1 + 1e-9))
    return near.join(around, ["stock", "slice"]).withColumn("near", both).where(size >= NEAR).withColumn("median", median).where(far).select(
        "stock", "ts", "seq", "price", "median")


def changed_signals(signals: DataFrame, clean: DataFrame) -> DataFrame:
    """Window signals whose action or reason differs in ``clean``, or which it lacks, with what it holds instead."""
    right = clean.select("stock", "window_start", F.col("action").alias("clean_action"), F.col("reason").alias("clean_reason"))
    same = F.col("action").eqNullSafe(F.col("clean_action")) & F.col("reason").eqNullSafe(F.col("clean_reason"))
    return signals.select("stock", "window_start", "action", "reason").join(right, ["stock", "window_start"], "left").where(~same)
