"""Stocks whose prices move alike, by the correlation of their hourly changes.

Prices shrink to one a stock and hour before anything meets.  Stocks are then dealt
into tiles, and each task correlates two tiles as matrices, so the ticks of a busy
stock are never in one place, and only the best partners of each stock leave a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import bucket_start


def hourly_prices(price_rows: DataFrame) -> DataFrame:
    """``stock, prices, n_hours``: each stock's last price of every hour that it has one in.

    ``prices`` holds ``(hour, price)``, hours numbered from 0 among those in which any stock has a price."""
    last = price_rows.groupBy("stock", bucket_start(F.col("ts"), "1 hour").alias("start")).agg(F.max(F.struct("ts", "seq", "price")).price.alias("price"))
    hours = last.select("start").distinct().agg(F.sort_array(F.collect_set("start")).alias("hours"))
    numbers = hours.select(F.posexplode("hours").alias("hour", "start"), F.size("hours").alias("n_hours"))
    return last.join(numbers, "start").groupBy("stock").agg(F.sort_array(F.collect_list(F.struct("hour", "price"))).alias("prices"), F.first("n_hours").alias("n_hours"))


def related_stocks(price_rows: DataFrame, n_stocks: int, most: int = 5, least_hours: int = 24, tile: int = 250) -> DataFrame:
    """Each stock's ``most`` partners with the greatest correlation of hourly price changes, lower symbols first on ties.

    A stock keeps its last price through hours without one.  Two stocks are compared
    over the hours in which both have a change, if there are ``least_hours`` of them
    and neither's changes are all equal.  ``n_stocks`` is about how many stocks there are."""
    tiles = -(-n_stocks // tile) or 1
    own = F.pmod(F.xxhash64("stock"), F.lit(tiles)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")
    dealt = hourly_prices(price_rows).select("*", own.alias("tile"), other).select(
        "stock", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "n_hours",
        F.col("prices.hour").alias("hours"), F.col("prices.price").alias("prices"))

    def correlate(table: pa.Table) -> pa.Table:
        table = table.sort_by("stock")
        names, n = np.array(table["stock"].to_pylist(), object), table["n_hours"][0].as_py()
        changes, has, first, varied = np.zeros((len(names), n)), np.zeros((len(names), n)), np.full(len(names), n), np.full(len(names), -1)
        for i, (hours, prices) in enumerate(zip(table["hours"], table["prices"])):
            hours, prices = hours.values.to_numpy(), prices.values.to_numpy()
            kept = np.repeat(prices, np.diff(hours, append=n))  # from the first hour with a price to the last of all
            change = kept[1:] / kept[:-1] - 1
            first[i] = hours[0] + 1
            if len(change):
                steps = np.flatnonzero(change[1:] != change[:-1])
                varied[i] = first[i] + steps[-1] if len(steps) else -1
                changes[i, first[i] :] = change - change.mean()  # correlation doesn't depend on the level
                has[i, first[i] :] = 1
        left = np.flatnonzero(table["tile"].to_numpy() == table["a"][0].as_py())
        right = np.flatnonzero(table["tile"].to_numpy() == table["b"][0].as_py())
        x, y, in_x, in_y = changes[left], changes[right], has[left], has[right]
        start = np.maximum(first[left][:, None], first[right])
        both = n - start
        size = np.maximum(both, 1)
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        spread = ((x * x) @ in_y.T - sum_x**2 / size) * (in_x @ (y * y).T - sum_y**2 / size)
        fit = (both >= least_hours) & (varied[left][:, None] >= start) & (varied[right] >= start) & (left[:, None] != right) & (spread > 0)
        value = np.where(fit, np.clip((x @ y.T - sum_x * sum_y / size) / np.sqrt(np.where(fit, spread, 1)), -1, 1), -np.inf)
        if len(left) and np.array_equal(left, right):  # both sides of a pair get the same value
            value = np.maximum(value, value.T)
            sides = [(left, right, value, both)]
        else:
            sides = [(left, right, value, both), (right, left, value.T, both.T)]
        rows = [(names[i], names[others[j]], values[k, j], int(counts[k, j]))
                for ones, others, values, counts in sides for k, i in enumerate(ones)
                for j in np.argsort(-values[k], kind="stable")[:most] if values[k, j] > -np.inf]
        stock, partner, correlation, hours = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"stock": pa.array(stock, pa.string()), "other_stock": pa.array(partner, pa.string()),
                         "correlation": pa.array(correlation, pa.float64()), "n_hours": pa.array(hours, pa.int64())})

    best = dealt.groupBy("a", "b").applyInArrow(correlate, "stock string, other_stock string, correlation double, n_hours long")
    place = F.row_number().over(Window.partitionBy("stock").orderBy(F.desc("correlation"), "other_stock")).cast("long")
    return best.withColumn("place", place).where(F.col("place") <= most).select("stock", "place", "other_stock", "correlation", "n_hours")
