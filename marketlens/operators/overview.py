"""The dashboard's overview: how each listed stock and its sector stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import utc_day


def last_prices(price_rows: DataFrame) -> DataFrame:
    """``stock, day, last_price, previous_price``: the last price, its UTC date, and the last price of an earlier date.

    Ticks are first reduced to a closing price a day, so only days are ordered per stock."""
    days = price_rows.groupBy("stock", utc_day(F.col("ts")).alias("day")).agg(F.max_by("price", F.struct("ts", "seq")).alias("last_price"))
    latest = Window.partitionBy("stock").orderBy(F.desc("day"))
    ranked = days.select("*", F.lead("last_price").over(latest).alias("previous_price"), F.row_number().over(latest).alias("place"))
    return ranked.where("place = 1").drop("place")


def market_overview(listings: DataFrame, price_rows: DataFrame, bars: DataFrame, market: DataFrame, signals: DataFrame) -> DataFrame:
    """One row per row of ``listings(symbol, issuer_name, sector)``, with or without prices.

    ``bars`` are daily bars, ``market`` the latest market data and ``signals`` the
    window signals.  ``change`` compares the last price with that of an earlier
    date; ``sector_change`` is its mean over the stocks with the same sector, and
    null without a sector.  What is missing is null."""
    stand = last_prices(price_rows).withColumn("change", F.col("last_price") / F.col("previous_price") - 1)
    volume = bars.select(F.col("stock_symbol").alias("stock"), "day", "volume")
    latest = signals.groupBy("stock").agg(F.max_by(F.struct("action", "reason"), "window_start").alias("signal"))
    rows = (listings.select("symbol", "issuer_name", "sector", F.col("symbol").alias("stock"))
            .join(stand.join(volume, ["stock", "day"], "left"), "stock", "left")
            .join(market.select(F.col("stock_symbol").alias("stock"), "market_cap"), "stock", "left").join(latest, "stock", "left"))
    sector = F.avg("change").over(Window.partitionBy("sector"))
    return rows.select("symbol", "issuer_name", "sector", "day", "last_price", "previous_price", "change", "volume", "market_cap", "signal.action", "signal.reason",
                       F.when(F.col("sector").isNotNull(), sector).alias("sector_change"))
