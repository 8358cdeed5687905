"""What other window lengths and thresholds for the signal rules would have earned.

The price after a window doesn't depend on the thresholds, so each window is traded
once, and every setting of the rules only decides whether it is bought, sold or left."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions.rules import trading_signal
from marketlens.operators import indicators, trades
from marketlens.session import written

WINDOW_MINUTES = (5, 15, 60)
RSI_HIGH = (60, 70, 80, 90)
BAND_PERCENT = (1, 3, 5)
SENTIMENT_PERCENT = (30, 50, 70)
SETTING = ["window_minutes", "rsi_high", "band_percent", "sentiment_percent"]


def traded_windows(records: DataFrame) -> DataFrame:
    """Windows of all lengths with what the rules read, and the ``gain`` of buying after them; those without an exit are left out.

    All lengths are traded together, so that prices are sorted once for an entry and once for an exit."""
    windows = written(reduce(DataFrame.union, (indicators.indicator_windows(records, f"{minutes} minutes").select(
        F.lit(minutes).cast("long").alias("window_minutes"), F.col("stock_symbol").alias("stock"), "window_start", "window_end", "close", "ema",
        F.round("rsi", 6).alias("rsi"), F.col("news.sentiment_score").alias("score")) for minutes in WINDOW_MINUTES)), "windows")
    bought = trades.trade_signals(windows.withColumns({"action": F.lit(C.BUY), "reason": F.lit(None).cast("string")}), trades.prices(records),
                                  keep=("window_minutes", "close", "ema", "rsi", "score"))
    return bought.where("trade_return is not null").select("window_minutes", "window_start", "exit_ts", "close", "ema", "rsi", "score", F.col("trade_return").alias("gain"))


def returns_by_setting(windows: DataFrame, split: str) -> DataFrame:
    """Number and mean return of each setting's trades closed before the time ``split``, and of those on windows from then on.

    Trades open at ``split`` count in neither.  Settings without trades have 0 and null."""
    rules = F.array(*[F.struct(*[F.lit(x).cast("long").alias(name) for name, x in zip(SETTING[1:], values)]) for values in product(RSI_HIGH, BAND_PERCENT, SENTIMENT_PERCENT)])
    tried = windows.select("*", F.inline(rules))
    band = F.col("band_percent") / 100
    action = trading_signal(F.col("score"), F.col("rsi"), F.col("close"), F.col("ema"), {
        "sentiment": F.col("sentiment_percent") / 100, "rsi_high": F.col("rsi_high"), "rsi_low": 100 - F.col("rsi_high"), "ema_upper": 1 + band, "ema_lower": 1 - band})["action"]
    earned = F.when(action == C.BUY, F.col("gain")).when(action == C.SELL, -F.col("gain"))
    moment = F.lit(split).cast("timestamp")
    train, test = F.when(F.col("exit_ts") < moment, earned), F.when(F.col("window_start") >= moment, earned)
    found = tried.groupBy(SETTING).agg(F.count(train).alias("train_trades"), F.avg(train).alias("train_return"), F.count(test).alias("test_trades"), F.avg(test).alias("test_return"))
    lengths = F.explode(F.array(*[F.lit(minutes).cast("long") for minutes in WINDOW_MINUTES]))
    every = windows.sparkSession.range(1).select(lengths.alias("window_minutes")).select("window_minutes", F.inline(rules))
    return every.join(found, SETTING, "left").na.fill(0, ["train_trades", "test_trades"]).select(*SETTING, "train_trades", "train_return", "test_trades", "test_return")
