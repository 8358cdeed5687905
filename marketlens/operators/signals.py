"""Signals from per-window indicators and context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.rules import trading_signal


def window_signals(windows: DataFrame, ema_col: str = "ema", rules: dict | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One BUY, SELL or HOLD signal per symbol window.

    ``windows`` is the per-window indicator table with context (see
    ``indicators.indicator_windows``).  The rules read the window's last
    close, its RSI, the chosen EMA at the last tick and the latest same-window
    sentiment score.  ``extra`` columns of ``windows`` are kept."""
    sig = trading_signal(F.col("news.sentiment_score"), F.col("rsi"), F.col("close"), F.col(ema_col), rules)
    return windows.select(
        F.col("stock_symbol").alias("stock"), "window_start", "window_end",
        sig["action"].alias("action"), sig["reason"].alias("reason"), "timestamp",
        F.col(ema_col).alias("ema"), *extra,
    )


def reason_counts(signals: DataFrame) -> DataFrame:
    """Signals per (action, reason) with the number of distinct stocks."""
    return signals.groupBy("action", "reason").agg(
        F.count(F.lit(1)).alias("n_signals"), F.countDistinct("stock").alias("n_stocks"))


def publish(signals: DataFrame, path: str) -> None:
    """Add every signal, HOLD included, to the subscribers' messages at ``path``, as JSON keyed by stock."""
    fields = [c for c in signals.columns if c != "signal_date"]
    message = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    signals.select(F.col("stock").alias("key"), message.alias("value")).write.mode("append").json(path)
