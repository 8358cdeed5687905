"""Trading rules as Column expressions.

Each single rule yields ``struct(action, reason)`` or NULL when it does not
fire.  Comparisons are strict, and NULL or NaN inputs never fire a rule (Spark
orders NaN above every number, so NaN is excluded explicitly).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens import config as C


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def _signal(action: str, reason: str) -> Column:
    return F.struct(F.lit(action).alias("action"), F.lit(reason).alias("reason"))


def rsi_rule(rsi: Column, high: float = C.RSI_HIGH, low: float = C.RSI_LOW) -> Column:
    """SELL when rsi > high (overbought), BUY when rsi < low (oversold)."""
    ok = _usable(rsi)
    return (
        F.when(ok & (rsi > F.lit(high)), _signal(C.SELL, C.REASON_OVERBOUGHT))
        .when(ok & (rsi < F.lit(low)), _signal(C.BUY, C.REASON_OVERSOLD))
    )


def ema_band_rule(close: Column, ema: Column, upper: float = C.EMA_UPPER, lower: float = C.EMA_LOWER) -> Column:
    """SELL when the close is above ``ema * upper``, BUY when below ``ema * lower``."""
    hi = ema * F.lit(upper)
    lo = ema * F.lit(lower)
    ok = _usable(close) & _usable(ema)
    return (
        F.when(ok & _usable(hi) & (close > hi), _signal(C.SELL, C.REASON_ABOVE_EMA))
        .when(ok & _usable(lo) & (close < lo), _signal(C.BUY, C.REASON_BELOW_EMA))
    )


def sentiment_rule(score: Column, threshold: float = C.SENTIMENT_THRESHOLD) -> Column:
    """SELL when score < -threshold, BUY when score > threshold; magnitude plays no part."""
    ok = _usable(score)
    return (
        F.when(ok & (score < F.lit(-threshold)), _signal(C.SELL, C.REASON_NEGATIVE_SENTIMENT))
        .when(ok & (score > F.lit(threshold)), _signal(C.BUY, C.REASON_POSITIVE_SENTIMENT))
    )


def hold() -> Column:
    return _signal(C.HOLD, C.REASON_NO_SIGNAL)


def trading_signal(score: Column, rsi: Column, close: Column, ema: Column, rules: dict | None = None) -> Column:
    """Exactly one signal: sentiment overrides RSI, RSI overrides the EMA band,
    HOLD otherwise.  ``rules`` may override thresholds: ``rsi_high``,
    ``rsi_low``, ``ema_upper``, ``ema_lower``, ``sentiment``."""
    r = rules or {}
    return F.coalesce(
        sentiment_rule(score, r.get("sentiment", C.SENTIMENT_THRESHOLD)),
        rsi_rule(rsi, r.get("rsi_high", C.RSI_HIGH), r.get("rsi_low", C.RSI_LOW)),
        ema_band_rule(close, ema, r.get("ema_upper", C.EMA_UPPER), r.get("ema_lower", C.EMA_LOWER)),
        hold(),
    )
