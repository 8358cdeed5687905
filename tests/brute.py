"""Plain-Python versions of the feed rules, used to check the Spark jobs
row by row on the raw tables."""

import json
import math

import pandas as pd

REQUIRED = {
    "order_book": ["order_type", "price", "quantity"],
    "news_sentiment": ["sentiment_score", "sentiment_magnitude"],
    "market_data": ["market_cap", "pe_ratio"],
    "economic_indicator": ["indicator_name", "value"],
}
TICK_FIELDS = ["opening_price", "closing_price", "high", "low", "volume"]
MAX_EPOCH = 253402300800


def parse(payload):
    try:
        obj = json.loads(payload)
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def error(payload, listed, economic_optional=False):
    o = parse(payload)
    if o is None:
        return "Invalid data: not a JSON object"
    if "timestamp" not in o:
        return "Invalid data: missing timestamp"
    s = o.get("stock_symbol")
    skip = economic_optional and o.get("data_type") == "economic_indicator" and s is None
    if not skip and not (isinstance(s, str) and s in listed):
        return "Invalid data: missing or invalid stock_symbol"
    if "data_type" in o:
        dt = o["data_type"]
        if not (isinstance(dt, str) and dt in REQUIRED):
            return "Invalid data: unknown data_type"
        for f in REQUIRED[dt]:
            if f not in o:
                return f"Invalid data: missing {f} for {dt}"
        return None
    for f in TICK_FIELDS:
        if f not in o:
            return f"Invalid data: missing {f}"
    return None


def number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def accepted_records(feed, listed):
    """Accepted messages with a usable event time, as dicts."""
    out = []
    for seq, payload, arrived in zip(feed.seq, feed.payload, feed.arrived_at):
        if error(payload, listed) is not None:
            continue
        o = parse(payload)
        t = number(o.get("timestamp"))
        if t is None or not math.isfinite(t) or t >= MAX_EPOCH:
            continue
        close = number(o.get("closing_price"))
        if close is not None and math.isnan(close):
            close = None
        score = number(o.get("sentiment_score"))
        out.append(dict(seq=int(seq), kind=o.get("data_type", "tick"), sym=o["stock_symbol"], timestamp=t,
                        tsu=int(round(t * 1e6)), close=close, score=score))
    return out


def tick_series(records, alpha=2 / 15):
    """Per tick: change, gain, loss, lag-based and recursive EMA, in (ts, seq) order per symbol."""
    ticks = sorted((r for r in records if r["kind"] == "tick"), key=lambda r: (r["sym"], r["tsu"], r["seq"]))
    out = []
    last_sym = None
    for r in ticks:
        if r["sym"] != last_sym:
            last_sym, prev, first, ema = r["sym"], None, True, None
        c = r["close"]
        p = None if first else prev
        ch = None if c is None or p is None else c - p
        ema_lag = c if p is None else (None if c is None else p + (c - p) * alpha)
        if c is not None:
            ema = c if ema is None else ema + (c - ema) * alpha
        out.append(dict(r, change=ch, gain=max(ch, 0.0) if ch is not None else 0.0,
                        loss=max(-ch, 0.0) if ch is not None else 0.0, ema=ema_lag, ema_rec=ema,
                        w=r["tsu"] - r["tsu"] % 300_000_000))
        prev, first = c, False
    return out


def ok(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def rule(score, rsi, close, ema):
    if ok(score) and score < -0.5:
        return ("SELL", "Negative Sentiment")
    if ok(score) and score > 0.5:
        return ("BUY", "Positive Sentiment")
    if ok(rsi) and rsi > 70:
        return ("SELL", "Overbought (RSI > 70)")
    if ok(rsi) and rsi < 30:
        return ("BUY", "Oversold (RSI < 30)")
    if ok(close) and ok(ema) and close > ema * 1.05:
        return ("SELL", "Price 5% above EMA")
    if ok(close) and ok(ema) and close < ema * 0.95:
        return ("BUY", "Price 5% below EMA")
    return ("HOLD", "No signal")


def windows(series, records):
    """Per (symbol, window): MA, RSI, EMAs at the last tick, count, signals."""
    news = {}
    for r in sorted((r for r in records if r["kind"] == "news_sentiment"), key=lambda r: (r["tsu"], r["seq"])):
        news[(r["sym"], r["tsu"] - r["tsu"] % 300_000_000)] = r["score"]
    groups = {}
    for t in series:
        groups.setdefault((t["sym"], t["w"]), []).append(t)
    out = {}
    for key, g in groups.items():
        closes = [t["close"] for t in g if t["close"] is not None]
        ag = sum(t["gain"] for t in g) / len(g)
        al = sum(t["loss"] for t in g) / len(g)
        rsi = 100.0 if al == 0 else 100 - 100 / (1 + ag / al)
        last = g[-1]
        score = news.get(key)
        if score is not None and math.isnan(score):
            score = None
        out[key] = dict(ma=sum(closes) / len(closes) if closes else None, rsi=rsi, ema=last["ema"],
                        ema_rec=last["ema_rec"], n=len(g), timestamp=last["timestamp"],
                        signal=rule(score, rsi, last["close"], last["ema"]),
                        signal_rec=rule(score, rsi, last["close"], last["ema_rec"]))
    return out


def same(a, b, tol=1e-9):
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def micros(ts):
    return int((pd.Timestamp(ts) - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1))
