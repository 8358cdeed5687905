"""Feed-derived tables checked row by row against plain Python on the raw tables."""

import math
import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from brute import MAX_EPOCH, error, number, parse, same
from marketlens.plans import feed_jobs

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
STRINGS = ["data_type", "stock_symbol", "order_type", "indicator_name"]
LONGS = ["volume", "quantity"]
DOUBLES = ["timestamp", "opening_price", "closing_price", "high", "low", "price", "sentiment_score",
           "sentiment_magnitude", "market_cap", "pe_ratio", "value"]


def _integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def _ts(t):
    if t is None or not math.isfinite(t) or t >= MAX_EPOCH or t < -62135596800:
        return None
    return int(round(t * 1e6))


def _micros(x):
    if x is None or (not isinstance(x, datetime) and pd.isna(x)):
        return None
    x = pd.Timestamp(x)
    if x.tzinfo is None:
        x = x.tz_localize("UTC")
    return int((x - pd.Timestamp(EPOCH)) // pd.Timedelta(microseconds=1))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    base = f"{data_dir}/{request.param}"
    if not os.path.exists(base):
        pytest.skip(f"{base} not present")
    f = pd.read_parquet(f"{base}/market_feed.parquet").drop_duplicates("seq")
    listed = set(pd.read_parquet(f"{base}/listings.parquet").symbol)
    msgs = []
    for seq, payload, arrived in zip(f.seq, f.payload, f.arrived_at):
        o = parse(payload)
        msgs.append(dict(seq=int(seq), obj=o, err=error(payload, listed), arrived=_micros(arrived)))
    return base, msgs


def test_decode_event_time_and_kind(spark, feed):
    base, msgs = feed
    objs = {m["seq"]: m["obj"] for m in msgs if m["obj"] is not None}
    dec = {r.seq: r for r in feed_jobs.decode_events_job(spark, base).collect()}
    assert set(dec) == set(objs)
    for seq, o in objs.items():
        r = dec[seq]
        for f in STRINGS:
            v = o.get(f)
            assert getattr(r, f) == (v if isinstance(v, str) else None), (seq, f)
        for f in LONGS:
            assert getattr(r, f) == _integer(o.get(f)), (seq, f)
        for f in DOUBLES:
            assert same(getattr(r, f), number(o.get(f))), (seq, f)
    kinds = {r.seq: r.kind for r in feed_jobs.classify_events_job(spark, base).collect()}
    for seq, o in objs.items():
        dt = o.get("data_type")
        assert kinds[seq] == ("tick" if "data_type" not in o else (dt if isinstance(dt, str) else None))
    times = {r.seq: _micros(r.ts) for r in feed_jobs.event_time_job(spark, base).collect()}
    expected = {}
    for seq, o in objs.items():
        t = number(o.get("timestamp"))
        if t is not None and _ts(t) is not None:
            expected[seq] = _ts(t)
    assert times == expected


def _accepted(msgs, kind):
    out = []
    for m in msgs:
        if m["err"] is not None:
            continue
        o = m["obj"]
        if o.get("data_type", "tick") != kind:
            continue
        t = number(o.get("timestamp"))
        tsu = _ts(t) if t is not None else None
        if tsu is None:
            continue
        out.append(dict(m, tsu=tsu, o=o))
    return out


def test_daily_bars_and_latest_market_data(spark, feed):
    base, msgs = feed
    ticks = sorted(_accepted(msgs, "tick"), key=lambda m: (m["tsu"], m["seq"]))
    bars = {}
    for t in ticks:
        day = (EPOCH + timedelta(microseconds=t["tsu"])).date()
        bars.setdefault((day, t["o"]["stock_symbol"]), []).append(t["o"])
    got = {(r.day, r.stock_symbol): r for r in feed_jobs.daily_bars_job(spark, base).collect()}
    assert set(got) == set(bars)
    for key, g in bars.items():
        r = got[key]
        highs = [number(o.get("high")) for o in g if number(o.get("high")) is not None and not math.isnan(number(o.get("high")))]
        lows = [number(o.get("low")) for o in g if number(o.get("low")) is not None and not math.isnan(number(o.get("low")))]
        vols = [_integer(o.get("volume")) for o in g if _integer(o.get("volume")) is not None]
        assert r.n_ticks == len(g)
        assert same(r.opening_price, number(g[0].get("opening_price")))
        assert same(r.closing_price, number(g[-1].get("closing_price")))
        assert same(r.high, max(highs) if highs else None) and same(r.low, min(lows) if lows else None)
        assert r.volume == (sum(vols) if vols else None)
    md = sorted(_accepted(msgs, "market_data"), key=lambda m: (m["tsu"], m["seq"]))
    latest = {}
    for m in md:
        latest[m["o"]["stock_symbol"]] = m
    got = {r.stock_symbol: r for r in feed_jobs.latest_market_data_job(spark, base).collect()}
    assert set(got) == set(latest)
    for sym, m in latest.items():
        assert got[sym].seq == m["seq"] and same(got[sym].market_cap, number(m["o"].get("market_cap")))


def test_rejection_and_lateness(spark, feed):
    base, msgs = feed
    rej = {}
    for m in msgs:
        if m["err"] is not None:
            day = (EPOCH + timedelta(microseconds=m["arrived"])).date()
            rej[(day, m["err"])] = rej.get((day, m["err"]), 0) + 1
    got = {(r.day, r.error): r.n_messages for r in feed_jobs.rejection_counts_job(spark, base).collect()}
    assert got == rej
    late = {}
    for t in _accepted(msgs, "tick"):
        day = (EPOCH + timedelta(microseconds=t["tsu"])).date()
        end = t["tsu"] - t["tsu"] % 300_000_000 + 300_000_000
        d = late.setdefault(day, [0, 0, None])
        d[0] += 1
        d[1] += t["arrived"] > end + 120_000_000
        delay = (t["arrived"] - t["tsu"]) / 1e6
        d[2] = delay if d[2] is None else max(d[2], delay)
    got = {r.day: (r.n_ticks, r.n_late, r.max_delay_seconds) for r in feed_jobs.late_tick_counts_job(spark, base).collect()}
    assert set(got) == set(late)
    for day, (n, n_late, mx) in late.items():
        assert got[day][:2] == (n, n_late) and abs(got[day][2] - mx) < 1e-6


def test_enrich_context_and_bars(spark, feed):
    base, msgs = feed
    ticks = _accepted(msgs, "tick")
    windows = {}
    for t in ticks:
        windows.setdefault((t["o"]["stock_symbol"], t["tsu"] - t["tsu"] % 300_000_000), []).append(t)

    def latest(kind, by_symbol=True):
        out = {}
        for m in sorted(_accepted(msgs, kind), key=lambda m: (m["tsu"], m["seq"])):
            w = m["tsu"] - m["tsu"] % 300_000_000
            out[(m["o"]["stock_symbol"], w) if by_symbol else w] = m["o"]
        return out
    news, market, orders, econ = latest("news_sentiment"), latest("market_data"), latest("order_book"), \
        latest("economic_indicator", False)
    got = {(r.stock_symbol, _micros(r.window_start)): r for r in feed_jobs.enrich_context_job(spark, base).collect()}
    assert set(got) == set(windows)
    for key, r in got.items():
        n, mk, ob, ec = news.get(key, {}), market.get(key, {}), orders.get(key, {}), econ.get(key[1], {})
        assert same(r.sentiment_score, number(n.get("sentiment_score"))), key
        assert same(r.market_cap, number(mk.get("market_cap"))), key
        assert r.quantity == _integer(ob.get("quantity")), key
        assert same(r.value, number(ec.get("value"))), key
    bars = {(r.stock_symbol, _micros(r.window_start)): r for r in feed_jobs.window_bar_job(spark, base).collect()}
    for key, g in windows.items():
        g = sorted(g, key=lambda m: (m["tsu"], m["seq"]))
        assert bars[key].n_ticks == len(g) and bars[key].seq == g[-1]["seq"], key
        assert same(bars[key].opening_price, number(g[0]["o"].get("opening_price"))), key
        assert same(bars[key].closing_price, number(g[-1]["o"].get("closing_price"))), key
