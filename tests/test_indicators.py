import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import accepted_records, micros, same, tick_series, windows
from builders import T0, make_feed, make_listings, tick
from marketlens import config as C
from marketlens.operators import indicators as I
from marketlens.operators import signals as S
from marketlens.plans import feed_jobs

# Worked vectors: symbol -> [(seconds after T0, close)], 5-minute windows, period 14.
VECTORS = {
    "AAPL": [(0, 100.0), (60, 103.0), (120, 101.0), (299.75, 104.0), (300, 98.0), (360, 95.0)],
    "MSFT": [(0, 200.0)],
    "GOOGL": [(0, 100.0), (60, 90.0), (120, 100.0)],
    "TSLA": [(0, 100.0), (60, 110.0), (120, 100.0)],
    "AMZN": [(0, 100.0), (60, 101.0), (120, 100.0)],
}
# (symbol, window offset) -> MA, avg_gain, avg_loss, RSI, ema_lag, ema_recursive, (action, reason)
EXPECTED = {
    ("AAPL", 0): (102.0, 1.5, 0.5, 75.0, 101.4, 100.949333, ("SELL", "Overbought (RSI > 70)")),
    ("AAPL", 300): (96.5, 0.0, 4.5, 0.0, 97.6, 99.815277, ("BUY", "Oversold (RSI < 30)")),
    ("MSFT", 0): (200.0, 0.0, 0.0, 100.0, 200.0, 200.0, ("SELL", "Overbought (RSI > 70)")),
    ("GOOGL", 0): (96.666667, 3.333333, 3.333333, 50.0, 91.333333, 98.844444, ("SELL", "Price 5% above EMA")),
    ("TSLA", 0): (103.333333, 3.333333, 3.333333, 50.0, 108.666667, 101.155556, ("BUY", "Price 5% below EMA")),
    ("AMZN", 0): (100.333333, 0.333333, 0.333333, 50.0, 100.866667, 100.115556, ("HOLD", "No signal")),
}


def _vector_feed(spark, reverse=False):
    payloads = [tick(sym, t, c) for sym, ticks in VECTORS.items() for t, c in ticks]
    if reverse:
        payloads = payloads[::-1]
    return make_feed(spark, payloads)


@pytest.mark.parametrize("reverse", [False, True])
def test_worked_vectors(spark, reverse):
    records = I.feed_records(_vector_feed(spark, reverse), make_listings(spark))
    win = I.indicator_windows(records, recursive=True).collect()
    got = {(r.stock_symbol, int(r.window_start.timestamp() - T0)): r for r in win}
    assert set(got) == set(EXPECTED)
    signals = {(r.stock, int(r.window_start.timestamp() - T0)): (r.action, r.reason)
               for r in S.window_signals(I.indicator_windows(records)).collect()}
    for key, (ma, gain, loss, rsi, ema, ema_rec, sig) in EXPECTED.items():
        r = got[key]
        assert abs(r.moving_average - ma) < 1e-6
        assert abs(r.avg_gain - gain) < 1e-6 and abs(r.avg_loss - loss) < 1e-6
        assert abs(r.rsi - rsi) < 1e-9
        assert abs(r.ema - ema) < 1e-6
        assert abs(r.ema_recursive - ema_rec) < 1e-6
        assert signals[key] == sig


def test_recursive_ema_signals_hold(spark):
    records = I.feed_records(_vector_feed(spark), make_listings(spark))
    sig = {(r.stock, int(r.window_start.timestamp() - T0)): r.action
           for r in S.window_signals(I.indicator_windows(records, recursive=True), ema_col="ema_recursive").collect()}
    assert sig[("GOOGL", 0)] == "HOLD" and sig[("TSLA", 0)] == "HOLD"


def test_null_close_breaks_the_chain(spark):
    payloads = [tick("AAPL", 0, 100.0), tick("AAPL", 60, None), tick("AAPL", 120, 90.0)]
    records = I.feed_records(make_feed(spark, payloads), make_listings(spark))
    w = I.indicator_windows(records).collect()[0]
    assert w.moving_average == 95.0 and w.rsi == 100.0 and w.n_ticks == 3
    ticks = {r.seq: r for r in I.tick_changes(records).collect()}
    assert ticks[2].change is None and ticks[3].change is None
    assert ticks[3].ema == 90.0 and ticks[2].ema is None


def test_ties_and_replays(spark):
    # Two ticks share a timestamp (ordered by seq); seq 2 is replayed as an exact copy.
    payloads = [tick("AAPL", 0, 100.0), tick("AAPL", 10, 101.0), tick("AAPL", 10, 99.0)]
    feed = make_feed(spark, payloads)
    feed = feed.unionByName(feed.where(F.col("seq") == 2))
    records = I.feed_records(feed, make_listings(spark))
    ticks = {r.seq: r.change for r in I.price_change(records).collect()}
    assert len(ticks) == 3
    assert ticks[2] == pytest.approx(1.0) and ticks[3] == pytest.approx(-2.0)
    w = I.compute_indicators(records).collect()[0]
    assert w.n_ticks == 3


def test_window_boundary_belongs_to_later_window(spark):
    records = I.feed_records(make_feed(spark, [tick("AAPL", 299.999999, 1.0), tick("AAPL", 300, 2.0)]),
                             make_listings(spark))
    starts = sorted(int(r.window_start.timestamp() - T0) for r in I.moving_average(records).collect())
    assert starts == [0, 300]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_indicators_match_plain_python(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    if not os.path.exists(base):
        pytest.skip(f"{base} not present")
    feed = pd.read_parquet(f"{base}/market_feed.parquet").drop_duplicates("seq")
    listed = set(pd.read_parquet(f"{base}/listings.parquet").symbol)
    records = accepted_records(feed, listed)
    series = {t["seq"]: t for t in tick_series(records)}
    wins = windows(list(series.values()), records)

    pc = {r.seq: r for r in feed_jobs.price_change_job(spark, base).collect()}
    gl = {r.seq: r for r in feed_jobs.gain_loss_job(spark, base).collect()}
    el = {r.seq: r.ema for r in feed_jobs.ema_lag_job(spark, base).collect()}
    er = {r.seq: r.ema for r in feed_jobs.ema_recursive_job(spark, base).collect()}
    assert set(pc) == set(gl) == set(el) == set(er) == set(series)
    for seq, t in series.items():
        assert same(pc[seq].change, t["change"]), seq
        assert same(gl[seq].gain, t["gain"]) and same(gl[seq].loss, t["loss"]), seq
        assert same(el[seq], t["ema"]), seq
        assert same(er[seq], t["ema_rec"]), seq

    ci = {(r.stock_symbol, micros(r.window_start)): r for r in feed_jobs.compute_indicators_job(spark, base).collect()}
    ws = {(r.stock, micros(r.window_start)): r for r in feed_jobs.window_signals_job(spark, base).collect()}
    wr = {(r.stock, micros(r.window_start)): r for r in
          feed_jobs.window_signals_recursive_ema_job(spark, base).collect()}
    assert set(ci) == set(ws) == set(wr) == set(wins)
    for key, w in wins.items():
        assert same(ci[key].moving_average, w["ma"]) and same(ci[key].rsi, w["rsi"]), key
        assert same(ci[key].ema, w["ema"]) and ci[key].n_ticks == w["n"], key
        assert (ws[key].action, ws[key].reason) == w["signal"], key
        assert same(ws[key].timestamp, w["timestamp"]), key
        assert same(wr[key].ema, w["ema_rec"]), key
        assert (wr[key].action, wr[key].reason) == w["signal_rec"], key


def test_properties_on_feed(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    win = feed_jobs.compute_indicators_job(spark, base)
    assert win.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0
    ma = feed_jobs.moving_average_job(spark, base).count()
    assert feed_jobs.join_indicators_job(spark, base).where(F.col("rsi").isNull()).count() == 0
    assert feed_jobs.join_indicators_job(spark, base).count() == ma == win.count()
    counts = feed_jobs.signal_reason_counts_job(spark, base).agg(F.sum("n_signals")).first()[0]
    assert counts == feed_jobs.window_signals_job(spark, base).count()


def test_plan_has_one_feed_shuffle_and_no_python(spark, data_dir):
    from marketlens.sources import tables
    base = f"{data_dir}/sf0.001"
    records = I.feed_records(tables.market_feed(spark, base), tables.listings(spark, base))
    df = S.window_signals(I.indicator_windows(records))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1
    assert "hashpartitioning(stock_symbol" in plan
    assert C.WINDOW == "5 minutes"


def test_shorter_segments_give_the_same_windows(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    from marketlens.sources import tables
    records = I.feed_records(tables.market_feed(spark, base), tables.listings(spark, base))
    cols = ["n_ticks", "moving_average", "avg_gain", "avg_loss", "rsi", "ema", "ema_recursive", "close",
            "opening_price", "high", "low", "volume", "seq"]
    whole = {(r.stock_symbol, r.window_start): r for r in I.indicator_windows(records, recursive=True).collect()}
    split = {(r.stock_symbol, r.window_start): r for r in I.indicator_windows(records, segment="1 minute", recursive=True).collect()}
    assert set(whole) == set(split)
    for k, r in whole.items():
        for c in cols:
            assert same(getattr(r, c), getattr(split[k], c)), (k, c)
        assert same(r["news"].sentiment_score if r["news"] else None,
                    split[k]["news"].sentiment_score if split[k]["news"] else None)
    a = {r.seq: r.ema for r in I.ema_recursive(records).collect()}
    b = {r.seq: r.ema for r in I.ema_recursive(records, segment="30 seconds").collect()}
    assert a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    c = {r.seq: r.change for r in I.tick_changes(records, segment="1 minute").collect()}
    d = {r.seq: r.change for r in I.tick_changes(records).collect()}
    assert c.keys() == d.keys() and all(same(c[k], d[k]) for k in c)


def test_recursive_ema_beyond_the_fold_horizon(spark):
    # 600 made-up ticks, one to three per window, so the carry crosses far more
    # windows than the fold looks back.
    import random
    rnd = random.Random(11)
    payloads, t = [], 0.0
    for _ in range(600):
        t += rnd.choice([30.0, 90.0, 290.0, 310.0])
        close = None if rnd.random() < 0.05 else round(100 + rnd.uniform(-20, 20), 2)
        payloads.append(tick("AAPL", t, close))
    feed = make_feed(spark, payloads)
    records = I.feed_records(feed, make_listings(spark))
    got = {int(r.window_start.timestamp() - T0): r.ema_recursive for r in I.indicator_windows(records, recursive=True).collect()}
    e, last = None, {}
    for p in payloads:
        c = p["closing_price"]
        if c is not None:
            e = c if e is None else e + (c - e) * (2 / 15)
        w = int((p["timestamp"] - T0) // 300 * 300)
        last[w] = e
    assert set(got) == set(last)
    assert all(same(got[w], last[w], 1e-12) for w in last)
    per_tick = {r.seq: r.ema for r in I.ema_recursive(records).collect()}
    e = None
    for i, p in enumerate(payloads):
        c = p["closing_price"]
        if c is not None:
            e = c if e is None else e + (c - e) * (2 / 15)
        assert same(per_tick[i + 1], e, 1e-12)


def test_window_signals_job_records_the_ledger(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    recorded = feed_jobs.window_signals_job(spark, base)
    computed = S.window_signals(I.indicator_windows(I.feed_records(
        spark.read.parquet(f"{base}/market_feed.parquet"), spark.read.parquet(f"{base}/listings.parquet")))).drop("ema")
    assert recorded.count() == computed.count()
    assert recorded.exceptAll(computed).count() == 0


def test_recursive_ema_keeps_a_huge_old_close(spark):
    # Made-up closes: one of 1e13, then 700 of 100, one every 10 seconds.
    closes = [1e13] + [100.0] * 700
    records = I.feed_records(make_feed(spark, [tick("AAPL", 10 * i, c) for i, c in enumerate(closes)]), make_listings(spark))
    want = [closes[0]]
    for close in closes[1:]:
        want.append(want[-1] + (close - want[-1]) * I.alpha_for(C.EMA_PERIOD))
    got = {r.seq: r.ema for r in I.ema_recursive(records).collect()}
    assert [got[i + 1] for i in range(len(closes))] == pytest.approx(want, rel=1e-9)
    last = {r.seq: r.ema_recursive for r in I.indicator_windows(records, recursive=True).collect()}
    assert list(last.values()) == pytest.approx([want[seq - 1] for seq in last], rel=1e-9)
