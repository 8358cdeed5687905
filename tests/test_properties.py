"""Property checks on generated tick sets (made-up prices and times)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import same, tick_series, windows
from builders import T0, make_feed, make_listings, tick
from marketlens.operators import indicators as I

TICKS = st.lists(
    st.tuples(st.sampled_from(["AAPL", "MSFT"]), st.integers(0, 1800),
              st.one_of(st.none(), st.floats(1.0, 500.0, allow_nan=False).map(lambda x: round(x, 2)))),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TICKS)
def test_windows_match_recursion_and_stay_in_range(spark, rows):
    payloads = [tick(sym, t, c) for sym, t, c in rows]
    feed = make_feed(spark, payloads)
    records = I.feed_records(feed, make_listings(spark))
    got = {(r.stock_symbol, int(r.window_start.timestamp() - T0)): r for r in I.indicator_windows(records, recursive=True).collect()}
    recs = [dict(seq=i + 1, kind="tick", sym=s, timestamp=T0 + t, tsu=int(round((T0 + t) * 1e6)), close=c, score=None)
            for i, (s, t, c) in enumerate(rows)]
    expected = windows(tick_series(recs), recs)
    assert {(k[0], (k[1] - int(T0 * 1e6)) // 1_000_000) for k in expected} == set(got)
    for (sym, w), e in expected.items():
        r = got[(sym, (w - int(T0 * 1e6)) // 1_000_000)]
        assert 0.0 <= r.rsi <= 100.0
        assert same(r.rsi, e["rsi"]) and same(r.moving_average, e["ma"])
        assert same(r.ema, e["ema"]) and same(r.ema_recursive, e["ema_rec"])
        closes = [c for s, t, c in rows if s == sym and c is not None]
        if r.ema_recursive is not None:
            assert min(closes) - 1e-9 <= r.ema_recursive <= max(closes) + 1e-9


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TICKS, st.integers(1, 6))
def test_repartitioning_changes_nothing(spark, rows, parts):
    feed = make_feed(spark, [tick(sym, t, c) for sym, t, c in rows])
    listings = make_listings(spark)
    a = I.compute_indicators(I.feed_records(feed, listings)).collect()
    b = I.compute_indicators(I.feed_records(feed.repartition(parts).orderBy(F.rand(7)), listings)).collect()
    def key(r):
        return (r.stock_symbol, r.window_start)
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert key(x) == key(y) and x.n_ticks == y.n_ticks
        assert all(same(getattr(x, f), getattr(y, f)) for f in ("moving_average", "rsi", "ema"))
        assert not math.isnan(x.rsi)


KEYS = ["timestamp", "stock_symbol", "data_type", "opening_price", "closing_price", "high", "low", "volume",
        "order_type", "price", "quantity", "sentiment_score", "sentiment_magnitude", "market_cap", "pe_ratio",
        "indicator_name", "value", "source"]
VALUES = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.floats(allow_nan=True, allow_infinity=False),
                   st.sampled_from(["AAPL", "aapl", " MSFT", "tick", "order_book", "news_sentiment", "market_data",
                                    "economic_indicator", "Order_Book", "12.5", ""]))
MESSAGES = st.one_of(
    st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=9),
    st.sampled_from(["{x", "[1]", "null", "", "  ", '{"a":1}{"b":2}', "not json"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MESSAGES, min_size=1, max_size=30))
def test_validation_matches_plain_python_on_generated_messages(spark, messages):
    import json

    from brute import error
    from marketlens.operators import validation as V
    # Made-up messages: random key sets and values, malformed texts included.
    texts = [m if isinstance(m, str) else json.dumps(m) for m in messages]
    feed = make_feed(spark, texts)
    accepted, rejected = V.validate_events(feed, make_listings(spark))
    got = {r.seq: r.error for r in accepted.unionByName(rejected).collect()}
    assert len(got) == len(texts)
    listed = {"AAPL", "GOOGL", "AMZN", "MSFT", "TSLA"}
    assert got == {i + 1: error(t, listed) for i, t in enumerate(texts)}


SIGNALS = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["AAPL", "aapl", "MSFT ", "TSLA"])),
    st.one_of(st.none(), st.sampled_from(["BUY", "SELL", "HOLD", "buy", "", "STRONG_BUY"])),
    st.one_of(st.none(), st.sampled_from(["r1", "r2", ""])),
    st.one_of(st.none(), st.floats(T0 - 7200, T0 + 7200, allow_nan=False))), min_size=1, max_size=30)
