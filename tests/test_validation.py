import os

import pandas as pd
import pytest

from brute import error
from builders import make_feed, make_listings, tick
from marketlens.plans import feed_jobs
from marketlens.operators import validation as V

AAPL = tick("AAPL", 0, 100.0)


def _errors(spark, payloads, economic_optional=False):
    feed = make_feed(spark, payloads)
    v = V.validate(feed, make_listings(spark), economic_optional=economic_optional)
    return [r.error for r in v.orderBy("seq").select("error").collect()]


def test_messages_and_precedence(spark):
    no_high = {k: v for k, v in AAPL.items() if k not in ("high", "volume")}
    cases = [
        (AAPL, None),
        (dict(AAPL, source="vendor"), None),
        (dict(AAPL, timestamp=None), None),
        (dict(AAPL, high=None), None),
        (dict(AAPL, volume="abc"), None),
        ({}, "Invalid data: missing timestamp"),
        (dict(AAPL, stock_symbol="aapl"), "Invalid data: missing or invalid stock_symbol"),
        (dict(AAPL, stock_symbol="NFLX"), "Invalid data: missing or invalid stock_symbol"),
        (dict(AAPL, stock_symbol=None), "Invalid data: missing or invalid stock_symbol"),
        ({k: v for k, v in AAPL.items() if k != "stock_symbol"}, "Invalid data: missing or invalid stock_symbol"),
        (dict(AAPL, data_type="tick"), "Invalid data: unknown data_type"),
        (dict(AAPL, data_type=None), "Invalid data: unknown data_type"),
        (no_high, "Invalid data: missing high"),
        ({"data_type": "order_book", "timestamp": 1.0, "stock_symbol": "AAPL", "order_type": "buy"},
         "Invalid data: missing price for order_book"),
        ({"data_type": "news_sentiment", "timestamp": 1.0, "stock_symbol": "AAPL", "sentiment_score": 0.2},
         "Invalid data: missing sentiment_magnitude for news_sentiment"),
        ({"data_type": "market_data", "timestamp": 1.0, "stock_symbol": "AAPL", "market_cap": 1e9},
         "Invalid data: missing pe_ratio for market_data"),
        ({"data_type": "economic_indicator", "timestamp": 1.0, "indicator_name": "GDP", "value": 1.0},
         "Invalid data: missing or invalid stock_symbol"),
        ({"data_type": "economic_indicator", "timestamp": 1.0, "stock_symbol": "AAPL", "indicator_name": "GDP"},
         "Invalid data: missing value for economic_indicator"),
        ("{x", "Invalid data: not a JSON object"),
        ("[1]", "Invalid data: not a JSON object"),
        ("null", "Invalid data: not a JSON object"),
        ("", "Invalid data: not a JSON object"),
        ("  ", "Invalid data: not a JSON object"),
        ('{"a":1}{"b":2}', "Invalid data: not a JSON object"),
        ("{'timestamp': 1}", "Invalid data: not a JSON object"),
        ('{"stock_symbol": "AAPL", "timestamp": ', "Invalid data: not a JSON object"),
        # NaN is a number here, and outer white space is allowed.
        ('  {"stock_symbol": "AAPL", "opening_price": 1, "closing_price": NaN, "high": 1, "low": 1, '
         '"volume": 1, "timestamp": 1.5}  ', None),
    ]
    got = _errors(spark, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_economic_option(spark):
    econ = {"data_type": "economic_indicator", "timestamp": 1.0, "indicator_name": "GDP", "value": 1.0}
    payloads = [econ, dict(econ, stock_symbol=None), dict(econ, stock_symbol="NFLX"), dict(econ, stock_symbol="AAPL")]
    assert _errors(spark, payloads, economic_optional=True) == [
        None, None, "Invalid data: missing or invalid stock_symbol", None]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validate_events_matches_plain_python(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    if not os.path.exists(base):
        pytest.skip(f"{base} not present")
    feed = pd.read_parquet(f"{base}/market_feed.parquet").drop_duplicates("seq")
    listed = set(pd.read_parquet(f"{base}/listings.parquet").symbol)
    for optional, job in [(False, feed_jobs.validate_events_job), (True, feed_jobs.validate_economic_optional_job)]:
        got = {r.seq: r.error for r in job(spark, base).collect()}
        expected = {int(s): error(p, listed, optional) for s, p in zip(feed.seq, feed.payload)}
        assert got == expected


def test_accepted_plus_rejected_is_input(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    v = feed_jobs.validate_events_job(spark, base)
    accepted, rejected = V.split(v)
    n = pd.read_parquet(f"{base}/market_feed.parquet").seq.nunique()
    assert accepted.count() + rejected.count() == n == v.count()


def test_allowlist_join_without_broadcast_gives_same_flags(spark):
    from pyspark.sql import functions as F
    feed = make_feed(spark, [AAPL, dict(AAPL, stock_symbol="NFLX"), dict(AAPL, stock_symbol=" AAPL"), "{x"])
    parsed = V.parse_payload(feed)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = V.with_listing(parsed, make_listings(spark), V.symbol_text(F.col(V.OBJ)), "ok", max_broadcast_rows=0)
        plan = big._jdf.queryExecution().executedPlan().toString()
        flags = [r.ok for r in big.orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert flags == [True, False, False, False]
    small = V.with_listing(parsed, make_listings(spark), V.symbol_text(F.col(V.OBJ)), "ok")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()


def test_validate_events_splits_into_accepted_and_rejected(spark):
    feed = make_feed(spark, [AAPL, "{x", dict(AAPL, data_type="trade"),
                             {"data_type": "order_book", "timestamp": 1.0, "stock_symbol": "AAPL", "order_type": "buy"}])
    accepted, rejected = V.validate_events(feed, make_listings(spark))
    assert [r.seq for r in accepted.collect()] == [1]
    assert {r.seq: r.error for r in rejected.collect()} == {
        2: "Invalid data: not a JSON object", 3: "Invalid data: unknown data_type",
        4: "Invalid data: missing price for order_book"}
    typed = {r.seq: (r.data_type, r.missing_field) for r in V.required_by_type(V.parse_payload(feed)).collect()}
    assert typed == {4: ("order_book", "price")}


def test_feed_scan_reads_only_seq_and_payload(spark, data_dir):
    plan = feed_jobs.validate_economic_optional_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,payload:string>" in plan
    assert plan.count("from_json") == 1
