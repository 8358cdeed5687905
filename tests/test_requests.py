import json
import math

import pandas as pd
import pytest

from brute import rule
from marketlens.plans import ledger_jobs

FIELDS = ["stock_symbol", "opening_price", "closing_price", "high", "low", "volume", "timestamp",
          "moving_avg", "ema", "rsi"]


def lax(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def expected(body):
    try:
        o = json.loads(body)
    except Exception:
        return ("body", None, None)
    if not isinstance(o, dict):
        return ("body", None, None)
    for f in FIELDS:
        v = o.get("moving_average") if f == "moving_avg" and "moving_avg" not in o else o.get(f)
        if f == "stock_symbol":
            if not isinstance(v, str):
                return (f, None, None)
            continue
        x = lax(v)
        if x is None or math.isnan(x) or (f == "volume" and (math.isinf(x) or x != math.floor(x))):
            return (f, None, None)
    return (None,) + rule(lax(o.get("sentiment_score")), lax(o.get("rsi")), lax(o.get("closing_price")),
                          lax(o.get("ema")))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_requests_match_plain_python(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    rq = pd.read_parquet(f"{base}/indicator_requests.parquet")
    got = {r.seq: (r.error_field, r.action, r.reason)
           for r in ledger_jobs.process_indicator_requests_job(spark, base).collect()}
    assert got == {int(s): expected(b) for s, b in zip(rq.seq, rq.body)}
    combined = {r.seq: (r.action, r.reason) for r in ledger_jobs.trading_signal_job(spark, base).collect()}
    for s, b in zip(rq.seq, rq.body):
        try:
            o = json.loads(b)
        except Exception:
            continue
        if isinstance(o, dict):
            assert combined[int(s)] == rule(lax(o.get("sentiment_score")), lax(o.get("rsi")),
                                             lax(o.get("closing_price")), lax(o.get("ema")))
