"""Mending of misspelt messages against plain Python."""

import json

import pandas as pd
import pytest

from brute import REQUIRED, error, parse
from marketlens.plans import feed_jobs


def plain(text):
    text = "".join(chr(ord(c) - 0xFEE0) if 0xFF01 <= ord(c) <= 0xFF5E else c for c in text).strip(" ")
    return "".join(c.lower() if c.isascii() else c for c in text)


def mended(payload, listed):
    o = parse(payload)
    if o is None:
        return None
    symbol = o.get("stock_symbol")
    if isinstance(symbol, str) and symbol not in listed:
        alike = [x for x in listed if plain(x) == plain(symbol)]
        o["stock_symbol"] = alike[0] if len(alike) == 1 else symbol
    if "data_type" in o:
        kind = o["data_type"]
        if kind is None or isinstance(kind, str) and plain(kind) == "tick":
            del o["data_type"]
        elif isinstance(kind, str):
            o["data_type"] = next((x for x in REQUIRED if x == plain(kind)), kind)
    return o


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_mended_messages_match_brute_force(spark, data_dir, tmp_path, sf):
    base = f"{data_dir}/{sf}"
    feed = pd.read_parquet(f"{base}/market_feed.parquet").drop_duplicates("seq")
    listed = set(pd.read_parquet(f"{base}/listings.parquet").symbol)
    for _ in range(2):
        got = {r.seq: r for r in feed_jobs.recover_rejected_events_job(spark, base, str(tmp_path)).collect()}
    rejected = {s: p for s, p in zip(feed.seq, feed.payload) if error(p, listed)}
    assert set(got) == set(rejected)
    accepted = {r.seq: r.payload for r in spark.read.parquet(f"{tmp_path}/accepted").collect()}
    n = 0
    for seq, payload in rejected.items():
        o, r = mended(payload, listed), got[seq]
        again = error(json.dumps(o), listed) if o is not None else error(payload, listed)
        assert (r.error, r.new_error) == (error(payload, listed), again), payload
        assert (r.stock_symbol, r.data_type) == ((o["stock_symbol"], o.get("data_type", "tick")) if again is None else (None, None))
        if again is None:
            n += 1
            assert error(accepted[seq], listed) is None and set(json.loads(accepted[seq])) == set(o)
    assert len(accepted) == n > 0
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(rejected) - n
