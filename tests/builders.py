"""Small feed tables for the tests."""

import json

from pyspark.sql import functions as F

T0 = 1704067200.0  # 2024-01-01 00:00:00 UTC

SYMBOLS = ["AAPL", "GOOGL", "AMZN", "MSFT", "TSLA"]


def tick(symbol, t, close, seq=None, **extra):
    """A complete tick payload at T0 + t seconds (made up for the tests)."""
    body = {"stock_symbol": symbol, "opening_price": close, "closing_price": close, "high": close,
            "low": close, "volume": 100, "timestamp": T0 + t}
    body.update(extra)
    return body


def make_feed(spark, payloads, start_seq=1):
    """market_feed rows from payload dicts or raw strings, seq in list order."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        rows.append((start_seq + i, text))
    df = spark.createDataFrame(rows, "seq bigint, payload string")
    return df.select("seq", F.timestamp_seconds(F.lit(T0) + F.col("seq")).alias("arrived_at"), "payload")


def make_listings(spark, symbols=SYMBOLS):
    return spark.createDataFrame([(s,) for s in symbols], "symbol string").select(
        "symbol", F.lit("Issuer").alias("issuer_name"), F.lit(None).cast("string").alias("sector"),
        F.timestamp_seconds(F.lit(0)).alias("listed_at"))
