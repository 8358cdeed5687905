import json
import os
import tempfile

import pytest

from builders import  tick
from marketlens.operators import indicators as I
from marketlens.sources.intake import json_intake


def _folder():
    return tempfile.mkdtemp(prefix="stream-test-")


def _land(df, landing, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/slice_{i:04d}")


# Made-up feed messages, including a malformed one and a late tick.
FEED = [tick("AAPL", 0, 100.0), tick("AAPL", 60, 103.0), tick("MSFT", 10, 50.0), tick("AAPL", 120, 101.0),
        tick("AAPL", 301, 98.0), "{x", tick("MSFT", 320, 52.0), tick("AAPL", 30, 110.0)]


def _signals(spark, rows):
    """Signal rows for the tests (made up, not real trading signals)."""
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, stock string, action string, "
                                       "reason string, timestamp double")


def test_json_intake_keeps_lines_exactly(spark):
    root = _folder()
    lines = ['{"a": 1}', "", "  {x  ", "null"]
    os.makedirs(f"{root}/landing")
    with open(f"{root}/landing/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    assert [r.raw for r in json_intake(spark, f"{root}/landing").collect()] == lines
