import json
from datetime import datetime, timezone

import duckdb
import pandas as pd
import pytest

from brute import same
from builders import T0
from marketlens.plans import ledger_jobs

AS_OF = datetime.fromtimestamp(T0 + 7200, tz=timezone.utc)

# (seq, stock, action, reason, seconds after T0): made-up ledger rows.
ROWS = [
    (1, "AAPL", "BUY", "Oversold (RSI < 30)", 3599),
    (2, "AAPL", "SELL", "Overbought (RSI > 70)", 3600),
    (3, "AAPL", "HOLD", "No signal", 7300),
    (4, "AAPL", "BUY", "Positive Sentiment", 4000),
    (5, "MSFT", "SELL", "Negative Sentiment", 10),
]


@pytest.fixture()
def signals(spark):
    return spark.createDataFrame([(s, st, a, r, T0 + t) for s, st, a, r, t in ROWS],
                                 "seq bigint, stock string, action string, reason string, timestamp double")


def _duck(base, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW signal_log AS SELECT * FROM read_parquet('{base}/signal_log.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("name,job,sql,key", [
    ("signal_contract", ledger_jobs.signal_contract_job, ledger_jobs.SIGNAL_CONTRACT_SQL, ["seq"]),
    ("signal_counts", ledger_jobs.signal_counts_job, ledger_jobs.SIGNAL_COUNTS_SQL, ["stock"]),
    ("latest_signal", ledger_jobs.latest_signal_job, ledger_jobs.LATEST_SIGNAL_SQL, ["stock"]),
    ("latest_signal_by_time", ledger_jobs.latest_signal_by_time_job, ledger_jobs.LATEST_SIGNAL_BY_TIME_SQL, ["stock"]),
    ("lookback_filter", ledger_jobs.lookback_filter_job, ledger_jobs.LOOKBACK_FILTER_SQL, ["seq"]),
    ("record_signal_ledger", ledger_jobs.record_signal_ledger_job, ledger_jobs.SIGNAL_LOOKBACK_STATS_SQL, ["stock"]),
    ("daily_signal_stats", ledger_jobs.daily_signal_stats_job, ledger_jobs.DAILY_SIGNAL_STATS_SQL, ["stock", "day"]),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, sf, name, job, sql, key):
    base = f"{data_dir}/{sf}"
    got = job(spark, base).toPandas()
    exp = _duck(base, sql)
    assert sorted(got.columns) == sorted(exp.columns), name
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)[list(got.columns)]
    assert len(got) == len(exp), name
    for col in got.columns:
        for a, b in zip(got[col].tolist(), exp[col].tolist()):
            if isinstance(a, float) or isinstance(b, float):
                assert same(None if pd.isna(a) else a, None if pd.isna(b) else b), (name, col)
            else:
                a = None if a is None or (not isinstance(a, str) and pd.isna(a)) else a
                b = None if b is None or (not isinstance(b, str) and pd.isna(b)) else b
                if isinstance(b, pd.Timestamp):
                    b = b.date()
                assert str(a) == str(b), (name, col, a, b)


def test_scans_read_only_needed_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    plan = ledger_jobs.signal_counts_job(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<stock:string,action:string,reason:string,timestamp:double>" in plan
    plan = ledger_jobs.lookback_filter_job(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan and "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan
