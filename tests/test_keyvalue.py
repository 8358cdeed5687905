import json

import pandas as pd
import pytest
from marketlens.plans import ledger_jobs


def _store(body):
    try:
        obj = json.loads(body)
    except Exception:
        return None
    if not isinstance(obj, dict) or "key" not in obj or "value" not in obj:
        return None
    k, v = obj["key"], obj["value"]
    key = k if isinstance(k, str) else json.dumps(k)
    if v is None:
        return key, None
    return key, v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_store_matches_plain_python(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    writes = pd.read_parquet(f"{base}/cache_writes.parquet").sort_values("seq")
    expected = {}
    for seq, body in zip(writes.seq, writes.body):
        kv = _store(body)
        if kv is not None:
            expected[kv[0]] = (kv[1], int(seq))
    got = {r.key: (r.value, r.seq) for r in ledger_jobs.store_cache_writes_job(spark, base).collect()}
    assert got == expected
    errs = {r.seq: r.error for r in ledger_jobs.key_value_contract_job(spark, base).collect()}
    assert all((errs[int(s)] is None) == (_store(b) is not None) for s, b in zip(writes.seq, writes.body))
