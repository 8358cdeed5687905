"""What the contract jobs write, read back."""

import pytest

from marketlens.plans import feed_jobs, ledger_jobs


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_messages_are_split_into_accepted_and_rejected(spark, data_dir, tmp_path, sf):
    base = f"{data_dir}/{sf}"
    for _ in range(2):
        judged = feed_jobs.validate_events_job(spark, base, str(tmp_path))
    parts = {accepted: spark.read.parquet(f"{tmp_path}/messages/accepted={accepted}") for accepted in ("true", "false")}
    feed = spark.read.parquet(f"{base}/market_feed.parquet").select("seq", "payload").distinct()
    both = parts["true"].union(parts["false"]).select("seq", "payload")
    assert both.count() == feed.count() == judged.count() and feed.exceptAll(both).isEmpty()
    assert parts["true"].where("error is not null").isEmpty() and parts["false"].where("error is null").isEmpty()


def test_indicator_table_is_written_by_day(spark, data_dir, tmp_path):
    got = feed_jobs.compute_indicators_job(spark, f"{data_dir}/sf0.001", f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.where("day <> to_date(window_start)").isEmpty() and table.count() == got.count() > 0
    assert table.select("window_start", "stock_symbol").distinct().count() == table.count()


def test_rejected_writes_and_signals_are_quarantined_once(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    for _ in range(2):
        writes = ledger_jobs.key_value_contract_job(spark, base, f"{tmp_path}/writes")
        signals = ledger_jobs.signal_contract_job(spark, base, f"{tmp_path}/signals")
    kept = spark.read.parquet(f"{tmp_path}/writes/quarantine")
    assert kept.select("seq", "error").exceptAll(writes.where("error is not null")).isEmpty() and kept.count() == writes.where("error is not null").count() > 0
    kept = spark.read.parquet(f"{tmp_path}/signals/quarantine")
    assert kept.count() == signals.where("missing_field is not null").count() > 0
