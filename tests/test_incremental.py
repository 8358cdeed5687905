import pytest
from pyspark.sql import functions as F

from brute import same
from builders import make_feed, make_listings, tick
from marketlens import session
from marketlens.plans import feed_jobs, incremental


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merged_table_equals_full_rebuild(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    merged = {(r.stock_symbol, r.window_start): r for r in incremental.merge_indicator_updates_job(spark, base).collect()}
    full = {(r.stock_symbol, r.window_start): r for r in feed_jobs.compute_indicators_job(spark, base).collect()}
    assert set(merged) == set(full)
    for k, r in full.items():
        m = merged[k]
        assert m.n_ticks == r.n_ticks and m.window_end == r.window_end, k
        assert same(m.moving_average, r.moving_average) and same(m.rsi, r.rsi) and same(m.ema, r.ema), k


def test_table_starts_from_arrivals_without_a_tick(spark):
    root, listings = session.run_dir(spark, "indicator-table-test"), make_listings(spark)
    feed = make_feed(spark, ["{x", tick("AAPL", 0, 100.0), tick("AAPL", 60, 102.0)])
    incremental.build(spark, feed.where("seq = 1"), listings, root)
    assert incremental.table_finished(spark, f"{root}/indicators")
    assert incremental.read_table(spark, root).count() == 0
    for _ in range(2):  # a repeated batch changes nothing
        incremental.merge(spark, feed.where("seq > 1"), listings, root, step=0)
        assert [(r.moving_average, r.n_ticks) for r in incremental.read_table(spark, root).collect()] == [(101.0, 2)]


def test_merging_a_day_reads_only_its_arrivals(spark):
    feed = make_feed(spark, [tick("AAPL", i, 100.0) for i in range(3)]).withColumn("arrived_at", F.expr("arrived_at + make_interval(0, 0, 0, seq)"))
    arrivals = incremental.by_arrival_day(feed, session.run_dir(spark, "arrivals-test"))
    assert sorted(map(tuple, arrivals.drop("arrival_day").collect())) == sorted(map(tuple, feed.collect()))
    for row in arrivals.collect():
        day = arrivals.where(F.col("arrival_day") == F.lit(row.arrival_day))
        assert [r.seq for r in day.collect()] == [row.seq]
        plan = day._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(arrival_day" in plan
