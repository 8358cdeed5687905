"""Batch jobs over signals, key/value writes and indicator requests.  Each
takes ``(spark, base)`` where ``base`` holds the raw tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import session
from marketlens.functions import rules as R
from marketlens.operators import keyvalue as KV
from marketlens.operators import ledger as L
from marketlens.operators import requests as RQ
from marketlens.operators import signal_ledger as SL
from marketlens.plans import feed_jobs
from marketlens.sources import tables
from marketlens.sources.growing import add_new

# Look-back reference time of the ledger report.
LEDGER_AS_OF = datetime(2025, 3, 14, 20, 0, 0, tzinfo=timezone.utc)
LEDGER_HOURS = 1.0

QUARANTINE = "seq bigint, received_at timestamp, stock string, action string, reason string, timestamp double, missing_field string"


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return L.accepted_signals(tables.signal_log(spark, base))


def quarantine_signals(signals: DataFrame, store: str) -> None:
    """Add the signals that lack a field, and that field's name, to the quarantine under ``store``, each once."""
    add_new(L.quarantined_signals(signals), f"{store}/quarantine", QUARANTINE, ["seq"], [], ["seq"])


def signal_contract_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per incoming signal: the first of stock, action, reason, timestamp that is missing.

    Signals that lack one go to the quarantine under ``store`` (a new folder by default)."""
    session.prepare(spark)
    signals = tables.signal_log(spark, base)
    quarantine_signals(signals, store or session.run_dir(spark, "signal-contract"))
    return L.signal_contract(signals)


def signal_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stock: lifetime BUY and SELL counts of accepted signals."""
    return L.signal_counts(_accepted(spark, base))


def signal_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stock: every accepted signal in arrival order."""
    return L.signal_history(_accepted(spark, base))


def latest_signal_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stock: the last accepted signal to arrive."""
    return L.latest_signal(_accepted(spark, base))


def latest_signal_by_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stock: the accepted signal with the greatest timestamp."""
    return L.latest_signal_by_time(_accepted(spark, base))


def signal_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    """One row: the latest signal of every stock as a map."""
    return L.signal_snapshot(_accepted(spark, base))


def lookback_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Accepted signals from one hour before the report time on, future ones included."""
    return L.lookback_filter(_accepted(spark, base), LEDGER_AS_OF, LEDGER_HOURS).select(
        "seq", "stock", "action", "reason", "timestamp")


def daily_signal_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Per stock and UTC signal day: totals, BUY and SELL counts and the last reason."""
    return L.daily_signal_stats(_accepted(spark, base)).select(
        "stock", "day", "total_signals", "buy_signals", "sell_signals", "latest_reason")


def record_signal_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Look-back statistics per stock, from a ledger that takes each incoming signal once.

    Signals that lack a field go to the quarantine, the others to the ledger, both
    under ``store`` (a new folder by default); a second run adds nothing."""
    session.prepare(spark)
    signals = tables.signal_log(spark, base)
    store = store or session.run_dir(spark, "signal-ledger")
    quarantine_signals(signals, store)
    SL.record(signals, SL.LOG, f"{store}/ledger")
    logged = SL.ledger(spark, f"{store}/ledger").where(F.col("source") == SL.LOG)
    return L.ledger_stats(logged, LEDGER_AS_OF, LEDGER_HOURS).select(
        "stock", "total_signals", "buy_signals", "sell_signals", "latest_reason")


def unified_signal_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The signals of the feed's windows, of indicator requests and of the signal log, in one ledger under ``store``.

    Returns every recorded signal with its source.  A second run with the same
    ``store`` adds only what is new in the tables.  ``signal_ledger.stock_history``,
    ``live_view`` and ``look_back`` read the ledger."""
    store = store or session.run_dir(spark, "unified-ledger")
    path = f"{store}/ledger"
    SL.record(feed_jobs.window_signal_rows(spark, base), SL.WINDOW, path)
    SL.record(RQ.request_signals(_requests(spark, base)).where("error_field is null"), SL.REQUEST, path)
    SL.record(tables.signal_log(spark, base), SL.LOG, path)
    return SL.ledger(spark, path).select(SL.SIGNAL)


# -- key/value store -------------------------------------------------------

def key_value_contract_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per write request: the rejection message, or NULL when it has key and value.

    Rejected writes go with the message to the quarantine under ``store`` (a new folder by default)."""
    session.prepare(spark)
    writes = tables.cache_writes(spark, base)
    judged = session.written(KV.key_value_contract(writes), "judged-writes")  # parsed once
    rejected = judged.where("error is not null").join(writes.select("seq", "body"), "seq")
    add_new(rejected, f"{store or session.run_dir(spark, 'key-value-contract')}/quarantine", "seq bigint, body string, error string", ["seq"], [], ["seq"])
    return judged


def store_cache_writes_job(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rejected writes, then compact accepted writes by key."""
    session.prepare(spark)
    parsed = KV.parse_writes(tables.cache_writes(spark, base))
    root = session.run_dir(spark, "cache-store")
    parsed.where(F.col("error").isNotNull()).select("seq", "body", "error").write.mode("overwrite").parquet(f"{root}/quarantine")
    KV.compact_writes(parsed).write.mode("overwrite").parquet(f"{root}/store")
    return spark.read.parquet(f"{root}/store").select("key", "value", "seq", "received_at")


# -- indicator requests ----------------------------------------------------

def _requests(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return RQ.parse_requests(tables.indicator_requests(spark, base))


def process_indicator_requests_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per indicator request: the first failing field, or the trading signal.

    Under ``store`` (a new folder by default), signals are added to the ledger,
    and rejected requests with their failing field to the quarantine.  A second run
    adds nothing.  ``signal_ledger.live_view`` gives each stock's latest signal."""
    store = store or session.run_dir(spark, "indicator-requests")
    judged = session.written(RQ.request_signals(_requests(spark, base)), "judged-requests")  # parsed once
    SL.record(judged.where("error_field is null"), SL.REQUEST, f"{store}/ledger")
    bodies = tables.indicator_requests(spark, base).select("seq", "body")
    rejected = judged.where("error_field is not null").select("seq", "error_field").join(bodies, "seq")
    add_new(rejected, f"{store}/rejected", "seq bigint, error_field string, body string", ["seq"], [], ["seq"])
    return judged


def rsi_rule_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object request: the overbought / oversold rule alone."""
    p = _requests(spark, base)
    return RQ.single_rule(p, R.rsi_rule(F.col("rsi")), extra=("rsi",))


def ema_band_rule_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object request: the EMA band rule alone."""
    p = _requests(spark, base)
    return RQ.single_rule(p, R.ema_band_rule(F.col("closing_price"), F.col("ema")))


def sentiment_rule_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object request: the news-sentiment rule alone."""
    p = _requests(spark, base)
    return RQ.single_rule(p, R.sentiment_rule(F.col("sentiment_score")))


def trading_signal_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object request: the combined rules, HOLD by default."""
    return RQ.combined_signal(_requests(spark, base))


# -- reference SQL over the raw signal_log table (DuckDB dialect) ----------

ACCEPTED_SIGNALS_SQL = (
    "SELECT * FROM signal_log WHERE stock IS NOT NULL AND action IS NOT NULL "
    "AND reason IS NOT NULL AND \"timestamp\" IS NOT NULL"
)

SIGNAL_CONTRACT_SQL = """
SELECT seq,
       CASE WHEN stock IS NULL THEN 'stock' WHEN action IS NULL THEN 'action'
            WHEN reason IS NULL THEN 'reason' WHEN "timestamp" IS NULL THEN 'timestamp' END AS missing_field
FROM signal_log
"""

SIGNAL_COUNTS_SQL = f"""
SELECT stock, count(*) FILTER (WHERE action = 'BUY') AS buy_count,
       count(*) FILTER (WHERE action = 'SELL') AS sell_count
FROM ({ACCEPTED_SIGNALS_SQL}) GROUP BY stock
"""

LATEST_SIGNAL_SQL = f"""
SELECT stock, seq, action, reason, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY stock ORDER BY seq DESC) AS rn FROM ({ACCEPTED_SIGNALS_SQL})
) WHERE rn = 1
"""

LATEST_SIGNAL_BY_TIME_SQL = f"""
SELECT stock, seq, action, reason, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY stock ORDER BY "timestamp" DESC, seq DESC) AS rn
  FROM ({ACCEPTED_SIGNALS_SQL})
) WHERE rn = 1
"""

LOOKBACK_FILTER_SQL = f"""
SELECT seq, stock, action, reason, "timestamp" FROM ({ACCEPTED_SIGNALS_SQL})
WHERE "timestamp" >= {L.cutoff_seconds(LEDGER_AS_OF, LEDGER_HOURS)!r}
"""

SIGNAL_LOOKBACK_STATS_SQL = f"""
SELECT stock,
       count(*) FILTER (WHERE "timestamp" >= {L.cutoff_seconds(LEDGER_AS_OF, LEDGER_HOURS)!r}) AS total_signals,
       count(*) FILTER (WHERE "timestamp" >= {L.cutoff_seconds(LEDGER_AS_OF, LEDGER_HOURS)!r} AND action = 'BUY') AS buy_signals,
       count(*) FILTER (WHERE "timestamp" >= {L.cutoff_seconds(LEDGER_AS_OF, LEDGER_HOURS)!r} AND action = 'SELL') AS sell_signals,
       arg_max(reason, seq) FILTER (WHERE "timestamp" >= {L.cutoff_seconds(LEDGER_AS_OF, LEDGER_HOURS)!r}) AS latest_reason
FROM ({ACCEPTED_SIGNALS_SQL}) GROUP BY stock
"""

DAILY_SIGNAL_STATS_SQL = f"""
SELECT stock, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
       count(*) AS total_signals,
       count(*) FILTER (WHERE action = 'BUY') AS buy_signals,
       count(*) FILTER (WHERE action = 'SELL') AS sell_signals,
       arg_max(reason, seq) AS latest_reason
FROM ({ACCEPTED_SIGNALS_SQL}) WHERE "timestamp" < 253402300800
GROUP BY ALL
"""
