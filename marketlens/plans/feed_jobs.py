"""Batch jobs over the market feed: each takes ``(spark, base)`` where ``base``
is the folder holding the raw tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens import session
from marketlens.functions import json as J
from marketlens.functions.time import utc_day
from marketlens.operators import decode as D
from marketlens.operators import feed_stats as FS
from marketlens.operators import indicators as I
from marketlens.operators import recovery
from marketlens.operators import signal_ledger as SL
from marketlens.operators import signals as S
from marketlens.operators import validation as V
from marketlens.sources import tables
from marketlens.sources.growing import add_new, read_growing

MESSAGES = "seq bigint, payload string, error string, accepted boolean"


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return tables.market_feed(spark, base), tables.listings(spark, base)


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return V.parse_payload(tables.market_feed(spark, base))


# -- validation ------------------------------------------------------------

def validate_events_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """First validation error per message (NULL when accepted).

    Every message goes once to one of two parts of the table ``messages`` under
    ``store`` (a new folder by default), ``accepted=true`` or ``accepted=false``, with
    its error.  A second run adds nothing."""
    feed, listings = _inputs(spark, base)
    path = f"{store or session.run_dir(spark, 'validated')}/messages"
    judged = V.distinct_seq(V.validate(feed, listings).select("seq", "payload", "error"))
    add_new(judged.withColumn("accepted", F.col("error").isNull()), path, MESSAGES, ["seq"], ["accepted"], ["seq"])
    return read_growing(spark, path, MESSAGES).select("seq", "error")


def validate_economic_optional_job(spark: SparkSession, base: str) -> DataFrame:
    """Validation admitting economic records without a symbol."""
    feed, listings = _inputs(spark, base)
    return V.distinct_seq(V.validate(feed, listings, economic_optional=True).select("seq", "error"))


def require_timestamp_job(spark: SparkSession, base: str) -> DataFrame:
    """Per message: true when it is an object without a top-level timestamp key."""
    return V.distinct_seq(V.require_timestamp(_parsed(spark, base)).select("seq", "missing_timestamp"))


def symbol_allowlist_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object message: true when its stock_symbol is a string equal to a listed symbol."""
    feed, listings = _inputs(spark, base)
    parsed = V.parse_payload(feed).where(F.col(V.OBJ).isNotNull())
    return V.distinct_seq(V.symbol_allowlist(parsed, listings).select("seq", "symbol_ok"))


def known_data_type_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object message: true for a tick or one of the four known record kinds."""
    p = _parsed(spark, base).where(F.col(V.OBJ).isNotNull())
    return V.distinct_seq(V.known_data_type(p).select("seq", "data_type_ok"))


def required_by_type_job(spark: SparkSession, base: str) -> DataFrame:
    """Per typed record: the first required key it lacks for its kind."""
    return V.distinct_seq(V.required_by_type(_parsed(spark, base)).select("seq", "data_type", "missing_field"))


def required_tick_fields_job(spark: SparkSession, base: str) -> DataFrame:
    """Per tick: the first missing price or volume key."""
    return V.distinct_seq(V.required_tick_fields(_parsed(spark, base)).select("seq", "missing_field"))


# -- decoding --------------------------------------------------------------

def decode_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object message: the seventeen members typed (NULL when absent or mistyped)."""
    return V.distinct_seq(D.decode_events(_parsed(spark, base)))


def event_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Per message with a numeric timestamp: the epoch seconds and the UTC instant."""
    obj = F.col(V.OBJ)
    p = _parsed(spark, base).where(obj.isNotNull())
    out = p.select("seq", J.as_double(J.member(obj, "timestamp")).alias("timestamp"), D.event_ts(obj).alias("ts"))
    return V.distinct_seq(out.where(F.col("ts").isNotNull()))


def classify_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Per object message: its record kind (data_type, or tick without one)."""
    return V.distinct_seq(D.classify_events(_parsed(spark, base)).select("seq", "kind"))


# -- indicators ------------------------------------------------------------

def _ticks(spark: SparkSession, base: str) -> DataFrame:
    feed, listings = _inputs(spark, base)
    return I.feed_records(feed, listings, kinds=[C.TICK], with_context=False)


def _records(spark: SparkSession, base: str) -> DataFrame:
    feed, listings = _inputs(spark, base)
    return I.feed_records(feed, listings, with_context=True)


def price_change_job(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted tick: close minus the symbol's previous close, across windows."""
    return I.price_change(_ticks(spark, base))


def gain_loss_job(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted tick: the change split into gain and loss (0 when unknown)."""
    return I.gain_loss(_ticks(spark, base))


def ema_lag_job(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted tick: the close blended with the previous close (period 14)."""
    return I.ema_lag(_ticks(spark, base))


def ema_recursive_job(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted tick: the standard recursive EMA of the symbol's closes."""
    return I.ema_recursive(_ticks(spark, base))


def moving_average_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and 5-minute window: mean of the non-NULL closes."""
    return I.moving_average(_ticks(spark, base))


def avg_gain_loss_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and 5-minute window: mean gain and mean loss of all ticks."""
    return I.avg_gain_loss(_ticks(spark, base))


def rsi_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and 5-minute window: relative strength and RSI (100 without loss)."""
    return I.rsi(_ticks(spark, base))


def window_bar_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and 5-minute window: the OHLCV bar with the last tick's time, seq and EMA."""
    return I.window_bar(_ticks(spark, base))


def join_indicators_job(spark: SparkSession, base: str) -> DataFrame:
    """Moving averages left-joined with RSI on window and symbol."""
    ticks = _ticks(spark, base)
    return I.join_indicators(I.moving_average(ticks), I.rsi(ticks))


def compute_indicators_job(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The indicator table: MA, RSI, lag-based EMA and tick count per symbol window.

    It is written to ``table``, which must not exist yet (a new folder by default),
    with a partition for each UTC day, sorted by window and symbol."""
    table = table or session.run_dir(spark, "indicators")
    found = I.compute_indicators(_ticks(spark, base))
    (found.withColumn("day", utc_day(F.col("window_start"))).hint("rebalance", "day").sortWithinPartitions("day", "window_start", "stock_symbol")
     .write.partitionBy("day").parquet(table))
    return spark.read.schema(found.schema).parquet(table).select(found.columns)


def enrich_context_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol window: the latest same-window sentiment, market, order-book and economic records."""
    windows = I.indicator_windows(_records(spark, base))
    return I.enrich_context(windows).select(
        "window_start", "stock_symbol", "sentiment_score", "sentiment_magnitude", "market_cap", "pe_ratio",
        "order_type", "price", "quantity", "indicator_name", "value")


def window_signal_rows(spark: SparkSession, base: str) -> DataFrame:
    """One signal per symbol window, with the ``seq`` of the window's last tick."""
    windows = I.indicator_windows(_records(spark, base))
    return S.window_signals(windows, extra=("seq",)).drop("ema")


def window_signals_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """One BUY, SELL or HOLD signal per symbol window (lag-based EMA).

    New signals are added to the ledger under ``store`` (a new folder by default)
    and published to subscribers, HOLD included; returns the ledger's window
    signals.  A second run over the same feed adds and publishes nothing."""
    store = store or session.run_dir(spark, "window-signals")
    path = f"{store}/ledger"
    S.publish(SL.record(window_signal_rows(spark, base), SL.WINDOW, path), f"{store}/messages")
    return SL.ledger(spark, path).where(F.col("source") == SL.WINDOW).select(
        "stock", "window_start", "window_end", "action", "reason", "timestamp")


def window_signals_recursive_ema_job(spark: SparkSession, base: str) -> DataFrame:
    """One signal per symbol window using the recursive EMA."""
    windows = I.indicator_windows(_records(spark, base), recursive=True)
    return S.window_signals(windows, ema_col="ema_recursive")


def signal_reason_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Window signals counted by action and reason, with distinct stocks."""
    return S.reason_counts(window_signal_rows(spark, base))


def latest_market_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: market cap and P/E of the latest market-data record by event time."""
    feed, listings = _inputs(spark, base)
    records = I.feed_records(feed, listings, kinds=[C.MARKET_DATA], with_context=True)
    return FS.latest_by_event_time(records, "stock_symbol", ["market_cap", "pe_ratio"])


def daily_bars_job(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and UTC day: the OHLCV bar of accepted ticks."""
    return FS.daily_bars(_ticks(spark, base)).select(
        "day", "stock_symbol", "opening_price", "high", "low", "closing_price", "volume", "n_ticks")


def rejection_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per UTC arrival day and error message."""
    feed, listings = _inputs(spark, base)
    return FS.rejection_counts(V.validate(feed, listings).select("seq", "arrived_at", "error"))


def late_tick_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC event day: ticks, ticks arriving after their window closed plus 2 minutes, and the largest delay."""
    feed, listings = _inputs(spark, base)
    v = V.validate(feed, listings)
    obj = F.col(V.OBJ)
    ticks = v.where(F.col("error").isNull() & ~J.has(obj, "data_type")).select(
        "seq", "arrived_at", D.event_ts(obj).alias("ts")).where(F.col("ts").isNotNull())
    return FS.late_tick_counts(ticks)


# -- intake ----------------------------------------------------------------

def accepted_messages(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages, one per seq: seq, stock_symbol, data_type, ts, payload."""
    from marketlens.streaming.jobs import validated_messages
    feed, listings = _inputs(spark, base)
    v = validated_messages(feed, listings)
    return V.distinct_seq(v.where(F.col("error").isNull()).select("seq", "stock_symbol", "data_type", "ts", "payload"))


def ingest_market_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Validate the feed into the accepted-events table and the quarantine
    (both overwritten, so a rerun adds nothing) and return the accepted table."""
    from marketlens.streaming.jobs import validated_messages, write_intake
    feed, listings = _inputs(spark, base)
    root = session.run_dir(spark, "ingest")
    v = V.distinct_seq(validated_messages(feed, listings))
    write_intake(v, f"{root}/accepted", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/accepted").select("seq", "stock_symbol", "data_type", "ts", "payload")


def recover_rejected_events_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per rejected message: its error, and the error that is left once a misspelt symbol or type is mended.

    Recovered messages are added, mended, to the table ``accepted`` under ``store`` (a
    new folder by default), the others to ``quarantine`` with both errors.  A second run
    adds nothing."""
    feed, listings = _inputs(spark, base)
    store = store or session.run_dir(spark, "recovered")
    judged = session.written(recovery.mend(feed, listings), "mended")
    add_new(judged.where("new_error is null"), f"{store}/accepted", "seq bigint, stock_symbol string, data_type string, ts timestamp, payload string", ["seq"], [], ["seq"])
    add_new(judged.where("new_error is not null"), f"{store}/quarantine", "seq bigint, error string, new_error string, payload string", ["seq"], [], ["seq"])
    return judged.select("seq", "error", "new_error", "stock_symbol", "data_type")
