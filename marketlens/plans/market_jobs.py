"""Reports on what the signals earned and how the market stands.

Each job takes ``(spark, base)``, where ``base`` holds the raw tables.  The feed is
parsed once: its records are written, and every part of a report reads the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import config as C
from marketlens import session
from marketlens.operators import feed_stats as FS
from marketlens.operators import indicators as I
from marketlens.operators import bad_prices, corrections, overview, related, signals, trades, tuning
from marketlens.sources import tables


def _records(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.written(I.feed_records(tables.market_feed(spark, base), tables.listings(spark, base)), "records")


def backtest_signals_job(spark: SparkSession, base: str, report: str | None = None) -> DataFrame:
    """The trade that each BUY and SELL window signal leads to, and its return.

    ``report`` is a folder for the number of closed trades, the share with a gain
    and the mean return of each reason (a new one by default)."""
    records = _records(spark, base)
    found = trades.trade_signals(signals.window_signals(I.indicator_windows(records)), trades.prices(records))
    found = session.written(found, "trades")
    trades.returns_by_reason(found).write.parquet(report or session.run_dir(spark, "returns-by-reason"))
    return found


def market_overview_job(spark: SparkSession, base: str) -> DataFrame:
    """Each listed stock's latest price, daily change, volume, market value and signal, beside its sector's change."""
    records = _records(spark, base)
    market = FS.latest_by_event_time(records.where(records.kind == C.MARKET_DATA), "stock_symbol", ["market_cap"])
    return overview.market_overview(tables.listings(spark, base), trades.prices(records), FS.daily_bars(I.ticks_only(records)), market,
                                    signals.window_signals(I.indicator_windows(records)))


def correct_live_signals_job(spark: SparkSession, base: str, live: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """The right signal for each closed window in which a stream over the feed, with watermark ``delay``, gave another or none.

    ``live`` holds the stream's signals; the right ones count late messages too."""
    records = _records(spark, base)
    right = signals.window_signals(I.indicator_windows(records))
    return corrections.corrections(live, right, corrections.closed_until(records, delay))


def related_stocks_job(spark: SparkSession, base: str) -> DataFrame:
    """The five stocks whose hourly prices move most like each stock's own, so that their signals aren't taken as independent."""
    return related.related_stocks(trades.prices(_records(spark, base)), tables.listings(spark, base).count())


def screen_bad_prices_job(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Window signals that come out otherwise, or not at all, without prices far off those around them.

    ``quarantine`` is a folder for these prices and their neighbours' median (a new one by default)."""
    records = _records(spark, base)
    path = quarantine or session.run_dir(spark, "bad-prices")
    bad_prices.bad_prices(trades.prices(records)).write.parquet(path)
    clean = records.join(spark.read.parquet(path).select("seq"), "seq", "left_anti").select(records.columns)
    return bad_prices.changed_signals(signals.window_signals(I.indicator_windows(records)), signals.window_signals(I.indicator_windows(clean)))


def tune_signal_rules_job(spark: SparkSession, base: str, report: str | None = None, split: str = "2025-03-10 00:00:00+00:00") -> DataFrame:
    """What each of 108 settings of the signal rules earned before ``split``, and after it.

    ``report`` is a folder for the setting that earned most before, with what it earned after (a new one by default)."""
    records = _records(spark, base)
    found = session.written(tuning.returns_by_setting(tuning.traded_windows(records), split), "settings")
    found.where("train_return is not null").orderBy(found.train_return.desc(), *tuning.SETTING).limit(1).write.parquet(report or session.run_dir(spark, "best-setting"))
    return found
