"""Incremental maintenance of the indicator table.

The table is built once from the first arrivals and then kept current by
merging each later UTC arrival day as an upsert on (window_start,
stock_symbol), instead of being rebuilt from the whole feed.

Which rows a day of arrivals touches: every window that receives a tick, and
the next window of the same symbol (its first change, and its lag-based EMA
when it holds one tick, read the last close of the window before it).  Those
target windows are recomputed from the tick store together with the window
just before each of them, which supplies the carried close.

Storage: accepted ticks are appended to a tick store partitioned by event
day, and the indicator table is partitioned by window day.  A merge reads only
the tick-store days that hold the windows it recomputes (dynamic partition
pruning on the join) and rewrites only the table days it changes (dynamic
partition overwrite through a staging copy, never overwriting what it reads).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from marketlens import config as C
from marketlens import session
from marketlens.functions.time import bucket_start
from marketlens.operators import indicators as I
from marketlens.sources import tables

INDICATOR_COLUMNS = ["window_start", "window_end", "stock_symbol", "moving_average", "rsi", "ema", "n_ticks"]
TABLE_SCHEMA = ("window_start timestamp, window_end timestamp, stock_symbol string, moving_average double, "
                "rsi double, ema double, n_ticks bigint, window_day date")
KEYS = ["stock_symbol", "window_start"]

# Arrivals before this instant form the initial table.
INITIAL_CUTOFF = datetime(2025, 3, 6, tzinfo=timezone.utc)


def _indicators(ticks: DataFrame, duration: str) -> DataFrame:
    return I.compute_indicators(ticks, duration).withColumn("window_day", F.to_date("window_start"))


def _write_ticks(ticks: DataFrame, store: str, part: str) -> None:
    """Write one batch of ticks to its own folder of the store (a rerun of
    the same batch replaces it), partitioned by event day."""
    (ticks.withColumn("tick_day", F.to_date("ts"))
     .write.mode("overwrite").partitionBy("tick_day").parquet(f"{store}/part={part}"))


def _read_ticks(ticks: DataFrame, root: str) -> DataFrame:
    """The tick store, which may still be empty, with the columns of ``ticks`` and tick_day."""
    schema = StructType([*ticks.schema, StructField("tick_day", DateType()), StructField("part", StringType())])
    return ticks.sparkSession.read.schema(schema).parquet(f"{root}/ticks").drop("part")


def _read_indicators(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/indicators")


def build(spark: SparkSession, feed: DataFrame, listings: DataFrame, root: str,
          duration: str = C.WINDOW) -> None:
    """Create the tick store and the indicator table from ``feed``."""
    ticks = I.feed_records(feed, listings, kinds=[C.TICK], with_context=False).dropDuplicates(["seq"])
    _write_ticks(ticks, f"{root}/ticks", "initial")
    store = _read_ticks(ticks, root).drop("tick_day")
    (_indicators(store, duration).write.mode("overwrite").partitionBy("window_day")
     .parquet(f"{root}/indicators"))


def merge(spark: SparkSession, arrivals: DataFrame, listings: DataFrame, root: str, step: int,
          duration: str = C.WINDOW) -> None:
    """Upsert the windows a batch of arrivals affects into the table.

    Rerunning the same ``step`` (a retried batch) rewrites the same tick
    folder and recomputes the same windows, so it changes nothing more."""
    new_ticks = I.feed_records(arrivals, listings, kinds=[C.TICK], with_context=False).dropDuplicates(["seq"])
    _write_ticks(new_ticks, f"{root}/ticks", f"step-{step}")
    new_ticks = spark.read.schema(new_ticks.schema).parquet(f"{root}/ticks/part=step-{step}")
    if new_ticks.isEmpty():
        return
    table = _read_indicators(spark, root)
    new_keys = new_ticks.select("stock_symbol", bucket_start(F.col("ts"), duration).alias("window_start")).distinct()
    # All windows known after the merge, ordered per symbol (bounded by time).
    keys = (table.select(*KEYS).unionByName(new_keys).distinct()
            .join(new_keys.withColumn("_new", F.lit(True)), KEYS, "left"))
    w = Window.partitionBy("stock_symbol").orderBy("window_start")
    keys = keys.withColumn("_target", F.coalesce(F.col("_new"), F.lit(False))
                           | F.coalesce(F.lag("_new").over(w), F.lit(False)))
    keys = keys.withColumn("_input", F.col("_target") | F.coalesce(F.lead("_target").over(w), F.lit(False)))
    keys = keys.persist()
    targets = keys.where("_target").select(*KEYS)
    inputs = keys.where("_input").select(*KEYS, F.to_date("window_start").alias("tick_day"))
    store = _read_ticks(new_ticks, root)
    ticks = (store.withColumn("window_start", bucket_start(F.col("ts"), duration))
             .join(inputs, ["tick_day", "stock_symbol", "window_start"], "left_semi")
             .drop("window_start", "tick_day"))
    fresh = _indicators(ticks, duration).join(targets, KEYS, "left_semi")
    days = targets.select(F.to_date("window_start").alias("window_day")).distinct()
    kept = table.join(days, "window_day", "left_semi").join(targets, KEYS, "left_anti")
    staging = f"{root}/staging/step={step}"
    kept.unionByName(fresh).write.mode("overwrite").partitionBy("window_day").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day").parquet(f"{root}/indicators"))
    keys.unpersist()


def table_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write of the table at ``path`` has ended; one cut short leaves no success marker."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def stream_indicator_table(stream: DataFrame, listings: DataFrame, root: str, duration: str = C.WINDOW):
    """A feed stream kept as an always-current indicator table: each
    micro-batch is merged as an upsert (the first one builds the table), so
    late ticks update their window and the next one, and the table equals the
    batch indicator table over everything seen so far."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not table_finished(spark, f"{root}/indicators"):
            build(spark, batch, listings, root, duration)
        else:
            merge(spark, batch, listings, root, int(batch_id), duration)
    return stream.writeStream.foreachBatch(run)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return _read_indicators(spark, root).select(*INDICATOR_COLUMNS)


def by_arrival_day(feed: DataFrame, path: str) -> DataFrame:
    """``feed`` written once with one folder per UTC arrival day, so that the merge of a day reads that day only."""
    days = feed.withColumn("arrival_day", F.to_date("arrived_at"))
    days.write.partitionBy("arrival_day").parquet(path)
    return feed.sparkSession.read.schema(days.schema).parquet(path)


def merge_indicator_updates_job(spark: SparkSession, base: str) -> DataFrame:
    """Build from arrivals before the initial cutoff, then merge each later
    UTC arrival day in order; returns the final table."""
    session.prepare(spark)
    root = session.run_dir(spark, "indicator-table")
    feed = tables.market_feed(spark, base)
    listings = tables.listings(spark, base)
    cutoff = F.lit(INITIAL_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    build(spark, feed.where(F.col("arrived_at") < cutoff), listings, root)
    arrivals = by_arrival_day(feed.where(F.col("arrived_at") >= cutoff), f"{root}/arrivals")
    arrival_days = [r["arrival_day"] for r in arrivals.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    for step, day in enumerate(arrival_days):
        merge(spark, arrivals.where(F.col("arrival_day") == F.lit(day)).drop("arrival_day"), listings, root, step)
    return read_table(spark, root)
