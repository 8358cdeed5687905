"""Batch readers for the system's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listings", "market_feed", "signal_log", "cache_writes", "indicator_requests")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str = "seq") -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than cores.

    A table stored as one unsplittable file would otherwise parse its JSON in
    a single task.  Rows are hash-partitioned on ``key`` (deterministic, so a
    retried task sees the same rows, and copies sharing a key meet in one
    partition).  A scan that already has enough splits (the normal case for a
    large table) is returned unchanged, so no shuffle is added."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def market_feed(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "market_feed").select("seq", "arrived_at", "payload"))


def listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


def signal_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "signal_log")


def cache_writes(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "cache_writes"))


def indicator_requests(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "indicator_requests"))
