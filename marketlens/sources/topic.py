"""The event topic: subscribe from the earliest offset, publish keyed by symbol.

Kafka needs the ``spark-sql-kafka`` package on the cluster's classpath; the
same projections work on any stream or table that carries the message text,
its offset and its arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "earliest", **extra) -> dict:
    """Options of a Kafka subscription from ``starting_offsets``."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets,
            "failOnDataLoss": "true"}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def topic_messages(df: DataFrame, value: str = "value", offset: str = "offset", arrived: str = "timestamp") -> DataFrame:
    """raw (message text, unchanged), seq (offset) and arrived_at; nothing is
    parsed, filtered or deduplicated."""
    return df.select(F.col(value).cast("string").alias("raw"), F.col(offset).cast("bigint").alias("seq"),
                     F.col(arrived).cast("timestamp").alias("arrived_at"))


def topic_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", **extra) -> DataFrame:
    """Subscribe to ``topic`` as a stream of (raw, seq, arrived_at)."""
    reader = spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, starting_offsets, **extra))
    return topic_messages(reader.load())


def keyed_messages(accepted: DataFrame, key: Column | None = None, value: str = "payload") -> DataFrame:
    """key (the symbol as UTF-8 text) and value (the message JSON as UTF-8),
    plus seq; the payload is published unchanged, extra keys included."""
    key = F.col("stock_symbol") if key is None else key
    return accepted.select("seq", key.cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def kafka_sink(messages: DataFrame, servers: str, topic: str) -> DataStreamWriter:
    """Publish (key, value) messages to a Kafka topic from a stream."""
    return (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))


def file_sink(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Publish a batch of (seq, key, value) messages as JSON-lines files.

    Range partitioning on (key, seq) keeps each key's messages together and in
    offset order while a key holding a large share of the messages is split
    over several files instead of one task."""
    messages.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq").write.mode(mode).json(path)


def topic_sink(accepted: DataFrame, fmt: str = "kafka", path: str | None = None, **options):
    """Publish accepted messages keyed by symbol.

    ``fmt="kafka"`` needs ``servers`` and ``topic`` options and returns a
    stream writer for a streaming input; ``fmt="json"`` writes a batch of
    (seq, key, value) JSON lines to ``path``."""
    messages = keyed_messages(accepted)
    if fmt == "kafka":
        return kafka_sink(messages, options["servers"], options["topic"])
    if fmt == "json":
        if path is None:
            raise ValueError("a json topic sink needs a path")
        file_sink(messages, path, options.get("mode", "overwrite"))
        return None
    raise ValueError(f"unsupported topic format {fmt!r}")
