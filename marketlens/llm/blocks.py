"""Corpus-wide statistics for the keys of each block of documents.

Documents are dealt into blocks of a bounded size.  A block asks about its
distinct keys (words, shingles, windows) once, however often they occur in it,
so a key that a third of all documents hold costs one entry a block.  Keys meet
in parts by range, and each part answers in the order of the question, so
answers need no keys of their own."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marketlens.llm.steps import remember
from marketlens.llm.text import as_bytes, give_back, slices
from marketlens.session import checkpointed, run_dir


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the files of shuffles that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which may be long after."""
    for _ in range(2):  # what the first round frees may hold on to more
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lost executors cost no recomputation."""
    free_shuffles(df.sparkSession)
    path = run_dir(df.sparkSession, name)
    remember(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder with its partitioning, which an adaptive plan would not pass on."""
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        kept = checkpointed(df)
        remember(kept._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
        return kept
    finally:
        conf.set(name, adaptive)


def packed(values: list[bytes | None]) -> pa.Array:
    """Compressed values; shuffles and caches are mostly texts and small numbers."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if x is None else pack(x) for x in values], pa.binary())


def unpacked(column: pa.ChunkedArray) -> list[bytes | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if x is None else unpack(x) for x in column.to_pylist()]


def in_blocks(df: DataFrame, block_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """``df`` with a ``block`` column and packed ``text``, each in one partition, and the number of blocks."""
    total = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = min(65_000, max(1, math.ceil(total / block_bytes)))
    rows = df.withColumn("block", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    schema = StructType([StructField("text", BinaryType()) if x.name == "text" else x for x in rows.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.set_column(batch.schema.get_field_index("text"), "text", packed(as_bytes(batch.column("text"))))

    return placed(rows.mapInArrow(pack, schema).repartition(n, "block")), n


def opened(table: pa.Table) -> pa.Table:
    """A block's documents with their texts as strings."""
    give_back()
    return table.set_column(table.schema.get_field_index("text"), "text", pa.array(unpacked(table["text"]), pa.binary()).cast(pa.string()))


def in_each(blocks: DataFrame, answers: list[DataFrame], use: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``use(documents of a block, answers to its first question, to its second, ...)`` for every block."""
    if not answers:
        return blocks.groupBy("block").applyInArrow(lambda table: use(opened(table)), schema)
    told = reduce(DataFrame.union, (x.select("block", "part", "answer", F.lit(i).alias("step")) for i, x in enumerate(answers)))
    steps = range(len(answers))

    def used(table: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("part")
        parts = [unpacked(told.filter(pc.equal(told["step"], i))["answer"]) for i in steps]
        return use(opened(table), *(np.frombuffer(b"".join(x), np.int64) for x in parts))

    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(used, schema)


def ask(blocks: DataFrame, parts: int, question: Callable[..., tuple[np.ndarray, np.ndarray]], how: str,
        narrow: bool = False, after: list[DataFrame] = (), least: int = 0) -> DataFrame:
    """Answers to each block's question.

    ``question`` gets a block's documents and the answers in ``after``.  It gives
    sorted distinct keys and a value for each; the answer is the sum, the sign of
    what it exceeds ``least`` by, or the minimum (``how``) of the key's values over all blocks.  "sum, then sign" gives
    the sum for the lower half of all keys and the sign for the upper one.  ``narrow`` sends 32
    bits a key besides those that choose its part, for statistics that bear a
    rare collision."""
    scale, low = np.uint64(parts), np.uint64((1 << 48) - 1)

    def asked(table: pa.Table, *told: np.ndarray) -> pa.Table:
        keys, vals = question(table, *told)
        place = (keys >> np.uint64(16)) * scale
        part = place >> np.uint64(48)
        if narrow:
            keys = ((place & low) >> np.uint64(16)).astype(np.uint32)
        starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
        spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(part)]))
        return pa.table({
            "part": pa.array(part[starts].astype(np.int64)),
            "block": pa.array([table["block"][0].as_py()] * len(spans), pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "vals": packed([vals[a:b].astype(np.int64).tobytes() for a, b in spans])})

    def answered(table: pa.Table) -> pa.Table:
        give_back()
        keys = [np.frombuffer(x, np.uint32 if narrow else np.uint64) for x in table["keys"].to_pylist()]
        ends = np.cumsum([len(x) for x in keys])
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        vals = np.frombuffer(b"".join(unpacked(table["vals"])), np.int64)[order]
        first = np.diff(keys[order], prepend=keys[order[:1]] + keys.dtype.type(1)) != 0
        stat = (np.minimum if how == "min" else np.add).reduceat(vals, np.flatnonzero(first))
        if how == "sign" or how == "sum, then sign" and table["part"][0].as_py() * 2 >= parts:
            stat = np.sign(stat - least)
        answer = np.empty(len(keys), np.int64)
        answer[order] = stat[np.cumsum(first) - 1]
        return pa.table({
            "part": table["part"], "block": table["block"],
            "answer": packed([x.tobytes() for x in np.split(answer, ends[:-1])]),
            "n_keys": pa.array([int((stat > 0).sum())] * len(ends), pa.int64()),
            "total": pa.array([int(stat.sum()) if how == "sum" else 0] * len(ends), pa.int64())})

    questions = in_each(blocks, list(after), asked, "part long, block long, keys binary, vals binary")
    answers = questions.groupBy("part").applyInArrow(answered, "part long, block long, answer binary, n_keys long, total long")
    return written(answers, "answers")
