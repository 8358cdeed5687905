"""Quality rules that remove a host's boilerplate lines and reject what is then nearly empty.

A line is boilerplate when a share of its host's documents hold it.  Exact
copies of a text count as one document, so a copied text isn't taken for a
template."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import written
from marketlens.llm.text import WordKeys, as_bytes, covered, slices, window_keys
from marketlens.sources.tables import read_table

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def repeated(keys: np.ndarray, window: int) -> int:
    """Words in runs of ``window`` words that occur twice or more."""
    runs = window_keys(keys, window)
    if not len(runs):
        return 0
    _, index, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[index] > 1)
    return int(covered(starts, starts + window, len(keys)).sum())


def measures(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, host, text)`` with word, symbol and repetition counts and a hash of each text."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordKeys()
        for batch in slices(batches, "text"):
            rows = []
            for text in as_bytes(batch.column("text")):
                text = text or b""
                keys = known.of(text.split())
                lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
                points = len(text) - sum(map(text.count, SPACES_EACH)) - int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80))
                rows.append((len(keys), points, sum(map(text.count, SYMBOLS_EACH)), len(lines) - len(set(lines)), repeated(keys, 5),
                             xxhash.xxh3_64_intdigest(text) >> 1))
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_key")
            counts = np.array(rows, np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "host": batch.column("host"), "text": batch.column("text"),
                                              **{name: pa.array(counts[:, i]) for i, name in enumerate(names)}})

    return docs.mapInArrow(measured, "doc_id long, host string, text string, n_words long, word_chars long, n_symbols long, "
                           "n_dup_lines long, n_repeat_words long, text_key long")


SPACES_EACH, SYMBOLS_EACH = ([bytes([b]) for b in x] for x in (SPACES, SYMBOLS))


def line_key(line: Column) -> Column:
    """Hash of a line without its case and extra white space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")))


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, "[ \\t-\\r]+"), ""))


def judge(docs: DataFrame, host: str = "source", share: float = 0.1, least: int = 5, left: float = 0.2) -> DataFrame:
    """Per row of ``docs(doc_id, text, host)``: ``doc_id``, counts, ``base_failed``, ``n_removed``, ``kept`` and ``boilerplate``.

    ``boilerplate`` has the keys of the document's lines that at least ``least``
    documents of its host with different texts, and ``share`` of them, hold;
    ``n_removed`` counts the words in them.  A document fails the base rules with under 10 words, or over
    20 % of words in repeated runs of 5.  It is kept if it passes them and
    ``left`` of its words stay.  A null text has no words; rows with a null host
    form one host; repeated rows are judged alike.  Other columns are not read."""
    rows = measures(docs.select("doc_id", F.col(host).cast("string").alias("host"), "text"))
    lines = F.expr("filter(transform(split(text, '\\n'), x -> struct(x as line)), x -> x.line rlike '[^ \\t-\\r]')")
    keyed = F.transform(lines, lambda x: F.struct(line_key(x["line"]).alias("key"), word_count(x["line"]).alias("n")))
    told = written(rows.withColumn("lines", keyed).drop("text").withColumn("row", F.monotonically_increasing_id()), "measures")

    hosts = told.groupBy("host").agg(F.countDistinct("text_key").alias("of"))
    held = told.select("host", "text_key", F.explode(F.array_distinct("lines.key")).alias("key"))
    common = held.groupBy("host", "key").agg(F.countDistinct("text_key").alias("docs")).where(F.col("docs") >= least)
    common = common.alias("c").join(hosts.alias("h"), F.expr("c.host <=> h.host")).where(F.col("docs") >= share * F.col("of")).select("c.host", "key")
    gone = (told.select("row", "host", F.inline("lines")).alias("l").join(common.alias("c"), F.expr("l.key = c.key and l.host <=> c.host"))
            .groupBy("row").agg(F.sum("n").alias("n_removed"), F.collect_set("l.key").alias("boilerplate")))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    removed = F.coalesce("n_removed", F.lit(0).cast("long"))
    return told.drop("lines").join(gone, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), removed.alias("n_removed"),
        (~failed & (F.col("n_words") - removed >= left * F.col("n_words"))).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<long>")).alias("boilerplate"))


def without_lines(text: Column, keys: Column) -> Column:
    """``text`` without the lines whose keys are in ``keys``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(keys, line_key(line))), "\n")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold enough text of their own, with the counts behind the verdict."""
    return judge(read_table(spark, base, "documents")).drop("boilerplate")
