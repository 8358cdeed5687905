"""From raw documents to training tokens, one written stage after the other."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import written
from marketlens.llm.byte_bpe import encode_texts
from marketlens.llm.decontamination import find_items
from marketlens.llm.jaccard_join import near_groups
from marketlens.llm.quality_rules import judge, without_lines
from marketlens.llm.steps import Steps, Workspace
from marketlens.llm.substring_dedup import remove_repeats
from marketlens.sources.tables import read_table


#: What the last stage wrote for itself.
left_over = Workspace()


def stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``function`` as a stage, which deletes what the stage before wrote for itself, unless ``docs`` still reads it."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        global left_over
        if not left_over.read_by(docs):
            left_over.clear(spark)
        with Workspace() as own:
            result = function(spark, docs, sf_dir)
        own.paths += left_over.paths
        left_over = own
        return result

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, written with a unique number in ``row``, as a ``doc_id`` may be null or repeat.

    ``doc`` keeps the columns of ``docs`` apart from those that stages add."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def by_row(rows: DataFrame) -> DataFrame:
    """The documents with their numbers as ``doc_id``, for operators that name documents by it."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")


def with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The documents of ``rows`` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in rows.schema["doc"].dataType.names])


@stage
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    rows = numbered(docs)
    kept = judge(by_row(rows)).where("kept").select(F.col("doc_id").alias("row"), "boilerplate")
    text = F.when(F.size("boilerplate") > 0, without_lines(F.col("doc.text"), F.col("boilerplate"))).otherwise(F.col("doc.text"))
    return with_text(rows.join(kept, "row"), text)


@stage
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, which share 80 % of their runs of 5 words.

    The first has the smallest ``doc_id``; null ones come last."""
    rows = numbered(docs)
    groups = near_groups(by_row(rows), shingle=5, threshold=80).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc.doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


@stage
def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go.

    Documents are in the order of ``doc_id``, null ones last."""
    rows = numbered(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")))
    texts = remove_repeats(by_row(rows)).where("n_words > n_removed").select(
        F.col("doc_id").alias("row"), F.when(F.col("n_removed") > 0, F.col("kept_text")).alias("kept_text"))
    return with_text(rows.join(texts, "row"), F.coalesce("kept_text", "doc.text"))


@stage
def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no 10 consecutive words of a benchmark item.

    Shorter items, such as one-word answers, are ordinary wording and drop nothing."""
    rows = numbered(docs)
    found = find_items(by_row(rows), read_table(spark, sf_dir, "benchmark"), window=10, least=10).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


@stage
def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages in turn on ``documents``, each written to the shared folder and read by the next."""
    tables = Steps(spark, "stage")
    return reduce(lambda docs, named: tables.write(named[1](spark, docs, sf_dir)), STAGES, read_table(spark, sf_dir, "documents"))
