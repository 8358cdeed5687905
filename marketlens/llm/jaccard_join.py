"""Groups of documents whose shingle sets overlap, by a size-aware join.

Two sets link when their intersection makes up ``threshold`` percent of their
union, so each holds all but a few of the other's shingles.  Small sets link by
a shared subset: each lists its subsets without those few.  Large sets link by
inverted lists: each posts only its rarest shingles, one more than it may miss,
and the sets that meet there are compared by scanning the lists of all their
shared shingles.  The boundary is the size up to which listing subsets costs
less than posting.  Only links that connect groups leave a task, so a group of
near copies never becomes a list of all its pairs."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import ask, in_blocks, in_each, written
from marketlens.llm.graph import components
from marketlens.llm.text import WordKeys, as_bytes, mix, window_keys
from marketlens.sources.tables import read_table

LAST_ID = np.iinfo(np.int64).max


def may_miss(n: int, threshold: int) -> int:
    """How many of its ``n`` shingles a set may miss in one that it links with."""
    return n * (100 - threshold) // 100


def boundary(list_length: float, threshold: int) -> int:
    """The largest set size whose subsets cost less than its postings, their lists and its own shipment."""
    size = 1
    while True:
        missing = may_miss(size + 1, threshold)
        if sum(comb(size + 1, k) for k in range(missing + 1)) > (missing + 1) * (1 + list_length) + size + 1:
            return size
        size += 1


class Sets:
    """The shingle sets of a block's documents; of equal sets the smallest document's is the one to compare."""

    def __init__(self, table: pa.Table, shingle: int):
        known, self.sets = WordKeys(), []
        for text in as_bytes(table["text"]):
            words = known.of((text or b"").split())
            self.sets.append(np.unique(window_keys(words, min(shingle, len(words)))) if len(words) else words)
        self.marks = [int(mix(x, x[:1] * 0).sum()) for x in self.sets]
        ids, first = table["doc_id"].fill_null(LAST_ID).to_numpy(), {}
        for row in np.argsort(ids, kind="stable").tolist():
            first.setdefault(self.marks[row], row)
        self.compared = [row for mark, row in first.items() if len(self.sets[row])]
        self.shingles = np.concatenate([np.empty(0, np.uint64), *(self.sets[row] for row in self.compared)])


def prepared(docs: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Per document its set's size and mark, and for one of each distinct set its subsets or rare and shared shingles."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    blocks, n = in_blocks(docs.select("doc_id", lower.alias("text")))

    def shingles(table: pa.Table):
        return np.unique(Sets(table, shingle).shingles, return_counts=True)

    holders = ask(blocks, n, shingles, "sum", narrow=True)
    whole = holders.groupBy("part").agg(F.first("n_keys").alias("n_keys"), F.first("total").alias("total")).agg(F.sum("total") / F.sum("n_keys")).first()
    small = boundary(whole[0] or 1.0, threshold)

    def described(table: pa.Table, told: np.ndarray) -> pa.Table:
        block = Sets(table, shingle)
        held = told[np.unique(block.shingles, return_inverse=True)[1]]
        subsets, rare, shared = ([None] * table.num_rows for _ in range(3))
        at = 0
        for row in block.compared:
            own = block.sets[row]
            size, df = len(own), held[at : at + len(own)]
            at += size
            missing = may_miss(size, threshold)
            if size <= small:
                keys = mix(own, own[:1] * 0 + np.uint64(2))
                whole = keys.sum(keepdims=True)
                subsets[row] = [{"key": (whole - keys[list(gone)].sum(keepdims=True)).view(np.int64)[0], "size": size - k}
                                for k in range(missing + 1) for gone in combinations(range(size), k)]
            if size * 100 >= threshold * (small + 1):
                posted = np.lexsort((own, df))[: missing + 1]
                posted = posted[df[posted] > 1]
                if len(posted):
                    rare[row], shared[row] = own[posted].view(np.int64), own[df > 1].view(np.int64)
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": pa.array([len(x) for x in block.sets], pa.int64()),
            "mark": pa.array(np.array(block.marks, np.uint64).view(np.int64)),
            "subsets": pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("size", pa.int64())]))),
            "rare": pa.array(rare, pa.list_(pa.int64())), "shared": pa.array(shared, pa.list_(pa.int64()))})

    return written(in_each(blocks, [holders], described, "doc_id long, n_shingles long, mark long, "
                           "subsets array<struct<key:long,size:long>>, rare array<long>, shared array<long>"), "sets")


def linked(table: pa.Table, threshold: int) -> pa.Table:
    """Links that connect the sets of one tile: its first side's with all, by scanning inverted lists."""
    ids, sizes, side = (table[c].to_numpy() for c in ("mark", "n_shingles", "side"))
    lists = table["shared"].combine_chunks()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    _, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), np.diff(ends))
    order = np.argsort(token, kind="stable")
    posted, begins = owner[order], np.concatenate(([0], np.cumsum(np.bincount(token))))
    group = np.arange(len(ids))
    edges = []
    both = len(set(side.tolist())) > 1
    for x in np.flatnonzero(side == side.min()).tolist():
        own = token[ends[x] : ends[x + 1]]
        length = begins[own + 1] - begins[own]
        at = np.repeat(begins[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        common = np.bincount(posted[at], minlength=len(ids))
        near = (100 * common >= threshold * (sizes[x] + sizes - common)) & (group != group[x])
        if both:
            near &= side != side[x]
        for y in np.flatnonzero(near).tolist():
            if group[y] != group[x]:
                edges.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    a, b = zip(*edges) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_groups(docs: DataFrame, shingle: int = 4, threshold: int = 85, tile: int = 4_000_000) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    A document's set holds its runs of ``shingle`` words, with A-Z in lower
    case, or all its words as one where it has fewer.  ``component_id`` is the
    smallest ``doc_id`` that links lead to, itself included.  An empty or null
    text has an empty set and links with nothing.  Rows with a null ``doc_id``
    join their group without naming it; rows that share one are compared each by
    its own text.  Groups of more than ``tile`` shingles are compared tile by
    tile.  Other columns are not read."""
    sets = prepared(docs, shingle, threshold)
    classes = sets.where("n_shingles > 0").groupBy("mark").agg(F.min("doc_id").alias("first"))
    # Sets are linked by their marks, as a document's id may be null or shared.
    distinct = sets.where("subsets is not null or rare is not null").dropDuplicates(["mark"])
    distinct = written(distinct.select("mark", "n_shingles", "subsets", "rare", "shared"), "distinct")

    subsets = distinct.select("mark", "n_shingles", F.inline("subsets"))
    centre = subsets.groupBy("key", "size").agg(F.min(F.struct("n_shingles", "mark")).alias("low"), F.count("*").alias("n")).where("n > 1")
    small = subsets.join(centre, ["key", "size"]).where(f"mark <> low.mark and 100 * size >= {threshold} * (n_shingles + low.n_shingles - size)")

    posted = distinct.select("mark", F.explode("rare").alias("token"))
    meeting = posted.groupBy("token").agg(F.min("mark").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(posted.join(meeting, "token").select(F.col("mark").alias("a"), "b").distinct()).withColumnRenamed("node", "mark")
    members = distinct.select("mark", "n_shingles", "shared").join(groups, "mark")
    tiles = groups.join(distinct.select("mark", F.size("shared").alias("n")), "mark")
    tiles = tiles.groupBy("component").agg(F.ceil(F.sum("n") / tile).alias("tiles"))
    own, other = F.col("side"), F.col("other")
    dealt = (members.join(tiles, "component").withColumn("side", F.pmod(F.xxhash64("mark"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("component", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "side", "mark", "n_shingles", "shared"))
    large = dealt.groupBy("component", "i", "j").applyInArrow(lambda table: linked(table, threshold), "a long, b long")

    found = components(small.select(F.col("mark").alias("a"), F.col("low.mark").alias("b")).union(large)).withColumnRenamed("node", "mark")
    named = found.join(classes, "mark").groupBy("component").agg(F.min("first").alias("name"))
    classes = classes.join(found.join(named, "component"), "mark", "left").select("mark", F.coalesce("name", "first").alias("group"))
    own_set = sets.select("doc_id", "n_shingles", "mark").join(classes, "mark", "left")
    return own_set.select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_groups(read_table(spark, base, "documents"))
