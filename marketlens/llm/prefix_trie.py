"""A trie of conversations by their turns, to find shared beginnings.

Training on a beginning once instead of once a conversation saves tokens; each
node tells how many.  The trie is a burst trie.  All conversations start in one
container, under the root.  A container with too many different conversations
bursts: its head becomes a node of its own, and its conversations go to a
container for each next turn.  What is left is small; each container is sorted
and swept into nodes in one task.  Copies of a conversation are first joined into
a few entries, so one that a third of all rows repeat is no load on that task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.steps import Steps

#: Bytes that name a turn in a path.
ID = 16
#: Bytes of joined ids in one entry; more copies of a conversation make several entries.
MOST_NAMES = 1 << 14

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class Node:
    """A node while its subtree is swept."""

    __slots__ = ("depth", "parent", "size", "first", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, depth: int, parent: Node | None, size: int):
        self.depth, self.parent, self.size = depth, parent, size
        self.first, self.convs, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, None

    def join(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs

    def close(self) -> None:
        """Tell the parent what the finished subtree holds."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.size
        if self.parent:
            self.parent.join(self.first, self.convs)
            self.parent.children += 1
            self.parent.leaves += self.leaves
            self.parent.saved += self.saved

    def end(self, names: bytes) -> None:
        """Add conversations that end here, named in ascending order."""
        if self.ends is None:
            self.ends = hashlib.sha256(names)
        else:
            self.ends.update(b"," + names)

    def digest(self) -> str:
        return (self.ends or hashlib.sha256()).hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common."""
    n = min(len(a), len(b)) // ID
    return next((i for i in range(n) if a[i * ID : i * ID + ID] != b[i * ID : i * ID + ID]), n)


def sweep(entries: Iterator[tuple[bytes, list[int], int, int, bytes]], top: int) -> list[Node]:
    """Nodes of a container, from its head at depth ``top`` down, from its sorted ``(path, sizes, first, convs, names)``."""
    done, open_nodes, before = [], [], b""

    def close_below(depth: int) -> None:
        while open_nodes and open_nodes[-1].depth > depth:
            done.append(open_nodes.pop())
            done[-1].close()

    for path, sizes, first, convs, names in entries:
        close_below(shared_turns(before, path))
        for depth in range(open_nodes[-1].depth + 1 if open_nodes else top, len(path) // ID + 1):
            open_nodes.append(Node(depth, open_nodes[-1] if open_nodes else None, sizes[depth - 1] if depth else 0))
        open_nodes[-1].join(first, convs)
        open_nodes[-1].end(names)
        before = path
    close_below(-1)
    return done


def head(depth: Column | str) -> Column:
    """The first ``depth`` turns of ``path``."""
    return F.substring(F.col("path"), F.lit(1), F.col(depth) * ID if isinstance(depth, str) else depth * ID)


def by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for all neighbouring rows with equal paths."""
    schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("first", pa.int64()), ("convs", pa.int64()), ("names", pa.binary())])
    path, sizes, names, room = None, None, [], 0
    for batch in batches:
        out: list[tuple] = []
        for own, size, conv in zip(batch.column("path").to_pylist(), batch.column("sizes").to_pylist(), batch.column("conv_id").to_pylist()):
            if own != path or room <= 0:
                if names:
                    out.append((path, sizes, names[0], len(names), ",".join(map(str, names)).encode()))
                path, sizes, names, room = own, size, [], MOST_NAMES
            names.append(conv)
            room -= 20
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out) if out else [[]] * 5, schema)], schema=schema)
    if names:
        last = (path, sizes, names[0], len(names), ",".join(map(str, names)).encode())
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(last, schema)], schema=schema)


def by_container(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose sorted entries follow each other.

    ``above`` names the burst node over a container's head.  Where conversations
    end at a burst node itself, a row without ``depth`` brings their digest."""
    schema = pa.schema([*[(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in NODE.split(", ")], ("above", pa.binary())])

    def entries() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(x).to_pylist() for x in ("path", "sizes", "first", "convs", "names", "top", "parent", "ended")))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    out: list[tuple] = []
    for _, container in groupby(entries(), lambda x: (x[0][: x[5] * ID], x[5], x[7])):
        one = next(container)
        path, top, parent, ended = one[0], *one[5:]
        nodes = sweep((x[:5] for x in chain([one], container)), top)
        if ended:
            out.append((*[None] * 7, nodes[-1].digest(), path))
        else:
            out += [(x.first, x.depth, x.parent.first if x.parent else parent, x.convs, x.children, x.leaves, x.saved, x.digest(),
                     None if x.parent or not top else path[: (top - 1) * ID]) for x in nodes]
        if len(out) > 10_000:
            yield table(out)
            out = []
    if out:
        yield table(out)


def prefix_nodes(convs: DataFrame, most: int = 1000) -> DataFrame:
    """The trie's nodes: one for each different beginning of ``convs(conv_id, turns array<struct<role, text>>)``.

    Returns ``conv_id`` (the smallest of the conversations that begin so),
    ``depth`` (turns), ``parent_conv_id`` (that of the beginning without its last
    turn; null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree, the node included), ``saved_tokens`` (over the subtree, each
    node's ``n_convs`` - 1 times the code points of its last text) and
    ``ends_sha256`` (of the comma-joined ids, ascending, of the conversations that
    end there).

    A null role or text counts as empty, null turns as none.  Repeated rows count
    each time; rows without a ``conv_id`` are left out, as nothing could name them.
    Without conversations there are no nodes.  Other columns are not read.  Turns
    are told apart by an MD5 of role and text.  ``most`` is the number of
    entries above which a container bursts; one round of bursting handles
    all containers of a depth.  A conversation's turn ids, 16 bytes each, must fit
    one row, as its turns do."""
    spark = convs.sparkSession
    turns = F.coalesce("turns", F.array().cast(convs.schema["turns"].dataType))
    text = lambda x: F.coalesce(x, F.lit(""))
    name = lambda x: F.md5(F.concat(F.length(text(x["role"])).cast("string"), F.lit(":"), text(x["role"]), text(x["text"])))
    tables = Steps(spark, "trie")
    paths = tables.write(convs.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, name), "")).alias("path"),
        F.transform(turns, lambda x: F.length(text(x["text"]))).alias("sizes")))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    entries = tables.write(
        ordered.mapInArrow(by_path, "path binary, sizes array<int>, first long, convs long, names binary")
        .withColumns({"top": F.lit(0), "parent": F.lit(None).cast("long"), "ended": F.lit(False)}))

    burst: list[DataFrame] = []
    while True:
        at = len(burst)
        live = entries.where((F.col("top") == at) & ~F.col("ended"))
        heads = Steps(spark, "trie-heads").write(
            live.groupBy(head(F.lit(at)).alias("path")).agg(
                F.count("*").alias("entries"), F.min("first").alias("conv_id"), F.sum("convs").alias("n_convs"), F.first("parent").alias("parent_conv_id"),
                F.first(F.get("sizes", F.lit(at - 1)) if at else F.lit(0)).alias("size"))
            .where(F.col("entries") > most).drop("entries"))
        if heads.isEmpty():
            break
        burst.append(heads.withColumn("depth", F.lit(at)))
        over = heads.select(F.col("path").alias("head"), F.col("conv_id").alias("over"))
        here = (F.col("top") == at) & ~F.col("ended") & (head(F.lit(at)) == F.col("head"))
        ends = F.octet_length("path") == at * ID
        moves = F.col("head").isNotNull() & ~ends
        entries = entries.join(over, here, "left").withColumns({
            "top": F.when(moves, at + 1).otherwise(F.col("top")), "parent": F.when(moves, F.col("over")).otherwise(F.col("parent")),
            "ended": F.col("ended") | (F.col("head").isNotNull() & ends)}).drop("head", "over")

    containers = entries.withColumn("container", F.xxhash64(head("top"), "top", "ended"))
    swept = containers.repartition("container").sortWithinPartitions("container", "path", "first").mapInArrow(by_container, f"{NODE}, above binary")
    columns = [x.split()[0] for x in NODE.split(", ")]
    if not burst:
        return swept.select(columns)
    nodes = tables.write(swept)

    # A burst node's subtree: the containers under it, and the burst nodes from it down.
    upper = reduce(DataFrame.union, burst)
    parts = nodes.where("above is not null").select(
        F.col("above").alias("path"), F.col("depth").isNotNull().cast("long").alias("children"), F.coalesce("n_leaves", F.lit(0)).alias("leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved"), F.when(F.col("depth").isNull(), F.col("ends_sha256")).alias("ends"))
    own = upper.select("path", F.lit(0).alias("children"), F.lit(0).alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.lit(None).cast("string").alias("ends"))
    as_child = upper.where("depth > 0").select(
        head(F.col("depth") - 1).alias("path"), F.lit(1).alias("children"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"), F.lit(None).cast("string").alias("ends"))
    total = parts.union(own).union(as_child).groupBy("path").agg(*(F.sum(x).alias(x) for x in ("children", "leaves", "saved")), F.max("ends").alias("ends"))
    total = total.withColumn("leaves", F.when(F.col("children") == 0, 1).otherwise(F.col("leaves")))  # only copies of one conversation
    under = total.select(F.explode(F.sequence(F.lit(0), (F.octet_length("path") / ID).cast("int"))).alias("up"), "path", "leaves", "saved").groupBy(
        head("up").alias("path")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    tops = upper.join(total.select("path", "children", "ends"), "path").join(under, "path").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    return nodes.where("depth is not null").select(columns).union(tops.select(columns))
