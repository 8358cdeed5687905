"""Even shards that keep copies of a text together, by balanced label propagation.

Every document starts in a shard of its own accord, with shard counts at most
one apart.  Documents with equal texts are linked.  In each round they ask to
move to the shard where most of their neighbours are; moves that cancel out
between two shards are granted, and others as far as the shard has places that
no linked document holds.  Documents without links take what is left.  Work is
done on counts of a group's documents in a shard, of which even the largest
group has one for each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.blocks import written
from marketlens.sources.tables import read_table

#: Hash buckets in which rows are numbered side by side.
BUCKETS = 1024


def running(rows: DataFrame, within: list[str], key: str, amount: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over the rows before each one, in some fixed order ``within`` the given columns."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS))).withColumn("_amount", amount)
    sums = rows.groupBy(*within, "_bucket").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    own = Window.partitionBy(*within, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_own", F.coalesce(F.sum("_amount").over(own), F.lit(0)))
    return rows.join(sums, [*within, "_bucket"]).withColumn(name, F.col("_before") + F.col("_own")).drop("_bucket", "_amount", "_before", "_own")


def listed(values: list[int]) -> Column:
    return F.array(*(F.lit(x).cast("long") for x in values))


def propagated(labels: DataFrame, places: list[int], rounds: int) -> DataFrame:
    """``labels(text_key, shard, n)`` after linked documents have moved together; ``places`` are the shards' sizes."""
    shards = len(places)
    for _ in range(rounds):
        load = {x.shard: x.n for x in labels.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [places[s] - load.get(s, 0) for s in range(shards)]
        # Ties fall differently for each text, so that moves spread and can cancel out.
        rank = F.struct("n", F.xxhash64("text_key", "shard").alias("turn"), "shard")
        room = F.when(listed(free)[F.col("shard")] > 0, rank)
        best = labels.groupBy("text_key").agg(F.max(rank).alias("top"), F.max(room).alias("room"))
        full = listed(free)[F.col("top.shard")] <= 0
        goal = F.when(full & (F.col("room") > rank), F.col("room")).otherwise(F.col("top"))
        asks = written(labels.join(best, "text_key").withColumn("to", goal["shard"]).select("text_key", "shard", "n", "to"), "moves")
        flow = {(x.shard, x.to): x.n for x in asks.where("shard <> to").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        granted = {k: min(n, flow.get(k[::-1], 0)) for k, n in flow.items()}
        for (a, b), n in sorted(flow.items()):
            more = min(n - granted[a, b], free[b])
            granted[a, b] += more
            free[b] -= more
        if not any(granted.values()):
            break
        limit = listed([granted.get((a, b), 0) for a in range(shards) for b in range(shards)])
        moves = running(asks, ["shard", "to"], "text_key", F.col("n"), "before")
        moved = F.greatest(F.lit(0), F.least(F.col("n"), limit[(F.col("shard") * shards + F.col("to")).cast("int")] - F.col("before")))
        moves = moves.withColumn("moved", F.when(F.col("shard") == F.col("to"), 0).otherwise(moved))
        stay = moves.select("text_key", "shard", (F.col("n") - F.col("moved")).alias("n"))
        go = moves.select("text_key", F.col("to").alias("shard"), F.col("moved").alias("n"))
        labels = written(stay.union(go).where("n > 0").groupBy("text_key", "shard").agg(F.sum("n").alias("n")), "labels")
    return labels


def assign(docs: DataFrame, shards: int = 16, rounds: int = 10) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The law is ``rows``: shards' row counts are at most one apart.  ``slot`` numbers
    a shard's rows from 0.  ``size`` is the text's UTF-8 bytes plus one, and a null
    text counts as an empty one.  ``grown_shard`` is null, as this law deals all
    rows anew when shards are added.  Null or repeated ids are rows like others.
    Other columns are not read."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.md5(text.cast("binary")).alias("text_key"), F.monotonically_increasing_id().alias("row"))
    rows = written(rows, "rows")
    n = rows.count()
    places = [n // shards + (s < n % shards) for s in range(shards)]
    copies = rows.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(copies, "text_key", "left")
    linked, single = rows.where("copies is not null"), rows.where("copies is null")

    start = running(linked, [], "row", F.lit(1), "at").withColumn("shard", (F.col("at") % shards).cast("int"))
    labels = written(start.groupBy("text_key", "shard").agg(F.count("*").alias("n")), "labels")
    labels = propagated(labels, places, rounds)

    held = {x.shard: x.n for x in labels.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    ends = [sum(places[i] - held.get(i, 0) for i in range(s + 1)) for s in range(shards)]
    single = running(single, [], "row", F.lit(1), "at").withColumn("shard", F.size(F.filter(listed(ends), lambda x: x <= F.col("at"))))

    upto = Window.partitionBy("text_key").orderBy("shard")
    spans = labels.withColumn("end", F.sum("n").over(upto)).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("spans"))
    linked = running(linked, ["text_key"], "row", F.lit(1), "at").join(spans, "text_key")
    linked = linked.withColumn("shard", F.filter("spans", lambda x: x["end"] > F.col("at"))[0]["shard"])

    columns = ["doc_id", "size", "text_crc32", "row", "shard"]
    dealt = written(linked.select(columns).union(single.select(columns)), "dealt")
    return running(dealt, ["shard"], "row", F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, for training runs that read shards side by side."""
    return assign(read_table(spark, base, "documents"))
