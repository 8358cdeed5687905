"""Rejected feed messages whose symbol or type is only misspelt.

Texts are alike when they are equal after full-width characters become ASCII,
outer spaces go and the case of A-Z is ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions import json as J
from marketlens.operators import validation as V
from marketlens.operators.decode import event_ts, kind

ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain(text: Column) -> Column:
    """What alike texts have in common."""
    return F.translate(F.trim(F.translate(text, FULL_WIDTH, ASCII)), LETTERS, LETTERS.lower())


def mend(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Each message of ``feed(seq, payload)`` that the intake rules reject, judged again after mending.

    A ``stock_symbol`` that isn't listed becomes the one listed symbol alike to it; with
    none or several it stays.  A ``data_type`` becomes the known type alike to it, and
    one that is null or alike to 'tick' goes.  Returns ``seq, error, new_error,
    stock_symbol, data_type, ts, payload``: the last four are those of the mended
    message, and null where it is rejected again, but for ``payload``, which is then the
    original.  A ``seq`` that repeats is one message."""
    obj = F.col(V.OBJ)
    rejected = V.distinct_seq(V.validate(feed, listings).where(F.col("error").isNotNull()).select("seq", "payload", "error"))
    parsed = V.parse_payload(rejected).withColumns({"symbol": V.symbol_text(obj), "type": V.data_type_text(obj)})

    alike = listings.groupBy(plain(F.col("symbol")).alias("alike")).agg(F.min("symbol").alias("only"), F.count("*").alias("n")).where("n = 1").drop("n")
    listed = V.with_listing(parsed, listings, F.col("symbol")).withColumn("alike", plain(F.col("symbol"))).join(alike, "alike", "left")
    symbol = F.when(F.col("_listed"), F.col("symbol")).otherwise(F.coalesce("only", "symbol"))
    near_type = plain(F.col("type"))
    known = F.coalesce(*[F.when(near_type == name, F.lit(name)) for name in C.KNOWN_DATA_TYPES], F.col("type"))
    gone = J.has(obj, "data_type") & (F.is_variant_null(J.member(obj, "data_type")) | F.coalesce(near_type == C.TICK, F.lit(False)))

    told = listed.withColumns({"new_symbol": symbol, "new_type": F.when(~gone, known), "found": F.col("_listed") | F.col("only").isNotNull()})
    changed = {"stock_symbol": F.col("new_symbol"), "data_type": F.col("new_type")}
    kept = F.map_filter(obj, lambda k, _: ~k.isin(*changed) | ((k == "stock_symbol") & F.col("new_symbol").isNull())
                        | ((k == "data_type") & F.col("new_type").isNull() & ~gone))
    new = [F.when(value.isNotNull(), F.create_map(F.lit(name), value.cast("variant"))).otherwise(F.map_filter(kept, lambda k, _: F.lit(False))) for name, value in changed.items()]
    mended = J.fence(told.select("seq", "error", "payload", "found", F.map_concat(kept, *new).alias("mended"), "new_type", "new_symbol"))

    again = V.validation_error(F.col("mended"), F.coalesce("found", F.lit(False)), data_type=F.col("new_type"))
    good = F.col("new_error").isNull()
    return J.fence(mended.withColumn("new_error", again)).select(
        "seq", "error", "new_error", F.when(good, F.col("new_symbol")).alias("stock_symbol"), F.when(good, kind(F.col("mended"))).alias("data_type"),
        F.when(good, event_ts(F.col("mended"))).alias("ts"), F.when(good, F.to_json("mended")).otherwise(F.col("payload")).alias("payload"))
