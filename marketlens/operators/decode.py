"""Decoding of parsed feed messages into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions import json as J
from marketlens.functions.time import epoch_to_ts
from marketlens.operators.validation import OBJ

_GETTERS = {"string": J.as_string, "double": J.as_double, "bigint": J.as_long}


def decoded_columns(obj: Column, fields=C.DECODED_FIELDS) -> list[Column]:
    """Typed member columns: strings from JSON strings, doubles from JSON
    numbers (NaN kept), bigints from JSON integers; NULL otherwise."""
    return [_GETTERS[kind](J.member(obj, name)).alias(name) for name, kind in fields]


def decode_events(parsed: DataFrame, keep=("seq",), fields=C.DECODED_FIELDS) -> DataFrame:
    """One wide typed record per parsed message object (``_obj`` not NULL)."""
    obj = F.col(OBJ)
    return parsed.where(obj.isNotNull()).select(*keep, *decoded_columns(obj, fields))


def kind(obj: Column) -> Column:
    """Record kind: ``tick`` without a ``data_type`` key, else the key's string
    content unchanged, NULL for a null or non-string value."""
    return F.when(~J.has(obj, "data_type"), F.lit(C.TICK)).otherwise(J.as_string(J.member(obj, "data_type")))


def event_ts(obj: Column) -> Column:
    """Event time from a numeric ``timestamp`` member (epoch seconds, rounded to
    the microsecond); NULL for strings, null, absent or out-of-range values."""
    return epoch_to_ts(J.as_double(J.member(obj, "timestamp")))


def event_time(df: DataFrame, col: str = "timestamp", out: str = "ts") -> DataFrame:
    """Add ``out``, the UTC timestamp of epoch-seconds column ``col``."""
    return df.withColumn(out, epoch_to_ts(F.col(col)))


def classify_events(parsed: DataFrame) -> DataFrame:
    """Parsed message objects with their record ``kind``."""
    return parsed.where(F.col(OBJ).isNotNull()).withColumn("kind", kind(F.col(OBJ)))


def flatten_window(df: DataFrame, window_col: str = "window", keep=("stock_symbol",)) -> DataFrame:
    """Turn a ``window`` struct into ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != window_col and c not in keep]
    return df.select(F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end"),
                     *keep, *rest)
