"""Intake validation of feed messages.

Every check reads top-level key presence of the parsed message; values are not
checked, so ``"high": null`` passes.  The first failing check gives the error,
in this order: not one JSON object, no ``timestamp`` key, missing or unlisted
``stock_symbol``, unknown ``data_type``, a required key missing for the record
kind.  The allowlist is a table of symbols joined by broadcast once its size is
checked, so the feed itself is never shuffled for validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions import json as J
from marketlens.session import broadcast_if_small

OBJ = "_obj"


def parse_payload(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the parsed message (``map<string, variant>`` or NULL) as ``_obj``."""
    return J.with_object(feed, F.col(payload_col), OBJ)


def symbol_text(obj: Column) -> Column:
    """The ``stock_symbol`` member when it is a JSON string, else NULL."""
    return J.as_string(J.member(obj, "stock_symbol"))


def data_type_text(obj: Column) -> Column:
    return J.as_string(J.member(obj, "data_type"))


def with_listing(df: DataFrame, listings: DataFrame, symbol: Column, out: str = "_listed",
                 max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add boolean ``out``: the symbol equals a listed symbol exactly (no trimming
    or case folding).  ``listings`` holds one row per symbol; it is broadcast
    when it has at most ``max_broadcast_rows`` rows, else joined by shuffle."""
    allow = listings.select(F.col("symbol").alias("_allow_symbol")).where(F.col("_allow_symbol").isNotNull())
    allow = broadcast_if_small(allow, max_broadcast_rows)
    keyed = df.withColumn("_sym_key", symbol)
    joined = keyed.join(allow, keyed["_sym_key"] == allow["_allow_symbol"], "left")
    return joined.withColumn(out, F.col("_allow_symbol").isNotNull()).drop("_sym_key", "_allow_symbol")


def missing_timestamp(obj: Column) -> Column:
    """True when the object has no ``timestamp`` key; NULL when not an object."""
    return F.when(obj.isNotNull(), ~J.has(obj, "timestamp"))


def data_type_ok(obj: Column) -> Column:
    """True for a tick (no ``data_type`` key) or a known kind given as a string."""
    dt = data_type_text(obj)
    return F.when(obj.isNotNull(), ~J.has(obj, "data_type") | F.coalesce(dt.isin(list(C.KNOWN_DATA_TYPES)), F.lit(False)))


def first_missing(obj: Column, fields) -> Column:
    """Name of the first key in ``fields`` absent from the object, else NULL."""
    return F.coalesce(*[F.when(~J.has(obj, f), F.lit(f)) for f in fields])


def missing_for_type(obj: Column, data_type: Column) -> Column:
    """First required key missing for a known ``data_type``; NULL otherwise."""
    expr = None
    for kind, fields in C.REQUIRED_BY_TYPE.items():
        cond = data_type == F.lit(kind)
        expr = F.when(cond, first_missing(obj, fields)) if expr is None else expr.when(cond, first_missing(obj, fields))
    return expr


def missing_tick_field(obj: Column) -> Column:
    """First missing price or volume key of a tick (no ``data_type`` key)."""
    return F.when(~J.has(obj, "data_type"), first_missing(obj, C.REQUIRED_TICK_FIELDS))


def validation_error(obj: Column, listed: Column, economic_optional: bool = False,
                     data_type: Column | None = None) -> Column:
    """The first failing check's message, or NULL for an accepted message.

    With ``economic_optional`` an ``economic_indicator`` record whose
    ``stock_symbol`` is absent or null skips the symbol check; a present,
    non-null symbol must still be listed.  ``data_type`` may pass a column
    already holding ``data_type_text(obj)``."""
    dt = data_type_text(obj) if data_type is None else data_type
    has_type = J.has(obj, "data_type")
    symbol_ok = listed
    if economic_optional:
        sym = J.member(obj, "stock_symbol")
        no_symbol = sym.isNull() | F.is_variant_null(sym)
        symbol_ok = listed | (F.coalesce(dt == F.lit(C.ECONOMIC_INDICATOR), F.lit(False)) & no_symbol)
    typed_missing = missing_for_type(obj, dt)
    tick_missing = first_missing(obj, C.REQUIRED_TICK_FIELDS)
    return (
        F.when(obj.isNull(), F.lit(C.MSG_NOT_OBJECT))
        .when(~J.has(obj, "timestamp"), F.lit(C.MSG_MISSING_TIMESTAMP))
        .when(~symbol_ok, F.lit(C.MSG_BAD_SYMBOL))
        .when(has_type & ~F.coalesce(dt.isin(list(C.KNOWN_DATA_TYPES)), F.lit(False)), F.lit(C.MSG_UNKNOWN_TYPE))
        .when(has_type & typed_missing.isNotNull(),
              F.concat(F.lit(C.MSG_MISSING_PREFIX), typed_missing, F.lit(" for "), dt))
        .when(~has_type & tick_missing.isNotNull(), F.concat(F.lit(C.MSG_MISSING_PREFIX), tick_missing))
    )


def is_accepted(obj: Column, listed: Column, data_type: Column, economic_optional: bool = False) -> Column:
    """True exactly when ``validation_error`` is NULL, as a plain boolean
    chain (cheaper to evaluate than building the message)."""
    symbol_ok = listed
    if economic_optional:
        sym = J.member(obj, "stock_symbol")
        symbol_ok = listed | ((data_type == F.lit(C.ECONOMIC_INDICATOR)) & (sym.isNull() | F.is_variant_null(sym)))
    def all_present(fields):
        cond = F.lit(True)
        for f in fields:
            cond = cond & J.has(obj, f)
        return cond
    typed_ok = F.lit(False)
    for kind, fields in C.REQUIRED_BY_TYPE.items():
        typed_ok = typed_ok | ((data_type == F.lit(kind)) & all_present(fields))
    shape_ok = F.when(J.has(obj, "data_type"), F.coalesce(typed_ok, F.lit(False))).otherwise(
        all_present(C.REQUIRED_TICK_FIELDS))
    return F.coalesce(obj.isNotNull() & J.has(obj, "timestamp") & F.coalesce(symbol_ok, F.lit(False)) & shape_ok,
                      F.lit(False))


def with_acceptance(feed: DataFrame, listings: DataFrame, payload_col: str = "payload",
                    economic_optional: bool = False, out: str = "_accepted") -> DataFrame:
    """Add ``_obj`` and boolean ``out``: the message passes every intake check
    (``validation_error`` would be NULL), computed without building messages."""
    parsed = parse_payload(feed, payload_col)
    listed = with_listing(parsed, listings, symbol_text(F.col(OBJ)))
    typed = listed.withColumn("_dt", data_type_text(F.col(OBJ)))
    ok = is_accepted(F.col(OBJ), F.col("_listed"), F.col("_dt"), economic_optional)
    return typed.withColumn(out, ok).drop("_listed", "_dt")


def validate(feed: DataFrame, listings: DataFrame, payload_col: str = "payload",
             economic_optional: bool = False) -> DataFrame:
    """Add ``_obj`` (parsed message) and ``error`` to every feed row."""
    parsed = parse_payload(feed, payload_col)
    listed = with_listing(parsed, listings, symbol_text(F.col(OBJ)))
    typed = listed.withColumn("_dt", data_type_text(F.col(OBJ)))
    error = validation_error(F.col(OBJ), F.col("_listed"), economic_optional, F.col("_dt"))
    return typed.withColumn("error", error).drop("_listed", "_dt")


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): every row lands in exactly one of them."""
    return validated.where(F.col("error").isNull()), validated.where(F.col("error").isNotNull())


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``.  Rows sharing a seq are exact copies of one message,
    so deduplicating the narrow result is equivalent to deduplicating the feed
    and shuffles far fewer bytes."""
    return df.dropDuplicates(["seq"])


# -- single checks as DataFrame operators ----------------------------------

def require_timestamp(parsed: DataFrame) -> DataFrame:
    """Add ``missing_timestamp`` to parsed messages (NULL when not an object)."""
    return parsed.withColumn("missing_timestamp", missing_timestamp(F.col(OBJ)))


def symbol_allowlist(parsed: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``symbol_ok``: the symbol is a string equal to a listed symbol."""
    return with_listing(parsed, listings, symbol_text(F.col(OBJ)), "symbol_ok")


def known_data_type(parsed: DataFrame) -> DataFrame:
    """Add ``data_type_ok``: a tick, or one of the four known kinds."""
    return parsed.withColumn("data_type_ok", data_type_ok(F.col(OBJ)))


def required_by_type(parsed: DataFrame) -> DataFrame:
    """Typed records only, with ``data_type`` and the first ``missing_field``."""
    dt = data_type_text(F.col(OBJ))
    typed = parsed.where(F.col(OBJ).isNotNull() & dt.isin(list(C.KNOWN_DATA_TYPES)))
    return typed.withColumn("data_type", dt).withColumn("missing_field", missing_for_type(F.col(OBJ), F.col("data_type")))


def required_tick_fields(parsed: DataFrame) -> DataFrame:
    """Ticks only, with the first missing price or volume ``missing_field``."""
    ticks = parsed.where(F.col(OBJ).isNotNull() & ~J.has(F.col(OBJ), "data_type"))
    return ticks.withColumn("missing_field", first_missing(F.col(OBJ), C.REQUIRED_TICK_FIELDS))


def validate_events(feed: DataFrame, listings: DataFrame, payload_col: str = "payload",
                    economic_optional: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run every intake check in order and return (accepted, rejected) rows,
    each with its ``error`` (NULL for accepted); only accepted rows go on."""
    return split(validate(feed, listings, payload_col, economic_optional))
