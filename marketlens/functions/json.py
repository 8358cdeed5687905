"""JSON member access with exact typing, evaluated inside the JVM.

A message is parsed once into ``map<string, variant>``.  The text is read as the
first member of an array that ends with a mark of its own.  Requiring exactly
these two, the mark included, rejects text that closes the array itself, trailing
text ("two objects", ``{"a":1} x``), truncation, non-objects, empty text and
single-quoted pseudo-JSON, while keeping NaN and Infinity as numbers.  The
variant of each member keeps its JSON type, so a string ``"12.5"`` can be told
from the number ``12.5`` and a JSON ``null`` from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ONE_OBJECT_SCHEMA = "array<map<string,variant>>"
_END_MARK = "$end of message$"
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# JSON types as reported by schema_of_variant.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def parse_wrapped(text: Column | str) -> Column:
    """The text parsed as the element list of a JSON array (see ``one_object``)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARK}":0}}]')), _ONE_OBJECT_SCHEMA, _PARSE_OPTIONS)


def one_object(wrapped: Column) -> Column:
    """The single object of a ``parse_wrapped`` result, else NULL."""
    closed = (F.size(wrapped) == 2) & has(F.try_element_at(wrapped, F.lit(2)), _END_MARK)
    return F.when(closed, last_of_repeated(F.try_element_at(wrapped, F.lit(1))))


def last_of_repeated(obj: Column) -> Column:
    """The object with the last value of every key that its text repeats."""
    keys = F.array_distinct(F.map_keys(obj))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(obj), lambda e: e["key"] == k), -1)["value"])
    return F.when(F.size(keys) < F.size(obj), F.map_from_arrays(keys, last)).otherwise(obj)


def with_object(df: DataFrame, text: Column | str, out: str) -> DataFrame:
    """Add column ``out``: ``map<string, variant>`` of the top-level members,
    or NULL unless the text is exactly one JSON object (outer white space
    allowed).

    The parse runs exactly once per row: it is produced by a generator
    (``explode_outer`` of a one-element array), which filters on derived
    columns cannot be pushed below.  A plain projection would let Catalyst
    push a later filter (say ``ts IS NOT NULL``) under it and inline the
    parse into the filter condition once per reference."""
    return df.select("*", F.explode_outer(F.transform(F.array(parse_wrapped(text)), one_object)).alias(out))


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns behind a generator, so later filters on these
    columns are evaluated on the computed values instead of being pushed
    below and re-deriving each value inside the filter condition."""
    cols = df.columns
    packed = df.select(F.inline_outer(F.array(F.struct(*[F.col(c) for c in cols]))))
    return packed.toDF(*cols)


def member(obj: Column, name: str) -> Column:
    """The member's variant; SQL NULL when absent, a variant null for JSON null."""
    return obj.getItem(name)


def has(obj: Column, name: str) -> Column:
    """True when the object has a top-level key ``name`` (any value, null too)."""
    return F.map_contains_key(obj, F.lit(name))


def json_type(value: Column) -> Column:
    """Type name of a member variant (STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ...)."""
    return F.schema_of_variant(value)


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(_INTEGER_TYPES + _FLOAT_TYPES) | type_name.startswith("DECIMAL")


def as_string(value: Column, type_name: Column | None = None) -> Column:
    """Content of a JSON string, else NULL."""
    t = json_type(value) if type_name is None else type_name
    return F.when(t == "STRING", F.variant_get(value, "$", "string"))


def as_double(value: Column, type_name: Column | None = None) -> Column:
    """A JSON number as a double (NaN and Infinity kept), else NULL."""
    t = json_type(value) if type_name is None else type_name
    return F.when(is_number_type(t), F.variant_get(value, "$", "double"))


def as_long(value: Column, type_name: Column | None = None) -> Column:
    """A JSON integer that fits in 64 bits, else NULL (``5.0`` gives NULL)."""
    t = json_type(value) if type_name is None else type_name
    return F.when(t.isin(_INTEGER_TYPES), F.variant_get(value, "$", "bigint"))


def as_lax_double(value: Column, type_name: Column | None = None) -> Column:
    """A JSON number, or a JSON string holding a number, as a double; else NULL.

    Booleans, objects and arrays give NULL.  Strings follow Spark's string to
    double cast (surrounding white space allowed, ``"n/a"`` gives NULL), without
    its type suffixes: ``"80d"`` is no number."""
    t = json_type(value) if type_name is None else type_name
    text = F.variant_get(value, "$", "string")
    return (
        F.when(is_number_type(t), F.variant_get(value, "$", "double"))
        .when((t == "STRING") & ~text.rlike(r"[0-9.]\s*[dDfF]\s*$"), text.try_cast("double"))
    )


def json_text(value: Column, type_name: Column | None = None) -> Column:
    """Text of a member: a string's content, NULL for JSON null, otherwise the
    member re-serialised as compact JSON."""
    t = json_type(value) if type_name is None else type_name
    return F.when(t == "STRING", F.variant_get(value, "$", "string")).when(t != "VOID", F.to_json(value))
