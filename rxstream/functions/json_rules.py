"""Column expressions that read JSON message bodies.

A body is parsed once into a ``VARIANT`` document; every field is then read
by path.  The reading rules follow the loaders' needs for each kind of
output column:

* text: a missing field, an object or an array reads as ``''``; a JSON
  ``null`` reads as the string ``'null'``; other scalars read as their text
  (decimals as the shortest double text, so ``1.0`` stays ``"1.0"``, but whole
  numbers with all their digits);
* nullable text: as text, but missing and JSON ``null`` give SQL ``NULL``;
* integer: numbers and numeric strings (even padded) truncate toward zero,
  ``true`` is 1, anything else -- including values beyond 32 bits -- is 0;
* size: the length of an array, the field count of an object, else 0.

All of them are built-in expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows only these four characters as insignificant whitespace.
_JSON_WS = r"[ \t\r\n]"

BLANK_BODY = rf"\A{_JSON_WS}*\z"
# Shapes of whole numbers with 19 digits or more.
_LONG_INTEGER = r"\ADECIMAL\((19|[23]\d),0\)"
_FIRST_CHAR = rf"\A{_JSON_WS}*(.)"


def is_blank(value: Column) -> Column:
    """True for an empty or whitespace-only body, which reads as ``{}``."""
    return value.rlike(BLANK_BODY)


def body_kind(value: Column, doc: Column) -> Column:
    """Top-level JSON kind of a parsed body: object, array, string, number, boolean or null.

    Read from the first significant character of the text, which is exact once
    the body is known to parse and avoids walking the document.
    """
    ch = F.regexp_extract(value, _FIRST_CHAR, 1)
    return (
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(is_blank(value) | (ch == "{"), F.lit("object"))
        .when(ch == "[", F.lit("array"))
        .when(ch == '"', F.lit("string"))
        .when(ch.isin("t", "f"), F.lit("boolean"))
        .when(ch == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (a JSON path such as ``$.msh.messageId``), or NULL if absent."""
    return F.try_variant_get(doc, path, "variant")


def longest_digits(body: Column, name: str, v: Column) -> Column:
    """The digits of the whole number ``v`` of field ``name``, where a document holds it only as a double; else NULL.

    Documents keep 38 digits.  Longer numbers are read from the ``body``: the last one of
    that name which has the value.
    """
    written = F.regexp_extract_all(body, F.lit(rf'"{name}"\s*:\s*(-?\d{{39,}})(?=\s*[,}}\]])'))
    number = F.try_variant_get(v, "$", "double")
    same = F.filter(written, lambda digits: digits.try_cast("double") == number)
    return F.when(F.abs(number) >= 1e38, F.try_element_at(same, F.lit(-1)))


def as_text(v: Column, shape: Column | None = None, digits: Column | None = None) -> Column:
    """Text rule: missing, object or array give '', JSON null gives 'null'.

    ``shape`` is ``schema_of_variant(v)``; pass it precomputed so that one
    projection computes it once per field.  ``digits`` is the text of a number
    that is too long for a document (see :func:`longest_digits`), if there is one.
    """
    shape = F.schema_of_variant(v) if shape is None else shape
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(shape.startswith("OBJECT") | shape.startswith("ARRAY"), F.lit(""))
        .when(shape.rlike(_LONG_INTEGER), text)
        .when(shape.startswith("DECIMAL"), F.try_variant_get(v, "$", "double").cast("string"))
        .otherwise(text if digits is None else F.coalesce(digits, text))
    )


def as_nullable_text(v: Column, shape: Column | None = None, digits: Column | None = None) -> Column:
    """As :func:`as_text`, but missing and JSON null give NULL."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(as_text(v, shape, digits))


def as_int(v: Column, shape: Column | None = None) -> Column:
    """Integer rule: truncate numbers and numeric strings toward zero; true is 1; else 0."""
    via_double = F.try_variant_get(v, "$", "string").try_cast("double").try_cast("int")
    return F.coalesce(F.try_variant_get(v, "$", "int"), via_double, F.lit(0))


def as_size(v: Column, shape: Column | None = None) -> Column:
    """Size rule: array length (null elements count), object field count, else 0."""
    as_array = F.try_variant_get(v, "$", "array<variant>")
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    return F.coalesce(
        F.array_size(as_array), F.array_size(F.map_keys(as_object)), F.lit(0)
    ).cast("int")


def as_entries(v: Column, shape: Column | None = None) -> Column:
    """The elements of an array as variants; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_kind(v: Column, shape: Column | None = None) -> Column:
    """The type of the value, such as ``STRING`` or ``BIGINT``; NULL if it is missing."""
    return F.schema_of_variant(v)


# Reading rules by name, and whether each needs the value's shape.
RULES = {"text": as_text, "nullable_text": as_nullable_text, "int": as_int, "size": as_size, "entries": as_entries, "kind": as_kind}
SHAPED_RULES = frozenset({"text", "nullable_text"})
