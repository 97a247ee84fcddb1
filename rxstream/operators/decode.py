"""Decoding message bodies into variant documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstream.functions.json_rules import body_kind, is_blank

_WRAPPED = "_wrapped"

# Stands after the body when it is parsed; no sender writes it.
END_MARK = "end-of-body:6f1d0c52e7a94b38"


def with_document(frames: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed body as a variant, NULL when the body is not JSON.

    ``try_parse_json`` alone stops at the end of the first JSON value and
    ignores what follows, so ``{"a":1} xyz`` would pass.  The body is therefore
    parsed as the first of two array elements, the second being a fixed mark:
    whatever trails the body breaks the array, adds an element or hides the
    mark.  A blank body reads as ``{}``.

    The parse sits in its own projection and ``doc`` comes out of a generator,
    which the optimizer never inlines into later filters; so a ``where`` on a
    field of ``doc`` does not repeat the parse.
    """
    value = F.col("value")
    marked = F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]'))
    wrapped = frames.select("*", F.try_parse_json(marked).alias(_WRAPPED))
    w = F.col(_WRAPPED)
    whole = (F.try_variant_get(w, "$[1]", "string") == END_MARK) & F.try_variant_get(w, "$[2]", "variant").isNull()
    doc = (
        F.when(value.isNull(), F.lit(None).cast("variant"))
        .when(is_blank(value), F.parse_json(F.lit("{}")))
        .when(whole, F.try_variant_get(w, "$[0]", "variant"))
    )
    return wrapped.select("*", F.explode(F.array(doc)).alias("doc")).drop(_WRAPPED)


def pin(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed once and never inlined into later filters.

    The optimizer pushes a filter below the projection that defines the column
    it tests, substituting the column's whole expression; for a reason code
    built from a dozen field rules that repeats the work and can exceed the
    JVM's method size limit.  A generator output is a barrier to that
    substitution, so the value is computed once, where it is defined.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def decode_messages(frames: DataFrame) -> DataFrame:
    """Frames with ``doc``, ``kind`` (top-level JSON kind or NULL) and ``parsed``."""
    d = with_document(frames)
    kind = body_kind(F.col("value"), F.col("doc"))
    return d.select("*", kind.alias("kind")).withColumn("parsed", F.col("kind").isNotNull())


def drop_malformed(decoded: DataFrame) -> DataFrame:
    """Keep only frames whose body parses as JSON of any kind."""
    return decoded.where(F.col("doc").isNotNull())
