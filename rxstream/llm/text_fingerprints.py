"""Fingerprints of texts that can be added up: the fingerprint of a text is the sum of those of its paragraphs.

Each paragraph is hashed to a wide vector of zeros and ones, and a text's vector is their
sum, number by number, modulo a power of two.  The order of paragraphs does not matter,
and a paragraph can be added to a fingerprint or removed from it without the text.  The
difference of two fingerprints is that of the paragraphs that the texts do not share, and
its numbers spread the more the more such paragraphs there are, which tells how alike the
texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.llm.common import bind

# Paragraphs of more characters count as several, so that a change in a long one does not change it all.
PARAGRAPH_CHARS = 200
# A vector has HASHES * LANE_BITS long values, each of LANES numbers modulo 2 ** LANE_BITS.
HASHES, LANES, LANE_BITS = 4, 4, 15
SLICE_ROWS = 1_000

_ONES = sum(1 << (LANE_BITS * i) for i in range(LANES))
_TOPS = _ONES << (LANE_BITS - 1)
_BELOW_TOPS = _TOPS - _ONES


def paragraphs(text: Column) -> Column:
    """The lines of a text, empty ones too; long lines are cut after the sentence that passes ``PARAGRAPH_CHARS``."""
    cut = F.lit(f"(?s).{{{PARAGRAPH_CHARS}}}[^.!?]*[.!?]*|.+")
    return F.flatten(
        F.transform(F.split(text, "\n"), lambda line: F.when(F.length(line) <= PARAGRAPH_CHARS, F.array(line)).otherwise(F.regexp_extract_all(line, cut, F.lit(0))))
    )


def _plus(a: Column, b: Column) -> Column:
    """The sums of the numbers packed in ``a`` and ``b``; the top bits are added apart, so that none carries into the next number."""
    return (a.bitwiseAND(_BELOW_TOPS) + b.bitwiseAND(_BELOW_TOPS)).bitwiseXOR(a.bitwiseXOR(b).bitwiseAND(_TOPS))


def _minus(a: Column, b: Column) -> Column:
    return (a.bitwiseOR(_TOPS) - b.bitwiseAND(_BELOW_TOPS)).bitwiseXOR(a.bitwiseXOR(b).bitwiseXOR(_TOPS).bitwiseAND(_TOPS))


def fingerprint(text: Column) -> Column:
    """The vector of a text, as an array of longs; a null text counts as empty."""

    def summed(hashes: Column) -> Column:
        def total(shift: Column) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda held, h: _plus(held, F.call_function("shiftrightunsigned", h, shift).bitwiseAND(_ONES)))

        return F.transform(F.sequence(F.lit(0), F.lit(LANE_BITS - 1)), total)

    def hashed(parts: Column, seed: int) -> Column:
        return F.transform(parts, lambda part: F.xxhash64(F.lit(seed), part))

    def vector(parts: Column) -> Column:
        return F.concat(*[bind(hashed(parts, seed), summed) for seed in range(HASHES)])

    return bind(paragraphs(F.coalesce(text, F.lit(""))), vector)


def add_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, _plus)


def remove_fingerprint(a: Column, b: Column) -> Column:
    """``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, _minus)


def fingerprint_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits, the same number for each."""
    return F.array_join(F.transform(vector, lambda v: F.lpad(F.lower(F.hex(v)), LANES * LANE_BITS // 4, "0")), "")


def spread(vector: Column) -> Column:
    """How far the numbers of a vector lie apart: their variance times a constant."""
    whole, half = 1 << LANE_BITS, 1 << (LANE_BITS - 1)

    def numbers(values: Column) -> Column:
        def unpacked(value: Column) -> Column:
            return F.array(*[F.shiftright(value, LANE_BITS * i).bitwiseAND(whole - 1) for i in range(LANES)])

        return F.flatten(F.transform(values, unpacked))

    def variance(found: Column) -> Column:
        # Numbers start again at 0 after the largest, so they are taken by their distance from the first.
        near = F.transform(found, lambda x: (x - found[0] + half + whole).bitwiseAND(whole - 1) - half)

        def of(values: Column) -> Column:
            total = F.aggregate(values, F.lit(0).cast("long"), lambda held, x: held + x)
            squares = F.aggregate(values, F.lit(0).cast("long"), lambda held, x: held + x * x)
            return squares * F.size(values) - total * total

        return bind(near, of)

    return bind(bind(vector, numbers), variance)


def likeness(difference: Column, spread_a: Column, spread_b: Column) -> Column:
    """About the share of paragraphs that two texts have in common, from the spreads of their vectors' difference and of both vectors."""
    return F.when(difference == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - difference / (spread_a + spread_b)))


def _slice_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are below ``value``, by bisection."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))])
    table = F.array(*map(F.lit, cuts))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(table, at + step) < value, at + step).otherwise(at))


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", replaced: int = 3) -> DataFrame:
    """Fingerprints of each text, and of one whose end is replaced by the start of the next document, with how alike they are.

    The last 1/``replaced`` of the characters, rounded down, gives way to as many from the
    start of the next document's text, or all of it.  Documents follow each other by
    descending id, null ids last, then by their texts; the first follows the last.  Columns:
    the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness, 0 to 1, of the text's fingerprint to the edited one, ``near_edited``, and to
    the next document's, ``near_next``.  A null text counts as empty; repeated rows follow
    each other.

    Documents are cut into slices by id.  The first one of a slice is also put behind the
    last one of the slice before, so that each has its next document at hand.  The rows of
    one id are in one slice.
    """
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    rows = documents.select(F.col(id_column).alias("id"), order.alias("order"), F.coalesce(text_column, F.lit("")).alias("text"))
    held, highest = rows.agg(F.count("*"), F.max("order")).first()
    slices = held // SLICE_ROWS + 1
    shares = [i / slices for i in range(1, slices)]
    found = rows.agg(F.percentile_approx("order", shares, max(10_000, 20 * slices))).first()[0] if shares else []
    cuts = sorted({*found, highest if held else 0})

    sliced = rows.withColumn("slice", _slice_of(F.col("order"), cuts))
    own = F.struct("slice", F.lit(False).alias("guest"))
    in_next = F.struct(F.pmod(F.col("slice") + 1, F.lit(len(cuts))).alias("slice"), F.lit(True).alias("guest"))
    is_first = F.array(*map(F.lit, cuts))[F.col("slice")] == F.col("order")
    placed = sliced.select("id", "order", "text", F.inline(F.when(is_first, F.array(own, in_next)).otherwise(F.array(own))))
    queue = Window.partitionBy("slice").orderBy("guest", F.desc("order"), "text_hash")
    paired = placed.withColumn("text_hash", F.xxhash64("text")).withColumn("next_text", F.coalesce(F.lead("text").over(queue), F.lit("")))

    n_chars = F.length("text")
    changed = F.floor(n_chars / replaced).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - changed), F.substring("next_text", F.lit(1), changed))
    vectors = paired.select(
        "id", "order", "slice", "guest", "text_hash", n_chars.cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("vector"), edited.alias("edited")
    ).select("*", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_vector")).drop("edited")
    spreads = vectors.withColumn("spread", spread(F.col("vector")))
    following = spreads.withColumns({"next_vector": F.lead("vector").over(queue), "next_spread": F.lead("spread").over(queue)}).where(~F.col("guest"))
    return following.select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", fingerprint_text(F.col("vector")).alias("fingerprint"),
        fingerprint_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(spread(remove_fingerprint(F.col("vector"), F.col("edited_vector"))), F.col("spread"), spread(F.col("edited_vector"))).alias("near_edited"),
        likeness(spread(remove_fingerprint(F.col("vector"), F.col("next_vector"))), F.col("spread"), F.col("next_spread")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents``, and how well they tell a partly replaced text from another document's."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
