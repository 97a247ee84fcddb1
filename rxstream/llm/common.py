"""What the corpus operators share: how texts are cut into words, and where working tables go."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.session import checkpoint_root

# The white space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def top_cutoff(rows: DataFrame, column: str, kept: int) -> float | None:
    """The ``kept``-th largest value of a numeric column; None if ``kept`` is 0, the smallest if rows are fewer.

    Each round counts the rows in 1,000 equal steps of the range that must hold the value
    and goes on with one of them, so only counts reach the driver until few rows are left.
    """
    if kept < 1:
        return None
    inside, step_count, few = rows.where(F.col(column).isNotNull()), 1000, 10_000
    low, high, held = inside.agg(F.min(column), F.max(column), F.count(column)).first()
    while held > few and low < high:
        step = F.least(F.floor((F.col(column) - low) / ((high - low) / step_count)), F.lit(step_count - 1))
        counts = inside.groupBy(step.alias("step")).agg(
            F.count("*").alias("held"), F.min(column).alias("low"), F.max(column).alias("high")
        ).orderBy(F.desc("step")).collect()
        for found in counts:
            if kept <= found.held or found is counts[-1]:
                break
            kept -= found.held
        low, high, held = found.low, found.high, found.held
        inside = inside.where(F.col(column).between(low, high))
    if low == high or not held:
        return low
    return inside.orderBy(F.desc(column)).limit(min(kept, held)).agg(F.min(column)).first()[0]


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the session's shared checkpoint folder, and read back.

    This cuts the lineage: a lost executor costs no more than the tasks it ran, and
    what follows can read the rows several times.  The folder stays until the
    checkpoint folder is cleaned, as the returned rows live in it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
