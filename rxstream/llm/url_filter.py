"""Judge urls by host and path rules with a sorted sweep over nested key intervals.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains.  Written with the host's labels reversed (``org#example#/es/``), every
url that a rule fits has the rule's key as a prefix, so a rule is an interval of the
sorted keys and any two intervals are nested or apart.  Urls and rules are dealt to
ranges of keys, sorted, and read once with a stack of the rules that are open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.llm.common import lower_ascii, shuffle_partitions

URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"

# Keys drawn for each range when the range boundaries are chosen.
KEYS_PER_RANGE = 20

# Sorts after every character that a key can hold.
LAST = "\U0010ffff"

# (host, path, verdict): registries and language sections that a crawl keeps or leaves out.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _key(labels: Column, depth: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.slice(labels, F.lit(1), depth), "#"), F.lit("#"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _range_starts(keys: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Boundaries that cut the (key, salt) pairs into about equal ranges, from a fixed draw of them."""
    drawn = keys.select("key", "salt").orderBy(F.xxhash64("salt", "key")).limit(ranges * KEYS_PER_RANGE).collect()
    found = sorted((r.key, r.salt) for r in drawn)
    return found[KEYS_PER_RANGE::KEYS_PER_RANGE]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each url key of a sorted range the innermost open rule."""
    open_rules: list[tuple[str, int, str, str]] = []
    current = None
    for batch in batches:
        columns = batch.to_pydict()
        found = []
        for at, key, length, rule, verdict in zip(
            columns["range"], columns["key"], columns["length"], columns["rule"], columns["verdict"]
        ):
            if at != current:
                open_rules, current = [], at
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if length is not None:
                open_rules.append((key, length, rule, verdict))
                found.append(None)
            else:
                found.append(open_rules[-1][1:] if open_rules else (None, None, None))
        urls = [i for i, x in enumerate(found) if x is not None]
        kept = batch.select(["id", "host", "path", "copies"]).take(pa.array(urls, pa.int64()))
        best = [found[i] for i in urls]
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array([b[0] for b in best], pa.int32()), pa.array([b[1] for b in best], pa.string()),
             pa.array([b[2] for b in best], pa.string())],
            names=["id", "host", "path", "copies", "length", "rule", "verdict"],
        )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """One row for each row of ``pages``: its id, ``host``, ``path``, the ``rule`` that decides, and the ``verdict``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``.  Of the rules that
    fit a url, the longest (host and path together) decides; of equally long ones, the
    one with the longer host.  A rule given twice with different verdicts takes the
    later in alphabetical order, so ``block`` beats ``allow``.  Where no rule fits,
    ``rule`` is null and the verdict is ``default``.  A null url, or one without
    ``://``, has an empty host and path.  Repeated rows are each judged; further columns
    are left out.
    """
    spark = pages.sparkSession
    id_type = pages.schema[id_column].dataType.simpleString()
    rules = (
        rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .where("host is not null and path is not null and verdict is not null")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", _labels(F.col("host")))
    )
    deepest = rules.agg(F.max(F.size("labels"))).first()[0] or 1

    urls = (
        pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"),
                     url_path(F.col(url_column)).alias("path"))
        .groupBy("id", "host", "path").agg(F.count("*").alias("copies"))
    )
    # One key for each domain that a rule could name: the host itself and those above it.
    keys = urls.withColumn("labels", _labels(F.col("host"))).select(
        "id", "host", "path", "copies", F.xxhash64("id", "host", "path").alias("salt"),
        F.explode(F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest))),
                              lambda depth: _key(F.col("labels"), depth, F.col("path")))).alias("key"),
    )

    ranges = shuffle_partitions(spark)
    starts = _range_starts(keys, ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series, salt: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, pair) for pair in zip(key, salt)], dtype="int32")

    rule_key = _key(F.col("labels"), F.size("labels"), F.col("path"))
    lowest, highest = F.lit(-(1 << 63)).cast("long"), F.lit((1 << 63) - 1).cast("long")
    markers = rules.withColumn("key", rule_key).select(
        F.explode(F.sequence(range_of("key", lowest), range_of(F.concat("key", F.lit(LAST)), highest))).alias("range"),
        "key", F.lit(None).cast(id_type).alias("id"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("long").alias("copies"), (F.length("host") + F.length("path")).alias("length"),
        F.concat("host", "path").alias("rule"), "verdict",
    )
    dealt = keys.select(
        range_of("key", "salt").alias("range"), "key", "id", "host", "path", "copies",
        F.lit(None).cast("int").alias("length"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    swept = (
        dealt.unionByName(markers)
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("range", "key", F.col("length").desc_nulls_last())
        .mapInArrow(_sweep, f"id {id_type}, host string, path string, copies long, length int, rule string, verdict string")
    )
    best = swept.groupBy("id", "host", "path", "copies").agg(
        F.max(F.when(F.col("rule").isNotNull(), F.struct("length", F.length(F.substring_index("rule", "/", 1)).alias("host_length"), "rule", "verdict"))).alias("best")
    )
    return best.select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules keep each page of ``pages``."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
