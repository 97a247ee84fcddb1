"""Keyed reduction: the row an upsert table ends with for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Keep, per key, the row of the frame that arrived last.

    Offsets order records only within one topic partition, so the winner is
    chosen in two steps: the highest offset in each (key, partition), then
    among those the latest ``arrival_ts``, ties going to the highest
    partition.  The message's own header time plays no part: an upsert with no
    condition lets the last arrival win even when it is older.

    Both steps are aggregations (a max over a struct), not windows, so partial
    aggregation collapses each key inside every map task before the shuffle;
    a hot key -- such as the empty message id that every id-less message
    shares -- never lands whole in one task.  Exact copies of a frame are
    harmless: they tie and are equal.

    ``rows`` must carry ``partition``, ``offset`` and ``arrival_ts``; all its
    columns come out, one row per key.  With ``count_as`` the number of input
    rows per key is added under that name (dedupe frames first for a count of
    distinct frames).
    """
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys]
    per_partition = rows.groupBy(*keys, "partition").agg(
        F.max(F.struct(F.col("offset"), F.struct(*payload).alias("row"))).alias("_best"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_key = per_partition.groupBy(*keys).agg(
        F.max(
            F.struct(F.col("_best.row.arrival_ts"), F.col("partition"), F.col("_best.row").alias("row"))
        ).alias("_best"),
        F.sum("_n").alias("_n"),
    )
    out = per_key.select(*keys, "_best.row.*", "_n")
    if count_as:
        return out.withColumnRenamed("_n", count_as).select(*rows.columns, count_as)
    return out.select(*rows.columns)
