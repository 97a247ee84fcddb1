"""Mix sources to target weights by weighted fair queueing.

The documents of a source queue up in a shuffled order, over and over.  Each gets a
virtual finish time: the words of its source up to its end, divided by the source's
target.  Served in the order of these times, all sources advance in proportion to
their targets, and the mix is what is served until the budget is used up.

Running totals over the queue of one source, or over all queues, are taken in two
steps: within small slices of the order, and over the totals of the slices.  No task
sees more than one slice or one row for each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.llm.common import WORD, staged

SLICE_ROWS = 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """``source_size`` and ``target`` words of each ``source``.

    Sources take the ``weights`` in turn, in the order of their names with null last, and
    share all words by weight.  No target exceeds ``most_repeats`` times its source;
    what that leaves over goes to the others by weight.  In the order of size over
    weight the sources at their limit come first, so running sums show where they end.
    The table of sources is small, and is ranked in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double")).withColumn(
        "most", F.col("source_size") * float(most_repeats)
    )
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranked = weighed.withColumns({
        "left": F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)),
        "open": F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    }).withColumn("full", F.col("most") <= F.col("left") / F.col("open") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), F.col("left") / F.col("open")))).over(every)["col2"]
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def _running_total(rows: DataFrame, group: list[str], slice_column: str, order: list, size: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``size`` up to and with each row, in the order of slices and, within one, of ``order``.

    ``place`` numbers the rows of a slice, which tells repeated rows apart.
    """
    slices = rows.groupBy(*group, slice_column).agg(F.sum(size).alias("held"))
    earlier = Window.partitionBy(*group).orderBy(slice_column).rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*group, slice_column, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    matched = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group, slice_column]]
    condition = matched[0]
    for other in matched[1:]:
        condition = condition & other
    within = Window.partitionBy(*group, slice_column).orderBy(*order)
    summed = rows.withColumns({
        "place": F.row_number().over(within),
        "within": F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)),
    })
    return summed.alias("r").join(starts.alias("s"), condition).select("r.*", (F.col("within") + F.col("start")).alias(name)).drop("within")


def document_key(id_column: str, source_column: str, text_column: str) -> Column:
    """Names a document by its id, source and text; never null."""
    return F.xxhash64(id_column, source_column, text_column)


def mix_sources(
    documents: DataFrame,
    weights: list[int],
    most_repeats: int = 3,
    seed: int = 11,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How often each document is taken into a mix of as many words as all documents have.

    One row for each row of ``documents``: its id, ``key`` (see ``document_key``),
    ``size`` in words, its source's ``source_size`` and ``target``, ``copies`` (0 to
    ``most_repeats``) and the ``taken`` words.  A null text has no words, and a null
    source is a source of its own.  The order of a queue depends on ids, texts and
    ``seed`` alone, so reruns agree; repeated rows queue up one behind the other.
    """
    sizes = staged(
        documents.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
            document_key(id_column, source_column, text_column).alias("key"),
        ),
        "sizes",
    )
    slices = sizes.count() // SLICE_ROWS + 1
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    targets = source_targets(sizes, weights, most_repeats)
    turn = F.xxhash64("key", F.lit(seed))
    queued = _running_total(
        sizes.withColumn("turn", turn).withColumn("slice", F.pmod("turn", F.lit(slices))), ["source"], "slice", ["turn"], "size", "end"
    )
    # A source without words has no target and takes up nothing; its documents are served at any time.
    spread = F.pmod("turn", F.lit(1 << 20)) / float(1 << 20)
    served = (
        queued.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
        .select("id", "q.source", "key", "size", "turn", "slice", F.col("place").alias("queue_place"), "end", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("pass"))
        .withColumn("finish", F.coalesce(F.try_divide(F.col("pass") * F.col("source_size") + F.col("end"), F.col("target")), spread))
        .withColumn("tick", F.floor(F.col("finish") * slices))
    )
    served = staged(served, "queues")
    placed = _running_total(served, [], "tick", ["finish", "source", "turn", "queue_place", "pass"], "size", "total")
    inside = (F.col("total") <= budget).cast("int")
    return placed.groupBy("id", "key", "source", "slice", "queue_place", "size", "source_size", "target").agg(F.sum(inside).cast("int").alias("copies")).select(
        F.col("id").alias(id_column), "key", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes from each, with sources weighing 1, 2 and 3 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), weights=[1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
