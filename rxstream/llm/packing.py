"""Pack documents into as few token sequences of a fixed capacity as possible.

How many sequences are needed depends only on how many pieces there are of each
length, and there are no more lengths than the capacity.  So the packing is planned on
these counts: large pieces, above a third of the capacity, are matched in pairs, and
the smaller ones go, longest first, where they leave the smallest gap.  Each step of
the plan fills many sequences alike.  Spark numbers the pieces of each length, and the
number tells a piece its place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.llm.common import staged
from rxstream.llm.tokenizer import load_encoder, tokenizer_path

SLICE_ROWS = 5_000
PLACEMENT = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, offset long"


def cut_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, carried: list[str], text_column: str = "text"
) -> DataFrame:
    """The token ids of each document, closed by ``end_id``, in pieces of at most ``capacity``.

    Columns: ``row`` (a struct of the ``carried`` columns), ``piece`` (from 0), ``start`` (ids
    before the piece), ``length`` and ``token_ids`` (unsigned 32-bit, little-endian).  Only
    the first piece of a longer document may be shorter than ``capacity``.  A null or
    empty text is its end id alone.  Repeated rows are cut each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = (len(tokens) - 1) % capacity + 1
                ends = range(first, len(tokens) + 1, capacity)
                for number, end in enumerate(ends):
                    start = end - capacity if number else 0
                    rows.append(row), numbers.append(number), starts.append(start), lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["row", "piece", "start", "length", "token_ids"],
            )

    texts = documents.select(F.struct(*carried).alias("row"), F.col(text_column).alias("text"))
    schema = texts.drop("text").schema.add("piece", "integer").add("start", "long").add("length", "long").add("token_ids", "binary")
    return texts.mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of ``PLACEMENT``.

    A row sends the pieces of one length with ranks from ``first_rank`` to ``last_rank`` to
    sequences from ``first_sequence`` on, ``per_sequence`` side by side from ``offset``.
    """
    left = {length: count for length, count in counts.items() if count}
    ranks = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    sizes: list[int] = []  # the keys of gaps, in order
    sequences = 0

    def place(length: int, count: int, per_sequence: int, first: int, free: int) -> None:
        plan.append((length, ranks[length], ranks[length] + count - 1, per_sequence, first, capacity - free))
        ranks[length] += count
        left[length] -= count

    def add_gap(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in gaps:
                gaps[free] = []
                insort(sizes, free)
            gaps[free].append((first, count))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        partner = next((x for x in reversed(large) if longest + x <= capacity and left[x] > (x == longest)), None)
        count = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        place(longest, count, 1, sequences, capacity)
        if partner is not None:
            place(partner, count, 1, sequences, capacity - longest)
        add_gap(capacity - longest - (partner or 0), sequences, count)
        sequences += count

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                opened = -(-left[length] // (capacity // length))
                add_gap(capacity, sequences, opened)
                sequences += opened
                continue
            free = sizes[at]
            first, count = gaps[free].pop()
            if not gaps[free]:
                del gaps[free], sizes[at]
            side_by_side = free // length
            filled = min(count, left[length] // side_by_side)
            if not filled:
                side_by_side, filled = left[length], 1
            place(length, filled * side_by_side, side_by_side, first, free)
            add_gap(free - side_by_side * length, first, filled)
            add_gap(free, first + filled, count - filled)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that holds each, and where in it.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are kept.  The
    pieces of a sequence stand side by side from offset 0.
    """
    pieces = staged(pieces, "pieces")
    slices = pieces.count() // SLICE_ROWS + 1
    # Pieces are numbered within slices of one length, and the slices in turn.
    order = F.xxhash64(*[c for c in pieces.columns])
    sliced = pieces.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(slices)))
    held = staged(sliced.groupBy("length", "slice").agg(F.count("*").alias("held")), "lengths")
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("length", "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.held for r in held.groupBy("length").agg(F.sum("held").alias("held")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLACEMENT)

    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("order"))
    ranked = sliced.withColumn("number", number).join(starts, ["length", "slice"]).withColumn("rank", F.col("number") + F.col("before") - 1)
    # The plan has a few rows for each length, so its size is bounded by the capacity.
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    turn = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(turn / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("offset") + F.pmod(turn, F.col("per_sequence")) * F.col("length")).alias("offset"),
    )


def ids_checksum(token_ids: Column) -> Column:
    return F.crc32(token_ids)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 2,048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = cut_pieces(documents, tokenizer_path(), capacity=2048, end_id=0, carried=["doc_id"])
    placed = pack_pieces(pieces.select("row.doc_id", "piece", "start", "length", ids_checksum(F.col("token_ids")).alias("ids_crc32")), capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
