"""Find the nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into 64-bit codes whose Hamming distance
follows the distance of the vectors.  Codes are cut into substrings with about as many
values as the table needs shards, and each value of each substring is a cell of the
index.  If two codes differ in at most r bits, one of their m substrings differs in at
most r // m, so a query that visits all cells that close meets every row within r bits.
Within a cell, an index over the bytes of the codes does the same again, and what it
finds is reranked by exact distance.

The cells hold each vector once for each substring, however many queries there are, and
queries stream past them.  Where neighbours differ in so many bits that most cells would
have to be visited, one substring is used and every query meets every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.llm.common import staged

BITS = 64
BYTES = BITS // 8
# Numbers in one part of the index, which a task holds in memory.
PART_VALUES = 1 << 20
# Vectors that are dealt to cells at once.
DEALT_ROWS = 10_000
# The bytes with at most as many bits as the place in the list.
NEAR_BYTES = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) <= flips) for flips in range(9)]


def usable(vector: Column, dimension: int | None = None) -> Column:
    """Whether a vector is not null, not zero, and holds finite numbers only (``dimension`` of them, if given)."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.size(vector) == dimension if dimension else F.size(vector) > 0
    return F.coalesce(fits & finite & F.exists(values, lambda x: x != 0), F.lit(False))


class BinaryCode:
    """A rotation of centred vectors after which the signs of the coordinates tell them apart best."""

    def __init__(self, sample: np.ndarray, neighbours: int, reach: float, seed: int = 5, rounds: int = 30):
        """``radius`` becomes the Hamming distance within which the share ``reach`` of true neighbours in the sample lie."""
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        axes = np.linalg.svd(centred.T @ centred)[0][:, :BITS]
        width = axes.shape[1]
        turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]
        flat = centred @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = left @ right
        self.projection = axes @ turn
        codes = self.encode(sample)
        found = []
        for i in range(min(len(sample), 200)):
            nearest = np.argsort(((sample - sample[i]) ** 2).sum(axis=1), kind="stable")[1 : neighbours + 1]
            found.append(np.bitwise_count(codes[nearest] ^ codes[i]).sum(axis=1))
        self.radius = int(np.quantile(np.concatenate(found), reach)) if len(sample) > 1 else BITS

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``BYTES`` bytes for each vector."""
        bits = (vectors - self.centre) @ self.projection > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, BITS - bits.shape[1]))), axis=1)


def _matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


class Layout(NamedTuple):
    """How codes are dealt to cells: ``positions`` substrings of ``width`` bits, of which a query may miss ``flips``."""

    width: int
    positions: int
    flips: int

    @classmethod
    def cheapest(cls, width: int, code_bits: int, radius: int) -> Layout:
        """The layout with the fewest cells to visit for all codes within ``radius`` bits."""
        options = [cls(width, m, min(radius // m, width)) for m in range(1, code_bits // width + 1)] if width else [cls(0, 1, 0)]
        return min(options, key=lambda x: x.positions * sum(comb(width, n) for n in range(x.flips + 1)))

    def complete(self) -> bool:
        """Whether a query visits all cells."""
        return self.flips == self.width

    def probes(self) -> np.ndarray:
        """What to flip in a value to get all values that a query visits."""
        every = np.arange(1 << self.width, dtype=np.int64)
        return every[np.bitwise_count(every) <= self.flips]

    def values(self, codes: np.ndarray) -> np.ndarray:
        """The value of each substring, one row for each code."""
        bits = np.unpackbits(codes, axis=1)[:, : self.positions * self.width].reshape(len(codes), self.positions, self.width)
        return bits @ (1 << np.arange(self.width, dtype=np.int64))


def deal(code: BinaryCode, layout: Layout, dimension: int, probing: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with the cells that hold it or, if ``probing``, with those to visit for it."""
    flips = layout.probes() if probing else np.zeros(1, np.int64)
    step = max(1, DEALT_ROWS // len(flips))
    for whole in batches:
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            values = layout.values(code.encode(_matrix(batch["vector"], dimension)))
            for position in range(layout.positions):
                cells = (values[:, position, None] ^ flips) + (position << layout.width)
                dealt = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), len(flips))))
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), *dealt.columns], names=["cell", "id", "vector"])


class CellIndex:
    """The rows of one part of a cell, found by the bytes of their codes."""

    def __init__(self, code: BinaryCode, layout: Layout, position: int, ids: np.ndarray, vectors: np.ndarray):
        self.code, self.layout, self.position, self.ids, self.vectors = code, layout, position, ids, vectors
        self.codes = code.encode(vectors)
        self.values = layout.values(self.codes)[:, :position]
        self.order = [np.argsort(self.codes[:, i], kind="stable") for i in range(BYTES)]
        self.starts = [np.searchsorted(self.codes[self.order[i], i], np.arange(257)) for i in range(BYTES)]

    def search(self, query_id: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the best ``k`` rows.

        Where fewer than ``k`` rows lie within the radius it is widened, until there are
        enough or all rows have been looked at.  Rows that the query also meets in a
        cell of an earlier substring are left to that cell.
        """
        query_code = self.code.encode(vector[None])
        own = self.ids != query_id
        if self.position:
            own &= (np.bitwise_count(self.values ^ self.layout.values(query_code)[:, : self.position]) > self.layout.flips).all(axis=1)
        radius = self.code.radius
        while True:
            marked = np.zeros(len(self.ids), bool)
            for order, starts, byte in zip(self.order, self.starts, query_code[0]):
                for value in NEAR_BYTES[radius // BYTES] ^ byte:
                    marked[order[starts[value] : starts[value + 1]]] = True
            found = np.flatnonzero(marked & own)
            found = found[np.bitwise_count(self.codes[found] ^ query_code).sum(axis=1) <= radius]
            if len(found) >= k or radius >= BITS:
                break
            radius = min(BITS, radius + BYTES)
        away = np.sqrt(((self.vectors[found] - vector) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[found], away))[:k]
        return self.ids[found][best], away[best]


def answer(code: BinaryCode, layout: Layout, dimension: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows for each query of each part of a cell; a part's rows come first, then its queries."""
    at, held, index = None, [], None
    for batch in batches:
        cells, parts, asking = (batch[name].to_numpy(zero_copy_only=False) for name in ("cell", "part", "is_query"))
        ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"], dimension)
        changes = (np.diff(cells) != 0) | (np.diff(parts) != 0) | (np.diff(asking.astype(np.int8)) != 0)
        edges = [0, *(np.flatnonzero(changes) + 1), len(ids)]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if at != (cells[start], parts[start]):
                at, held, index = (cells[start], parts[start]), [], None
            if not asking[start]:
                held.append((ids[start:end], vectors[start:end]))
                continue
            if held:
                index = CellIndex(code, layout, int(cells[start]) >> layout.width, *map(np.concatenate, zip(*held)))
                held = []
            for i in range(start, end) if index else ():
                found, away = index.search(ids[i], vectors[i], k)
                out.append((np.full(len(found), ids[i]), found, away))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*out)], names=["query_id", "found_id", "score"])


def _search(rows: DataFrame, queries: DataFrame, code: BinaryCode, layout: Layout, dimension: int, k: int, part_rows: int) -> DataFrame:
    """``query_id``, ``found_id`` and ``score`` of the best rows of each part of a cell that a query visits.

    A cell with more than ``part_rows`` rows is cut into parts, all of which its queries visit.
    """
    dealt = f"cell long, id long, vector {rows.schema['vector'].dataType.simpleString()}"
    indexed, asked = (
        df.select("id", "vector").mapInArrow(partial(deal, code, layout, dimension, probing), dealt) for df, probing in ((rows, False), (queries, True))
    )
    sizes = staged(indexed.groupBy("cell").count().select("cell", F.ceil(F.col("count") / part_rows).alias("parts")), "cells")
    spread = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = indexed.join(sizes, "cell").select("cell", spread.alias("part"), F.lit(False).alias("is_query"), "id", "vector").unionByName(
        asked.join(sizes, "cell").select("cell", every.alias("part"), F.lit(True).alias("is_query"), "id", "vector")
    )
    return met.repartition("cell", "part").sortWithinPartitions("cell", "part", "is_query").mapInArrow(
        partial(answer, code, layout, dimension, k), "query_id long, found_id long, score double"
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 10_000,
    reach: float = 0.98,
    part_values: int = PART_VALUES,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` (from 1), the found id, and ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    The code is learned on at most ``sample_rows`` vectors, drawn by a hash; all are
    indexed.  Vectors that are null, zero, not finite or of another length than most
    take no part.  Rows with the query's own id are never found; repeated rows with
    another id are.  A query id given several times is searched once, by its least vector.
    Where the cells that a query visits hold fewer than ``k`` rows, it is searched again in
    all cells.  ``part_values`` is how many numbers one part of the index may hold.
    """
    spark = vectors.sparkSession
    kept = "array<float>" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kept).alias("vector"), is_query.alias("is_query")).where(
        F.col("id").isNotNull() & usable(F.col("vector"))
    )
    result = f"query_id long, rank int, {id_column} long, score double"
    lengths = rows.groupBy(F.size("vector").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    dimension = lengths.dimension
    rows = rows.where(F.size("vector") == dimension)
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()], np.float64)
    code = BinaryCode(sample, k, reach)

    queries = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    part_rows = max(1, part_values // dimension)
    code_bits = min(dimension, BITS)
    width = min(code_bits, (rows.count() // part_rows).bit_length())
    layout = Layout.cheapest(width, code_bits, code.radius)
    found = _search(rows, queries, code, layout, dimension, k, part_rows)
    if not layout.complete():
        found = staged(found, "found")
        enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
        short = staged(queries.join(enough, "id", "left_anti"), "short")
        if not short.isEmpty():
            again = _search(rows, short, code, Layout(width, 1, width), dimension, k, part_rows)
            found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    best = Window.partitionBy("query_id").orderBy("score", "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found_id").alias(id_column), "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector of ``embeddings``."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
