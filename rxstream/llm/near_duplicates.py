"""Group near-duplicate documents by their SimHash fingerprints.

Distinct fingerprints are dealt to shards by a vantage-point tree: each node sends
the fingerprints within some Hamming distance of its vantage point one way and the
others the other way.  By the triangle inequality two close fingerprints differ
little in their distance to the vantage point, so only those just inside the boundary
go both ways for every close pair to meet in a shard.  Shards link their own close
groups, and the links of all shards are merged.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.llm.common import staged

# Fingerprints that are compared with each other directly.
LEAF = 1024
# Fingerprints that a shard should hold.
SHARD = 8192
# Fingerprints from which the tree over all shards is made.
TREE_ROWS = 1 << 16
# Shingles hashed together.
BLOCK = 1 << 18


def simhash(text: str, shingle: int) -> int:
    """The 64-bit fingerprint of a text's shingles; 0 for a text without words.

    A bit is set if it is set in the XXH64 hash (seed 42) of over half the shingles.
    """
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    hash_of = partial(xxhash.xxh64_intdigest, seed=42)
    count = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : min(start + BLOCK, count) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(hash_of, joined), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<u8")[0])


def split_by_distance(values: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and a distance that part ``values`` into two sides of fair size with few at the boundary."""
    best = None
    for vantage in values[np.linspace(0, len(values) - 1, 12).astype(int)]:
        counts = np.bincount(np.bitwise_count(values ^ vantage), minlength=65)
        inside = np.cumsum(counts)
        for distance in np.flatnonzero((inside >= len(values) // 4) & (inside <= len(values) - len(values) // 4)):
            both = counts[max(0, distance - radius + 1) : distance + 1].sum()
            cost = max(inside[distance], len(values) - inside[distance] + both) + both
            if best is None or cost < best[0]:
                best = cost, vantage, int(distance)
    return best and best[1:]


def both_sides(values: np.ndarray, vantage: np.uint64, distance: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the near side, and on the far side with those at the boundary."""
    away = np.bitwise_count(values ^ vantage).astype(int)
    return np.flatnonzero(away <= distance), np.flatnonzero(away > distance - radius)


def close_links(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every two of the distinct ``values`` that are close, one at most for each value and leaf."""
    waiting = deque([values])
    while waiting:
        part = waiting.pop()
        split = split_by_distance(part, radius) if len(part) > LEAF else None
        sides = both_sides(part, *split, radius) if split else ()
        if sides and max(map(len, sides)) < 0.9 * len(part):
            waiting.extend(part[side] for side in sides)
            continue
        yield from _linked(part, radius)


def _linked(part: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk from each unvisited value to those near it, so that each value is compared once with the unvisited ones."""
    busy = [np.flatnonzero((np.bitwise_count(part[i : i + LEAF, None] ^ part) <= radius).sum(axis=1) > 1) + i for i in range(0, len(part), LEAF)]
    left = part[np.concatenate(busy)] if busy else part[:0]
    while len(left):
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(frontier), LEAF):
                near |= (np.bitwise_count(left[:, None] ^ frontier[i : i + LEAF]) <= radius).any(axis=1)
            frontier, left = left[near], left[~near]
            if len(frontier):
                yield np.full(len(frontier), root), frontier


def _grow_tree(sample: np.ndarray, every: int, radius: int) -> list[tuple]:
    """Nodes ``(vantage, distance, near, far)``; a child below 0 is shard ``-child - 1``."""
    nodes: list = []
    shards = 0

    def grow(part: np.ndarray) -> int:
        nonlocal shards
        split = split_by_distance(part, radius) if len(part) * every > SHARD * len(sample) and len(part) >= 64 else None
        if not split:
            shards += 1
            return -shards
        at = len(nodes)
        nodes.append(None)
        near, far = both_sides(part, *split, radius)
        nodes[at] = (*split, grow(part[near]), grow(part[far]))
        return at

    root = grow(sample)
    return nodes if root == 0 else []


def _shards_of(values: np.ndarray, nodes: list[tuple], radius: int) -> Iterator[tuple[int, np.ndarray]]:
    waiting = [(0 if nodes else -1, values)]
    while waiting:
        at, part = waiting.pop()
        if at < 0:
            yield -at - 1, part
            continue
        vantage, distance, *children = nodes[at]
        waiting.extend((child, part[side]) for child, side in zip(children, both_sides(part, vantage, distance, radius)))


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """``a`` and ``b``: links between the values of ``fingerprint`` that connect all within ``radius`` bits of each other."""
    every = distinct.count()
    drawn = distinct.orderBy(F.xxhash64("fingerprint")).limit(TREE_ROWS).select("fingerprint").toPandas()
    nodes = _grow_tree(drawn["fingerprint"].to_numpy(np.int64).view(np.uint64), every, radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part in _shards_of(batch.column(0).to_numpy().view(np.uint64), nodes, radius):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), shard)), pa.array(part.view(np.int64))], names=["shard", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        found = list(close_links(np.unique(shard["fingerprint"].to_numpy()).view(np.uint64), radius))
        a, b = (np.concatenate([x[i] for x in found] or [np.array([], np.uint64)]).view(np.int64) for i in (0, 1))
        return pa.table({"a": a, "b": b})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (``a``, ``b``); connected nodes, and only they, share a label.

    In each round every node moves to the smallest of itself and its neighbours, in a
    hashed order, and links whose ends have met are dropped.  The hash (one to one on
    longs) keeps long chains from closing one step at a time.
    """
    edges = staged(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.select("node", F.xxhash64("node").alias("label"))
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        moves = staged(ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "moves")
        labels = staged(
            labels.join(moves, F.col("label") == F.col("a"), "left").select("node", F.coalesce("to", "label").alias("label")), "labels"
        )
        edges = staged(
            edges.join(moves.select("a", F.col("to").alias("new_a")), "a")
            .join(moves.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
            "links",
        )
    return labels


def group_near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document: its id, ``key`` (a hash of id and text), ``fingerprint`` (16 hex digits), ``component_id`` and ``group``.

    Fingerprints that differ in at most ``radius`` bits are linked, and ``component_id`` is
    the smallest id that links lead to.  Words are parted by ASCII white space and A-Z
    count as lower case.  Null and blank texts have fingerprint 0, which links like any
    other.  Rows without an id never name a component; one of only such rows has a
    null ``component_id``.  ``group`` is never null and tells components apart also where
    they hold the same ids.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py() or "", shingle) for text in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints)], names=["id", "key", "fingerprint"])

    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    prints = staged(texts.mapInArrow(take, texts.drop("text").schema.add("fingerprint", "long")), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    labels = components(staged(link_fingerprints(distinct, radius), "close"))
    linked = distinct.join(labels, F.col("fingerprint") == F.col("node")).select("fingerprint", "first_id", "label")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"), F.min("fingerprint").alias("group"))
    renamed = linked.join(smallest, "label").select("fingerprint", "component_id", "group")
    firsts = distinct.join(renamed, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("group", "fingerprint").alias("group")
    )
    # Read back as a table, so that Spark can split the join where many documents share a fingerprint.
    firsts = staged(firsts, "components")
    return prints.join(firsts, "fingerprint").select(
        F.col("id").alias(id_column), "key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents).select("doc_id", "fingerprint", "component_id")
