"""Rank all documents for each search item by the words that they share.

Documents are first cut down to the words that occur in items, which is all that scores
need.  Then each task ranks its documents in blocks.  A block has one bitmap for each word,
and an item's bitmaps side by side give each document a mask of the words that it holds.
Documents with the same mask cannot score more than the sum of the highest scores that its
words reach in the block, so masks are evaluated from the highest such sum down, until it
falls below the last place of the item's ranking.  The rankings of the tasks are merged by
Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.llm.common import staged

# Items searched in one pass over the documents.
ITEMS_TOGETHER = 500
# Bits in the bitmaps of one block, held as bytes while masks are made.
BLOCK_BITS = 1 << 25
# First rankings are merged in this many parts for each item.
PARTS = 64

# Words are runs of letters and digits, A-Z in lower case; beyond ASCII every character counts as a letter.
_CLEANED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def search_words(text: str | None) -> list[bytes]:
    """The words of a text in order, repeats included, in UTF-8."""
    return text.encode().translate(_CLEANED).split() if text else []


class Ranking(NamedTuple):
    """The best documents of one item so far, best first."""

    scores: np.ndarray
    documents: np.ndarray

    def merged(self, scores: np.ndarray, documents: np.ndarray, k: int) -> Ranking:
        scores, documents = np.concatenate([self.scores, scores]), np.concatenate([self.documents, documents])
        best = np.lexsort((documents, -scores))[:k]
        return Ranking(scores[best], documents[best])


class Block:
    """Some documents with the ``scores`` of their words, document by document."""

    def __init__(self, documents: np.ndarray, starts: np.ndarray, words: np.ndarray, scores: np.ndarray, vocabulary: int):
        self.documents, self.starts, self.words, self.scores = documents, starts, words, scores
        self.bitmaps = np.zeros((vocabulary, len(documents)), bool)
        self.bitmaps[words, np.repeat(np.arange(len(documents)), np.diff(starts))] = True
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, words, scores)

    def masks(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mask number of each document, and the most that a document with each mask can score."""
        number, highest = np.zeros(len(self.documents), np.int64), np.zeros(1, np.int64)
        for start in range(0, len(item), 32):
            words = item[start : start + 32]
            packed = np.packbits(self.bitmaps[words], axis=0, bitorder="little").astype(np.int64)
            mask = sum(row << (8 * i) for i, row in enumerate(packed))
            # Masks of longer items are numbered anew after every 32 words.
            found, number = np.unique((number << 32) | mask, return_inverse=True)
            highest = highest[found >> 32] + sum(((found >> i) & 1) * self.highest[word] for i, word in enumerate(words))
        return number, highest

    def score(self, rows: np.ndarray, in_item: np.ndarray) -> np.ndarray:
        """The scores of some documents that hold words of the item."""
        held = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(held)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + held, held)
        return np.add.reduceat(self.scores[at] * in_item[self.words[at]], ends - held)

    def rank(self, item: np.ndarray, ranking: Ranking, k: int) -> Ranking:
        """``ranking`` with the documents of this block that belong in it."""
        number, highest = self.masks(item)
        in_item = np.zeros(len(self.highest), bool)
        in_item[item] = True
        most = highest[number]
        order = np.argsort(-most, kind="stable")
        most = most[order]
        # Documents that hold none of the words come last.
        start, end, step = 0, np.searchsorted(-most, 0), 4 * k
        while start < end:
            least = ranking.scores[-1] if len(ranking.scores) == k else 1
            if most[start] < least:
                break
            # Whole masks, as many as hold ``step`` documents, that can still reach the ranking.
            stop = min(np.searchsorted(-most, -most[min(start + step, end) - 1], "right"), np.searchsorted(-most, -least, "right"))
            rows = order[start:stop]
            scores = self.score(rows, in_item)
            held = scores > 0
            ranking = ranking.merged(scores[held], self.documents[rows[held]], k)
            start, step = stop, 2 * step
        return ranking


def _keep_item_words(documents: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """For each document its id, ``n_words`` of all kinds, and the numbers and ``counts`` of its ``words`` that occur in items."""
    known = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            totals, words, counts = [], [], []
            for text in batch.column(1):
                found = search_words(text.as_py())
                held = Counter(map(number, found))
                held.pop(None, None)
                totals.append(len(found)), words.append(list(held)), counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "n_words", "words", "counts"],
            )

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(count, "id long, n_words long, words array<int>, counts array<long>")


def _search_together(documents: DataFrame, items: dict[int, list[bytes]], k: int, id_column: str, text_column: str) -> DataFrame:
    """The rankings of a bounded number of items, as ``item_id``, ``id``, ``score``."""
    numbers = {word: i for i, word in enumerate(sorted({w for words in items.values() for w in words}))}
    asked = {item: np.array(sorted(numbers[w] for w in words), np.int64) for item, words in items.items()}
    index = staged(_keep_item_words(documents, numbers, id_column, text_column), "item-words")
    document_count, word_count = index.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for word, held in index.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * document_count + 2) / (2 * held + 1)))
    rows_together = max(1, BLOCK_BITS // max(1, len(numbers)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        rankings = dict.fromkeys(asked, Ranking(none, none))
        for whole in batches:
            for start in range(0, len(whole), rows_together):
                batch = whole.slice(start, rows_together)
                ids, totals = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                held = pc.list_value_length(batch.column(2)).to_numpy()
                words, counts = (batch.column(i).flatten().to_numpy() for i in (2, 3))
                damping = np.repeat(50 + (50 * totals * document_count) // word_count, held)
                scores = weights[words] * ((1_000_000_000 * counts) // (1000 * counts + 20 * damping))
                block = Block(ids, np.concatenate([[0], np.cumsum(held)]), words, scores, len(weights))
                for item, item_words in asked.items():
                    rankings[item] = block.rank(item_words, rankings[item], k)
        for item, (scores, ids) in rankings.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item_id", "id", "score"])

    return index.where("id IS NOT NULL AND size(words) > 0").mapInArrow(rank, "item_id long, id long, score long")


def search(
    documents: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` (from 1), the document's id, ``score``.

    A word counts for more the fewer documents hold it and the more often the document
    does, less so in long documents.  Each word of an item counts once.  Equal scores go
    by ascending id.  Items that share an id are one item with the words of all.
    Documents and items without an id are not ranked, but such documents count in the
    statistics.  Repeated rows are ranked each.  Items are searched in blocks, each with a
    pass over all documents.
    """
    spark = documents.sparkSession
    asked = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text")).where("item_id IS NOT NULL")
    blocks = asked.count() // ITEMS_TOGETHER + 1
    rankings = []
    for block in range(blocks):
        words: dict[int, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            words.setdefault(item, set()).update(search_words(text))
        if words:
            rankings.append(_search_together(documents, {i: sorted(w) for i, w in words.items()}, k, id_column, text_column))
    if not rankings:
        return spark.createDataFrame([], f"item_id long, rank int, {id_column} long, score long")

    def best(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    parts = reduce(DataFrame.unionByName, rankings).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    return best(best(parts, "item_id", "part").drop("rank"), "item_id").select("item_id", "rank", F.col("id").alias(id_column), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each ``benchmark`` item, to find leaked benchmark texts."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
