"""Align the tokens that two tokenizers cut the same text into.

Each tokenizer gives a sparse 0/1 matrix that says which bytes a token covers, tokens by
rows.  The product of one matrix with the transpose of the other has an entry for every
pair of tokens that overlap: the number of bytes that they share.  Where both tokenizers
end a token, the text is cut into groups, and the product of the matrices of tokens and
groups links all tokens of a group.  Matrices are held by compressed rows and multiplied
row by row: a row of the product gathers the rows of the second factor that the
row of the first one names.

How often two vocabulary entries are linked in the whole corpus is counted in Spark.  The
most frequent pairs, a bounded number, are sent to all workers; links of rarer pairs
find their counts by a join.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from rxstream.llm.common import staged, top_cutoff
from rxstream.llm.tokenizer import _byte_of_symbol, load_encoder, tokenizer_path

# Bytes of text whose tokens are aligned together, so that matrices stay small.
RUN_BYTES = 1 << 20
# Pairs whose counts are sent to every worker, at 17 bytes each.
FREQUENT_PAIRS = 2_000_000


class Rows(NamedTuple):
    """A sparse matrix by compressed rows: row ``i`` has ``values[starts[i]:starts[i + 1]]`` in the ``columns`` of the same places."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def membership(sizes: np.ndarray) -> Rows:
    """Row ``i`` covers the next ``sizes[i]`` columns."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(starts, np.arange(starts[-1], dtype=np.int32), np.ones(starts[-1], np.int32))


def transposed_membership(sizes: np.ndarray) -> Rows:
    """The transpose of ``membership(sizes)``: each row has one entry."""
    total = int(sizes.sum())
    return Rows(np.arange(total + 1, dtype=np.int32), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.ones(total, np.int32))


def row_entries(left: Rows, right: Rows) -> np.ndarray:
    """How many products each entry of ``left`` adds to ``left @ right``."""
    return np.diff(right.starts)[left.columns]


def product(left: Rows, right: Rows) -> Rows:
    """``left @ right``, for factors whose rows and columns both ascend, so that products of one place come together."""
    each = row_entries(left, right)
    ends = np.cumsum(each)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + each, each)
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1, dtype=np.int32), np.diff(left.starts)), each)
    columns, values = right.columns[taken], np.repeat(left.values, each) * right.values[taken]
    if not len(rows):
        return Rows(np.zeros(len(left.starts), np.int64), columns, values)
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])]))
    return Rows(np.searchsorted(rows[first], np.arange(len(left.starts))), columns[first], np.add.reduceat(values, first))


def _load_pieces(path: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    spelling = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    # Pieces write a space as U+2581, and single bytes as <0xHH>.
    entries = [bytes([int(s[3:5], 16)]) if pieces.is_byte(i) else s.replace("\u2581", " ").encode() for i, s in enumerate(spelling)]
    return lambda text: np.array(pieces.encode(text, num_threads=1), np.int64), entries


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """A function from a text to its token ids, in which special tokens' strings are plain text, and the bytes of each id."""
    if path.endswith(".model"):
        return _load_pieces(path)

    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    plain.no_padding()
    plain.no_truncation()
    plain.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        special = [t["content"] for t in json.load(file)["added_tokens"]]
    encode, symbols = load_encoder(path), _byte_of_symbol()
    entries = [b""] * plain.get_vocab_size()
    for entry, number in plain.get_vocab(with_added_tokens=False).items():
        entries[number] = bytes(symbols[c] for c in entry) if entry not in special else b""

    def encode_plain(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
        return encode(text)

    return encode_plain, entries


class Alignment(NamedTuple):
    """The tokens of several texts one after another, with ``a_end`` and ``b_end`` tokens up to the end of each text.

    ``a_in_group`` and ``b_in_group`` count the tokens of each group.
    """

    a: np.ndarray
    b: np.ndarray
    a_end: np.ndarray
    b_end: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_in_group: np.ndarray
    b_in_group: np.ndarray

    def overlaps(self) -> Rows:
        """Entry (i, j): the bytes that token i of A and token j of B share."""
        return product(membership(self.a_sizes), transposed_membership(self.b_sizes))

    def group_factors(self) -> tuple[Rows, Rows]:
        """Their product has an entry (i, j) for each token i of A and j of B in one group."""
        return transposed_membership(self.a_in_group), membership(self.b_in_group)


def align(texts: list[str | None], tokenizer_a: str, tokenizer_b: str) -> Alignment:
    """The tokens of ``texts`` by A, which gets a space before the text, and by B, which puts one there itself.

    A text has no tokens if it is null, empty, or not what the tokens of A or B spell.
    """
    encode_a, bytes_a = load_vocabulary(tokenizer_a)
    encode_b, bytes_b = load_vocabulary(tokenizer_b)
    none = np.zeros(0, np.int64)
    a, b = [], []
    for text in texts:
        ids_a, ids_b = none, none
        if text:
            spaced = " " + text
            ids_a, ids_b = encode_a(spaced), encode_b(text)
            spelled = spaced.encode()
            if b"".join([bytes_a[i] for i in ids_a.tolist()]) != spelled or b"".join([bytes_b[i] for i in ids_b.tolist()]) != spelled:
                ids_a, ids_b = none, none
        a.append(ids_a)
        b.append(ids_b)
    a_end, b_end = np.cumsum([len(x) for x in a]), np.cumsum([len(x) for x in b])
    a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
    a_sizes, b_sizes = _sizes(tokenizer_a)[a], _sizes(tokenizer_b)[b]
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    # Both end with the last byte, so each end of B has an end of A at or behind it.
    at = np.searchsorted(a_ends, b_ends)
    closing = np.flatnonzero(a_ends[at] == b_ends)
    return Alignment(a, b, a_end, b_end, a_sizes, b_sizes, np.diff(at[closing], prepend=-1), np.diff(closing, prepend=-1))


@lru_cache(maxsize=4)
def _sizes(path: str) -> np.ndarray:
    return np.array([len(x) for x in load_vocabulary(path)[1]], np.int64)


@lru_cache(maxsize=2)
def _spelled_ids(count: int) -> np.ndarray:
    """The digits of each number below ``count``, closed by a comma, a bar or a semicolon (one row for each), in 8 bytes filled up with zeros."""
    return np.frombuffer(b"".join(f"{i}{end}".encode().ljust(8, b"\0") for end in ",|;" for i in range(count)), np.uint64).reshape(3, count)


def spell_groups(found: Alignment, id_count: int) -> list[bytes]:
    """For each text its groups as ``a1,a2|b1;a3|b2,b3``: the ids of A and B, in order; all are below ``id_count``."""
    a_before = np.cumsum(found.a_in_group)
    b_after = np.cumsum(found.b_in_group)
    b_before = b_after - found.b_in_group
    ids = np.empty(len(found.a) + len(found.b), np.int64)
    ids[np.arange(len(found.a)) + np.repeat(b_before, found.a_in_group)] = found.a
    ids[np.arange(len(found.b)) + np.repeat(a_before, found.b_in_group)] = found.b
    ends = np.zeros(len(ids), np.int8)
    ends[a_before + b_before - 1] = 1
    ends[a_before + b_after - 1] = 2
    spelled = _spelled_ids(id_count)[ends, ids]
    stops = [0, *(found.a_end + found.b_end)]
    return [spelled[start:stop].tobytes().translate(None, b"\0")[:-1] for start, stop in zip(stops, stops[1:])]


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``RUN_BYTES`` of text each."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        held += size or 0
        if held >= RUN_BYTES:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _texts(documents: DataFrame, carried: list[str], text_column: str) -> DataFrame:
    return documents.select(F.struct(*carried).alias("row"), F.col(text_column).alias("text"))


def token_links(
    documents: DataFrame, tokenizer_a: str, tokenizer_b: str, carried: list[str], text_column: str = "text", by_group: bool = False
) -> DataFrame:
    """One row for each pair of linked tokens: ``row``, their places ``a`` and ``b`` in the text, their ids, and ``shared``.

    Tokens are linked if they share bytes (``shared`` of them), or, ``by_group``, if they
    lie in one group.  ``row`` is a struct of the ``carried`` columns.  See ``align`` for
    texts without tokens.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = align([batch.column(1)[row].as_py()], tokenizer_a, tokenizer_b)
                left, right = found.group_factors() if by_group else (membership(found.a_sizes), transposed_membership(found.b_sizes))
                # Rows of a product do not depend on each other, so a long text is linked in parts.
                steps = np.cumsum(np.add.reduceat(row_entries(left, right), left.starts[:-1])) // RUN_BYTES if len(found.a) else np.zeros(0)
                for part in np.split(np.arange(len(found.a)), np.flatnonzero(np.diff(steps)) + 1):
                    if not len(part):
                        continue
                    low, high = left.starts[part[0]], left.starts[part[-1] + 1]
                    linked = product(Rows(left.starts[part[0] : part[-1] + 2] - low, left.columns[low:high], left.values[low:high]), right)
                    a = np.repeat(part, np.diff(linked.starts))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.full(len(a), row))),
                         *(pa.array(x.astype(np.int64)) for x in (a, linked.columns, found.a[a], found.b[linked.columns], linked.values))],
                        names=["row", "a", "b", "a_id", "b_id", "shared"],
                    )

    texts = _texts(documents, carried, text_column)
    schema = texts.drop("text").schema
    for name in ("a", "b", "a_id", "b_id", "shared"):
        schema = schema.add(name, "long")
    return texts.mapInArrow(link, schema)


def _summarise(tokenizer_a: str, tokenizer_b: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From texts to the counts of their tokens, groups and links, and their distinct linked pairs."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_a, size_b = len(_sizes(tokenizer_a)), len(_sizes(tokenizer_b))
        for batch in batches:
            for start, stop in _runs(batch.column(1)):
                found = align(batch.column(1)[start:stop].to_pylist(), tokenizer_a, tokenizer_b)
                texts = np.arange(stop - start)
                a_counts, b_counts = np.diff(found.a_end, prepend=0), np.diff(found.b_end, prepend=0)
                linked = found.overlaps()
                text_of_a = np.repeat(texts, a_counts)
                a = np.repeat(np.arange(len(found.a)), np.diff(linked.starts))
                group_text = text_of_a[np.cumsum(found.a_in_group) - 1]
                left, right = found.group_factors()
                pairs, times = np.unique((text_of_a[a] * size_a + found.a[a]) * size_b + found.b[linked.columns], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * size_a * size_b), pa.int32())

                def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> pa.Array:
                    return pa.array(np.bincount(of, weights, len(texts)).astype(np.int64))

                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(a_counts), pa.array(b_counts), per_text(group_text), per_text(text_of_a[a]),
                     per_text(text_of_a, row_entries(left, right)), pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in spell_groups(found, max(size_a, size_b))]),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs % (size_a * size_b))), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
                    names=["row", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "pairs", "times"],
                )

    return summarise


def align_documents(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, carried: list[str], text_column: str = "text") -> DataFrame:
    """One row for each document: how its tokens by A and B are linked, and how common these links are in the corpus.

    Columns: ``row`` (a struct of the ``carried`` columns); ``n_a``, ``n_b``, ``n_groups``;
    ``n_links`` of overlapping tokens and ``n_group_links`` of tokens in one group;
    ``groups_sha256`` of the groups' spelling (see ``spell_groups``), ``''`` without
    tokens; ``n_best``, the links whose pair of ids is the most frequent one of its B id in
    all documents, ties included; ``count_sum``, the links' frequencies added up.
    Repeated rows count each; see ``align`` for texts without tokens.
    """
    spark = documents.sparkSession
    texts = _texts(documents, carried, text_column)
    schema = texts.drop("text").schema
    for name in ("n_a", "n_b", "n_groups", "n_links", "n_group_links"):
        schema = schema.add(name, "long")
    schema = schema.add("groups_sha256", "string").add("pairs", ArrayType(LongType())).add("times", ArrayType(IntegerType()))
    linked = staged(texts.mapInArrow(_summarise(tokenizer_a, tokenizer_b), schema).withColumn("number", F.monotonically_increasing_id()), "token-links")

    size_b = len(_sizes(tokenizer_b))
    totals = linked.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("held"))
    totals = staged(totals, "pair-counts")
    # One row for each id of B at most.
    highest = totals.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("held").alias("highest"))
    counts = staged(
        totals.join(F.broadcast(highest), F.col("pair") % size_b == F.col("b")).select("pair", "held", (F.col("held") == F.col("highest")).alias("best")), "pair-ranks"
    )
    # Of the pairs at the cutoff itself there may be any number, so they count as rare.
    is_frequent = F.col("held") > (top_cutoff(counts, "held", FREQUENT_PAIRS) or 0)
    table = counts.where(is_frequent).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(table[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("pair", "held", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held, best = known.value
        for batch in batches:
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            asked, times = columns["pairs"].flatten().to_numpy(), columns["times"].flatten().to_numpy()
            rows = np.repeat(np.arange(len(batch)), pc.list_value_length(columns["pairs"]).to_numpy())
            at = np.minimum(np.searchsorted(pair, asked), max(len(pair) - 1, 0))
            found = pair[at] == asked if len(pair) else np.zeros(len(asked), bool)
            at, rare = at[found], ~found

            def total(weights: np.ndarray) -> pa.Array:
                sums = np.concatenate([[0], np.cumsum(weights)])
                ends = np.searchsorted(rows[found], np.arange(len(batch) + 1))
                return pa.array((sums[ends[1:]] - sums[ends[:-1]]).astype(np.int64))

            offsets = pa.array(np.searchsorted(rows[rare], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [columns["number"], total(times[found] * best[at]), total(times[found] * held[at]),
                 pa.ListArray.from_arrays(offsets, pa.array(asked[rare])), pa.ListArray.from_arrays(offsets, pa.array(times[rare]))],
                names=["number", "n_best", "count_sum", "pairs", "times"],
            )

    scored = staged(
        linked.select("number", "pairs", "times").mapInArrow(look_up, "number long, n_best long, count_sum long, pairs array<long>, times array<int>"), "link-scores"
    )
    rest = (
        scored.select("number", F.inline(F.arrays_zip("pairs", "times"))).join(counts.where(~is_frequent), F.col("pairs") == F.col("pair"))
        .groupBy("number").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("held")).alias("rare_sum"))
    )
    sums = scored.drop("pairs", "times").join(rest, "number", "left").select(
        "number", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum")
    )
    return linked.drop("pairs", "times").join(sums, "number").drop("number")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on each text of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_documents(documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), ["doc_id"])
    return aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
