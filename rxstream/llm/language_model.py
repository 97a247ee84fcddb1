"""Score texts with a Katz backoff model of word pairs, learned from part of the documents.

A word that followed its predecessor in the training texts gets the discounted share of
that pair (Good-Turing discounts for counts up to 5).  The weight this leaves to a
predecessor goes to the words never seen behind it, by their own discounted share of all
words, and what is left there goes to unknown words.  So the probabilities behind any
predecessor add up to 1.

Words that make up a millionth of the training tokens are frequent; there can be no more
than a million of them, and every task gets their table, with what they need as contexts.
Everything else stays in shards: a rare word's pairs lie in the word's shard, a frequent
word's are spread by their context, so that no shard has to hold one word's whole traffic.
Pairs behind a rare word then meet in the shard of that context, which adds up its total
and its backoff weight.  Tasks hand each other arrays, not one row for each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.llm.common import shuffle_partitions, staged

# Words with this share of the training tokens are frequent; pairs with this share are scored on the spot.
FREQUENT_WORD = 1e-6
FREQUENT_PAIR = 1e-4
# Counts up to this one are discounted.
DISCOUNTED = 5
# Tokens that a task looks at together, and that a shard should hold.
CHUNK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 21

RARE = np.uint64(1 << 63)
PAIR_COLUMNS = ["before", *(f"with_{r}" for r in range(1, DISCOUNTED + 2)), "higher", "mass", "word", "held"]


def token_hashes(text: str | None) -> np.ndarray:
    """A 63-bit hash for each word, with A-Z in lower case, and one for the end of the text."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)


def discounts(with_count: list[int]) -> np.ndarray:
    """Katz's discount for each count from 0 to ``DISCOUNTED`` + 1; the last holds for all higher ones.

    ``with_count[r - 1]`` says how many items have count r.  Where these are too few to
    give a discount between 0 and 1, half a count is taken off.
    """
    n = [0.0, *map(float, with_count)]
    found = np.ones(DISCOUNTED + 2)
    beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good_turing = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond != 1 else 0.0
        found[r] = good_turing if 0 < good_turing < 1 else (r - 0.5) / r
    return found


def discounted(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return counts * discount[np.minimum(counts, DISCOUNTED + 1)]


@dataclass
class Words:
    """The frequent words, in the order of their hashes, with the shares of all words by count.

    A frequent word's code is its place from 1 on; the code of any other word is its
    hash with the highest bit set.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    discount: np.ndarray
    total: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return hashes | RARE
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, (at + 1).astype(np.uint64), hashes | RARE)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """The probability of a word with a count above 0."""
        return discounted(counts, self.discount) / self.total


@dataclass
class Pairs:
    """What the pairs of each frequent context add up to, and the counts of the most frequent pairs.

    Place 0 of ``total`` and ``backoff`` stands for all rare contexts and holds 1.
    """

    discount: np.ndarray
    total: np.ndarray
    backoff: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def learn_words(training: DataFrame, text_column: str) -> tuple[Words, float]:
    """The word table, and the probability of an unknown word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, Words(*[np.array([], np.uint64)] * 2, 0, 0, np.ones(1), 1)):
            words, counts = np.unique(chunk.words ^ RARE, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "held"])

    found = training.select(F.lit(0).cast("long").alias("key"), F.col(text_column).alias("text")).mapInArrow(count, "word long, held long")
    table = staged(found.groupBy("word").agg(F.sum("held").alias("held")), "words")
    sums = table.agg(F.sum("held"), F.count("*"), *[F.count_if(F.col("held") == r) for r in range(1, DISCOUNTED + 2)]).first()
    tokens, distinct, with_count = sums[0] or 0, sums[1], list(sums[2:])
    frequent = table.where(F.col("held") >= FREQUENT_WORD * tokens).orderBy("word").toArrow()
    discount = discounts(with_count)
    low = sum(r * n * (1 - discount[r]) for r, n in enumerate(with_count[:-1], 1))
    # Without low counts nothing is left for unknown words; they then count as one more token.
    total = tokens if low else tokens + 1
    hashes, counts = (frequent[c].to_numpy() for c in ("word", "held"))
    return Words(hashes.view(np.uint64), counts, tokens, distinct, discount, total), (low or 1) / total


@dataclass
class _Chunk:
    keys: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    before: np.ndarray


def _chunks(batches: Iterator[pa.RecordBatch], table: Words) -> Iterator[_Chunk]:
    """Texts (key, text) as word codes, each with the code that stands before it; the end of a text stands before its first word."""

    def chunk() -> _Chunk:
        words = table.codes(np.concatenate(texts))
        lengths = np.array(list(map(len, texts)))
        ends = np.cumsum(lengths)
        shifted = np.roll(words, 1)
        shifted[ends - lengths] = words[ends - 1]
        return _Chunk(np.array(keys, np.int64), lengths, words, shifted)

    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            texts.append(token_hashes(text.as_py()))
            held += len(texts[-1])
            if held >= CHUNK_TOKENS:
                yield chunk()
                keys, texts, held = [], [], 0
    if texts:
        yield chunk()


def _shards(words: np.ndarray, before: np.ndarray, shards: int) -> np.ndarray:
    """Rare words by themselves, frequent ones together with their context."""
    return _spread(np.where(words < RARE, words << np.uint64(32) ^ before, words), shards)


def _spread(codes: np.ndarray, shards: int) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)


def _places(codes: np.ndarray) -> np.ndarray:
    """The codes of frequent words, and 0 for rare ones."""
    return np.where(codes < RARE, codes, np.uint64(0)).astype(np.uint32)


def _packed(values: np.ndarray) -> bytes:
    """Their size in bytes, then compressed the values' first bytes, their second bytes and so on: alike bytes lie together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    packed = [x.as_buffer() for x in column if x.is_valid]
    planes = [pa.decompress(x[8:], int.from_bytes(x[:8].to_pybytes(), "little"), "zstd") for x in packed]
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in planes if x.size]
    return np.concatenate(parts) if parts else np.array([], kind)


def _packed_codes(codes: np.ndarray) -> tuple[bytes, bytes]:
    """Word codes in two parts: four bytes for each, and the whole code of the rare ones."""
    return _packed(_places(codes)), _packed(codes[codes >= RARE])


def _unpacked_codes(places: pa.ChunkedArray, rare: pa.ChunkedArray) -> np.ndarray:
    codes = _unpacked(places, np.uint32).astype(np.uint64)
    codes[codes == 0] = _unpacked(rare, np.uint64)
    return codes


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def _dealt(shard_of: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each shard with its part of the columns, in their order."""
    order = np.argsort(shard_of, kind="stable")
    starts = _starts(shard_of[order])
    for part in np.split(order, starts[1:]):
        yield int(shard_of[part[0]]), *(c[part] for c in columns)


def context_weights(held: np.ndarray, low: np.ndarray, left: np.ndarray, mass: np.ndarray, unknown: float) -> tuple[np.ndarray, np.ndarray]:
    """What the pair counts of each context are divided by, and the weight of the words never seen behind it.

    ``held`` sums the counts of its pairs, ``low`` those that are discounted, ``left`` what
    the discounts take off, and ``mass`` the shares that the words seen behind it have of all words.
    """
    total = held + (low == 0)
    # At least the unknown words are never seen behind a context.
    return total, np.where(low == 0, 1, left) / total / np.maximum(1 - mass, unknown)


def learn_pairs(training: DataFrame, text_column: str, words: Words, unknown: float, shards: int) -> Pairs:
    """Count all pairs in their shards, and add up what each frequent context needs to know of its pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, words):
            order = np.lexsort((chunk.before, chunk.words))
            word, before = chunk.words[order], chunk.before[order]
            starts = _starts(word, before)
            held = np.diff(starts, append=len(order)).astype(np.uint32)
            word, before = word[starts], before[starts]
            rows = [(s, *_packed_codes(w), *_packed_codes(b), _packed(n)) for s, w, b, n in _dealt(_shards(word, before, shards), word, before, held)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["shard", "word", "rare_word", "before", "rare_before", "held"])

    def add_up(shard: pa.Table) -> pa.Table:
        word, before = (_unpacked_codes(shard[c], shard[f"rare_{c}"]) for c in ("word", "before"))
        held = _unpacked(shard["held"], np.uint32)
        order = np.lexsort((before, word))
        starts = _starts(word[order], before[order])
        held = np.add.reduceat(held[order].astype(np.int64), starts)
        word, before = word[order][starts], before[order][starts]
        share = words.share(_word_counts(words, word, held))
        context, at = np.unique(_places(before), return_inverse=True)
        low = [np.bincount(at, held == r, len(context)).astype(np.int64) for r in range(1, DISCOUNTED + 2)]
        higher = np.bincount(at, np.where(held > DISCOUNTED, held, 0), len(context)).astype(np.int64)
        hot = np.flatnonzero(held >= max(FREQUENT_PAIR * words.tokens, DISCOUNTED + 1))
        hot = hot[(word[hot] < RARE) & (before[hot] < RARE)]
        sums = [context, *low, higher, np.bincount(at, share, len(context))]
        columns = [np.concatenate([c, np.zeros(len(hot), c.dtype)]) for c in sums]
        columns[0][len(context) :] = before[hot]
        pair = [np.concatenate([np.zeros(len(context), np.int64), x[hot].astype(np.int64)]) for x in (word, held)]
        return pa.table([pa.array(c.astype(np.int64) if c.dtype == np.uint32 else c) for c in [*columns, *pair]], PAIR_COLUMNS)

    dealt = training.select(F.lit(0).cast("long").alias("key"), F.col(text_column).alias("text")).mapInArrow(
        count, "shard long, word binary, rare_word binary, before binary, rare_before binary, held binary"
    )
    schema = ", ".join(f"{c} {'double' if c == 'mass' else 'long'}" for c in PAIR_COLUMNS)
    summed = staged(dealt.groupBy("shard").applyInArrow(add_up, schema), "pairs")
    # One row for each frequent word and one for all others, and one for each pair above its share: these shares bound both.
    contexts = summed.where("word = 0").groupBy("before").agg(*[F.sum(c).alias(c) for c in PAIR_COLUMNS[1:-2]]).toArrow()
    hot = summed.where("word > 0").select("before", "word", "held").toArrow()

    column = {c: contexts[c].to_numpy() for c in PAIR_COLUMNS[:-2]}
    with_count = [column[f"with_{r}"] for r in range(1, DISCOUNTED + 2)]
    discount = discounts([int(n.sum()) for n in with_count])
    low = sum(r * n for r, n in enumerate(with_count[:-1], 1))
    left = sum(r * n * (1 - discount[r]) for r, n in enumerate(with_count[:-1], 1))
    total, backoff = np.ones(len(words.hashes) + 1), np.ones(len(words.hashes) + 1)
    total[column["before"]], backoff[column["before"]] = context_weights(low + column["higher"], low, left, column["mass"], unknown)
    total[0] = backoff[0] = 1
    keys = hot["word"].to_numpy() << 32 | hot["before"].to_numpy()
    order = np.argsort(keys)
    return Pairs(discount, total, backoff, keys[order].astype(np.uint64), hot["held"].to_numpy()[order])


def _word_counts(words: Words, word: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The count of each pair's word: from the table, or for rare words, whose pairs are all here in the order of the words, their sum."""
    starts = _starts(word)
    counts = np.repeat(np.add.reduceat(held, starts), np.diff(starts, append=len(word)))
    frequent = word < RARE
    counts[frequent] = words.counts[word[frequent].astype(np.int64) - 1]
    return counts


def score_texts(
    documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where ``held_out`` is false or null.  Tokens are words, parted
    by ASCII white space, and the end of the text; ``n_known`` of them occur in training
    texts.  Scores are log10 probabilities of the whole text: ``score`` by the backoff model,
    ``base_score`` by single words with one added to each count.  Null and empty texts have
    only their end.  Repeated rows are learned from and scored each; further columns are left out.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"),
    ).withColumn("key", F.xxhash64("id", "text").bitwiseAND(F.lit(-2)) + (~F.col("held_out")).cast("long"))
    training = rows.where(~F.col("held_out"))
    words, unknown = learn_words(training, "text")
    shards = max(shuffle_partitions(documents.sparkSession), words.tokens // SHARD_TOKENS + 1)
    pairs = learn_pairs(training, "text", words, unknown, shards)

    dealt = rows.select("key", "text").mapInArrow(
        partial(_ask, words, pairs, shards),
        "shard long, documents binary, lengths binary, word binary, rare_word binary, before binary, rare_before binary, sums binary",
    )
    scored = dealt.groupBy("shard").applyInArrow(
        lambda shard: _answer(words, unknown, pairs, shards, shard),
        "part long, documents binary, sums binary, context binary, held binary, count binary, repeats binary",
    )
    weighed = scored.groupBy("part").applyInArrow(
        lambda part: _weigh(words, unknown, pairs, shards, part), "part long, documents binary, sums binary"
    )
    sums = weighed.groupBy("part").applyInArrow(_add_up, "key long, copies long, n_tokens long, n_known long, base double, score double")
    base = float(np.log10(words.tokens + words.distinct + 1))
    return rows.select("id", "held_out", "key").join(sums, "key").select(
        F.col("id").alias(id_column), "held_out", (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        ((F.col("base") - F.col("n_tokens") * base) / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"),
    )


def _ask(words: Words, pairs: Pairs, shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score what the tables at hand can tell, and send the other pairs to their shards.

    ``sums`` holds, for each document, its copies, tokens, known tokens, and the sums for both scores.
    """
    names = ["shard", "documents", "lengths", "word", "rare_word", "before", "rare_before", "sums"]
    log_count = np.log10(words.counts + 1.0)
    for chunk in _chunks(batches, words):
        document = np.repeat(np.arange(len(chunk.keys)), chunk.lengths)
        frequent = chunk.words < RARE
        place = np.where(frequent, chunk.words, 1).astype(np.int64) - 1
        base = np.where(frequent, log_count[place], 0.0) if len(log_count) else np.zeros(len(place))
        context = _places(chunk.before)
        key = chunk.words << np.uint64(32) | context
        at = np.minimum(np.searchsorted(pairs.keys, key), max(0, len(pairs.keys) - 1))
        hot = frequent & (context > 0) & (pairs.keys[at] == key) if len(pairs.keys) else np.zeros(len(key), bool)
        score = np.zeros(len(key))
        score[hot] = np.log10(pairs.counts[at[hot]] / pairs.total[context[hot]])
        add = partial(np.bincount, document, minlength=len(chunk.keys))
        sums = np.stack([np.ones(len(chunk.keys)), chunk.lengths, add(frequent), add(base), add(score)], axis=1)
        part = chunk.keys.view(np.uint64) % np.uint64(shards)
        rows = [(s, _packed(keys), *[None] * 5, _packed(own)) for s, keys, own in _dealt(part, chunk.keys, sums)]
        word, before, document = (x[~hot] for x in (chunk.words, chunk.before, document))
        for shard, w, b, d in _dealt(_shards(word, before, shards), word, before, document) if len(word) else ():
            starts = _starts(d)
            lengths = np.diff(starts, append=len(d)).astype(np.uint32)
            rows.append((shard, _packed(chunk.keys[d[starts]]), _packed(lengths), *_packed_codes(w), *_packed_codes(b), None))
        kinds = [pa.int64(), *[pa.binary()] * 7]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def _answer(words: Words, unknown: float, pairs: Pairs, shards: int, shard: pa.Table) -> pa.Table:
    """Count the pairs of a shard in training texts (odd keys), score them, and send each document's sums to its part.

    Pairs behind a rare word are scored but for the weight of their context, and go on to its part.
    """
    asked = shard.filter(shard["sums"].is_null())
    ready = shard.filter(shard["sums"].is_valid())
    out = [(shard["shard"][0].as_py(), d, s, *[None] * 4) for d, s in zip(ready["documents"].to_pylist(), ready["sums"].to_pylist())]
    if len(asked):
        document = np.repeat(_unpacked(asked["documents"], np.int64), _unpacked(asked["lengths"], np.uint32))
        word, before = (_unpacked_codes(asked[c], asked[f"rare_{c}"]) for c in ("word", "before"))
        order = np.lexsort((before, word))
        word, before, document = word[order], before[order], document[order]
        starts = _starts(word, before)
        repeats = np.diff(starts, append=len(word))
        held = np.add.reduceat(document & 1, starts)
        word, before = word[starts], before[starts]
        count = _word_counts(words, word, held)
        alone = np.where(count > 0, words.share(count), unknown)
        context = _places(before)
        seen = discounted(held, pairs.discount) / pairs.total[context]
        score = np.log10(np.where(held > 0, seen, pairs.backoff[context] * alone))
        rare = word >= RARE
        base = np.where(rare, np.log10(count + 1.0), 0.0)
        open_pairs = context == 0
        part = _spread(before[open_pairs], shards)
        by_pair = _dealt(part, *(x[open_pairs] for x in (before, held, count, repeats))) if len(part) else ()
        by_token = _dealt(np.repeat(part, repeats[open_pairs]), document[np.repeat(open_pairs, repeats)]) if len(part) else ()
        out += [(p, _packed(d), None, *map(_packed, columns)) for (p, *columns), (_, d) in zip(by_pair, by_token)]
        keys, at = np.unique(document, return_inverse=True)
        zero = np.zeros(len(keys))
        columns = [np.bincount(at, np.repeat(x, repeats), len(keys)) for x in (rare & (count > 0), base, score)]
        sums = np.stack([zero, zero, *columns], axis=1)
        out += [(p, _packed(k), _packed(s), *[None] * 4) for p, k, s in _dealt(keys.view(np.uint64) % np.uint64(shards), keys, sums)]
    names = ["part", "documents", "sums", "context", "held", "count", "repeats"]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out), [pa.int64(), *[pa.binary()] * 6])], names)


def _weigh(words: Words, unknown: float, pairs: Pairs, shards: int, part: pa.Table) -> pa.Table:
    """Add the weights of the rare contexts of a part to the scores of the documents that they stand in.

    All pairs seen behind such a context are here, each once with all its ``repeats`` in documents.
    """
    asked, ready = part.filter(part["sums"].is_null()), part.filter(part["sums"].is_valid())
    out = []
    if len(ready):
        keys, added = _sums_by_document(ready)
        out.append((part["part"][0].as_py(), _packed(keys), _packed(np.stack(added, axis=1))))
    if len(asked):
        held, count, repeats = (_unpacked(asked[c], np.int64) for c in ("held", "count", "repeats"))
        context, at = np.unique(_unpacked(asked["context"], np.uint64), return_inverse=True)
        off = held - discounted(held, pairs.discount)
        share = np.where(held > 0, words.share(count), 0.0)
        sums = [np.bincount(at, x, len(context)) for x in (held, np.where(held <= DISCOUNTED, held, 0), off, share)]
        total, backoff = context_weights(*sums, unknown)
        weight = np.where(held > 0, -np.log10(total)[at], np.log10(backoff)[at])
        keys, at = np.unique(_unpacked(asked["documents"], np.int64), return_inverse=True)
        sums = np.zeros((len(keys), 5))
        sums[:, 4] = np.bincount(at, np.repeat(weight, repeats), len(keys))
        out += [(p, _packed(k), _packed(s)) for p, k, s in _dealt(keys.view(np.uint64) % np.uint64(shards), keys, sums)]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out), [pa.int64(), pa.binary(), pa.binary()])], ["part", "documents", "sums"])


def _sums_by_document(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, at = np.unique(_unpacked(rows["documents"], np.int64), return_inverse=True)
    sums = _unpacked(rows["sums"], np.float64).reshape(-1, 5)
    return keys, [np.bincount(at, sums[:, i], len(keys)) for i in range(5)]


def _add_up(part: pa.Table) -> pa.Table:
    keys, added = _sums_by_document(part)
    names = ["key", "copies", "n_tokens", "n_known", "base", "score"]
    return pa.table([pa.array(keys), *[pa.array(np.rint(x).astype(np.int64)) for x in added[:3]], *map(pa.array, added[3:])], names)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model of about six sevenths of them; the others are held out by a checksum of their ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents, held_out)
