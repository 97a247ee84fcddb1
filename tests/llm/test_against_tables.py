"""The corpus operators over whole test tables, against plain Python that computes the same."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxstream.llm import licences, mixing, near_duplicates, packing, quality_model, quality_rules, tokenizer, url_filter, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, table_dir):
    return spark.read.parquet(f"{table_dir}/documents.parquet").collect()


def test_urls_get_the_longest_fitting_rule(spark, table_dir):
    def judge(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1], found[2]) if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in url_filter.CRAWL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    pages = spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "url").collect()
    got = [tuple(r) for r in url_filter.crawl_verdicts(spark, table_dir).collect()]
    assert Counter(got) == Counter((p.page_id, *judge(p.url)) for p in pages)
    assert {r[3] for r in got} >= {"org/", None}


def test_token_counts_are_those_of_the_library(spark, table_dir, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer.tokenizer_path())
    got = {r.doc_id: tuple(r)[1:] for r in tokenizer.document_tokens(spark, table_dir).collect()}
    for d in documents:
        n = len(library.encode(d.text or "", add_special_tokens=False).ids)
        assert got[d.doc_id] == (len((d.text or "").encode()), n, n > 512)
    assert len(got) == len(documents)


def test_fingerprint_groups_match_all_pairs(spark, table_dir, documents):
    import xxhash

    def fingerprint(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([fingerprint(d.text) for d in documents], np.uint64)
    ids = [d.doc_id for d in documents]
    smallest = dict(zip(ids, ids))
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    changed = True
    while changed:
        new = {a: min(smallest[ids[j]] for j in np.flatnonzero(close[i])) for i, a in enumerate(ids)}
        changed, smallest = new != smallest, new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(spark, table_dir).collect()}
    assert got == {a: (f"{p:016x}", smallest[a]) for a, p in zip(ids, prints.tolist())}
    assert any(a != b for a, b in smallest.items())


def test_mix_comes_near_its_targets(spark, table_dir, documents):
    got = mixing.source_mix(spark, table_dir).collect()
    size = {d.doc_id: len(WORD.findall(d.text or "")) for d in documents}
    source = {d.doc_id: d.source for d in documents}
    held, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == size[r.doc_id] and r.taken == r["size"] * r.copies and 0 <= r.copies <= 3
        held[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(got) == len(documents)
    names = sorted(held, key=lambda s: (s is None, s))
    expected, open_to_more, left = {}, {s: 1 + i % 3 for i, s in enumerate(names)}, sum(held.values())
    while open_to_more:
        level = left / sum(open_to_more.values())
        full = [s for s, w in open_to_more.items() if 3 * held[s] < level * w]
        for s in full or list(open_to_more):
            expected[s] = 3 * held[s] if full else level * open_to_more[s]
            del open_to_more[s]
        left = sum(held.values()) - sum(expected.values())
    largest = max(size.values())
    for s in names:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 2 * largest
    assert sum(taken.values()) <= sum(held.values())


def test_packed_sequences_give_the_texts_back(spark, table_dir, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(spark, table_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {d.doc_id for d in documents}
    total = 0
    for d in documents:
        ids = np.array([*library.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        at = 0
        for number, r in enumerate(sorted(pieces[d.doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (r.length == 2048 or number == 0)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * total / 2048 + 1


def test_text_statistics_match_plain_counts(spark, table_dir, documents):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(spark, table_dir).collect()}
    for d in documents:
        text, w = d.text or "", WORD.findall(d.text or "")
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_vector_search_finds_most_true_neighbours(spark, table_dir):
    rows = spark.read.parquet(f"{table_dir}/embeddings.parquet").where(vector_search.usable(F.col("embedding"))).collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    got = defaultdict(list)
    for r in vector_search.similar_embeddings(spark, table_dir).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for i in np.flatnonzero(ids % 100 == 0):
        away = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        true = [j for j in np.lexsort((ids, away)) if j != i][:10]
        found = got.pop(ids[i])
        assert len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0]))
        assert all(score == pytest.approx(away[ids == v][0]) for v, score in found)
        hits += len({v for v, _ in found} & set(ids[true]))
    assert not got and hits >= 0.9 * 10 * (ids % 100 == 0).sum()


def test_quality_sample_keeps_good_and_drops_junk(spark, data_dir):
    kept = {r.doc_id: r.kept for r in quality_model.quality_sample(spark, f"{data_dir}/sf0.1").collect()}
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()
    good = [kept[r.doc_id] for r in labels if r.quality == 1]
    bad = [kept[r.doc_id] for r in labels if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_licence_lines_are_found(spark, table_dir, documents):
    lines = {"Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    expected = {d.doc_id: {name for line, name in lines.items() if line in (d.text or "").split("\n")} for d in documents}
    got = {r.doc_id: set(r.licences) & set(lines.values()) for r in licences.document_licences(spark, table_dir).collect()}
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}
