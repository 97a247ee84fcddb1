"""Laws of text fingerprints, and the edited texts against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxstream.llm import text_fingerprints as tf


def vectors(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    return [r.vector for r in table.select("at", tf.fingerprint(F.col("text")).alias("vector")).orderBy("at").collect()]


def test_paragraphs_add_up_in_any_order(spark):
    # Made up for the test; enough equal lines for numbers to start again at 0.
    a, b, many = "first line\nsecond line\n", "third\n\nfourth", "\n".join(["again"] * 40_000)
    whole, turned, of_a, of_b, of_many, more, same_a, null, empty = vectors(spark, [f"{a}\n{b}", f"{b}\n{a}", a, b, many, f"{many}\n{a}", a, None, ""])
    assert whole == turned and of_a == same_a and null == empty and len({tuple(v) for v in (whole, of_a, of_b, of_many, more, null)}) == 6
    table = spark.createDataFrame([(of_a, of_b, of_many, more)], "a array<long>, b array<long>, many array<long>, more array<long>")
    added, removed, grown, shrunk = table.select(
        tf.add_fingerprints(F.col("a"), F.col("b")), tf.remove_fingerprint(tf.add_fingerprints(F.col("a"), F.col("b")), F.col("b")),
        tf.add_fingerprints(F.col("many"), F.col("a")), tf.remove_fingerprint(F.col("more"), F.col("many")),
    ).first()
    assert (added, removed, grown, shrunk) == (whole, of_a, more, of_a)


def test_likeness_follows_the_share_of_common_paragraphs(spark):
    lines = [f"line number {i}" for i in range(400)]
    rows = [("\n".join(lines[:200]), "\n".join(lines[200 - kept : 400 - kept]), kept / 200) for kept in (0, 50, 100, 150, 200)]
    v = spark.createDataFrame(rows, "a string, b string, share double").select("share", tf.fingerprint(F.col("a")).alias("a"), tf.fingerprint(F.col("b")).alias("b"))
    near = tf.likeness(tf.spread(tf.remove_fingerprint(F.col("a"), F.col("b"))), tf.spread(F.col("a")), tf.spread(F.col("b")))
    for share, found in v.select("share", near).collect():
        assert abs(share - found) < 0.2 and (found == 1) == (share == 1)


@pytest.mark.parametrize("slice_rows", [1_000, 3])
def test_edited_texts(spark, monkeypatch, slice_rows):
    """Also where documents fall into many slices."""
    monkeypatch.setattr(tf, "SLICE_ROWS", slice_rows)
    pick = random.Random(7)
    # Made up for the test: ids far apart, negative and null, and texts from empty to very long, with characters of several bytes.
    documents = [(pick.choice([i, i * 10**12, -i]), "".join(pick.choices("ab é😀.\n", k=pick.choice([0, 1, 2, 50, 700])))) for i in range(1, 60)]
    documents += [(None, "no id"), (70, None), (71, "long line. " * 50_000)]
    got = tf.fingerprint_edits(spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, slice int, guest string")).collect()
    queue = sorted(((i, t or "") for i, t in documents), key=lambda d: (d[0] is not None, d[0]), reverse=True)
    expected = Counter()
    for (i, text), (_, following) in zip(queue, queue[1:] + queue[:1]):
        changed = len(text) // 3
        expected[i, len(text), hashlib.sha256((text[: len(text) - changed] + following[:changed]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    assert all(r.near_edited == 1 for r in got if r.fingerprint == r.edited_fingerprint)


def test_few_and_repeated_rows(spark):
    one = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert tf.fingerprint_edits(one.limit(0)).collect() == []
    assert [(r.near_next, r.edited_sha256) for r in tf.fingerprint_edits(one).collect()] == [(1.0, hashlib.sha256(b"aba").hexdigest())]
    copies = tf.fingerprint_edits(one.union(one).union(one)).collect()
    assert len(copies) == 3 and len(set(copies)) == 1
