"""The backoff model against plain Python over small invented texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxstream.llm import language_model

# Made up for the test: ties, repeated rows, capitals, null, empty and blank texts.
TEXTS = [
    (1, "the cat sat on the mat", False), (2, "The cat sat on the hat", False), (3, "a dog sat on a log\na cat ran", False),
    (3, "a dog sat on a log\na cat ran", False), (4, None, False), (5, "", True), (6, " \t ", False), (7, "the dog ran on the moon", True),
    (8, "zebra quilt", True), (None, "the the the the the the the the", None), (9, "É é É the", False),
]


def plain_model(texts):
    """Every probability of the model, by dictionaries."""
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    training = [tokens(t) for _, t, out in texts if not out]
    words = Counter(w for t in training for w in t)
    pairs = Counter((v, w) for t in training for v, w in zip([None, *t], t))

    def cut(counts):
        n = Counter(counts.values())
        d, beyond = {}, 6 * n[6] / n[1] if n[1] else 1
        for r in range(1, 6):
            d[r] = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond != 1 else 0
            d[r] = d[r] if 0 < d[r] < 1 else (r - 0.5) / r
        return lambda c: c * d.get(c, 1)

    word_cut, pair_cut, total = cut(words), cut(pairs), sum(words.values())
    spare = total - sum(map(word_cut, words.values()))
    total += spare == 0
    unknown = 1 - sum(map(word_cut, words.values())) / total

    def alone(w):
        return word_cut(words[w]) / total if w in words else unknown

    def after(v, w):
        behind = {b: c for (a, b), c in pairs.items() if a == v}
        if not behind:
            return alone(w)
        held, cut_held = sum(behind.values()), sum(map(pair_cut, behind.values()))
        held += held == cut_held
        if w in behind:
            return pair_cut(behind[w]) / held
        return (1 - cut_held / held) / (1 - sum(map(alone, behind))) * alone(w)

    return tokens, words, after


@pytest.mark.parametrize("frequent_word, frequent_pair", [(1e-6, 1e-4), (0.05, 0.1), (2, 2)])
def test_scores_are_those_of_an_exactly_normalised_model(spark, monkeypatch, frequent_word, frequent_pair):
    monkeypatch.setattr(language_model, "FREQUENT_WORD", frequent_word)
    monkeypatch.setattr(language_model, "FREQUENT_PAIR", frequent_pair)
    tokens, words, after = plain_model(TEXTS)
    for context in [*words, "unknown word"]:
        assert sum(after(context, w) for w in words) + after(context, "unknown word") == pytest.approx(1)

    documents = spark.createDataFrame(TEXTS, "doc_id long, text string, out boolean").withColumn("key", F.lit("a column of its own"))
    got = language_model.score_texts(documents, F.col("out")).collect()
    n, v = sum(words.values()), len(words)
    expected = []
    for name, text, out in TEXTS:
        t = tokens(text)
        base = sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t)
        score = sum(math.log10(after(a, w)) for a, w in zip([None, *t], t))
        expected.append((name, bool(out), len(t), sum(w in words for w in t), n, base, score))
    by_id = lambda r: (r[0] is None, r[0] or 0)
    for found, wanted in zip(sorted(map(tuple, got), key=by_id), sorted(expected, key=by_id), strict=True):
        assert found == pytest.approx(wanted)


def test_no_documents_or_no_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(empty, F.lit(False)).collect() == []
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in language_model.score_texts(one, F.lit(True)).collect()] == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_dir):
    rows = language_model.document_scores(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > 0.98 * sum(r.base_score for r in rows)
