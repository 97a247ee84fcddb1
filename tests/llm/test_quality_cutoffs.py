"""Cutoffs of the quality rules: their statistics against plain Python, and the documents that they rest on."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from rxstream.llm.quality_rules import MEASURES, binomial_tail, judge_quality, safe_cutoffs


def exact_tail(rejected, tried, rate):
    rate = Fraction(rate)
    return float(sum(comb(tried, i) * rate**i * (1 - rate) ** (tried - i) for i in range(rejected + 1)))


def test_binomial_tail_is_exact_below_the_mean(spark):
    cases = [(0, 1), (0, 50), (1, 60), (3, 200), (9, 1000), (19, 1000), (20, 1000), (0, 0)]
    table = spark.createDataFrame(cases, "rejected long, tried long")
    got = {(r.rejected, r.tried): r.tail for r in table.withColumn("tail", binomial_tail(F.col("rejected"), F.col("tried"), 0.02)).collect()}
    assert got == pytest.approx({(r, n): exact_tail(r, n, 0.02) if r < n * 0.02 else 1.0 for r, n in cases})


def test_cutoffs_are_those_of_a_plain_search(spark):
    rng = random.Random(8)
    # Made up for the test: junk has more symbols in one stratum and more repeated lines in the other; the third is small.
    rows = []
    for stratum, size in (("a", 900), ("b", 900), ("c", 30)):
        for _ in range(size):
            good = int(rng.random() < 0.7)
            symbols, lines = (rng.choice([0, 5, 15]), 0) if good else (60, 0) if stratum == "a" else (5, 7)
            rows.append((stratum, good, (100, 400, rng.randrange(90), symbols, 10, lines, 0)))
    fields = ["n_words", "word_chars", "n_capitals", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    table = spark.createDataFrame(rows, f"stratum string, quality int, stats struct<{','.join(f'{f}: long' for f in fields)}>")
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"), "capital_share": ("n_capitals", "word_chars"),
        "repeated_word_share": ("n_repeat_words", "n_words"), "repeated_line_share": ("n_dup_lines", "n_lines"),
    }
    allowed, error = 0.1, 0.05
    tries = 3 * sum(len(cutoffs) for _, cutoffs in MEASURES.values())
    expected = {}
    for stratum in "abc":
        inside = [(good, dict(zip(fields, stats))) for s, good, stats in rows if s == stratum]
        for name, (above, below) in ratios.items():
            safe = []
            for cutoff in MEASURES[name][1]:
                hits = [good for good, stats in inside if stats[above] / stats[below] > cutoff]
                if hits.count(0) and exact_tail(hits.count(1), sum(g for g, _ in inside), allowed / len(ratios)) <= error / tries:
                    safe.append((hits.count(0), cutoff))
            if safe:
                expected.setdefault(stratum, {})[name] = max(safe)[1]
    assert expected == {"a": {"symbols_per_word": 0.5}, "b": {"repeated_line_share": 0.6}}
    assert {r.stratum: r.cutoffs for r in safe_cutoffs(table, allowed, error).collect()} == expected


def test_repeated_labels_prove_nothing_more(spark):
    # Made up for the test: good documents, and junk full of symbols in the same language.
    good = [(i, " ".join(f"word{i}x{j}" for j in range(60)), "en") for i in range(400)]
    junk = [(1000 + i, " ".join(f"#{i}$%&{j}" for j in range(60)), "en") for i in range(40)]
    documents = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")

    def kept(labelled, times):
        labels = spark.createDataFrame([(i, int(i < 1000)) for i in labelled] * times, "doc_id long, quality int")
        return {r.row.doc_id for r in judge_quality(documents, labels, ["doc_id"], allowed=0.1).where(F.col("kept")).collect()}

    everyone = {d[0] for d in good + junk}
    few = [*range(50), *range(1000, 1010)]
    assert kept(few, 1) == kept(few, 60) == everyone
    proved = kept(sorted(everyone), 1)
    assert proved < everyone and proved >= {d[0] for d in good}
