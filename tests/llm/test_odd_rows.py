"""Every corpus operator over empty tables, and over rows that are null, empty, repeated or very long, with further columns of clashing names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxstream.llm import language_model, licences, mixing, near_duplicates, packing, quality_model, quality_rules, tokenizer, url_filter, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"

# Made up for the test.
LONG = "Some words of a long line that goes on and on. " * 20_000
ROWS = [
    (1, "Released under the MIT License.", "en", "web", 31), (1, "Released under the MIT License.", "en", "web", 31), (2, None, None, None, None),
    (3, "", "en", "web", 0), (None, "a b c", "de", None, 5), (None, None, None, None, None), (4, " \n\t ", "de", "news", 4), (5, LONG, "en", "news", len(LONG)),
    (6, "one", "en", "empty", 3), (7, "ONE", "en", "empty", 3), (7, "another text under the same id", "en", "web", 30),
]
CLASHING = ["id", "key", "row", "held", "word", "size", "slice", "score", "kept", "stats", "target", "length", "piece", "copies", "fingerprint", "rank", "host", "version"]


@pytest.fixture(scope="module", params=["empty", "odd"])
def documents(spark, request):
    table = spark.createDataFrame(ROWS if request.param == "odd" else [], DOCUMENTS)
    return table.withColumns({name: F.lit("a column of its own") for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, 0, 1), (5, 0, 1), (3, None, None), (None, 1, 0), (99, 1, 0)], LABELS)


def ids(df, column="doc_id"):
    return Counter(r[0] for r in df.select(column).collect())


def test_each_document_gets_its_row(documents, labels):
    expected = ids(documents)
    path = tokenizer.tokenizer_path()
    assert ids(quality_model.resample(documents, labels, ["doc_id"]), "row.doc_id") == expected
    assert ids(quality_rules.judge_quality(documents, labels, ["doc_id"]), "row.doc_id") == expected
    assert ids(tokenizer.count_tokens(documents, path, 10)) == expected
    assert ids(language_model.score_texts(documents, F.lit(False))) == expected
    assert ids(mixing.mix_sources(documents, [1, 2, 3])) == expected
    assert ids(near_duplicates.group_near_duplicates(documents)) == expected
    first_pieces = packing.pack_pieces(packing.cut_pieces(documents, path, 64, 0, ["doc_id"]), 64).where("piece = 0")
    assert ids(first_pieces, "row.doc_id") == expected
    assert set(ids(licences.find_licences(documents))) == {1} & set(expected)


def test_no_labels_keep_every_long_text(documents, spark):
    none = spark.createDataFrame([], LABELS)
    assert all(r.kept for r in quality_model.resample(documents, none, ["doc_id"]).collect())
    assert all(r.kept != r.base_failed for r in quality_rules.judge_quality(documents, none, ["doc_id"]).collect())


def test_pipeline_stages_keep_the_columns(documents, spark, labels, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, str(tmp_path)).schema.simpleString() == documents.schema.simpleString(), name
        stage(spark, documents, str(tmp_path)).collect()
    assert "sequence_id" in corpus_pipeline.STAGES[-1][1](spark, documents, str(tmp_path)).columns


def test_odd_urls(spark):
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    # Made up for the test.
    urls = [None, "", "no scheme", "HTTP://", "http://A.Example.org/es/x?y", "http://example.org/es/", "http://example.org/es/", "x://com", "http://notexample.org/es/#", "http://a..org//", "http://é.com/de/"]
    pages = spark.createDataFrame([(i % 9, u, "h", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = Counter((r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect())
    assert got == Counter({
        ("", "", None, "allow"): 4, ("a.example.org", "/es/x", "example.org/es/", "block"): 1, ("example.org", "/es/", "example.org/es/", "block"): 2,
        ("com", "", None, "allow"): 1, ("notexample.org", "/es/", "org/", "allow"): 1, ("a..org", "//", "org/", "allow"): 1, ("é.com", "/de/", "com/de/", "block"): 1,
    })
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_of_equally_long_rules_the_longer_host_decides(spark):
    rules = spark.createDataFrame([("a.org", "/", "block"), ("org", "/xy", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/xyz"), (2, "http://b.org/xyz")], "page_id long, url string")
    assert {r.page_id: r.rule for r in url_filter.judge_urls(pages, rules).collect()} == {1: "a.org/", 2: "org/xy"}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Made up for the test: ties at the same distance, copies, and vectors that take no part.
    rows = [(0, [0.0, 1.0]), (1, [1.0, 1.0]), (2, [-1.0, 1.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, id string, rank int")
    got = vector_search.nearest_vectors(table, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 0.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]
    again = vector_search.nearest_vectors(table.union(table.where("vec_id = 0")), F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert again == got
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []
