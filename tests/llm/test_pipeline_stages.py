"""What single stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline

# Made up for the test: one text with small changes of case and white space, and two others.
COPY = "the quick brown fox jumps over the lazy dog near the old river bank"
OTHER = "completely different words about trains and timetables in a distant city"


def kept_rows(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return sorted(corpus_pipeline.drop_near_duplicates(spark, documents, "").collect(), key=str)


def test_one_document_of_each_group_stays_also_under_shared_and_missing_ids(spark):
    copies = [COPY, COPY.upper(), COPY.title(), COPY.replace(" ", "  ")]
    one = kept_rows(spark, [(i, text, "web") for i, text in zip([4, 4, 4, 9], copies)])
    assert len(one) == 1 and one[0].doc_id == 4
    assert len(kept_rows(spark, [(None, text, "web") for text in copies])) == 1
    assert [r.doc_id for r in kept_rows(spark, [(None, copies[0], "web"), (7, copies[1], "web")])] == [7]


def test_groups_that_share_an_id_each_keep_a_document(spark):
    rows = kept_rows(spark, [(4, COPY, "web"), (4, OTHER, "web"), (5, COPY.upper(), None), (6, OTHER.upper(), None), (4, OTHER, "web")])
    assert sorted((r.doc_id, r.text) for r in rows) == [(4, OTHER), (4, COPY)]
