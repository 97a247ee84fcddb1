"""Choose documents that read like good ones, by importance resampling.

Two generative models over hashed n-grams of bytes are counted: one of the texts that
reviewers call good, one of all texts.  The log ratio of the two says how much more
likely a passage is among good texts.  Gumbel noise is added to it, and the top k
documents are kept, which samples k documents without replacement in proportion to
their ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.llm.common import staged, top_cutoff

GRAM_BYTES = 4
BUCKET_BITS = 16
# Bytes of a text that are looked at together.
BLOCK = 1 << 20


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, a block at a time; nothing for texts shorter than an n-gram."""
    data = text.encode("utf-8", "replace")
    for start in range(0, len(data) - GRAM_BYTES + 1, BLOCK):
        count = min(BLOCK, len(data) - GRAM_BYTES + 1 - start)
        grams = np.ndarray((count,), "<u4", data, start, (1,))
        yield (grams * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


def _count_grams(documents: DataFrame, good: frozenset) -> np.ndarray:
    """How often each bucket occurs in good texts (row 0) and in all texts (row 1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        waiting: tuple[list, list] = ([], [])

        def add(group: int) -> None:
            if waiting[group]:
                totals[group] += np.bincount(np.concatenate(waiting[group]), minlength=1 << BUCKET_BITS)
                waiting[group].clear()

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                group = 0 if name in good else 1
                for buckets in gram_buckets(text.as_py() or ""):
                    waiting[group].append(buckets)
                    if len(buckets) == BLOCK or len(waiting[group]) == 256:
                        add(group)
        add(0)
        add(1)
        totals[1] += totals[0]
        used = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         names=["bucket", "good", "every"])

    counted = documents.mapInArrow(count, "bucket long, good long, every long").groupBy("bucket").sum("good", "every")
    totals = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, in_good, in_every in counted.collect():
        totals[:, bucket] = in_good, in_every
    return totals


def _log_ratios(totals: np.ndarray) -> np.ndarray:
    shares = (totals + 1) / (totals.sum(axis=1, keepdims=True) + totals.shape[1])
    return np.log(shares[0] / shares[1])


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that is the same for the same key in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(
    documents: DataFrame,
    labels: DataFrame,
    carried: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    passage: int = 256,
    good_loss: float = 0.002,
    labelled_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """``row`` (a struct of the ``carried`` columns), ``log_weight``, ``score`` and ``kept`` for each document.

    ``labels`` has the ids with ``quality`` (1 good, 0 bad) and ``toxic``.  At most
    ``labelled_rows`` of them, drawn by a hash, are used: half of these say which texts
    the model of good texts counts, the others set k, such that a share of ``good_loss``
    of the good ones is left out.  ``log_weight`` is the log ratio of a passage of
    ``passage`` n-grams with the document's mean, so long and short texts compare.
    Null and very short texts weigh 0.  Without good labelled texts everything is kept.
    Documents whose scores are equal to the last one kept are kept as well.
    """
    drawn = (
        labels.where(F.col(id_column).isNotNull() & F.col("quality").isNotNull())
        .select(F.col(id_column).alias("id"), "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"), F.xxhash64(id_column, F.lit(seed)).alias("draw"))
        .orderBy("draw", "id").limit(labelled_rows).collect()
    )
    good = frozenset(r.id for r in drawn if r.draw % 2 == 0 and r.quality == 1 and r.toxic == 0)
    trials = {r.id: r.quality for r in drawn if r.draw % 2}
    ratios = _log_ratios(_count_grams(documents.select(id_column, text_column), good)) if good else np.zeros(1 << BUCKET_BITS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for text in batch.column(2):
                total = count = 0
                for buckets in gram_buckets(text.as_py() or ""):
                    total, count = total + float(ratios[buckets].sum()), count + len(buckets)
                weights.append(passage * total / count if count else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(weights, pa.float64())], names=["row", "id", "log_weight"])

    rows = documents.select(F.struct(*carried).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = rows.drop("text").schema.add("log_weight", "double")
    scored = staged(
        rows.mapInArrow(weigh, schema).withColumn("score", F.col("log_weight") + gumbel(F.col("id"), seed)), "importance"
    )
    # The ids drawn for trial are few, so their scores are as well.
    tried = [(r.score, trials[r.id]) for r in scored.where(F.col("id").isin(list(trials))).select("id", "score").collect()] if trials else []
    good_scores = sorted(score for score, quality in tried if quality == 1)
    if not good or not good_scores:
        return scored.withColumn("kept", F.lit(True))
    least = good_scores[int(good_loss * len(good_scores))]
    share = sum(score >= least for score, _ in tried) / len(tried)
    cutoff = top_cutoff(scored, "score", round(share * scored.count()))
    return scored.withColumn("kept", F.col("score") >= F.lit(cutoff))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of ``documents`` importance resampling keeps, with the labelled texts as the model of good ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resample(documents, labels, ["doc_id"]).select("row.doc_id", "log_weight", "score", "kept")
