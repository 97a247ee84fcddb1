"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept, and all but the last
return documents with their columns unchanged.  The tables of a data folder
(``documents``, ``labels``) are read where a stage needs them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.llm.common import staged
from rxstream.llm.mixing import document_key, mix_sources
from rxstream.llm.near_duplicates import group_near_duplicates
from rxstream.llm.packing import cut_pieces, ids_checksum, pack_pieces
from rxstream.llm.quality_model import resample
from rxstream.llm.quality_rules import judge_quality
from rxstream.llm.tokenizer import tokenizer_path

CAPACITY = 2048


def _distinct_rows(documents: DataFrame, key) -> DataFrame:
    """``key`` and the whole ``row`` of each distinct document."""
    return documents.select(key.alias("key"), F.struct("*").alias("row")).groupBy("key").agg(F.first("row").alias("row"))


def drop_unlike_good_texts(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling draws."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resample(documents, labels, documents.columns).where("kept").select("row.*")


def drop_junk(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(documents, labels, documents.columns).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, and the smallest key among texts that share it."""
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = group_near_duplicates(documents).groupBy("group").agg(F.min(place)["key"].alias("key"))
    return _distinct_rows(documents, F.xxhash64("doc_id", "text")).join(first, "key", "left_semi").select("row.*")


def mix_to_weights(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mix_sources(documents, weights=[1, 2, 3]).groupBy("key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    rows = _distinct_rows(documents, document_key("doc_id", "source", "text")).join(copies, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of the documents, each piece with its place in a sequence."""
    pieces = cut_pieces(documents, tokenizer_path(), CAPACITY, end_id=0, carried=["doc_id"])
    return pack_pieces(
        pieces.select("row.doc_id", "piece", "start", "length", ids_checksum(F.col("token_ids")).alias("ids_crc32"), "token_ids"), CAPACITY
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", drop_unlike_good_texts),
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each written before the next one reads it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, data_dir), name)
    return documents
