"""Token ids of texts as a published tokenizer gives them, and the number of tokens of each document."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between printable ASCII characters always starts a new token.
SAFE_CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")

# Characters of a long text that are encoded together.
PIECE_CHARS = 1 << 16


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for
    the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes if the file is plain byte-level BPE whose ids follow the order of its merges."""
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    plain = (
        model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        and not spec["normalizer"] and not model.get("dropout") and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix") and not model.get("ignore_merges")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
    )
    if not plain:
        return None
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if len(model["vocab"]) != len(merged) + 256 or any(a >= b for a, b in zip(ids, ids[1:])):
        return None
    symbols = _byte_of_symbol()
    return {bytes(symbols[c] for c in word): number for word, number in model["vocab"].items()}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without begin or end tokens; kept for the life of a worker.

    ``.json`` files are read as the ``tokenizers`` library reads them, ``.model`` files as
    ``sentencepiece`` does.  Plain byte-level BPE runs on ``tiktoken``, which gives the same
    ids several times faster.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.array(pieces.encode(text, num_threads=1), np.uint32)

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()

    def by_library(text: str) -> np.ndarray:
        return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = _merge_ranks(spec)
    if ranks is None:
        return by_library

    import tiktoken

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    can_cut = not any(" " in content for content in special)

    def encode(text: str) -> np.ndarray:
        if len(text) <= PIECE_CHARS:
            return fast.encode_to_numpy(text, allowed_special="all")
        parts = list(safe_pieces(text)) if can_cut else [text]
        # Merging one very long word takes the fast library time that grows with the square of its length.
        return np.concatenate([(fast.encode_to_numpy(p, allowed_special="all") if len(p) <= 2 * PIECE_CHARS else by_library(p)) for p in parts])

    return encode


def safe_pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``PIECE_CHARS`` that are tokenized apart as they are together."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := SAFE_CUT.search(text, start + PIECE_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit`` if they are more than ``limit``.

    ``tokenizer`` is a path that every executor can read.  Only the counts come back from
    the Python workers, which get batches of bounded bytes.  Null texts count as empty.
    Repeated rows are counted each; further columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            counts = [sum(len(encode(p)) for p in safe_pieces(text.as_py())) if text.is_valid else 0 for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=[id_column, "n_bytes", "n_tokens"])

    texts = documents.select(id_column, F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
    schema = texts.drop("text").schema.add("n_tokens", "long")
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each text of ``documents`` in tokens, and whether it exceeds a context of 512."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path(), limit=512)
