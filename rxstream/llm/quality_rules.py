"""Reject documents by rules whose cutoffs are proved safe on labelled documents.

A rule rejects documents in which some measure, such as symbols per word, exceeds a
cutoff.  For each stratum, cutoffs are tried on documents that reviewers called good.
A cutoff is safe if so few of these exceed it that a false rejection rate above the
allowed one would make this very unlikely, by the exact binomial distribution and
corrected for the number of cutoffs tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.llm.common import SPACES, bind, staged, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Measures of a text that are high in junk, and the cutoffs that are tried for them.
MEASURES = {
    "symbols_per_word": (lambda s: s["n_symbols"] / s["n_words"], [0.1, 0.2, 0.3, 0.5, 0.75, 1.0]),
    "capital_share": (lambda s: s["n_capitals"] / s["word_chars"], [0.2, 0.3, 0.4, 0.5, 0.6, 0.7]),
    "repeated_word_share": (lambda s: s["n_repeat_words"] / s["n_words"], [0.1, 0.2, 0.3, 0.35, 0.4, 0.45]),
    "repeated_line_share": (lambda s: s["n_dup_lines"] / s["n_lines"], [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]),
}


def _held(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(text_words: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words that the text holds twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(sorted_windows: Column) -> Column:
            def repeats(entry: Column, at: Column) -> Column:
                before, after = F.get(sorted_windows, at - 1), F.get(sorted_windows, at + 1)
                return F.coalesce(before["h"] == entry["h"], F.lit(False)) | F.coalesce(after["h"] == entry["h"], F.lit(False))

            return F.transform(F.filter(sorted_windows, repeats), lambda entry: entry["i"])

        return F.size(F.array_distinct(F.flatten(F.transform(bind(placed, starts), lambda i: F.sequence(i, i + window - 1)))))

    def count(listed: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(listed) - window), lambda i: F.xxhash64(*[F.get(listed, i + k) for k in range(window)]))
        # Most texts repeat no window, which a set of the hashes shows quickly.
        found = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
        return F.when(F.size(listed) >= window, found).otherwise(F.lit(0))

    return bind(text_words, count).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text, all 0 for a null one.

    ``n_words``, ``word_chars``, ``n_capitals`` (A-Z), ``n_symbols``, ``n_lines`` (those with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    line_counts = bind(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    word_counts = bind(words(text), lambda x: F.struct(F.size(x).cast("long").alias("all"), repeated_words(x).alias("repeated")))
    return F.struct(
        word_counts["all"].alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _held(text, CAPITALS).alias("n_capitals"),
        _held(text, SYMBOLS).alias("n_symbols"),
        line_counts["all"].cast("long").alias("n_lines"),
        (line_counts["all"] - line_counts["distinct"]).cast("long").alias("n_dup_lines"),
        word_counts["repeated"].alias("n_repeat_words"),
    )


def base_failed(s: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def binomial_tail(rejected: Column, tried: Column, rate: float) -> Column:
    """The probability of at most ``rejected`` hits in ``tried`` draws that each hit with ``rate``.

    The terms are summed as logarithms, so that large samples do not underflow.  From the
    mean on the result is 1, as a bound near one half serves no test.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = tried * F.log(F.lit(1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((tried - i + 1) / i) + odds
        larger, smaller = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (larger + F.log1p(F.exp(smaller - larger))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda state: F.exp(state["total"]))
    return F.when(rejected >= tried * rate, F.lit(1.0)).otherwise(total)


def safe_cutoffs(measured: DataFrame, allowed: float, error: float) -> DataFrame:
    """``stratum`` and ``cutoffs``: a map from a measure's name to the cutoff above which documents are rejected.

    ``measured`` has ``stratum``, ``quality`` (1 good, 0 bad) and the struct ``stats``.  With
    probability 1 - ``error``, in no stratum do all rules together reject more than the
    share ``allowed`` of good documents.  Of a measure's safe cutoffs, the one that rejects
    the most bad documents is taken, or the highest of several such; a measure that
    rejects no bad ones is left out.
    """
    tries = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.lit(cutoff).alias("cutoff"), (measure(F.col("stats")) > cutoff).alias("hit"))
        for name, (measure, cutoffs) in MEASURES.items() for cutoff in cutoffs
    ])
    hits = measured.select("stratum", "quality", F.explode(tries).alias("try")).groupBy("stratum", "try.measure", "try.cutoff").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if((F.col("quality") == 1) & F.col("try.hit")).alias("good_hit"),
        F.count_if((F.col("quality") == 0) & F.col("try.hit")).alias("bad_hit"),
    )
    hits = staged(hits, "cutoffs")
    likely = binomial_tail(F.col("good_hit"), F.col("good"), allowed / len(MEASURES))
    safe = hits.where((likely <= error / max(1, hits.count())) & (F.col("bad_hit") > 0))
    chosen = safe.groupBy("stratum", "measure").agg(F.max(F.struct("bad_hit", "cutoff"))["cutoff"].alias("cutoff"))
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    carried: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    allowed: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """``row`` (a struct of the ``carried`` columns), ``stats``, ``base_failed``, ``broken`` and ``kept`` for each document.

    ``labels`` has the ids with their ``quality``.  A document goes if it fails the base rules
    or breaks a rule of its stratum (``broken`` lists these); strata with too few labelled
    documents to prove a cutoff have only the base rules.  Null and empty texts have no
    words and fail.  A null stratum counts as an empty one.
    """
    stats = staged(
        documents.select(
            F.struct(*carried).alias("row"), F.col(id_column).alias("id"), F.coalesce(stratum_column, F.lit("")).alias("stratum"),
            text_statistics(F.col(text_column)).alias("stats"),
        ),
        "statistics",
    )
    # Copies of a label or of its document prove nothing more than one of them does.
    known = labels.where(F.col("quality").isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.min("quality").alias("quality"))
    measured = stats.where(~base_failed(F.col("stats"))).select("id", "stratum", "stats").join(known, "id").dropDuplicates(["id"])
    cutoffs = staged(safe_cutoffs(measured, allowed, error), "cutoffs").withColumnRenamed("stratum", "of")
    judged = stats.join(cutoffs, F.col("stratum") == F.col("of"), "left")
    broken = F.array_compact(F.array(*[
        F.when(measure(F.col("stats")) > F.col("cutoffs")[name], F.lit(name)) for name, (measure, _) in MEASURES.items()
    ]))
    failed = base_failed(F.col("stats"))
    return judged.select("row", "stats", failed.alias("base_failed"), F.when(failed, F.array().cast("array<string>")).otherwise(broken).alias("broken")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of ``documents`` and whether the quality rules keep each."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = judge_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"), ["doc_id"])
    counts = [f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "broken")
