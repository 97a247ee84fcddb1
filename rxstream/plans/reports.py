"""Operational reports over the topic dumps and the tables the jobs produce.

All reports are aggregations and joins planned by Spark.  Two habits keep
them safe at full scale, where one facility sends a tenth of all traffic and
one message id (the empty one) can gather many rows:

* counts of distinct things are two aggregations (by the finer key, then by
  the coarser one), never ``count(distinct ...)`` next to other aggregates,
  and every aggregation combines map-side before its shuffle;
* one side of a join is first reduced to one row per join key, so a hot key
  joins one row, not many.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.functions import body_kind, canonical_uuid, is_uuid
from rxstream.operators.decode import with_document
from rxstream.operators.fields import DISPENSED_DRUGS_PATH, HEADER_FIELDS, PRESCRIPTION_DRUGS_PATH, TIME_FIELD, read_fields
from rxstream.operators.keyed import latest_per_key
from rxstream.functions.json_rules import as_nullable_text, field
from rxstream.functions.time_rules import parse_header_time
from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.sources.frames import FRAME_KEY

_KEY = list(FRAME_KEY)


# --------------------------------------------------------------------------- helpers


def ntz_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zoneless timestamp, as if it were UTC."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def accepted_prescriptions(spark: SparkSession, dumps_dir: str, dump: str = dp.PRESCRIPTIONS, **carried: tuple[str, str]) -> DataFrame:
    """Staged prescription frames the loader accepts, copies included; ``carried`` names further fields of the body."""
    return ld.stage_prescriptions(dp.frames(spark, dumps_dir, dump), carried).where(F.col("reason").isNull())


def kept_dispensations(spark: SparkSession, dumps_dir: str, **carried: tuple[str, str]) -> DataFrame:
    """Staged dispensation frames the loader keeps (before the per-key reduction), copies included."""
    frames = dp.frames(spark, dumps_dir, dp.DISPENSATIONS)
    return ld.stage_dispensations(frames, dp.DUMP_RUN_TIME, carried).where(F.col("reason").isNull())


def kept_acks(spark: SparkSession, dumps_dir: str, *names: str) -> DataFrame:
    """Staged ack frames the ack loaders keep (before the per-key reduction), copies included."""
    return ld.stage_prescription_acks(dp.frames(spark, dumps_dir, *names)).where(F.col("reason").isNull())


def per_frame(staged: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each distinct frame, for counting: only these and the frame's position are shuffled."""
    return staged.select(*_KEY, *columns).distinct()


def standing_prescriptions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """One accepted prescription per lower-cased non-empty message id: the last to arrive."""
    rows = accepted_prescriptions(spark, dumps_dir).where(F.col("message_id") != "")
    rows = rows.select(
        F.lower("message_id").alias("id"), "partition", "offset", "arrival_ts", "timestamp", "hmis_code"
    )
    return latest_per_key(rows, ["id"])


def exact_ranks(values: DataFrame, key: str, value: str, tenths: dict[str, int]) -> DataFrame:
    """Per ``key``: ``held``, those ``negative``, the ``highest``, and for each name the value at rank ceil(held * tenths / 10).

    Values are counted first, so a key holds one row for each distinct value, however many rows it has.
    """
    counts = values.groupBy(key, value).agg(F.count("*").alias("_n"))
    by_value = Window.partitionBy(key).orderBy(value)
    ranked = counts.select(key, value, "_n", F.sum("_n").over(by_value).alias("_upto"), F.sum("_n").over(Window.partitionBy(key)).alias("held"))
    at = {name: F.min(F.when(F.col("_upto") * 10 >= F.col("held") * t, F.col(value))) for name, t in tenths.items()}
    negative = F.sum(F.when(F.col(value) < 0, F.col("_n")).otherwise(0)).alias("negative")
    return ranked.groupBy(key, "held").agg(negative, F.max(value).alias("highest"), *[column.alias(name) for name, column in at.items()])


def _acks_by_reference(acks: DataFrame) -> DataFrame:
    """Per referenced id: number of acks, and code and time of the latest (ties: greatest ack id)."""
    latest = F.max(F.struct("timestamp", "message_id", "acknowledgement_code"))
    return (
        acks.where(F.col("referenced_message_id").isNotNull())
        .groupBy("referenced_message_id")
        .agg(F.count(F.lit(1)).alias("ack_count"), latest.alias("_last"), F.min("timestamp").alias("first_ack"))
    )


def _ack_status(keyed: DataFrame, acks: DataFrame) -> DataFrame:
    by_ref = _acks_by_reference(acks)
    joined = keyed.join(by_ref, keyed["id"] == by_ref["referenced_message_id"], "left")
    return joined.select(
        F.col("id").alias("message_id"),
        F.coalesce(F.col("ack_count"), F.lit(0)).cast("bigint").alias("ack_count"),
        F.col("_last.acknowledgement_code").alias("last_ack_code"),
        F.col("_last.timestamp").alias("last_ack_timestamp"),
    )


def _objects(spark: SparkSession, dumps_dir: str, *names: str) -> DataFrame:
    """Decoded frames whose body is a JSON object."""
    d = with_document(dp.frames(spark, dumps_dir, *names))
    return d.where(body_kind(F.col("value"), F.col("doc")) == "object")


# --------------------------------------------------------------------------- dump health


def replayed_frames(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Records a dump holds more than once at the same position, with how many copies."""
    frames = dp.frames(spark, dumps_dir, *dp.ALL_TOPICS).select(*_KEY)
    counted = frames.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def offset_gaps(spark: SparkSession, dumps_dir: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Runs of missing offsets between the lowest and highest offset held per topic partition.

    One partition can hold a large share of all records, so offsets are cut
    into fixed-width buckets: gaps inside a bucket come from a window over the
    bucket (bounded size), and gaps across buckets from a window over the
    per-bucket minimum and maximum, which is small.
    """
    held = dp.frames(spark, dumps_dir, *dp.ALL_TOPICS).select("topic", "partition", "offset").distinct()
    held = held.withColumn("_bucket", F.floor(F.col("offset") / bucket_width))
    inner_w = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    inner = held.select("topic", "partition", "offset", F.lag("offset").over(inner_w).alias("_prev"))
    inner = inner.where(F.col("offset") - F.col("_prev") > 1).select(
        "topic", "partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end")
    )
    spans = held.groupBy("topic", "partition", "_bucket").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("_bucket")
    outer = spans.select("topic", "partition", "_lo", F.lag("_hi").over(outer_w).alias("_prev_hi"))
    outer = outer.where(F.col("_lo") - F.col("_prev_hi") > 1).select(
        "topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")
    )
    gaps = inner.unionByName(outer)
    return gaps.select(
        "topic", "partition", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing")
    )


def _message_ids(spark: SparkSession, dumps_dir: str, *names: str, also: tuple[Column, ...] = ()) -> DataFrame:
    """Distinct frames whose body is a JSON object, with ``message_id`` as text."""
    d = _objects(spark, dumps_dir, *names)
    d = read_fields(d, {"message_id": HEADER_FIELDS["message_id"]})
    return d.select(*_KEY, "arrival_ts", "message_id", *also).distinct()


def resent_messages(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Message ids carried by two or more distinct frames of a topic, and whether the content changed.

    Bodies are compared by a 64-bit hash, taken before anything is shuffled:
    the least and greatest hash differ when not all bodies are identical.
    """
    ids = _message_ids(spark, dumps_dir, *dp.ALL_TOPICS, also=(F.xxhash64("value").alias("_body"),)).where(F.col("message_id") != "")
    per_partition = ids.groupBy("topic", "message_id", "partition").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("arrival_ts").alias("_first"),
        F.max("arrival_ts").alias("_last"),
        F.min("_body").alias("_least"),
        F.max("_body").alias("_greatest"),
    )
    per_id = per_partition.groupBy("topic", "message_id").agg(
        F.sum("_n").alias("sends"),
        F.count(F.lit(1)).alias("partitions"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
        (F.min("_least") != F.max("_greatest")).alias("changed"),
    )
    return per_id.where(F.col("sends") >= 2).select(
        "topic", "message_id", F.col("sends").cast("bigint").alias("sends"), "partitions",
        "first_arrival", "last_arrival", "changed",
    )


def stale_resends(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Keyed messages whose last-arriving row has an older header time than a row it replaced."""
    cols = ["topic", "message_id", "partition", "offset", "arrival_ts", "timestamp"]
    rows = kept_dispensations(spark, dumps_dir).select(*cols).unionByName(
        kept_acks(spark, dumps_dir, *dp.ACK_TOPICS).select(*cols)
    )
    rows = rows.where(F.col("timestamp").isNotNull())
    winners = latest_per_key(rows, ["topic", "message_id"])
    latest = rows.groupBy("topic", "message_id").agg(F.max("timestamp").alias("latest_timestamp"))
    joined = winners.join(latest, ["topic", "message_id"])
    return joined.where(F.col("timestamp") < F.col("latest_timestamp")).select(
        "topic", "message_id", F.col("timestamp").alias("winning_timestamp"), "latest_timestamp"
    )


def invalid_topic_codes(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Facility codes that cannot name a topic, with how many distinct frames each would strand."""
    staged = ld.stage_routes(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS, dp.PRESCRIPTION_ACKS))
    bad = staged.where(F.col("reason") == ld.INVALID_TOPIC).select(*_KEY, "hmis_code").distinct()
    return bad.groupBy("hmis_code").agg(F.count(F.lit(1)).alias("frames"))


def arrival_lateness_by_facility(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per topic and facility: frames, late (over an hour), early, and the greatest lateness in seconds.

    Lateness is the broker's arrival time minus the header time read as UTC,
    floored to whole seconds.
    """
    d = with_document(dp.frames(spark, dumps_dir, *dp.ALL_TOPICS)).where(F.col("doc").isNotNull())
    d = read_fields(d, {"hmis_code": HEADER_FIELDS["hmis_code"], **TIME_FIELD})
    d = d.select(*_KEY, "arrival_ts", "hmis_code", parse_header_time(F.col("_ts_text")).alias("_ts"))
    d = d.where(F.col("_ts").isNotNull()).distinct()
    late = F.unix_seconds(F.col("arrival_ts")) - ntz_seconds(F.col("_ts"))
    d = d.select("topic", "hmis_code", late.alias("lateness"))
    return d.groupBy("topic", "hmis_code").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("lateness") > 3600, 1)).alias("late_frames"),
        F.count(F.when(F.col("lateness") < 0, 1)).alias("early_frames"),
        F.max("lateness").cast("bigint").alias("max_lateness_s"),
    )


def sender_application_variants(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Sending application names grouped by their NFKC-folded, trimmed, upper-cased form.

    Names are counted first (an aggregation), so the normalisation -- a
    vectorised pandas function, as Spark has no Unicode normaliser -- runs
    once per distinct name, not once per message.
    """
    d = _objects(spark, dumps_dir, *dp.ALL_TOPICS)
    d = read_fields(d, {"name": HEADER_FIELDS["sending_application"]}).select(*_KEY, "name").distinct()
    names = d.groupBy("name").agg(F.count(F.lit(1)).alias("frames"))
    return names.select(fold_name(F.col("name")).alias("norm"), "name", "frames")


def fold_name(names: Column) -> Column:
    """NFKC compatibility folding, trimming and upper-casing of names (a vectorised pandas function)."""

    def fold(batch):
        import unicodedata

        return batch.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().upper())

    return F.pandas_udf(fold, "string")(names)


# --------------------------------------------------------------------------- traffic


def facility_daily_volume(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Loaded rows and distinct message ids per topic, facility and message day (resends included)."""
    staged = [accepted_prescriptions(spark, dumps_dir), kept_dispensations(spark, dumps_dir), kept_acks(spark, dumps_dir, *dp.ACK_TOPICS)]
    used = [d.select(*_KEY, "hmis_code", F.to_date("timestamp").alias("day"), "message_id") for d in staged]
    rows = reduce(DataFrame.unionByName, used).distinct()
    per_id = rows.groupBy("topic", "hmis_code", "day", "message_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("topic", "hmis_code", "day").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_ids")
    )


def facility_topic_volume(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per facility topic: rows from each router and distinct payload texts over both.

    Payloads are compared by their SHA-256 digest, so the shuffle moves 32 bytes per row, not the text.
    """
    staged = ld.stage_routes(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS, dp.PRESCRIPTION_ACKS)).where(F.col("reason").isNull())
    both = staged.select(*_KEY, "facility_topic", F.sha2("value", 256).alias("_digest")).distinct().select(
        F.col("facility_topic").alias("topic"), "_digest", (F.col("topic") == dp.TOPIC_OF[dp.PRESCRIPTIONS]).cast("int").alias("_rx")
    )
    per_value = both.groupBy("topic", "_digest").agg(F.sum("_rx").alias("_p"), F.sum(1 - F.col("_rx")).alias("_a"))
    return per_value.groupBy("topic").agg(
        F.sum("_p").cast("bigint").alias("prescriptions"),
        F.sum("_a").cast("bigint").alias("acks"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def top_facilities_by_volume(spark: SparkSession, dumps_dir: str, top: int = 20) -> DataFrame:
    """The facilities sending the most loaded prescriptions, ranked; ties by code."""
    counts = per_frame(accepted_prescriptions(spark, dumps_dir), "hmis_code").groupBy("hmis_code").agg(F.count(F.lit(1)).alias("prescriptions"))
    ranked = counts.orderBy(F.col("prescriptions").desc(), F.col("hmis_code").asc()).limit(top)
    w = Window.orderBy(F.col("prescriptions").desc(), F.col("hmis_code").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "hmis_code", "prescriptions")


def regimen_duration_summary(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Durations per regimen code over the current dispensation table."""
    table = ld.load_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)
    out = table.groupBy("regimen_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("regimen_duration").cast("bigint").alias("total_days"),
        F.min("regimen_duration").alias("min_days"),
        F.max("regimen_duration").alias("max_days"),
    )
    return out.withColumn("mean_days", F.col("total_days") / F.col("rows"))


# --------------------------------------------------------------------------- acknowledgements


def prescription_ack_status(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """For each prescription id, how many acks refer to it and the latest ack's code and time."""
    keyed = standing_prescriptions(spark, dumps_dir).select("id")
    acks = ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))
    return _ack_status(keyed, acks)


def unacknowledged_prescriptions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Prescription ids no acknowledgement refers to, with facility and time."""
    standing = standing_prescriptions(spark, dumps_dir)
    acks = ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))
    refs = acks.where(F.col("referenced_message_id").isNotNull()).select(F.col("referenced_message_id").alias("id")).distinct()
    return standing.join(refs, "id", "left_anti").select(F.col("id").alias("message_id"), "hmis_code", "timestamp")


def dispensation_ack_status(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """For each current dispensation id, how many acks refer to it and the latest ack's code and time."""
    table = ld.load_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)
    keyed = table.where(F.col("message_id") != "").select(F.lower("message_id").alias("id")).distinct()
    acks = ld.load_dispensation_acks(dp.frames(spark, dumps_dir, dp.DISPENSATION_ACKS))
    return _ack_status(keyed, acks)


def _without_match(rows: DataFrame, known: DataFrame, column: str, also: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is null or not in ``known``; null ones need no join, where they would meet in one task."""
    named = rows.where(F.col(column).isNotNull()).join(known, [*also, column], "left_anti").select(*rows.columns)
    return named.unionByName(rows.where(F.col(column).isNull()))


def orphan_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Acks (of the current ack tables) that refer to no known message of their topic, or to none."""
    known = []
    for msgs, ack_topic in ((dp.PRESCRIPTIONS, "prescriptions-ack"), (dp.DISPENSATIONS, "dispensations-ack")):
        ids = _message_ids(spark, dumps_dir, msgs).select(F.lower("message_id").alias("referenced_message_id"))
        known.append(ids.distinct().withColumn("topic", F.lit(ack_topic)))
    known_ids = known[0].unionByName(known[1])
    rx_acks = ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS)).withColumn(
        "topic", F.lit("prescriptions-ack")
    )
    disp_acks = ld.load_dispensation_acks(dp.frames(spark, dumps_dir, dp.DISPENSATION_ACKS)).withColumn(
        "topic", F.lit("dispensations-ack")
    )
    acks = rx_acks.unionByName(disp_acks).select("topic", "message_id", "referenced_message_id")
    return _without_match(acks, known_ids, "referenced_message_id", ["topic"])


def _ack_latencies(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per acknowledged prescription id: its facility and the seconds until its earliest ack."""
    standing = standing_prescriptions(spark, dumps_dir)
    acks = ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))
    first = acks.where(F.col("referenced_message_id").isNotNull()).groupBy(
        F.col("referenced_message_id").alias("id")
    ).agg(F.min("timestamp").alias("first_ack"))
    joined = standing.join(first, "id")
    return joined.select("hmis_code", (ntz_seconds(F.col("first_ack")) - ntz_seconds(F.col("timestamp"))).alias("latency"))


def ack_latency_by_facility(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per facility: acknowledged prescriptions, lower median and greatest latency, and how many were negative."""
    lat = _ack_latencies(spark, dumps_dir)
    return exact_ranks(lat, "hmis_code", "latency", {"median": 5}).select(
        "hmis_code", F.col("held").alias("acked"), F.col("median").cast("bigint").alias("median_latency_s"),
        F.col("highest").cast("bigint").alias("max_latency_s"), "negative",
    )


def approx_ack_latency_quantiles(spark: SparkSession, dumps_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per facility: acknowledged count and approximate 50th, 90th and 99th percentile latencies.

    ``percentile_approx`` keeps a bounded sketch per facility, so a hot
    facility costs the same memory as any other; its rank error is at most
    ``acked / accuracy``.
    """
    lat = _ack_latencies(spark, dumps_dir)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    out = lat.groupBy("hmis_code").agg(F.count(F.lit(1)).alias("acked"), q.alias("_q"))
    return out.select(
        "hmis_code", "acked",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )


def rejection_reasons_by_facility(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Current refusals (AE, AR) per ack topic, facility, code and stated reason, with the first and last time of each."""
    kept = kept_acks(spark, dumps_dir, *dp.ACK_TOPICS).select(
        *_KEY, "arrival_ts", "timestamp", "message_id", "acknowledgement_code", "hmis_code", F.col("detail").alias("reason")
    )
    refused = latest_per_key(kept, ["topic", "message_id"]).where(F.col("acknowledgement_code").isin("AE", "AR"))
    return refused.groupBy("topic", "hmis_code", "acknowledgement_code", "reason").agg(
        F.count("*").alias("acks"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def ack_code_daily_summary(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Acks per topic, day and code over the current ack tables (a NULL code is its own group)."""
    rx = ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS)).withColumn(
        "topic", F.lit("prescriptions-ack")
    )
    disp = ld.load_dispensation_acks(dp.frames(spark, dumps_dir, dp.DISPENSATION_ACKS)).withColumn(
        "topic", F.lit("dispensations-ack")
    )
    both = rx.unionByName(disp)
    return both.groupBy("topic", F.to_date("timestamp").alias("day"), "acknowledgement_code").agg(
        F.count(F.lit(1)).alias("acks")
    )


# --------------------------------------------------------------------------- prescriptions and dispensations


def current_dispensations(spark: SparkSession, dumps_dir: str, entries: Column | None = None) -> DataFrame:
    """The current dispensation table's frames, with ``link``, the prescription dispensed against.

    ``entries`` reads what a report needs of the variants ``drugs``, the frame's dispensed drugs.
    """
    kept = kept_dispensations(spark, dumps_dir, **({} if entries is None else {"drugs": (DISPENSED_DRUGS_PATH, "entries")}))
    cols = ["partition", "offset", "arrival_ts", "message_id", "hmis_code", "regimen_code", "timestamp", "time_issue", "link_text"]
    current = latest_per_key(kept.select(*cols, *([] if entries is None else [entries.alias("drugs")])), ["message_id"])
    return current.withColumn("link", canonical_uuid(F.col("link_text")))


def prescriptions_dispensed(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per loaded prescription UUID: dispensations made against it and the first one's time."""
    uuids = accepted_prescriptions(spark, dumps_dir).select("prescription_uuid").distinct()
    disp = current_dispensations(spark, dumps_dir).where(F.col("link").isNotNull())
    per_link = disp.groupBy(F.col("link").alias("prescription_uuid")).agg(
        F.count(F.lit(1)).alias("dispensations"), F.min("timestamp").alias("first_dispensed")
    )
    joined = uuids.join(per_link, "prescription_uuid", "left")
    return joined.select(
        "prescription_uuid",
        F.coalesce(F.col("dispensations"), F.lit(0)).cast("bigint").alias("dispensations"),
        "first_dispensed",
    )


def dispensation_prescription_lag(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per facility: prescriptions, those dispensed, and the seconds from prescription to first dispensation.

    The first frame to arrive stands for a prescription, as resends can carry
    altered times.  Dispensations without a usable time of their own are ignored.
    """
    first = F.min(F.struct("arrival_ts", "partition", "offset", "hmis_code", "timestamp"))
    prescriptions = accepted_prescriptions(spark, dumps_dir).groupBy(F.col("prescription_uuid").alias("link")).agg(first.alias("first"))
    given = current_dispensations(spark, dumps_dir).where(F.col("link").isNotNull() & F.col("time_issue").isNull())
    given = given.groupBy("link").agg(F.min("timestamp").alias("given"))
    lag = ntz_seconds(F.col("given")) - ntz_seconds(F.col("first.timestamp"))
    lags = prescriptions.join(given, "link", "left").select("first.hmis_code", lag.alias("lag"))
    counts = lags.groupBy("hmis_code").agg(F.count("*").alias("prescriptions"))
    ranks = exact_ranks(lags.where(F.col("lag").isNotNull()), "hmis_code", "lag", {"median_lag_s": 5, "p90_lag_s": 9})
    return counts.join(ranks, "hmis_code", "left").select(
        "hmis_code", "prescriptions", F.coalesce("held", F.lit(0)).alias("dispensed"), F.coalesce("negative", F.lit(0)).alias("negative"),
        "median_lag_s", "p90_lag_s", F.col("highest").alias("max_lag_s"),
    )


def dispensations_without_prescription(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Current dispensations whose prescription link is missing, invalid or unknown."""
    uuids = accepted_prescriptions(spark, dumps_dir).select(F.col("prescription_uuid").alias("link")).distinct()
    disp = current_dispensations(spark, dumps_dir)
    return _without_match(disp, uuids, "link").select("message_id", "hmis_code", "link_text")


def patient_prescription_history(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per patient: prescriptions (distinct ids), facilities, first and last prescription time."""
    rows = accepted_prescriptions(spark, dumps_dir).where(is_uuid(F.col("patient_text")))
    rows = rows.select(
        canonical_uuid(F.col("patient_text")).alias("patient"),
        F.when(F.col("message_id") != "", F.lower("message_id")).alias("_id"),
        "hmis_code",
        "timestamp",
    )
    return rows.groupBy("patient").agg(
        F.count_distinct("_id").alias("prescriptions"),
        F.count_distinct("hmis_code").alias("facilities"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def approx_distinct_patients_per_facility(spark: SparkSession, dumps_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per facility, an estimate of distinct patients (HyperLogLog++, relative error ``rsd``)."""
    rows = accepted_prescriptions(spark, dumps_dir).where(is_uuid(F.col("patient_text")))
    rows = rows.select("hmis_code", canonical_uuid(F.col("patient_text")).alias("patient"))
    return rows.groupBy("hmis_code").agg(F.approx_count_distinct("patient", rsd).alias("patients_est"))


def approx_distinct_messages_per_day(spark: SparkSession, dumps_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per topic and UTC arrival day, an estimate of distinct non-empty message ids."""
    d = _objects(spark, dumps_dir, *dp.ALL_TOPICS)
    d = read_fields(d, {"message_id": HEADER_FIELDS["message_id"]}).where(F.col("message_id") != "")
    d = d.select("topic", utc_day(F.col("arrival_ts")).alias("day"), "message_id")
    return d.groupBy("topic", "day").agg(F.approx_count_distinct("message_id", rsd).alias("ids_est"))


def heavy_hitter_drug_codes(spark: SparkSession, dumps_dir: str, share: float = 0.01) -> DataFrame:
    """Drug codes making up at least ``share`` of all coded prescribed drug entries.

    Entries are counted exactly with a map-side combined aggregation (there
    are few distinct codes however many entries); the total comes from a
    scalar subquery over the same counts.
    """
    staged = accepted_prescriptions(spark, dumps_dir, drugs=(PRESCRIPTION_DRUGS_PATH, "entries"))
    codes = F.transform("drugs", lambda drug: as_nullable_text(field(drug, "$.drugCode")))
    coded = staged.select(*_KEY, codes.alias("codes")).distinct().select(F.explode("codes").alias("drug_code")).where("drug_code IS NOT NULL")
    counts = coded.groupBy("drug_code").agg(F.count(F.lit(1)).alias("entries_est"))
    total = counts.select(F.sum("entries_est")).scalar()
    return counts.where(F.col("entries_est") >= F.lit(share) * total)


# Positions held more than once, with their number of rows (DuckDB, dumps registered as views).
REPLAYED_FRAMES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM (
    SELECT topic, "partition", "offset" FROM rx_msgs UNION ALL SELECT topic, "partition", "offset" FROM disp_msgs
    UNION ALL SELECT topic, "partition", "offset" FROM rx_ack_msgs
    UNION ALL SELECT topic, "partition", "offset" FROM disp_ack_msgs
)
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""

# Runs of missing offsets between consecutive held offsets of each topic partition (DuckDB).
OFFSET_GAPS_SQL = """
WITH held AS (
    SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM rx_msgs UNION ALL SELECT topic, "partition", "offset" FROM disp_msgs
        UNION ALL SELECT topic, "partition", "offset" FROM rx_ack_msgs
        UNION ALL SELECT topic, "partition", "offset" FROM disp_ack_msgs
    )
), prev AS (
    SELECT topic, "partition", "offset",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_offset
    FROM held
)
SELECT topic, "partition", prev_offset + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev_offset - 1 AS missing
FROM prev
WHERE "offset" - prev_offset > 1
"""
