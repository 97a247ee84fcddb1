"""Batch entry points over a folder of topic dumps.

Each function takes ``(spark, dumps_dir)`` and returns a DataFrame; nothing
is collected.  The loaders and routers run with quarantine unless their name
ends in ``_strict``, which use the fail-fast policy and stop on the first
unloadable message.  Every result holds one row per *distinct* frame:
copies of a record exported twice count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.operators import fields as fl
from rxstream.operators.constraints import check_constraints
from rxstream.operators import decode
from rxstream.operators.decode import decode_messages, with_document
from rxstream.operators.keyed import latest_per_key
from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.plans.tables import DISPENSATION, PRESCRIPTION_ACK
from rxstream.sources.frames import FRAME_COLUMNS, FRAME_KEY, distinct_frames

_KEY = list(FRAME_KEY)


def _parsed(spark: SparkSession, dumps_dir: str, *names: str) -> DataFrame:
    """Decoded frames whose body parses."""
    return with_document(dp.frames(spark, dumps_dir, *names)).where(F.col("doc").isNotNull())


# --------------------------------------------------------------------------- jobs


def load_prescriptions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Rows appended to ``prescription_new``; rejected frames go to quarantine."""
    return ld.load_prescriptions(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS))


def load_prescriptions_strict(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """As :func:`load_prescriptions`, but any unloadable frame fails the job."""
    return ld.load_prescriptions(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS), on_error=None)


def load_dispensations(spark: SparkSession, dumps_dir: str, now: dt.datetime | str | None = None) -> DataFrame:
    """The current ``dispensation`` table after upserting the dump; a missing or bad time becomes ``now``, by default the run time."""
    return ld.load_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), now)


def load_dispensations_strict(spark: SparkSession, dumps_dir: str, now: dt.datetime | str | None = None) -> DataFrame:
    """As :func:`load_dispensations`; malformed bodies are skipped, a too-long value fails the job."""
    return ld.load_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), now, on_error=None)


def load_prescription_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The current ``prescription_ack`` table after upserting the dump."""
    return ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))


def load_prescription_acks_strict(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """As :func:`load_prescription_acks`; malformed bodies are skipped, any other fault fails the job."""
    return ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS), on_error=None)


def load_dispensation_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The current ``dispensation_ack`` table after upserting the dump."""
    return ld.load_dispensation_acks(dp.frames(spark, dumps_dir, dp.DISPENSATION_ACKS))


def route_prescriptions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Prescription payloads with the facility topic each goes to."""
    return ld.route(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS))


def route_prescriptions_strict(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """As :func:`route_prescriptions`, but an unroutable frame fails the job."""
    return ld.route(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS), on_error=None)


def route_prescription_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Prescription acknowledgement payloads with the facility topic each goes to."""
    return ld.route(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))


# --------------------------------------------------------------------------- reports of unusable frames


def message_issues_prescriptions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Prescription frames the loader rejects, with the first reason and the body as received."""
    return ld.prescription_issues(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS))


def message_issues_dispensations(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Dispensation frames dropped, or loaded with the fallback time, with the reason."""
    return ld.dispensation_issues(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)


def message_issues_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Acknowledgement frames the two ack loaders remove, with the first reason."""
    return ld.ack_issues(dp.frames(spark, dumps_dir, *dp.ACK_TOPICS))


# --------------------------------------------------------------------------- operators


def read_message_frames(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The four dumps as message frames, one row per distinct record."""
    return distinct_frames(dp.frames(spark, dumps_dir, *dp.ALL_TOPICS)).select(*FRAME_COLUMNS)


def decode_messages_report(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Whether each distinct frame's body parses, and the kind of its top-level JSON value."""
    d = decode_messages(dp.frames(spark, dumps_dir, *dp.ALL_TOPICS))
    return d.select(*_KEY, "parsed", "kind").distinct()


def drop_malformed(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Distinct frames whose body parses as JSON, columns unchanged."""
    decoded = with_document(distinct_frames(dp.frames(spark, dumps_dir, *dp.ALL_TOPICS)))
    return decode.drop_malformed(decoded).select(*FRAME_COLUMNS)


def extract_header(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Header text columns of every distinct parsed frame of the four dumps."""
    d = fl.extract_header(_parsed(spark, dumps_dir, *dp.ALL_TOPICS))
    return d.select(*_KEY, *fl.HEADER_FIELDS).distinct()


def extract_regimen(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Regimen code and integer duration of every distinct parsed prescription and dispensation."""
    d = fl.extract_regimen(_parsed(spark, dumps_dir, dp.PRESCRIPTIONS, dp.DISPENSATIONS))
    return d.select(*_KEY, *fl.REGIMEN_FIELDS).distinct()


def count_drugs(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Number of drug entries of every distinct parsed prescription and dispensation."""
    rx = fl.count_drugs(_parsed(spark, dumps_dir, dp.PRESCRIPTIONS), fl.PRESCRIPTION_DRUGS_PATH)
    disp = fl.count_drugs(_parsed(spark, dumps_dir, dp.DISPENSATIONS), fl.DISPENSED_DRUGS_PATH)
    return rx.select(*_KEY, "drug_count").unionByName(disp.select(*_KEY, "drug_count")).distinct()


def extract_ack(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Acknowledgement code and referenced id text of every distinct parsed ack, nulls kept."""
    d = fl.extract_ack(_parsed(spark, dumps_dir, *dp.ACK_TOPICS))
    return d.select(*_KEY, *fl.ACK_FIELDS).distinct()


def event_time_required(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Header time of every distinct parsed prescription, with a reason when missing or bad."""
    d = fl.event_time_required(_parsed(spark, dumps_dir, dp.PRESCRIPTIONS))
    return d.select(*_KEY, "timestamp", "reason").distinct()


def event_time_or_now(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Header time of every distinct parsed dispensation, the run time when missing or bad."""
    d = fl.event_time_or_now(_parsed(spark, dumps_dir, dp.DISPENSATIONS), ld.as_now(dp.DUMP_RUN_TIME))
    return d.select(*_KEY, "timestamp", "fallback").distinct()


def event_time_nullable(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Header time of every distinct parsed ack: NULL when missing, a reason when bad."""
    d = fl.event_time_nullable(_parsed(spark, dumps_dir, *dp.ACK_TOPICS))
    return d.select(*_KEY, "timestamp", "reason").distinct()


def normalize_uuid_required(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Canonical prescription UUID of every distinct parsed prescription, with a reason when missing or bad."""
    d = fl.normalize_uuid_required(_parsed(spark, dumps_dir, dp.PRESCRIPTIONS), "$.prescriptionUuid", "prescription_uuid")
    return d.select(*_KEY, "prescription_uuid", "reason").distinct()


def normalize_uuid_optional(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Canonical referenced id of every distinct parsed ack: NULL when missing, a reason when bad."""
    d = fl.normalize_uuid_optional(_parsed(spark, dumps_dir, *dp.ACK_TOPICS), "$.refMessageId", "referenced_message_id")
    return d.select(*_KEY, "referenced_message_id", "reason").distinct()


def assign_topic(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Facility topic of every distinct parsed prescription and prescription ack, and whether it is legal."""
    d = fl.assign_topic(_parsed(spark, dumps_dir, dp.PRESCRIPTIONS, dp.PRESCRIPTION_ACKS))
    return d.select(*_KEY, "hmis_code", "facility_topic", "valid").distinct()


def check_constraints_dispensation(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Each value of a flattened dispensation that the ``dispensation`` table would refuse."""
    staged = ld.stage_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)
    parsed = staged.where(F.coalesce(F.col("reason") != ld.MALFORMED, F.lit(True)))
    return check_constraints(parsed, DISPENSATION, _KEY).distinct()


def check_constraints_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Each value of a flattened ack that the ack tables would refuse.

    Frames with a bad time or a bad referenced id are left out: they fail
    before any value reaches the table.
    """
    staged = ld.stage_prescription_acks(dp.frames(spark, dumps_dir, *dp.ACK_TOPICS))
    parsed = F.coalesce(F.col("reason") != ld.MALFORMED, F.lit(True))
    kept = staged.where(parsed & ~F.col("bad_time") & ~F.col("bad_ref"))
    return check_constraints(kept, PRESCRIPTION_ACK, _KEY).distinct()


def latest_per_key_dispensations(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per dispensation message id, the frame the upsert table ends with, and how many frames carry it."""
    staged = ld.stage_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)
    kept = staged.where(F.col("reason").isNull()).select("message_id", *_KEY, "arrival_ts").distinct()
    best = latest_per_key(kept.drop("topic"), ["message_id"], count_as="sends")
    return best.select("message_id", "partition", "offset", "arrival_ts", "sends")


def latest_per_key_acks(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per ack topic and message id, the frame the upsert table ends with, and how many frames carry it."""
    staged = ld.stage_prescription_acks(dp.frames(spark, dumps_dir, *dp.ACK_TOPICS))
    kept = staged.where(F.col("reason").isNull()).select("message_id", *_KEY, "arrival_ts").distinct()
    best = latest_per_key(kept, ["topic", "message_id"], count_as="sends")
    return best.select("topic", "message_id", "partition", "offset", "arrival_ts", "sends")


# One row per distinct record of the four dumps (DuckDB, dumps registered as views).
READ_MESSAGE_FRAMES_SQL = """
SELECT DISTINCT value, topic, "partition", "offset", arrival_ts
FROM (
    SELECT * FROM rx_msgs UNION ALL SELECT * FROM disp_msgs
    UNION ALL SELECT * FROM rx_ack_msgs UNION ALL SELECT * FROM disp_ack_msgs
)
"""
