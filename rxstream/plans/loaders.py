"""The six message jobs: four loaders and two routers.

Every job is the same three steps, declared once per topic:

1. **stage** -- decode each frame once and flatten it into the target
   table's columns plus a ``reason`` (the first rule the frame breaks, NULL
   when it loads).  Staging is narrow: no shuffle.
2. **policy** -- decide what a reason does.  ``on_error="quarantine"``
   drops the frame and reports it; ``on_error=None`` is the fail-fast
   policy: some reasons are skipped silently and the rest stop the job
   with an error naming the reason and the frame's position.
3. **reduce** -- the append loader and the routers keep every distinct frame;
   the upsert loaders keep the last arrival per ``message_id``.

Reasons, in the order they are tested:

=====================  ===========================================================
malformed_json         body is NULL or not JSON (a blank body reads as ``{}``)
missing_timestamp      header time absent, JSON null or ``''`` (not a fault for
                       dispensations, which fall back to the run time)
invalid_timestamp      any other time not exactly ``yyyy-MM-dd HH:mm:ss``
missing_uuid           prescription UUID absent, JSON null or ``''``
invalid_uuid           a UUID that is present but not five hex groups
value_too_long         text longer than its column allows
invalid_topic          facility code cannot form a topic name (routers)
=====================  ===========================================================
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstream.functions import canonical_uuid, facility_topic, is_legal_topic, is_missing_text, parse_header_time
from rxstream.operators.decode import pin, with_document
from rxstream.operators.fields import (
    ACK_FIELDS,
    DISPENSED_DRUGS_PATH,
    HEADER_FIELDS,
    PRESCRIPTION_DRUGS_PATH,
    PRESCRIPTION_UUID_PATH,
    REGIMEN_FIELDS,
    TIME_FIELD,
    read_fields,
)
from rxstream.operators.keyed import latest_per_key
from rxstream.plans.tables import (
    DISPENSATION,
    DISPENSATION_ACK,
    ISSUE_COLUMNS,
    PRESCRIPTION_ACK,
    PRESCRIPTION_NEW,
    ROUTED_COLUMNS,
    TableSpec,
)
from rxstream.sources.frames import FRAME_KEY, distinct_frames

QUARANTINE = "quarantine"
MALFORMED = "malformed_json"
MISSING_TIMESTAMP = "missing_timestamp"
INVALID_TIMESTAMP = "invalid_timestamp"
MISSING_UUID = "missing_uuid"
INVALID_UUID = "invalid_uuid"
VALUE_TOO_LONG = "value_too_long"
INVALID_TOPIC = "invalid_topic"

_FRAME_META = ["topic", "partition", "offset", "arrival_ts"]


def _distinct(staged: DataFrame) -> DataFrame:
    """One row per distinct frame of a staged (already flattened) frame.

    Copies of a record are equal in every column, so a plain ``distinct`` on
    the flattened columns removes them.  It runs as a hash aggregation with
    map-side combining; the bodies travel only for frames that have an issue.
    """
    return staged.distinct()


def _first_reason(rules: Sequence[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def as_now(now: dt.datetime | str | Column | None) -> Column:
    """The run time used for a missing dispensation time: one value for the whole run."""
    if now is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    if isinstance(now, dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(now).cast("timestamp_ntz")


# --------------------------------------------------------------------------- staging


def _decoded(frames: DataFrame, fields: dict) -> DataFrame:
    d = with_document(frames)
    d = d.select(*_FRAME_META, "value", "doc", F.col("doc").isNull().alias("_malformed"))
    return read_fields(d, fields).drop("doc")


def stage_prescriptions(
    frames: DataFrame, carried: Mapping[str, tuple[str, str]] | None = None, mended: Mapping[str, Column] | None = None
) -> DataFrame:
    """Prescription frames flattened into ``prescription_new`` columns with a reason.

    Also carries ``patient_text`` (``patientUuid`` as nullable text) for patient reports,
    and ``issue_value``: the body, kept only for frames that have a reason.  Reports that
    need more of the body name its fields in ``carried`` (see ``read_fields``).  ``mended``
    replaces the texts of the time (``_ts_text``) and the UUID (``_uuid_text``) before they are read.
    """
    d = _decoded(
        frames,
        {
            **HEADER_FIELDS,
            **REGIMEN_FIELDS,
            "prescriptions_count": (PRESCRIPTION_DRUGS_PATH, "size"),
            **TIME_FIELD,
            "_uuid_text": (PRESCRIPTION_UUID_PATH, "nullable_text"),
            "patient_text": ("$.patientUuid", "nullable_text"),
            **(carried or {}),
        },
    ).withColumns(dict(mended or {}))
    d = d.select(
        "*",
        parse_header_time(F.col("_ts_text")).alias("timestamp"),
        canonical_uuid(F.col("_uuid_text")).alias("prescription_uuid"),
    )
    reason = _first_reason(
        [
            (F.col("_malformed"), MALFORMED),
            (is_missing_text(F.col("_ts_text")), MISSING_TIMESTAMP),
            (F.col("timestamp").isNull(), INVALID_TIMESTAMP),
            (is_missing_text(F.col("_uuid_text")), MISSING_UUID),
            (F.col("prescription_uuid").isNull(), INVALID_UUID),
            (PRESCRIPTION_NEW.too_long(), VALUE_TOO_LONG),
        ]
    )
    d = pin(d, "reason", reason)
    return d.select(
        *_FRAME_META,
        *PRESCRIPTION_NEW.column_names,
        "patient_text",
        *(carried or ()),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("issue_value"),
    )


def stage_dispensations(
    frames: DataFrame, now: dt.datetime | str | Column | None = None, carried: Mapping[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Dispensation frames flattened into ``dispensation`` columns with a reason.

    A missing or bad header time is not a reason here: the row loads with the
    run time ``now`` and ``time_issue`` says why.  Also carries ``link_text``
    (``prescriptionUuid`` as nullable text), the prescription dispensed against.
    """
    d = _decoded(
        frames,
        {
            **HEADER_FIELDS,
            **REGIMEN_FIELDS,
            "dispensation_count": (DISPENSED_DRUGS_PATH, "size"),
            **TIME_FIELD,
            "link_text": ("$.prescriptionUuid", "nullable_text"),
            **(carried or {}),
        },
    )
    d = d.select("*", parse_header_time(F.col("_ts_text")).alias("_ts"))
    reason = _first_reason([(F.col("_malformed"), MALFORMED), (DISPENSATION.too_long(), VALUE_TOO_LONG)])
    time_issue = (
        F.when(is_missing_text(F.col("_ts_text")), F.lit(MISSING_TIMESTAMP))
        .when(F.col("_ts").isNull(), F.lit(INVALID_TIMESTAMP))
    )
    d = d.select(
        "*",
        F.coalesce(F.col("_ts"), as_now(now)).alias("timestamp"),
        F.when(~F.col("_malformed"), time_issue).alias("time_issue"),
    )
    d = pin(d, "reason", reason)
    return d.select(
        *_FRAME_META,
        *DISPENSATION.column_names,
        "link_text",
        *(carried or ()),
        "reason",
        "time_issue",
        F.when(F.col("reason").isNotNull() | F.col("time_issue").isNotNull(), F.col("value")).alias("issue_value"),
    )


def _stage_acks(frames: DataFrame, table: TableSpec) -> DataFrame:
    d = _decoded(frames, {**HEADER_FIELDS, **ACK_FIELDS, **TIME_FIELD, "detail": ("$.ackDetail", "nullable_text")})
    d = d.select(
        "*",
        parse_header_time(F.col("_ts_text")).alias("_ts"),
        canonical_uuid(F.col("ref_text")).alias("_ref"),
        is_missing_text(F.col("_ts_text")).alias("_ts_missing"),
        is_missing_text(F.col("ref_text")).alias("_ref_missing"),
    )
    d = d.select(
        "*",
        F.when(~F.col("_ts_missing"), F.col("_ts")).alias("timestamp"),
        F.when(~F.col("_ref_missing"), F.col("_ref")).alias("referenced_message_id"),
    )
    reason = _first_reason(
        [
            (F.col("_malformed"), MALFORMED),
            (F.col("_ts_missing"), MISSING_TIMESTAMP),
            (F.col("timestamp").isNull(), INVALID_TIMESTAMP),
            (~F.col("_ref_missing") & F.col("referenced_message_id").isNull(), INVALID_UUID),
            (table.too_long(), VALUE_TOO_LONG),
        ]
    )
    d = pin(d, "reason", reason)
    return d.select(
        *_FRAME_META,
        *table.column_names,
        "hmis_code",
        "ref_text",
        "detail",
        (~F.col("_ts_missing") & F.col("_ts").isNull()).alias("bad_time"),
        (~F.col("_ref_missing") & F.col("_ref").isNull()).alias("bad_ref"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("issue_value"),
    )


def stage_prescription_acks(frames: DataFrame) -> DataFrame:
    """Prescription acknowledgements flattened into ``prescription_ack`` columns with a reason.

    Also carries ``hmis_code`` (facility of the acknowledged message), ``ref_text``, ``detail`` (why it was refused), and
    ``bad_time`` / ``bad_ref``: whether the time or the referenced id is present but invalid,
    whatever the first reason.
    """
    return _stage_acks(frames, PRESCRIPTION_ACK)


def stage_dispensation_acks(frames: DataFrame) -> DataFrame:
    """Dispensation acknowledgements flattened into ``dispensation_ack`` columns with a reason."""
    return _stage_acks(frames, DISPENSATION_ACK)


def stage_routes(frames: DataFrame) -> DataFrame:
    """Frames with the facility topic their body names, and a reason when they cannot be routed.

    ``value`` is carried untouched: routing never re-serialises a payload.
    """
    d = _decoded(frames, {"hmis_code": HEADER_FIELDS["hmis_code"]})
    d = d.select("*", facility_topic(F.col("hmis_code")).alias("facility_topic"))
    d = d.select("*", is_legal_topic(F.col("facility_topic")).alias("_legal"))
    reason = _first_reason([(F.col("_malformed"), MALFORMED), (~F.col("_legal"), INVALID_TOPIC)])
    d = pin(d, "reason", reason)
    return d.select(*_FRAME_META, "hmis_code", "facility_topic", "value", "reason")


# --------------------------------------------------------------------------- policy


def _fail(reason: Column) -> Column:
    msg = F.concat(
        reason,
        F.lit(": topic "),
        F.coalesce(F.col("topic"), F.lit("?")),
        F.lit(" partition "),
        F.col("partition").cast("string"),
        F.lit(" offset "),
        F.col("offset").cast("string"),
    )
    return F.raise_error(msg)


def keep_loadable(staged: DataFrame, on_error: str | None, skipped: Sequence[str] = ()) -> DataFrame:
    """Rows without a reason.

    With ``on_error="quarantine"`` every other row is dropped (and reported by
    :func:`issues`).  With ``on_error=None`` rows whose reason is in
    ``skipped`` are dropped silently and any other reason fails the job with
    an error naming the reason, topic, partition and offset.  The check and
    the filter are one expression, so the optimizer can neither prune nor
    reorder it away.
    """
    reason = F.col("reason")
    if on_error == QUARANTINE:
        return staged.where(reason.isNull())
    if on_error is not None:
        raise ValueError(f"on_error must be None or {QUARANTINE!r}, got {on_error!r}")
    cond = F.when(reason.isNull(), F.lit(True))
    if skipped:
        cond = cond.when(reason.isin(*skipped), F.lit(False))
    return staged.where(cond.otherwise(_fail(reason)))


def issues(staged: DataFrame, reason: Column | None = None, value: str = "issue_value") -> DataFrame:
    """Frames with a reason, as ``topic, partition, offset, reason, value``; the value as received."""
    reason = F.col("reason") if reason is None else reason
    return staged.select(
        "topic", "partition", "offset", reason.alias("reason"), F.col(value).alias("value")
    ).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- jobs


def load_prescriptions(frames: DataFrame, on_error: str | None = QUARANTINE) -> DataFrame:
    """Rows for the append-only ``prescription_new`` table: one per distinct loadable frame.

    Resends are new rows.  With ``on_error=None`` any unloadable frame stops the job.
    """
    staged = _distinct(stage_prescriptions(frames))
    return PRESCRIPTION_NEW.select(keep_loadable(staged, on_error))


def prescription_issues(frames: DataFrame) -> DataFrame:
    """Every distinct prescription frame the loader rejects, with its first reason."""
    return issues(_distinct(stage_prescriptions(frames)))


def load_dispensations(
    frames: DataFrame, now: dt.datetime | str | Column | None = None, on_error: str | None = QUARANTINE
) -> DataFrame:
    """The current ``dispensation`` table: per ``message_id`` the last-arriving loadable frame.

    A missing or bad header time becomes ``now``.  With ``on_error=None``
    malformed bodies are skipped and a value too long for its column stops the
    job.  Copies of a frame need no dedupe here: the per-key reduction is
    indifferent to them.
    """
    staged = stage_dispensations(frames, now)
    kept = keep_loadable(staged, on_error, skipped=(MALFORMED,))
    cols = ["partition", "offset", "arrival_ts", *DISPENSATION.column_names]
    return DISPENSATION.select(latest_per_key(kept.select(*cols), [DISPENSATION.key]))


def dispensation_issues(frames: DataFrame, now: dt.datetime | str | Column | None = None) -> DataFrame:
    """Distinct dispensation frames dropped, or loaded with the fallback time, with the reason.

    A dropping reason outranks a time reason.
    """
    staged = _distinct(stage_dispensations(frames, now))
    return issues(staged, F.coalesce(F.col("reason"), F.col("time_issue")))


def _load_acks(staged: DataFrame, table: TableSpec, on_error: str | None) -> DataFrame:
    kept = keep_loadable(staged, on_error, skipped=(MALFORMED,))
    cols = ["partition", "offset", "arrival_ts", *table.column_names]
    return table.select(latest_per_key(kept.select(*cols), [table.key]))


def load_prescription_acks(frames: DataFrame, on_error: str | None = QUARANTINE) -> DataFrame:
    """The current ``prescription_ack`` table: per ``message_id`` the last-arriving loadable ack.

    With ``on_error=None`` malformed bodies are skipped and any other fault stops the job.
    """
    return _load_acks(stage_prescription_acks(frames), PRESCRIPTION_ACK, on_error)


def load_dispensation_acks(frames: DataFrame, on_error: str | None = QUARANTINE) -> DataFrame:
    """The current ``dispensation_ack`` table; as :func:`load_prescription_acks`."""
    return _load_acks(stage_dispensation_acks(frames), DISPENSATION_ACK, on_error)


def ack_issues(frames: DataFrame) -> DataFrame:
    """Every distinct ack frame the ack loaders remove, with its first reason (any ack topic)."""
    return issues(_distinct(stage_prescription_acks(frames)))


def route(frames: DataFrame, on_error: str | None = QUARANTINE) -> DataFrame:
    """``hmis_code, topic, value`` for each distinct routable frame; resends are routed again.

    With ``on_error=None`` a malformed body or an illegal topic name stops the job.
    """
    kept = keep_loadable(stage_routes(distinct_frames(frames)), on_error)
    return kept.select("hmis_code", F.col("facility_topic").alias("topic"), "value").select(*ROUTED_COLUMNS)


def route_issues(frames: DataFrame) -> DataFrame:
    """Distinct frames a router drops: malformed bodies and illegal topic names."""
    return issues(stage_routes(frames), value="value").distinct()


__all__ = [
    "FRAME_KEY",
    "ISSUE_COLUMNS",
    "QUARANTINE",
    "ack_issues",
    "as_now",
    "dispensation_issues",
    "issues",
    "keep_loadable",
    "load_dispensation_acks",
    "load_dispensations",
    "load_prescription_acks",
    "load_prescriptions",
    "prescription_issues",
    "route",
    "route_issues",
    "stage_dispensation_acks",
    "stage_dispensations",
    "stage_prescription_acks",
    "stage_prescriptions",
    "stage_routes",
]
