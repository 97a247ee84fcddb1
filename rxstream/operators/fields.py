"""Flattening message fields into typed columns.

A field is declared as ``name -> (json path, rule)`` and read by
:func:`read_fields`.  Reading takes up to four projections: the variant at each
path, its shape (``schema_of_variant``) and long digits for text rules, then the rule.  Kept
apart, each projection generates small code and every value is computed once;
inlined, the rules of a dozen fields overflow the JVM's method size limit and
lose whole-stage code generation.

None of these functions filters.  Missing fields never fail here: what a
missing or bad value means is decided by each job's error policy (see
``rxstream.plans.loaders``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstream.functions import canonical_uuid, facility_topic, is_legal_topic, is_missing_text, parse_header_time
from rxstream.functions.json_rules import RULES, SHAPED_RULES, longest_digits

TIMESTAMP_PATH = "$.msh.timestamp"
PRESCRIPTION_UUID_PATH = "$.prescriptionUuid"
PRESCRIPTION_DRUGS_PATH = "$.prescription.prescriptionDrugs"
DISPENSED_DRUGS_PATH = "$.dispensedDrugs"

# Header fields of every message: column -> (JSON path, reading rule).
HEADER_FIELDS = {
    "sending_application": ("$.msh.sendingApplication", "text"),
    "receiving_application": ("$.msh.receivingApplication", "text"),
    "message_id": ("$.msh.messageId", "text"),
    "hmis_code": ("$.msh.hmisCode", "text"),
}
REGIMEN_FIELDS = {
    "regimen_code": ("$.regimen.regimenCode", "text"),
    "regimen_duration": ("$.regimen.duration", "int"),
}
ACK_FIELDS = {
    "acknowledgement_code": ("$.ackCode", "nullable_text"),
    "ref_text": ("$.refMessageId", "nullable_text"),
}
TIME_FIELD = {"_ts_text": (TIMESTAMP_PATH, "nullable_text")}


def header_fields(facility: bool = True) -> dict[str, tuple[str, str]]:
    """Header fields, without the facility code when ``facility`` is False."""
    return {k: v for k, v in HEADER_FIELDS.items() if facility or k != "hmis_code"}


def read_fields(decoded: DataFrame, fields: Mapping[str, tuple[str, str]], doc: str = "doc") -> DataFrame:
    """Add one column per field of ``fields`` (``name -> (path, rule)``) read from ``doc``.

    Rules are ``text``, ``nullable_text``, ``int``, ``size``, ``entries`` and ``kind``.
    """
    raw, digits = {name: f"_v_{name}" for name in fields}, {name: f"_d_{name}" for name in fields}
    shape = {name: f"_s_{name}" for name, (_, rule) in fields.items() if rule in SHAPED_RULES}
    d = decoded.select("*", *[F.try_variant_get(F.col(doc), p, "variant").alias(raw[n]) for n, (p, _) in fields.items()])
    if shape:
        d = d.select("*", *[F.schema_of_variant(F.col(raw[n])).alias(shape[n]) for n in shape])
        long_numbers = [
            F.when(F.col(shape[n]) == "DOUBLE", longest_digits(F.col("value"), fields[n][0].rpartition(".")[2], F.col(raw[n]))).alias(digits[n]) for n in shape
        ]
        d = d.select("*", *long_numbers)
    d = d.select(
        "*",
        *[
            (RULES[rule](F.col(raw[n]), F.col(shape[n]), F.col(digits[n])) if n in shape else RULES[rule](F.col(raw[n]))).alias(n)
            for n, (_, rule) in fields.items()
        ],
    )
    return d.drop(*raw.values(), *shape.values(), *digits.values())


def extract_header(decoded: DataFrame, facility: bool = True) -> DataFrame:
    """Add the header's text columns."""
    return read_fields(decoded, header_fields(facility))


def extract_regimen(decoded: DataFrame) -> DataFrame:
    """Add ``regimen_code`` and ``regimen_duration``."""
    return read_fields(decoded, REGIMEN_FIELDS)


def count_drugs(decoded: DataFrame, path: str, name: str = "drug_count") -> DataFrame:
    """Add the number of drug entries at ``path`` (entries, not quantities) as ``name``."""
    return read_fields(decoded, {name: (path, "size")})


def extract_ack(decoded: DataFrame) -> DataFrame:
    """Add ``acknowledgement_code`` and ``ref_text`` as nullable text (any code is accepted)."""
    return read_fields(decoded, ACK_FIELDS)


def event_time_required(decoded: DataFrame) -> DataFrame:
    """Add ``timestamp`` and ``reason``: a missing or unparsable time is flagged."""
    d = read_fields(decoded, TIME_FIELD)
    d = d.select("*", parse_header_time(F.col("_ts_text")).alias("timestamp"))
    reason = (
        F.when(is_missing_text(F.col("_ts_text")), F.lit("missing_timestamp"))
        .when(F.col("timestamp").isNull(), F.lit("invalid_timestamp"))
    )
    return d.select("*", reason.alias("reason")).drop("_ts_text")


def event_time_or_now(decoded: DataFrame, now: Column) -> DataFrame:
    """Add ``timestamp`` (the run time ``now`` when missing or bad) and ``fallback``."""
    d = read_fields(decoded, TIME_FIELD)
    d = d.select("*", parse_header_time(F.col("_ts_text")).alias("_ts"))
    return d.select(
        "*",
        F.coalesce(F.col("_ts"), now).alias("timestamp"),
        F.col("_ts").isNull().alias("fallback"),
    ).drop("_ts", "_ts_text")


def event_time_nullable(decoded: DataFrame) -> DataFrame:
    """Add ``timestamp`` (NULL when missing) and ``reason`` ('invalid_timestamp' when bad)."""
    d = read_fields(decoded, TIME_FIELD)
    d = d.select("*", parse_header_time(F.col("_ts_text")).alias("_ts"))
    missing = is_missing_text(F.col("_ts_text"))
    return d.select(
        "*",
        F.when(~missing, F.col("_ts")).alias("timestamp"),
        F.when(~missing & F.col("_ts").isNull(), F.lit("invalid_timestamp")).alias("reason"),
    ).drop("_ts", "_ts_text")


def normalize_uuid_required(decoded: DataFrame, path: str, name: str) -> DataFrame:
    """Add the canonical UUID at ``path`` as ``name`` and ``reason`` (missing or invalid)."""
    d = read_fields(decoded, {"_id_text": (path, "nullable_text")})
    d = d.select("*", canonical_uuid(F.col("_id_text")).alias(name))
    reason = (
        F.when(is_missing_text(F.col("_id_text")), F.lit("missing_uuid"))
        .when(F.col(name).isNull(), F.lit("invalid_uuid"))
    )
    return d.select("*", reason.alias("reason")).drop("_id_text")


def normalize_uuid_optional(decoded: DataFrame, path: str, name: str) -> DataFrame:
    """Add the canonical UUID at ``path`` as ``name``; missing is NULL, invalid gets a reason."""
    d = read_fields(decoded, {"_id_text": (path, "nullable_text")})
    d = d.select("*", canonical_uuid(F.col("_id_text")).alias("_canon"))
    missing = is_missing_text(F.col("_id_text"))
    return d.select(
        "*",
        F.when(~missing, F.col("_canon")).alias(name),
        F.when(~missing & F.col("_canon").isNull(), F.lit("invalid_uuid")).alias("reason"),
    ).drop("_id_text", "_canon")


def assign_topic(decoded: DataFrame) -> DataFrame:
    """Add ``hmis_code``, its ``facility_topic`` and whether that topic name is ``valid``."""
    d = read_fields(decoded, {"hmis_code": HEADER_FIELDS["hmis_code"]})
    d = d.select("*", facility_topic(F.col("hmis_code")).alias("facility_topic"))
    return d.select("*", is_legal_topic(F.col("facility_topic")).alias("valid"))
