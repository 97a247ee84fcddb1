"""Mending prescription messages that are refused only because a time or an id is badly written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.functions import canonical_uuid, parse_header_time
from rxstream.operators.fields import PRESCRIPTION_UUID_PATH, TIMESTAMP_PATH
from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.plans.tables import PRESCRIPTION_NEW

_SPACE = " \t\r\n"
# A time with spaces around it, one-digit months or days, a T, or a fraction.
_LOOSE_TIME = r"\A[ \t\r\n]*(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d\d:\d\d:\d\d)(\.\d+)?[ \t\r\n]*\z"
_BARE_UUID = r"(?i)\A([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})\z"
# The last second of the year 9999, counted from 1970.
_LAST_SECOND = 253_402_300_799

# What a message says, and as what kind of JSON value.
_AS_SENT = {
    "time_text": (TIMESTAMP_PATH, "nullable_text"), "time_kind": (TIMESTAMP_PATH, "kind"),
    "uuid_text": (PRESCRIPTION_UUID_PATH, "nullable_text"), "uuid_kind": (PRESCRIPTION_UUID_PATH, "kind"),
}


def mended_time(text: Column, kind: Column) -> Column:
    """A header time as it should have been written; anything else as it is.

    Whole numbers are seconds since 1970-01-01 UTC.
    """
    year, month, day, clock = (F.regexp_extract(text, _LOOSE_TIME, i) for i in range(1, 5))
    tidy = F.concat_ws(" ", F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), clock)
    seconds = text.try_cast("long")
    of_day = F.pmod(seconds, F.lit(86400))
    counted = F.concat_ws(" ", F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string"),
                          F.format_string("%02d:%02d:%02d", F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60))
    is_count = (kind != "STRING") & text.rlike(r"\A\d{1,12}\z") & (seconds <= _LAST_SECOND)
    return F.when(is_count, counted).when((kind == "STRING") & text.rlike(_LOOSE_TIME), tidy).otherwise(text)


def mended_uuid(text: Column, kind: Column) -> Column:
    """An id without the spaces and braces around it, and with its dashes."""
    bare = F.regexp_replace(F.btrim(text, F.lit(_SPACE)), r"(?s)\A\{(.*)\}\z", "$1")
    return F.when(kind == "STRING", F.regexp_replace(bare, _BARE_UUID, "$1-$2-$3-$4-$5")).otherwise(text)


def stage_mended(frames: DataFrame) -> DataFrame:
    """Prescription frames as the loader stages them, after mending; ``mended`` marks those that it would refuse as they were sent."""
    staged = ld.stage_prescriptions(
        frames, _AS_SENT, mended={
            "_ts_text": F.when(parse_header_time(F.col("time_text")).isNull(), mended_time(F.col("time_text"), F.col("time_kind"))).otherwise(F.col("time_text")),
            "_uuid_text": F.when(canonical_uuid(F.col("uuid_text")).isNull(), mended_uuid(F.col("uuid_text"), F.col("uuid_kind"))).otherwise(F.col("uuid_text")),
        },
    )
    refused = parse_header_time(F.col("time_text")).isNull() | canonical_uuid(F.col("uuid_text")).isNull()
    return staged.withColumn("mended", refused & F.col("reason").isNull())


def repair_rejected_prescriptions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The rows of the prescriptions that the loader refuses and that load once mended, with their frames' positions, once for each."""
    staged = stage_mended(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS))
    return staged.where("mended").select("topic", "partition", "offset", *PRESCRIPTION_NEW.column_names).distinct()


def prescriptions_beyond_repair(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The frames that stay refused, with the first reason that is left, for the quarantine."""
    return ld.issues(stage_mended(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS))).distinct()
