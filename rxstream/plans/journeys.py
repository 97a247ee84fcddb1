"""Following prescriptions from the clinic to the dispensed medicine, also where a link between messages is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.operators.sequences import with_last_before
from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.plans.reports import accepted_prescriptions, current_dispensations, ntz_seconds

ACCEPTED, REFUSED = "AA", ("AE", "AR")


def first_frames(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Facility, regimen and time of each prescription, from its first frame to arrive, as resends can carry altered times."""
    first = F.min(F.struct("arrival_ts", "partition", "offset", "hmis_code", "regimen_code", "timestamp"))
    rows = accepted_prescriptions(spark, dumps_dir).groupBy("prescription_uuid").agg(first.alias("first"))
    return rows.select("prescription_uuid", "first.hmis_code", "first.regimen_code", "first.timestamp")


def _answers(acks: DataFrame) -> DataFrame:
    """Per referenced id, when it was first accepted, and whether it was refused."""
    return acks.where("referenced_message_id IS NOT NULL").groupBy(F.col("referenced_message_id").alias("id")).agg(
        F.min(F.when(F.col("acknowledgement_code") == ACCEPTED, F.col("timestamp"))).alias("accepted_at"),
        F.coalesce(F.max(F.col("acknowledgement_code").isin(*REFUSED)), F.lit(False)).alias("refused"),
    )


def prescription_journey(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """How far each prescription has come: ``sent``, ``refused``, ``accepted``, ``dispensed`` or ``confirmed``, and when.

    A prescription can have several message ids, and an answer to any of them counts.
    Dispensations without a usable time of their own count, but give no time.
    """
    ids = accepted_prescriptions(spark, dumps_dir).where("message_id != ''").select("prescription_uuid", F.lower("message_id").alias("id")).distinct()
    answered = ids.join(_answers(ld.load_prescription_acks(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))), "id")
    answers = answered.groupBy("prescription_uuid").agg(F.min("accepted_at").alias("accepted_at"), F.max("refused").alias("refused"))

    given = current_dispensations(spark, dumps_dir).where("link IS NOT NULL").withColumn("id", F.lower("message_id"))
    confirmed = _answers(ld.load_dispensation_acks(dp.frames(spark, dumps_dir, dp.DISPENSATION_ACKS))).select("id", F.col("accepted_at").alias("confirmed_at"))
    dispensed = given.join(confirmed, "id", "left").groupBy(F.col("link").alias("prescription_uuid")).agg(
        F.min(F.when(F.col("time_issue").isNull(), F.col("timestamp"))).alias("dispensed_at"), F.min("confirmed_at").alias("confirmed_at"), F.lit(True).alias("given")
    )
    stage = (
        F.when(F.col("confirmed_at").isNotNull(), "confirmed").when(F.col("given"), "dispensed")
        .when(F.col("accepted_at").isNotNull(), "accepted").when(F.col("refused"), "refused").otherwise("sent")
    )
    return first_frames(spark, dumps_dir).join(answers, "prescription_uuid", "left").join(dispensed, "prescription_uuid", "left").select(
        "prescription_uuid", "hmis_code", stage.alias("stage"), F.col("timestamp").alias("sent_at"), "accepted_at", "dispensed_at", "confirmed_at"
    )


def prescription_before_dispensation(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """For each dispensation that names no known prescription, the latest earlier one of its facility and regimen, and its age in seconds.

    Dispensations without a usable time of their own are left out.  Where the facility or
    regimen is not known nothing is suggested.
    """
    prescriptions = first_frames(spark, dumps_dir)
    known = prescriptions.select(F.col("prescription_uuid").alias("link"))
    current = current_dispensations(spark, dumps_dir).where("time_issue IS NULL").select("message_id", "hmis_code", "regimen_code", "timestamp", "link")
    loose = current.where("link IS NOT NULL").join(known, "link", "left_anti").unionByName(current.where("link IS NULL")).drop("link")
    told = F.col("hmis_code").isin("", "null") | F.col("regimen_code").isin("", "null")

    events = prescriptions.where(~told).unionByName(loose.where(~told), allowMissingColumns=True).withColumn("day", F.to_date("timestamp"))
    candidate = F.when(F.col("prescription_uuid").isNotNull(), F.struct("prescription_uuid", F.col("timestamp").alias("at")))
    found = with_last_before(events, ["hmis_code", "regimen_code"], "day", "timestamp", candidate, "latest", peers=True).where("message_id IS NOT NULL")
    suggested = found.select(
        "message_id", "hmis_code", "regimen_code", "timestamp", "latest.prescription_uuid", (ntz_seconds(F.col("timestamp")) - ntz_seconds(F.col("latest.at"))).alias("age_s")
    )
    return suggested.unionByName(loose.where(told), allowMissingColumns=True)
