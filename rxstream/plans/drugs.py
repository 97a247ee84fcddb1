"""Reports on the drugs inside prescriptions and dispensations: consumption, fulfilment, expiry and refills.

Drug lists are cut down to the fields that a report needs before anything is
shuffled, and travel as one array with their message, so that the last message
of each id brings exactly its own list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.functions import canonical_uuid, is_uuid
from rxstream.functions.json_rules import as_int, as_nullable_text, field
from rxstream.operators.fields import PRESCRIPTION_DRUGS_PATH
from rxstream.plans import dumps as dp
from rxstream.plans.reports import accepted_prescriptions, current_dispensations
from rxstream.session import working_table

DRUGS = "drugs"
EXPIRY = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def drug_quantities(quantity: str) -> Column:
    """Code and quantity of each entry of ``drugs`` that has a code."""
    entries = F.transform(F.col(DRUGS), lambda drug: F.struct(
        as_nullable_text(field(drug, "$.drugCode")).alias("drug_code"), as_int(field(drug, quantity)).alias("quantity")
    ))
    return F.filter(entries, lambda drug: F.coalesce(drug["drug_code"] != "", F.lit(False)))


def monthly_drug_consumption(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per facility, month and drug: the dispensations and the quantity dispensed, with the drug's registered name.

    Only the last message of an id counts, so a resend replaces consumption.
    Codes missing from the drug master data have no name and are not ``registered``.
    """
    current = current_dispensations(spark, dumps_dir, drug_quantities("$.quantityDispensed"))
    entries = current.select("message_id", "hmis_code", F.trunc("timestamp", "month").alias("month"), F.inline("drugs"))
    per_message = entries.groupBy("hmis_code", "month", "drug_code", "message_id").agg(F.sum("quantity").alias("quantity"))
    used = per_message.groupBy("hmis_code", "month", "drug_code").agg(
        F.count("*").alias("dispensations"), F.sum("quantity").alias("quantity")
    )
    names = dp.table(spark, dumps_dir, DRUGS).select("drug_code", "drug_name", "strength", F.lit(True).alias("known"))
    return used.join(names, "drug_code", "left").select(
        "hmis_code", "month", "drug_code", "drug_name", "strength", F.coalesce("known", F.lit(False)).alias("registered"), "dispensations", "quantity"
    )


def expired_drugs_dispensed(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Entries of current dispensations whose batch had expired: dispensed in a later month than the one it expires in.

    Dispensations without a usable time of their own, and entries without an
    expiry of the form ``yyyy-MM``, are left out.
    """
    entries = F.transform(F.col(DRUGS), lambda drug: F.struct(
        as_nullable_text(field(drug, "$.drugCode")).alias("drug_code"), as_nullable_text(field(drug, "$.batchNo")).alias("batch_no"),
        as_nullable_text(field(drug, "$.expiry")).alias("expiry"), as_int(field(drug, "$.quantityDispensed")).alias("quantity"),
    ))
    current = current_dispensations(spark, dumps_dir, entries).where(F.col("time_issue").isNull())
    each = current.select("message_id", "hmis_code", "timestamp", F.posexplode("drugs").alias("entry", "drug"))
    expired = F.col("drug.expiry").rlike(EXPIRY) & (F.date_format("timestamp", "yyyy-MM") > F.col("drug.expiry"))
    return each.where(expired).select("message_id", "entry", "hmis_code", "timestamp", "drug.drug_code", "drug.batch_no", "drug.expiry", "drug.quantity")


def prescription_drug_fulfilment(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Per prescription and drug, the quantities prescribed and dispensed, and whether the drug was filled.

    ``status`` is ``filled``, ``partial``, ``unfilled``, or ``unprescribed`` for a drug that only a dispensation names.
    """
    accepted = accepted_prescriptions(spark, dumps_dir, drugs=(PRESCRIPTION_DRUGS_PATH, "entries"))
    last = F.max(F.struct("arrival_ts", "partition", "offset", drug_quantities("$.quantity").alias("drugs")))
    prescriptions = accepted.groupBy("prescription_uuid").agg(last["drugs"].alias("drugs"))
    given = current_dispensations(spark, dumps_dir, drug_quantities("$.quantityDispensed")).where("link IS NOT NULL")
    known = accepted_prescriptions(spark, dumps_dir).select(F.col("prescription_uuid").alias("link")).distinct()
    given = given.join(known, "link", "left_semi").select(F.col("link").alias("prescription_uuid"), F.inline("drugs"))
    asked = prescriptions.select("prescription_uuid", F.inline("drugs"))
    both = asked.select("*", F.lit(True).alias("asked")).unionByName(given.select("*", F.lit(False).alias("asked")))
    sums = both.groupBy("prescription_uuid", "drug_code").agg(
        F.sum(F.when(F.col("asked"), F.col("quantity")).otherwise(0)).alias("prescribed"),
        F.sum(F.when(F.col("asked"), 0).otherwise(F.col("quantity"))).alias("dispensed"),
        F.max("asked").alias("asked"),
    )
    status = (
        F.when(~F.col("asked"), "unprescribed").when(F.col("dispensed") >= F.col("prescribed"), "filled")
        .when(F.col("dispensed") <= 0, "unfilled").otherwise("partial")
    )
    return sums.select("prescription_uuid", "drug_code", "prescribed", "dispensed", status.alias("status"))


def drugs_prescribed_together(spark: SparkSession, dumps_dir: str, per_mille: int = 5, least: int = 10) -> DataFrame:
    """Sets of two or more drugs that at least ``per_mille`` thousandths of the prescriptions contain, and ``least`` of them.

    Of a prescription's frames the last to arrive counts; those without a coded drug do not count at all.
    """
    accepted = accepted_prescriptions(spark, dumps_dir, drugs=(PRESCRIPTION_DRUGS_PATH, "entries"))
    codes = F.array_distinct(F.transform(drug_quantities("$.quantity"), lambda drug: drug["drug_code"])).alias("codes")
    last = accepted.groupBy("prescription_uuid").agg(F.max(F.struct("arrival_ts", "partition", "offset", codes))["codes"].alias("items"))
    lists = working_table(last.where("size(items) > 0").select("items"), "drug-lists")
    held = lists.count()
    wanted = max(least, -(-held * per_mille // 1000))
    # Half a prescription less keeps rounding from raising the threshold.
    sets = FPGrowth(minSupport=(wanted - 0.5) / max(held, wanted)).fit(lists).freqItemsets
    return sets.where((F.size("items") > 1) & (F.col("freq") >= wanted)).select(
        F.array_sort("items").alias("drug_codes"), F.col("freq").alias("prescriptions"), (F.col("freq") / held).alias("share")
    )


def patients_overdue_for_refill(spark: SparkSession, dumps_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Patients whose last supply, over all facilities, ended before ``as_of`` (default: today), with their latest prescription.

    A prescription lasts ``regimen_duration`` days from its date; durations below a
    day or above ten years are ignored, and so are later prescriptions.
    """
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    rows = accepted_prescriptions(spark, dumps_dir).where(is_uuid(F.col("patient_text")))
    rows = rows.where((F.to_date("timestamp") <= today) & F.col("regimen_duration").between(1, 3650))
    latest = F.max(F.struct("timestamp", "arrival_ts", "partition", "offset", "hmis_code"))
    patients = rows.groupBy(canonical_uuid(F.col("patient_text")).alias("patient")).agg(
        latest.alias("last"), F.max(F.date_add(F.to_date("timestamp"), F.col("regimen_duration"))).alias("supply_end")
    )
    return patients.where(F.col("supply_end") < today).select(
        "patient", "last.hmis_code", F.col("last.timestamp").alias("last_prescribed"), "supply_end", F.datediff(today, "supply_end").alias("days_overdue")
    )
