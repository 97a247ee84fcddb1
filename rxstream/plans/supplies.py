"""How long prescribed medicine lasts: gaps in patients' supply, and supplies that overlap.

A prescription supplies its regimen's duration in days, from the day of its time.  Of the
frames of one prescription only the last to arrive counts, so resends add no supply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.functions import canonical_uuid, is_uuid
from rxstream.operators.fields import PRESCRIPTION_DRUGS_PATH
from rxstream.plans.drugs import drug_quantities
from rxstream.plans.reports import accepted_prescriptions

# Durations in days that are taken for real.
SUPPLY_DAYS = (1, 3650)
# Overlaps are looked for within periods of so many days.
PERIOD_DAYS = 91


def patient_supplies(spark: SparkSession, dumps_dir: str, with_drugs: bool = False) -> DataFrame:
    """The last frame of each prescription of a known patient, if its duration is real: ``patient``, ``prescription_uuid``,
    ``hmis_code``, ``timestamp``, ``start`` (the days since 1970-01-01), ``regimen_duration`` and, if asked for, ``drug_codes``."""
    carried = {"drugs": (PRESCRIPTION_DRUGS_PATH, "entries")} if with_drugs else {}
    rows = accepted_prescriptions(spark, dumps_dir, **carried).where(is_uuid(F.col("patient_text")))
    values = [canonical_uuid(F.col("patient_text")).alias("patient"), "hmis_code", "timestamp", "regimen_duration"]
    if with_drugs:
        values.append(F.array_distinct(F.transform(drug_quantities("$.quantity"), lambda d: d["drug_code"])).alias("drug_codes"))
    last = rows.groupBy("prescription_uuid").agg(F.max(F.struct("arrival_ts", "partition", "offset", *values)).alias("last"))
    supplies = last.select("prescription_uuid", "last.*").drop("arrival_ts", "partition", "offset")
    return supplies.where(F.col("regimen_duration").between(*SUPPLY_DAYS)).withColumn("start", F.unix_date(F.to_date("timestamp")))


def patient_supply_coverage(spark: SparkSession, dumps_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per patient, the days since the first supply on which they had medicine, up to the day before ``as_of`` (default: today).

    A supply that comes while an earlier one lasts is used after it.  So after each day
    with supplies medicine lasts until ``supplied`` days, all days' worth so far, behind the
    latest point at which it had run out.
    """
    today = F.unix_date(F.current_date() if as_of is None else F.lit(str(as_of)).cast("date"))
    supplies = patient_supplies(spark, dumps_dir).where(F.col("start") < today)
    # One row for each day, so that a patient's rows are bounded.
    days = supplies.groupBy("patient", "start").agg(F.sum("regimen_duration").alias("added"))
    in_order = Window.partitionBy("patient").orderBy("start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    summed = days.withColumn("supplied", F.sum("added").over(so_far))
    lasting = summed.withColumn("until", F.col("supplied") + F.max(F.col("start") - F.col("supplied") + F.col("added")).over(so_far))
    gaps = lasting.withColumn("gap", F.greatest(F.lit(0), F.col("start") - F.lag("until").over(in_order)))
    patients = gaps.groupBy("patient").agg(
        F.min("start").alias("first"), F.greatest(F.lit(0), today - F.max("until")).alias("last_gap"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gaps"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest"),
    )
    total = today - F.col("first")
    covered = total - F.col("gaps") - F.col("last_gap")
    return patients.select(
        "patient", F.date_from_unix_date("first").alias("first_day"), total.cast("int").alias("days"), covered.cast("int").alias("covered_days"),
        (covered / total).alias("coverage"), F.greatest("longest", "last_gap").cast("int").alias("longest_gap"),
    )


def overlapping_drug_supplies(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Pairs of a patient's prescriptions from different facilities that supply the same drug on the same days.

    The later of two overlapping supplies starts while the earlier one lasts.  So the
    earlier one stands in each period that it touches, the later one in that of its
    first day, and only supplies in one period are compared.
    """
    supplies = patient_supplies(spark, dumps_dir, with_drugs=True).withColumn("facility", F.btrim("hmis_code", F.lit(" "))).where("facility != ''")
    each = supplies.select(
        "patient", F.explode("drug_codes").alias("drug_code"), "facility", F.struct("timestamp", F.col("prescription_uuid").alias("uuid")).alias("sent"),
        "start", (F.col("start") + F.col("regimen_duration") - 1).alias("end"),
    )
    period = F.floor(F.col("start") / PERIOD_DAYS)
    earlier = each.withColumn("period", F.explode(F.sequence(period, F.floor(F.col("end") / PERIOD_DAYS)))).alias("e")
    later = each.withColumn("period", period).alias("l")
    together = (F.col("e.facility") != F.col("l.facility")) & (F.col("e.sent") < F.col("l.sent")) & (F.col("l.start") <= F.col("e.end"))
    same = [F.col(f"e.{c}") == F.col(f"l.{c}") for c in ("patient", "drug_code", "period")]
    return earlier.join(later, same[0] & same[1] & same[2] & together).select(
        "e.patient", "e.drug_code", F.col("e.sent.uuid").alias("earlier_uuid"), F.col("l.sent.uuid").alias("later_uuid"),
        (F.least("e.end", "l.end") - F.col("l.start") + 1).cast("int").alias("overlap_days"),
    )
