"""Planning and monitoring insights learned from the traffic: forecasts, anomalies, a rejection model.

All three are fitted with Spark aggregations or Spark ML, per facility in
parallel.  Daily series are first reduced to one row per facility and day
(facilities and days do not grow with the data), and days without traffic
are filled with zero, so an outage shows up as a zero rather than a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.functions import parse_header_time
from rxstream.functions.json_rules import as_nullable_text, field
from rxstream.operators.decode import with_document
from rxstream.operators.fields import HEADER_FIELDS, PRESCRIPTION_DRUGS_PATH, TIME_FIELD, read_fields
from rxstream.operators.keyed import latest_per_key
from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.plans import reports as rp
from rxstream.session import working_table


# A year of frames of all kinds, of which only time, sender and facility are known.
TRAFFIC = "traffic_msgs"


def _daily_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, day, n``: rows per key and day, with zero for missing days from the key's first one to the last of all rows."""
    counts = rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"))
    spans = counts.groupBy(*keys).agg(F.min("day").alias("_lo"))
    last = counts.select(F.max("day")).scalar()
    grid = spans.select(*keys, F.explode(F.sequence(F.col("_lo"), last)).alias("day"))
    return grid.join(counts, [*keys, "day"], "left").select(*keys, "day", F.coalesce("n", F.lit(0)).alias("n"))


def _day_index(day: Column) -> Column:
    return F.unix_date(day).cast("double")


def facility_volume_forecast(spark: SparkSession, dumps_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily prescription counts forecast per facility for the ``horizon_days`` after the last day of the dump.

    Days without traffic count as zero up to that day, also at its end.  A
    message dated after its arrival counts on the day it arrived.

    Model, per facility: a least-squares linear trend over its daily counts
    plus the mean residual of each weekday, floored at zero.  The fit is
    closed-form from sums, so it is one aggregation for all facilities.
    Columns: ``hmis_code, day, forecast, history_days``.
    """
    accepted = rp.per_frame(rp.accepted_prescriptions(spark, dumps_dir), "hmis_code", "timestamp", "arrival_ts")
    rows = accepted.select("hmis_code", F.least(F.to_date("timestamp"), rp.utc_day(F.col("arrival_ts"))).alias("day"))
    series = _daily_series(rows, ["hmis_code"]).withColumn("t", _day_index(F.col("day")))
    fit = series.groupBy("hmis_code").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.avg("t").alias("_mt"),
        F.avg("n").alias("_my"),
        F.covar_pop("t", "n").alias("_cov"),
        F.var_pop("t").alias("_var"),
        F.max("day").alias("_last"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    fit = fit.select("hmis_code", "history_days", "_last", slope.alias("slope"),
                     (F.col("_my") - slope * F.col("_mt")).alias("intercept"))
    resid = series.join(fit, "hmis_code").select(
        "hmis_code", F.dayofweek("day").alias("dow"),
        (F.col("n") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"),
    )
    weekday = resid.groupBy("hmis_code", "dow").agg(F.avg("r").alias("season"))
    future = fit.select(
        "hmis_code", "history_days", "slope", "intercept",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    out = future.join(weekday, ["hmis_code", "dow"], "left")
    level = F.col("intercept") + F.col("slope") * _day_index(F.col("day")) + F.coalesce("season", F.lit(0.0))
    return out.select("hmis_code", "day", F.greatest(level, F.lit(0.0)).alias("forecast"), "history_days")


def facility_upload_sessions(spark: SparkSession, dumps_dir: str, late_s: int = 3600, pause_s: int = 1800) -> DataFrame:
    """Bursts of late frames per facility: when they arrived, how many, and the time span of their contents.

    A frame is late if it arrives more than ``late_s`` after its header time.  Late frames
    at most ``pause_s`` apart belong to one burst; a single one is none.  Frames that
    arrive within one stretch of ``pause_s`` are always together, so they are summed up
    first, and only these sums are put in order.
    """
    rows = with_document(dp.frames(spark, dumps_dir, TRAFFIC))
    rows = read_fields(rows, {"hmis_code": HEADER_FIELDS["hmis_code"], **TIME_FIELD})
    rows = rows.select("topic", "partition", "offset", "hmis_code", F.unix_micros("arrival_ts").alias("arrival"), parse_header_time(F.col("_ts_text")).alias("sent"))
    late = rows.where(F.col("arrival") - rp.ntz_seconds(F.col("sent")) * 1_000_000 > late_s * 1_000_000).distinct()
    spans = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("frames").alias("frames"), F.min("oldest").alias("oldest"), F.max("newest").alias("newest")]
    stretches = late.select(
        "hmis_code", F.floor(F.col("arrival") / (pause_s * 1_000_000)).alias("stretch"), F.col("arrival").alias("start"), F.col("arrival").alias("end"),
        F.lit(1).alias("frames"), F.col("sent").alias("oldest"), F.col("sent").alias("newest"),
    ).groupBy("hmis_code", "stretch").agg(*spans)
    in_order = Window.partitionBy("hmis_code").orderBy("stretch")
    starts = F.coalesce(F.col("start") - F.lag("end").over(in_order) > pause_s * 1_000_000, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    sessions = numbered.groupBy("hmis_code", "session").agg(*spans).where("frames > 1")
    return sessions.select("hmis_code", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "frames", "oldest", "newest")


def facility_volume_anomalies(spark: SparkSession, dumps_dir: str, threshold: float = 3.5) -> DataFrame:
    """Facility days whose frame count per topic departs sharply from the facility's usual level.

    Usual level and spread are the median and the median absolute deviation
    (scaled to a standard deviation) of the facility's daily counts on that
    topic, by UTC arrival day; a day is flagged when its robust z-score
    exceeds ``threshold`` (``spike``: duplicate senders, replays) or falls
    below minus it (``drop``: outages, up to the last day of the dumps).
    Medians are exact ``percentile_disc`` over one value per day.
    """
    frames = dp.frames(spark, dumps_dir, *dp.ALL_TOPICS)
    staged = ld.stage_routes(frames).where(F.col("reason").isNull() | (F.col("reason") == ld.INVALID_TOPIC))
    rows = staged.select("topic", "partition", "offset", "hmis_code", rp.utc_day(F.col("arrival_ts")).alias("day")).distinct()
    series = _daily_series(rows, ["topic", "hmis_code"])
    med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)")
    center = series.groupBy("topic", "hmis_code").agg(med.alias("median"))
    dev = series.join(center, ["topic", "hmis_code"]).withColumn("_dev", F.abs(F.col("n") - F.col("median")))
    spread = dev.groupBy("topic", "hmis_code").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _dev)").alias("mad"))
    scored = dev.join(spread, ["topic", "hmis_code"])
    sigma = F.greatest(F.col("mad") * 1.4826, F.lit(1.0))
    scored = scored.withColumn("z", (F.col("n") - F.col("median")) / sigma)
    flagged = scored.where(F.abs(F.col("z")) > threshold)
    return flagged.select(
        "topic", "hmis_code", "day", F.col("n").cast("bigint").alias("frames"),
        F.col("median").cast("double").alias("usual"), "z",
        F.when(F.col("z") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
    )


def content_terms() -> Column:
    """What a prescription says, as terms: drugs and quantities, also per duration, regimen, duration, number of drugs, applications."""
    def named(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))

    days = named("days", F.col("regimen_duration"))
    drugs = F.flatten(F.transform(F.coalesce("drugs", F.array().cast("array<variant>")), lambda drug: F.array(
        named("drug", as_nullable_text(field(drug, "$.drugCode"))),
        F.concat_ws("&", days, named("quantity", as_nullable_text(field(drug, "$.quantity")))),
    )))
    rest = [named("regimen", F.col("regimen_code")), days, named("drugs", F.col("prescriptions_count")),
            named("from", F.col("sending_application")), named("to", F.col("receiving_application"))]
    return F.sort_array(F.array_distinct(F.concat(drugs, F.array(*rest))))


def rejection_training_rows(spark: SparkSession, dumps_dir: str, messages: str = dp.PAST_PRESCRIPTIONS, acks: str = dp.PAST_PRESCRIPTION_ACKS) -> DataFrame:
    """Acknowledged prescriptions: the ``terms`` of their content, and as ``label`` whether the latest ack refused them (AE, AR)."""
    accepted = rp.accepted_prescriptions(spark, dumps_dir, messages, drugs=(PRESCRIPTION_DRUGS_PATH, "entries")).where("message_id <> ''")
    standing = latest_per_key(accepted.select(F.lower("message_id").alias("id"), "partition", "offset", "arrival_ts", content_terms().alias("terms")), ["id"])
    answers = ld.load_prescription_acks(dp.frames(spark, dumps_dir, acks)).where("referenced_message_id IS NOT NULL")
    last = answers.groupBy(F.col("referenced_message_id").alias("id")).agg(
        F.max(F.struct("timestamp", "message_id", "acknowledgement_code"))["acknowledgement_code"].alias("code")
    )
    refused = F.coalesce(F.col("code").isin("AE", "AR"), F.lit(False))
    return standing.join(last, "id").select("id", "terms", refused.cast("double").alias("label"))


def ack_rejection_model(spark: SparkSession, dumps_dir: str, test_fraction: float = 0.2, seed: int = 7, **dumps: str) -> DataFrame:
    """Fit a logistic regression that predicts refusal from what a prescription says; score held-out prescriptions.

    It learns from the past half-year's prescriptions and acknowledgements, or
    from the dumps named as ``messages`` and ``acks``.  Terms are hashed, so no
    list of drugs or applications is gathered.  Prescriptions are held out by a
    hash of their id; these are returned as ``message_id``, ``label`` and
    ``score``, the probability of refusal, from which AUC or accuracy follow.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    held_out = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) < 1000 * test_fraction
    data = working_table(rejection_training_rows(spark, dumps_dir, **dumps).withColumn("held_out", held_out), "refusals")
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(data.where("NOT held_out"))
    return model.transform(data.where("held_out")).select(
        F.col("id").alias("message_id"), "label", vector_to_array("probability")[1].alias("score")
    )
