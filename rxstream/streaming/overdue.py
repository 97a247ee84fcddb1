"""Prescriptions that nobody has answered in time, reported as they fall due.

The two topics are joined as streams: a prescription waits for an answer that arrives before
it falls due, and comes out without one as soon as a later frame of either topic has arrived.
Time is arrival time, so a backfill gives the same rows as a live run.  Answers are remembered
for good, as they may come before the prescription, and answer its later resends too.

A resend falls due after the first frame and is answered whenever that is.  So an id is overdue
if any of its frames is, and its first frame comes out first: later ones are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.sinks.tables import BATCH_COLUMN, append_batch, read_appended
from rxstream.streaming.queries import new_run_root
from rxstream.streaming.runner import start_batches, with_retries

OVERDUE = "message_id string, hmis_code string, sent_at timestamp, due_at timestamp"
# With two topics, time moves on with the one that is ahead.
WATERMARK_CONF = "spark.sql.streaming.multipleWatermarkPolicy"


def unanswered_frames(prescriptions: DataFrame, acks: DataFrame, wait_hours: float) -> DataFrame:
    """The stream of prescription frames that no acknowledgement answers within ``wait_hours``, from the streams of both topics."""
    sent = ld.stage_prescriptions(prescriptions.withWatermark("arrival_ts", "0 seconds")).where("reason IS NULL AND message_id != ''")
    answers = ld.stage_prescription_acks(acks.withWatermark("arrival_ts", "0 seconds")).where("reason IS NULL AND referenced_message_id IS NOT NULL")
    sent = sent.select(F.lower("message_id").alias("message_id"), "hmis_code", F.col("arrival_ts").alias("sent_at"), "partition", "offset")
    answers = answers.select("referenced_message_id", F.col("arrival_ts").alias("answered_at"))
    wait = F.lit(dt.timedelta(hours=wait_hours))
    in_time = (F.col("message_id") == F.col("referenced_message_id")) & (F.col("answered_at") <= F.col("sent_at") + wait)
    found = sent.join(answers, in_time, "left_outer").where("referenced_message_id IS NULL")
    return found.select("message_id", "hmis_code", "sent_at", (F.col("sent_at") + wait).alias("due_at"), "partition", "offset")


def report_overdue(frames: DataFrame, target: str, batch: str) -> None:
    """Append the first of each id's unanswered frames to ``target``, unless an earlier batch has reported the id."""
    first = frames.groupBy("message_id").agg(F.min(F.struct("sent_at", "partition", "offset", "hmis_code", "due_at")).alias("first"))
    reported = read_appended(frames.sparkSession, target, f"message_id string, {BATCH_COLUMN} string").where(F.col(BATCH_COLUMN) != batch)
    new = first.join(reported, "message_id", "left_anti")
    append_batch(new.select("message_id", "first.hmis_code", "first.sent_at", "first.due_at"), target, batch)


def watch_overdue(
    prescriptions: DataFrame, acks: DataFrame, target: str, checkpoint: str, wait_hours: float = 24, trigger: dict | None = None
) -> StreamingQuery:
    """Append each overdue prescription to ``target`` once, when it falls due; returns the running query."""
    spark = prescriptions.sparkSession
    before = spark.conf.get(WATERMARK_CONF)
    spark.conf.set(WATERMARK_CONF, "max")
    try:
        return start_batches(
            unanswered_frames(prescriptions, acks, wait_hours),
            lambda rows, batch_id, source: with_retries(lambda: report_overdue(rows, target, f"{source}-{batch_id}")), checkpoint, trigger,
        )
    finally:
        spark.conf.set(WATERMARK_CONF, before)


def stream_overdue_acks(spark: SparkSession, dumps_dir: str, root: str | None = None, wait_hours: float = 24) -> DataFrame:
    """Stream the prescription and answer dumps; every prescription left unanswered for ``wait_hours``."""
    root = root or new_run_root(spark, "overdue-acks")
    frames = [dp.frame_stream(spark, dumps_dir, name) for name in (dp.PRESCRIPTIONS, dp.PRESCRIPTION_ACKS)]
    watch_overdue(*frames, f"{root}/overdue", f"{root}/_checkpoints/overdue", wait_hours).awaitTermination()
    return read_appended(spark, f"{root}/overdue", OVERDUE)
