"""Streaming runs over a folder of topic dumps, for backfills.

Each function streams its dumps with ``availableNow`` (every file present, then
stop) and returns the resulting table read back as a batch DataFrame.  Tables,
quarantine and one checkpoint per job lie under ``root``.  Run again with the
same ``root``, a job resumes where it stopped and adds nothing twice; without
one, it starts in a new folder under the session's checkpoint dir.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxstream.plans import dumps as dp
from rxstream.plans.tables import DISPENSATION, DISPENSATION_ACK, FACILITY_TOPICS, PRESCRIPTION_ACK, PRESCRIPTION_NEW
from rxstream.session import checkpoint_root
from rxstream.sinks.tables import read_appended, read_table, read_topic_folders, upsert_table, written_batches
from rxstream.streaming.runner import TRAFFIC_KEY, run_hourly_traffic, run_issue_stream, run_stream, stream_jobs

# Each job with the dump it reads and the name of what it writes.
JOBS = {
    "load_prescriptions": (dp.PRESCRIPTIONS, PRESCRIPTION_NEW.name),
    "load_dispensations": (dp.DISPENSATIONS, DISPENSATION.name),
    "load_prescription_acks": (dp.PRESCRIPTION_ACKS, PRESCRIPTION_ACK.name),
    "load_dispensation_acks": (dp.DISPENSATION_ACKS, DISPENSATION_ACK.name),
    "route_prescriptions": (dp.PRESCRIPTIONS, FACILITY_TOPICS),
    "route_prescription_acks": (dp.PRESCRIPTION_ACKS, FACILITY_TOPICS),
}
ISSUE_COLUMNS = "topic string, partition int, offset bigint, reason string, value string"


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables and checkpoints, under the shared checkpoint dir."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def start_job(
    spark: SparkSession, dumps_dir: str, name: str, root: str, max_files_per_trigger: int | None = None, on_error: str | None = "quarantine"
) -> StreamingQuery:
    """Start one job over its dump, from where it stopped under ``root``."""
    return run_stream(
        stream_jobs(dp.DUMP_RUN_TIME)[name],
        dp.frame_stream(spark, dumps_dir, JOBS[name][0], max_files_per_trigger=max_files_per_trigger),
        target=f"{root}/{name}",
        checkpoint=f"{root}/_checkpoints/{name}",
        issues_root=f"{root}/quarantine",
        dedupe=True,
        on_error=on_error,
    )


def _finish(spark: SparkSession, dumps_dir: str, name: str, root: str | None) -> str:
    root = root or new_run_root(spark, name)
    start_job(spark, dumps_dir, name, root).awaitTermination()
    return f"{root}/{name}"


def stream_load_prescriptions(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the prescription loader over the dump; the appended ``prescription_new`` rows."""
    return read_appended(spark, _finish(spark, dumps_dir, "load_prescriptions", root), PRESCRIPTION_NEW.ddl)


def stream_load_dispensations(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the dispensation loader over the dump; the current ``dispensation`` table."""
    return read_table(spark, _finish(spark, dumps_dir, "load_dispensations", root), DISPENSATION.ddl, [DISPENSATION.key])


def stream_load_prescription_acks(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the prescription ack loader over the dump; the current ``prescription_ack`` table."""
    return read_table(spark, _finish(spark, dumps_dir, "load_prescription_acks", root), PRESCRIPTION_ACK.ddl, [PRESCRIPTION_ACK.key])


def stream_load_dispensation_acks(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the dispensation ack loader over the dump; the current ``dispensation_ack`` table."""
    return read_table(spark, _finish(spark, dumps_dir, "load_dispensation_acks", root), DISPENSATION_ACK.ddl, [DISPENSATION_ACK.key])


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    code = F.regexp_extract(F.col("topic"), r"\Ah-(.*)_m-PR\z", 1)
    return read_topic_folders(spark, folder).select(code.alias("hmis_code"), "topic", "value")


def stream_route_prescriptions(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the prescription router over the dump into per-topic folders; what they hold."""
    return _routed(spark, _finish(spark, dumps_dir, "route_prescriptions", root))


def stream_route_prescription_acks(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the prescription ack router over the dump into per-topic folders; what they hold."""
    return _routed(spark, _finish(spark, dumps_dir, "route_prescription_acks", root))


def load_stored_dispensations(spark: SparkSession, dumps_dir: str, root: str) -> None:
    """Fill the dispensation table under ``root`` with the stored one, unless it has been started."""
    table = f"{root}/load_dispensations"
    if not written_batches(spark, table):
        upsert_table(DISPENSATION.select(dp.table(spark, dumps_dir, dp.DISPENSATION_STATE)), table, "stored")


def stream_dispensations_into_state(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream the dispensation loader over the dump into a table that starts as the stored one; the table afterwards."""
    root = root or new_run_root(spark, "dispensations-into-state")
    load_stored_dispensations(spark, dumps_dir, root)
    return stream_load_dispensations(spark, dumps_dir, root)


def _run_all(spark: SparkSession, dumps_dir: str, root: str, count_as: str) -> DataFrame:
    """Run the six jobs side by side, each from its own position, and count what their targets and the quarantine hold."""
    running = [start_job(spark, dumps_dir, name, root) for name in JOBS]
    for query in running:
        query.awaitTermination()

    def count(name: str, target: str) -> DataFrame:
        folder = f"{root}/{name}"
        if target == FACILITY_TOPICS:
            rows = read_topic_folders(spark, folder)
        elif target == PRESCRIPTION_NEW.name:
            rows = read_appended(spark, folder, PRESCRIPTION_NEW.ddl)
        else:
            rows = read_table(spark, folder, "message_id string", ["message_id"])
        issues = read_appended(spark, f"{root}/quarantine/job={name}", ISSUE_COLUMNS)
        marks = rows.select(F.lit(1).alias("kept")).unionByName(issues.select(F.lit(0).alias("kept")))
        return marks.agg(
            F.lit(name).alias("job"), F.lit(target).alias("target"), F.count_if(F.col("kept") == 1).alias(count_as),
            F.count_if(F.col("kept") == 0).alias("quarantined"),
        )

    return reduce(DataFrame.unionByName, [count(name, target) for name, (_, target) in JOBS.items()])


def run_all_jobs(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Run the four loaders and two routers over their dumps; per job, the rows accepted and the frames quarantined.

    Tables and topic folders lie under ``root``, named by job, beside one
    quarantine table.  Each job resumes from its own position there, so a run
    that failed can be repeated, and a run without new frames reports the same.
    """
    return _run_all(spark, dumps_dir, root or new_run_root(spark, "run-all"), "accepted")


def run_all_streams(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`run_all_jobs`, on top of the dispensation table that exists already; per job, what its target holds."""
    root = root or new_run_root(spark, "run-all")
    load_stored_dispensations(spark, dumps_dir, root)
    return _run_all(spark, dumps_dir, root, "delivered")


def stream_message_issues(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream all four dumps through the six jobs' checks; every (job, frame) a job rejects."""
    root = root or new_run_root(spark, "message-issues")
    by_topic: dict[str, list] = {}
    for name, job in stream_jobs(dp.DUMP_RUN_TIME).items():
        by_topic.setdefault(dp.TOPIC_OF[JOBS[name][0]], []).append(job)
    frames = dp.frame_stream(spark, dumps_dir, *dp.ALL_TOPICS)
    run_issue_stream(by_topic, frames, f"{root}/issues", f"{root}/_checkpoints/issues", dedupe=True).awaitTermination()
    return read_appended(spark, f"{root}/issues", f"job string, {ISSUE_COLUMNS}")


def stream_hourly_facility_traffic(spark: SparkSession, dumps_dir: str, root: str | None = None) -> DataFrame:
    """Stream prescriptions and dispensations; distinct parsed frames per topic, facility and arrival hour."""
    root = root or new_run_root(spark, "hourly-traffic")
    frames = dp.frame_stream(spark, dumps_dir, dp.PRESCRIPTIONS, dp.DISPENSATIONS)
    run_hourly_traffic(frames, f"{root}/counts", f"{root}/_checkpoints/counts", dedupe=True).awaitTermination()
    return read_table(spark, f"{root}/counts", "topic string, hmis_code string, hour timestamp, frames bigint", TRAFFIC_KEY)
