"""Running the jobs continuously with Structured Streaming.

A job reads a stream of message frames, and each micro-batch goes through the
same DataFrame code as a batch run.  Loaders stage frames within the stream;
the rest happens inside ``foreachBatch``:

* the append loader adds the batch's rows to its table;
* the upsert loaders reduce the batch to the last arrival per key and upsert it;
* the routers write each payload to the folder of its facility topic;
* rejected frames go to one quarantine table per run, tagged with the job.

Batches are named by their stream and number, so a retried or replayed batch
replaces itself, and a new stream adds to what earlier ones wrote.  Instead of
a folder, a job can deliver to a database table or to broker topics
(:func:`to_database`, :func:`to_topics`), there at least once.

Each job keeps its own checkpoint, so jobs reading the same topic resume
independently.  No watermark is set: message time is an ordinary column and
late frames are kept.  A dump can hold copies of a record; with
``dedupe=True`` the stream drops repeated (topic, partition, offset) frames.
The positions seen so far are kept on the executors' disks.  A broker never
delivers a position twice, so live jobs leave it off and keep no state.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxstream.functions import body_kind
from rxstream.operators.decode import with_document
from rxstream.operators.fields import HEADER_FIELDS, read_fields
from rxstream.operators.keyed import latest_per_key
from rxstream.plans import loaders as ld
from rxstream.plans.tables import DISPENSATION, DISPENSATION_ACK, PRESCRIPTION_ACK, PRESCRIPTION_NEW, TableSpec
from rxstream.session import session_settings
from rxstream.sinks.tables import append_batch, append_jdbc, read_text, topic_folder_batch, upsert_jdbc, upsert_table, write_topics
from rxstream.sources.frames import FRAME_KEY

TRAFFIC_KEY = ("topic", "hmis_code", "hour")
ADAPTIVE_CONF = "spark.sql.adaptive.enabled"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def with_retries(action: Callable[[], None], retries: int = 5, backoff_s: float = 0.2) -> None:
    """Run ``action``; if it fails, run it up to ``retries`` times more."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s * (attempt + 1))


@dataclass(frozen=True)
class StreamJob:
    """What one streaming job does with a micro-batch of frames.

    ``skipped`` lists the reasons for which the fail-fast policy drops a frame instead of stopping.
    """

    name: str
    kind: str  # "append", "upsert" or "route"
    stage: Callable[[DataFrame], DataFrame]
    table: TableSpec | None = None
    skipped: tuple[str, ...] = ()


def stream_jobs(now: str | None = None) -> dict[str, StreamJob]:
    """The six jobs as streaming jobs; ``now`` replaces missing dispensation times (default: each batch's run time)."""
    return {
        "load_prescriptions": StreamJob("load_prescriptions", "append", ld.stage_prescriptions, PRESCRIPTION_NEW),
        "load_dispensations": StreamJob(
            "load_dispensations", "upsert", lambda f: ld.stage_dispensations(f, now), DISPENSATION, (ld.MALFORMED,)
        ),
        "load_prescription_acks": StreamJob(
            "load_prescription_acks", "upsert", ld.stage_prescription_acks, PRESCRIPTION_ACK, (ld.MALFORMED,)
        ),
        "load_dispensation_acks": StreamJob(
            "load_dispensation_acks", "upsert", ld.stage_dispensation_acks, DISPENSATION_ACK, (ld.MALFORMED,)
        ),
        "route_prescriptions": StreamJob("route_prescriptions", "route", ld.stage_routes),
        "route_prescription_acks": StreamJob("route_prescription_acks", "route", ld.stage_routes),
    }


Deliver = Callable[[DataFrame], None]


def to_database(url: str, table: TableSpec, properties: dict[str, str]) -> Deliver:
    """Write a job's rows to the database table of the same name: appended, or upserted where the table has a key."""
    if table.key:
        return lambda rows: upsert_jdbc(rows, url, table.name, table.key, properties)
    return lambda rows: append_jdbc(rows, url, table.name, properties)


def to_topics(options: dict[str, str]) -> Deliver:
    """Send a router's payloads to the broker topics that their rows name."""
    return lambda rows: write_topics(rows, options)


def _issues(job: StreamJob, staged: DataFrame) -> DataFrame:
    return ld.issues(staged, value="value" if job.kind == "route" else "issue_value")


def _rows(job: StreamJob, staged: DataFrame) -> DataFrame:
    """What the job delivers of its accepted frames."""
    kept = staged.where(F.col("reason").isNull())
    if job.kind == "route":
        return kept.select("hmis_code", F.col("facility_topic").alias("topic"), "value")
    if job.kind == "upsert":
        kept = latest_per_key(kept.select("partition", "offset", "arrival_ts", *job.table.column_names), [job.table.key])
    return job.table.select(kept)


def _loader_columns(job: StreamJob, frames: DataFrame) -> DataFrame:
    """The staged ``frames`` of a loader, with no more than its rows and its issues need."""
    position = [*FRAME_KEY, "arrival_ts"]
    return job.stage(frames).select(*position, *job.table.column_names, "reason", "issue_value")


def start_batches(
    frames: DataFrame,
    each: Callable[[DataFrame, int, str], None],
    checkpoint: str,
    trigger: dict | None,
    mode: str = "append",
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a stream that hands ``each`` its micro-batches, persisted, with their number and the stream's lasting id.

    With ``stage``, a batch is staged first and persisted in that form only, so its bodies are not kept twice.

    Spark turns adaptive execution off for a stream that keeps state, whose partitions must stay as they are.  What
    ``each`` does with a batch keeps no state, so there the caller's settings hold again: else every one of these
    partitions writes files of its own to every topic folder.  Each partition of the state is a store with files to
    write for every batch, so a new stream gets about three for each core, if the caller's setting is not lower.
    """
    spark = frames.sparkSession
    callers = {name: spark.conf.get(name) for name in (ADAPTIVE_CONF, PARTITIONS_CONF)}
    stores = min(int(callers[PARTITIONS_CONF]), max(32, 3 * spark.sparkContext.defaultParallelism))
    source: list[str] = []

    def batch(rows: DataFrame, batch_id: int) -> None:
        if not source:
            source.append(json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"])
        with session_settings(rows.sparkSession, callers):
            rows = (stage(rows) if stage else rows).persist()
            try:
                each(rows, batch_id, source[0])
            finally:
                rows.unpersist()

    writer = frames.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch)
    with session_settings(spark, {PARTITIONS_CONF: stores}):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_stream(
    job: StreamJob,
    frames: DataFrame,
    target: str | Deliver,
    checkpoint: str,
    issues_root: str | None = None,
    trigger: dict | None = None,
    dedupe: bool = False,
    retries: int = 5,
    on_error: str | None = ld.QUARANTINE,
) -> StreamingQuery:
    """Start ``job`` over the streaming ``frames``; returns the running query.

    ``target`` is a folder, or a function that delivers a batch's rows.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``{"availableNow": True}``, which processes what is there and stops; use
    ``{"processingTime": "1 second"}`` for a live job).  With ``on_error=None``
    the first unusable message stops the stream, and its batch writes nothing.
    """
    # Looking for copies shuffles what a frame carries.  The columns of a loader are less than the body they are read
    # from, so it stages first; a router passes the body on, so it need not parse copies.
    stage = job.stage if job.kind == "route" else None
    if stage is None:
        frames = _loader_columns(job, frames)
    if dedupe:
        frames = frames.dropDuplicates(FRAME_KEY)

    def each(staged: DataFrame, batch_id: int, source: str) -> None:
        name = f"{source}-{batch_id}"
        if on_error is None:
            ld.keep_loadable(staged, None, job.skipped).write.format("noop").mode("overwrite").save()
        rows = _rows(job, staged)
        if callable(target):
            with_retries(lambda: target(rows), retries)
        elif job.kind == "append":
            with_retries(lambda: append_batch(rows, target, name), retries)
        elif job.kind == "upsert":
            with_retries(lambda: upsert_table(rows, target, source, batch_id), retries)
        else:
            with_retries(lambda: topic_folder_batch(rows, target, name), retries)
        if issues_root:
            with_retries(lambda: append_batch(_issues(job, staged), f"{issues_root}/job={job.name}", name), retries)

    return start_batches(frames, each, checkpoint, trigger, stage=stage)


def run_issue_stream(
    jobs_by_topic: dict[str, list[StreamJob]], frames: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, dedupe: bool = False
) -> StreamingQuery:
    """One stream that appends every job's rejected frames, tagged with the job, to ``target``."""
    if dedupe:
        frames = frames.dropDuplicates(FRAME_KEY)

    def each(batch: DataFrame, batch_id: int, source: str) -> None:
        # One write for each job: in a union of them Spark would find the persisted frames for the first job only, and
        # read and compare all frames again for every other.
        for topic, topic_jobs in jobs_by_topic.items():
            part = batch.where(F.col("topic") == topic)
            for job in topic_jobs:
                found = _issues(job, job.stage(part)).select(F.lit(job.name).alias("job"), "*")
                with_retries(lambda: append_batch(found, target, f"{source}-{batch_id}-{job.name}"))

    return start_batches(frames, each, checkpoint, trigger)


def run_hourly_traffic(frames: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, dedupe: bool = False) -> StreamingQuery:
    """Count distinct parsed-object frames per topic, facility and UTC arrival hour, continuously.

    A stateful streaming aggregation without a watermark, so a frame arriving
    late still counts in its arrival hour.  Each micro-batch's updated counts
    are upserted into a table keyed by ``TRAFFIC_KEY``.
    """
    if dedupe:
        frames = frames.dropDuplicates(FRAME_KEY)
    d = with_document(frames)
    d = d.where(body_kind(F.col("value"), F.col("doc")) == "object")
    d = read_fields(d, {"hmis_code": HEADER_FIELDS["hmis_code"]})
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("arrival_ts")) / 3600) * 3600)
    counts = d.groupBy("topic", "hmis_code", hour.alias("hour")).agg(F.count(F.lit(1)).alias("frames"))

    def each(batch: DataFrame, batch_id: int, source: str) -> None:
        with_retries(lambda: upsert_table(batch, target, source, batch_id))

    return start_batches(counts, each, checkpoint, trigger, mode="update")
