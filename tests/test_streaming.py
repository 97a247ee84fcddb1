"""Streaming runs: several files and micro-batches, stops, replays and new streams give the batch result."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQueryException

from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.plans import message_queries as mq
from rxstream.plans import reports as rp
from rxstream.plans import state as st
from rxstream.plans.tables import DISPENSATION, PRESCRIPTION_NEW
from rxstream.sinks.tables import (
    append_batch,
    compact_table,
    merge_statement,
    read_appended,
    read_table,
    read_topic_folders,
    topic_folder_batch,
    upsert_table,
    written_batches,
)
from rxstream.sources.frames import FRAME_SCHEMA
from rxstream.streaming import queries as sq
from rxstream.streaming.runner import run_issue_stream, run_stream, stream_jobs, with_retries

from conftest import make_frames


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_dumps(spark, data_dir, tmp_path_factory):
    """The smallest dumps, each stored as a folder of three part files in arrival order."""
    folder = str(tmp_path_factory.mktemp("dumps"))
    for name in dp.ALL_TOPICS:
        frames = spark.read.parquet(dp.dump_path(f"{data_dir}/sf0.001", name))
        frames.repartitionByRange(3, "arrival_ts").sortWithinPartitions("arrival_ts").write.parquet(dp.dump_path(folder, name))
    dp.table(spark, f"{data_dir}/sf0.001", dp.DISPENSATION_STATE).write.parquet(dp.dump_path(folder, dp.DISPENSATION_STATE))
    return folder


@pytest.mark.parametrize("stream, batch", [
    (sq.stream_load_prescriptions, mq.load_prescriptions),
    (sq.stream_load_dispensations, lambda s, d: mq.load_dispensations(s, d, now=dp.DUMP_RUN_TIME)),
    (sq.stream_load_prescription_acks, mq.load_prescription_acks),
    (sq.stream_load_dispensation_acks, mq.load_dispensation_acks),
    (sq.stream_route_prescriptions, mq.route_prescriptions),
    (sq.stream_route_prescription_acks, mq.route_prescription_acks),
    (sq.stream_dispensations_into_state, st.merge_dispensations_into_state),
])
def test_streams_over_part_files_equal_batch_runs(spark, split_dumps, stream, batch):
    expected = rows(batch(spark, split_dumps))
    assert expected and rows(stream(spark, split_dumps)) == expected


def test_a_dump_may_be_one_file(spark, data_dir):
    dumps = f"{data_dir}/sf0.001"
    assert rows(sq.stream_load_prescription_acks(spark, dumps)) == rows(mq.load_prescription_acks(spark, dumps))


def test_issue_stream_holds_what_each_job_rejects(spark, split_dumps):
    frames = {name: dp.frames(spark, split_dumps, name) for name in dp.ALL_TOPICS}
    expected = Counter()
    for job, found in {
        "load_prescriptions": ld.prescription_issues(frames[dp.PRESCRIPTIONS]),
        "load_dispensations": ld.issues(ld.stage_dispensations(frames[dp.DISPENSATIONS])).distinct(),
        "load_prescription_acks": ld.ack_issues(frames[dp.PRESCRIPTION_ACKS]),
        "load_dispensation_acks": ld.ack_issues(frames[dp.DISPENSATION_ACKS]),
        "route_prescriptions": ld.route_issues(frames[dp.PRESCRIPTIONS]),
        "route_prescription_acks": ld.route_issues(frames[dp.PRESCRIPTION_ACKS]),
    }.items():
        expected += Counter((job, *r) for r in found.collect())
    assert expected and rows(sq.stream_message_issues(spark, split_dumps)) == expected


def test_hourly_traffic_counts_distinct_object_frames(spark, split_dumps):
    d = rp._objects(spark, split_dumps, dp.PRESCRIPTIONS, dp.DISPENSATIONS).select("topic", "partition", "offset", "arrival_ts").distinct()
    expected = Counter((r.topic, r.arrival_ts.replace(minute=0, second=0, microsecond=0)) for r in d.collect())
    got = Counter()
    for r in sq.stream_hourly_facility_traffic(spark, split_dumps).collect():
        got[r.topic, r.hour] += r.frames
    assert expected and got == expected


def test_a_stopped_job_resumes_where_it_was(spark, split_dumps, tmp_path):
    """Part files arrive between two runs; the second run adds only these, and a third adds nothing."""
    dumps, root = f"{tmp_path}/dumps", f"{tmp_path}/run"
    frames = dp.frames(spark, split_dumps, dp.PRESCRIPTIONS)
    middle = frames.approxQuantile("offset", [0.5], 0.0)[0]
    frames.where(F.col("offset") <= middle).write.parquet(dp.dump_path(dumps, dp.PRESCRIPTIONS))
    first = rows(sq.stream_load_prescriptions(spark, dumps, root))
    frames.where(F.col("offset") > middle).write.mode("append").parquet(dp.dump_path(dumps, dp.PRESCRIPTIONS))
    expected = rows(mq.load_prescriptions(spark, split_dumps))
    assert 0 < first.total() < expected.total()
    assert rows(sq.stream_load_prescriptions(spark, dumps, root)) == expected
    assert rows(sq.stream_load_prescriptions(spark, dumps, root)) == expected


def test_all_jobs_report_what_they_hold_and_repeat_it(spark, split_dumps, tmp_path):
    root = str(tmp_path)
    report = {r.job: r for r in sq.run_all_jobs(spark, split_dumps, root).collect()}
    assert report["load_dispensations"].accepted == mq.load_dispensations(spark, split_dumps).count()
    for job, dump in (("load_prescriptions", dp.PRESCRIPTIONS), ("route_prescriptions", dp.PRESCRIPTIONS), ("route_prescription_acks", dp.PRESCRIPTION_ACKS)):
        frames = dp.frames(spark, split_dumps, dump).select("partition", "offset").distinct().count()
        assert report[job].accepted + report[job].quarantined == frames
    assert {r.job: r for r in sq.run_all_jobs(spark, split_dumps, root).collect()} == report


def test_all_streams_start_from_the_stored_table(spark, split_dumps):
    report = {r.job: r.delivered for r in sq.run_all_streams(spark, split_dumps).collect()}
    assert report["load_dispensations"] == st.merge_dispensations_into_state(spark, split_dumps).count()


SCHEMA = "message_id string, code string"


def test_replayed_batch_changes_nothing_and_new_streams_add(spark, tmp_path):
    root, compacted = f"{tmp_path}/table", f"{tmp_path}/compacted"

    def upsert(values, source, batch_id, root=root):
        upsert_table(spark.createDataFrame(values, SCHEMA), root, source, batch_id)
        return sorted(tuple(r) for r in read_table(spark, root, SCHEMA, ["message_id"]).collect())

    assert upsert([("a", "x"), ("b", "y")], "one", 0) == [("a", "x"), ("b", "y")]
    once = upsert([("a", None), ("c", "z")], "one", 1)
    assert once == [("a", None), ("b", "y"), ("c", "z")]
    assert upsert([("a", "late"), ("d", "late")], "one", 0) == once
    grown = upsert([("c", None), ("d", "w")], "another-stream", 0)
    assert grown == [*once[:2], ("c", None), ("d", "w")]
    compact_table(spark, root, compacted, SCHEMA, ["message_id"])
    assert len(written_batches(spark, compacted)) == 1
    assert upsert([("a", "new")], "one", 2, compacted) == [("a", "new"), *grown[1:]]


def test_a_micro_batch_writes_its_own_rows_only(spark, tmp_path):
    upsert_table(spark.range(1000).selectExpr("string(id) AS message_id", "'x' AS code"), str(tmp_path), "stored")
    upsert_table(spark.createDataFrame([("7", "y")], SCHEMA), str(tmp_path), "stream", 0)
    assert [spark.read.parquet(f"{tmp_path}/batch={name}").count() for name in written_batches(spark, str(tmp_path))] == [1000, 1]
    assert read_table(spark, str(tmp_path), SCHEMA, ["message_id"]).where("code = 'y'").collect() == [("7", "y")]


def test_an_unfinished_batch_is_written_again(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x")], SCHEMA)
    upsert_table(rows, str(tmp_path), "stream", 0)
    [name] = written_batches(spark, str(tmp_path))
    (tmp_path / f"batch={name}" / "_SUCCESS").unlink()
    assert written_batches(spark, str(tmp_path)) == []
    upsert_table(rows, str(tmp_path), "stream", 0)
    assert read_table(spark, str(tmp_path), SCHEMA, ["message_id"]).collect() == [("a", "x")]


def test_a_table_of_one_batch_is_read_as_it_is(spark, tmp_path):
    def read():
        found = read_table(spark, f"{tmp_path}/upserted", SCHEMA, ["message_id"])
        return found, found._jdf.queryExecution().executedPlan().toString()

    upsert_table(spark.createDataFrame([("a", "x"), (None, "y"), ("", None)], SCHEMA), f"{tmp_path}/upserted", "one", 0)
    found, plan = read()
    assert "Aggregate" not in plan and rows(found) == Counter([("a", "x"), (None, "y"), ("", None)])
    upsert_table(spark.createDataFrame([(None, "z")], SCHEMA), f"{tmp_path}/upserted", "one", 1)
    found, plan = read()
    assert "Aggregate" in plan and rows(found) == Counter([("a", "x"), (None, "z"), ("", None)])


def test_an_appended_table_is_opened_without_a_job(spark, tmp_path):
    append_batch(spark.createDataFrame([("a", "x")], SCHEMA), str(tmp_path), "one")
    group = f"open {tmp_path}"
    spark.sparkContext.setJobGroup(group, group)
    found = read_appended(spark, str(tmp_path), SCHEMA)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    assert found.collect() == [("a", "x")]


def _stream_of(spark, values, folder):
    """A stream of made-up prescriptions, one for each value."""
    make_frames(spark, [(v, "prescriptions", 0, i) for i, v in enumerate(values)]).coalesce(1).write.parquet(folder)
    return spark.readStream.schema(FRAME_SCHEMA).parquet(folder)


# Made up for the test.
GOOD = json.dumps({"msh": {"timestamp": "2026-01-01 10:00:00"}, "prescriptionUuid": "00000000-0000-0000-0000-000000000001"})


def test_a_routed_batch_has_few_files_however_many_partitions_the_stream_has(spark, tmp_path):
    body = json.dumps({"msh": {"hmisCode": "100"}})  # made up for the test
    frames = _stream_of(spark, [body] * 200, f"{tmp_path}/in")
    run_stream(stream_jobs()["route_prescriptions"], frames, f"{tmp_path}/out", f"{tmp_path}/checkpoint", dedupe=True).awaitTermination()
    assert read_topic_folders(spark, f"{tmp_path}/out").count() == 200
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 1


def test_small_payloads_for_many_topics_are_written_by_several_tasks(spark, tmp_path):
    routed = spark.range(400).selectExpr("concat('h-', id % 40, '_m-PR') AS topic", "string(id) AS value").persist()
    for _ in range(2):  # a repeated batch replaces itself, also the one that made the folder
        topic_folder_batch(routed, f"{tmp_path}/out", "first")
        assert rows(read_topic_folders(spark, f"{tmp_path}/out")) == rows(routed)
        files = [file.name for file in (tmp_path / "out").rglob("*.parquet")]
        assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1
    topic_folder_batch(routed.where("value = '7'"), f"{tmp_path}/out", "second")
    assert read_topic_folders(spark, f"{tmp_path}/out").count() == 401
    routed.unpersist()


def test_a_batch_is_kept_once_while_its_rows_are_delivered(spark, tmp_path):
    def persisted():
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    kept, before = [], persisted()

    def deliver(batch):
        kept.append((batch.count(), len(persisted() - before)))

    run_stream(stream_jobs()["load_prescriptions"], _stream_of(spark, [GOOD], f"{tmp_path}/in"), deliver, f"{tmp_path}/checkpoint").awaitTermination()
    assert kept == [(1, 1)]


def test_issue_stream_looks_at_each_frame_once_for_all_jobs(spark, tmp_path):
    jobs = stream_jobs()
    frames = _stream_of(spark, [GOOD, "not json", "nor this"], f"{tmp_path}/in")
    query = run_issue_stream({"prescriptions": [jobs["load_prescriptions"], jobs["route_prescriptions"]]}, frames,
                             f"{tmp_path}/out", f"{tmp_path}/checkpoint", dedupe=True)
    query.awaitTermination()
    assert [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]] == [3]
    found = read_appended(spark, f"{tmp_path}/out", "job string, offset bigint").collect()
    assert {tuple(r) for r in found if r.offset > 0} == {(job, i) for job in ("load_prescriptions", "route_prescriptions") for i in (1, 2)}


def test_small_states_take_little_disk(spark, tmp_path):
    local = Path(spark.sparkContext._jvm.org.apache.spark.util.Utils.getLocalDir(spark.sparkContext._jsc.sc().conf()))
    taken = []

    def deliver(batch):
        batch.count()
        taken.append(sum(file.stat().st_blocks * 512 for file in local.rglob("MANIFEST-*")))

    frames = _stream_of(spark, [GOOD], f"{tmp_path}/in")
    run_stream(stream_jobs()["load_prescriptions"], frames, deliver, f"{tmp_path}/checkpoint", dedupe=True).awaitTermination()
    assert 0 < taken[0] < 2_000_000


def test_a_loader_looks_for_copies_among_columns_instead_of_bodies(spark, tmp_path):
    """Copies count once, with a body or without; what is shuffled to find them has been staged."""
    values = [(GOOD, 0), (GOOD, 0), (GOOD, 1), (None, 2), (None, 2), ("", 3), ("not json", 4), ("not json", 4)]  # made up for the test
    make_frames(spark, [(value, "prescriptions", 0, offset) for value, offset in values]).coalesce(1).write.parquet(f"{tmp_path}/in")
    frames = spark.readStream.schema(FRAME_SCHEMA).parquet(f"{tmp_path}/in")
    query = run_stream(stream_jobs()["load_prescriptions"], frames, f"{tmp_path}/out", f"{tmp_path}/checkpoint", f"{tmp_path}/issues", dedupe=True)
    query.awaitTermination()
    assert read_appended(spark, f"{tmp_path}/out", PRESCRIPTION_NEW.ddl).count() == 2
    issues = read_appended(spark, f"{tmp_path}/issues/job=load_prescriptions", "offset bigint, reason string, value string")
    assert rows(issues) == Counter([(2, "malformed_json", None), (3, "missing_timestamp", ""), (4, "malformed_json", "not json")])
    plan = query._jsq.explainInternal(False)
    assert "StreamingDeduplicate" in plan and plan.find("Exchange") < plan.rfind("Generate")


def test_fail_fast_stream_stops_and_writes_nothing(spark, tmp_path):
    query = run_stream(stream_jobs()["load_prescriptions"], _stream_of(spark, [GOOD, "not json"], f"{tmp_path}/in"),
                       f"{tmp_path}/out", f"{tmp_path}/checkpoint", on_error=None)
    with pytest.raises(StreamingQueryException, match="malformed_json: topic prescriptions partition 0 offset 1"):
        query.awaitTermination()
    assert read_appended(spark, f"{tmp_path}/out", PRESCRIPTION_NEW.ddl).count() == 0


def test_rows_go_to_a_delivery_function_again_until_it_succeeds(spark, tmp_path):
    calls = []

    def deliver(batch):
        calls.append(batch.count())
        if len(calls) < 3:
            raise OSError("the database is away")

    run_stream(stream_jobs()["load_prescriptions"], _stream_of(spark, [GOOD], f"{tmp_path}/in"), deliver, f"{tmp_path}/checkpoint").awaitTermination()
    assert calls == [1, 1, 1]


def test_five_retries_follow_the_first_attempt():
    calls = []

    def fail():
        calls.append(1)
        raise OSError

    with pytest.raises(OSError):
        with_retries(fail, backoff_s=0)
    assert len(calls) == 6


def test_merge_statement_upserts_incoming_rows():
    with duckdb.connect() as db:
        columns = ", ".join(f'"{c}" VARCHAR' + " PRIMARY KEY" * (c == DISPENSATION.key) for c in DISPENSATION.column_names)
        db.execute(f"CREATE TABLE dispensation ({columns})")
        db.execute("CREATE TABLE incoming AS FROM dispensation")
        db.execute("INSERT INTO dispensation (message_id, hmis_code, regimen_code) VALUES ('a', 'old', 'old'), ('b', 'old', 'old')")
        db.execute("INSERT INTO incoming (message_id, hmis_code) VALUES ('a', 'new'), ('c', 'new')")
        db.execute(merge_statement("dispensation", "incoming", DISPENSATION.column_names, DISPENSATION.key))
        got = db.execute("SELECT message_id, hmis_code, regimen_code FROM dispensation ORDER BY 1").fetchall()
    assert got == [("a", "new", None), ("b", "old", "old"), ("c", "new", None)]
