"""Queries over the test tables: laws that must hold, and DuckDB reference SQL where it exists."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from rxstream.plans import dumps as dp
from rxstream.plans import message_queries as mq
from rxstream.plans import reports as rp
from rxstream.plans import state as st

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def dumps(request, data_dir):
    return f"{data_dir}/{request.param}"


def _duckdb(dumps_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in dp.ALL_TOPICS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{dp.dump_path(dumps_dir, name)}')")
    return con.execute(sql).fetchall()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "query, sql",
    [
        (rp.replayed_frames, rp.REPLAYED_FRAMES_SQL),
        (rp.offset_gaps, rp.OFFSET_GAPS_SQL),
    ],
)
def test_matches_reference_sql(spark, dumps, query, sql):
    assert _rows(query(spark, dumps)) == sorted(tuple(r) for r in _duckdb(dumps, sql))


def test_read_message_frames_matches_reference_sql(spark, dumps):
    got = mq.read_message_frames(spark, dumps).select("topic", "partition", "offset", "value").collect()
    want = _duckdb(dumps, f'SELECT topic, "partition", "offset", value FROM ({mq.READ_MESSAGE_FRAMES_SQL})')
    assert sorted(tuple(r) for r in got) == sorted(want, key=lambda r: tuple(r))


def test_small_offset_buckets_find_the_same_gaps(spark, dumps):
    assert _rows(rp.offset_gaps(spark, dumps, bucket_width=7)) == _rows(rp.offset_gaps(spark, dumps))


def _distinct_frames(spark, dumps, *names):
    return dp.frames(spark, dumps, *names).select("topic", "partition", "offset").distinct().count()


def test_append_loader_and_routers_account_for_every_frame(spark, dumps):
    n = _distinct_frames(spark, dumps, dp.PRESCRIPTIONS)
    assert mq.load_prescriptions(spark, dumps).count() + mq.message_issues_prescriptions(spark, dumps).count() == n
    assert mq.route_prescriptions(spark, dumps).count() + dp_issues(spark, dumps, dp.PRESCRIPTIONS) == n
    n_acks = _distinct_frames(spark, dumps, dp.PRESCRIPTION_ACKS)
    assert mq.route_prescription_acks(spark, dumps).count() + dp_issues(spark, dumps, dp.PRESCRIPTION_ACKS) == n_acks


def dp_issues(spark, dumps, name):
    from rxstream.plans import loaders as ld

    return ld.route_issues(dp.frames(spark, dumps, name)).count()


def test_routed_values_are_the_received_text(spark, dumps):
    routed = mq.route_prescriptions(spark, dumps).select("value")
    received = dp.frames(spark, dumps, dp.PRESCRIPTIONS).select("value")
    assert routed.exceptAll(received).count() == 0


def test_upsert_tables_have_one_row_per_key(spark, dumps):
    for q in (mq.load_dispensations, mq.load_prescription_acks, mq.load_dispensation_acks):
        df = q(spark, dumps)
        assert df.count() == df.select("message_id").distinct().count()


def test_merge_keeps_unloaded_state_rows_and_is_idempotent(spark, dumps):
    merged = st.merge_dispensations_into_state(spark, dumps)
    state = dp.table(spark, dumps, dp.DISPENSATION_STATE)
    loaded = mq.load_dispensations(spark, dumps, now=dp.DUMP_RUN_TIME)
    ids = state.select("message_id").union(loaded.select("message_id")).distinct().count()
    assert merged.count() == ids
    from rxstream.sinks.tables import merge_rows

    again = merge_rows(merged, loaded, ["message_id"])
    assert _rows(again) == _rows(merged)


def test_replay_by_day_ends_at_the_merged_size(spark, dumps):
    days = rp_days = st.replay_dispensations_daily(spark, dumps).orderBy("day").collect()
    if days:
        assert rp_days[-1].table_rows == st.merge_dispensations_into_state(spark, dumps).count()


def test_issue_frames_have_reasons_and_unchanged_values(spark, dumps):
    issues = mq.message_issues_acks(spark, dumps)
    assert issues.where(F.col("reason").isNull()).count() == 0
    frames = dp.frames(spark, dumps, *dp.ACK_TOPICS)
    joined = issues.join(frames, ["topic", "partition", "offset"]).where(~issues["value"].eqNullSafe(frames["value"]))
    assert joined.count() == 0


def test_approximate_distinct_messages_within_bounds(spark, dumps):
    est = {(r.topic, r.day): r.ids_est for r in rp.approx_distinct_messages_per_day(spark, dumps).collect()}
    from rxstream.operators.fields import HEADER_FIELDS, read_fields
    from rxstream.functions import body_kind
    from rxstream.operators.decode import with_document

    d = with_document(dp.frames(spark, dumps, *dp.ALL_TOPICS))
    d = d.where(body_kind(F.col("value"), F.col("doc")) == "object")
    d = read_fields(d, {"message_id": HEADER_FIELDS["message_id"]}).where(F.col("message_id") != "")
    exact = d.groupBy("topic", rp.utc_day(F.col("arrival_ts")).alias("day")).agg(F.count_distinct("message_id").alias("n"))
    for r in exact.collect():
        got = est[(r.topic, r.day)]
        assert abs(got - r.n) <= max(3, 0.03 * r.n)
    assert len(est) == exact.count()


def test_heavy_hitters_match_exact_shares(spark, dumps):
    accepted = rp.per_frame(rp.accepted_prescriptions(spark, dumps))
    bodies = mq.read_message_frames(spark, dumps).join(accepted, ["topic", "partition", "offset"]).select("value").collect()
    counts = Counter()
    for (value,) in bodies:
        prescription = json.loads(value).get("prescription")
        drugs = prescription.get("prescriptionDrugs") if isinstance(prescription, dict) else None
        counts.update(d["drugCode"] for d in (drugs if isinstance(drugs, list) else []) if isinstance(d, dict) and d.get("drugCode") is not None)
    expected = {code: n for code, n in counts.items() if n >= 0.01 * counts.total()}
    assert expected and {r.drug_code: r.entries_est for r in rp.heavy_hitter_drug_codes(spark, dumps).collect()} == expected


def test_top_facilities_are_ranked(spark, dumps):
    rows = rp.top_facilities_by_volume(spark, dumps).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.prescriptions, b.hmis_code) >= (b.prescriptions, a.hmis_code) for a, b in zip(rows, rows[1:]))
