"""Loaders and routers on small hand-built dumps, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxstream.operators.keyed import latest_per_key
from rxstream.plans import loaders as ld

from conftest import ARRIVAL, make_frames

NOW = "2030-01-01 00:00:00"


def msg(ts="2026-01-01 10:00:00", mid="m-1", code="100007", **extra):
    """A made-up message body for tests."""
    msh = {"sendingApplication": "CLINIC", "receivingApplication": "PHARMACY", "messageId": mid}
    if code is not None:
        msh["hmisCode"] = code
    if ts is not None:
        msh["timestamp"] = ts
    return json.dumps({"msh": msh, **extra})


def rx(ts="2026-01-01 10:00:00", mid="m-1", code="100007", uuid="ABCDEF01-2345-6789-ABCD-EF0123456789", **extra):
    body = {"regimen": {"regimenCode": "R1", "duration": 30}, "prescription": {"prescriptionDrugs": [{"d": 1}, {"d": 2}]}}
    if uuid is not None:
        body["prescriptionUuid"] = uuid
    body.update(extra)
    return msg(ts, mid, code, **body)


def test_prescription_fixture_row(spark):
    frames = make_frames(spark, [(rx(mid="m-1"), "prescriptions", 0, 0)])
    row = ld.load_prescriptions(frames).first()
    assert tuple(row) == (
        dt.datetime(2026, 1, 1, 10), "CLINIC", "PHARMACY", "m-1", "100007", "R1", 30, 2,
        "abcdef01-2345-6789-abcd-ef0123456789",
    )


def test_prescription_reasons_and_copies(spark):
    rows = [
        (rx(mid="ok"), "prescriptions", 0, 0),
        (rx(mid="ok"), "prescriptions", 0, 0),  # the same record exported twice
        (rx(mid="ok"), "prescriptions", 1, 5),  # a resend: a second row
        ('{"msh": ', "prescriptions", 0, 1),
        (None, "prescriptions", 0, 2),
        (rx(ts=None), "prescriptions", 0, 3),
        (rx(ts="2026-01-01T10:00:00"), "prescriptions", 0, 4),
        (rx(uuid=None), "prescriptions", 0, 5),
        (rx(uuid="not-a-uuid"), "prescriptions", 0, 6),
        (rx(code="9" * 256), "prescriptions", 0, 7),
        (rx(ts=None, uuid="bad"), "prescriptions", 0, 8),
        ("42", "prescriptions", 0, 9),
        ("", "prescriptions", 0, 10),
    ]
    frames = make_frames(spark, rows)
    loaded = ld.load_prescriptions(frames).collect()
    assert [r.message_id for r in loaded] == ["ok", "ok"]
    issues = {r.offset: r.reason for r in ld.prescription_issues(frames).collect()}
    assert issues == {
        1: "malformed_json", 2: "malformed_json", 3: "missing_timestamp", 4: "invalid_timestamp",
        5: "missing_uuid", 6: "invalid_uuid", 7: "value_too_long", 8: "missing_timestamp",
        9: "missing_timestamp", 10: "missing_timestamp",
    }
    values = {r.offset: r.value for r in ld.prescription_issues(frames).collect()}
    assert values[2] is None and values[1] == '{"msh": '


def test_strict_prescriptions_fail_with_the_position(spark):
    frames = make_frames(spark, [(rx(), "prescriptions", 0, 0), (rx(uuid="x"), "prescriptions", 3, 17)])
    with pytest.raises(PySparkException, match="invalid_uuid: topic prescriptions partition 3 offset 17"):
        ld.load_prescriptions(frames, on_error=None).collect()
    with pytest.raises(PySparkException, match="invalid_uuid"):
        ld.load_prescriptions(frames, on_error=None).count()


def test_ack_upsert_sequence(spark):
    """Last arrival wins even with an older time; a missing code overwrites with NULL."""

    def ack(mid, ts, code):
        extra = {"refMessageId": "1-2-3-4-5"}
        if code is not None:
            extra["ackCode"] = code
        return msg(ts, mid, **extra)

    rows = [
        (ack("a", "2026-01-01 10:00:00", "AA"), "prescriptions-ack", 0, 0),
        (ack("a", "2026-01-01 09:00:00", "AE"), "prescriptions-ack", 0, 1),
    ]
    first = {r.message_id: r for r in ld.load_prescription_acks(make_frames(spark, rows)).collect()}
    assert first["a"].timestamp == dt.datetime(2026, 1, 1, 9) and first["a"].acknowledgement_code == "AE"
    rows += [
        (ack("a", "2026-01-01 11:00:00", None), "prescriptions-ack", 0, 2),
        (ack("b", "2026-01-01 11:00:00", "AA"), "prescriptions-ack", 0, 3),
        (ack("c", "", "AA"), "prescriptions-ack", 0, 4),
        (ack("a", "bad", "AA"), "prescriptions-ack", 0, 5),
    ]
    table = {r.message_id: r for r in ld.load_prescription_acks(make_frames(spark, rows)).collect()}
    assert set(table) == {"a", "b"}
    assert table["a"].acknowledgement_code is None and table["a"].timestamp == dt.datetime(2026, 1, 1, 11)
    assert table["a"].referenced_message_id == "00000001-0002-0003-0004-000000000005"
    with pytest.raises(PySparkException, match="missing_timestamp: topic prescriptions-ack partition 0 offset 4"):
        ld.load_prescription_acks(make_frames(spark, rows[:5]), on_error=None).collect()


def test_dispensation_fallback_and_drops(spark):
    body = msg(None, "d-1", dispensedDrugs={"x": 1, "y": 2}, regimen={"regimenCode": "R", "duration": "12.7"})
    rows = [
        (body, "dispensations", 0, 0),
        (msg("2026-01-01 10:00:00", "d-2", regimen={"regimenCode": "R" * 51}), "dispensations", 0, 1),
        ("[]", "dispensations", 0, 2),
        ("{bad", "dispensations", 0, 3),
    ]
    frames = make_frames(spark, rows)
    table = {r.message_id: r for r in ld.load_dispensations(frames, NOW).collect()}
    assert set(table) == {"d-1", ""}
    assert table["d-1"].timestamp == dt.datetime(2030, 1, 1)
    assert (table["d-1"].regimen_duration, table["d-1"].dispensation_count) == (12, 2)
    assert tuple(table[""])[1:] == ("", "", "", "", "", 0, 0)
    issues = {r.offset: r.reason for r in ld.dispensation_issues(frames, NOW).collect()}
    assert issues == {0: "missing_timestamp", 1: "value_too_long", 2: "missing_timestamp", 3: "malformed_json"}
    with pytest.raises(PySparkException, match="value_too_long: topic dispensations partition 0 offset 1"):
        ld.load_dispensations(frames, NOW, on_error=None).collect()
    assert ld.load_dispensations(make_frames(spark, [rows[0], rows[3]]), NOW, on_error=None).count() == 1


def test_routes_keep_payloads_unchanged(spark):
    odd = '{"msh": {"hmisCode": "906785", "x": "café \\u00e9"},  "pad":   1 }'
    rows = [
        (odd, "prescriptions", 0, 0),
        (msg(code=None), "prescriptions", 0, 1),
        ('{"msh": {"hmisCode": null}}', "prescriptions", 0, 2),
        ('{"msh": {"hmisCode": " 12 "}}', "prescriptions", 0, 3),
        ("not json", "prescriptions", 0, 4),
        ("[1, 2]", "prescriptions", 0, 5),
    ]
    frames = make_frames(spark, rows)
    routed = {r.value: r.topic for r in ld.route(frames).collect()}
    assert routed[odd] == "h-906785_m-PR"
    assert routed['{"msh": {"hmisCode": null}}'] == "h-null_m-PR"
    assert routed["[1, 2]"] == "h-_m-PR"
    assert routed[rows[1][0]] == "h-_m-PR"
    issues = {r.offset: r.reason for r in ld.route_issues(frames).collect()}
    assert issues == {3: "invalid_topic", 4: "malformed_json"}
    with pytest.raises(PySparkException, match="topic prescriptions partition 0 offset"):
        ld.route(frames, on_error=None).collect()


def _brute_latest(rows):
    """Reference: per key, highest offset per partition, then latest arrival, then highest partition."""
    best = {}
    for key, partition, offset, arrival in rows:
        cur = best.get((key, partition))
        if cur is None or offset > cur[0]:
            best[(key, partition)] = (offset, arrival)
    out = {}
    for (key, partition), (offset, arrival) in best.items():
        cand = (arrival, partition, offset)
        if key not in out or cand > out[key]:
            out[key] = cand
    return {k: (v[1], v[2]) for k, v in out.items()}


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for partition in range(4):
        t = 0
        for offset in range(60):
            t += rng.choice([0, 1, 5])
            rows.append((rng.choice(["a", "b", "", "hot", "hot", "hot"]), partition, offset, t))
    rows += rows[:10]  # copies of some records
    df = spark.createDataFrame(
        [(k, p, o, ARRIVAL + dt.timedelta(seconds=t)) for k, p, o, t in rows],
        "k string, partition int, offset bigint, arrival_ts timestamp",
    )
    got = {r.k: (r.partition, r.offset) for r in latest_per_key(df, ["k"]).collect()}
    assert got == _brute_latest(rows)


def test_loader_plans_parse_each_body_once(spark):
    frames = make_frames(spark, [(rx(), "prescriptions", 0, 0)])
    # Routed frames take one of two branches, depending on whether they have copies.
    for df, branches in ((ld.load_prescriptions(frames), 1), (ld.load_dispensations(frames, NOW), 1), (ld.route(frames), 2)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson(concat([") == branches
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
