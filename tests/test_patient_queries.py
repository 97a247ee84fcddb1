"""Supplies, journeys, versions, repairs and overdue answers against plain Python over the decoded messages."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxstream.plans import dumps as dp
from rxstream.plans import insights, journeys, repairs, supplies
from rxstream.plans import drugs as dr
from rxstream.plans import loaders as ld
from rxstream.plans import message_queries as mq
from rxstream.plans import reports as rp
from rxstream.plans import state as st
from rxstream.plans.tables import PRESCRIPTION_NEW
from rxstream.streaming import overdue

AS_OF = dt.date(2026, 7, 1)
PLACE = ("arrival_ts", "partition", "offset")


def canonical(text):
    if not isinstance(text, str) or not re.fullmatch(r"(?i)[0-9a-f]{1,8}(-[0-9a-f]{1,4}){3}-[0-9a-f]{1,12}", text):
        return None
    return "-".join(group.lower().zfill(width) for group, width in zip(text.split("-"), (8, 4, 4, 4, 12)))


@pytest.fixture(scope="module")
def dumps(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def prescriptions(spark, dumps):
    """Accepted frames once each, in order of arrival, with their bodies."""
    rows = {tuple(r[c] for c in PLACE): r for r in rp.accepted_prescriptions(spark, dumps).collect()}
    bodies = {(r.arrival_ts, r.partition, r.offset): json.loads(r.value or "{}") for r in dp.frames(spark, dumps, dp.PRESCRIPTIONS).collect() if _is_json(r.value)}
    return [(rows[place], bodies[place]) for place in sorted(rows)]


@pytest.fixture(scope="module")
def dispensations(spark, dumps):
    return rp.current_dispensations(spark, dumps).collect()


def _is_json(text):
    try:
        return json.loads(text or "{}") is not None
    except ValueError:
        return False


def codes(body):
    listed = body["prescription"]["prescriptionDrugs"] if isinstance(body.get("prescription"), dict) and isinstance(body["prescription"].get("prescriptionDrugs"), list) else []
    return {str(d["drugCode"]) for d in listed if isinstance(d, dict) and d.get("drugCode") not in (None, "") and not isinstance(d["drugCode"], (dict, list))}


def last_supplies(prescriptions):
    """The last frame of each prescription of a patient, as (patient, frame, drug codes)."""
    last = {r.prescription_uuid: (canonical(r.patient_text), r, codes(body)) for r, body in prescriptions if canonical(r.patient_text)}
    return [s for s in last.values() if 1 <= s[1].regimen_duration <= 3650]


def test_supply_coverage_counts_day_by_day(spark, dumps, prescriptions):
    by_patient = defaultdict(list)
    for patient, row, _ in last_supplies(prescriptions):
        if row.timestamp.date() < AS_OF:
            by_patient[patient].append((row.timestamp.date(), row.regimen_duration))
    expected = set()
    for patient, rows in by_patient.items():
        supplied = set()
        for day, duration in sorted(rows):
            for _ in range(duration):
                while day in supplied:
                    day += dt.timedelta(1)
                supplied.add(day)
        first = min(rows)[0]
        days = [first + dt.timedelta(i) for i in range((AS_OF - first).days)]
        gaps = "".join("x" if d in supplied else "." for d in days)
        expected.add((patient, first, len(days), gaps.count("x"), gaps.count("x") / len(days), max(map(len, gaps.split("x")))))
    got = supplies.patient_supply_coverage(spark, dumps, as_of=AS_OF).collect()
    assert expected and set(map(tuple, got)) == expected and len(got) == len(expected)


def test_overlapping_supplies_match_every_pair(spark, dumps, prescriptions):
    expected = Counter()
    rows = [(p, r.timestamp, r.prescription_uuid, r.hmis_code.strip(" "), r.regimen_duration, c) for p, r, c in last_supplies(prescriptions) if r.hmis_code.strip(" ")]
    for a, b in combinations(sorted(rows, key=lambda r: r[:3]), 2):
        if a[0] == b[0] and a[3] != b[3]:
            start, end = b[1].date(), min(a[1].date() + dt.timedelta(a[4]), b[1].date() + dt.timedelta(b[4]))
            if start < end:
                expected += Counter((a[0], code, a[2], b[2], (end - start).days) for code in a[5] & b[5])
    assert expected and Counter(map(tuple, supplies.overlapping_drug_supplies(spark, dumps).collect())) == expected


def test_drug_sets_match_counted_combinations(spark, dumps, prescriptions):
    lists = [c for c in {r.prescription_uuid: codes(body) for r, body in prescriptions}.values() if c]
    pairs = Counter(pair for c in lists for pair in combinations(sorted(c), 2))
    wanted = max(5, 0.005 * len(lists))
    got = {tuple(r.drug_codes): r.prescriptions for r in dr.drugs_prescribed_together(spark, dumps, least=5).collect()}
    assert {c: n for c, n in got.items() if len(c) == 2} == {c: n for c, n in pairs.items() if n >= wanted} != {}
    for found, n in got.items():
        assert n == sum(c.issuperset(found) for c in lists)
        assert all(got[part] >= n for part in combinations(found, len(found) - 1) if len(part) > 1)


def test_journeys(spark, dumps, prescriptions, dispensations):
    def by_reference(acks):
        out = defaultdict(list)
        for r in acks.collect():
            out[r.referenced_message_id].append((r.acknowledgement_code, r.timestamp))
        return out

    answers, confirmations = by_reference(mq.load_prescription_acks(spark, dumps)), by_reference(mq.load_dispensation_acks(spark, dumps))
    expected = set()
    for uuid in {r.prescription_uuid for r, _ in prescriptions}:
        frames = [r for r, _ in prescriptions if r.prescription_uuid == uuid]
        acks = [a for i in {r.message_id.lower() for r in frames} - {""} for a in answers.get(i, [])]
        given = [d for d in dispensations if d.link == uuid]
        accepted = min((t for code, t in acks if code == "AA"), default=None)
        confirmed = min((t for d in given for code, t in confirmations.get(d.message_id.lower(), []) if code == "AA"), default=None)
        refused = any(code in ("AE", "AR") for code, _ in acks)
        stage = "confirmed" if confirmed else "dispensed" if given else "accepted" if accepted else "refused" if refused else "sent"
        dispensed = min((d.timestamp for d in given if d.time_issue is None), default=None)
        expected.add((uuid, frames[0].hmis_code, stage, frames[0].timestamp, accepted, dispensed, confirmed))
    got = journeys.prescription_journey(spark, dumps).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_suggested_prescriptions(spark, dumps, prescriptions, dispensations):
    first = {}
    for r, _ in prescriptions:
        first.setdefault(r.prescription_uuid, r)
    expected = set()
    for d in dispensations:
        if d.link not in first and d.time_issue is None:
            known = {d.hmis_code, d.regimen_code}.isdisjoint({"", "null"})
            before = [(p.timestamp, u) for u, p in first.items() if known and (p.hmis_code, p.regimen_code) == (d.hmis_code, d.regimen_code) and p.timestamp <= d.timestamp]
            time, uuid = max(before, default=(None, None))
            expected.add((d.message_id, d.hmis_code, d.regimen_code, d.timestamp, uuid, int((d.timestamp - time).total_seconds()) if uuid else None))
    got = journeys.prescription_before_dispensation(spark, dumps).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_versions_replay_the_table(spark, dumps):
    names = ["message_id", *[c for c in st.DISPENSATION.column_names if c != "message_id"]]
    table = {r.message_id: (tuple(r[c] for c in names), None) for r in st.DISPENSATION.select(dp.table(spark, dumps, dp.DISPENSATION_STATE)).collect()}
    frames = ld.stage_dispensations(dp.frames(spark, dumps, dp.DISPENSATIONS), dp.DUMP_RUN_TIME).where("reason IS NULL").collect()
    expected = Counter()
    for r in sorted(frames, key=lambda r: (r.arrival_ts, r.partition, r.offset)):
        row, (held, since) = tuple(r[c] for c in names), table.get(r.message_id, (None, None))
        if row != held:
            if held is not None and since != r.arrival_ts:
                expected[(*held, since, r.arrival_ts)] += 1
            table[r.message_id] = (row, r.arrival_ts)
    expected += Counter((*held, since, None) for held, since in table.values())
    got = st.dispensation_versions(spark, dumps)
    assert Counter(map(tuple, got.select(*names, "valid_from", "valid_to").collect())) == expected
    current = Counter(map(tuple, got.where("valid_to IS NULL").select(*names).collect()))
    assert current == Counter(map(tuple, st.merge_dispensations_into_state(spark, dumps).select(*names).collect()))


def _mended(body):
    """The body with its time and id written as they should be."""
    header = body.get("msh") if isinstance(body.get("msh"), dict) else {}
    time, uuid, space = header.get("timestamp"), body.get("prescriptionUuid"), " \t\r\n"
    if isinstance(time, str) and (m := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)[T ](\d\d:\d\d:\d\d)(\.\d+)?", time.strip(space))):
        header["timestamp"] = f"{m[1]}-{m[2]:0>2}-{m[3]:0>2} {m[4]}"
    elif isinstance(time, int) and not isinstance(time, bool) and 0 <= time <= 253402300799:
        header["timestamp"] = str(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=time))
    if isinstance(uuid, str):
        uuid = uuid.strip(space)
        uuid = uuid[1:-1] if uuid[:1] == "{" and uuid[-1:] == "}" else uuid
        body["prescriptionUuid"] = re.sub(r"^(\w{8})(\w{4})(\w{4})(\w{4})(\w{12})$", r"\1-\2-\3-\4-\5", uuid)
    return body


def test_repairs_load_as_if_written_well(spark, dumps):
    frames = dp.frames(spark, dumps, dp.PRESCRIPTIONS)
    refused = {tuple(r[:3]) for r in mq.message_issues_prescriptions(spark, dumps).collect()}
    well = [(json.dumps(_mended(json.loads(r.value))), *r[1:]) for r in frames.distinct().collect()
            if tuple(r[1:4]) in refused and _is_json(r.value) and isinstance(json.loads(r.value or "0"), dict)]
    columns = ["topic", "partition", "offset", *PRESCRIPTION_NEW.column_names]
    expected = Counter(map(tuple, ld.stage_prescriptions(spark.createDataFrame(well, frames.schema)).where("reason IS NULL").select(*columns).collect()))
    assert expected and Counter(map(tuple, repairs.repair_rejected_prescriptions(spark, dumps).collect())) == expected
    left = {tuple(r[:3]) for r in repairs.prescriptions_beyond_repair(spark, dumps).collect()}
    assert left == refused - {row[:3] for row in expected}


def test_upload_sessions(spark, data_dir):
    dumps = f"{data_dir}/sf0.01"
    frames = ld.stage_prescriptions(dp.frames(spark, dumps, insights.TRAFFIC)).where("timestamp IS NOT NULL").select("topic", *PLACE, "hmis_code", "timestamp").distinct()
    by_facility = defaultdict(list)
    for r in frames.collect():
        if r.arrival_ts - r.timestamp > dt.timedelta(hours=1):
            by_facility[r.hmis_code].append((r.arrival_ts, r.timestamp))
    expected = set()
    for facility, late in by_facility.items():
        bursts = []
        for arrival, sent in sorted(late):
            if not bursts or arrival - bursts[-1][-1][0] > dt.timedelta(minutes=30):
                bursts.append([])
            bursts[-1].append((arrival, sent))
        expected |= {(facility, b[0][0], b[-1][0], len(b), min(s for _, s in b), max(s for _, s in b)) for b in bursts if len(b) > 1}
    got = insights.facility_upload_sessions(spark, dumps).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_overdue_answers_are_reported_once_also_after_a_stop(spark, data_dir, tmp_path):
    source, dumps, root = f"{data_dir}/sf0.001", f"{tmp_path}/dumps", f"{tmp_path}/run"
    frames = {name: dp.frames(spark, source, name) for name in (dp.PRESCRIPTIONS, dp.PRESCRIPTION_ACKS)}
    stop, day = dt.datetime(2026, 3, 20), dt.timedelta(hours=24)
    first, answers = {}, defaultdict(list)
    for r in sorted(rp.accepted_prescriptions(spark, source).collect(), key=lambda r: (r.arrival_ts, r.partition, r.offset)):
        first.setdefault(r.message_id.lower(), r)
    for r in rp.kept_acks(spark, source, dp.PRESCRIPTION_ACKS).collect():
        answers[r.referenced_message_id].append(r.arrival_ts)

    def expected(until):
        return {(i, r.hmis_code, r.arrival_ts, r.arrival_ts + day) for i, r in first.items()
                if i and r.arrival_ts + day < until and not any(a <= r.arrival_ts + day for a in answers.get(i, []))}

    for before in (True, False):
        for name, rows in frames.items():
            rows.where((F.col("arrival_ts") < F.lit(stop)) == before).write.mode("append").parquet(dp.dump_path(dumps, name))
        got = overdue.stream_overdue_acks(spark, dumps, root).collect()
        last = max(rows.where((F.col("arrival_ts") < F.lit(stop)) | F.lit(not before)).agg(F.max("arrival_ts")).first()[0] for rows in frames.values())
        assert set(map(tuple, got)) == expected(last) and len(got) == len(set(got)) > 0
    assert len(overdue.stream_overdue_acks(spark, dumps, root).collect()) == len(got)
