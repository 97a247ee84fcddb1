"""Each report and field query over a few made-up messages, with the rows it must return.

Ids are written short (``u21``), and times as text.
"""

from __future__ import annotations

from functools import partial

import pytest

from rxstream.plans import drugs as dr
from rxstream.plans import message_queries as mq
from rxstream.plans import reports as rp
from rxstream.plans import state as st

from small_dumps import MESSAGES, write_dumps

EXPECTED = [
    (mq.extract_header, [
        ("dispensations", 0, 0, "Clinic", "Pharmacy", "u21", "101"),
        ("dispensations", 0, 1, "Clinic", "Pharmacy", "u21", "101"),
        ("dispensations", 1, 0, "Clinic", "Pharmacy", "u22", "101"),
        ("dispensations", 1, 1, "Clinic", "Pharmacy", "u23", "101"),
        ("dispensations-ack", 0, 0, "Clinic", "Pharmacy", "L1", "101"),
        ("dispensations-ack", 0, 1, "Clinic", "Pharmacy", "L2", "101"),
        ("dispensations-ack", 0, 2, "Clinic", "Pharmacy", "L" * 256, "101"),
        ("dispensations-ack", 0, 3, "Clinic", "Pharmacy", "L3", "101"),
        ("dispensations-ack", 0, 4, "Clinic", "Pharmacy", "L1", "101"),
        ("prescriptions", 0, 0, "Clinic", "Pharmacy", "u01", "101"),
        ("prescriptions", 0, 1, "ｃlinic ", "Pharmacy", "u02", "1/2"),
        ("prescriptions", 0, 4, "", "", "", "12345678901234567890"),
        ("prescriptions", 1, 0, "Clinic", "Pharmacy", "u01", "101"),
        ("prescriptions-ack", 0, 0, "Clinic", "Pharmacy", "K1", "101"),
        ("prescriptions-ack", 0, 1, "Clinic", "Pharmacy", "K2", "101"),
        ("prescriptions-ack", 0, 2, "Clinic", "Pharmacy", "K3", "101"),
        ("prescriptions-ack", 0, 3, "Clinic", "Pharmacy", "K4", "101"),
    ]),
    (mq.extract_regimen, [
        ("dispensations", 0, 0, "R1", 30),
        ("dispensations", 0, 1, "R1", 28),
        ("dispensations", 1, 0, "", 0),
        ("dispensations", 1, 1, "R" * 51, 0),
        ("prescriptions", 0, 0, "R1", 30),
        ("prescriptions", 0, 1, "R1", 30),
        ("prescriptions", 0, 4, "", 0),
        ("prescriptions", 1, 0, "R1", 60),
    ]),
    (mq.count_drugs, [
        ("dispensations", 0, 0, 2),
        ("dispensations", 0, 1, 2),
        ("dispensations", 1, 0, 1),
        ("dispensations", 1, 1, 0),
        ("prescriptions", 0, 0, 2),
        ("prescriptions", 0, 1, 2),
        ("prescriptions", 0, 4, 0),
        ("prescriptions", 1, 0, 1),
    ]),
    (mq.extract_ack, [
        ("dispensations-ack", 0, 0, "AA", "u21"),
        ("dispensations-ack", 0, 1, "AR", "u99"),
        ("dispensations-ack", 0, 2, "AA", "u99"),
        ("dispensations-ack", 0, 3, None, "u99"),
        ("dispensations-ack", 0, 4, "AA", "u21"),
        ("prescriptions-ack", 0, 0, "AA", "u01"),
        ("prescriptions-ack", 0, 1, "AR", "u01"),
        ("prescriptions-ack", 0, 2, "AE", None),
        ("prescriptions-ack", 0, 3, "AA", "bad"),
    ]),
    (mq.event_time_required, [
        ("prescriptions", 0, 0, "2026-01-01 10:00:00", None),
        ("prescriptions", 0, 1, "2026-01-03 00:00:00", None),
        ("prescriptions", 0, 4, None, "missing_timestamp"),
        ("prescriptions", 1, 0, "2026-01-01 09:00:00", None),
    ]),
    (mq.event_time_or_now, [
        ("dispensations", 0, 0, "2026-01-05 10:00:00", False),
        ("dispensations", 0, 1, "2026-01-06 10:00:00", False),
        ("dispensations", 1, 0, "2030-01-01 00:00:00", True),
        ("dispensations", 1, 1, "2026-01-07 10:00:00", False),
    ]),
    (mq.event_time_nullable, [
        ("dispensations-ack", 0, 0, "2026-01-06 10:05:00", None),
        ("dispensations-ack", 0, 1, None, None),
        ("dispensations-ack", 0, 2, "2026-01-06 10:07:00", None),
        ("dispensations-ack", 0, 3, "2026-01-06 10:08:00", None),
        ("dispensations-ack", 0, 4, "2026-01-06 09:00:00", None),
        ("prescriptions-ack", 0, 0, "2026-01-01 10:10:00", None),
        ("prescriptions-ack", 0, 1, "2026-01-01 10:20:00", None),
        ("prescriptions-ack", 0, 2, "2026-01-01 10:30:00", None),
        ("prescriptions-ack", 0, 3, "2026-01-01 10:40:00", None),
    ]),
    (mq.normalize_uuid_required, [
        ("prescriptions", 0, 0, "u11", None),
        ("prescriptions", 0, 1, "u12", None),
        ("prescriptions", 0, 4, None, "invalid_uuid"),
        ("prescriptions", 1, 0, "u11", None),
    ]),
    (mq.normalize_uuid_optional, [
        ("dispensations-ack", 0, 0, "u21", None),
        ("dispensations-ack", 0, 1, "u99", None),
        ("dispensations-ack", 0, 2, "u99", None),
        ("dispensations-ack", 0, 3, "u99", None),
        ("dispensations-ack", 0, 4, "u21", None),
        ("prescriptions-ack", 0, 0, "u01", None),
        ("prescriptions-ack", 0, 1, "u01", None),
        ("prescriptions-ack", 0, 2, None, None),
        ("prescriptions-ack", 0, 3, None, "invalid_uuid"),
    ]),
    (mq.assign_topic, [
        ("prescriptions", 0, 0, "101", "h-101_m-PR", True),
        ("prescriptions", 0, 1, "1/2", "h-1/2_m-PR", False),
        ("prescriptions", 0, 4, "12345678901234567890", "h-12345678901234567890_m-PR", True),
        ("prescriptions", 1, 0, "101", "h-101_m-PR", True),
        ("prescriptions-ack", 0, 0, "101", "h-101_m-PR", True),
        ("prescriptions-ack", 0, 1, "101", "h-101_m-PR", True),
        ("prescriptions-ack", 0, 2, "101", "h-101_m-PR", True),
        ("prescriptions-ack", 0, 3, "101", "h-101_m-PR", True),
    ]),
    (mq.check_constraints_dispensation, [
        ("dispensations", 1, 1, "regimen_code", "value_too_long", 51),
    ]),
    (mq.check_constraints_acks, [
        ("dispensations-ack", 0, 1, "timestamp", "null_not_allowed", None),
        ("dispensations-ack", 0, 2, "message_id", "value_too_long", 256),
    ]),
    (mq.latest_per_key_dispensations, [
        ("u21", 0, 1, "2026-01-06 10:00:00", 2),
        ("u22", 1, 0, "2026-01-06 11:00:00", 1),
    ]),
    (mq.latest_per_key_acks, [
        ("dispensations-ack", "L1", 0, 4, "2026-01-06 11:00:00", 2),
        ("dispensations-ack", "L3", 0, 3, "2026-01-06 10:08:00", 1),
        ("prescriptions-ack", "K1", 0, 0, "2026-01-01 10:10:00", 1),
        ("prescriptions-ack", "K2", 0, 1, "2026-01-01 10:20:00", 1),
        ("prescriptions-ack", "K3", 0, 2, "2026-01-01 10:30:00", 1),
    ]),
    (rp.resent_messages, [
        ("dispensations", "u21", 2, 1, "2026-01-05 10:00:00", "2026-01-06 10:00:00", True),
        ("dispensations-ack", "L1", 2, 1, "2026-01-06 10:05:00", "2026-01-06 11:00:00", True),
        ("prescriptions", "u01", 2, 2, "2026-01-01 10:00:05", "2026-01-01 12:00:00", True),
    ]),
    (rp.stale_resends, [
        ("dispensations-ack", "L1", "2026-01-06 09:00:00", "2026-01-06 10:05:00"),
    ]),
    (rp.invalid_topic_codes, [
        ("1/2", 1),
    ]),
    (rp.arrival_lateness_by_facility, [
        ("dispensations", "101", 3, 0, 0, 3600),
        ("dispensations-ack", "101", 4, 1, 0, 7200),
        ("prescriptions", "1/2", 1, 0, 1, -60),
        ("prescriptions", "101", 2, 1, 0, 10800),
        ("prescriptions-ack", "101", 4, 0, 0, 0),
    ]),
    (rp.sender_application_variants, [
        ("", "", 1),
        ("CLINIC", "Clinic", 15),
        ("CLINIC", "ｃlinic ", 1),
    ]),
    (rp.facility_daily_volume, [
        ("dispensations", "101", "2026-01-05", 1, 1),
        ("dispensations", "101", "2026-01-06", 1, 1),
        ("dispensations", "101", "2030-01-01", 1, 1),
        ("dispensations-ack", "101", "2026-01-06", 3, 2),
        ("prescriptions", "1/2", "2026-01-03", 1, 1),
        ("prescriptions", "101", "2026-01-01", 2, 1),
        ("prescriptions-ack", "101", "2026-01-01", 3, 3),
    ]),
    (rp.facility_topic_volume, [
        ("h-101_m-PR", 2, 4, 6),
        ("h-12345678901234567890_m-PR", 1, 0, 1),
    ]),
    (rp.regimen_duration_summary, [
        ("", 1, 0, 0, 0, 0.0),
        ("R1", 1, 28, 28, 28, 28.0),
    ]),
    (rp.prescription_ack_status, [
        ("u01", 2, "AR", "2026-01-01 10:20:00"),
        ("u02", 0, None, None),
    ]),
    (rp.unacknowledged_prescriptions, [
        ("u02", "1/2", "2026-01-03 00:00:00"),
    ]),
    (rp.dispensation_ack_status, [
        ("u21", 1, "AA", "2026-01-06 09:00:00"),
        ("u22", 0, None, None),
    ]),
    (rp.orphan_acks, [
        ("dispensations-ack", "L3", "u99"),
        ("prescriptions-ack", "K3", None),
    ]),
    (rp.ack_latency_by_facility, [
        ("101", 1, 4200, 4200, 0),
    ]),
    (rp.ack_code_daily_summary, [
        ("dispensations-ack", "2026-01-06", "AA", 1),
        ("dispensations-ack", "2026-01-06", None, 1),
        ("prescriptions-ack", "2026-01-01", "AA", 1),
        ("prescriptions-ack", "2026-01-01", "AE", 1),
        ("prescriptions-ack", "2026-01-01", "AR", 1),
    ]),
    (rp.prescriptions_dispensed, [
        ("u11", 1, "2026-01-06 10:00:00"),
        ("u12", 0, None),
    ]),
    (rp.dispensations_without_prescription, [
        ("u22", "101", "?"),
    ]),
    (rp.patient_prescription_history, [
        ("u01", 1, 1, "2026-01-01 09:00:00", "2026-01-01 10:00:00"),
        ("u02", 1, 1, "2026-01-03 00:00:00", "2026-01-03 00:00:00"),
    ]),
    (rp.approx_distinct_patients_per_facility, [
        ("1/2", 1),
        ("101", 1),
    ]),
    (rp.approx_ack_latency_quantiles, [
        ("101", 1, 4200, 4200, 4200),
    ]),
    (rp.heavy_hitter_drug_codes, [
        ("", 1),
        ("D1", 3),
        ("D2", 1),
    ]),
    (rp.dispensation_prescription_lag, [
        ("1/2", 1, 0, 0, None, None, None),
        ("101", 1, 1, 0, 432000, 432000, 432000),
    ]),
    (rp.rejection_reasons_by_facility, [
        ("prescriptions-ack", "101", "AE", None, 1, "2026-01-01 10:30:00", "2026-01-01 10:30:00"),
        ("prescriptions-ack", "101", "AR", "no stock", 1, "2026-01-01 10:20:00", "2026-01-01 10:20:00"),
    ]),
    (st.dispensation_table_changes, [
        ("insert", None, "2030-01-01 00:00:00", "Clinic", "Pharmacy", "u22", "101", "", 0, 1),
        ("update", ["timestamp"], "2026-01-06 10:00:00", "Clinic", "Pharmacy", "u21", "101", "R1", 28, 2),
    ]),
    (dr.monthly_drug_consumption, [
        ("101", "2026-01-01", "D1", " Amox ", None, True, 1, 9),
        ("101", "2030-01-01", "D1", " Amox ", None, True, 1, 3),
    ]),
    (dr.expired_drugs_dispensed, [
        ("u21", 0, "101", "2026-01-06 10:00:00", "D1", "B2", "2025-12", 8),
    ]),
    (dr.prescription_drug_fulfilment, [
        ("u11", "D1", 20, 9, "partial"),
        ("u12", "D1", 1, 0, "unfilled"),
    ]),
    (partial(dr.patients_overdue_for_refill, as_of="2026-07-01"), [
        ("u01", "101", "2026-01-01 10:00:00", "2026-03-02", 121),
        ("u02", "1/2", "2026-01-03 00:00:00", "2026-02-02", 149),
    ]),
]


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    return write_dumps(spark, str(tmp_path_factory.mktemp("small")))


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if value is None or isinstance(value, (int, float)):
        return value
    return str(value).replace("00000000-0000-0000-0000-0000000000", "u")


@pytest.mark.parametrize("query, expected", EXPECTED, ids=lambda x: getattr(getattr(x, "func", x), "__name__", ""))
def test_query_returns(spark, dumps, query, expected):
    got = [plain(r) for r in query(spark, dumps).collect()]
    assert sorted(got, key=repr) == sorted(map(plain, expected), key=repr)


def test_only_bodies_that_parse_pass_and_unchanged(spark, dumps):
    got = sorted((r.value, r.topic, r.partition, r.offset) for r in mq.drop_malformed(spark, dumps).collect())
    assert got == sorted({m[:4] for m in MESSAGES if not m[0].endswith("trailing")})


def test_topic_folders_hold_what_is_routed_and_stay_the_same(spark, dumps, tmp_path):
    topics = {"prescriptions", "prescriptions-ack"}
    routed = {(m[1:4], m[0]) for m in MESSAGES if m[1] in topics and not m[0].endswith("trailing") and "1/2" not in m[0]}
    for _ in range(2):
        got = st.write_facility_topic_folders(spark, dumps, f"{tmp_path}/topics").collect()
        assert sorted(r.value for r in got) == sorted(value for _, value in routed)
        assert {r.topic for r in got} == {"h-101_m-PR", "h-12345678901234567890_m-PR"}
