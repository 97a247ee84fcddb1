"""A few messages of every topic, made up for the tests, with the odd cases that the reports must get right."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rxstream.plans import dumps as dp
from rxstream.sources.frames import FRAME_SCHEMA


def uuid(n):
    return f"00000000-0000-0000-0000-{n:012d}"


def _body(time, name, hmis="101", sender="Clinic", **fields):
    header = {"timestamp": time, "sendingApplication": sender, "receivingApplication": "Pharmacy", "messageId": name, "hmisCode": hmis}
    return json.dumps({"msh": {k: v for k, v in header.items() if v != "absent"}} | fields)


def _drug(code, **fields):
    return {"drugCode": code} | fields


def _prescription(time, name, number, drugs, duration=30, patient=1, **header):
    return _body(time, name, prescriptionUuid=uuid(number), patientUuid=uuid(patient), regimen={"regimenCode": "R1", "duration": duration},
                 prescription={"prescriptionDrugs": drugs}, **header)


# (body, topic, partition, offset, arrival)
MESSAGES = [
    (_prescription("2026-01-01 10:00:00", uuid(1), 11, [_drug("D1", quantity=10), _drug("D2", quantity="5")]), "prescriptions", 0, 0, "2026-01-01 10:00:05"),
    # Exported twice, then sent again with an older time and other contents.
    (_prescription("2026-01-01 10:00:00", uuid(1), 11, [_drug("D1", quantity=10), _drug("D2", quantity="5")]), "prescriptions", 0, 0, "2026-01-01 10:00:05"),
    (_prescription("2026-01-01 09:00:00", uuid(1), 11, [_drug("D1", quantity=20)], duration=60), "prescriptions", 1, 0, "2026-01-01 12:00:00"),
    (_prescription("2026-01-02 24:00:00", uuid(2), 12, [_drug("D1", quantity=1), _drug("")], patient=2, hmis="1/2", sender="ｃlinic "), "prescriptions", 0, 1, "2026-01-02 23:59:00"),
    ('{"msh": {"hmisCode": "101"}}] trailing', "prescriptions", 0, 2, "2026-01-03 00:00:00"),
    ('{"msh": {"hmisCode": 12345678901234567890}, "prescriptionUuid": "not-a-uuid"}', "prescriptions", 0, 4, "2026-01-03 00:00:00"),
    (_body("2026-01-05 10:00:00", uuid(21), prescriptionUuid=uuid(11), regimen={"regimenCode": "R1", "duration": 30},
           dispensedDrugs=[_drug("D1", quantityDispensed=10, expiry="2025-12", batchNo="B1"), _drug("D3", quantityDispensed=1)]), "dispensations", 0, 0, "2026-01-05 10:00:00"),
    (_body("2026-01-06 10:00:00", uuid(21), prescriptionUuid=uuid(11), regimen={"regimenCode": "R1", "duration": 28.9},
           dispensedDrugs=[_drug("D1", quantityDispensed=8, expiry="2025-12", batchNo="B2"), _drug("D1", quantityDispensed=1, expiry="2026-01")]), "dispensations", 0, 1, "2026-01-06 10:00:00"),
    (_body("yesterday", uuid(22), prescriptionUuid="?", dispensedDrugs=[_drug("D1", quantityDispensed=3, expiry="2020-01")]), "dispensations", 1, 0, "2026-01-06 11:00:00"),
    (_body("2026-01-07 10:00:00", uuid(23), regimen={"regimenCode": "R" * 51}), "dispensations", 1, 1, "2026-01-07 11:00:00"),
    (_body("2026-01-01 10:10:00", "K1", refMessageId=uuid(1), ackCode="AA"), "prescriptions-ack", 0, 0, "2026-01-01 10:10:00"),
    (_body("2026-01-01 10:20:00", "K2", refMessageId=uuid(1).upper(), ackCode="AR", ackDetail="no stock"), "prescriptions-ack", 0, 1, "2026-01-01 10:20:00"),
    (_body("2026-01-01 10:30:00", "K3", refMessageId=None, ackCode="AE"), "prescriptions-ack", 0, 2, "2026-01-01 10:30:00"),
    (_body("2026-01-01 10:40:00", "K4", refMessageId="bad", ackCode="AA"), "prescriptions-ack", 0, 3, "2026-01-01 10:40:00"),
    (_body("2026-01-06 10:05:00", "L1", refMessageId=uuid(21), ackCode="AA"), "dispensations-ack", 0, 0, "2026-01-06 10:05:00"),
    (_body("absent", "L2", refMessageId=uuid(99), ackCode="AR"), "dispensations-ack", 0, 1, "2026-01-06 10:06:00"),
    (_body("2026-01-06 10:07:00", "L" * 256, refMessageId=uuid(99), ackCode="AA"), "dispensations-ack", 0, 2, "2026-01-06 10:07:00"),
    (_body("2026-01-06 10:08:00", "L3", refMessageId=uuid(99), ackCode=None), "dispensations-ack", 0, 3, "2026-01-06 10:08:00"),
    # Sent again with an older time, which then stands in the table.
    (_body("2026-01-06 09:00:00", "L1", refMessageId=uuid(21), ackCode="AA"), "dispensations-ack", 0, 4, "2026-01-06 11:00:00"),
]


def write_dumps(spark, folder):
    """The messages as a dump folder, with a stored dispensation table and drug master data."""
    rows = [(*m[:4], dt.datetime.fromisoformat(m[4]).replace(tzinfo=dt.timezone.utc)) for m in MESSAGES]
    frames = spark.createDataFrame(rows, FRAME_SCHEMA)
    for name in dp.ALL_TOPICS:
        frames.where(F.col("topic") == dp.TOPIC_OF[name]).write.parquet(dp.dump_path(folder, name))
    stored = [(dt.datetime(2026, 1, 1), "Clinic", "Pharmacy", uuid(21), "101", "R1", 28, 2), (dt.datetime(2026, 1, 1), None, "", uuid(29), "101", "R1", 28, 2)]
    schema = ("timestamp timestamp_ntz, sending_application string, receiving_application string, message_id string, "
              "hmis_code string, regimen_code string, regimen_duration int, dispensation_count int")
    spark.createDataFrame(stored, schema).write.parquet(dp.dump_path(folder, dp.DISPENSATION_STATE))
    spark.createDataFrame([("D1", " Amox ", None)], "drug_code string, drug_name string, strength string").write.parquet(dp.dump_path(folder, "drugs"))
    return folder
