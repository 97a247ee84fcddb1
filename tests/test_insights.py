"""Forecasts, anomalies and the rejection model, against brute-force versions and held-out data."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import numpy as np
from pyspark.sql import functions as F

from rxstream.plans import dumps as dp
from rxstream.plans import insights as ins
from rxstream.plans import reports as rp
from rxstream.sources.frames import FRAME_SCHEMA


def test_forecast_matches_a_numpy_fit(spark, data_dir):
    dumps = f"{data_dir}/sf0.001"
    got = ins.facility_volume_forecast(spark, dumps, horizon_days=7).collect()
    accepted = rp.per_frame(rp.accepted_prescriptions(spark, dumps), "hmis_code", "timestamp", "arrival_ts").collect()
    rows = [(r.hmis_code, min(r.timestamp.date(), r.arrival_ts.date())) for r in accepted]
    end = max(day for _, day in rows)
    by_code = {}
    for r in rows:
        by_code.setdefault(r[0], []).append(r[1])
    checked = 0
    for code, days in by_code.items():
        lo, hi = min(days), end
        span = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        y = np.array([days.count(d) for d in span], dtype=float)
        t = np.array([(d - dt.date(1970, 1, 1)).days for d in span], dtype=float)
        slope = 0.0 if len(t) < 2 else np.polyfit(t, y, 1)[0]
        intercept = y.mean() - slope * t.mean()
        resid = {}
        for d, yi, ti in zip(span, y, t):
            resid.setdefault(d.isoweekday() % 7, []).append(yi - intercept - slope * ti)
        mine = {r.day: r.forecast for r in got if r.hmis_code == code}
        assert sorted(mine) == [end + dt.timedelta(days=i) for i in range(1, 8)]
        for d, value in mine.items():
            ti = (d - dt.date(1970, 1, 1)).days
            want = max(0.0, intercept + slope * ti + np.mean(resid.get(d.isoweekday() % 7, [0.0])))
            assert abs(value - want) < 1e-6 * max(1.0, abs(want)) + 1e-6
        checked += 1
    assert checked > 0


def _write_dump(spark, rows):
    """A dump folder from made-up frames; every topic present, most empty."""
    folder = tempfile.mkdtemp(prefix="rxstream-dump-")
    df = spark.createDataFrame(rows, FRAME_SCHEMA)
    for name in dp.ALL_TOPICS:
        part = df.where(F.col("topic") == dp.TOPIC_OF[name])
        part.coalesce(1).write.parquet(dp.dump_path(folder, name))
    return folder


def _frames_of(per_day, hmis_code="100001", partition=0):
    """Made-up prescriptions of one facility: ``per_day[i]`` on day i."""
    start, offset = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc), 0
    for day, n in enumerate(per_day):
        for _ in range(n):
            body = json.dumps({"msh": {"hmisCode": hmis_code, "messageId": f"m{offset}"}})
            yield body, "prescriptions", partition, offset, start + dt.timedelta(days=day, seconds=offset % 100)
            offset += 1


def test_anomalies_flag_a_spike_and_outages_up_to_the_last_day(spark):
    usual = [5] * 40
    usual[20], usual[30] = 60, 0
    stopped, young = [6] * 38, [0] * 34 + [5, 5, 5, 5, 40, 5]
    rows = [*_frames_of(usual), *_frames_of(stopped, "stopped", 1), *_frames_of(young, "young", 2)]
    flagged = {(r.hmis_code, r.day, r.kind) for r in ins.facility_volume_anomalies(spark, _write_dump(spark, rows)).collect()}
    assert flagged == {
        ("100001", dt.date(2026, 1, 21), "spike"), ("100001", dt.date(2026, 1, 31), "drop"), ("young", dt.date(2026, 2, 8), "spike"),
        ("stopped", dt.date(2026, 2, 8), "drop"), ("stopped", dt.date(2026, 2, 9), "drop"),
    }


def _auc(rows):
    """How often a refused prescription scores higher than an accepted one."""
    scores = np.array([r.score for r in rows])
    refused = np.array([r.label == 1 for r in rows])
    above = scores[refused][:, None] - scores[~refused]
    return ((above > 0) + 0.5 * (above == 0)).mean()


def test_rejection_model_finds_a_planted_pattern(spark):
    """Made-up traffic in which a pharmacy refuses one drug, and nothing else."""
    at, frames = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc), []
    for i in range(600):
        name = f"00000000-0000-0000-0000-{i:012d}"
        drugs = [{"drugCode": f"D{(i * 7 + k) % 12}", "quantity": 30} for k in range(2)]
        sent = {"msh": {"timestamp": "2026-01-01 10:00:00", "messageId": name}, "prescriptionUuid": name, "prescription": {"prescriptionDrugs": drugs}}
        answer = {"msh": {"timestamp": "2026-01-01 10:00:00", "messageId": f"ack-{i}"}, "refMessageId": name,
                  "ackCode": "AR" if "D3" in {d["drugCode"] for d in drugs} else "AA"}
        frames += [(json.dumps(sent), "prescriptions", 0, i, at), (json.dumps(answer), "prescriptions-ack", 0, i, at)]
    scored = ins.ack_rejection_model(spark, _write_dump(spark, frames), messages=dp.PRESCRIPTIONS, acks=dp.PRESCRIPTION_ACKS).collect()
    assert len(scored) > 60 and {r.label for r in scored} == {0.0, 1.0} and _auc(scored) > 0.99


def test_rejection_model_predicts_held_out_refusals(spark, data_dir):
    scored = ins.ack_rejection_model(spark, f"{data_dir}/sf0.1").collect()
    assert len(scored) > 1000 and _auc(scored) > 0.65
