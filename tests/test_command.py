"""Live jobs started from a settings file, and the library as a file for the workers."""

from __future__ import annotations

import json
import subprocess
import sys
import zipfile

import pytest

from rxstream.plans.tables import DISPENSATION, PRESCRIPTION_NEW
from rxstream.session import zip_library
from rxstream.sinks.tables import read_appended, read_table, read_topic_folders
from rxstream.streaming import command

from conftest import make_frames

# Made up for the test.
PRESCRIPTION = json.dumps({"msh": {"timestamp": "2026-01-01 10:00:00", "hmisCode": "100007"}, "prescriptionUuid": "00000000-0000-0000-0000-000000000001"})
DISPENSATION_BODY = json.dumps({"msh": {"timestamp": "2026-01-01 10:00:00", "messageId": "m-1"}})


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a job by the command over some bodies; returns the folder of its target."""
    monkeypatch.setenv("DATA", str(tmp_path))

    def started(job, *bodies, extra=""):
        make_frames(spark, [(b, "t", 0, i) for i, b in enumerate(bodies)]).write.mode("append").parquet(f"{tmp_path}/in/{job}")
        file = tmp_path / f"{job}.toml"
        file.write_text(f"""
            job = "{job}"
            checkpoint = "${{DATA}}/checkpoints/{job}"
            quarantine = "${{DATA}}/quarantine"
            {extra}
            source = {{ folder = "${{DATA}}/in/{job}" }}
            target = {{ folder = "${{DATA}}/{job}" }}
        """)
        command.main([str(file)])
        return f"{tmp_path}/{job}"

    return started


def test_jobs_run_and_resume(spark, run, tmp_path):
    folder = run("load_prescriptions", PRESCRIPTION, "not json")
    assert read_appended(spark, folder, PRESCRIPTION_NEW.ddl).count() == 1
    run("load_prescriptions", PRESCRIPTION)
    assert read_appended(spark, folder, PRESCRIPTION_NEW.ddl).count() == 2
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == ["malformed_json"]
    assert read_topic_folders(spark, run("route_prescriptions", PRESCRIPTION)).collect() == [("h-100007_m-PR", PRESCRIPTION)]
    rows = read_table(spark, run("load_dispensations", DISPENSATION_BODY, DISPENSATION_BODY), DISPENSATION.ddl, [DISPENSATION.key])
    assert [r.message_id for r in rows.collect()] == ["m-1"]


def test_a_job_can_stop_at_the_first_unusable_message(run):
    with pytest.raises(Exception, match="malformed_json"):
        run("load_prescriptions", "not json", extra='on_error = "fail"')


@pytest.mark.parametrize("change, message", [
    ({"job": "load"}, "no job 'load'"), ({"checkpoints": "x"}, "unknown settings: checkpoints"), ({"target": None}, "missing settings: target"),
    ({"on_error": "skip"}, "on_error"), ({"target": {}}, "needs a folder"), ({"source": {}}, "bootstrap.servers"), ({"checkpoint": "${NOT_SET_ANYWHERE}"}, "NOT_SET_ANYWHERE"),
])
def test_wrong_settings_are_named(spark, tmp_path, change, message):
    settings = {"job": "load_prescriptions", "checkpoint": f"{tmp_path}/c", "source": {"folder": str(tmp_path)}, "target": {"folder": f"{tmp_path}/t"}} | change
    with pytest.raises(ValueError, match=message):
        command.start(spark, {k: v for k, v in settings.items() if v is not None})


def test_the_library_runs_from_its_zip_file(tmp_path):
    path = zip_library(str(tmp_path))
    names = [n[:-3].replace("/", ".").removesuffix(".__init__") for n in zipfile.ZipFile(path).namelist()]
    assert "rxstream.streaming.command" in names
    code = f"import sys; sys.path.insert(0, {path!r}); import rxstream.streaming.command as c; assert {path!r} in c.__file__"
    subprocess.run([sys.executable, "-c", code], check=True, cwd=tmp_path)
