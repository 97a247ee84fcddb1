"""Shared fixtures: a small local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rxstream.session import prepare_session
from rxstream.sources.frames import FRAME_SCHEMA


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rxstream-tests-")
    session = (
        SparkSession.builder.master("local[2]")
        .appName("rxstream-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


ARRIVAL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def make_frames(spark, rows):
    """Message frames from ``(value, topic, partition, offset[, arrival seconds])`` tuples."""
    out = []
    for r in rows:
        value, topic, partition, offset = r[:4]
        seconds = r[4] if len(r) > 4 else offset
        out.append((value, topic, partition, offset, ARRIVAL + dt.timedelta(seconds=seconds)))
    return spark.createDataFrame(out, FRAME_SCHEMA)
