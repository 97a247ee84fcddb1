"""Copies of records: counted once, with their bodies shuffled at most once."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from rxstream.sources import frames

from conftest import make_frames


def body_shuffles(df) -> int:
    """How many shuffles of the plan carry more than a position and a count."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    carried = re.findall(r"\(\d+\) Exchange\s*\nInput \[(\d+)\]", plan)
    assert carried
    return sum(int(columns) > 4 for columns in carried)


@pytest.mark.parametrize("listed", [500_000, 1])
def test_copies_count_once(spark, monkeypatch, tmp_path, listed):
    """Whether the repeated positions are listed or too many for that, and with broadcasts left to the library."""
    monkeypatch.setattr(frames, "LISTED_POSITIONS", listed)
    # Made up for the test.
    rows = [(f"body {p} {o}", "t", p, o) for p in range(3) for o in range(50)]
    make_frames(spark, rows + rows[:20] + rows[:5]).write.parquet(f"{tmp_path}/dump")
    dump = frames.read_frames(spark, f"{tmp_path}/dump")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = frames.distinct_frames(dump)
        assert body_shuffles(got) == 1
        assert Counter(r.value for r in got.collect()) == Counter(r[0] for r in rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
