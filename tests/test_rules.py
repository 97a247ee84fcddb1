"""Reading rules for text, nullable text, integers, sizes, times, UUIDs and topic names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxstream.functions import canonical_uuid, is_legal_topic, parse_header_time
from rxstream.operators.decode import decode_messages
from rxstream.operators.fields import read_fields

from conftest import make_frames

# (JSON value of field "x", text, nullable text, integer, size)
FIELD_CASES = [
    (None, "", None, 0, 0),
    ("null", "null", None, 0, 0),
    ('""', "", "", 0, 0),
    ('"abc"', "abc", "abc", 0, 0),
    ("30", "30", "30", 30, 0),
    ('" 30 "', " 30 ", " 30 ", 30, 0),
    ("30.9", "30.9", "30.9", 30, 0),
    ('"30.9"', "30.9", "30.9", 30, 0),
    ("1.0", "1.0", "1.0", 1, 0),
    ("true", "true", "true", 1, 0),
    ("false", "false", "false", 0, 0),
    ("[1,null,{}]", "", "", 0, 3),
    ('{"x":1,"y":2}', "", "", 0, 2),
    ('"[1,2]"', "[1,2]", "[1,2]", 0, 0),
    ("-30", "-30", "-30", -30, 0),
    ("99999999999", "99999999999", "99999999999", 0, 0),
    ('"abc def"', "abc def", "abc def", 0, 0),
]


def test_field_rules(spark):
    rows = []
    for i, (json_value, *_rest) in enumerate(FIELD_CASES):
        body = "{}" if json_value is None else '{"x": %s}' % json_value
        rows.append((body, "t", 0, i))
    decoded = decode_messages(make_frames(spark, rows))
    got = read_fields(
        decoded,
        {"text": ("$.x", "text"), "ntext": ("$.x", "nullable_text"), "int": ("$.x", "int"), "size": ("$.x", "size")},
    ).orderBy("offset").collect()
    for case, row in zip(FIELD_CASES, got):
        assert (row.text, row.ntext, row["int"], row["size"]) == tuple(case[1:]), case


def test_whole_numbers_of_any_length_keep_their_digits(spark):
    """Also where the same digits stand in a text, another field has a longer number, or the key is repeated."""
    long, longer = "12345678901234567890123456789012345678901234", "-" + "98765" * 20
    bodies = [
        '{"x": %s, "y": {"x": %s}, "z": "\\"x\\": 7"}' % (long, longer), '{"x":%s}' % longer, '{"x": 1, "x": %s }' % long, '{"x": 1e40}', '{"x": "%s"}' % long,
        '{"x": %s}' % ("9" * 38), '{"x": %s.5}' % long,
    ]
    decoded = decode_messages(make_frames(spark, [(b, "t", 0, i) for i, b in enumerate(bodies)]))
    got = read_fields(decoded, {"text": ("$.x", "text"), "ntext": ("$.x", "nullable_text"), "int": ("$.x", "int")}).orderBy("offset").collect()
    assert [r.text for r in got] == [long, longer, long, "1.0E40", long, "9" * 38, "1.2345678901234568E43"]
    assert all(r.ntext == r.text and r["int"] == 0 for r in got)


def test_duplicate_keys_take_the_last(spark):
    decoded = decode_messages(make_frames(spark, [('{"msh": {"messageId": "a", "messageId": "b"}}', "t", 0, 0)]))
    assert read_fields(decoded, {"id": ("$.msh.messageId", "text")}).first().id == "b"


BODY_CASES = [
    ('{"a":1}', "object"),
    ("42", "number"),
    ("null", "null"),
    ("[]", "array"),
    ('"s"', "string"),
    ("true", "boolean"),
    ("", "object"),
    ("  \t", "object"),
    (None, None),
    ("{'a':1}", None),
    ('{"a":1', None),
    ('{"a":1} xyz', None),
    ('{"a":1}}', None),
    ("[1]]", None),
    ("[1]] ", None),
    ('{"a":1},{"b":2}', None),
    ('{"a":1}] xyz', None),
    ("1] [2", None),
    ('{"msh":{"hmisCode":"1"}}] trailing', None),
    ('1, "x"', None),
    ('"a string with \\"quotes\\", and ]"', "string"),
    ("[1] ", "array"),
    (' {"a":1}\n', "object"),
]


def test_body_kinds(spark):
    frames = make_frames(spark, [(v, "t", 0, i) for i, (v, _) in enumerate(BODY_CASES)])
    got = decode_messages(frames).orderBy("offset").select("kind", "parsed").collect()
    for (value, kind), row in zip(BODY_CASES, got):
        assert row.kind == kind, value
        assert row.parsed == (kind is not None)


TIME_CASES = [
    ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10)),
    ("2023-02-30 10:00:00", dt.datetime(2023, 2, 28, 10)),
    ("2024-02-30 10:00:00", dt.datetime(2024, 2, 29, 10)),
    ("2024-04-31 10:00:00", dt.datetime(2024, 4, 30, 10)),
    ("2024-03-01 24:00:00", dt.datetime(2024, 3, 2, 0)),
    ("2024-12-31 24:00:00", dt.datetime(2025, 1, 1, 0)),
    ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
    ("2024-01-32 10:00:00", None),
    ("2024-03-01 23:59:60", None),
    ("2024-3-1 10:00:00", None),
    ("2024-03-01T10:00:00", None),
    ("2024-03-01 10:00:00.1", None),
    (" 2024-03-01 10:00:00", None),
    ("2024-03-01 10:00:00\n", None),
    ("0000-03-01 10:00:00", None),
    ("1709280000", None),
    ("", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_header_times_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        got = df.select(parse_header_time(F.col("t")).alias("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.ts for r in got] == [want for _, want in TIME_CASES]


def test_header_times_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        got = df.select(parse_header_time(F.col("t")).alias("ts")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [r.ts for r in got] == [want for _, want in TIME_CASES]


UUID_CASES = [
    ("ABCDEF01-2345-6789-ABCD-EF0123456789", "abcdef01-2345-6789-abcd-ef0123456789"),
    ("1-2-3-4-5", "00000001-0002-0003-0004-000000000005"),
    ("not-a-uuid", None),
    (" ", None),
    ("{abcdef01-2345-6789-abcd-ef0123456789}", None),
    ("abcdef0123456789abcdef0123456789", None),
    ("abcdef012-2345-6789-abcd-ef0123456789", None),
    (None, None),
]


def test_uuid_rule(spark):
    df = spark.createDataFrame([(u,) for u, _ in UUID_CASES], "u string")
    got = [r.c for r in df.select(canonical_uuid(F.col("u")).alias("c")).collect()]
    assert got == [want for _, want in UUID_CASES]


def test_topic_names(spark):
    names = ["h-906785_m-PR", "h-_m-PR", "h-null_m-PR", "h- 12_m-PR", "h-a/b_m-PR", "h-#1_m-PR", "h-" + "9" * 250 + "_m-PR"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.ok for r in df.select(is_legal_topic(F.col("n")).alias("ok")).collect()]
    assert got == [True, True, True, False, False, False, False]
