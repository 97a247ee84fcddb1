"""What the broker and database ends are told, checked without a broker or a database."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from rxstream.sinks import tables
from rxstream.sources import frames

# Made up for the test.
BROKERS = {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092", "kafka.security.protocol": "SASL_SSL"}
LOGIN = {"user": "loader", "password": "not a real one", "driver": "org.postgresql.Driver"}


def test_a_topic_is_read_from_its_start_unless_told_otherwise():
    assert frames.topic_options("prescriptions", BROKERS) == {**BROKERS, "subscribe": "prescriptions", "startingOffsets": "earliest"}
    assert frames.topic_options("prescriptions", {**BROKERS, "startingOffsets": "latest"})["startingOffsets"] == "latest"


@pytest.mark.parametrize("options, message", [
    ({}, "bootstrap.servers"), ({**BROKERS, "subscribe": "other"}, "leave out subscribe"), ({**BROKERS, "assign": "{}"}, "leave out assign"),
])
def test_a_reader_without_brokers_or_with_another_topic_is_refused(options, message):
    with pytest.raises(ValueError, match=message):
        frames.topic_options("prescriptions", options)


def test_payloads_are_confirmed_by_all_replicas():
    assert tables.producer_options(BROKERS) == {**BROKERS, "kafka.acks": "all", "kafka.retries": "3"}
    assert tables.producer_options({**BROKERS, "kafka.retries": "9"})["kafka.retries"] == "9"


@pytest.mark.parametrize("options, message", [({}, "bootstrap.servers"), ({**BROKERS, "topic": "one"}, "names its own topic")])
def test_a_writer_without_brokers_or_with_one_topic_is_refused(options, message):
    with pytest.raises(ValueError, match=message):
        tables.producer_options(options)


@pytest.fixture
def written(monkeypatch):
    """What writers were asked to do instead of doing it."""
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None: calls.append((url, table, mode, properties)))
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: calls.append(name) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: calls.append(options) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: calls.append("saved"))
    return calls


def test_rows_are_appended_in_batches(spark, written):
    rows = spark.range(1)
    tables.append_jdbc(rows, "jdbc:postgresql://db/pharmacy", "prescription_new", LOGIN)
    tables.append_jdbc(rows, "jdbc:other://db", "dispensation", LOGIN, batch_size=500)
    assert written == [
        ("jdbc:postgresql://db/pharmacy", "prescription_new", "append", {**LOGIN, "batchsize": "1000", "stringtype": "unspecified"}),
        ("jdbc:other://db", "dispensation", "append", {**LOGIN, "batchsize": "500"}),
    ]
    with pytest.raises(ValueError, match="starts with jdbc:"):
        tables.append_jdbc(rows, "postgresql://db", "dispensation", LOGIN)
    with pytest.raises(ValueError, match="one row at least"):
        tables.append_jdbc(rows, "jdbc:other://db", "dispensation", LOGIN, batch_size=0)


def test_topic_rows_are_sent_by_the_broker_writer(spark, written):
    tables.write_topics(spark.createDataFrame([("100007", "h-100007_m-PR", "{}")], "hmis_code string, topic string, value string"), BROKERS)
    assert written == ["kafka", tables.producer_options(BROKERS), "saved"]
