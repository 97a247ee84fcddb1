"""Where topic dumps live in a dump folder, and how to read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rxstream.session import prepare_session
from rxstream.sources.frames import FRAME_SCHEMA, read_frames

# Dump file of each topic inside a dump folder.
PRESCRIPTIONS = "rx_msgs"
DISPENSATIONS = "disp_msgs"
PRESCRIPTION_ACKS = "rx_ack_msgs"
DISPENSATION_ACKS = "disp_ack_msgs"
PAST_PRESCRIPTIONS = "rx_past_msgs"
PAST_PRESCRIPTION_ACKS = "rx_past_ack_msgs"
DISPENSATION_STATE = "dispensation_state"
ALL_TOPICS = (PRESCRIPTIONS, DISPENSATIONS, PRESCRIPTION_ACKS, DISPENSATION_ACKS)
ACK_TOPICS = (PRESCRIPTION_ACKS, DISPENSATION_ACKS)

# Topic names as they appear in the frames' ``topic`` column.
TOPIC_OF = {
    PRESCRIPTIONS: "prescriptions",
    DISPENSATIONS: "dispensations",
    PRESCRIPTION_ACKS: "prescriptions-ack",
    DISPENSATION_ACKS: "dispensations-ack",
}

# A dump is replayed as of one fixed run time, so that replaying it again gives
# the same table: a dispensation without a usable header time gets this time.
DUMP_RUN_TIME = "2030-01-01 00:00:00"


def dump_path(dumps_dir: str, name: str) -> str:
    """Path of dump ``name`` inside ``dumps_dir``."""
    return f"{dumps_dir.rstrip('/')}/{name}.parquet"


def frames(spark: SparkSession, dumps_dir: str, *names: str) -> DataFrame:
    """Message frames of the named dumps, unioned (copies kept)."""
    prepare_session(spark)
    return reduce(DataFrame.unionByName, [read_frames(spark, dump_path(dumps_dir, name)) for name in names])


def frame_stream(spark: SparkSession, dumps_dir: str, *names: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The named dumps, each one file or a folder of part files, as one stream of message frames."""
    prepare_session(spark)
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only if a pattern names it.
    paths = [dump_path(dumps_dir, name).removesuffix("t") + "[t]" for name in names]
    return reduce(DataFrame.unionByName, [reader.parquet(path) for path in paths])


def table(spark: SparkSession, dumps_dir: str, name: str) -> DataFrame:
    """A table stored beside the dumps, such as the keyed dispensation table before a load."""
    return spark.read.parquet(dump_path(dumps_dir, name))
