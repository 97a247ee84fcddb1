"""The message frame: one row per record read from a topic.

Every job reads the same five columns, whether the records come live from a
broker or from a dump of one:

    value STRING, topic STRING, partition INT, offset BIGINT, arrival_ts TIMESTAMP

``(topic, partition, offset)`` names one record.  A dump may hold the same
record more than once (overlapping exports); such copies are equal in every
column and count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)
FRAME_COLUMNS = [f.name for f in FRAME_SCHEMA.fields]
FRAME_KEY = ["topic", "partition", "offset"]

# Repeated positions that may be sent to every task, at about 100 bytes each.
LISTED_POSITIONS = 500_000


def check_frame_schema(schema: T.StructType) -> None:
    """Raise ``ValueError`` unless ``schema`` has exactly the frame's columns and types."""
    got = [(f.name, f.dataType) for f in schema.fields]
    want = [(f.name, f.dataType) for f in FRAME_SCHEMA.fields]
    if sorted(got, key=lambda c: c[0]) != sorted(want, key=lambda c: c[0]):
        raise ValueError(f"not a message frame: expected {FRAME_SCHEMA.simpleString()}, got {schema.simpleString()}")


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump of one or more topics (Parquet) as message frames.

    The file schema is checked against the frame schema first; nothing is
    inferred or coerced.  Copies are kept: use :func:`distinct_frames`.
    """
    check_frame_schema(spark.read.parquet(path).schema)
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per record.

    Few records of a dump have copies, so these are counted first, from the
    position columns alone.  A list of at most ``LISTED_POSITIONS`` repeated
    positions goes to every task, and only their frames are shuffled; beyond that
    all frames are, once.
    """
    counted = frames.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = counted.where("_copies > 1").drop("_copies")
    if repeated.count() > LISTED_POSITIONS:
        return frames.dropDuplicates(FRAME_KEY)
    once = frames.join(F.broadcast(repeated), FRAME_KEY, "left_anti")
    folded = frames.join(F.broadcast(repeated), FRAME_KEY, "left_semi").dropDuplicates(FRAME_KEY)
    return once.unionByName(folded).select(*frames.columns)


def topic_options(topic: str, options: Mapping[str, str]) -> dict[str, str]:
    """The reader's options for subscribing to ``topic``, from the earliest offset unless the caller names another start."""
    if not options.get("kafka.bootstrap.servers"):
        raise ValueError("kafka.bootstrap.servers must name the brokers to read from")
    if chosen := {"subscribe", "subscribePattern", "assign"} & options.keys():
        raise ValueError(f"the topic is {topic!r}; leave out {', '.join(sorted(chosen))}")
    return {"startingOffsets": "earliest", **options, "subscribe": topic}


def read_topic_stream(spark: SparkSession, topic: str, options: Mapping[str, str]) -> DataFrame:
    """Subscribe to one topic of a broker as a stream of message frames.

    ``options`` carries the caller's connection settings (``kafka.bootstrap.servers``,
    ``kafka.security.protocol``, ``kafka.sasl.*``, ``maxOffsetsPerTrigger`` ...);
    none are built in.  A job with no stored position starts from the earliest offset.
    Record keys and headers are not used.
    """
    raw = spark.readStream.format("kafka").options(**topic_options(topic, options)).load()
    return raw.select(
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("arrival_ts"),
    )
