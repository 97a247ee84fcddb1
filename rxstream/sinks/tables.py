"""Where rows go: upserted and appended tables, topic folders, databases and broker topics.

A file table is a folder with one sub-folder for each batch that was written to it.  An
appended table is all of its rows.  An upserted table is, for each key, the row of the last
batch that holds it, so a batch writes its own rows only, however large the table is.
``compact_table`` copies the current rows to a new table, which readers then get through
faster.

Batches are named, so a batch that comes again adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstream.session import session_settings

BATCH_COLUMN = "batch"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LEAST_PARTITION_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of one small text file on any file system that Spark reads."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def written_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches written to the table at ``root``, in the order of their names."""
    fs, p = _fs(spark, root)
    found = fs.globStatus(_fs(spark, f"{root}/{BATCH_COLUMN}=*/_SUCCESS")[1]) if fs.exists(p) else []
    return sorted(status.getPath().getParent().getName().removeprefix(f"{BATCH_COLUMN}=") for status in found)


def upsert_table(rows: DataFrame, root: str, source: str, batch_id: int = 0) -> None:
    """Write batch ``batch_id`` of ``source`` to the upserted table at ``root``.

    ``rows`` must hold at most one row per key (see ``latest_per_key``).  Every column of
    an earlier row is replaced, NULLs included; other rows stay; nothing is deleted.  A
    batch that the table holds already is skipped.  Batches of a source follow each other
    by their numbers, and those of a new source follow all that are there; a table takes
    one writer at a time.
    """
    names = written_batches(rows.sparkSession, root)
    turns = {name.split(".")[2]: int(name.split(".")[0]) for name in names}
    turn = turns.get(source, max(turns.values(), default=-1) + 1)
    name = f"{turn:06d}.{batch_id:012d}.{source}"
    if name not in names:
        append_batch(rows, root, name)


def read_table(spark: SparkSession, root: str, schema: str, key: Sequence[str]) -> DataFrame:
    """The current rows of an upserted table: for each ``key`` the one of the last batch (an empty frame of ``schema`` if there is none).

    A batch holds one row per key at most, so the rows of a single batch, as after a backfill or ``compact_table``, are read as they are.
    """
    names = written_batches(spark, root)
    if not names:
        return spark.createDataFrame([], schema)
    if len(names) == 1:
        return spark.read.schema(schema).parquet(f"{root}/{BATCH_COLUMN}={names[0]}")
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} string").parquet(root)
    values = [c for c in rows.columns if c not in (*key, BATCH_COLUMN)]
    last = rows.groupBy(*key).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("last"))
    return last.select(*key, "last.*").select(*[c for c in rows.columns if c != BATCH_COLUMN])


def compact_table(spark: SparkSession, root: str, target: str, schema: str, key: Sequence[str]) -> None:
    """Write the current rows of an upserted table as the first batch of a new one at ``target``, for its jobs to go on with."""
    upsert_table(read_table(spark, root, schema, key), target, "compacted")


def merge_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """``old`` with every row whose key occurs in ``new`` replaced by the new row."""
    cols = new.columns
    kept = old.select(*cols).join(new.select(*key), list(key), "left_anti").select(*cols)
    return kept.unionByName(new.select(*cols))


def append_batch(rows: DataFrame, root: str, batch: str) -> None:
    """Append one batch to the table at ``root``; a retried batch replaces its own earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={batch}")


def read_appended(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches appended to ``root`` (an empty frame of ``schema`` if none)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    cols = [c.split()[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(root).select(*cols)


def topic_folder_batch(routed: DataFrame, root: str, batch: str | None = None) -> None:
    """Write routed payloads as Parquet, one folder per topic (``<root>/topic=<name>/``).

    Rows are gathered by topic first, so that a topic has few files; Spark
    splits the busiest topics over several tasks.  Bodies are stored as strings,
    so they read back byte for byte.  Only the topics present in ``routed`` are
    (re)written; with ``batch`` each batch gets its own sub-folder, so a
    replayed batch replaces its own files.  A new ``root`` has nothing to replace,
    so there Spark is spared moving every topic's folder on its own.
    """
    out = routed.select("topic", "value").hint("rebalance", F.col("topic"))
    parts = ["topic"]
    if batch is not None:
        out = out.withColumn(BATCH_COLUMN, F.lit(batch))
        parts.append(BATCH_COLUMN)
    fs, p = _fs(routed.sparkSession, root)
    writer = out.write.partitionBy(*parts)
    if fs.exists(p):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    # Small payloads too are shared out over all cores, as most of the work is making folders and files.
    with session_settings(routed.sparkSession, {LEAST_PARTITION_CONF: "1k"}):
        writer.parquet(root)


def read_topic_folders(spark: SparkSession, root: str) -> DataFrame:
    """``topic, value`` of every payload written under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], "topic string, value string")
    # By default Spark lists every folder in a task of its own, which takes longer than listing it.
    tasks = min(int(spark.conf.get(LISTING_TASKS_CONF)), 4 * spark.sparkContext.defaultParallelism)
    with session_settings(spark, {LISTING_TASKS_CONF: tasks}):
        return spark.read.schema("value string, topic string").parquet(root).select("topic", "value")


def database_options(url: str, properties: Mapping[str, str], batch_size: int) -> dict[str, str]:
    """The writer's options: the caller's ``properties`` (credentials, driver) and batches of ``batch_size`` rows.

    PostgreSQL takes text for a UUID column only if the text is sent without a type.
    """
    if not url.startswith("jdbc:"):
        raise ValueError(f"a database address starts with jdbc:, not {url.split(':')[0]!r}")
    if batch_size < 1:
        raise ValueError("a batch holds one row at least")
    untyped = {"stringtype": "unspecified"} if url.startswith("jdbc:postgresql:") else {}
    return {**untyped, **properties, "batchsize": str(batch_size)}


def append_jdbc(rows: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 1000) -> None:
    """Append rows to a database table with batched inserts."""
    rows.write.jdbc(url, table, mode="append", properties=database_options(url, properties, batch_size))


def merge_statement(table: str, incoming: str, columns: Sequence[str], key: str) -> str:
    """SQL that upserts the rows of table ``incoming`` into ``table`` on its unique column ``key``."""
    names = ", ".join(f'"{c}"' for c in columns)
    changes = ", ".join(f'"{c}" = excluded."{c}"' for c in columns if c != key)
    return f'INSERT INTO {table} ({names}) SELECT {names} FROM {incoming} WHERE true ON CONFLICT ("{key}") DO UPDATE SET {changes}'


def upsert_jdbc(rows: DataFrame, url: str, table: str, key: str, properties: Mapping[str, str], batch_size: int = 1000) -> None:
    """Upsert rows into a database table: a parallel load of ``<table>_incoming``, then one set-based merge."""
    incoming = f"{table}_incoming"
    rows.write.jdbc(url, incoming, mode="overwrite", properties=database_options(url, properties, batch_size))
    jvm = rows.sparkSession.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.createStatement().executeUpdate(merge_statement(table, incoming, rows.columns, key))
    finally:
        connection.close()


def producer_options(options: Mapping[str, str]) -> dict[str, str]:
    """The writer's options: by default all replicas confirm a payload, and sending is tried three times more."""
    if not options.get("kafka.bootstrap.servers"):
        raise ValueError("kafka.bootstrap.servers must name the brokers to write to")
    if "topic" in options:
        raise ValueError("each payload names its own topic; an option would send all to one")
    return {"kafka.acks": "all", "kafka.retries": "3", **options}


def write_topics(routed: DataFrame, options: Mapping[str, str]) -> None:
    """Send each payload, unkeyed, to the broker topic its row names; delivery is at least once."""
    routed.select("topic", "value").write.format("kafka").options(**producer_options(options)).save()
