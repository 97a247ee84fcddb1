"""Session settings the jobs depend on, and where they may write working state."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Message bodies may repeat a key (a sender bug); the last occurrence is the real
# value.  Without this setting the JSON parser rejects such bodies outright.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# A batch saves what it changed in the state, not a copy of every partition's store; a count that costs a look-up
# for each row is left out, the stores of an executor share one limited memory, and none reserves disk ahead of
# what it writes, which for many small stores is most of the disk they take.
STATE_CONFS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs before its plan is built."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    # Streams over dumps remember the position of every frame; this keeps them on disk instead of in memory.
    spark.conf.set(STATE_STORE_CONF, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for name, value in STATE_CONFS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Run a block with other session settings, and put the caller's back afterwards."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  On a cluster it must be set (a folder
    every executor can reach); only a local-mode session without one gets a
    fresh temporary folder, which is then recorded as its checkpoint dir.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="rxstream-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def zip_library(folder: str) -> str:
    """This library as a zip file in ``folder``, as ``spark-submit --py-files`` takes it."""
    package = Path(__file__).parent
    path = f"{folder}/rxstream.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    return path


def send_library(spark: SparkSession) -> None:
    """Send this library to all workers of a session, where it need not be installed then."""
    spark.sparkContext.addPyFile(zip_library(tempfile.mkdtemp(prefix="rxstream-")))


def working_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back with its size known."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
