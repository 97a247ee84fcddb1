"""The keyed dispensation table over time: applying dumps to an existing table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxstream.operators.sequences import with_last_before
from rxstream.plans import dumps as dp
from rxstream.plans import loaders as ld
from rxstream.plans.reports import utc_day
from rxstream.plans.tables import DISPENSATION, ROUTED_COLUMNS
from rxstream.session import checkpoint_root
from rxstream.sinks.tables import merge_rows, read_topic_folders, topic_folder_batch


def merge_dispensations_into_state(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The dispensation table after applying the dispensation dump to the stored table.

    Ids the dump loads replace the stored row in every column; other stored
    rows stay; nothing is deleted.  Applying the same dump twice gives the
    same table.
    """
    state = DISPENSATION.select(dp.table(spark, dumps_dir, dp.DISPENSATION_STATE))
    loaded = ld.load_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)
    return merge_rows(state, loaded, [DISPENSATION.key])


def dispensation_table_changes(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The rows of the stored dispensation table that the dump adds or alters, with the names of the altered columns.

    Values are compared exactly, two nulls being equal.  Adding or replacing
    these rows in the stored table gives the table after the load.
    """
    stored = DISPENSATION.select(dp.table(spark, dumps_dir, dp.DISPENSATION_STATE)).alias("old")
    loaded = ld.load_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME).alias("new")
    both = loaded.join(stored, F.col("new.message_id") == F.col("old.message_id"), "left")
    names = [c for c in DISPENSATION.column_names if c != DISPENSATION.key]
    changed = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in names]))
    new = F.col("old.message_id").isNull()
    rows = both.select(
        F.when(new, "insert").otherwise("update").alias("change"), F.when(~new, changed).alias("changed_columns"), "new.*"
    )
    return rows.where("changed_columns IS NULL OR size(changed_columns) > 0")


def dispensation_versions(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Every state of each dispensation, with the time from which (``valid_from``) and until which (``valid_to``) it stood in the table.

    The stored table comes before all frames; its rows have no ``valid_from``, and current
    ones no ``valid_to``.  A frame that changes nothing starts no new state, and of frames
    that arrive at the same moment only the last counts.
    """
    names = [c for c in DISPENSATION.column_names if c != DISPENSATION.key]
    frames = ld.stage_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME).where("reason IS NULL")
    last = F.max(F.struct("partition", "offset", F.struct(*names).alias("row")))["row"].alias("row")
    arrived = frames.groupBy("message_id", "arrival_ts").agg(last)
    stored = DISPENSATION.select(dp.table(spark, dumps_dir, dp.DISPENSATION_STATE)).select("message_id", F.lit(None).cast("timestamp").alias("arrival_ts"), F.struct(*names).alias("row"))
    moment = F.coalesce(F.unix_micros("arrival_ts"), F.lit(-(2**62)))
    rows = stored.unionByName(arrived).withColumns({"moment": moment, "day": F.floor(moment / 86_400_000_000)})

    before = with_last_before(rows, ["message_id"], "day", "moment", F.col("row"), "earlier")
    changes = before.where(~F.col("row").eqNullSafe(F.col("earlier"))).drop("earlier")
    # Backwards in time, the change before this one is the next.
    turned = changes.withColumns({"moment": -F.col("moment"), "day": -F.col("day")})
    following = with_last_before(turned, ["message_id"], "day", "moment", F.col("arrival_ts"), "valid_to")
    return following.select("message_id", "row.*", F.col("arrival_ts").alias("valid_from"), "valid_to").select(*DISPENSATION.column_names, "valid_from", "valid_to")


def replay_dispensations_daily(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Each UTC arrival day's effect when the dump is applied one day at a time, in order.

    An id is *inserted* on the first day it appears unless the stored table
    already has it, and *updated* on every other day it appears; the table
    grows by the inserted ids.  Because each day's merge only adds or replaces
    rows, these counts follow from each id's first day, which one aggregation
    finds -- the days need not be merged one after another.
    """
    staged = ld.stage_dispensations(dp.frames(spark, dumps_dir, dp.DISPENSATIONS), dp.DUMP_RUN_TIME)
    kept = staged.where(F.col("reason").isNull())
    id_days = kept.select("message_id", utc_day(F.col("arrival_ts")).alias("day")).distinct()
    state_ids = dp.table(spark, dumps_dir, dp.DISPENSATION_STATE).select("message_id").distinct()
    first_day = id_days.groupBy("message_id").agg(F.min("day").alias("_first"))
    new_ids = first_day.join(state_ids, "message_id", "left_anti").withColumn("_new", F.lit(1))
    flagged = id_days.join(new_ids, "message_id", "left").select(
        "day", (F.col("_new").isNotNull() & (F.col("day") == F.col("_first"))).alias("_inserted")
    )
    per_day = flagged.groupBy("day").agg(
        F.count(F.when(F.col("_inserted"), 1)).alias("inserted"),
        F.count(F.when(~F.col("_inserted"), 1)).alias("updated"),
    )
    stored = state_ids.select(F.count(F.lit(1))).scalar()
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day", "inserted", "updated", (stored + F.sum("inserted").over(running)).cast("bigint").alias("table_rows")
    )


def write_facility_topic_folders(spark: SparkSession, dumps_dir: str, target: str | None = None) -> DataFrame:
    """Write both routers' output under ``target``, one folder per topic, and read it back.

    Each topic's folder is replaced as a whole, so a re-run over the same
    input leaves the contents unchanged, and no folder appears for a topic
    nothing routes to.  Without ``target`` a new folder under the session's
    checkpoint dir is used.
    """
    if target is None:
        target = f"{checkpoint_root(spark)}/facility-topics-{uuid.uuid4().hex}"
    rx = ld.route(dp.frames(spark, dumps_dir, dp.PRESCRIPTIONS))
    acks = ld.route(dp.frames(spark, dumps_dir, dp.PRESCRIPTION_ACKS))
    routed = rx.unionByName(acks).select(*ROUTED_COLUMNS)
    topic_folder_batch(routed, target)
    return read_topic_folders(spark, target)
