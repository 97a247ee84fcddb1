"""What stood before each row of a long sequence, without sorting the sequence in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(rows: DataFrame, keys: Sequence[str], period: str, order: str, value: Column, name: str, peers: bool = False) -> DataFrame:
    """Add as ``name`` the last non-null ``value`` in the rows of the same ``keys`` that come earlier by ``order``.

    With ``peers``, rows of the same ``order`` count too, of which the greatest value is
    taken; without it ``order`` must tell the rows of a key apart.  ``period``, a column
    that never falls as ``order`` grows, divides the sequence of a key: rows are ordered
    within a period, and periods by their last values, so the rows of a frequent key
    are spread over as many tasks as it has periods.
    """
    rows = rows.withColumn("_placed", F.when(value.isNotNull(), F.struct(F.col(order).alias("at"), value.alias("value"))))
    within = Window.partitionBy(*keys, period).orderBy(order)
    frame = within.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers else within.rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy(*keys, period).agg(F.max("_placed").alias("_highest"))
    earlier = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    before = periods.select(*keys, period, F.max("_highest").over(earlier).alias("_before")).where("_before IS NOT NULL")
    found = rows.withColumn("_within", F.max("_placed").over(frame)).join(before, [*keys, period], "left")
    return found.withColumn(name, F.coalesce("_within", "_before")["value"]).drop("_placed", "_within", "_before")
