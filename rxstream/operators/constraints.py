"""Table constraints checked before writing, instead of leaving them to the database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstream.plans.tables import TableSpec

VIOLATION_COLUMNS = ("column_name", "reason", "length")


def check_constraints(rows: DataFrame, table: TableSpec, keep: list[str]) -> DataFrame:
    """One row per (row, column) that ``table`` would refuse.

    ``reason`` is ``null_not_allowed`` or ``value_too_long``; ``length`` is the
    character count, NULL for a NULL value.  ``keep`` names the identifying
    columns of ``rows`` carried to the output.  A narrow operation: the checks
    are one array per row, exploded in place.
    """
    checks = []
    for col_name in table.not_null:
        checks.append(
            F.when(
                F.col(col_name).isNull(),
                F.struct(F.lit(col_name).alias("column_name"), F.lit("null_not_allowed").alias("reason"),
                         F.lit(None).cast("int").alias("length")),
            )
        )
    for col_name, limit in table.max_length.items():
        n = F.length(F.col(col_name))
        checks.append(
            F.when(
                n > limit,
                F.struct(F.lit(col_name).alias("column_name"), F.lit("value_too_long").alias("reason"),
                         n.cast("int").alias("length")),
            )
        )
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return rows.select(*keep, F.inline(found))
