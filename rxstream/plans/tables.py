"""Output tables: their columns, keys and the limits the target database enforces."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEADER = (
    ("timestamp", "timestamp_ntz"),
    ("sending_application", "string"),
    ("receiving_application", "string"),
    ("message_id", "string"),
)


@dataclass(frozen=True)
class TableSpec:
    """A target table.

    ``max_length`` gives the character limit of each bounded text column and
    ``not_null`` the columns that refuse NULL.  ``key`` is the upsert key, or
    None for an append-only table.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str | None
    max_length: dict[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    def select(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto this table's columns, in order and with their types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])

    def too_long(self) -> Column:
        """True when any bounded text column exceeds its limit (characters, not bytes)."""
        checks = [F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in self.max_length.items()]
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out


# prescription_new: appended, no key; text columns up to 255 characters.
PRESCRIPTION_NEW = TableSpec(
    name="prescription_new",
    columns=_HEADER
    + (
        ("hmis_code", "string"),
        ("regimen_code", "string"),
        ("regimen_duration", "int"),
        ("prescriptions_count", "int"),
        ("prescription_uuid", "string"),
    ),
    key=None,
    max_length={
        "sending_application": 255,
        "receiving_application": 255,
        "message_id": 255,
        "hmis_code": 255,
        "regimen_code": 255,
        "prescription_uuid": 255,
    },
)

# dispensation: upserted on message_id; facility and regimen codes up to 50 characters.
DISPENSATION = TableSpec(
    name="dispensation",
    columns=_HEADER
    + (
        ("hmis_code", "string"),
        ("regimen_code", "string"),
        ("regimen_duration", "int"),
        ("dispensation_count", "int"),
    ),
    key="message_id",
    max_length={
        "sending_application": 255,
        "receiving_application": 255,
        "message_id": 255,
        "hmis_code": 50,
        "regimen_code": 50,
    },
    not_null=("timestamp", "sending_application", "receiving_application", "message_id"),
)

_ACK_COLUMNS = _HEADER + (("acknowledgement_code", "string"), ("referenced_message_id", "string"))
_ACK_LIMITS = {
    "sending_application": 255,
    "receiving_application": 255,
    "message_id": 255,
    "acknowledgement_code": 255,
    "referenced_message_id": 255,
}
_ACK_NOT_NULL = ("timestamp", "sending_application", "receiving_application", "message_id")

# prescription_ack and dispensation_ack: upserted on message_id; the time is required.
PRESCRIPTION_ACK = TableSpec("prescription_ack", _ACK_COLUMNS, "message_id", _ACK_LIMITS, _ACK_NOT_NULL)
DISPENSATION_ACK = TableSpec("dispensation_ack", _ACK_COLUMNS, "message_id", _ACK_LIMITS, _ACK_NOT_NULL)

# Routed payloads: the facility code, the topic it names and the untouched body.
ROUTED_COLUMNS = ("hmis_code", "topic", "value")
FACILITY_TOPICS = "facility_topics"

ISSUE_COLUMNS = ("topic", "partition", "offset", "reason", "value")
