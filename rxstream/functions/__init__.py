"""Column expressions shared by the operators: JSON reading, times, ids, topics."""

from rxstream.functions.json_rules import (
    as_int,
    as_nullable_text,
    as_size,
    as_text,
    body_kind,
    field,
    is_blank,
)
from rxstream.functions.time_rules import HEADER_TIME_PATTERN, is_missing_text, parse_header_time
from rxstream.functions.topic_rules import facility_topic, is_legal_topic
from rxstream.functions.uuid_rules import UUID_PATTERN, canonical_uuid, is_uuid

__all__ = [
    "HEADER_TIME_PATTERN",
    "UUID_PATTERN",
    "as_int",
    "as_nullable_text",
    "as_size",
    "as_text",
    "body_kind",
    "canonical_uuid",
    "facility_topic",
    "field",
    "is_blank",
    "is_legal_topic",
    "is_missing_text",
    "is_uuid",
    "parse_header_time",
]
