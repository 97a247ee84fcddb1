"""Where message frames come from: topic dumps in Parquet, or a broker."""

from rxstream.sources.frames import (
    FRAME_COLUMNS,
    FRAME_KEY,
    FRAME_SCHEMA,
    check_frame_schema,
    distinct_frames,
    read_frames,
    read_topic_stream,
)

__all__ = [
    "FRAME_COLUMNS",
    "FRAME_KEY",
    "FRAME_SCHEMA",
    "check_frame_schema",
    "distinct_frames",
    "read_frames",
    "read_topic_stream",
]
