"""Pharmacy message streams on Spark.

Loads prescription, dispensation and acknowledgement messages (JSON) into
typed tables, keeps keyed tables current, reports unusable messages, and
routes untouched payloads to one topic per health facility.  The same
DataFrame code runs as a batch backfill and as a Structured Streaming job.
"""

__version__ = "0.1.0"
