"""Facility topic names.

Routers send each payload to ``h-<hmisCode>_m-PR``.  The code is used as
received (not trimmed), so a code that cannot appear in a topic name makes the
whole name illegal.  Legal names are 1 to 249 characters from ``A-Z``,
``a-z``, ``0-9``, ``.``, ``_`` and ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_PREFIX = "h-"
TOPIC_SUFFIX = "_m-PR"
# Characters and length a topic name may have.
LEGAL_TOPIC_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"


def facility_topic(hmis_code: Column) -> Column:
    """The topic a facility's payloads go to."""
    return F.concat(F.lit(TOPIC_PREFIX), hmis_code, F.lit(TOPIC_SUFFIX))


def is_legal_topic(topic: Column) -> Column:
    """True when ``topic`` can name a topic."""
    return F.coalesce(topic.rlike(LEGAL_TOPIC_PATTERN), F.lit(False))
