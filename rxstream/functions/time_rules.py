"""Header time parsing.

Message headers carry the sender's clock as ``yyyy-MM-dd HH:mm:ss`` with no
zone.  Only that exact shape is accepted -- no trimming, no ``T``, no
fractions, no unpadded fields.  Two lenient corners of the accepted shape are
kept: a day the month lacks (29-31) clamps to the month's last day, and
``24:00:00`` means the next midnight.  The result is ``TIMESTAMP_NTZ``, so the
session time zone never shifts it and no daylight-saving gap applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted header time shape: year 0001-9999, month 01-12, day 01-31,
# time 00:00:00-23:59:59 or exactly 24:00:00.
HEADER_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) "
    r"(([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)\z"
)


def parse_header_time(text: Column) -> Column:
    """Parse header time text to ``TIMESTAMP_NTZ``; NULL when the text does not match."""
    first_of_month = F.concat(F.substring(text, 1, 8), F.lit("01")).try_cast("date")
    day_of_month = F.substring(text, 9, 2).try_cast("int")
    day = F.least(F.date_add(first_of_month, day_of_month - 1), F.last_day(first_of_month))
    clock = F.substring(text, 12, 8)
    at_clock = F.concat(day.cast("string"), F.lit(" "), clock).try_cast("timestamp_ntz")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    return F.when(
        text.rlike(HEADER_TIME_PATTERN), F.when(clock == "24:00:00", next_midnight).otherwise(at_clock)
    )


def is_missing_text(text: Column) -> Column:
    """True for a field that is absent, JSON null (NULL here) or the empty string."""
    return text.isNull() | (text == "")
