"""UUID validation and canonical form.

An id is accepted as five hex groups of 1-8, 1-4, 1-4, 1-4 and 1-12 digits in
either case.  Its canonical form zero-pads the groups to 8-4-4-4-12 and is
lower case, so ``1-2-3-4-5`` becomes ``00000001-0002-0003-0004-000000000005``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted UUID text: five dash-separated hex groups of up to 8-4-4-4-12 digits.
UUID_PATTERN = r"(?i)\A[0-9a-f]{1,8}(-[0-9a-f]{1,4}){3}-[0-9a-f]{1,12}\z"
_GROUP_WIDTHS = (8, 4, 4, 4, 12)


def is_uuid(text: Column) -> Column:
    """True when the text is an acceptable UUID."""
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(text: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 form of a UUID text; NULL when it is not one."""
    groups = [
        F.lpad(F.split_part(text, F.lit("-"), F.lit(i + 1)), width, "0")
        for i, width in enumerate(_GROUP_WIDTHS)
    ]
    return F.when(is_uuid(text), F.lower(F.concat_ws("-", *groups)))
