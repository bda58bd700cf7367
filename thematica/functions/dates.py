"""Filing-date handling.

Upstream never parses dates: groups and "first date" use the raw string.
Where a calendar day is needed (trends, ranges, ordering by time) these
helpers read the two layouts the converters emit and reject impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
US_DAY = r"^\d{2}/\d{2}/\d{4}$"


def calendar_day(col: Column) -> Column:
    """``YYYY-MM-DD`` or ``MM/DD/YYYY`` as a date when it is a real day, else null."""
    return F.coalesce(
        F.when(col.rlike(ISO_DAY), F.try_to_date(col, "yyyy-MM-dd")),
        F.when(col.rlike(US_DAY), F.try_to_date(col, "MM/dd/yyyy")),
    )


def iso_day_prefix(col: Column) -> Column:
    """The first ten characters read as ``YYYY-MM-DD`` when a real day, else null."""
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))
