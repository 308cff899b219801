"""Date helpers that do not depend on the session time zone.

The market's local time is India time, a fixed +05:30 offset.  Local dates
of instants are computed from epoch seconds, so the result is the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDIA_OFFSET_MINUTES = 330


def local_date(ts: Column, offset_minutes: int = INDIA_OFFSET_MINUTES) -> Column:
    """Calendar date of instant ``ts`` at a fixed UTC offset."""
    secs = F.unix_seconds(ts) + F.lit(offset_minutes * 60)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
