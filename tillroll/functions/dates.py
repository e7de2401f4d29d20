"""Date and time expressions that do not depend on the session time zone.

Timestamps are instants; their calendar date and hour are taken in UTC by
arithmetic on epoch seconds, so a session set to another zone gives the same
dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    days = F.floor(F.unix_seconds(_col(c)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(c) -> Column:
    """UTC hour of day (0 to 23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(_col(c)), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
