"""Time-zone independent date arithmetic.

Dates are handled as day numbers (days since 1970-01-01) so that results never
depend on the session time zone; timestamps are converted through their UTC
microsecond count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def day_number(date: Column) -> Column:
    return F.unix_date(date)


def from_day_number(days: Column) -> Column:
    return F.date_from_unix_date(days)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_after(date: Column, days: int) -> Column:
    """The instant ``date + days`` at 00:00 UTC, as a timestamp."""
    return F.timestamp_micros((F.unix_date(date).cast("long") + F.lit(days)) * F.lit(MICROS_PER_DAY))
