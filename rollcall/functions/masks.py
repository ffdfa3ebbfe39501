"""A user's recent active days as the bits of one integer.

Bit ``i`` stands for the day ``i`` days before the snapshot's date, so a mask
holds what an activity array holds, in eight bytes.  All answers are integer
arithmetic within generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_DAYS = 62


def last_days(days: int) -> Column:
    """The bits of the last ``days`` days."""
    if not 1 <= days <= MOST_DAYS:
        raise ValueError(f"a mask holds 1..{MOST_DAYS} days, got {days}")
    return F.lit((1 << days) - 1).cast("long")


def day_bit(days_ago: Column) -> Column:
    """The bit of one day."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), days_ago.cast("int"))


def next_day(mask: Column, days: int) -> Column:
    """The mask as seen one day later, without the day that falls out of ``days``."""
    return F.shiftleft(mask, 1).bitwiseAND(last_days(days))


def active_days(mask: Column, days: int) -> Column:
    """Number of active days among the last ``days``."""
    return F.bit_count(mask.bitwiseAND(last_days(days)))


def days_since_active(mask: Column) -> Column:
    """Days since the last active one; null without any."""
    return F.when(mask != 0, F.bit_count(mask.bitwiseAND(-mask) - 1))


def current_streak(mask: Column) -> Column:
    """Active days in a row up to the snapshot's date."""
    return F.bit_count(mask.bitwiseAND(F.bitwise_not(mask + 1)))


def longest_streak(mask: Column, days: int) -> Column:
    """Most active days in a row: how often a mask can be cut down to days that follow an active one."""
    step = lambda s, _: F.struct(s["mask"].bitwiseAND(F.shiftleft(s["mask"], 1)).alias("mask"),
                                 (s["n"] + (s["mask"] != 0).cast("int")).alias("n"))
    start = F.struct(mask.alias("mask"), F.lit(0).alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(days)), start, step, lambda s: s["n"])


def from_array(activity: Column) -> Column:
    """The mask of a newest-first activity array; elements that are null or not positive are idle days."""
    bits = F.transform(activity, lambda x, i: F.when(x > 0, day_bit(i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a + b)
