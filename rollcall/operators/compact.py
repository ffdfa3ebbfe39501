"""Activity history with one integer per user instead of arrays.

It answers who was active, how often and how steadily, but holds no counts.
Every build is a single aggregation of eight-byte values that shrinks before
the shuffle, so neither hot users nor repeated events are moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import masks
from rollcall.operators.events import usable_events
from rollcall.spec import DEFAULT_SPEC, ActivitySpec


def activity_masks(events: DataFrame, ds: dt.date, start: dt.date | None = None,
                   spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """``(key, active_mask, snapshot_date)`` on ``ds`` for every user seen in ``[start, ds]``.

    Users idle for the whole history horizon have the mask 0.
    """
    ago = F.date_diff(F.lit(ds), spec.event_date)
    bit = F.when(ago < spec.retention, masks.day_bit(ago)).otherwise(F.lit(0).cast("long"))
    return usable_events(events, spec, start, ds).groupBy(spec.key).agg(
        F.bit_or(bit).alias("active_mask")).withColumn(spec.snapshot_date, F.lit(ds))


def advance_masks(previous: DataFrame, events: DataFrame, ds: dt.date, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Masks of ``ds`` from those of the day before and the events of ``ds`` alone.

    Rows of ``previous`` with another date than the day before take no part.
    """
    yesterday = previous.where(F.col(spec.snapshot_date) == F.lit(ds - dt.timedelta(days=1))).select(
        spec.key, masks.next_day(F.col("active_mask"), spec.retention).alias("active_mask"))
    today = usable_events(events, spec, ds, ds).select(spec.key, F.lit(1).cast("long").alias("active_mask"))
    return yesterday.union(today).groupBy(spec.key).agg(F.bit_or("active_mask").alias("active_mask")).withColumn(
        spec.snapshot_date, F.lit(ds))


def masks_of_history(history: DataFrame, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """The masks of stored history rows, to go on from without their events."""
    return history.select(spec.key, masks.from_array(F.col(spec.activity_array)).alias("active_mask"), spec.snapshot_date)


def activity_patterns(table: DataFrame, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Flags, active days, streaks and days since the last activity of each mask."""
    mask = F.col("active_mask")
    flags = [(masks.active_days(mask, days) > 0).cast("int").alias(name) for name, days in spec.flag_windows]
    return table.select(
        spec.key, spec.snapshot_date, *flags, masks.active_days(mask, spec.retention).alias("active_days"),
        masks.current_streak(mask).alias("current_streak"),
        masks.longest_streak(mask, spec.retention).alias("longest_streak"),
        masks.days_since_active(mask).alias("days_since_active"))
