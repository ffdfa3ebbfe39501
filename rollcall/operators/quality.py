"""Profiles of the raw event log: repeats, lateness and event type spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import midnight_after

EVENT_COLUMNS = ["user_id", "event_type", "event_date", "event_time", "loaded_at", "platform", "post_id"]


def duplicate_delivery_audit(events: DataFrame) -> DataFrame:
    """Per event date: rows, distinct rows (NULLs equal) and surplus copies.

    Identical rows are grouped on all columns first (partial aggregation keeps
    repeats from moving), then counted per date.
    """
    copies = events.where(F.col("event_date").isNotNull()).groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    per_day = copies.groupBy("event_date").agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return per_day.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def late_arrival_profile(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per event date: rows landing after the next midnight, after two midnights, and the largest delay."""
    rows = events.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at") >= midnight_after(F.col("event_date"), 1)).alias("late_rows"),
        F.count_if(F.col("loaded_at") >= midnight_after(F.col("event_date"), 2)).alias("very_late_rows"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def event_type_profile(events: DataFrame, counted: tuple[str, ...] = ("like", "comment", "share")) -> DataFrame:
    """Per exact event_type value (NULL as one group): rows, distinct users and how it is counted."""
    per_user = events.groupBy("event_type", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    out = per_user.groupBy("event_type").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("user_id").cast("long").alias("users"))
    return out.withColumn(
        "counted_as",
        F.when(F.col("event_type").isin(*counted), F.col("event_type")).otherwise(F.lit("activity_only")))
