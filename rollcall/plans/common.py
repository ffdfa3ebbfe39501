"""Parameters and building blocks shared by the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.daily import daily_activity
from rollcall.operators.events import usable_events
from rollcall.sources import read_events
from rollcall.spec import DEFAULT_SPEC, ActivitySpec

# The processed span of the event log: the first and last day a run covers.
SPAN_START = dt.date(2026, 1, 1)
SPAN_END = dt.date(2026, 4, 30)


def span_events(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                end: dt.date = SPAN_END, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Usable event rows of the span: a user and an event date inside it."""
    return usable_events(read_events(spark, data_dir), spec, start, end)


def span_daily(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
               end: dt.date = SPAN_END, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    return daily_activity(read_events(spark, data_dir), spec, start, end)


def user_days(events: DataFrame, key: str = "user_id", date: str = "event_date") -> DataFrame:
    """Distinct (key, day) pairs; the aggregation is partial per task, so hot keys shrink early."""
    return events.groupBy(key, date).agg(F.count(F.lit(1)).alias("rows"))


def calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "snapshot_date") -> DataFrame:
    """One row per calendar day of ``[start, end]``; its size is bounded by the date range."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def every_day(report: DataFrame, start: dt.date, end: dt.date, name: str = "snapshot_date") -> DataFrame:
    """A report with one row for each date of ``[start, end]``; dates without data have zeros."""
    filled = calendar(report.sparkSession, start, end, name).join(report, name, "left")
    return filled.fillna(0, [c for c in report.columns if c != name]).select(report.columns)
