"""Ingestion of the raw event log and its data-quality profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators import quality as Q
from rollcall.operators.events import quarantined_events, valid_events
from rollcall.plans.common import SPAN_END, SPAN_START
from rollcall.sources import EVENT_SCHEMA, read_events
from rollcall.sources.storage import read_partitioned, work_root

QUARANTINE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("reason", T.StringType())])


def ingest_events(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                  root: str | None = None) -> DataFrame:
    """Validate the raw log, write clean rows partitioned by day and bad rows to a quarantine table.

    Rows are checked once: one pass tags each row with its first broken rule
    (or none), writes the tagged rows to a staging table, and both outputs are
    split from it.  Returns the stored clean table.  The counts of rows read,
    accepted and quarantined are written to ``ingest_counts``.
    """
    root = root or work_root(spark, "ingest")
    raw = read_events(spark, data_dir)
    from rollcall.operators.events import event_check

    tagged = raw.withColumn("reason", event_check(start, end))
    tagged.write.mode("overwrite").parquet(f"{root}/_tagged")
    staged = read_partitioned(spark, f"{root}/_tagged", QUARANTINE_SCHEMA)
    (staged.where(F.col("reason").isNull()).drop("reason")
           .write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/events"))
    staged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    staged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
    ).write.mode("overwrite").parquet(f"{root}/ingest_counts")
    return read_partitioned(spark, f"{root}/events", EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())


def event_quarantine(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                     end: dt.date = SPAN_END) -> DataFrame:
    """Every invalid event row, repeats kept, with the first rule it breaks."""
    return quarantined_events(read_events(spark, data_dir), start, end)


def clean_events(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                 end: dt.date = SPAN_END) -> DataFrame:
    return valid_events(read_events(spark, data_dir), start, end)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_delivery_audit(read_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                         end: dt.date = SPAN_END) -> DataFrame:
    return Q.late_arrival_profile(read_events(spark, data_dir), start, end)


def event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.event_type_profile(read_events(spark, data_dir))


# DuckDB statements of what some of these jobs return, over the raw tables.

EVENT_TYPE_PROFILE_SQL = """
    SELECT event_type, count(*) AS rows, count(DISTINCT user_id) AS users,
           CASE WHEN event_type IN ('like', 'comment', 'share') THEN event_type ELSE 'activity_only' END AS counted_as
    FROM activity_events GROUP BY event_type
"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
    WITH g AS (
        SELECT event_date, count(*) AS copies FROM activity_events WHERE event_date IS NOT NULL
        GROUP BY user_id, event_type, event_date, event_time, loaded_at, platform, post_id
    )
    SELECT event_date, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS repeated_rows
    FROM g GROUP BY event_date
"""

_CHECK_SQL = """
    CASE WHEN user_id IS NULL THEN 'null_user'
         WHEN event_date IS NULL THEN 'null_date'
         WHEN event_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' THEN 'out_of_range'
         WHEN event_time IS NULL OR event_date <> CAST(event_time AS DATE) THEN 'date_mismatch'
    END
"""

INGEST_EVENTS_SQL = f"""
    SELECT user_id, event_type, event_date, event_time, loaded_at, platform, post_id
    FROM activity_events WHERE ({_CHECK_SQL}) IS NULL
"""

EVENT_QUARANTINE_SQL = f"""
    SELECT user_id, event_type, event_date, event_time, loaded_at, platform, post_id, {_CHECK_SQL} AS reason
    FROM activity_events WHERE ({_CHECK_SQL}) IS NOT NULL
"""

LATE_ARRIVAL_PROFILE_SQL = """
    SELECT event_date, count(*) AS rows,
           count(*) FILTER (WHERE loaded_at >= CAST(event_date + 1 AS TIMESTAMP)) AS late_rows,
           count(*) FILTER (WHERE loaded_at >= CAST(event_date + 2 AS TIMESTAMP)) AS very_late_rows,
           max(epoch_us(loaded_at) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
    FROM activity_events WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
    GROUP BY event_date
"""
