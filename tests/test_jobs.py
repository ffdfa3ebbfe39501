"""Stored-table jobs, streaming, seed validation, accounts and approximate reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from rollcall.operators.daily import daily_activity
from rollcall.plans import approx
from rollcall.plans.quality import ingest_events
from rollcall.sources import EVENT_SCHEMA, read_events

D = dt.date
EVENT_ROWS_DDL = ("user_id long, event_type string, event_date date, event_time timestamp, loaded_at timestamp, "
                  "platform string, post_id long")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_files(spark, small_dir, folder, parts=3):
    ordered = read_events(spark, small_dir).orderBy("loaded_at").collect()
    size = len(ordered) // parts + 1
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, EVENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_approximate_reports_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    events = read_events(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(D(2026, 1, 1)), F.lit(D(2026, 4, 30))))
    exact = {r[0]: r[1] for r in events.groupBy("event_date").agg(F.count_distinct("user_id")).collect()}
    for r in approx.approx_daily_active_users(spark, folder).collect():
        n = exact[r["event_date"]]
        assert abs(r["approx_users"] - n) <= (3 if n <= 100 else 0.03 * n)
    total = events.count()
    per_user = {r[0]: r[1] for r in events.groupBy("user_id").count().collect()}
    heavy = {r["user_id"]: r["approx_rows"] for r in approx.approx_heavy_users(spark, folder).collect()}
    for user, rows in per_user.items():
        if rows >= 0.01 * total:
            assert user in heavy
        if rows < 0.005 * total:
            assert user not in heavy
    for user, est in heavy.items():
        assert abs(est - per_user[user]) <= 0.001 * total


def test_sampled_totals_near_the_exact_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    events = read_events(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(D(2026, 4, 1)), F.lit(D(2026, 4, 30))))
    exact = events.agg(F.count_distinct("user_id").alias("active_users"), *[
        F.count_if(F.col("event_type") == t).alias(f"{t}s") for t in ("like", "comment", "share")]).first()
    for fraction in (0.25, 1.0):
        for r in approx.sampled_engagement_estimate(spark, folder, fraction=fraction).collect():
            assert abs(r["estimate"] - exact[r["metric"]]) <= 4 * r["std_error"] + 1e-6
