"""Approximate reports with bounded memory, and a sampled estimate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import sketches as S
from rollcall.plans.common import SPAN_END, SPAN_START, span_events
from rollcall.sources.storage import work_root


def approx_daily_active_users(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                              end: dt.date = SPAN_END) -> DataFrame:
    return S.estimate_per_day(S.daily_sketches(span_events(spark, data_dir, start, end)))


def approx_mau_from_sketches(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                             end: dt.date = SPAN_END, window_days: int = 30, root: str | None = None) -> DataFrame:
    """Store one distinct-user sketch per day, then answer each date's 30-day count from stored sketches."""
    root = root or work_root(spark, "sketches")
    table = f"{root}/daily_user_sketches"
    S.daily_sketches(span_events(spark, data_dir, start, end)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table)
    stored = spark.read.schema("sketch binary, event_date date").parquet(table)
    return S.trailing_estimates(stored, window_days, start, end)


def approx_heavy_users(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                       share: float = 0.01) -> DataFrame:
    return S.heavy_hitters(span_events(spark, data_dir, start, end), share)


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                                   end: dt.date = SPAN_END) -> DataFrame:
    return S.per_day_quantiles(span_events(spark, data_dir, start, end))


def sampled_engagement_estimate(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END,
                                fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """30-day active users and engagement estimated from a hash sample of users.

    Users are sampled by a seeded hash of their id, so a user is either wholly
    in or out and the same sample is drawn on every run.  Only their events are
    grouped and shuffled.  Each total is scaled by 1 / fraction; ``std_error`` is
    the standard error of that estimate under Bernoulli sampling of users.
    """
    events = span_events(spark, data_dir, ds - dt.timedelta(days=29), ds)
    bucket = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1_000_000))
    per_user = events.where(bucket < F.lit(int(fraction * 1_000_000))).groupBy("user_id").agg(
        F.lit(1).alias("active_users"),
        *[F.count_if(F.col("event_type") == v).alias(n) for v, n in
          (("like", "likes"), ("comment", "comments"), ("share", "shares"))])
    metrics = ["active_users", "likes", "comments", "shares"]
    stats = per_user.agg(
        F.count(F.lit(1)).alias("sampled_users"),
        *[F.sum(m).alias(f"s_{m}") for m in metrics],
        *[F.sum(F.col(m) * F.col(m)).alias(f"q_{m}") for m in metrics],
    )
    rows = [F.struct(F.lit(m).alias("metric"),
                     (F.coalesce(F.col(f"s_{m}"), F.lit(0)) / F.lit(fraction)).alias("estimate"),
                     F.sqrt(F.coalesce(F.col(f"q_{m}"), F.lit(0)) * F.lit((1 - fraction) / fraction ** 2)).alias("std_error"))
            for m in metrics]
    return stats.select(F.lit(ds).alias("snapshot_date"), "sampled_users", F.explode(F.array(*rows)).alias("r")) \
                .select("snapshot_date", "r.metric", F.col("r.estimate").cast("double").alias("estimate"),
                        F.col("r.std_error").cast("double").alias("std_error"),
                        F.col("sampled_users").cast("long").alias("sampled_users"))
