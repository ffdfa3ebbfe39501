"""Per-user features read from cumulated snapshots, for models and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.arrays import count_positive, first_positive_position, leading_positive_run

FEATURES = [
    "is_daily_active", "is_weekly_active", "is_monthly_active",
    "num_likes_7d", "num_comments_7d", "num_shares_7d", "num_likes_30d", "num_comments_30d", "num_shares_30d",
    "active_days_7d", "active_days_30d", "days_since_active", "streak_days", "history_days",
    "active_days_span", "rows_span", "days_since_first",
]


def snapshot_features(snapshot: DataFrame, lifetime: DataFrame | None = None) -> DataFrame:
    """Numeric features of each snapshot row, joined to lifetime activity totals when given.

    ``lifetime`` holds ``user_id, first_day, active_days_span, rows_span``.
    A user never seen active gets 31 days since activity.
    """
    base = snapshot.select(
        "user_id", "snapshot_date", "is_daily_active", "is_weekly_active", "is_monthly_active",
        "num_likes_7d", "num_comments_7d", "num_shares_7d", "num_likes_30d", "num_comments_30d", "num_shares_30d",
        count_positive("activity_array", 7).alias("active_days_7d"),
        count_positive("activity_array", 30).alias("active_days_30d"),
        F.coalesce(first_positive_position("activity_array"), F.lit(31)).alias("days_since_active"),
        leading_positive_run("activity_array").alias("streak_days"),
        F.size("activity_array").alias("history_days"),
    )
    if lifetime is None:
        return base.withColumn("active_days_span", F.lit(0)).withColumn("rows_span", F.lit(0)) \
                   .withColumn("days_since_first", F.col("history_days"))
    joined = base.join(lifetime, "user_id", "left")
    return joined.select(
        *base.columns,
        F.coalesce("active_days_span", F.lit(0)).alias("active_days_span"),
        F.coalesce("rows_span", F.lit(0)).alias("rows_span"),
        F.coalesce(F.datediff("snapshot_date", "first_day"), F.col("history_days")).alias("days_since_first"),
    )
