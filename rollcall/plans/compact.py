"""Activity patterns of all users from stored history masks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.compact import activity_masks, activity_patterns, advance_masks
from rollcall.plans.common import SPAN_END, SPAN_START
from rollcall.sources import read_events
from rollcall.sources.storage import work_root

ACTIVITY_PATTERNS_SQL = """
WITH days AS (
    SELECT DISTINCT user_id, date_diff('day', event_date, DATE '2026-04-30') AS ago
    FROM activity_events
    WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
), numbered AS (
    SELECT user_id, ago, ago - row_number() OVER (PARTITION BY user_id ORDER BY ago) AS run
    FROM days WHERE ago < 30
), runs AS (
    SELECT user_id, run, count(*) AS n, min(ago) AS latest FROM numbered GROUP BY user_id, run
), recent AS (
    SELECT user_id, sum(n) AS active_days, max(n) AS longest, min(latest) AS latest,
           max(CASE WHEN latest = 0 THEN n ELSE 0 END) AS streak
    FROM runs GROUP BY user_id
)
SELECT u.user_id, DATE '2026-04-30' AS snapshot_date,
       CAST(coalesce(latest < 1, false) AS INT) AS is_daily_active,
       CAST(coalesce(latest < 7, false) AS INT) AS is_weekly_active,
       CAST(latest IS NOT NULL AS INT) AS is_monthly_active,
       CAST(coalesce(active_days, 0) AS INT) AS active_days, CAST(coalesce(streak, 0) AS INT) AS current_streak,
       CAST(coalesce(longest, 0) AS INT) AS longest_streak, CAST(latest AS INT) AS days_since_active
FROM (SELECT DISTINCT user_id FROM days) u LEFT JOIN recent USING (user_id)
"""


def user_activity_patterns(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, start: dt.date = SPAN_START) -> DataFrame:
    """Store the masks of the day before ``ds``, take them one day further and read each user's pattern from them."""
    events = read_events(spark, data_dir)
    path = work_root(spark, "masks")
    activity_masks(events, ds - dt.timedelta(days=1), start).write.parquet(path)
    return activity_patterns(advance_masks(spark.read.parquet(path), events, ds))
