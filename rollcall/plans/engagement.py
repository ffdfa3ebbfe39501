"""Engagement reports straight from the event log of the span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import engagement as E
from rollcall.plans.common import SPAN_END, SPAN_START, calendar, span_events, user_days


def _is(value: str):
    return F.col("event_type") == F.lit(value)


def growth_accounting(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                      end: dt.date = SPAN_END) -> DataFrame:
    """Per date after the first: new, retained, resurrected and churned users."""
    ud = user_days(span_events(spark, data_dir, start, end))
    cal = calendar(spark, start + dt.timedelta(days=1), end)
    return E.growth_accounting(ud, cal, end)


def cohort_retention(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                     end: dt.date = SPAN_END) -> DataFrame:
    return E.cohort_retention(user_days(span_events(spark, data_dir, start, end)), end)


def n_day_retention(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                    end: dt.date = SPAN_END) -> DataFrame:
    return E.n_day_retention(user_days(span_events(spark, data_dir, start, end)), end)


def longest_streak(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                   end: dt.date = SPAN_END) -> DataFrame:
    return E.longest_streak(user_days(span_events(spark, data_dir, start, end)))


def dormant_returns(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                    end: dt.date = SPAN_END) -> DataFrame:
    ud = user_days(span_events(spark, data_dir, start, end))
    return E.dormant_returns(ud, calendar(spark, start, end))


def user_activity_summary(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                          end: dt.date = SPAN_END) -> DataFrame:
    """Per user: first and last active day, active days, event rows and likes over the span."""
    per_day = span_events(spark, data_dir, start, end).groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_is("like")).alias("likes"))
    return per_day.groupBy("user_id").agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("likes").cast("long").alias("likes"),
    )


def _period_report(spark: SparkSession, data_dir: str, period, name: str, start: dt.date, end: dt.date,
                   user_day_count: bool = False) -> DataFrame:
    # Two levels: per (period, user) first, so each period counts distinct users by counting rows.
    events = span_events(spark, data_dir, start, end)
    per_user = events.groupBy(period(F.col("event_date")).alias(name), "user_id").agg(
        F.count_distinct("event_date").alias("days") if user_day_count else F.lit(0).alias("days"),
        F.count_if(_is("like")).alias("likes"), F.count_if(_is("comment")).alias("comments"),
        F.count_if(_is("share")).alias("shares"))
    aggs = [F.count(F.lit(1)).alias("active_users")]
    if user_day_count:
        aggs.append(F.sum("days").cast("long").alias("active_user_days"))
    aggs += [F.sum(c).cast("long").alias(c) for c in ("likes", "comments", "shares")]
    return per_user.groupBy(name).agg(*aggs)


def weekly_calendar_report(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                           end: dt.date = SPAN_END) -> DataFrame:
    """Per Monday-based week: distinct active users and like, comment, share rows."""
    return _period_report(spark, data_dir, E.monday_of, "week_start", start, end)


def monthly_calendar_report(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                            end: dt.date = SPAN_END) -> DataFrame:
    """Per calendar month: distinct users, distinct user-days and engagement rows."""
    return _period_report(spark, data_dir, lambda d: F.trunc(d, "month"), "month", start, end, user_day_count=True)


def weekday_activity_profile(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                             end: dt.date = SPAN_END) -> DataFrame:
    """Per ISO weekday: calendar days in the span and mean daily active users (idle days count 0)."""
    dau = user_days(span_events(spark, data_dir, start, end)).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("dau"))
    days = calendar(spark, start, end, "event_date").join(dau, "event_date", "left")
    return days.groupBy((F.weekday("event_date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg(F.coalesce("dau", F.lit(0))).cast("double").alias("avg_dau"),
    )


def active_users_by_platform(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                             end: dt.date = SPAN_END, window_days: int = 7) -> DataFrame:
    """Per date and platform: distinct users active on it in the trailing week."""
    events = span_events(spark, data_dir, start, end).withColumn(
        "platform", F.coalesce(F.col("platform"), F.lit("unknown")))
    ud = events.groupBy("platform", "user_id", "event_date").agg(F.count(F.lit(1)).alias("rows"))
    out = E.trailing_distinct_users(ud, window_days, start, end, by=["platform"])
    return out.select("snapshot_date", "platform", F.col("users").cast("long").alias("weekly_active_users"))


def top_posts_7d(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, k: int = 20) -> DataFrame:
    """The ``k`` posts with the most like, comment and share rows in the week ending ``ds``."""
    events = span_events(spark, data_dir, ds - dt.timedelta(days=6), ds).where(
        F.col("post_id").isNotNull() & F.col("event_type").isin("like", "comment", "share"))
    per_post = events.groupBy("post_id").agg(F.count(F.lit(1)).alias("engagement_7d"))
    top = per_post.orderBy(F.desc("engagement_7d"), F.asc("post_id")).limit(k)
    # The ranking window sees only the k rows kept by the limit.
    w = Window.orderBy(F.desc("engagement_7d"), F.asc("post_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "post_id",
                      F.col("engagement_7d").cast("long"))


def hot_account_detection(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                          end: dt.date = SPAN_END, share: float = 0.01) -> DataFrame:
    """Per date: users whose rows exceed ``share`` of all that day's rows."""
    per_user = span_events(spark, data_dir, start, end).groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("rows"))
    # One row per day: the totals side is bounded by the number of dates.
    per_day = per_user.groupBy("event_date").agg(F.sum("rows").alias("day_rows"))
    joined = per_user.join(F.broadcast(per_day), "event_date")
    return joined.where(F.col("rows") > F.col("day_rows") * F.lit(share)).select(
        "event_date", "user_id", F.col("rows").cast("long"),
        (F.col("rows") / F.col("day_rows")).cast("double").alias("share"))


def daily_event_type_counts(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                            end: dt.date = SPAN_END) -> DataFrame:
    """Per date: all rows and the exact like, comment, share and view rows; the rest as other."""
    events = span_events(spark, data_dir, start, end)
    named = ("like", "comment", "share", "view")
    out = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(_is(v)).alias(f"{v}s") for v in named])
    return out.withColumn("other_rows", F.col("rows") - sum(F.col(f"{v}s") for v in named))


# DuckDB statements of what some of these jobs return, over the raw tables.

_SPAN = "user_id IS NOT NULL AND event_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'"

GROWTH_ACCOUNTING_SQL = f"""
    WITH ud AS (SELECT DISTINCT user_id, event_date FROM activity_events WHERE {_SPAN}),
    first AS (SELECT user_id, min(event_date) AS f FROM ud GROUP BY user_id),
    days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-02', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d)
    SELECT d AS snapshot_date,
        (SELECT count(*) FROM ud WHERE event_date = d) AS active_users,
        (SELECT count(*) FROM first WHERE f = d) AS new_users,
        (SELECT count(*) FROM ud t JOIN ud y ON t.user_id = y.user_id AND y.event_date = d - 1
         WHERE t.event_date = d) AS retained_users,
        (SELECT count(*) FROM ud t JOIN first USING (user_id)
         WHERE t.event_date = d AND first.f < d
           AND NOT EXISTS (SELECT 1 FROM ud y WHERE y.user_id = t.user_id AND y.event_date = d - 1)) AS resurrected_users,
        (SELECT count(*) FROM ud y WHERE y.event_date = d - 1
           AND NOT EXISTS (SELECT 1 FROM ud t WHERE t.user_id = y.user_id AND t.event_date = d)) AS churned_users
    FROM days
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
    SELECT user_id, min(event_date) AS first_event_date, max(event_date) AS last_event_date,
           CAST(count(DISTINCT event_date) AS INTEGER) AS active_days, count(*) AS rows,
           count(*) FILTER (WHERE event_type = 'like') AS likes
    FROM activity_events WHERE {_SPAN} GROUP BY user_id
"""

WEEKLY_CALENDAR_REPORT_SQL = f"""
    SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(DISTINCT user_id) AS active_users,
           count(*) FILTER (WHERE event_type = 'like') AS likes,
           count(*) FILTER (WHERE event_type = 'comment') AS comments,
           count(*) FILTER (WHERE event_type = 'share') AS shares
    FROM activity_events WHERE {_SPAN} GROUP BY 1
"""

MONTHLY_CALENDAR_REPORT_SQL = f"""
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(DISTINCT user_id) AS active_users,
           count(DISTINCT (user_id, event_date)) AS active_user_days,
           count(*) FILTER (WHERE event_type = 'like') AS likes,
           count(*) FILTER (WHERE event_type = 'comment') AS comments,
           count(*) FILTER (WHERE event_type = 'share') AS shares
    FROM activity_events WHERE {_SPAN} GROUP BY 1
"""

DAILY_EVENT_TYPE_COUNTS_SQL = f"""
    SELECT event_date, count(*) AS rows,
           count(*) FILTER (WHERE event_type = 'like') AS likes,
           count(*) FILTER (WHERE event_type = 'comment') AS comments,
           count(*) FILTER (WHERE event_type = 'share') AS shares,
           count(*) FILTER (WHERE event_type = 'view') AS views,
           count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('like', 'comment', 'share', 'view'))
               AS other_rows
    FROM activity_events WHERE {_SPAN} GROUP BY event_date
"""

DORMANT_RETURNS_SQL = f"""
    WITH ud AS (SELECT DISTINCT user_id, event_date FROM activity_events WHERE {_SPAN}),
    days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d)
    SELECT d AS snapshot_date, (
        SELECT count(*) FROM ud t WHERE t.event_date = d
          AND (SELECT max(p.event_date) FROM ud p WHERE p.user_id = t.user_id AND p.event_date < d) <= d - 31
    ) AS returning_users
    FROM days
"""

LONGEST_STREAK_SQL = f"""
    WITH ud AS (SELECT DISTINCT user_id, event_date FROM activity_events WHERE {_SPAN}),
    islands AS (
        SELECT user_id, event_date,
               event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS island
        FROM ud
    ),
    runs AS (SELECT user_id, count(*) AS len, max(event_date) AS end_day FROM islands GROUP BY user_id, island)
    SELECT user_id, CAST(len AS INTEGER) AS longest_streak, end_day AS streak_end_date FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, end_day DESC) AS pick FROM runs
    ) WHERE pick = 1
"""

N_DAY_RETENTION_SQL = f"""
    WITH ud AS (SELECT DISTINCT user_id, event_date FROM activity_events WHERE {_SPAN}),
    first AS (SELECT user_id, min(event_date) AS f FROM ud GROUP BY user_id)
    SELECT f AS first_date, count(*) AS cohort_size,
        CASE WHEN f + 1 <= DATE '2026-04-30' THEN count(*) FILTER (WHERE EXISTS (
            SELECT 1 FROM ud WHERE ud.user_id = first.user_id AND ud.event_date = f + 1)) END AS retained_d1,
        CASE WHEN f + 7 <= DATE '2026-04-30' THEN count(*) FILTER (WHERE EXISTS (
            SELECT 1 FROM ud WHERE ud.user_id = first.user_id AND ud.event_date = f + 7)) END AS retained_d7,
        CASE WHEN f + 30 <= DATE '2026-04-30' THEN count(*) FILTER (WHERE EXISTS (
            SELECT 1 FROM ud WHERE ud.user_id = first.user_id AND ud.event_date = f + 30)) END AS retained_d30
    FROM first GROUP BY f
"""

ACTIVE_USERS_BY_PLATFORM_SQL = f"""
    WITH up AS (SELECT DISTINCT coalesce(platform, 'unknown') AS platform, user_id, event_date
                FROM activity_events WHERE {_SPAN}),
    days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d)
    SELECT d AS snapshot_date, platform, count(DISTINCT user_id) AS weekly_active_users
    FROM days JOIN up ON up.event_date BETWEEN d - 6 AND d
    GROUP BY d, platform
"""

HOT_ACCOUNT_DETECTION_SQL = f"""
    WITH per_user AS (SELECT event_date, user_id, count(*) AS rows FROM activity_events WHERE {_SPAN}
                      GROUP BY event_date, user_id),
    per_day AS (SELECT event_date, sum(rows) AS day_rows FROM per_user GROUP BY event_date)
    SELECT event_date, user_id, rows, rows / day_rows AS share
    FROM per_user JOIN per_day USING (event_date) WHERE rows > 0.01 * day_rows
"""

TOP_POSTS_7D_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, post_id) AS INTEGER) AS rank, post_id,
           count(*) AS engagement_7d
    FROM activity_events
    WHERE {_SPAN} AND post_id IS NOT NULL AND event_type IN ('like', 'comment', 'share')
      AND event_date >= DATE '2026-04-30' - 6
    GROUP BY post_id ORDER BY engagement_7d DESC, post_id LIMIT 20
"""

WEEKDAY_ACTIVITY_PROFILE_SQL = f"""
    WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
    dau AS (SELECT event_date, count(DISTINCT user_id) AS n FROM activity_events WHERE {_SPAN} GROUP BY event_date)
    SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS days, avg(coalesce(n, 0)) AS avg_dau
    FROM days LEFT JOIN dau ON dau.event_date = d GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
    WITH wk AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
                FROM activity_events WHERE {_SPAN}),
    coh AS (SELECT user_id, min(week) AS cohort_week FROM wk GROUP BY user_id),
    sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY cohort_week),
    grid AS (SELECT cohort_week, cohort_size, CAST(k AS INTEGER) AS week_offset
             FROM sizes CROSS JOIN range(0, 60) r(k)
             WHERE cohort_week + CAST(7 * k AS INTEGER) <= DATE '2026-04-30'),
    act AS (SELECT coh.cohort_week, CAST((wk.week - coh.cohort_week) / 7 AS INTEGER) AS week_offset,
                   count(*) AS active_users
            FROM wk JOIN coh USING (user_id) GROUP BY 1, 2)
    SELECT grid.cohort_week, grid.week_offset, grid.cohort_size,
           coalesce(act.active_users, 0) AS active_users,
           coalesce(act.active_users, 0) / grid.cohort_size AS retention
    FROM grid LEFT JOIN act USING (cohort_week, week_offset)
"""
