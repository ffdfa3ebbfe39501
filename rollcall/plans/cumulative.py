"""Jobs of the cumulative activity table: daily rows, snapshots and reports.

Snapshots are built from the event log with history starting empty on the
first day of the span, unless a job says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import history as H
from rollcall.operators import metrics as M
from rollcall.operators.daily import trailing_totals as direct_totals
from rollcall.plans.common import SPAN_END, SPAN_START, every_day, span_daily, span_events
from rollcall.sources import read_events
from rollcall.sources.storage import read_partitioned, work_root, write_days
from rollcall.spec import DEFAULT_SPEC, SAVES, VIEWS, ActivitySpec


def daily_activity(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                   end: dt.date = SPAN_END) -> DataFrame:
    """One row per user and active day: activity flag and like, comment, share counts."""
    return span_daily(spark, data_dir, start, end)


def snapshot_on(spark: SparkSession, data_dir: str, ds: dt.date, spec: ActivitySpec = DEFAULT_SPEC,
                start: dt.date = SPAN_START) -> DataFrame:
    """The cumulated snapshot of ``ds``, history starting empty on ``start``."""
    return H.snapshot_as_of(span_daily(spark, data_dir, start, ds, spec), ds, start, spec)


def all_snapshots(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                  spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Every daily snapshot of ``[start, end]`` in one job (not stored)."""
    return H.backfill(span_daily(spark, data_dir, start, end, spec), start, end, spec)


def cumulated_snapshot(spark: SparkSession, data_dir: str, ds: dt.date = dt.date(2026, 2, 15),
                       start: dt.date = SPAN_START) -> DataFrame:
    """The daily cumulation step for ``ds``: yesterday's snapshot joined with today's daily rows."""
    daily = span_daily(spark, data_dir, start, ds)
    yesterday = ds - dt.timedelta(days=1)
    if yesterday < start:
        previous = spark.createDataFrame([], DEFAULT_SPEC.snapshot_schema())
    else:
        previous = H.snapshot_as_of(daily, yesterday, start)
    # A full snapshot carries its window sums, so the step updates them in O(1) per user.
    return H.cumulative_snapshot(previous, daily, ds)


def backfill_snapshots(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                       end: dt.date = SPAN_END, root: str | None = None) -> DataFrame:
    """Build and store every snapshot of the range in one job; return the stored rows of the range.

    Partitions of the range are replaced and other dates are left alone.  The
    days before the first user appears have no rows; their partitions are
    written empty so that no stale rows survive a rerun.
    """
    root = root or work_root(spark, "backfill")
    table = f"{root}/cumulated"
    daily = span_daily(spark, data_dir, start, end)
    snapshots = H.backfill_by_date(daily, start, end)
    first_day = daily.agg(F.min("snapshot_date")).first()[0]
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    with_rows = {d for d in days if first_day is not None and d >= first_day}
    write_days(snapshots, table, "snapshot_date", days, with_rows, grouped=True)
    stored = read_partitioned(spark, table, DEFAULT_SPEC.snapshot_schema())
    return stored.where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))


def active_user_report(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                       end: dt.date = SPAN_END) -> DataFrame:
    """Per date: monthly, weekly, daily active users and 7/30-day engagement totals."""
    return M.active_user_report(all_snapshots(spark, data_dir, start, end), start, end)


def trailing_totals(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, days: int = 30) -> DataFrame:
    """Direct scan of the ``days`` days ending ``ds``: distinct users and like, comment, share rows."""
    return direct_totals(read_events(spark, data_dir), ds, days)


def trailing_totals_31d(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    """The direct scan over 31 days, ``ds - 30`` through ``ds``."""
    return direct_totals(read_events(spark, data_dir), ds, 31)


def last_n_days_total(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, days: int = 14,
                      metric_name: str = "likes") -> DataFrame:
    """Each user's total of one metric over the last ``days`` days, read from the snapshot of ``ds``."""
    chosen = {m.name: m for m in DEFAULT_SPEC.metrics}.get(metric_name)
    if chosen is None:
        raise ValueError(f"unknown metric {metric_name}")
    if not 1 <= days <= DEFAULT_SPEC.retention:
        raise ValueError(f"horizon must be within 1..{DEFAULT_SPEC.retention} days, got {days}")
    return M.last_n_days(snapshot_on(spark, data_dir, ds), chosen, days)


def stickiness_ratio(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                     end: dt.date = SPAN_END) -> DataFrame:
    """Per date: daily over monthly active users."""
    snaps = all_snapshots(spark, data_dir, start, end)
    per_day = every_day(snaps.groupBy("snapshot_date").agg(
        F.sum("is_daily_active").cast("long").alias("dau"),
        F.sum("is_monthly_active").cast("long").alias("mau"),
    ), start, end)
    return per_day.select(
        "snapshot_date", "dau", "mau",
        F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")).cast("double").alias("stickiness"),
    )


def activity_tier(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    """Every known user on ``ds`` as daily, weekly, monthly active or dormant."""
    return M.activity_tiers(snapshot_on(spark, data_dir, ds))


def days_since_last_active(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    return M.days_since_active(snapshot_on(spark, data_dir, ds))


def current_streak(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    return M.current_streak(snapshot_on(spark, data_dir, ds))


def active_days_histogram(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    return M.active_days_histogram(snapshot_on(spark, data_dir, ds))


def top_likers_30d(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, k: int = 10) -> DataFrame:
    """The ``k`` users with the most likes in the 30 days ending ``ds`` (ties by user id)."""
    top = snapshot_on(spark, data_dir, ds).orderBy(F.desc("num_likes_30d"), F.asc("user_id")).limit(k)
    ranked = top.select(
        F.row_number().over(_rank_window(F.desc("num_likes_30d"), F.asc("user_id"))).cast("int").alias("rank"),
        "user_id", "num_likes_30d",
    )
    return ranked


def _rank_window(*order):
    from pyspark.sql import Window

    # Applied to an already limited top-k result, so the single window partition is k rows.
    return Window.orderBy(*order)


def snapshot_state_growth(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                          end: dt.date = SPAN_END) -> DataFrame:
    """Per date: snapshot rows, dormant rows and rows holding a full-length history."""
    snaps = all_snapshots(spark, data_dir, start, end)
    return every_day(snaps.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_if(F.col("is_monthly_active") == 0).alias("dormant_rows"),
        F.count_if(F.size("activity_array") == DEFAULT_SPEC.retention).alias("full_rows"),
    ), start, end)


def snapshot_diff(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    """Users whose activity tier changed from ``ds - 1`` to ``ds``, or who are new on ``ds``."""
    yesterday = ds - dt.timedelta(days=1)
    daily = span_daily(spark, data_dir, SPAN_START, ds)
    prev, cur = (M.activity_tiers(H.snapshot_as_of(daily, day, SPAN_START)).select("user_id", F.col("tier").alias(name))
                 for day, name in ((yesterday, "previous_tier"), (ds, "current_tier")))
    joined = cur.join(prev, "user_id", "left")
    return joined.where(F.col("previous_tier").isNull() | (F.col("previous_tier") != F.col("current_tier"))) \
                 .select("user_id", "previous_tier", "current_tier")


def report_direct_reconciliation(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                                 end: dt.date = SPAN_END) -> DataFrame:
    """Per date: snapshot MAU and 30-day likes against a direct 30-day scan of events.

    The direct side counts each (user, day) once per trailing day it covers:
    every user's active day ``d`` reaches the dates ``d .. d + 29``, each user
    is counted on a date through its latest active day before it, so the scan
    expands runs of active days instead of joining every date to 30 days of
    events.
    """
    report = M.active_user_report(all_snapshots(spark, data_dir, start, end), start, end)
    events = span_events(spark, data_dir, start, end)
    from rollcall.operators.engagement import trailing_distinct_users

    per_user_day = events.groupBy("user_id", "event_date").agg(F.count_if(F.col("event_type") == "like").alias("likes"))
    mau = trailing_distinct_users(per_user_day, 30, start, end, day="event_date").withColumnRenamed("users", "mau_direct")
    likes_per_day = per_user_day.groupBy("event_date").agg(F.sum("likes").alias("likes"))
    likes = (likes_per_day
             .select(F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", 29))).alias("snapshot_date"), "likes")
             .where(F.col("snapshot_date") <= F.lit(end))
             .groupBy("snapshot_date").agg(F.sum("likes").cast("long").alias("likes_30d_direct")))
    out = (report.select("snapshot_date", F.col("monthly_active_users").alias("mau_from_snapshot"),
                         F.col("num_likes_30d").alias("likes_30d_from_snapshot"))
           .join(mau, "snapshot_date", "full").join(likes, "snapshot_date", "full"))
    out = every_day(out, start, end).select(
        "snapshot_date",
        F.coalesce("mau_from_snapshot", F.lit(0)).cast("long").alias("mau_from_snapshot"),
        F.coalesce("mau_direct", F.lit(0)).cast("long").alias("mau_direct"),
        F.coalesce("likes_30d_from_snapshot", F.lit(0)).cast("long").alias("likes_30d_from_snapshot"),
        F.coalesce("likes_30d_direct", F.lit(0)).cast("long").alias("likes_30d_direct"),
    )
    return out.withColumn("is_match", ((F.col("mau_from_snapshot") == F.col("mau_direct"))
                                       & (F.col("likes_30d_from_snapshot") == F.col("likes_30d_direct"))).cast("int"))


def long_horizon_snapshot(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, horizon: int = 365,
                          window: int = 90) -> DataFrame:
    """Snapshot of ``ds`` with a ``horizon``-day history, answering ``window``-day questions from arrays."""
    spec = DEFAULT_SPEC.with_retention(horizon, sum_windows=(window,),
                                       flag_windows=(("is_daily_active", 1),))
    history = H.snapshot_history_as_of(span_daily(spark, data_dir, SPAN_START, ds, spec), ds, SPAN_START, spec)
    from rollcall.functions.arrays import count_positive, prefix_sum

    sums = [prefix_sum(m.array, window).cast("int").alias(f"num_{m.name}_{window}d") for m in spec.metrics]
    return history.select(
        "user_id", "activity_array", "like_array", "comment_array", "share_array", *sums,
        count_positive("activity_array", window).cast("int").alias(f"active_days_{window}d"),
        "snapshot_date",
    )


def extra_metric_history(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    """View and save histories tracked beside the existing metrics, with their window sums."""
    spec = DEFAULT_SPEC.with_metrics(VIEWS, SAVES)
    snap = H.snapshot_history_as_of(span_daily(spark, data_dir, SPAN_START, ds, spec), ds, SPAN_START, spec)
    from rollcall.functions.arrays import prefix_sum

    return snap.select(
        "user_id", "view_array", "save_array",
        prefix_sum("view_array", 7).cast("int").alias("num_views_7d"),
        prefix_sum("view_array", 30).cast("int").alias("num_views_30d"),
        prefix_sum("save_array", 30).cast("int").alias("num_saves_30d"),
        "snapshot_date",
    )


POST_SPEC = ActivitySpec(key="post_id", stored_array_order=None)


def post_engagement_cumulated(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END) -> DataFrame:
    """The cumulative pattern keyed by post: 30-day like, comment, share arrays and sums per post."""
    events = span_events(spark, data_dir, SPAN_START, ds).where(F.col("post_id").isNotNull())
    from rollcall.operators.daily import daily_activity as rollup

    daily = rollup(events, POST_SPEC, SPAN_START, ds)
    snap = H.snapshot_as_of(daily, ds, SPAN_START, POST_SPEC)
    return snap.select("post_id", "like_array", "comment_array", "share_array", "num_likes_7d",
                       "num_likes_30d", "num_comments_30d", "num_shares_30d", "snapshot_date")


# DuckDB statements of what some of these jobs return, over the raw tables
# registered as views under their table names.  They define every window
# directly (a date spine joined to the event rows of each window) rather than
# through history arrays, so they check the array machinery independently.

USABLE_EVENTS_SQL = """
    SELECT * FROM activity_events
    WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
"""

DAILY_ACTIVITY_SQL = f"""
    SELECT user_id, 1 AS is_active_today,
           CAST(count(*) FILTER (WHERE event_type = 'like') AS INTEGER) AS num_likes,
           CAST(count(*) FILTER (WHERE event_type = 'comment') AS INTEGER) AS num_comments,
           CAST(count(*) FILTER (WHERE event_type = 'share') AS INTEGER) AS num_shares,
           event_date AS snapshot_date
    FROM ({USABLE_EVENTS_SQL}) GROUP BY user_id, event_date
"""


def _trailing_totals_sql(days: int) -> str:
    return f"""
    SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS num_monthly_active_users,
           CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS num_likes_30d,
           CAST(count(*) FILTER (WHERE event_type = 'comment') AS BIGINT) AS num_comments_30d,
           CAST(count(*) FILTER (WHERE event_type = 'share') AS BIGINT) AS num_shares_30d
    FROM activity_events
    WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2026-04-30' - {days - 1} AND DATE '2026-04-30'
"""


TRAILING_TOTALS_SQL = _trailing_totals_sql(30)
TRAILING_TOTALS_31D_SQL = _trailing_totals_sql(31)

ACTIVE_USER_REPORT_SQL = f"""
    WITH daily AS ({DAILY_ACTIVITY_SQL}),
    days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
    win AS (
        SELECT days.d, daily.user_id, days.d - daily.snapshot_date AS age,
               daily.num_likes, daily.num_comments, daily.num_shares
        FROM days JOIN daily ON daily.snapshot_date BETWEEN days.d - 29 AND days.d
    )
    SELECT d AS snapshot_date,
           CAST(count(DISTINCT user_id) AS BIGINT) AS monthly_active_users,
           CAST(count(DISTINCT user_id) FILTER (WHERE age < 7) AS BIGINT) AS weekly_active_users,
           CAST(count(DISTINCT user_id) FILTER (WHERE age = 0) AS BIGINT) AS daily_active_users,
           CAST(coalesce(sum(num_likes) FILTER (WHERE age < 7), 0) AS BIGINT) AS num_likes_7d,
           CAST(sum(num_likes) AS BIGINT) AS num_likes_30d,
           CAST(coalesce(sum(num_comments) FILTER (WHERE age < 7), 0) AS BIGINT) AS num_comments_7d,
           CAST(sum(num_comments) AS BIGINT) AS num_comments_30d,
           CAST(coalesce(sum(num_shares) FILTER (WHERE age < 7), 0) AS BIGINT) AS num_shares_7d,
           CAST(sum(num_shares) AS BIGINT) AS num_shares_30d
    FROM win GROUP BY d
    UNION ALL
    -- Dates after the first activity whose 30-day window is empty still have snapshot rows.
    SELECT d, 0, 0, 0, 0, 0, 0, 0, 0, 0 FROM days
    WHERE d >= (SELECT min(snapshot_date) FROM daily)
      AND NOT EXISTS (SELECT 1 FROM daily WHERE snapshot_date BETWEEN days.d - 29 AND days.d)
"""

STICKINESS_RATIO_SQL = f"""
    SELECT snapshot_date, daily_active_users AS dau, monthly_active_users AS mau,
           CASE WHEN monthly_active_users > 0 THEN daily_active_users / monthly_active_users END AS stickiness
    FROM ({ACTIVE_USER_REPORT_SQL})
"""

# Snapshot questions on 2026-04-30, stated from the event days of each user.
_USER_DAYS_SQL = f"""
    SELECT user_id, event_date, count(*) AS rows, count(*) FILTER (WHERE event_type = 'like') AS likes
    FROM ({USABLE_EVENTS_SQL}) GROUP BY user_id, event_date
"""
_USER_LAST_SQL = f"""
    SELECT user_id, min(event_date) AS first_day, max(event_date) AS last_day
    FROM ({_USER_DAYS_SQL}) GROUP BY user_id
"""

ACTIVITY_TIER_SQL = f"""
    SELECT user_id, DATE '2026-04-30' AS snapshot_date,
           CASE WHEN last_day = DATE '2026-04-30' THEN 'daily'
                WHEN last_day >= DATE '2026-04-30' - 6 THEN 'weekly'
                WHEN last_day >= DATE '2026-04-30' - 29 THEN 'monthly'
                ELSE 'dormant' END AS tier
    FROM ({_USER_LAST_SQL})
"""

DAYS_SINCE_LAST_ACTIVE_SQL = f"""
    SELECT user_id, DATE '2026-04-30' AS snapshot_date,
           CASE WHEN DATE '2026-04-30' - last_day <= 29 THEN CAST(DATE '2026-04-30' - last_day AS INTEGER) END
               AS days_since_active
    FROM ({_USER_LAST_SQL})
"""

CURRENT_STREAK_SQL = f"""
    WITH islands AS (
        SELECT user_id, event_date,
               event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS island
        FROM ({_USER_DAYS_SQL})
    ),
    ending AS (
        SELECT user_id, count(*) AS run FROM islands
        WHERE island = (SELECT i.island FROM islands i WHERE i.user_id = islands.user_id
                        AND i.event_date = DATE '2026-04-30')
        GROUP BY user_id
    )
    SELECT u.user_id, DATE '2026-04-30' AS snapshot_date, CAST(least(coalesce(e.run, 0), 30) AS INTEGER) AS streak_days
    FROM ({_USER_LAST_SQL}) u LEFT JOIN ending e USING (user_id)
"""

ACTIVE_DAYS_HISTOGRAM_SQL = f"""
    WITH per_user AS (
        SELECT u.user_id, count(d.event_date) AS active_days
        FROM ({_USER_LAST_SQL}) u
        LEFT JOIN ({_USER_DAYS_SQL}) d ON d.user_id = u.user_id AND d.event_date >= DATE '2026-04-30' - 29
        GROUP BY u.user_id
    )
    SELECT CAST(active_days AS INTEGER) AS active_days, count(*) AS users FROM per_user GROUP BY active_days
"""


def _window_likes_sql(days: int) -> str:
    return f"""
        SELECT u.user_id, coalesce(sum(d.likes), 0) AS likes
        FROM ({_USER_LAST_SQL}) u
        LEFT JOIN ({_USER_DAYS_SQL}) d ON d.user_id = u.user_id AND d.event_date >= DATE '2026-04-30' - {days - 1}
        GROUP BY u.user_id
    """


LAST_N_DAYS_TOTAL_SQL = f"""
    SELECT user_id, DATE '2026-04-30' AS snapshot_date, CAST(likes AS BIGINT) AS total FROM ({_window_likes_sql(14)})
"""

TOP_LIKERS_30D_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY likes DESC, user_id) AS INTEGER) AS rank, user_id,
           CAST(likes AS INTEGER) AS num_likes_30d
    FROM ({_window_likes_sql(30)}) ORDER BY likes DESC, user_id LIMIT 10
"""

SNAPSHOT_STATE_GROWTH_SQL = f"""
    WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
    u AS ({_USER_LAST_SQL}),
    ud AS ({_USER_DAYS_SQL})
    SELECT d AS snapshot_date, count(*) AS snapshot_rows,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ud WHERE ud.user_id = u.user_id
                                              AND ud.event_date BETWEEN d - 29 AND d)) AS dormant_rows,
           count(*) FILTER (WHERE d - u.first_day + 1 >= 30) AS full_rows
    FROM days JOIN u ON u.first_day <= d
    GROUP BY d
"""


def _event_daily_sql(events_sql: str) -> str:
    return f"""
        SELECT user_id, event_date AS day, 1 AS a,
               count(*) FILTER (WHERE event_type = 'like') AS l,
               count(*) FILTER (WHERE event_type = 'comment') AS c,
               count(*) FILTER (WHERE event_type = 'share') AS s
        FROM ({events_sql}) GROUP BY user_id, event_date
    """


def snapshot_sql(first: str, last: str, events_sql: str = USABLE_EVENTS_SQL, daily_sql: str | None = None,
                 firsts_sql: str | None = None) -> str:
    """DuckDB statement of the snapshots of every date in ``[first, last]`` (ISO dates).

    ``daily_sql`` yields ``user_id, day, a, l, c, s`` (activity and counts per
    user and day; by default the events' rollup, history starting empty) and
    ``firsts_sql`` each user's first day ``f``.  Each user's array for date d
    is built cell by cell: element i is the user's value on d - i, for i
    below min(30, d - f + 1).
    """
    daily_sql = daily_sql or _event_daily_sql(events_sql)
    firsts_sql = firsts_sql or "SELECT user_id, min(day) AS f FROM daily GROUP BY user_id"
    return f"""
    WITH daily AS ({daily_sql}),
    firsts AS ({firsts_sql}),
    days AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS d),
    cells AS (
        SELECT days.d, firsts.user_id, r.i,
               coalesce(daily.a, 0) AS a, coalesce(daily.l, 0) AS l, coalesce(daily.c, 0) AS c,
               coalesce(daily.s, 0) AS s
        FROM days JOIN firsts ON firsts.f <= days.d
        CROSS JOIN range(0, 30) r(i)
        LEFT JOIN daily ON daily.user_id = firsts.user_id AND daily.day = days.d - CAST(r.i AS INTEGER)
        WHERE r.i < days.d - firsts.f + 1
    )
    SELECT user_id,
           CAST(coalesce(max(a) FILTER (WHERE i < 1), 0) > 0 AS INTEGER) AS is_daily_active,
           CAST(coalesce(max(a) FILTER (WHERE i < 7), 0) > 0 AS INTEGER) AS is_weekly_active,
           CAST(max(a) > 0 AS INTEGER) AS is_monthly_active,
           list(CAST(a AS INTEGER) ORDER BY i) AS activity_array,
           list(CAST(l AS INTEGER) ORDER BY i) AS like_array,
           list(CAST(s AS INTEGER) ORDER BY i) AS share_array,
           list(CAST(c AS INTEGER) ORDER BY i) AS comment_array,
           CAST(coalesce(sum(l) FILTER (WHERE i < 7), 0) AS INTEGER) AS num_likes_7d,
           CAST(coalesce(sum(c) FILTER (WHERE i < 7), 0) AS INTEGER) AS num_comments_7d,
           CAST(coalesce(sum(s) FILTER (WHERE i < 7), 0) AS INTEGER) AS num_shares_7d,
           CAST(sum(l) AS INTEGER) AS num_likes_30d,
           CAST(sum(c) AS INTEGER) AS num_comments_30d,
           CAST(sum(s) AS INTEGER) AS num_shares_30d,
           d AS snapshot_date
    FROM cells GROUP BY user_id, d
"""


CUMULATED_SNAPSHOT_SQL = snapshot_sql("2026-02-15", "2026-02-15")
BACKFILL_SNAPSHOTS_SQL = snapshot_sql("2026-01-01", "2026-04-30")
REFRESH_DAY_SQL = snapshot_sql("2026-04-30", "2026-04-30")
CATCH_UP_AFTER_STOP_SQL = snapshot_sql("2026-03-16", "2026-04-30")
MONTHLY_ACTIVITY_REFRESH_SQL = f"""
    SELECT * FROM ({ACTIVE_USER_REPORT_SQL})
    WHERE snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""

LATE_EVENT_REBUILD_SQL = f"""
    SELECT * FROM ({snapshot_sql("2026-01-01", "2026-04-30")})
    EXCEPT
    SELECT * FROM ({snapshot_sql("2026-01-01", "2026-04-30",
                                 USABLE_EVENTS_SQL + " AND loaded_at < TIMESTAMP '2026-04-20 00:00:00'")})
"""


def _tier_sql(day: str) -> str:
    return f"""
        SELECT user_id, CASE WHEN is_daily_active = 1 THEN 'daily' WHEN is_weekly_active = 1 THEN 'weekly'
                             WHEN is_monthly_active = 1 THEN 'monthly' ELSE 'dormant' END AS tier
        FROM ({snapshot_sql(day, day)})
    """


SNAPSHOT_DIFF_SQL = f"""
    SELECT cur.user_id, prev.tier AS previous_tier, cur.tier AS current_tier
    FROM ({_tier_sql("2026-04-30")}) cur LEFT JOIN ({_tier_sql("2026-04-29")}) prev USING (user_id)
    WHERE prev.tier IS NULL OR prev.tier <> cur.tier
"""

REPORT_DIRECT_RECONCILIATION_SQL = f"""
    WITH report AS ({ACTIVE_USER_REPORT_SQL}),
    days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
    direct AS (
        SELECT d, count(DISTINCT e.user_id) AS mau, count(e.user_id) FILTER (WHERE e.event_type = 'like') AS likes
        FROM days LEFT JOIN ({USABLE_EVENTS_SQL}) e ON e.event_date BETWEEN greatest(d - 29, DATE '2026-01-01') AND d
        GROUP BY d
    )
    SELECT d AS snapshot_date, coalesce(r.monthly_active_users, 0) AS mau_from_snapshot, direct.mau AS mau_direct,
           coalesce(r.num_likes_30d, 0) AS likes_30d_from_snapshot, direct.likes AS likes_30d_direct,
           CAST(coalesce(r.monthly_active_users, 0) = direct.mau AND coalesce(r.num_likes_30d, 0) = direct.likes
                AS INTEGER) AS is_match
    FROM direct LEFT JOIN report r ON r.snapshot_date = d
"""

LONG_HORIZON_SNAPSHOT_SQL = f"""
    WITH daily AS ({_event_daily_sql(USABLE_EVENTS_SQL)}),
    firsts AS (SELECT user_id, min(day) AS f FROM daily GROUP BY user_id),
    cells AS (
        SELECT firsts.user_id, r.i, coalesce(daily.a, 0) AS a, coalesce(daily.l, 0) AS l,
               coalesce(daily.c, 0) AS c, coalesce(daily.s, 0) AS s
        FROM firsts CROSS JOIN range(0, 365) r(i)
        LEFT JOIN daily ON daily.user_id = firsts.user_id AND daily.day = DATE '2026-04-30' - CAST(r.i AS INTEGER)
        WHERE r.i < DATE '2026-04-30' - firsts.f + 1
    )
    SELECT user_id,
           list(CAST(a AS INTEGER) ORDER BY i) AS activity_array, list(CAST(l AS INTEGER) ORDER BY i) AS like_array,
           list(CAST(c AS INTEGER) ORDER BY i) AS comment_array, list(CAST(s AS INTEGER) ORDER BY i) AS share_array,
           CAST(coalesce(sum(l) FILTER (WHERE i < 90), 0) AS INTEGER) AS num_likes_90d,
           CAST(coalesce(sum(c) FILTER (WHERE i < 90), 0) AS INTEGER) AS num_comments_90d,
           CAST(coalesce(sum(s) FILTER (WHERE i < 90), 0) AS INTEGER) AS num_shares_90d,
           CAST(count(*) FILTER (WHERE i < 90 AND a > 0) AS INTEGER) AS active_days_90d,
           DATE '2026-04-30' AS snapshot_date
    FROM cells GROUP BY user_id
"""

EXTRA_METRIC_HISTORY_SQL = f"""
    WITH daily AS (
        SELECT user_id, event_date AS day,
               count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'save') AS sv
        FROM ({USABLE_EVENTS_SQL}) GROUP BY user_id, event_date
    ),
    firsts AS (SELECT user_id, min(day) AS f FROM daily GROUP BY user_id),
    cells AS (
        SELECT firsts.user_id, r.i, coalesce(daily.v, 0) AS v, coalesce(daily.sv, 0) AS sv
        FROM firsts CROSS JOIN range(0, 30) r(i)
        LEFT JOIN daily ON daily.user_id = firsts.user_id AND daily.day = DATE '2026-04-30' - CAST(r.i AS INTEGER)
        WHERE r.i < DATE '2026-04-30' - firsts.f + 1
    )
    SELECT user_id, list(CAST(v AS INTEGER) ORDER BY i) AS view_array, list(CAST(sv AS INTEGER) ORDER BY i) AS save_array,
           CAST(coalesce(sum(v) FILTER (WHERE i < 7), 0) AS INTEGER) AS num_views_7d,
           CAST(sum(v) AS INTEGER) AS num_views_30d, CAST(sum(sv) AS INTEGER) AS num_saves_30d,
           DATE '2026-04-30' AS snapshot_date
    FROM cells GROUP BY user_id
"""

POST_ENGAGEMENT_CUMULATED_SQL = f"""
    WITH daily AS (
        SELECT post_id, event_date AS day,
               count(*) FILTER (WHERE event_type = 'like') AS l, count(*) FILTER (WHERE event_type = 'comment') AS c,
               count(*) FILTER (WHERE event_type = 'share') AS s
        FROM ({USABLE_EVENTS_SQL}) WHERE post_id IS NOT NULL GROUP BY post_id, event_date
    ),
    firsts AS (SELECT post_id, min(day) AS f FROM daily GROUP BY post_id),
    cells AS (
        SELECT firsts.post_id, r.i, coalesce(daily.l, 0) AS l, coalesce(daily.c, 0) AS c, coalesce(daily.s, 0) AS s
        FROM firsts CROSS JOIN range(0, 30) r(i)
        LEFT JOIN daily ON daily.post_id = firsts.post_id AND daily.day = DATE '2026-04-30' - CAST(r.i AS INTEGER)
        WHERE r.i < DATE '2026-04-30' - firsts.f + 1
    )
    SELECT post_id, list(CAST(l AS INTEGER) ORDER BY i) AS like_array, list(CAST(c AS INTEGER) ORDER BY i) AS comment_array,
           list(CAST(s AS INTEGER) ORDER BY i) AS share_array,
           CAST(coalesce(sum(l) FILTER (WHERE i < 7), 0) AS INTEGER) AS num_likes_7d,
           CAST(sum(l) AS INTEGER) AS num_likes_30d, CAST(sum(c) AS INTEGER) AS num_comments_30d,
           CAST(sum(s) AS INTEGER) AS num_shares_30d, DATE '2026-04-30' AS snapshot_date
    FROM cells GROUP BY post_id
"""
