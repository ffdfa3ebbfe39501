"""How many different users were active: over any range or set of days, and by several attributes at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import metrics as M
from rollcall.plans.common import SPAN_END, SPAN_START, calendar, span_daily, span_events
from rollcall.plans.cumulative import BACKFILL_SNAPSHOTS_SQL, USABLE_EVENTS_SQL
from rollcall.plans.refresh import backfill_tables, stored_snapshots
from rollcall.sources import read_accounts
from rollcall.sources.storage import work_root

BITMAP_USERS = 32_768  # users in one bitmap
ATTRIBUTES = ("country", "platform", "account_type")


def activity_gaps(daily: DataFrame) -> DataFrame:
    """``(day, next_day, users)``: how many users were active on ``day`` and not again before ``next_day``.

    Its size depends on the number of days alone.  ``next_day`` is null after a user's last active day.
    """
    following = F.lead("snapshot_date").over(Window.partitionBy("user_id").orderBy("snapshot_date"))
    return daily.select(F.col("snapshot_date").alias("day"), following.alias("next_day")).groupBy("day", "next_day").agg(
        F.count("*").alias("users"))


def users_of_ranges(gaps: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Exact number of active users for each range of days within ``[start, end]``.

    A user is counted on the last active day of a range, the one with no
    further active day before the range's end.
    """
    last_day = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(end)), F.lit(end))
    last = gaps.select(F.col("day").alias("start_date"), F.explode(F.sequence("day", last_day)).alias("end_date"), "users")
    last = last.groupBy("start_date", "end_date").agg(F.sum("users").alias("users"))
    ranges = calendar(gaps.sparkSession, start, end, "end_date").withColumn(
        "start_date", F.explode(F.sequence(F.lit(start), "end_date")))
    later = Window.partitionBy("end_date").orderBy(F.desc("start_date"))
    return ranges.join(last, ["start_date", "end_date"], "left").select(
        "start_date", "end_date", F.coalesce(F.sum("users").over(later), F.lit(0)).alias("active_users"))


def active_users_any_range(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                           end: dt.date = SPAN_END, root: str | None = None) -> DataFrame:
    """Store how long users stay away after each active day; count the users of every range from that."""
    path = f"{root or work_root(spark, 'ranges')}/gaps"
    activity_gaps(span_daily(spark, data_dir, start, end)).write.mode("overwrite").parquet(path)
    return users_of_ranges(spark.read.parquet(path), start, end)


def numbered_users(users: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(user_id, number)`` for those of ``users`` that ``known`` has no number for.

    Numbers of one task follow each other, so few bitmaps are partly empty.  Store the result; it differs between runs.
    """
    first, new = 0, users.select("user_id").distinct()
    if known is not None:
        first = ((known.agg(F.max("number")).first()[0] or 0) // BITMAP_USERS + 1) * BITMAP_USERS
        new = new.join(known, "user_id", "left_anti")
    return new.select("user_id", (F.monotonically_increasing_id() + first).alias("number"))


def active_bitmaps(daily: DataFrame, numbers: DataFrame) -> DataFrame:
    """Active users of each day as bitmaps ``(snapshot_date, part, users)``, one bit for each numbered user."""
    return daily.join(numbers, "user_id").groupBy("snapshot_date", F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))


def users_of_days(bitmaps: DataFrame, days: list[dt.date]) -> int:
    """Exact number of users active on at least one of ``days``, which need not follow each other."""
    parts = bitmaps.where(F.col("snapshot_date").isin(days)).groupBy("part").agg(F.bitmap_or_agg("users").alias("users"))
    return parts.agg(F.sum(F.bitmap_count("users"))).first()[0] or 0


def current_attributes(accounts: DataFrame) -> DataFrame:
    """Per user: attributes by the newest version; of several versions of that time, the smallest value of each."""
    newest = F.max("updated_at").over(Window.partitionBy("user_id"))
    rows = accounts.withColumn("country", F.upper(F.trim("country"))).withColumn("newest", newest).where(
        F.col("updated_at") == F.col("newest"))
    return rows.groupBy("user_id").agg(*[F.min(a).alias(a) for a in ATTRIBUTES])


def report_cube(snapshots: DataFrame, attributes: DataFrame) -> DataFrame:
    """The active user report for every combination of attributes, with all subtotals.

    Snapshots are added up once by all attributes; subtotals are made from
    those few rows.  ``level`` has 4 for country, 2 for platform and 1 for account type
    if a row is grouped by it; others read ``ALL``.
    """
    known = snapshots.join(attributes, "user_id", "left").fillna("UNKNOWN", list(ATTRIBUTES))
    flags = {M.report_flag_name(c): c for c in ("is_monthly_active", "is_weekly_active", "is_daily_active")}
    sums = {c: c for x in ("likes", "comments", "shares") for c in (f"num_{x}_7d", f"num_{x}_30d")}
    totals = {**flags, **sums}
    finest = known.groupBy("snapshot_date", *ATTRIBUTES).agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    grouped = [F.when(F.col("level").bitwiseAND(bit) > 0, F.col(a)).otherwise(F.lit("ALL")).alias(a)
               for a, bit in zip(ATTRIBUTES, (4, 2, 1))]
    levels = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("level")
    return finest.select("*", levels).select("snapshot_date", "level", *grouped, *totals).groupBy(
        "snapshot_date", "level", *ATTRIBUTES).agg(*[F.sum(name).alias(name) for name in totals])


def active_users_cube(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                      root: str | None = None) -> DataFrame:
    """Store the snapshots of all dates and report them by country, platform and account type at once."""
    root = root or work_root(spark, "cube")
    backfill_tables(spark, span_events(spark, data_dir, start, end), root, start, end)
    return report_cube(stored_snapshots(spark, root), current_attributes(read_accounts(spark, data_dir)))


# DuckDB statements of these reports.

ACTIVE_USERS_ANY_RANGE_SQL = f"""
    WITH d AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
    ud AS (SELECT DISTINCT user_id, event_date FROM ({USABLE_EVENTS_SQL}))
    SELECT a.d AS start_date, b.d AS end_date, count(DISTINCT user_id) AS active_users
    FROM d a JOIN d b ON a.d <= b.d LEFT JOIN ud ON event_date BETWEEN a.d AND b.d GROUP BY a.d, b.d
"""

_CUBE_LEVELS = " UNION ALL ".join(
    f"""SELECT snapshot_date, {level} AS level, {', '.join(f"{a if level & bit else repr('ALL')} AS {a}"
                                                         for a, bit in zip(ATTRIBUTES, (4, 2, 1)))}, t.* EXCLUDE
        (snapshot_date, country, platform, account_type) FROM t""" for level in range(8))

ACTIVE_USERS_CUBE_SQL = f"""
    WITH newest AS (
        SELECT user_id, min(upper(trim(country, ' '))) AS country, min(platform) AS platform, min(account_type) AS account_type
        FROM user_accounts JOIN (SELECT user_id, max(updated_at) AS updated_at FROM user_accounts GROUP BY user_id)
        USING (user_id, updated_at) GROUP BY user_id),
    t AS (SELECT s.*, coalesce(country, 'UNKNOWN') AS country, coalesce(platform, 'UNKNOWN') AS platform,
                 coalesce(account_type, 'UNKNOWN') AS account_type
          FROM ({BACKFILL_SNAPSHOTS_SQL}) s LEFT JOIN newest USING (user_id))
    SELECT snapshot_date, level, country, platform, account_type,
           CAST(sum(is_monthly_active) AS BIGINT) AS monthly_active_users,
           CAST(sum(is_weekly_active) AS BIGINT) AS weekly_active_users,
           CAST(sum(is_daily_active) AS BIGINT) AS daily_active_users,
           CAST(sum(num_likes_7d) AS BIGINT) AS num_likes_7d, CAST(sum(num_likes_30d) AS BIGINT) AS num_likes_30d,
           CAST(sum(num_comments_7d) AS BIGINT) AS num_comments_7d,
           CAST(sum(num_comments_30d) AS BIGINT) AS num_comments_30d,
           CAST(sum(num_shares_7d) AS BIGINT) AS num_shares_7d, CAST(sum(num_shares_30d) AS BIGINT) AS num_shares_30d
    FROM ({_CUBE_LEVELS}) GROUP BY snapshot_date, level, country, platform, account_type
"""
