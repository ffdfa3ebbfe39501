"""Jobs over the account change feed, alone and joined to the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators import accounts as A
from rollcall.operators import metrics as M
from rollcall.plans.common import SPAN_END, SPAN_START, span_events
from rollcall.plans.cumulative import BACKFILL_SNAPSHOTS_SQL, all_snapshots
from rollcall.sources import ACCOUNT_SCHEMA, read_accounts, read_events
from rollcall.sources.storage import is_missing, read_partitioned, work_root


def account_current_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the change feed into the stored current-state table and return the new version.

    The table keeps one folder per version (``version=N``); an upsert reads the
    newest version, merges the batch and writes version ``N + 1``, so a failed
    run never leaves a half-written current state behind.
    """
    root = root or work_root(spark, "accounts")
    table = f"{root}/account_current"
    schema = T.StructType([*ACCOUNT_SCHEMA.fields, T.StructField("version", T.LongType())])
    try:
        stored = read_partitioned(spark, table, schema)
        newest = stored.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if not is_missing(error):
            raise
        stored, newest = None, None
    current = None if newest is None else stored.where(F.col("version") == newest).drop("version")
    merged = A.upsert_current_state(current, read_accounts(spark, data_dir))
    version = (newest or 0) + 1
    merged.write.mode("overwrite").parquet(f"{table}/version={version}")
    return read_partitioned(spark, table, schema).where(F.col("version") == version).drop("version")


def account_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.version_history(read_accounts(spark, data_dir))


def orphan_activity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users acting in the event log (any date) without any account record."""
    events = read_events(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"))
    known = read_accounts(spark, data_dir).select("user_id").where(F.col("user_id").isNotNull())
    return per_user.join(known, "user_id", "left_anti")


def signup_to_first_activity(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                             end: dt.date = SPAN_END) -> DataFrame:
    """Days from the earliest recorded signup to the first active day in the span."""
    first = span_events(spark, data_dir, start, end).groupBy("user_id").agg(
        F.min("event_date").alias("first_event_date"))
    signup = read_accounts(spark, data_dir).where(F.col("signup_date").isNotNull()).groupBy("user_id").agg(
        F.min("signup_date").alias("signup_date"))
    joined = first.join(signup, "user_id")
    return joined.select("user_id", "signup_date", "first_event_date",
                         F.datediff("first_event_date", "signup_date").cast("int").alias("lag_days"))


def activity_after_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with events timed after their first recorded deletion.

    Events are first counted by user and day, so a busy account is one row a
    day in the join.  Single events are only compared on the day of deletion.
    """
    deleted = read_accounts(spark, data_dir).where(F.col("status") == "deleted").groupBy("user_id").agg(
        F.min("updated_at").alias("deleted_at")).withColumn("deleted_on", F.to_date("deleted_at"))
    events = read_events(spark, data_dir).where(F.col("user_id").isNotNull()).select(
        "user_id", "event_time", F.to_date("event_time").alias("day"))
    per_day = events.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last"))
    later = per_day.join(deleted, "user_id").where(F.col("day") > F.col("deleted_on"))
    same_day = events.join(deleted.withColumn("day", F.col("deleted_on")), ["user_id", "day"]).where(
        F.col("event_time") > F.col("deleted_at"))
    columns = ["user_id", "deleted_at", "n", "last"]
    after = later.select(columns).union(
        same_day.select("user_id", "deleted_at", F.lit(1).alias("n"), F.col("event_time").alias("last")))
    return after.groupBy("user_id", "deleted_at").agg(
        F.sum("n").alias("events_after"), F.max("last").alias("last_event_time"))


def current_account_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_versions(A.normalize_country(read_accounts(spark, data_dir)))


def active_users_by_country(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                            end: dt.date = SPAN_END) -> DataFrame:
    """Per date and current account country: daily, weekly and monthly active users."""
    country = current_account_attributes(spark, data_dir).select("user_id", "country")
    snaps = all_snapshots(spark, data_dir, start, end).select(
        "user_id", "snapshot_date", "is_daily_active", "is_weekly_active", "is_monthly_active")
    joined = snaps.join(country, "user_id", "left").withColumn(
        "country", F.coalesce(F.col("country"), F.lit("UNKNOWN")))
    return joined.groupBy("snapshot_date", "country").agg(
        F.sum("is_daily_active").cast("long").alias("dau"),
        F.sum("is_weekly_active").cast("long").alias("wau"),
        F.sum("is_monthly_active").cast("long").alias("mau"))


def report_excluding_service_accounts(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START,
                                      end: dt.date = SPAN_END, excluded: tuple[str, ...] = ("service", "test")
                                      ) -> DataFrame:
    """The active user report without users whose current version is an automated or test account."""
    feed = read_accounts(spark, data_dir).where(F.col("user_id").isNotNull())
    latest = feed.groupBy("user_id").agg(F.max("updated_at").alias("updated_at"))
    flagged = (feed.join(latest, ["user_id", "updated_at"])
                   .where(F.col("account_type").isin(*excluded)).select("user_id").distinct())
    snaps = all_snapshots(spark, data_dir, start, end).join(flagged, "user_id", "left_anti")
    return M.active_user_report(snaps, start, end)


# DuckDB statements of what some of these jobs return, over the raw tables.

ACTIVITY_AFTER_DELETION_SQL = """
    SELECT e.user_id, d.deleted_at, count(*) AS events_after, max(e.event_time) AS last_event_time
    FROM activity_events e
    JOIN (SELECT user_id, min(updated_at) AS deleted_at FROM user_accounts
          WHERE status = 'deleted' GROUP BY user_id) d ON e.user_id = d.user_id AND e.event_time > d.deleted_at
    GROUP BY e.user_id, d.deleted_at
"""

ORPHAN_ACTIVITY_USERS_SQL = """
    SELECT user_id, count(*) AS rows, min(event_date) AS first_event_date, max(event_date) AS last_event_date
    FROM activity_events
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_accounts WHERE user_id IS NOT NULL)
    GROUP BY user_id
"""

SIGNUP_TO_FIRST_ACTIVITY_SQL = """
    WITH f AS (SELECT user_id, min(event_date) AS first_event_date FROM activity_events
               WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
               GROUP BY user_id),
    s AS (SELECT user_id, min(signup_date) AS signup_date FROM user_accounts
          WHERE signup_date IS NOT NULL GROUP BY user_id)
    SELECT user_id, signup_date, first_event_date, CAST(first_event_date - signup_date AS INTEGER) AS lag_days
    FROM f JOIN s USING (user_id)
"""

_EXCLUDING_TEMPLATE = """
    WITH latest AS (SELECT user_id, max(updated_at) AS updated_at FROM user_accounts GROUP BY user_id),
    excluded AS (SELECT DISTINCT a.user_id FROM user_accounts a JOIN latest USING (user_id, updated_at)
                 WHERE a.account_type IN ('service', 'test'))
    SELECT snapshot_date,
           CAST(sum(is_monthly_active) AS BIGINT) AS monthly_active_users,
           CAST(sum(is_weekly_active) AS BIGINT) AS weekly_active_users,
           CAST(sum(is_daily_active) AS BIGINT) AS daily_active_users,
           CAST(sum(num_likes_7d) AS BIGINT) AS num_likes_7d, CAST(sum(num_likes_30d) AS BIGINT) AS num_likes_30d,
           CAST(sum(num_comments_7d) AS BIGINT) AS num_comments_7d,
           CAST(sum(num_comments_30d) AS BIGINT) AS num_comments_30d,
           CAST(sum(num_shares_7d) AS BIGINT) AS num_shares_7d, CAST(sum(num_shares_30d) AS BIGINT) AS num_shares_30d
    FROM ({snapshots}) WHERE user_id NOT IN (SELECT user_id FROM excluded)
    GROUP BY snapshot_date
"""


REPORT_EXCLUDING_SERVICE_ACCOUNTS_SQL = _EXCLUDING_TEMPLATE.replace("{snapshots}", BACKFILL_SNAPSHOTS_SQL)
