"""Cumulative history: golden values, edge cases and agreement of the three builds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.operators import history as H
from rollcall.operators.daily import daily_activity, trailing_totals
from rollcall.spec import DEFAULT_SPEC

D = dt.date
EVENT_DDL = "user_id long, event_type string, event_date date"

# The worked example: three users in January 2023.
SEED_EVENTS = [
    (1, "like", D(2023, 1, 1)), (1, "like", D(2023, 1, 2)), (1, "like", D(2023, 1, 3)),
    (1, "share", D(2023, 1, 4)), (1, "comment", D(2023, 1, 5)), (1, "comment", D(2023, 1, 30)),
    (1, "comment", D(2023, 1, 31)), (2, "like", D(2023, 1, 30)), (2, "share", D(2023, 1, 31)),
    (3, "like", D(2023, 1, 31)),
]
START, END = D(2023, 1, 1), D(2023, 1, 31)


def rows_by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def empty_history(spark):
    return spark.createDataFrame([], DEFAULT_SPEC.history_schema())


def step_loop(spark, daily, start, end, previous=None):
    """Apply the one-day step day after day (the reference behaviour the range build must equal)."""
    prev = previous if previous is not None else empty_history(spark)
    out = []
    day = start
    while day <= end:
        snap = H.cumulative_snapshot(prev, daily, day)
        rows = snap.collect()
        out.extend(rows)
        prev = spark.createDataFrame(rows, DEFAULT_SPEC.snapshot_schema())
        day += dt.timedelta(days=1)
    return out


@pytest.fixture(scope="module")
def seed_daily(spark):
    events = spark.createDataFrame(SEED_EVENTS, EVENT_DDL)
    return daily_activity(events, start=START, end=END)


def test_daily_rows(seed_daily):
    got = rows_by_key(seed_daily.where(F.col("snapshot_date") == END), "user_id")
    assert {k[0]: (v["is_active_today"], v["num_likes"], v["num_comments"], v["num_shares"]) for k, v in got.items()} == {
        1: (1, 0, 1, 0), 2: (1, 0, 0, 1), 3: (1, 1, 0, 0)}


def test_golden_snapshots(seed_daily):
    snaps = rows_by_key(H.backfill(seed_daily, START, END), "snapshot_date", "user_id")
    def z(n):
        return [0] * n

    expected = {
        (D(2023, 1, 30), 1): ([1] + z(24) + [1] * 5, z(27) + [1] * 3, z(26) + [1] + z(3), [1] + z(24) + [1] + z(4),
                              (0, 1, 0), (3, 2, 1)),
        (D(2023, 1, 30), 2): ([1], [1], [0], [0], (1, 0, 0), (1, 0, 0)),
        (D(2023, 1, 31), 1): ([1, 1] + z(24) + [1] * 4, z(28) + [1, 1], z(27) + [1, 0, 0], [1, 1] + z(24) + [1] + z(3),
                              (0, 2, 0), (2, 3, 1)),
        (D(2023, 1, 31), 2): ([1, 1], [0, 1], [1, 0], [0, 0], (1, 0, 1), (1, 0, 1)),
        (D(2023, 1, 31), 3): ([1], [1], [0], [0], (1, 0, 0), (1, 0, 0)),
    }
    for key, (act, like, share, comment, s7, s30) in expected.items():
        r = snaps[key]
        assert r["activity_array"] == act
        assert r["like_array"] == like
        assert r["share_array"] == share
        assert r["comment_array"] == comment
        assert (r["num_likes_7d"], r["num_comments_7d"], r["num_shares_7d"]) == s7
        assert (r["num_likes_30d"], r["num_comments_30d"], r["num_shares_30d"]) == s30
        assert (r["is_daily_active"], r["is_weekly_active"], r["is_monthly_active"]) == (1, 1, 1)


def test_trailing_totals_30_and_31_days(spark):
    events = spark.createDataFrame(SEED_EVENTS, EVENT_DDL)
    assert tuple(trailing_totals(events, END, 30).first()) == (3, 4, 3, 2)
    assert tuple(trailing_totals(events, END, 31).first()) == (3, 5, 3, 2)


@pytest.mark.parametrize(
    "offset, flags, activity",
    [(1, (0, 1, 1), [0, 1]), (6, (0, 1, 1), None), (7, (0, 0, 1), None),
     (29, (0, 0, 1), [0] * 29 + [1]), (30, (0, 0, 0), [0] * 30)],
)
def test_window_edges(spark, offset, flags, activity):
    ds = D(2024, 3, 1)
    first = ds - dt.timedelta(days=offset)
    events = spark.createDataFrame([(7, "like", first)], EVENT_DDL)
    daily = daily_activity(events, start=first, end=ds)
    snap = H.backfill(daily, first, ds).where(F.col("snapshot_date") == ds).collect()
    assert len(snap) == 1
    r = snap[0]
    assert (r["is_daily_active"], r["is_weekly_active"], r["is_monthly_active"]) == flags
    if activity is not None:
        assert r["activity_array"] == activity
    assert r["num_likes_30d"] == (1 if offset < 30 else 0)


def test_activity_only_duplicates_and_null_keys(spark):
    ds = D(2024, 3, 1)
    rows = [(5, "view", ds), (6, None, ds), (7, "LIKE", ds), (8, "like", ds), (8, "like", ds), (8, "like", ds),
            (None, "like", ds)]
    daily = daily_activity(spark.createDataFrame(rows, EVENT_DDL), start=ds, end=ds)
    got = rows_by_key(H.backfill(daily, ds, ds), "user_id")
    assert set(k[0] for k in got) == {5, 6, 7, 8}
    for user in (5, 6, 7):
        assert got[(user,)]["activity_array"] == [1] and got[(user,)]["like_array"] == [0]
    assert got[(8,)]["like_array"] == [3] and got[(8,)]["num_likes_7d"] == 3


def test_explicit_zero_row_and_empty_day(spark):
    d0, d1 = D(2024, 3, 1), D(2024, 3, 2)
    daily = spark.createDataFrame([(1, 1, 1, 0, 0, d0), (1, 0, 0, 0, 0, d1), (2, 0, 0, 0, 0, d1)],
                                  DEFAULT_SPEC.daily_schema())
    snaps = rows_by_key(H.backfill(daily, d0, d1), "snapshot_date", "user_id")
    assert snaps[(d1, 1)]["activity_array"] == [0, 1]
    assert (d1, 2) not in snaps
    step = H.cumulative_snapshot(H.backfill_history(daily, d0, d0), daily, d1).collect()
    assert [(r["user_id"], r["activity_array"]) for r in step] == [(1, [0, 1])]


def test_builds_agree_on_real_data(spark, small_dir):
    from rollcall.sources import read_events

    start, end = D(2026, 1, 1), D(2026, 1, 12)
    daily = daily_activity(read_events(spark, small_dir), start=start, end=end).cache()
    ranged = H.backfill(daily, start, end).cache()
    looped = spark.createDataFrame(step_loop(spark, daily, start, end), DEFAULT_SPEC.snapshot_schema())
    assert ranged.count() == looped.count()
    assert ranged.exceptAll(looped).count() == 0
    for day in (start, D(2026, 1, 7), end):
        as_of = H.snapshot_as_of(daily, day, start)
        assert as_of.exceptAll(ranged.where(F.col("snapshot_date") == day)).count() == 0
        assert ranged.where(F.col("snapshot_date") == day).exceptAll(as_of).count() == 0


def test_resume_from_previous_equals_full_range(spark, small_dir):
    from rollcall.sources import read_events

    start, mid, end = D(2026, 1, 1), D(2026, 2, 10), D(2026, 3, 20)
    daily = daily_activity(read_events(spark, small_dir), start=start, end=end).cache()
    full = H.backfill(daily, start, end).cache()
    previous = H.backfill_history(daily, start, mid - dt.timedelta(days=1)).where(
        F.col("snapshot_date") == mid - dt.timedelta(days=1))
    resumed = H.backfill(daily, mid, end, previous=previous)
    tail = full.where(F.col("snapshot_date") >= mid)
    assert resumed.exceptAll(tail).count() == 0 and tail.exceptAll(resumed).count() == 0


def test_laws_on_real_data(spark, small_dir):
    from rollcall.sources import read_events

    start, end = D(2026, 1, 1), D(2026, 4, 30)
    snaps = H.backfill(daily_activity(read_events(spark, small_dir), start=start, end=end), start, end)
    bad = snaps.where(
        (F.col("is_daily_active") > F.col("is_weekly_active")) | (F.col("is_weekly_active") > F.col("is_monthly_active"))
        | (F.col("num_likes_7d") > F.col("num_likes_30d")) | (F.size("activity_array") > 30)
        | (F.size("like_array") != F.size("activity_array")))
    assert bad.count() == 0
    assert snaps.groupBy("user_id", "snapshot_date").count().where(F.col("count") > 1).count() == 0


def test_history_round_trip(spark, seed_daily):
    hist = H.backfill_history(seed_daily, START, END).where(F.col("snapshot_date") == END)
    back = H.history_to_daily(hist)
    original = seed_daily.where(F.col("snapshot_date") >= END - dt.timedelta(days=29))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_range_build_keeps_users_idle_for_longer_than_the_arrays_reach(spark):
    # Made-up users: active long before the range, on both sides of it, only in it.
    start, end = dt.date(2026, 3, 1), dt.date(2026, 4, 30)
    days = {1: [dt.date(2026, 1, 2)], 2: [dt.date(2026, 1, 2), dt.date(2026, 4, 20)], 3: [dt.date(2026, 3, 5)]}
    rows = [(u, 1, 2, 0, 1, d) for u, active in days.items() for d in active]
    daily = spark.createDataFrame(rows, DEFAULT_SPEC.daily_schema())
    built = H.backfill(daily, start, end, previous=H.snapshot_as_of(daily, start - dt.timedelta(days=1))).collect()
    assert len(built) == 61 + 61 + 57
    for r in built:
        active = [int(r["snapshot_date"] - dt.timedelta(days=i) in days[r["user_id"]]) for i in range(30)]
        length = min(30, (r["snapshot_date"] - min(days[r["user_id"]])).days + 1)
        assert r["activity_array"] == active[:length] and r["like_array"] == [2 * a for a in active[:length]]
        assert (r["is_weekly_active"], r["num_likes_30d"]) == (max(active[:7]), 2 * sum(active))


def test_stored_range_build_moves_stretches_of_history_by_date(spark, small_dir):
    from rollcall.plans.common import span_daily

    start, end = D(2026, 1, 1), D(2026, 2, 15)
    daily = span_daily(spark, small_dir, start, end)
    previous = H.backfill(daily, start, D(2026, 1, 7)).where(F.col("snapshot_date") == D(2026, 1, 7))
    for first, before in ((start, None), (D(2026, 1, 8), previous)):
        rows = H.backfill_by_date(daily, first, end, previous=before)
        expected = H.backfill(daily, first, end, previous=before)
        assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
        dates = rows.groupBy(F.spark_partition_id()).agg(F.count_distinct("snapshot_date").alias("n"))
        assert dates.agg(F.max("n")).first()[0] <= H.STRETCH_DAYS
