"""Reports over ranges, attributes and long horizons, experiments, merged accounts and restated logs."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from rollcall.operators.daily import daily_activity
from rollcall.plans import audience, customers, experiments
from rollcall.plans.common import span_daily

D = dt.date
CASES = [(audience.active_users_any_range, audience.ACTIVE_USERS_ANY_RANGE_SQL),
         (audience.active_users_cube, audience.ACTIVE_USERS_CUBE_SQL),
         (customers.multi_year_customer_report, customers.MULTI_YEAR_CUSTOMER_REPORT_SQL)]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: repr([v for v in r if not isinstance(v, float)]))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("activity_events", "user_accounts", "orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    found = job(spark, path)
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    found = ordered(found.collect())
    assert expected and len(found) == len(expected)
    assert all(x == y or x == pytest.approx(y) for x, y in zip(found, ordered(expected)))


def test_bitmaps_of_any_days(spark, small_dir):
    daily = span_daily(spark, small_dir)
    users = daily.select("user_id").distinct()
    known = spark.createDataFrame(audience.numbered_users(users.where("user_id % 3 = 0")).collect(), "user_id long, number long")
    new = spark.createDataFrame(audience.numbered_users(users, known).collect(), known.schema)
    numbers = known.union(new)
    assert numbers.select("number").distinct().count() == numbers.count() == users.count()
    bitmaps = spark.createDataFrame(audience.active_bitmaps(daily, numbers).collect(), "snapshot_date date, part long, users binary")
    r = random.Random(1)
    for n in (1, 2, 9, 40):
        days = r.sample([D(2026, 1, 1) + dt.timedelta(days=i) for i in range(125)], n)
        expected = daily.where(F.col("snapshot_date").isin(days)).select("user_id").distinct().count()
        assert audience.users_of_days(bitmaps, days) == expected


def test_new_orders_extend_stored_days(spark, small_dir):
    orders = spark.read.parquet(f"{small_dir}/orders.parquet")
    days = customers.customer_days(orders, D(1995, 1, 1), D(1996, 12, 31))
    nobody = spark.createDataFrame([], "o_custkey long, last_day date")
    whole, last = customers.extended(nobody, days)
    early, state = customers.extended(nobody, days.where("day < '1996-03-01'"))
    late, state = customers.extended(state, days.where("day >= '1996-03-01'"))
    assert same(whole, early.union(late)) and same(last, state)


def test_experiment_of_few_users(spark):
    # Made-up users: (before, after, treated) likes; everything else stays 0.
    cases = {(): (0, 0, 0.0, None, None), ((1, 2, True),): (1, 0, 0.0, None, None),
             ((1, 3, True), (3, 9, True), (2, 4, False), (4, 6, False)): (2, 2, 1.4, 2.4, None)}
    schema = "user_id long, activity_array array<int>, num_likes_30d int, num_comments_30d int, num_shares_30d int"
    for users, (treated, control, theta, effect, _) in cases.items():
        side = lambda i: spark.createDataFrame([(n, [0], u[i], 0, 0) for n, u in enumerate(users)], schema)
        groups = spark.createDataFrame([(n, u[2]) for n, u in enumerate(users)], "user_id long, treated boolean")
        found = {r["metric"]: r for r in experiments.experiment_effects(side(0), side(1), groups).collect()}
        likes = found["likes"]
        assert len(found) == 4 and (likes["treated_users"], likes["control_users"]) == (treated, control)
        assert likes["theta"] == pytest.approx(theta) and likes["effect"] == (effect and pytest.approx(effect))
        assert (likes["standard_error"] is None) == (effect is None)
