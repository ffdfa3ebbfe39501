"""Activity masks against history arrays, day sets in Python and DuckDB; small rows are made up for the tests."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rollcall.functions import masks
from rollcall.operators import compact
from rollcall.plans import compact as jobs

DS = dt.date(2026, 4, 30)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patterns_match_duckdb(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW activity_events AS SELECT * FROM read_parquet('{path}/activity_events.parquet')")
    found = jobs.user_activity_patterns(spark, path)
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({jobs.ACTIVITY_PATTERNS_SQL})").fetchall()
    assert expected and sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_streaks_of_every_short_mask(spark):
    table = spark.range(1 << 10).withColumn("m", F.col("id"))
    m = F.col("m")
    for r in table.select("id", masks.current_streak(m).alias("now"), masks.longest_streak(m, 10).alias("most"),
                          masks.days_since_active(m).alias("since"), masks.active_days(m, 7).alias("week")).collect():
        bits = f"{r['id']:010b}"[::-1]
        assert r["now"] == len(bits) - len(bits.lstrip("1")) and r["most"] == max(map(len, bits.split("0")))
        assert r["since"] == (bits.index("1") if "1" in bits else None) and r["week"] == bits[:7].count("1")


def test_daily_step(spark):
    schema = "user_id long, event_date date"
    before = spark.createDataFrame([(1, 1 << 29, DS - dt.timedelta(days=1)), (2, 1, DS - dt.timedelta(days=1)),
                                    (3, 1, DS)], "user_id long, active_mask long, snapshot_date date")
    events = spark.createDataFrame([(2, DS), (2, DS), (4, DS), (None, DS), (5, None), (6, DS + dt.timedelta(days=1))], schema)
    assert rows(compact.advance_masks(before, events, DS)) == [(1, 0, DS), (2, 3, DS), (4, 1, DS)]
    assert rows(compact.advance_masks(before.limit(0), events.limit(0), DS)) == []


def test_horizon_is_checked():
    with pytest.raises(ValueError):
        masks.last_days(63)
