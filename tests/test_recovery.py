"""Failed reruns, gaps, and events that arrive out of order: nothing may vanish."""

import datetime as dt

import pytest
from rollcall.plans.common import every_day

DAYS = [dt.date(2026, 1, d) for d in range(1, 13)]


def event(user, day, loaded=None, kind="like"):
    at = dt.datetime.combine(day, dt.time(12))
    return (user, kind, day, at, loaded or at, "web", 1)


def test_report_has_dates_without_data(spark):
    report = spark.createDataFrame([(DAYS[1], 5)], "snapshot_date date, users long")
    assert sorted(tuple(r) for r in every_day(report, DAYS[0], DAYS[2]).collect()) == [
        (DAYS[0], 0), (DAYS[1], 5), (DAYS[2], 0)]
