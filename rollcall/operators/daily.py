"""From raw events to one row per user and active day, and the direct window scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.events import usable_events
from rollcall.spec import DEFAULT_SPEC, ActivitySpec


def daily_activity(events: DataFrame, spec: ActivitySpec = DEFAULT_SPEC,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per key and event date: an activity flag and one count per metric.

    Any usable row makes the key active that day, whatever its type; a metric
    counts the rows whose type equals the metric's value exactly.  Days without
    events produce no row.  The aggregation is partial per task before the
    shuffle, so a key holding a large share of all rows is reduced to one row
    per task and day before it moves.
    """
    rows = usable_events(events, spec, start, end)
    counts = [F.count_if(m.predicate(spec.type_column)).cast(spec.count_type).alias(m.daily) for m in spec.metrics]
    daily = rows.groupBy(spec.key, spec.event_date).agg(*counts)
    return daily.select(
        spec.key,
        F.lit(1).alias(spec.activity_daily),
        *[m.daily for m in spec.metrics],
        F.col(spec.event_date).alias(spec.snapshot_date),
    )


def trailing_totals(events: DataFrame, ds: dt.date, days: int = 30,
                    spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct active keys and per-metric counts over ``[ds - days + 1, ds]``, straight from events.

    This is the direct scan the cumulative table replaces: it reads ``days``
    days of events for every answer.  Output names keep the 30-day suffix
    whatever ``days`` is, as reports built on them expect.
    """
    lo = ds - dt.timedelta(days=days - 1)
    rows = usable_events(events, spec, lo, ds)
    return rows.agg(
        F.count_distinct(spec.key).alias("num_monthly_active_users"),
        *[F.count_if(m.predicate(spec.type_column)).alias(f"num_{m.name}_30d") for m in spec.metrics],
    )
