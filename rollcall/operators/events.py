"""Selecting and validating raw event rows.

``usable_events`` is the rule every activity metric starts from: a row counts
when it has a user and an event date inside the processed span.  Repeated
deliveries are kept, because the daily counts count every delivered row.

``event_check`` names the first validation rule an event breaks, which drives
ingestion (valid rows) and the quarantine (invalid rows with a reason).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_date
from rollcall.spec import DEFAULT_SPEC, ActivitySpec

# Validation rules in the order they are checked; the first failing one is the reason.
NULL_USER = "null_user"
NULL_DATE = "null_date"
OUT_OF_RANGE = "out_of_range"
DATE_MISMATCH = "date_mismatch"


def usable_events(events: DataFrame, spec: ActivitySpec = DEFAULT_SPEC,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows with a key and an event date, optionally inside ``[start, end]``."""
    cond = F.col(spec.key).isNotNull() & F.col(spec.event_date).isNotNull()
    if start is not None:
        cond = cond & (F.col(spec.event_date) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(spec.event_date) <= F.lit(end))
    return events.where(cond)


def event_check(start: dt.date, end: dt.date, key: str = "user_id", date: str = "event_date",
                time: str = "event_time") -> Column:
    """The first broken rule of an event row, or NULL for a valid row."""
    d = F.col(date)
    return (F.when(F.col(key).isNull(), F.lit(NULL_USER))
             .when(d.isNull(), F.lit(NULL_DATE))
             .when((d < F.lit(start)) | (d > F.lit(end)), F.lit(OUT_OF_RANGE))
             .when(F.col(time).isNull() | (d != utc_date(F.col(time))), F.lit(DATE_MISMATCH)))


def valid_events(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows passing every validation rule, columns unchanged, repeats kept."""
    return events.where(event_check(start, end).isNull())


def quarantined_events(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows failing a validation rule, with the first failing rule as ``reason``."""
    checked = events.withColumn("reason", event_check(start, end))
    return checked.where(F.col("reason").isNotNull())
