"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

Distinct counts use mergeable HLL sketches: one sketch per day is stored and
any window of days is answered by merging stored sketches, never by
rescanning events.  Heavy hitters use a Misra-Gries summary per task, so no
task holds more than ``capacity`` counters, and the summaries merge by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^16 registers, about 0.4% standard error.
HLL_LG_K = 16


def daily_sketches(events: DataFrame, key: str = "user_id", day: str = "event_date",
                   lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of distinct keys per day (partial sketches merge before the shuffle)."""
    return events.groupBy(day).agg(F.hll_sketch_agg(F.col(key), lg_k).alias("sketch"))


def estimate_per_day(sketches: DataFrame, day: str = "event_date") -> DataFrame:
    return sketches.select(day, F.hll_sketch_estimate("sketch").cast("long").alias("approx_users"))


def trailing_estimates(sketches: DataFrame, window_days: int, start: dt.date, end: dt.date,
                       day: str = "event_date") -> DataFrame:
    """Distinct keys over the ``window_days`` days ending each date, merged from daily sketches.

    Each stored sketch is sent to the dates whose window holds its day, so a
    date merges at most ``window_days`` sketches of fixed size.
    """
    targets = sketches.select(
        F.explode(F.sequence(F.greatest(F.col(day), F.lit(start)),
                             F.least(F.date_add(day, window_days - 1), F.lit(end)))).alias("snapshot_date"),
        "sketch")
    merged = targets.groupBy("snapshot_date").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("snapshot_date", F.hll_sketch_estimate("sketch").cast("long").alias("approx_mau"))


def _misra_gries(capacity: int, key: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            for k, n in batch[key].value_counts().items():
                counters[k] = counters.get(k, 0) + int(n)
            if len(counters) > capacity:
                # Subtract the (capacity + 1)-th largest count from every counter and drop the rest.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        yield pd.DataFrame({key: list(counters.keys()), "count": list(counters.values())},
                           columns=[key, "count"]).astype({key: "int64", "count": "int64"})
    return summarize


def heavy_hitters(events: DataFrame, share: float, key: str = "user_id", capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with approximate counts.

    Each task keeps a Misra-Gries summary of at most ``capacity`` counters;
    a counter underestimates its key by at most (task rows) / (capacity + 1),
    so after summing the task summaries by key the total error is at most
    rows / (capacity + 1).  Keys are reported when their estimate reaches
    ``share`` minus that bound, so every key at or above ``share`` appears and
    the smallest reported key holds at least ``share - 2 / (capacity + 1)``.
    """
    rows = events.select(key).where(F.col(key).isNotNull())
    total = rows.count()
    summaries = rows.mapInPandas(_misra_gries(capacity, key), f"{key} long, count long")
    merged = summaries.groupBy(key).agg(F.sum("count").alias("approx_rows"))
    floor = share * total - total / (capacity + 1)
    return merged.where(F.col("approx_rows") >= F.lit(floor)).select(key, F.col("approx_rows").cast("long"))


def per_day_quantiles(events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                      key: str = "user_id", day: str = "event_date", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of rows per active key for each day."""
    per_key = events.groupBy(day, key).agg(F.count(F.lit(1)).alias("rows"))
    q = per_key.groupBy(day).agg(F.percentile_approx("rows", list(quantiles), accuracy).alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select(day, *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])
