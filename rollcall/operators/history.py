"""Rolling newest-first history arrays: the one-day step and the range build.

Three ways to produce the same snapshot rows:

* :func:`advance_history` / :func:`cumulative_snapshot` -- the daily step:
  yesterday's snapshot full-outer-joined with today's daily rows, every array
  rolled forward one day.  It reads one day of daily rows and one snapshot.
* :func:`backfill` -- every snapshot of a date range in one job.  Daily rows
  are shuffled once by key and become one dense history per key, of which
  every snapshot takes its slice.  No date spine is joined and no per-day
  loop runs.
* :func:`snapshot_as_of` -- one date straight from the daily rows, with the
  same plan as the range build.

All three agree row for row; the tests hold them to that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.arrays import (
    bounded_prepend,
    prefix_any,
    prefix_sum,
)
from rollcall.functions.dates import day_number, from_day_number
from rollcall.spec import DEFAULT_SPEC, ActivitySpec

_DAY = "_day"
_FIRST = "_first_day"
_TARGET = "_target_day"
_LAST = "_last_day"

# Snapshots to be stored are spread over tasks as histories of this many dates each.
STRETCH_DAYS = 10
SNAPSHOTS_PER_TASK = 500_000


def _value_columns(spec: ActivitySpec) -> list[tuple[str, str]]:
    """(daily column, history array) pairs, activity first."""
    return [(spec.activity_daily, spec.activity_array), *[(m.daily, m.array) for m in spec.metrics]]


def _has_activity(spec: ActivitySpec) -> Column:
    above = " OR ".join(f"`{d}` > 0" for d, _ in _value_columns(spec))
    return F.expr(f"coalesce({above}, false)")


# ---------------------------------------------------------------------------
# The daily step
# ---------------------------------------------------------------------------

def advance_history(previous: DataFrame, daily: DataFrame, ds: dt.date,
                    spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Roll yesterday's history forward to ``ds`` with today's daily rows.

    ``previous`` is read at ``ds - 1`` and ``daily`` at ``ds``; both filters sit
    below the join so they reach the scans.  Keys found on either side are
    kept: a new key starts one-element arrays, a key without events today gets
    a leading zero, and every row is stamped ``ds``.  An all-zero daily row is
    treated like a missing one.  ``daily`` must hold at most one row per key
    and day, as the stored daily table does.
    """
    yesterday = ds - dt.timedelta(days=1)
    prev = previous.where(F.col(spec.snapshot_date) == F.lit(yesterday)).select(spec.key, *spec.history_arrays)
    today = (daily.where((F.col(spec.snapshot_date) == F.lit(ds)) & _has_activity(spec))
                  .select(spec.key, *[d for d, _ in _value_columns(spec)]))
    merged = prev.join(today, spec.key, "full")
    arrays = [bounded_prepend(F.col(a), F.col(d), spec.retention).alias(a) for d, a in _value_columns(spec)]
    return merged.select(spec.key, *arrays, F.lit(ds).alias(spec.snapshot_date))


def derive_snapshot(history: DataFrame, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Add the activity flags and window sums to history rows, in stored column order.

    Flags and sums are array prefixes evaluated row by row: no unnesting,
    regrouping or join is needed.
    """
    flags = [prefix_any(spec.activity_array, w).alias(name) for name, w in spec.flag_windows]
    sums = [prefix_sum(m.array, w).cast(spec.count_type).alias(m.window_column(w))
            for w in spec.sum_windows for m in spec.metrics]
    return history.select(spec.key, *flags, *spec.stored_arrays, *sums, spec.snapshot_date)


def cumulative_snapshot(previous: DataFrame, daily: DataFrame, ds: dt.date,
                        spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """The full snapshot for ``ds``: :func:`advance_history` plus flags and window sums.

    When ``previous`` is a stored snapshot (it carries the window sums), each
    sum is updated in O(1): yesterday's sum plus today's value minus the value
    that leaves the window.  Otherwise the sums are read off the new arrays.
    """
    sums_known = all(c in previous.columns for c in spec.sum_columns)
    if not sums_known:
        return derive_snapshot(advance_history(previous, daily, ds, spec), spec)
    # Expressions are written as text: built from column functions, they take longer than a small day's data.
    yesterday = ds - dt.timedelta(days=1)
    prev = previous.where(F.col(spec.snapshot_date) == F.lit(yesterday)).selectExpr(
        f"`{spec.key}`", *[f"`{a}`" for a in spec.history_arrays], *[f"`{c}` AS `_prev_{c}`" for c in spec.sum_columns])
    today = (daily.where((F.col(spec.snapshot_date) == F.lit(ds)) & _has_activity(spec))
                  .select(spec.key, *[d for d, _ in _value_columns(spec)]))
    kind = spec.count_type.simpleString()

    def count(value: str) -> str:
        return f"coalesce(cast({value} AS bigint), 0L)"

    rolled = prev.join(today, spec.key, "full").selectExpr(
        f"`{spec.key}`",
        *[f"slice(concat(array(cast(coalesce(`{d}`, 0) AS int)), coalesce(`{a}`, cast(array() AS array<int>))), 1, "
          f"{spec.retention}) AS `{a}`" for d, a in _value_columns(spec)],
        *[f"cast({count(f'`_prev_{m.window_column(w)}`')} + {count(f'`{m.daily}`')} "
          f"- {count(f'try_element_at(`{m.array}`, {w})')} AS {kind}) AS `{m.window_column(w)}`"
          for w in spec.sum_windows for m in spec.metrics],
    )
    flags = [f"if(array_max(slice(`{spec.activity_array}`, 1, {w})) > 0, 1, 0) AS `{name}`" for name, w in spec.flag_windows]
    return rolled.selectExpr(f"`{spec.key}`", *flags, *[f"`{c}`" for c in (*spec.stored_arrays, *spec.sum_columns)],
                             f"DATE '{ds.isoformat()}' AS `{spec.snapshot_date}`")


# ---------------------------------------------------------------------------
# Sparse day points and their dense arrays
# ---------------------------------------------------------------------------

def daily_points(daily: DataFrame, spec: ActivitySpec = DEFAULT_SPEC,
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily rows as (key, day number, first day, values); a key's first day is its day."""
    d = F.col(spec.snapshot_date)
    rows = daily.where(F.col(spec.key).isNotNull() & d.isNotNull())
    if start is not None:
        rows = rows.where(d >= F.lit(start))
    if end is not None:
        rows = rows.where(d <= F.lit(end))
    rows = rows.where(_has_activity(spec))
    return rows.select(
        spec.key,
        day_number(d).alias(_DAY),
        day_number(d).alias(_FIRST),
        *[F.coalesce(F.col(dc), F.lit(0)).cast("int").alias(a) for dc, a in _value_columns(spec)],
    )


def history_points(history: DataFrame, spec: ActivitySpec = DEFAULT_SPEC, keep_anchor: bool = True) -> DataFrame:
    """Unroll history rows into day points.

    Element ``i`` of a row dated ``D`` becomes a point on ``D - i``.  Only days
    with a value above zero become points, plus, when ``keep_anchor`` is set,
    the row's own date: it carries the key's first day (``D - length + 1``) so
    that an idle key keeps its history length.
    """
    arrays = spec.history_arrays
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    length = F.size(F.col(spec.activity_array))
    base = history.select(
        spec.key,
        day_number(F.col(spec.snapshot_date)).alias("_snap"),
        (day_number(F.col(spec.snapshot_date)) - length + 1).alias(_FIRST),
        F.posexplode_outer(zipped).alias("_pos", "_vals"),
    ).withColumn("_pos", F.coalesce("_pos", F.lit(0)))
    any_value = F.lit(False)
    for a in arrays:
        any_value = any_value | (F.col(f"_vals.{a}") > 0)
    keep = any_value | (F.col("_pos") == 0) if keep_anchor else any_value
    return base.where(keep).select(
        spec.key,
        (F.col("_snap") - F.col("_pos")).alias(_DAY),
        F.col(_FIRST),
        *[F.coalesce(F.col(f"_vals.{a}"), F.lit(0)).cast("int").alias(a) for a in arrays],
    )


# ---------------------------------------------------------------------------
# Range build
# ---------------------------------------------------------------------------

def _history_from_points(points: DataFrame, spec: ActivitySpec, emit_from: dt.date, emit_to: dt.date,
                         with_windows: bool = False, parts: int | None = None) -> DataFrame:
    """History rows for every day of ``[emit_from, emit_to]`` from sparse day points.

    Points are hash-partitioned by key once and sorted by day.  Each becomes a
    *run*: its value followed by a zero per idle day back to the previous one.
    Put together newest first, a key's runs are its dense history up to
    ``emit_to``, built once per key.  The arrays of any day are slices of it.

    With ``with_windows`` the flag and window-sum columns are added too: a
    w-day sum at day D is the running total at D minus the one at D - w, two
    elements read instead of a w-element sum.  Points too old to reach into a
    snapshot of the range only count for the key's first day.

    With ``parts`` the rows come out grouped by date: see :func:`_by_stretch`.
    """
    n = spec.retention
    from_no = (emit_from - dt.date(1970, 1, 1)).days
    to_no = (emit_to - dt.date(1970, 1, 1)).days
    before = from_no - n  # the last day that no array reaches
    arrays = spec.history_arrays
    totals = arrays if with_windows else []

    by_key = Window.partitionBy(spec.key).orderBy(_DAY)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day, recent = F.col(_DAY), F.col(_DAY) > before
    linked = points.select(
        spec.key, _DAY, _FIRST, *arrays,
        F.greatest(F.lag(_DAY).over(by_key), F.lit(before)).alias("_previous"),
        *[F.sum(F.when(recent, F.col(a)).cast("long")).over(running).alias(f"_total_{a}") for a in totals],
    )
    idle = F.greatest(day - F.coalesce("_previous", day - 1) - 1, F.lit(0))
    # The total before a point is its own total minus its value; idle days repeat it.
    runs = linked.select(spec.key, _DAY, _FIRST, F.when(recent, F.struct(
        _DAY, *[F.concat(F.array(a), F.array_repeat(F.lit(0), idle)).alias(a) for a in arrays],
        *[F.concat(F.array(f"_total_{a}"), F.array_repeat(F.col(f"_total_{a}") - F.col(a), idle)).alias(f"_total_{a}")
          for a in totals])).alias("_run"))

    newest_first = F.sort_array(F.collect_list("_run"), asc=False)
    first = F.min(_FIRST)
    oldest, newest = (F.coalesce(f(F.when(recent, day)), F.lit(before + 1)) for f in (F.min, F.max))
    later, earlier = F.lit(to_no) - newest, F.greatest(oldest - first, F.lit(0))
    none = F.max(F.when(recent, day)).isNull()

    def dense(name: str, latest: Column) -> Column:
        return F.concat(F.array_repeat(latest, later + none.cast("int")), F.flatten(newest_first[name]),
                        F.array_repeat(F.lit(0).cast("int"), F.least(earlier, F.lit(n))))

    by_user = runs.groupBy(spec.key).agg(
        first.alias(_FIRST), *[dense(a, F.lit(0)).alias(a) for a in arrays],
        *[F.concat(F.array_repeat(F.coalesce(F.get(F.flatten(newest_first[f"_total_{a}"]), F.lit(0)), F.lit(0).cast("long")), later),
                   F.flatten(newest_first[f"_total_{a}"])).alias(f"_total_{a}") for a in totals])

    target, last, oldest_target = F.col(_TARGET), F.lit(to_no), F.greatest(_FIRST, F.lit(from_no))
    by_user = by_user.where(F.col(_FIRST) <= to_no)
    if parts:
        by_user = _by_stretch(by_user, spec, from_no, to_no, totals, parts)
        last, oldest_target = F.col(_LAST), F.greatest(oldest_target, F.col(_LAST) - (STRETCH_DAYS - 1))
    rows = by_user.select("*", F.explode(F.sequence(oldest_target, last)).alias(_TARGET))
    back = last - target
    length = F.least(F.lit(n), target - F.col(_FIRST) + 1)
    history = [F.slice(a, back + 1, length).alias(a) for a in arrays]
    if not with_windows:
        return rows.select(spec.key, *history, from_day_number(target).alias(spec.snapshot_date))

    def window_total(array: str, days: int) -> Column:
        at, zero = F.col(f"_total_{array}"), F.lit(0).cast("long")
        return F.coalesce(F.get(at, back), zero) - F.coalesce(F.get(at, back + days), zero)

    flags = [(window_total(spec.activity_array, w) > 0).cast("int").alias(name) for name, w in spec.flag_windows]
    sums = [window_total(m.array, w).cast(spec.count_type).alias(m.window_column(w))
            for w in spec.sum_windows for m in spec.metrics]
    return rows.select(
        spec.key, *flags, *history, *sums, from_day_number(target).alias(spec.snapshot_date),
    ).select(*spec.snapshot_columns)


def _by_stretch(by_user: DataFrame, spec: ActivitySpec, from_no: int, to_no: int, totals: list[str],
                parts: int) -> DataFrame:
    """Dense histories cut into stretches of dates, each stretch brought together in ``parts`` partitions.

    A stretch of a key is what the snapshots of its dates are slices of.  It is
    a fraction of their size, so moving it is cheaper than moving the snapshots.
    """
    oldest = F.greatest(_FIRST, F.lit(from_no))
    cut = by_user.select("*", F.explode(F.sequence(F.lit(to_no), oldest, F.lit(-STRETCH_DAYS))).alias(_LAST))
    back = F.lit(to_no) - F.col(_LAST)
    widest = max([w for _, w in spec.flag_windows] + list(spec.sum_windows))
    part = (back / STRETCH_DAYS).cast("int") * parts + F.pmod(F.xxhash64(spec.key), F.lit(parts)).cast("int")
    return cut.select(
        spec.key, _FIRST, _LAST, part.alias("_part"),
        *[F.slice(a, back + 1, STRETCH_DAYS - 1 + spec.retention).alias(a) for a in spec.history_arrays],
        *[F.slice(f"_total_{a}", back + 1, STRETCH_DAYS + widest).alias(f"_total_{a}") for a in totals],
    ).repartitionById(parts * -(-(to_no - from_no + 1) // STRETCH_DAYS), "_part")


def _range_points(daily: DataFrame, start: dt.date | None, end: dt.date, spec: ActivitySpec,
                  previous: DataFrame | None) -> DataFrame:
    points = daily_points(daily, spec, start, end)
    if previous is not None:
        if start is None:
            raise ValueError("a previous history needs the start day it precedes")
        seed = previous.where(F.col(spec.snapshot_date) == F.lit(start - dt.timedelta(days=1)))
        points = points.unionByName(history_points(seed, spec, keep_anchor=True))
    return points


def backfill_history(daily: DataFrame, start: dt.date, end: dt.date, spec: ActivitySpec = DEFAULT_SPEC,
                     previous: DataFrame | None = None) -> DataFrame:
    """History rows (key, arrays, snapshot_date) for every day of ``[start, end]``.

    History starts empty on ``start`` unless ``previous`` holds the history rows
    of ``start - 1``, which then seed it.  The result equals applying
    :func:`advance_history` for each day in order, in one job with one shuffle
    of daily rows by key.
    """
    return _history_from_points(_range_points(daily, start, end, spec, previous), spec, start, end)


def backfill(daily: DataFrame, start: dt.date, end: dt.date, spec: ActivitySpec = DEFAULT_SPEC,
             previous: DataFrame | None = None) -> DataFrame:
    """Full snapshots (flags and sums included) for every day of ``[start, end]``."""
    return _history_from_points(_range_points(daily, start, end, spec, previous), spec, start, end, with_windows=True)


def backfill_by_date(daily: DataFrame, start: dt.date, end: dt.date, spec: ActivitySpec = DEFAULT_SPEC,
                     previous: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`backfill`, grouped by date for a table that is stored by date.

    Keys are counted first (roughly, in one pass over ``daily`` and ``previous``), so that
    the number of partitions follows the number of snapshots.
    """
    keys = daily.select(spec.key) if previous is None else daily.select(spec.key).union(previous.select(spec.key))
    known = keys.agg(F.approx_count_distinct(spec.key)).first()[0]
    return _history_from_points(_range_points(daily, start, end, spec, previous), spec, start, end, with_windows=True,
                                parts=-(-known * STRETCH_DAYS // SNAPSHOTS_PER_TASK) or 1)


def snapshot_history_as_of(daily: DataFrame, ds: dt.date, start: dt.date | None = None,
                           spec: ActivitySpec = DEFAULT_SPEC, previous: DataFrame | None = None) -> DataFrame:
    """History rows for the single date ``ds`` from daily rows dated ``[start, ds]``.

    Same plan as :func:`backfill_history`, emitting only ``ds``: each key's last
    active day yields its one row.
    """
    return _history_from_points(_range_points(daily, start, ds, spec, previous), spec, ds, ds)


def snapshot_as_of(daily: DataFrame, ds: dt.date, start: dt.date | None = None,
                   spec: ActivitySpec = DEFAULT_SPEC, previous: DataFrame | None = None) -> DataFrame:
    """Full snapshot for ``ds`` straight from daily rows."""
    return _history_from_points(_range_points(daily, start, ds, spec, previous), spec, ds, ds, with_windows=True)


def history_to_daily(history: DataFrame, spec: ActivitySpec = DEFAULT_SPEC) -> DataFrame:
    """Daily rows recovered from history arrays: one per key and day with any value above zero."""
    pts = history_points(history, spec, keep_anchor=False)
    return pts.select(
        spec.key,
        *[F.col(a).cast("int" if dc == spec.activity_daily else spec.count_type).alias(dc)
          for dc, a in _value_columns(spec)],
        from_day_number(F.col(_DAY)).alias(spec.snapshot_date),
    )
