"""Expressions over newest-first history arrays.

A history array holds one value per day, newest first: element ``i`` (0-based)
is the value on ``snapshot_date - i``.  Windows over the last ``w`` days are
array prefixes, so the helpers below work on prefixes.

Short windows are unrolled into element reads (``get`` returns NULL past the
end instead of failing), which keeps them inside generated code; long windows
fall back to the ``aggregate`` higher-order function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows up to this many days are unrolled into element reads.
UNROLL_LIMIT = 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_int_array() -> Column:
    return F.array().cast("array<int>")


def bounded_prepend(history: Column | str, today: Column | str, limit: int) -> Column:
    """Put today's value (0 when missing) in front of ``history`` and keep ``limit`` days.

    A missing history (a user seen for the first time) starts from an empty
    array, so the result is ``[today]``.
    """
    head = F.array(F.coalesce(_col(today), F.lit(0)).cast("int"))
    return F.slice(F.concat(head, F.coalesce(_col(history), empty_int_array())), 1, limit)


def prefix_sum(array: Column | str, days: int) -> Column:
    """Sum of the first ``days`` elements (fewer if the array is shorter), as a long."""
    a = _col(array)
    if days <= UNROLL_LIMIT:
        terms = [F.coalesce(F.try_element_at(a, F.lit(i + 1)).cast("long"), F.lit(0).cast("long")) for i in range(days)]
        return reduce(lambda x, y: x + y, terms)
    return F.aggregate(F.slice(a, 1, days), F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("long"))


def prefix_any(array: Column | str, days: int) -> Column:
    """1 when any of the first ``days`` elements is above zero, else 0."""
    top = F.array_max(F.slice(_col(array), 1, days))
    return F.when(top > 0, F.lit(1)).otherwise(F.lit(0))


def count_positive(array: Column | str, days: int | None = None) -> Column:
    """How many of the first ``days`` elements (all when ``None``) are above zero."""
    a = _col(array)
    if days is not None and days <= UNROLL_LIMIT:
        terms = [F.when(F.try_element_at(a, F.lit(i + 1)) > 0, F.lit(1)).otherwise(F.lit(0)) for i in range(days)]
        return reduce(lambda x, y: x + y, terms)
    part = a if days is None else F.slice(a, 1, days)
    return F.size(F.filter(part, lambda x: x > 0))


def leading_positive_run(activity: Column | str) -> Column:
    """Length of the run of non-zero elements at the front of a 0/1 activity array."""
    a = _col(activity)
    first_zero = F.array_position(a, 0)
    return F.when(first_zero == 0, F.size(a)).otherwise(first_zero - 1).cast("int")


def first_positive_position(activity: Column | str) -> Column:
    """0-based position of the first 1 in a 0/1 activity array, NULL when there is none."""
    pos = F.array_position(_col(activity), 1)
    return F.when(pos > 0, pos - 1).cast("int")


def idle_run(value: Column, day: Column, previous_day: Column, limit: int) -> Column:
    """A day's value followed by one zero per idle day back to ``previous_day``.

    Concatenating the runs of a key's active days, newest first, gives its
    dense newest-first history; runs never need more than ``limit`` elements.
    """
    zeros = F.least(day - previous_day - 1, F.lit(limit - 1)).cast("int")
    return F.concat(F.array(value.cast("int")), F.array_repeat(F.lit(0), zeros))


def runs_to_dense(runs_oldest_first: Column, length: Column) -> Column:
    """Dense newest-first array from the runs of consecutive active days, oldest first."""
    return F.slice(F.flatten(F.reverse(runs_oldest_first)), 1, length)


def shift_newest_first(array: Column, days_later: Column, length: Column, limit: int) -> Column:
    """The same history seen ``days_later`` days on, with zeros for the idle days.

    ``length`` is the target length; it never exceeds ``limit``.
    """
    zeros = F.array_repeat(F.lit(0), F.least(days_later, F.lit(limit)).cast("int"))
    return F.slice(F.concat(zeros, array), 1, length)
