"""Declarative description of what a cumulative activity table tracks.

An :class:`ActivitySpec` names the entity key, the date columns, the count
metrics and the history horizon.  Every operator takes a spec, so a new metric
or a longer horizon is a new spec value rather than new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Metric:
    """A per-day count: rows whose ``type_column`` equals ``event_value``.

    ``name`` is the plural used in sum columns (``num_likes_7d``), ``daily``
    the daily-table column and ``array`` the history column.
    """

    name: str
    event_value: str
    daily: str
    array: str

    def predicate(self, type_column: str) -> Column:
        # Exact, byte-for-byte comparison: 'LIKE' or ' like' are not likes.
        return F.col(type_column) == F.lit(self.event_value)

    def window_column(self, days: int) -> str:
        return f"num_{self.name}_{days}d"


def metric(name: str, event_value: str, array_stem: str | None = None) -> Metric:
    stem = array_stem or event_value
    return Metric(name=name, event_value=event_value, daily=f"num_{name}", array=f"{stem}_array")


LIKES = metric("likes", "like")
COMMENTS = metric("comments", "comment")
SHARES = metric("shares", "share")
VIEWS = metric("views", "view")
SAVES = metric("saves", "save")


@dataclass(frozen=True)
class ActivitySpec:
    """What a cumulative activity table holds.

    ``retention`` is the history horizon N: arrays hold at most N days.
    ``flag_windows`` map a flag column to the number of trailing days in which
    any activity sets it; ``sum_windows`` are the trailing windows summed for
    every metric.  ``stored_array_order`` is the column order of the arrays in
    the stored snapshot table.
    """

    key: str = "user_id"
    event_date: str = "event_date"
    snapshot_date: str = "snapshot_date"
    type_column: str = "event_type"
    metrics: tuple[Metric, ...] = (LIKES, COMMENTS, SHARES)
    retention: int = 30
    activity_daily: str = "is_active_today"
    activity_array: str = "activity_array"
    flag_windows: tuple[tuple[str, int], ...] = (
        ("is_daily_active", 1),
        ("is_weekly_active", 7),
        ("is_monthly_active", 30),
    )
    sum_windows: tuple[int, ...] = (7, 30)
    stored_array_order: tuple[str, ...] | None = ("like_array", "share_array", "comment_array")
    count_type: T.DataType = field(default_factory=T.IntegerType)

    def __post_init__(self) -> None:
        if self.retention < 1:
            raise ValueError("retention must be at least 1 day")
        for name, days in self.flag_windows:
            if not 1 <= days <= self.retention:
                raise ValueError(f"flag window {name}={days} must be within 1..{self.retention}")
        for days in self.sum_windows:
            if not 1 <= days <= self.retention:
                raise ValueError(f"sum window {days} must be within 1..{self.retention}")
        names = [m.name for m in self.metrics]
        if len(set(names)) != len(names):
            raise ValueError("metric names must be unique")

    # -- column lists -----------------------------------------------------
    @property
    def daily_columns(self) -> list[str]:
        return [self.key, self.activity_daily, *[m.daily for m in self.metrics], self.snapshot_date]

    @property
    def history_arrays(self) -> list[str]:
        """Arrays in history order: activity first, then metrics in spec order."""
        return [self.activity_array, *[m.array for m in self.metrics]]

    @property
    def history_columns(self) -> list[str]:
        return [self.key, *self.history_arrays, self.snapshot_date]

    @property
    def stored_arrays(self) -> list[str]:
        metric_arrays = [m.array for m in self.metrics]
        order = self.stored_array_order
        if order is None or sorted(order) != sorted(metric_arrays):
            order = tuple(metric_arrays)
        return [self.activity_array, *order]

    @property
    def flag_columns(self) -> list[str]:
        return [name for name, _ in self.flag_windows]

    @property
    def sum_columns(self) -> list[str]:
        return [m.window_column(w) for w in self.sum_windows for m in self.metrics]

    @property
    def snapshot_columns(self) -> list[str]:
        return [self.key, *self.flag_columns, *self.stored_arrays, *self.sum_columns, self.snapshot_date]

    def with_metrics(self, *extra: Metric) -> "ActivitySpec":
        """A spec tracking the existing metrics plus ``extra`` ones."""
        return replace(self, metrics=(*self.metrics, *extra))

    def with_retention(self, days: int, sum_windows: tuple[int, ...] | None = None,
                       flag_windows: tuple[tuple[str, int], ...] | None = None) -> "ActivitySpec":
        return replace(
            self,
            retention=days,
            sum_windows=self.sum_windows if sum_windows is None else sum_windows,
            flag_windows=self.flag_windows if flag_windows is None else flag_windows,
        )

    # -- schemas ----------------------------------------------------------
    def daily_schema(self, key_type: T.DataType = T.LongType()) -> T.StructType:
        fields = [T.StructField(self.key, key_type), T.StructField(self.activity_daily, T.IntegerType())]
        fields += [T.StructField(m.daily, self.count_type) for m in self.metrics]
        fields.append(T.StructField(self.snapshot_date, T.DateType()))
        return T.StructType(fields)

    def history_schema(self, key_type: T.DataType = T.LongType()) -> T.StructType:
        fields = [T.StructField(self.key, key_type)]
        fields += [T.StructField(a, T.ArrayType(self.count_type)) for a in self.history_arrays]
        fields.append(T.StructField(self.snapshot_date, T.DateType()))
        return T.StructType(fields)

    def snapshot_schema(self, key_type: T.DataType = T.LongType()) -> T.StructType:
        fields = [T.StructField(self.key, key_type)]
        fields += [T.StructField(f, T.IntegerType()) for f in self.flag_columns]
        fields += [T.StructField(a, T.ArrayType(self.count_type)) for a in self.stored_arrays]
        fields += [T.StructField(c, self.count_type) for c in self.sum_columns]
        fields.append(T.StructField(self.snapshot_date, T.DateType()))
        return T.StructType(fields)


DEFAULT_SPEC = ActivitySpec()
