"""Date-partitioned table storage with per-day completion markers.

Tables are Parquet folders partitioned by a date column.  A day is replaced by
overwriting exactly its partition folder, so reruns never duplicate rows and a
day whose new result is empty ends up empty rather than stale.  After a day's
tables are written, a one-row marker records that the day is complete; jobs
that depend on the previous day check the marker, not the data.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("day", T.DateType()),
])


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (the shared location a
    cluster names for this purpose).  Only a local-mode session without that
    setting gets a private folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storage jobs")
        base = tempfile.mkdtemp(prefix="rollcall-")
    return posixpath.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist; any other failure must not pass for an empty table."""
    return error.getCondition() == "PATH_NOT_FOUND"


def partition_path(table: str, column: str, day: dt.date) -> str:
    return posixpath.join(table, f"{column}={day.isoformat()}")


def write_day(df: DataFrame, table: str, column: str, day: dt.date) -> None:
    """Replace partition ``day`` of ``table`` with ``df``'s rows (possibly none).

    ``df`` must hold only rows of that day; the partition column is carried by
    the folder name.
    """
    df.drop(column).write.mode("overwrite").parquet(partition_path(table, column, day))


def write_days(df: DataFrame, table: str, column: str, days: list[dt.date], days_with_rows: set[dt.date],
               grouped: bool = False) -> None:
    """Replace exactly the partitions ``days`` of ``table`` in one job.

    Rows are written with dynamic partition overwrite, which leaves other days
    untouched.  Dynamic overwrite cannot clear a day whose new result is empty,
    so the caller names the days that do have rows (usually known from a cheap
    aggregate over a date column) and every other day of ``days`` is then
    overwritten with an empty partition.  Rows are brought together by date
    first, with large dates split, so the number of files per date follows its
    size and not the number of tasks.  Rows that come ``grouped`` by date stay
    where they are.
    """
    day_list = sorted(set(days))
    rows = df.where(F.col(column).isin(day_list))
    if not grouped:
        rows = rows.hint("rebalance", F.col(column))
    (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(column)
         .parquet(table))
    empty = df.limit(0)
    for day in day_list:
        if day not in days_with_rows:
            write_day(empty, table, column, day)


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(table)


def read_day(spark: SparkSession, table: str, schema: T.StructType, column: str, day: dt.date,
             required: bool = False) -> DataFrame:
    """One partition of a table, read from its own folder.

    Only that folder is listed, however many days the table holds.  A day
    without a folder reads as no rows, unless it is ``required``.
    """
    try:
        return (spark.read.schema(schema).option("basePath", table)
                .parquet(partition_path(table, column, day)))
    except AnalysisException as error:
        if required or not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def markers_path(root: str) -> str:
    return posixpath.join(root, "_complete")


def _marker_path(root: str, table_name: str, day: dt.date) -> str:
    return posixpath.join(markers_path(root), f"table_name={table_name}", f"day={day.isoformat()}")


def _marker_rows(spark: SparkSession, rows: int | None = None) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.range(1).select(F.lit(now).alias("completed_at"), F.lit(rows).cast("long").alias("rows_written"))


def mark_complete(spark: SparkSession, root: str, table_name: str, day: dt.date, rows: int | None = None) -> None:
    """Record that ``table_name`` is complete for ``day``; written after the day's data."""
    _marker_rows(spark, rows).write.mode("overwrite").parquet(_marker_path(root, table_name, day))


def mark_days_complete(spark: SparkSession, root: str, table_names: list[str], days: list[dt.date]) -> None:
    """Record many (table, day) completions in one job, after their data is written."""
    _write_markers(_marker_rows(spark), root, [(t, d) for t in table_names for d in days])


def _write_markers(marker: DataFrame, root: str, pairs: list[tuple[str, dt.date]]) -> None:
    """Replace the markers of all (table, day) ``pairs`` by ``marker`` in one job."""
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(d).alias("day")) for t, d in pairs]))
    markers = marker.select("*", each.alias("_m")).select("completed_at", "rows_written", "_m.table_name", "_m.day")
    (markers.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "day").parquet(markers_path(root)))


def complete_days(spark: SparkSession, root: str, table_name: str) -> set[dt.date]:
    """Days recorded as complete for ``table_name`` (one small row per day)."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).option("basePath", markers_path(root)).parquet(
            posixpath.join(markers_path(root), f"table_name={table_name}"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return set()
    return {r[0] for r in markers.where("completed_at IS NOT NULL").select("day").distinct().collect()}


def is_complete(spark: SparkSession, root: str, table_name: str, day: dt.date) -> bool:
    """Whether ``table_name`` has a marker for ``day`` that has not been withdrawn."""
    try:
        marker = spark.read.schema(MARKER_SCHEMA).parquet(_marker_path(root, table_name, day))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False
    return not marker.where("completed_at IS NOT NULL").isEmpty()


def withdraw_days(spark: SparkSession, root: str, table_names: list[str], days: list[dt.date]) -> None:
    """Replace the markers of days about to be changed by ones without a completion time.

    Until such a day is marked again it counts as incomplete, so a run that
    fails halfway leaves no day that looks finished.
    """
    pairs = []
    for name in table_names:
        done = ({days[0]} if is_complete(spark, root, name, days[0]) else set()) if len(days) == 1 else (
            complete_days(spark, root, name))
        pairs += [(name, day) for day in sorted(done & set(days))]
    if pairs:
        _write_markers(_marker_rows(spark).withColumn("completed_at", F.lit(None).cast("timestamp")), root, pairs)
