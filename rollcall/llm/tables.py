"""Tables that a job keeps in the session's shared folder between its steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.storage import work_root

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
BUCKET_BYTES = 4 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running.
    """
    spark = df.sparkSession
    path = work_root(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _width(name: str, kind: T.DataType) -> Column:
    """About how many bytes a column's value takes; elements of a list count 8 for each of their fields."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(name)
    elif isinstance(kind, T.ArrayType):
        size = F.size(name) * 8 * (len(kind.elementType) if isinstance(kind.elementType, T.StructType) else 1)
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(0)).cast("long")


def small(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``rows`` rows and about ``size`` bytes.

    A larger one is returned as it is and joined by a shuffle.
    """
    width = reduce(Column.__add__, [_width(f.name, f.dataType) for f in df.schema])
    n, total = df.select(width.alias("width")).limit(rows + 1).agg(F.count("*"), F.sum("width")).first()
    return F.broadcast(df) if n <= rows and (total or 0) <= size else df


def bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """How many buckets keep ``total_bytes`` in groups that fit in one task's memory."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(total_bytes or 0) // BUCKET_BYTES))
