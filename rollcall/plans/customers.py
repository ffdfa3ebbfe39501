"""The cumulative pattern on years of orders: horizons of thousands of days without arrays of that length.

Each day a customer ordered on is stored once, with the day of the order before.
In windows of ``H`` days a customer counts from the later of that day and ``H``
days after the one before, until ``H`` days after it.  So one small row for each active day
answers any horizon, is never changed, and a new day needs only each
customer's last order day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.plans.common import calendar
from rollcall.sources.readers import table_path
from rollcall.sources.storage import work_root

START, END = dt.date(1995, 1, 1), dt.date(2001, 7, 31)
HORIZONS = (30, 365, 2000)


def customer_days(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(o_custkey, day, num_orders, order_value)`` for each day of ``[start, end]`` with orders of a customer."""
    day = F.to_date("o_orderdate")
    return orders.where(F.col("o_custkey").isNotNull() & day.between(F.lit(start), F.lit(end))).groupBy(
        "o_custkey", day.alias("day")).agg(F.count("*").alias("num_orders"),
                                           F.coalesce(F.sum("o_totalprice"), F.lit(0.0)).alias("order_value"))


def extended(last_days: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Days to store for ``new`` customer days, and each customer's last day afterwards.

    ``last_days`` has ``o_custkey, last_day``; all days of ``new`` are later.  No older orders are read.
    """
    before = F.lag("day").over(Window.partitionBy("o_custkey").orderBy("day"))
    rows = new.withColumn("_before", before).join(last_days, "o_custkey", "left").select(
        *new.columns, F.coalesce("_before", "last_day").alias("previous_day"))
    last = last_days.unionByName(new.select("o_custkey", F.col("day").alias("last_day"))).groupBy("o_custkey").agg(
        F.max("last_day").alias("last_day"))
    return rows, last


def horizon_report(days: DataFrame, start: dt.date, end: dt.date, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Active customers, orders and their value per date and horizon, from stored customer days.

    Customers are one step up and one down for each stored day; orders are
    added up by date first, so windows only run over the dates.
    """
    spark = days.sparkSession
    each = F.explode(F.array(*map(F.lit, horizons))).alias("horizon_days")
    up = F.greatest("day", F.coalesce(F.expr("date_add(previous_day, horizon_days)"), F.col("day")))
    step = F.explode(F.array(F.struct(up.alias("date"), F.lit(1).alias("step")),
                             F.struct(F.expr("date_add(day, horizon_days)").alias("date"), F.lit(-1).alias("step")))).alias("s")
    steps = days.select("day", "previous_day", each).select("horizon_days", step).groupBy(
        "horizon_days", F.col("s.date").alias("snapshot_date")).agg(F.sum("s.step").alias("step"))
    orders = days.groupBy(F.col("day").alias("snapshot_date")).agg(
        F.sum("num_orders").alias("num_orders"), F.sum("order_value").alias("order_value"))
    dates = calendar(spark, start, end).select("snapshot_date", each).join(
        steps, ["snapshot_date", "horizon_days"], "left").join(orders, "snapshot_date", "left")
    by_date = Window.partitionBy("horizon_days").orderBy("snapshot_date")
    number = Window.partitionBy("horizon_days").orderBy(F.unix_date("snapshot_date"))
    windows = {h: number.rangeBetween(1 - h, 0) for h in horizons}

    def total(column: str) -> F.Column:
        chosen = F.when(F.lit(False), F.lit(None))
        for h, window in windows.items():
            chosen = chosen.when(F.col("horizon_days") == h, F.sum(column).over(window))
        return F.coalesce(chosen, F.lit(0))
    return dates.select("snapshot_date", "horizon_days",
                        F.coalesce(F.sum("step").over(by_date), F.lit(0)).alias("active_customers"),
                        total("num_orders").alias("num_orders"), total("order_value").cast("double").alias("order_value"))


def multi_year_customer_report(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END,
                               root: str | None = None) -> DataFrame:
    """Store the days of each customer's orders and report horizons of up to 2,000 days for every date."""
    path = f"{root or work_root(spark, 'customers')}/days"
    nobody = spark.createDataFrame([], "o_custkey long, last_day date")
    rows, _ = extended(nobody, customer_days(spark.read.parquet(table_path(data_dir, "orders")), start, end))
    rows.write.mode("overwrite").parquet(path)
    return horizon_report(spark.read.parquet(path), start, end)


MULTI_YEAR_CUSTOMER_REPORT_SQL = """
    WITH o AS (SELECT o_custkey, CAST(o_orderdate AS DATE) AS day, coalesce(o_totalprice, 0) AS price FROM orders
               WHERE o_custkey IS NOT NULL AND CAST(o_orderdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '2001-07-31'),
    d AS (SELECT CAST(unnest(generate_series(DATE '1995-01-01', DATE '2001-07-31', INTERVAL 1 DAY)) AS DATE) AS d),
    h AS (SELECT unnest([30, 365, 2000]) AS h)
    SELECT d AS snapshot_date, h AS horizon_days, count(DISTINCT o_custkey) AS active_customers, count(o_custkey) AS num_orders,
           CAST(coalesce(sum(price), 0) AS DOUBLE) AS order_value
    FROM d CROSS JOIN h LEFT JOIN o ON day > d - h AND day <= d GROUP BY d, h
"""
