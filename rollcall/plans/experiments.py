"""Reading experiments from stored snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.arrays import count_positive

METRICS = ("active_days", "likes", "comments", "shares")


def experiment_effects(before: DataFrame, after: DataFrame, groups: DataFrame) -> DataFrame:
    """Effect of a treatment on each metric, adjusted for what users did before it began.

    ``before`` and ``after`` are two snapshots, ``groups`` has ``user_id, treated``
    with one row for each user of the experiment.  What a user did before
    explains part of what they do later; that part, ``theta`` times the earlier value, is
    taken off, which leaves the effect and narrows its error.  All figures
    follow from sums over one pass.  Means without users are null, and so is
    the error if a group has fewer than two.
    """
    def values(snapshot: DataFrame, name: str) -> DataFrame:
        found = [count_positive("activity_array", 30), *[F.col(f"num_{m}_30d") for m in METRICS[1:]]]
        return snapshot.select("user_id", *[c.cast("double").alias(f"{name}_{m}") for m, c in zip(METRICS, found)])

    users = groups.join(values(before, "x"), "user_id").join(values(after, "y"), "user_id")
    metric = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(f"x_{k}").alias("x"), F.col(f"y_{k}").alias("y"))
                                 for k in METRICS])).alias("m")
    rows = users.select("treated", metric).select("treated", "m.*")

    def of(group: bool, column: str) -> F.Column:
        return F.when(F.col("treated") == group, F.col(column))

    sides = {"t": True, "c": False}
    sums = [[F.count(of(g, "y")).alias(f"n_{s}"), F.avg(of(g, "x")).alias(f"x_{s}"), F.avg(of(g, "y")).alias(f"y_{s}"),
             F.var_samp(of(g, "x")).alias(f"xx_{s}"), F.var_samp(of(g, "y")).alias(f"yy_{s}"),
             F.covar_samp(of(g, "x"), of(g, "y")).alias(f"xy_{s}")] for s, g in sides.items()]
    found = rows.groupBy("metric").agg(F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), *sums[0], *sums[1])
    theta = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(F.lit(0.0))
    found = found.withColumn("theta", theta)
    # Where a group has one user its variance is null, and with it the error.
    variance = reduce(F.Column.__add__, [
        (F.col(f"yy_{s}") - 2 * F.col("theta") * F.col(f"xy_{s}") + F.col("theta") ** 2 * F.col(f"xx_{s}")) / F.col(f"n_{s}")
        for s in sides])
    effect = F.col("y_t") - F.col("y_c") - F.col("theta") * (F.col("x_t") - F.col("x_c"))
    every = before.sparkSession.createDataFrame([(k,) for k in METRICS], "metric string")
    return every.join(found, "metric", "left").select(
        "metric", F.coalesce("n_t", F.lit(0)).alias("treated_users"), F.coalesce("n_c", F.lit(0)).alias("control_users"),
        F.col("y_t").alias("treated_mean"), F.col("y_c").alias("control_mean"), F.coalesce("theta", F.lit(0.0)).alias("theta"),
        effect.alias("effect"), F.when((F.col("n_t") > 1) & (F.col("n_c") > 1), F.sqrt(F.greatest(variance, F.lit(0.0)))).alias(
            "standard_error"))
