"""Models on cumulated history: churn classifier, behaviour segments and a DAU forecast.

Training and scoring run as Spark ML pipelines over the per-user feature
table, which is itself read off the snapshot arrays.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import history as H
from rollcall.operators.features import FEATURES, snapshot_features
from rollcall.plans.common import SPAN_END, SPAN_START, calendar, span_daily, span_events, user_days
from rollcall.plans.seed import SEED_DAY, seed_state
from rollcall.sources import read_churn_labels
from rollcall.sources.storage import is_missing, work_root, write_day

LABEL_DATE = SPAN_END


def features_as_of(spark: SparkSession, data_dir: str, ds: dt.date) -> DataFrame:
    """Features of every known user on ``ds``: events up to ``ds`` on top of the stored seed history."""
    daily = span_daily(spark, data_dir, SPAN_START, ds)
    snapshot = H.snapshot_as_of(daily, ds, SPAN_START, previous=seed_state(spark, data_dir, SEED_DAY))
    lifetime = (span_events(spark, data_dir, SPAN_START, ds).groupBy("user_id", "event_date")
                .agg(F.count(F.lit(1)).alias("rows"))
                .groupBy("user_id").agg(F.min("event_date").alias("first_day"),
                                        F.count(F.lit(1)).alias("active_days_span"),
                                        F.sum("rows").alias("rows_span")))
    return snapshot_features(snapshot, lifetime)


def _assembled(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")


def _filled(features: DataFrame) -> DataFrame:
    """Features without nulls; a user without history counts as idle for 31 days, not as active today."""
    return features.fillna(31, subset=["days_since_active"]).fillna(0, subset=FEATURES)


def churn_model_training(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train on labelled users with even ids, store the model, score every labelled user.

    Features come only from history up to the ``label_date`` of each label; the
    label is never a feature.  Users with odd ids are held out for evaluation.
    """
    root = root or work_root(spark, "churn")
    labels = read_churn_labels(spark, data_dir)
    dates = [r["label_date"] for r in labels.select("label_date").distinct().orderBy("label_date").collect()]
    feats = reduce(DataFrame.unionByName, [features_as_of(spark, data_dir, d) for d in dates or [LABEL_DATE]])
    table = _filled(labels.join(feats.withColumnRenamed("snapshot_date", "label_date"), ["user_id", "label_date"],
                                "left")).withColumn("label", F.col("churned").cast("double"))
    train = table.where(F.col("user_id") % 2 == 0)
    pipeline = Pipeline(stages=[_assembled(FEATURES),
                                GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40,
                                              seed=7)])
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{root}/churn_model")
    scored = model.transform(table)
    return scored.select("user_id", vector_to_array("probability")[1].cast("double").alias("churn_probability"))


def churn_risk_scoring(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END,
                       root: str | None = None) -> DataFrame:
    """Score every user of the latest snapshot with the stored churn model; store the day's risk table.

    The model below ``root`` is used as it is.  Only a ``root`` without one gets it trained first.
    """
    root = root or work_root(spark, "churn-risk")
    try:
        spark.read.text(f"{root}/churn_model/metadata")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        churn_model_training(spark, data_dir, root=root)
    model = PipelineModel.load(f"{root}/churn_model")
    feats = features_as_of(spark, data_dir, ds)
    scored = model.transform(_filled(feats))
    risk = scored.select(
        "user_id", vector_to_array("probability")[1].cast("double").alias("churn_probability"),
        F.when(vector_to_array("probability")[1] >= 0.7, "high")
         .when(vector_to_array("probability")[1] >= 0.4, "medium").otherwise("low").alias("risk_band"),
        F.lit(ds).alias("snapshot_date"))
    write_day(risk, f"{root}/churn_risk", "snapshot_date", ds)
    return spark.read.schema("user_id long, churn_probability double, risk_band string, snapshot_date date") \
        .parquet(f"{root}/churn_risk")


SEGMENT_FEATURES = ["active_days_30d", "active_days_7d", "days_since_active", "num_likes_30d",
                    "num_comments_30d", "num_shares_30d", "streak_days"]


def user_activity_segments(spark: SparkSession, data_dir: str, ds: dt.date = SPAN_END, k: int = 5) -> DataFrame:
    """Cluster users of the ``ds`` snapshot on their 30-day activity and engagement (k-means)."""
    daily = span_daily(spark, data_dir, SPAN_START, ds)
    feats = snapshot_features(H.snapshot_as_of(daily, ds, SPAN_START))
    logged = feats.select("user_id", "snapshot_date",
                          *[F.log1p(F.col(c).cast("double")).alias(c) for c in SEGMENT_FEATURES])
    pipeline = Pipeline(stages=[
        _assembled(SEGMENT_FEATURES),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", predictionCol="segment", k=k, seed=11),
    ])
    model = pipeline.fit(logged)
    out = model.transform(logged).select("user_id", "snapshot_date", F.col("segment").cast("int"))
    return out.join(feats.select("user_id", "active_days_30d", "days_since_active", "num_likes_30d"), "user_id")


def dau_forecast(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                 horizon: int = 14) -> DataFrame:
    """Daily active users for the ``horizon`` days after the span: linear trend plus weekday effects."""
    dau = user_days(span_events(spark, data_dir, start, end)).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("dau"))
    days = calendar(spark, start, end + dt.timedelta(days=horizon), "event_date").join(dau, "event_date", "left")
    weekday_cols = [f"wd{i}" for i in range(1, 7)]
    design = days.select(
        "event_date", F.col("dau").cast("double").alias("dau"),
        F.datediff("event_date", F.lit(start)).cast("double").alias("t"),
        *[(F.weekday("event_date") == i).cast("double").alias(f"wd{i}") for i in range(1, 7)])
    history = design.where(F.col("event_date") <= F.lit(end)).fillna(0.0, subset=["dau"])
    model = Pipeline(stages=[_assembled(["t", *weekday_cols]),
                             LinearRegression(featuresCol="features", labelCol="dau")]).fit(history)
    future = design.where(F.col("event_date") > F.lit(end))
    return model.transform(future).select(
        F.col("event_date").alias("forecast_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).cast("double").alias("forecast_dau"))
