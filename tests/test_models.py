"""Held-out quality of the churn model."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rollcall.plans.models import churn_model_training, churn_risk_scoring, dau_forecast, user_activity_segments
from rollcall.sources import read_churn_labels


def test_churn_auc_on_held_out_users(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    scored = churn_model_training(spark, folder, root=workdir)
    labels = read_churn_labels(spark, folder)
    assert scored.count() == labels.count()
    held_out = scored.join(labels, "user_id").where(F.col("user_id") % 2 == 1).select(
        F.col("churn_probability").alias("rawPrediction"), F.col("churned").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out)
    assert auc >= 0.70, auc
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_forecast_covers_horizon(spark, small_dir):
    rows = dau_forecast(spark, small_dir).collect()
    assert len(rows) == 14 and all(r["forecast_dau"] >= 0 for r in rows)


def test_scoring_uses_the_stored_model(spark, small_dir, workdir):
    churn_model_training(spark, small_dir, root=workdir)
    before = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(f"{workdir}/churn_model") for f in files}
    risk = churn_risk_scoring(spark, small_dir, root=workdir).collect()
    after = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(f"{workdir}/churn_model") for f in files}
    assert before == after and len(risk) == len({r["user_id"] for r in risk}) > 0
    for r in risk:
        p = r["churn_probability"]
        assert 0 <= p <= 1 and r["risk_band"] == ("high" if p >= 0.7 else "medium" if p >= 0.4 else "low")


def test_segments_put_each_user_in_one_of_k(spark, small_dir):
    rows = user_activity_segments(spark, small_dir, k=3).collect()
    assert len(rows) == len({r["user_id"] for r in rows}) > 0 and {r["segment"] for r in rows} <= {0, 1, 2}
    # Users without any recent activity look alike, so they share a segment.
    assert len({r["segment"] for r in rows if r["active_days_30d"] == 0}) <= 1
