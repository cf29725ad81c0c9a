"""Held-out quality of the learned scores, and the shape of their output."""

from pyspark.sql import functions as F

from souqflow.plans import models


def test_validity_model_beats_the_prior_on_later_events(spark, sf001):
    q = models.traffic_validity_holdout(spark, sf001)
    assert q["rows"] > 0 and q["auc"] > 0.55 and q["log_loss"] < q["prior_log_loss"]


def test_cancellation_model_is_no_worse_than_the_prior(spark, sf001):
    q = models.cancellation_holdout(spark, sf001)
    assert q["rows"] > 0 and q["log_loss"] <= 1.05 * q["prior_log_loss"]


def test_scores_cover_their_rows(spark, sf0001):
    c = models.cancellation_risk_model(spark, sf0001)
    assert c.select("request_id").distinct().count() == c.count() > 0
    assert c.filter((F.col("cancel_risk") < 0) | (F.col("cancel_risk") > 1) | F.col("cancel_risk").isNull()).count() == 0
    v = models.traffic_validity_model(spark, sf0001)
    assert v.filter(F.col("validity_score").isNull()).count() == 0
