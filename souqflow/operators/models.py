"""Learned scores: cancellation risk of new orders and validity of events
whose address was never looked up.

Features are built with DataFrame expressions and joins, and the models are
Spark ML logistic regressions, fitted by distributed passes over the
training rows (each pass aggregates gradients per partition and merges
them), so training grows with the cluster like any other aggregation.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .events import bot_score

CANCELLED_STATUSES = ("cancelled", "returned")
FINISHED_STATUSES = ("delivered", *CANCELLED_STATUSES)
ORDER_FEATURES = ["log_total", "lines", "units", "max_quantity", "distinct_products", "missing_products",
                  "hour_sin", "hour_cos", "weekend", "name_tokens", "latin_name", "log_customer_orders",
                  "no_customer"]
EVENT_FEATURES = ["bot_score", "ua_length", "ua_mobile", "ua_empty", "path_depth", "product_page",
                  "checkout_page", "has_referrer", "funnel_event", "odd_name", "log_delay", "future_time",
                  "hour_sin", "hour_cos", "properties_size"]
# Hours are taken in the shop's local time.
LOCAL_TIME_ZONE = "Asia/Riyadh"


def _hour_cycle(ts: Column) -> tuple[Column, Column]:
    h = F.hour(F.from_utc_timestamp(ts, LOCAL_TIME_ZONE)).cast("double")
    angle = h * (2 * math.pi / 24)
    return F.sin(angle), F.cos(angle)


def order_features(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                   history: DataFrame) -> DataFrame:
    """One feature row per order: basket shape, time of day, name form and
    how many orders its phone had placed before, by ``history`` (all orders). Keeps ``id``, ``status`` and
    ``created_at`` beside the features."""
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    lines = (order_items.select("order_id", "product_id", "quantity").join(known, "product_id", "left")
             .groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 F.max("quantity").alias("max_quantity"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 F.count_if(F.col("_known").isNull()).alias("missing_products")))
    before = Window.partitionBy("phone").orderBy(F.unix_micros("created_at")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = history.select(F.col("id").alias("_h_id"), F.count(F.lit(1)).over(before).alias("_earlier"))
    o = orders.select("id", "status", "created_at", "customer_id", "customer_name", "phone", "total")
    o = o.join(earlier, o["id"] == earlier["_h_id"], "left")
    j = o.join(lines, o["id"] == lines["order_id"], "left")
    sin, cos = _hour_cycle(F.col("created_at"))
    tokens = F.size(F.regexp_extract_all(F.coalesce(F.col("customer_name"), F.lit("")), F.lit(r"(?U)\S+"), 0))
    dow = F.dayofweek(F.from_utc_timestamp("created_at", LOCAL_TIME_ZONE))
    return j.select(
        "id", "status", "created_at",
        F.log1p(F.greatest(F.col("total"), F.lit(0))).alias("log_total"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("lines", "units", "max_quantity", "distinct_products", "missing_products")],
        sin.alias("hour_sin"), cos.alias("hour_cos"),
        dow.isin(6, 7).cast("double").alias("weekend"),
        tokens.cast("double").alias("name_tokens"),
        F.col("customer_name").rlike("[A-Za-z]").cast("double").alias("latin_name"),
        F.log1p(F.coalesce(F.col("_earlier"), F.lit(0))).alias("log_customer_orders"),
        F.col("customer_id").isNull().cast("double").alias("no_customer"))


def event_features(events: DataFrame) -> DataFrame:
    """One feature row per event from its user agent, path, names and timing."""
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    path = F.coalesce(F.col("path"), F.lit(""))
    name = F.lower(F.trim(F.col("event_name")))
    delay = (F.unix_micros("received_at") - F.unix_micros("occurred_at")) / 1_000_000
    sin, cos = _hour_cycle(F.col("occurred_at"))
    return events.drop(*EVENT_FEATURES).select(
        "*",
        bot_score(ua).cast("double").alias("bot_score"),
        F.log1p(F.char_length(ua)).alias("ua_length"),
        F.lower(ua).contains("mobile").cast("double").alias("ua_mobile"),
        (ua == "").cast("double").alias("ua_empty"),
        F.size(F.filter(F.split(path, "/"), lambda s: s != "")).cast("double").alias("path_depth"),
        path.startswith("/p/").cast("double").alias("product_page"),
        path.contains("checkout").cast("double").alias("checkout_page"),
        F.coalesce(F.col("referrer") != "", F.lit(False)).cast("double").alias("has_referrer"),
        name.isin("page_view", "product_view", "click", "checkout_open").cast("double").alias("funnel_event"),
        (F.col("event_name") != name).cast("double").alias("odd_name"),
        F.log1p(F.greatest(delay, F.lit(0.0))).alias("log_delay"),
        (delay < 0).cast("double").alias("future_time"),
        sin.alias("hour_sin"), cos.alias("hour_cos"),
        F.log1p(F.char_length(F.coalesce(F.col("properties"), F.lit("")))).alias("properties_size"))


def fit_logistic(train: DataFrame, features: list[str], label: Column, reg: float = 0.01) -> PipelineModel:
    """Standardised logistic regression of ``label`` on ``features``."""
    data = train.withColumn("label", label.cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg, maxIter=50,
                           probabilityCol="_prob", rawPredictionCol="_rawPrediction", predictionCol="_pred")])
    return pipeline.fit(data)


def score(model: PipelineModel, rows: DataFrame, out_col: str) -> DataFrame:
    """``rows`` with the model's probability of the positive class."""
    p = model.transform(rows)
    return p.withColumn(out_col, vector_to_array("_prob")[1]).drop("_raw", "_features", "_prob",
                                                                   "_rawPrediction", "_pred")


def holdout_quality(model: PipelineModel, test: DataFrame, label: Column, prior: float) -> dict[str, float]:
    """Area under the ROC curve and log loss of the model on held-out rows,
    with the log loss of always predicting ``prior`` for comparison."""
    p = model.transform(test.withColumn("label", label.cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="_rawPrediction", labelCol="label").evaluate(p)
    prob = F.least(F.greatest(vector_to_array("_prob")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("label")
    ll = -(y * F.log(prob) + (1 - y) * F.log(1 - prob))
    base = -(y * math.log(prior) + (1 - y) * math.log(1 - prior))
    row = p.agg(F.avg(ll).alias("ll"), F.avg(base).alias("base"), F.count(F.lit(1)).alias("n")).first()
    return {"auc": auc, "log_loss": row["ll"], "prior_log_loss": row["base"], "rows": row["n"]}


def is_finished() -> Column:
    """Whether the order's outcome is known."""
    return F.col("status").isin(*FINISHED_STATUSES)


def is_cancelled() -> Column:
    return F.col("status").isin(*CANCELLED_STATUSES)
