"""Model jobs: cancellation risk of new checkouts and validity of unscreened events.

Each job fits on the stored history of the folder and scores the new rows of
the same folder. ``*_holdout`` fits on the earlier part of the history and
reports quality on the later part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import models as M
from ..operators import risk
from ..session import pin_session, materialize, run_folder
from ..sources.tables import Tables
from .intake import process_order_batch_into

TRAIN_SHARE = 0.8


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    pin_session(spark)
    return Tables(spark, tables_dir)


def _split_time(df: DataFrame, ts_col: str, share: float = TRAIN_SHARE):
    """The time before which ``share`` of the rows lie (one approximate quantile)."""
    return df.agg(F.percentile_approx(F.unix_micros(ts_col), share, 10_000)).first()[0]


def stored_order_features(t: Tables) -> DataFrame:
    """Features of the stored orders whose outcome is known."""
    return materialize(M.order_features(t.shop_orders.filter(M.is_finished()), t.order_items, t.products,
                                        t.shop_orders))


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancel-or-return probability of every order accepted from the
    folder's checkout requests, learned from the stored orders."""
    t = _tables(spark, tables_dir)
    model = M.fit_logistic(stored_order_features(t), M.ORDER_FEATURES, M.is_cancelled())
    store = process_order_batch_into(spark, tables_dir, run_folder(spark, "order-intake"))
    new = M.order_features(store.stored_orders(), store.stored_lines(), t.products, store.all_orders())
    scored = M.score(model, new, "cancel_risk")
    accepted = store.outcomes().filter(F.col("error").isNull()).select("request_id", "order_id", "order_number",
                                                                       "total")
    return accepted.join(scored.select(F.col("id").alias("order_id"), "cancel_risk"), "order_id").select(
        "request_id", "order_id", "order_number", "total", "cancel_risk")


def cancellation_holdout(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    t = _tables(spark, tables_dir)
    feats = stored_order_features(t)
    cut = _split_time(feats, "created_at")
    before = F.unix_micros("created_at") < F.lit(cut)
    train, test = feats.filter(before), feats.filter(~before)
    prior = train.agg(F.avg(M.is_cancelled().cast("double"))).first()[0]
    model = M.fit_logistic(train, M.ORDER_FEATURES, M.is_cancelled())
    return M.holdout_quality(model, test, M.is_cancelled(), prior)


def stored_event_features(t: Tables) -> DataFrame:
    cols = ["id", "event_name", "occurred_at", "received_at", "path", "referrer", "user_agent", "properties",
            "valid_for_metrics"]
    # A failed lookup leaves no country and makes any event invalid, so it teaches nothing.
    known = t.analytics_events.filter(F.col("country_code").isNotNull())
    return materialize(M.event_features(known.select(*cols)))


def traffic_validity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity score of each accepted clickstream request whose client
    address has no stored lookup, learned from stored classified events."""
    t = _tables(spark, tables_dir)
    model = M.fit_logistic(stored_event_features(t), M.EVENT_FEATURES, F.col("valid_for_metrics"))
    verdicts = materialize(risk.build_ip_verdicts(t.ip_lookups))
    events, _ = ev.screen_event_requests(t.event_requests, verdicts)
    looked_up = t.ip_lookups.select(F.col("ip").alias("ip_address")).distinct()
    unscreened = events.join(looked_up, "ip_address", "left_anti")
    scored = M.score(model, M.event_features(unscreened), "validity_score")
    return scored.select("request_id", "ip_address", "event_name", "occurred_at", "validity_score",
                         (F.col("validity_score") >= 0.5).alias("predicted_valid"))


def traffic_validity_holdout(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    t = _tables(spark, tables_dir)
    feats = stored_event_features(t)
    cut = _split_time(feats, "received_at")
    before = F.unix_micros("received_at") < F.lit(cut)
    train, test = feats.filter(before), feats.filter(~before)
    label = F.col("valid_for_metrics")
    prior = train.agg(F.avg(label.cast("double"))).first()[0]
    model = M.fit_logistic(train, M.EVENT_FEATURES, label)
    return M.holdout_quality(model, test, label, prior)
