"""Shoppers whose checkout failed and who have not come through since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import phones
from .orders import price_lines


def lost_checkouts(requests: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per phone whose latest requests failed: ``phone, customer_name, attempts, last_attempt_at,
    error, basket``.

    ``requests`` are screened and priced (see ``prepare_orders``). A failed request is lost unless an order of
    its phone, new or stored, came at the same time or later. Name, error and the value of the basket
    are those of the latest; items that can't be priced add nothing.
    """
    asked = requests.withColumn("key", phones.person_key(F.col("phone"))).where("key is not null")
    ordered = asked.where("_outcome_error is null").select("key", F.col("received_at").alias("at")).union(
        orders.select(phones.person_key(F.col("phone")), "created_at").where("created_at is not null")).groupBy("key").agg(
        F.max("at").alias("ordered_at")).where("key is not null")
    failed = asked.where("_outcome_error is not null").select("key", "request_id", "received_at", "customer_name", "_outcome_error", "items")
    latest = F.struct("received_at", "request_id", "customer_name", F.col("_outcome_error").alias("error"))
    lost = failed.join(ordered, "key", "left").where("ordered_at is null or received_at > ordered_at").groupBy("key").agg(
        F.count_distinct("request_id").alias("attempts"), F.max(latest).alias("latest"))
    last = lost.select(F.col("latest.request_id").alias("request_id"))
    baskets = price_lines(failed.join(last, "request_id", "left_semi"), products).groupBy("request_id").agg(
        F.sum("total_price").alias("basket"))
    return lost.withColumn("request_id", F.col("latest.request_id")).join(baskets, "request_id", "left").select(
        F.col("key").alias("phone"), "latest.customer_name", "attempts", F.col("latest.received_at").alias("last_attempt_at"),
        "latest.error", F.coalesce("basket", F.lit(0)).cast("long").alias("basket"))
