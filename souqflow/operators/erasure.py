"""Erasing people from stored tables and raw logs while sales figures stay as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.phones import person_key


def body_text(field: str) -> Column:
    """A text field of a raw request's body; null where the body has none."""
    return J.as_string(J.at(J.parse("body"), f"$.{field}"))


def people(phones: DataFrame) -> DataFrame:
    """The distinct readable numbers among ``phones`` (column ``phone``)."""
    return phones.select(person_key(F.col("phone")).alias("person")).where("person is not null").distinct()


def requests_of(who: DataFrame, order_requests: DataFrame) -> DataFrame:
    """``person, request_id`` of everyone's order requests."""
    asked = order_requests.select(person_key(body_text("phone")).alias("person"), "request_id")
    return asked.join(who, "person", "left_semi").distinct()


def sessions_of(who: DataFrame, requests: DataFrame, checkout_sessions: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """``person, session_id`` of the sessions that sent someone's requests or led to one of their orders."""
    sent = requests.join(checkout_sessions, "request_id").select("person", "session_id")
    numbers = orders.select(person_key(F.col("phone")).alias("person"), "order_number").join(who, "person", "left_semi")
    led = events.select("order_number", "session_id").distinct().join(numbers, "order_number").select("person", "session_id")
    return sent.union(led).where("session_id is not null").distinct()


def without(rows: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in the only column of ``gone``; rows without a key stay.

    Adaptive execution splits the rows of a frequent key.
    """
    return rows.withColumn("_key", key).join(gone.distinct().toDF("_key"), "_key", "left_anti").select(*rows.columns)


def blank_orders(orders: DataFrame, who: DataFrame) -> DataFrame:
    """All orders, those of ``who`` without customer, name and phone."""
    theirs = F.col("_person").isNotNull()
    empty = {"customer_id": F.lit(None).cast("string"), "customer_name": F.lit(""), "phone": F.lit("")}
    marked = orders.withColumn("_key", person_key(F.col("phone"))).join(
        who.select(F.col("person").alias("_key"), F.col("person").alias("_person")), "_key", "left")
    return marked.select(*[F.when(theirs, empty[c]).otherwise(F.col(c)).alias(c) if c in empty else F.col(c) for c in orders.columns])


def count_erased(who: DataFrame, requests: DataFrame, sessions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows blanked or removed for each person; a row that belongs to two counts for both.

    Rows are counted by their own key first, so a busy session is one row when it meets its people.
    """
    def count(table: str, key: Column, owners: DataFrame, name: str) -> DataFrame:
        counts = tables[table].groupBy(key.alias("_key")).agg(F.count("*").alias("n"))
        return counts.join(owners.toDF("person", "_key"), "_key").groupBy("person").agg(F.sum("n").alias(name))

    themselves = who.select("person", F.col("person").alias("key"))
    out = who
    for part in (count("shop_orders", person_key(F.col("phone")), themselves, "orders"),
                 count("order_requests", person_key(body_text("phone")), themselves, "requests"),
                 count("delivery_receipts", F.col("request_id"), requests, "receipts"),
                 count("analytics_events", F.col("session_id"), sessions, "stored_events"),
                 count("event_requests", body_text("session_id"), sessions, "raw_events")):
        out = out.join(part, "person", "left")
    return out.na.fill(0).withColumnRenamed("person", "phone")
