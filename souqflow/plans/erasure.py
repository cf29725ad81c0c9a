"""Erasing customers on request from a folder of stored tables and raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.phones import person_key
from ..operators import erasure as E
from ..session import passing_folder, pin_session, run_folder
from ..sources.tables import table_path

TABLES = ("customers", "shop_orders", "order_requests", "checkout_sessions", "delivery_receipts", "event_requests", "analytics_events")


def erase_customers(spark: SparkSession, tables_dir: str, phones: DataFrame, cleaned_dir: str | None = None) -> DataFrame:
    """Write copies of all tables without the people behind ``phones``, and report what went.

    ``cleaned_dir`` must be a new folder. It also gets ``unreadable_phones``: order requests whose phone can't be read,
    to be looked through by hand, and ``erased``, the returned report. The tables in ``tables_dir`` stay; replace them once
    the copies are checked. Undeclared columns are kept. Tables staged meanwhile name the erased people, so they are removed.
    """
    pin_session(spark)
    cleaned_dir = cleaned_dir or run_folder(spark, "cleaned")
    if cleaned_dir.rstrip("/") == tables_dir.rstrip("/"):
        raise ValueError("cleaned_dir must not be the folder of the tables")
    t = {name: spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, name)) for name in TABLES}
    with passing_folder(spark) as stages:
        def staged(rows: DataFrame, name: str) -> DataFrame:
            rows.write.parquet(f"{stages}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{stages}/{name}")

        who = staged(E.people(phones), "people")
        requests = staged(E.requests_of(who, t["order_requests"]), "requests")
        sessions = staged(E.sessions_of(who, requests, t["checkout_sessions"], t["shop_orders"], t["analytics_events"]), "sessions")
        request_ids, session_ids = requests.select("request_id"), sessions.select("session_id")
        phone = person_key(E.body_text("phone"))
        cleaned = {
            "customers": E.without(t["customers"], person_key(F.col("phone")), who),
            "shop_orders": E.blank_orders(t["shop_orders"], who),
            "order_requests": E.without(t["order_requests"], phone, who),
            "checkout_sessions": E.without(t["checkout_sessions"], F.col("request_id"), request_ids),
            "delivery_receipts": E.without(t["delivery_receipts"], F.col("request_id"), request_ids),
            "event_requests": E.without(t["event_requests"], E.body_text("session_id"), session_ids),
            "analytics_events": E.without(t["analytics_events"], F.col("session_id"), session_ids),
            "unreadable_phones": t["order_requests"].where(phone.isNull()).select(
                "request_id", "received_at", E.body_text("phone").alias("phone")),
            "erased": E.count_erased(who, requests, sessions, t),
        }
        for name, rows in cleaned.items():
            rows.write.parquet(table_path(cleaned_dir, name))
    return spark.read.parquet(table_path(cleaned_dir, "erased"))
