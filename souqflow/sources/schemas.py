"""Declared schemas of the shop's stored tables and of the inputs its jobs read.

Each table is a list of ``Col`` entries in declared order. ``default`` is the
value a load fills in when the files lack the column; ``max_len`` is the
character cap of a capped text column; ``nullable`` is the declared null rule;
``ref`` names the table a foreign key points to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BooleanType, DataType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()


@dataclass(frozen=True)
class Col:
    name: str
    dtype: DataType
    nullable: bool = True
    default: object = None
    max_len: int | None = None
    unique: bool = False
    ref: str | None = None


def _id() -> Col:
    return Col("id", S, nullable=False)


TABLES: dict[str, list[Col]] = {
    "products": [
        _id(),
        Col("slug", S, False, max_len=100, unique=True),
        Col("sku", S, False, max_len=30, unique=True),
        Col("name_ar", S, False, max_len=150),
        Col("name_en", S, True, max_len=150),
        Col("price_1", L, False, default=199),
        Col("price_2", L, False, default=279),
        Col("price_3", L, False, default=349),
        Col("active", B, False, default=True),
        Col("created_at", T, False),
        Col("updated_at", T, False),
    ],
    "customers": [
        _id(),
        Col("name", S, False, max_len=100),
        Col("phone", S, False, max_len=20, unique=True),
        Col("total_orders", L, False, default=0),
        Col("first_order_date", T),
        Col("last_order_date", T),
        Col("created_at", T, False),
        Col("updated_at", T, False),
    ],
    "shop_orders": [
        _id(),
        Col("order_number", S, False, max_len=30, unique=True),
        Col("customer_id", S, True, ref="customers"),
        Col("customer_name", S, False, max_len=100),
        Col("phone", S, False, max_len=20),
        Col("city", S, False, max_len=100),
        Col("status", S, False, default="pending", max_len=20),
        Col("subtotal", L, False),
        Col("total", L, False),
        Col("created_at", T, False),
        Col("updated_at", T, False),
    ],
    "order_items": [
        _id(),
        Col("order_id", S, False, ref="shop_orders"),
        Col("product_id", S, False, ref="products"),
        Col("quantity", I, False),
        Col("unit_price", L, False),
        Col("total_price", L, False),
        Col("created_at", T, False),
        Col("line_no", I, False),
    ],
    "analytics_events": [
        _id(),
        Col("event_name", S, False, max_len=60),
        Col("session_id", S, False, max_len=120),
        Col("occurred_at", T, False),
        Col("received_at", T, False),
        Col("path", S),
        Col("url", S),
        Col("referrer", S),
        Col("user_agent", S),
        Col("product_slug", S, max_len=100),
        Col("order_number", S, max_len=30),
        Col("properties", S, False, default="{}"),
        Col("ip_address", S),
        Col("country_code", S, max_len=2),
        Col("is_vpn", B, False, default=False),
        Col("is_proxy", B, False, default=False),
        Col("is_tor", B, False, default=False),
        Col("is_hosting", B, False, default=False),
        Col("is_bot", B, False, default=False),
        Col("risk_score", D, False, default=0.0),
        Col("vpn_provider", S, max_len=80),
        Col("vpn_provider_payload", S, False, default="{}"),
        Col("maxmind_payload", S, False, default="{}"),
        Col("valid_for_metrics", B, False, default=False),
        Col("rejected_reason", S, max_len=200),
        Col("bot_score", I, False, default=0),
    ],
    "pixel_events": [
        _id(),
        Col("order_id", S, ref="shop_orders"),
        Col("event_name", S, False, max_len=50),
        Col("event_id", S, max_len=120),
        Col("platform", S, False, max_len=20),
        Col("created_at", T, False),
    ],
    "webhook_logs": [
        _id(),
        Col("payload", S, False),
        Col("response", S),
        Col("success", B, False, default=False),
        Col("created_at", T, False),
    ],
    "upsell_offers": [
        _id(),
        Col("product_id", S, False, ref="products"),
        Col("name", S, False, max_len=150),
        Col("offer_price", L, False, default=99),
        Col("active", B, False, default=True),
        Col("created_at", T, False),
    ],
    "order_upsells": [
        _id(),
        Col("order_id", S, False, ref="shop_orders"),
        Col("upsell_offer_id", S, False, ref="upsell_offers"),
        Col("accepted", B, False, default=False),
        Col("price", L, False),
        Col("created_at", T, False),
    ],
    # Inputs: raw requests, lookups, receipts and the catalog feed.
    "event_requests": [
        Col("request_id", S, False),
        Col("received_at", T, False),
        Col("x_real_ip", S),
        Col("x_forwarded_for", S),
        Col("peer_host", S),
        Col("header_user_agent", S),
        Col("body", S, False),
    ],
    "order_requests": [
        Col("request_id", S, False),
        Col("received_at", T, False),
        Col("x_real_ip", S),
        Col("x_forwarded_for", S),
        Col("peer_host", S),
        Col("header_user_agent", S),
        Col("body", S, False),
    ],
    "checkout_sessions": [
        Col("request_id", S, False, unique=True, ref="order_requests"),
        Col("session_id", S),
    ],
    "ip_lookups": [
        Col("ip", S, False),
        Col("looked_up_at", T, False),
        Col("status", S, False),
        Col("primary_json", S),
        Col("secondary_json", S),
    ],
    "delivery_receipts": [
        Col("request_id", S, False),
        Col("destination", S, False),
        Col("attempted_at", T, False),
        Col("status_code", I),
        Col("body", S),
        Col("error", S),
    ],
    "catalog_updates": [
        Col("update_id", L, False),
        Col("slug", S, False),
        Col("sku", S),
        Col("name_ar", S),
        Col("name_en", S),
        Col("price_1", L),
        Col("price_2", L),
        Col("price_3", L),
        Col("issued_at", T, False),
    ],
}

def columns(table: str) -> list[Col]:
    try:
        return TABLES[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}") from None


def struct_type(table: str) -> StructType:
    """The table's Spark schema; every field is nullable at read time."""
    return StructType([StructField(c.name, c.dtype, True) for c in columns(table)])
