"""Order retrieval: nested line items, admin search and lookups, storefront pages.

Lines are aggregated per order (one shuffle by order id) and attached to the
headers with a join on the order id; sorts with limits run as a distributed
top-k before the lines are attached, so only the kept orders are nested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import canonical_uuid, iso_utc

ADMIN_ITEM_FIELDS = ["id", "product_id", "product_slug", "sku", "name", "quantity", "price", "unit_price", "total"]
PAGE_ITEM_FIELDS = ["id", "product_id", "quantity", "unit_price", "total_price"]


def _sorted_items(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Per order id, its line structs in ``line_no`` order (empty orders absent)."""
    agg = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("_k"), F.col("id").alias("_t"),
                                             *[F.col(f"_i_{f}").alias(f) for f in fields]))).alias("_items"))
    return agg.select("order_id", F.transform("_items", lambda x: x.dropFields("_k", "_t")).alias("items"))


def admin_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Admin line shape per order: product slug, SKU and English-else-Arabic name."""
    p = products.select(F.col("id").alias("_pid"), F.col("slug").alias("_i_product_slug"),
                        F.col("sku").alias("_i_sku"), F.coalesce("name_en", "name_ar").alias("_i_name"))
    lines = order_items.join(p, order_items["product_id"] == p["_pid"], "left").select(
        "order_id", "line_no", "id", F.col("id").alias("_i_id"), F.col("product_id").alias("_i_product_id"),
        "_i_product_slug", "_i_sku", "_i_name", F.col("quantity").alias("_i_quantity"),
        F.col("total_price").alias("_i_price"), F.col("unit_price").alias("_i_unit_price"),
        F.col("total_price").alias("_i_total"))
    return _sorted_items(lines, ADMIN_ITEM_FIELDS)


def page_items(order_items: DataFrame) -> DataFrame:
    lines = order_items.select("order_id", "line_no", "id", *[F.col(f).alias(f"_i_{f}") for f in PAGE_ITEM_FIELDS])
    return _sorted_items(lines, PAGE_ITEM_FIELDS)


def _attach(orders: DataFrame, items: DataFrame) -> DataFrame:
    j = orders.join(items, orders["id"] == items["order_id"], "left").drop("order_id")
    empty = F.array().cast(items.schema["items"].dataType)
    return j.withColumn("items", F.coalesce(F.col("items"), empty))


def _lines_of(orders: DataFrame, order_items: DataFrame, bounded: bool) -> DataFrame:
    """Only the lines of ``orders``. When ``orders`` is bounded by a limit
    (at most 500 rows) its ids are broadcast; otherwise both sides shuffle."""
    ids = orders.select(F.col("id").alias("order_id"))
    return order_items.join(F.broadcast(ids) if bounded else ids, "order_id", "left_semi")


def nest_order_items(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                     bounded: bool = False) -> DataFrame:
    """Every order with ``items``: its lines in ``line_no`` order, ``[]`` when none."""
    if bounded:
        order_items = _lines_of(orders, order_items, True)
    return _attach(orders, admin_items(order_items, products))


def present_orders(nested: DataFrame, *carry: str) -> DataFrame:
    """Admin report shape: ISO-8601 UTC timestamps, currency, source and three
    always-null traffic fields; the customer id is left out. ``carry`` names
    further columns to keep."""
    return nested.select(
        "id", "order_number", "customer_name", "phone", "city", "status", "subtotal", "total",
        iso_utc(F.col("created_at")).alias("created_at"), iso_utc(F.col("updated_at")).alias("updated_at"),
        "items", F.lit("SAR").alias("currency"), F.lit("storefront").alias("source"),
        F.lit(None).cast("boolean").alias("traffic_validated"), F.lit(None).cast("string").alias("ip_country"),
        F.lit(None).cast("boolean").alias("vpn_detected"), *carry)


def _like_escape(search: str) -> str:
    """Search text as an ILIKE pattern: ``%`` and ``_`` stay wildcards, and a
    backslash before an ordinary character is dropped."""
    out, i = [], 0
    while i < len(search):
        ch = search[i]
        if ch == "\\" and i + 1 < len(search):
            nxt = search[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append("\\\\" if ch == "\\" else ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_orders(orders_in_window: DataFrame, order_items: DataFrame, products: DataFrame,
                  status: str | None = None, search: str | None = None, limit: int = 100, keep=None) -> DataFrame:
    """Newest orders of a window with optional exact status and a
    case-insensitive match over number, name and phone; ``limit`` 1-500.

    ``keep`` may materialize the orders found, so that they are searched once."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    o = orders_in_window
    if status:
        o = o.filter(F.col("status") == status)
    if search:
        pat = _like_escape(search)
        o = o.filter(F.col("order_number").ilike(pat) | F.col("customer_name").ilike(pat) | F.col("phone").ilike(pat))
    order = [F.desc("created_at"), F.desc("order_number")]
    top = o.orderBy(*order).limit(limit)
    ranked = (keep or (lambda df: df))(top.withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    return (present_orders(nest_order_items(ranked, order_items, products, bounded=True), "rank").orderBy("rank")
            .select("rank", "id", "order_number", "customer_name", "phone", "status", "total", "created_at", "items"))


def lookup_orders(keys: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame,
                  key_col: str = "lookup_key") -> DataFrame:
    """One row per key: a key that parses as a UUID matches the order id only,
    any other key the order number; misses give ``order_not_found``.

    Two equi-joins, one per key kind, instead of an OR condition that would
    force a nested-loop join.
    """
    k = keys.select(F.col(key_col).alias("lookup_key")).withColumn("_uuid", canonical_uuid(F.col("lookup_key")))
    o = orders.select(F.col("id").alias("_oid"), F.col("order_number").alias("_onum"))
    by_id = k.filter(F.col("_uuid").isNotNull()).join(o, F.col("_uuid") == F.col("_oid"), "left")
    by_num = k.filter(F.col("_uuid").isNull()).join(o, F.col("lookup_key") == F.col("_onum"), "left")
    matched = by_id.unionByName(by_num).select("lookup_key", F.col("_oid").alias("_match"))
    hits = orders.join(matched.select(F.col("_match").alias("id")).distinct(), "id", "left_semi")
    nested = present_orders(nest_order_items(hits, _lines_of(hits, order_items, False), products))
    j = matched.join(nested, matched["_match"] == nested["id"], "left")
    return j.select("lookup_key", F.when(F.col("_match").isNull(), F.lit("order_not_found")).alias("error"),
                    "id", "order_number", "total", "items")


def _around_page(orders: DataFrame, limit: int, offset: int) -> tuple[DataFrame, int]:
    """The orders of the hours that a page lies in, and how many orders are newer than those.

    Hours are counted first, so a deep page sorts a few hours and not all newer
    orders. The hour table grows with the shop's age only.
    """
    hour = F.unix_micros(F.date_trunc("hour", "created_at"))
    earlier_rows = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = orders.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "newer", F.coalesce(F.sum("n").over(earlier_rows), F.lit(0)))
    found = hours.filter((F.col("newer") < offset + limit) & (F.col("newer") + F.col("n") > offset)).agg(
        F.min("newer").alias("newer"), F.min("hour").alias("first"), F.max("hour").alias("last"),
        F.count_if(F.col("hour").isNull()).alias("untimed")).first()
    inside = F.lit(False)
    if found["first"] is not None:
        inside = ((F.col("created_at") >= F.timestamp_micros(F.lit(found["first"])))
                  & (F.col("created_at") < F.timestamp_micros(F.lit(found["last"] + 3_600_000_000))))
    if found["untimed"]:  # orders without a time come last
        inside = inside | F.col("created_at").isNull()
    return orders.filter(inside), found["newer"] or 0


def page_orders(orders: DataFrame, order_items: DataFrame, limit: int = 50, offset: int = 0, keep=None) -> DataFrame:
    """Newest-first page of orders with compact items; ``rank`` counts from the
    start of the full ordering. A page past the end is empty.

    ``keep`` may materialize the page, so that it is looked for once."""
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    if offset < 0:
        raise ValueError("offset must be at least 0")
    order = [F.desc("created_at"), F.desc("order_number")]
    near, newer = _around_page(orders, limit, offset) if offset else (orders, 0)
    page = near.orderBy(*order).offset(offset - newer).limit(limit)
    ranked = (keep or (lambda df: df))(
        page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long")))
    out = _attach(ranked, page_items(_lines_of(ranked, order_items, True)))
    return out.orderBy("rank").select("rank", "id", "order_number", "customer_name", "phone", "city", "status",
                                      "subtotal", "total", "created_at", "updated_at", "items")


def get_orders(ids: DataFrame, orders: DataFrame, order_items: DataFrame, id_col: str = "lookup_id") -> DataFrame:
    """One row per input id in the storefront shape; only UUIDs match, and a
    miss or a non-UUID gives ``order_not_found``."""
    k = ids.select(F.col(id_col).alias("lookup_id")).withColumn("_uuid", canonical_uuid(F.col("lookup_id")))
    hits = orders.join(k.select(F.col("_uuid").alias("id")).distinct(), "id", "left_semi")
    nested = _attach(hits.select("id", "order_number", "total"), page_items(_lines_of(hits, order_items, False)))
    j = k.join(nested, k["_uuid"] == nested["id"], "left")
    return j.select("lookup_id", F.when(F.col("id").isNull(), F.lit("order_not_found")).alias("error"),
                    "id", "order_number", "total", "items")
