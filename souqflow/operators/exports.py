"""Outbound tables: spreadsheet rows, ad-platform match keys and conversion
payloads, and the delivery logs built from the destinations' receipts.

Spark builds what would be sent and reads what came back; it sends nothing.
Line lists are built with one shuffle by order id (``collect_list`` of
structs led by ``line_no``, then sorted), so an order's lines never leave
its group and no order is assembled on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import json as J
from ..functions import phones
from ..functions.text import whole_double_text
from ..policy import DEFAULT_POLICY, Policy

# Fields of the tracking object a checkout request may carry, all text.
TRACKING_FIELDS = ("event_id", "page_url", "referrer", "user_agent", "fbp", "fbc", "ttclid", "ttp",
                   "sc_click_id", "sc_cookie1")
TRACKING_SCHEMA = StructType([StructField(k, StringType()) for k in TRACKING_FIELDS])

# Columns of a spreadsheet row, in sheet order.
SHEET_COLUMNS = ("date", "order_id", "country", "name", "phone", "product", "sku", "quantity", "total",
                 "currency", "status")

CURRENCY = "SAR"
SHEET_TIME_ZONE = "Asia/Riyadh"


def _nonempty(c: Column) -> Column:
    """The value when it is a non-empty string, else null (Python's ``x or None``)."""
    return F.when(c != "", c)


def _sorted_lines(lines: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Per order id, the array of ``fields`` structs in ``line_no`` order
    (ties by line id)."""
    agg = lines.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("line_no").alias("_k"), F.col("id").alias("_t"),
        *[c.alias(k) for k, c in fields.items()]))).alias("_lines"))
    return agg.select("order_id", F.transform("_lines", lambda x: x.dropFields("_k", "_t")).alias("lines"))


def _lines_with_products(order_items: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(F.col("id").alias("_pid"), F.col("sku").alias("_sku"),
                        F.col("name_ar").alias("_name_ar"), F.lit(True).alias("_found"))
    return order_items.join(p, order_items["product_id"] == p["_pid"], "left")


def hash_identities(orders: DataFrame) -> DataFrame:
    """Per order: SHA-256 hex of the match-key phone and of the lower-cased
    first and last name tokens (last only with two or more tokens)."""
    tokens = F.regexp_extract_all(F.coalesce(F.col("customer_name"), F.lit("")), F.lit(r"(?U)\S+"), 0)
    t = orders.select("id", "order_number", "phone", tokens.alias("_tok"))
    n = F.size("_tok")
    return t.select(
        F.col("id").alias("order_id"), "order_number",
        F.sha2(phones.hash_form(F.col("phone")), 256).alias("phone_hash"),
        F.when(n >= 1, F.sha2(F.lower(F.element_at("_tok", 1)), 256)).alias("fn_hash"),
        F.when(n >= 2, F.sha2(F.lower(F.element_at("_tok", -1)), 256)).alias("ln_hash"))


def order_contents(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: ``contents`` (id, quantity, item_price) in line order,
    ``content_ids`` and ``num_items``. The id is the product's SKU, or the
    line's product id when no product matches."""
    lines = _lines_with_products(order_items, products)
    content_id = F.when(F.col("_found"), F.col("_sku")).otherwise(F.col("product_id"))
    per = _sorted_lines(lines, {"id": content_id, "quantity": F.col("quantity"),
                                "item_price": F.col("total_price")})
    o = orders.select(F.col("id").alias("order_id"))
    j = o.join(per, "order_id", "left")
    empty = F.array().cast(per.schema["lines"].dataType)
    contents = F.coalesce(F.col("lines"), empty)
    return j.select(
        "order_id", contents.alias("contents"),
        F.transform(contents, lambda x: x["id"]).alias("content_ids"),
        F.aggregate(contents, F.lit(0).cast("long"), lambda acc, x: acc + x["quantity"]).alias("num_items"))


def sheet_rows(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """One row of eleven strings per order, keyed by ``order_uuid``.

    The date is the order's creation day in Riyadh time, so orders from
    21:00 UTC carry the next day. Product names, SKUs and quantities are
    the lines in ``line_no`` order joined by ``/``; a missing product or SKU
    leaves an empty slot.
    """
    lines = _lines_with_products(order_items, products)
    per = _sorted_lines(lines, {"name": F.coalesce(F.col("_name_ar"), F.lit("")),
                                "sku": F.coalesce(F.col("_sku"), F.lit("")),
                                "quantity": F.col("quantity").cast("string")})
    o = orders.select(F.col("id").alias("order_id"), "order_number", "customer_name", "phone", "total",
                      "created_at")
    j = o.join(per, "order_id", "left")
    ls = F.coalesce(F.col("lines"), F.array().cast(per.schema["lines"].dataType))

    def joined(field: str) -> Column:
        return F.array_join(F.transform(ls, lambda x: x[field]), "/", "")

    return j.select(
        F.col("order_id").alias("order_uuid"),
        F.date_format(F.from_utc_timestamp("created_at", SHEET_TIME_ZONE), "dd/MM/yyyy").alias("date"),
        F.col("order_number").alias("order_id"),
        F.lit("KSA").alias("country"),
        F.col("customer_name").alias("name"),
        phones.sheet_form(F.col("phone")).alias("phone"),
        joined("name").alias("product"), joined("sku").alias("sku"), joined("quantity").alias("quantity"),
        F.col("total").cast("long").cast("string").alias("total"),
        F.lit(CURRENCY).alias("currency"), F.lit("").alias("status"))


def purchases(outcomes: DataFrame, orders: DataFrame, contents: DataFrame, identities: DataFrame,
              requests: DataFrame) -> DataFrame:
    """Accepted orders whose request carried a tracking object, with what the
    conversion payloads need: totals, contents, match keys, client address,
    header user agent and the tracking fields.

    ``requests`` holds one row per request id with ``client_ip`` and
    ``header_user_agent``. Every join is on a unique key (order id or request
    id), so no row multiplies.
    """
    acc = outcomes.filter(F.col("error").isNull() & F.col("tracking").isNotNull()).select(
        "request_id", "order_id", F.from_json("tracking", TRACKING_SCHEMA).alias("tr"))
    o = orders.select(F.col("id").alias("order_id"), "order_number", "total")
    r = requests.select("request_id", "client_ip", "header_user_agent")
    j = (acc.join(o, "order_id").join(contents, "order_id", "left").join(identities.drop("order_number"),
                                                                           "order_id", "left")
         .join(r, "request_id", "left"))
    return j.select("request_id", "order_id", "order_number", "total", "contents", "content_ids", "num_items",
                    "phone_hash", "fn_hash", "ln_hash", "client_ip", "header_user_agent",
                    *[F.col(f"tr.{k}").alias(f"tr_{k}") for k in TRACKING_FIELDS])


def _epoch(as_of) -> Column:
    if isinstance(as_of, Column):
        return F.unix_seconds(as_of)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(int(as_of.timestamp())).cast("long")


def _common(site_origin: str) -> dict[str, Column]:
    c = F.col
    return {
        "event_id": F.coalesce(_nonempty(c("tr_event_id")), c("order_number")),
        "page_url": F.coalesce(_nonempty(c("tr_page_url")), F.lit(site_origin)),
        "user_agent": F.coalesce(_nonempty(c("header_user_agent")), _nonempty(c("tr_user_agent")), F.lit("")),
        "value_json": c("total").cast("decimal(38,1)"),
    }


def _payload_json(payload: Column, optional: tuple[str, ...]) -> Column:
    """JSON text of a payload struct, keeping field order and null values
    except for the ``optional`` keys, which are left out when null.

    A quote inside a JSON string is always escaped, so ``,"key":null`` can
    only be a field of the document itself, never text inside a value.
    """
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, ',"(' + "|".join(optional) + ')":null', "")


def meta_feed(purchases: DataFrame, policy: Policy = DEFAULT_POLICY, as_of=None) -> DataFrame:
    """``Purchase`` server events, one per purchase. Optional user fields are
    left out when empty; no access token is included."""
    c = F.col
    m = _common(policy.site_origin)
    platform = policy.platform("meta")
    test_code = platform.test_event_code if platform and platform.test_event_code else None
    user_data = F.struct(
        F.array(c("phone_hash")).alias("ph"), c("client_ip").alias("client_ip_address"),
        m["user_agent"].alias("client_user_agent"),
        F.when(c("fn_hash").isNotNull(), F.array(c("fn_hash"))).alias("fn"),
        F.when(c("ln_hash").isNotNull(), F.array(c("ln_hash"))).alias("ln"),
        _nonempty(c("tr_fbp")).alias("fbp"), _nonempty(c("tr_fbc")).alias("fbc"))
    custom = F.struct(
        F.lit(CURRENCY).alias("currency"), m["value_json"].alias("value"), F.lit("product").alias("content_type"),
        c("content_ids").alias("content_ids"), c("contents").alias("contents"),
        c("order_number").alias("order_id"), c("num_items").alias("num_items"))
    event = F.struct(
        F.lit("Purchase").alias("event_name"), _epoch(as_of).alias("event_time"), m["event_id"].alias("event_id"),
        m["page_url"].alias("event_source_url"), F.lit("website").alias("action_source"),
        user_data.alias("user_data"), custom.alias("custom_data"))
    payload = F.struct(F.array(event).alias("data"), F.lit(test_code).cast("string").alias("test_event_code"))
    return purchases.select(
        "request_id", "order_id", "order_number", m["event_id"].alias("event_id"), _epoch(as_of).alias("event_time"),
        m["page_url"].alias("event_source_url"), c("client_ip").alias("client_ip_address"),
        m["user_agent"].alias("client_user_agent"), c("phone_hash").alias("ph"), c("fn_hash").alias("fn"),
        c("ln_hash").alias("ln"), _nonempty(c("tr_fbp")).alias("fbp"), _nonempty(c("tr_fbc")).alias("fbc"),
        c("total").cast("double").alias("value"), "content_ids", "num_items",
        _payload_json(payload, ("fn", "ln", "fbp", "fbc", "test_event_code")).alias("payload"))


def tiktok_feed(purchases: DataFrame, policy: Policy = DEFAULT_POLICY, as_of=None) -> DataFrame:
    """``CompletePayment`` events, one per purchase, with prices as doubles."""
    c = F.col
    m = _common(policy.site_origin)
    platform = policy.platform("tiktok")
    pixel_id = platform.pixel_id if platform else ""
    test_code = platform.test_event_code if platform and platform.test_event_code else None
    items = F.transform(c("contents"), lambda x: F.struct(
        x["id"].alias("content_id"), F.lit("product").alias("content_type"), x["quantity"].alias("quantity"),
        x["item_price"].cast("decimal(38,1)").alias("price")))
    user = F.struct(c("phone_hash").alias("phone"), c("client_ip").alias("ip"), m["user_agent"].alias("user_agent"),
                    _nonempty(c("tr_ttclid")).alias("ttclid"), _nonempty(c("tr_ttp")).alias("ttp"))
    page = F.struct(m["page_url"].alias("url"), F.coalesce(_nonempty(c("tr_referrer")), F.lit("")).alias("referrer"))
    props = F.struct(F.lit(CURRENCY).alias("currency"), m["value_json"].alias("value"),
                     c("order_number").alias("order_id"), F.lit("product").alias("content_type"),
                     items.alias("contents"))
    event = F.struct(F.lit("CompletePayment").alias("event"), _epoch(as_of).alias("event_time"),
                     m["event_id"].alias("event_id"), user.alias("user"), page.alias("page"),
                     props.alias("properties"))
    payload = F.struct(F.lit("web").alias("event_source"), F.lit(pixel_id).alias("event_source_id"),
                       F.array(event).alias("data"), F.lit(test_code).cast("string").alias("test_event_code"))
    return purchases.select(
        "request_id", "order_id", "order_number", m["event_id"].alias("event_id"), _epoch(as_of).alias("event_time"),
        c("phone_hash").alias("phone"), c("client_ip").alias("ip"), m["user_agent"].alias("user_agent"),
        _nonempty(c("tr_ttclid")).alias("ttclid"), _nonempty(c("tr_ttp")).alias("ttp"),
        m["page_url"].alias("page_url"), F.coalesce(_nonempty(c("tr_referrer")), F.lit("")).alias("referrer"),
        c("total").cast("double").alias("value"),
        _payload_json(payload, ("ttclid", "ttp", "test_event_code")).alias("payload"))


def snap_feed(purchases: DataFrame, policy: Policy = DEFAULT_POLICY, as_of=None) -> DataFrame:
    """``PURCHASE`` events, one per purchase, with amounts and quantities as
    text such as ``"199.0"`` and ``"1"``."""
    c = F.col
    m = _common(policy.site_origin)
    value = whole_double_text(c("total"))
    items = F.transform(c("contents"), lambda x: F.struct(
        x["id"].alias("id"), x["quantity"].cast("string").alias("quantity"),
        whole_double_text(x["item_price"]).alias("item_price")))
    user = F.struct(F.array(c("phone_hash")).alias("ph"), c("client_ip").alias("client_ip_address"),
                    m["user_agent"].alias("client_user_agent"),
                    _nonempty(c("tr_sc_click_id")).alias("sc_click_id"),
                    _nonempty(c("tr_sc_cookie1")).alias("sc_cookie1"))
    custom = F.struct(F.lit(CURRENCY).alias("currency"), value.alias("value"), c("order_number").alias("order_id"),
                      c("content_ids").alias("content_ids"), c("num_items").alias("num_items"),
                      items.alias("contents"))
    event = F.struct(F.lit("PURCHASE").alias("event_name"), _epoch(as_of).alias("event_time"),
                     m["event_id"].alias("event_id"), F.lit("WEB").alias("action_source"),
                     m["page_url"].alias("event_source_url"), user.alias("user_data"), custom.alias("custom_data"))
    payload = F.struct(F.array(event).alias("data"))
    return purchases.select(
        "request_id", "order_id", "order_number", m["event_id"].alias("event_id"), _epoch(as_of).alias("event_time"),
        c("phone_hash").alias("ph"), c("client_ip").alias("client_ip_address"),
        m["user_agent"].alias("client_user_agent"), _nonempty(c("tr_sc_click_id")).alias("sc_click_id"),
        _nonempty(c("tr_sc_cookie1")).alias("sc_cookie1"), value.alias("value"), "content_ids",
        _payload_json(payload, ("sc_click_id", "sc_cookie1")).alias("payload"))


FEEDS = {"meta": meta_feed, "tiktok": tiktok_feed, "snap": snap_feed}


def conversion_outbox(purchases: DataFrame, policy: Policy = DEFAULT_POLICY, as_of=None) -> DataFrame:
    """One row per purchase and enabled platform: (request_id, order_id,
    order_number, platform, event_id, payload). Empty when conversions are off.

    Each platform's feed is a projection of the same purchases, and the
    union of those projections needs no shuffle.
    """
    cols = ["request_id", "order_id", "order_number", "platform", "event_id", "payload"]
    enabled = [p.name for p in policy.platforms if p.name in FEEDS] if policy.conversions_enabled else []
    if not enabled:
        return purchases.limit(0).select(
            "request_id", "order_id", "order_number", F.lit("").alias("platform"),
            F.lit("").alias("event_id"), F.lit("").alias("payload"))
    parts = [FEEDS[name](purchases, policy, as_of).select(
        "request_id", "order_id", "order_number", F.lit(name).alias("platform"), "event_id", "payload")
        for name in enabled]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


def _delivered(platform: Column, status: Column, body: Column) -> Column:
    """Each platform's success rule for one receipt.

    meta: 2xx and a JSON object whose ``events_received`` is truthy; tiktok:
    2xx and a JSON object whose ``code`` equals 0; snap: exactly 200 with
    any JSON body. Transport errors (no status) never succeed.
    """
    v = J.parse(body)
    ok2xx = F.coalesce(status.between(200, 299), F.lit(False))
    is_obj = J.is_object(v)
    code = J.at(v, "$.code")
    code_zero = F.coalesce(
        (J.is_number(code) & (F.try_variant_get(code, "$", "double") == 0.0))
        | ((J.kind(code) == "BOOLEAN") & ~F.variant_get(code, "$", "boolean")), F.lit(False))
    return (F.when(platform == "meta", ok2xx & is_obj & J.truthy(J.at(v, "$.events_received")))
            .when(platform == "tiktok", ok2xx & is_obj & code_zero)
            .when(platform == "snap", F.coalesce(status == 200, F.lit(False)) & v.isNotNull())
            .otherwise(F.lit(False)))


def pixel_log(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """One conversion-log row per successful delivery receipt of an outbox row."""
    r = receipts.select(F.col("request_id").alias("_rid"), F.col("destination").alias("platform"),
                        "attempted_at", "status_code", "body")
    j = outbox.join(r, (outbox["request_id"] == r["_rid"]) & (outbox["platform"] == r["platform"]))
    j = j.select("order_id", "order_number", outbox["platform"].alias("platform"), "event_id", "attempted_at",
                 _delivered(outbox["platform"], F.col("status_code"), F.col("body")).alias("_ok"))
    return j.filter("_ok").select("order_id", "order_number", "platform", F.lit("Purchase").alias("event_name"),
                                  "event_id", F.col("attempted_at").alias("created_at"))


def webhook_log(sheet: DataFrame, order_requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """One log row per spreadsheet delivery attempt of an accepted order.

    ``order_requests`` maps request ids to order ids (accepted outcomes).
    ``response`` is the reply body when it is JSON, else the status with the
    body cut to 500 characters, else the transport error.
    """
    s = sheet.select(F.col("order_uuid").alias("order_id"), F.col("order_id").alias("order_number"),
                     F.to_json(F.struct(*SHEET_COLUMNS)).alias("payload"))
    req = order_requests.select("request_id", "order_id").join(s, "order_id")
    r = receipts.filter(F.col("destination") == "sheet").select("request_id", "attempted_at", "status_code",
                                                               "body", "error")
    j = r.join(req, "request_id")
    parsed = J.parse(F.col("body"))
    response = (F.when(parsed.isNotNull(), F.col("body"))
                .when(F.col("status_code").isNotNull(), F.to_json(F.struct(
                    F.col("status_code").alias("status_code"),
                    F.substring(F.coalesce(F.col("body"), F.lit("")), 1, 500).alias("body"))))
                .otherwise(F.to_json(F.struct(F.coalesce(F.col("error"), F.lit("")).alias("error")))))
    return j.select("request_id", "order_number", F.col("attempted_at").alias("created_at"),
                    F.coalesce(F.col("status_code").between(200, 299), F.lit(False)).alias("success"),
                    response.alias("response"), "payload")


def redelivery_queue(sheet: DataFrame, outbox: DataFrame, accepted: DataFrame, receipts: DataFrame) -> DataFrame:
    """What accepted orders still owe their destinations, with the payload to send again.

    Every order is due at the sheet, and at each platform it has an ``outbox`` row for. One success settles
    it, whatever fails later. ``attempts`` and ``last_attempt_at`` tell what was tried; an order that was never sent
    has none. ``accepted`` maps request ids to order ids.
    """
    rows = sheet.select(F.col("order_uuid").alias("order_id"), F.col("order_id").alias("order_number"),
                        F.to_json(F.struct(*SHEET_COLUMNS)).alias("payload"))
    due = accepted.select("request_id", "order_id").join(rows, "order_id").select(
        "request_id", F.lit("sheet").alias("destination"), "order_number", "payload").unionByName(
        outbox.select("request_id", F.col("platform").alias("destination"), "order_number", "payload"))
    ok = F.when(F.col("destination") == "sheet", F.coalesce(F.col("status_code").between(200, 299), F.lit(False))) \
        .otherwise(_delivered(F.col("destination"), F.col("status_code"), F.col("body")))
    tried = receipts.select("request_id", "destination", "attempted_at", ok.alias("ok")).groupBy("request_id", "destination").agg(
        F.count("*").alias("attempts"), F.max("attempted_at").alias("last_attempt_at"), F.bool_or("ok").alias("ok"))
    return due.join(tried, ["request_id", "destination"], "left").where(~F.coalesce("ok", F.lit(False))).select(
        "request_id", "destination", "order_number", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_attempt_at", "payload")
