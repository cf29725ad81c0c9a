"""Checkout intake: validate, screen, price, reconcile, number and store orders.

The request log is processed as a table. Each stage adds an error column and
the first error wins, in this order: invalid_request, order_blocked,
invalid_ksa_phone, invalid_product / invalid_quantity (with the slug),
total_mismatch (with the expected amount). Shuffles are by request (dedup and
line totals), by address (verdicts), by slug (prices), by day (numbering)
and by phone (customers); each hot key is salted or pre-aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import phones
from ..functions.ips import client_ip
from ..functions.text import stable_uuid
from ..policy import DEFAULT_POLICY, Policy
from ..sources.tables import distinct_requests
from .joins import hot_keys, salted_lookup_join
from .risk import _fail_open, attach_ip_verdicts

# Character caps of the optional tracking fields of a checkout request.
TRACKING_CAPS = {"event_id": 120, "page_url": 500, "referrer": 500, "user_agent": 500, "fbp": 200,
                 "fbc": 200, "ttclid": 200, "ttp": 200, "sc_click_id": 200, "sc_cookie1": 200}
# Which bundle price a quantity takes: price_1, price_2 or price_3 are totals.
PRICE_BY_QUANTITY = {1: "price_1", 2: "price_2", 3: "price_3"}
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def _lax_int(v: Column) -> Column:
    """An integer field read leniently: JSON integers, integral decimals and
    strings of digits such as "2"; null for anything else."""
    d = J.as_double(v)
    s = J.as_string(v)
    return (F.when(J.is_integral_number(v), F.variant_get(v, "$", "long"))
            .when(J.is_number(v) & (d == F.floor(d)), d.cast("long"))
            .when(J.is_string(v) & s.rlike(INTEGER_TEXT), F.trim(s).try_cast("long")))


def _text_between(v: Column, lo: int, hi: int) -> Column:
    return J.is_string(v) & F.char_length(J.as_string(v)).between(lo, hi)


def decode_order_bodies(requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decode each checkout body against the order schema.

    Adds ``valid``, ``error`` (a code naming the first failing field),
    ``item_count`` and the decoded fields: ``customer_name``, ``phone``,
    ``city``, ``subtotal``, ``total``, ``items`` (array of slug and quantity)
    and ``tracking`` (its JSON text, null when absent or null).
    """
    parsed = requests.withColumn("_v", J.parse(F.col("body")))
    v = F.col("_v")
    names = ("customer_name", "phone", "city", "items", "subtotal", "total", "tracking")
    staged = parsed.select("*", J.is_object(v).alias("_obj"), *[J.at(v, f"$.{k}").alias(f"_o_{k}") for k in names])
    f = {k: F.col(f"_o_{k}") for k in names}
    staged = staged.withColumn("_items", F.when(J.kind(f["items"]).startswith("ARRAY"),
                                                F.try_variant_get(f["items"], "$", "array<variant>")))
    item_ok = F.forall("_items", lambda it: F.coalesce(
        J.is_object(it)
        & _text_between(J.at(it, "$.product_slug"), 1, 100)
        & _lax_int(J.at(it, "$.quantity")).between(1, 3), F.lit(False)))
    tracking = f["tracking"]
    tr_ok = tracking.isNull() | J.is_json_null(tracking) | J.is_object(tracking)
    for k, cap in TRACKING_CAPS.items():
        tv = J.at(tracking, f"$.{k}")
        tr_ok = tr_ok & (tv.isNull() | J.is_json_null(tv)
                         | (J.is_string(tv) & (F.char_length(J.as_string(tv)) <= cap)))
    phone_ok = J.is_string(f["phone"]) & J.as_string(f["phone"]).rlike(f"^(?:{policy.phone_pattern})\\z")
    checks: list[tuple[str, Column]] = [
        ("invalid_json", F.col("_obj")),
        ("invalid_customer_name", _text_between(f["customer_name"], 2, 100)),
        ("invalid_phone", phone_ok),
        ("invalid_city", _text_between(f["city"], 2, 100)),
        ("invalid_items", F.col("_items").isNotNull() & (F.size("_items") > 0) & item_ok),
        ("invalid_subtotal", _lax_int(f["subtotal"]) >= 0),
        ("invalid_total", _lax_int(f["total"]) >= 0),
        ("invalid_tracking", tr_ok),
    ]
    error = F.lit(None).cast("string")
    for code, ok in reversed(checks):
        error = F.when(~F.coalesce(ok, F.lit(False)), F.lit(code)).otherwise(error)
    staged = staged.withColumn("error", error)
    items = F.transform("_items", lambda it: F.struct(
        J.as_string(J.at(it, "$.product_slug")).alias("product_slug"),
        _lax_int(J.at(it, "$.quantity")).cast("int").alias("quantity")))
    return J.evaluate_once(staged.select(
        *requests.columns,
        F.col("error").isNull().alias("valid"), "error",
        F.when(F.col("_items").isNotNull(), F.size("_items")).cast("int").alias("item_count"),
        J.as_string(f["customer_name"]).alias("customer_name"),
        J.as_string(f["phone"]).alias("phone"),
        J.as_string(f["city"]).alias("city"),
        _lax_int(f["subtotal"]).alias("subtotal"),
        _lax_int(f["total"]).alias("total"),
        items.alias("items"),
        F.when(J.is_object(tracking), F.to_json(tracking)).alias("tracking"),
    ))


def validate_orders(order_requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per distinct checkout request: validity, error code, item count."""
    d = decode_order_bodies(distinct_requests(order_requests), policy)
    return d.select("request_id", "valid", "error", "item_count")


def normalize_order_phones(order_requests: DataFrame) -> DataFrame:
    """The E.164 customer key of each request whose body has a string phone."""
    d = distinct_requests(order_requests)
    v = J.parse(F.col("body"))
    d = d.withColumn("_phone", J.at(v, "$.phone"))
    d = d.filter(J.is_string(F.col("_phone"))).withColumn("_p", J.as_string(F.col("_phone")))
    e = phones.e164(F.col("_p"))
    return d.select("request_id", e.alias("phone_e164"),
                    F.when(e.isNull(), F.lit("invalid_ksa_phone")).alias("error"))


def apply_phone_allowlist(requests: DataFrame, policy: Policy = DEFAULT_POLICY, phone_col: str = "phone") -> DataFrame:
    """Requests whose phone is allowlisted get the ``whitelisted_phone`` verdict.

    The allowlist is a short configured list, compared as literals.
    """
    keys = sorted({phones.allowlist_form_py(p) for p in policy.allowlisted_phones})
    if not keys:
        return requests
    listed = F.coalesce(phones.allowlist_form(F.col(phone_col)).isin(*keys), F.lit(False))
    fo = _fail_open("whitelisted_phone")
    out = requests.withColumn("_listed", listed)
    verdict_cols = ["allowed", "country_iso", "is_vpn", "is_proxy", "is_tor", "is_hosting", "risk_score",
                    "reason", "provider", "provider_payload"]
    return out.select(*[F.when(F.col("_listed"), fo[c]).otherwise(F.col(c)).alias(c) if c in verdict_cols
                        else F.col(c) for c in requests.columns])


def screen_orders(order_requests: DataFrame, verdicts: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct requests decoded, with client address and verdict attached
    (the phone allowlist applied) and ``blocked`` for valid requests whose
    verdict disallows them."""
    ip = client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host"))
    d = decode_order_bodies(distinct_requests(order_requests), policy).withColumn("client_ip", ip)
    hot = hot_keys(order_requests.select(ip.alias("client_ip")), "client_ip")
    d = attach_ip_verdicts(d, verdicts, policy, "client_ip", "request_id", hot)
    d = apply_phone_allowlist(d, policy)
    return d.withColumn("blocked", F.col("valid") & ~F.col("allowed"))


def gate_orders(screened: DataFrame) -> DataFrame:
    """Valid requests with ``blocked``, ``order_blocked`` and the verdict's reason."""
    v = screened.filter("valid")
    b = F.col("blocked")
    return v.select("request_id", b.alias("blocked"), F.when(b, F.lit("order_blocked")).alias("error"),
                    F.when(b, F.col("reason")).alias("block_reason"))


def price_lines(requests: DataFrame, products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per requested item: its active product and bundle price.

    Slugs match exactly. The catalog is small, so Spark broadcasts it by its
    measured size. ``carry`` names request columns
    copied onto each line.
    """
    lines = requests.select("request_id", *carry, F.posexplode("items").alias("_pos", "_item")).select(
        "request_id", *carry, (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_item.product_slug").alias("product_slug"), F.col("_item.quantity").alias("quantity"))
    active = products.filter("active").select(
        F.col("slug").alias("_slug"), F.col("id").alias("product_id"), "price_1", "price_2", "price_3")
    j = lines.join(active, lines["product_slug"] == active["_slug"], "left")
    q = F.col("quantity")
    price = F.lit(None).cast("long")
    for quantity, column in PRICE_BY_QUANTITY.items():
        price = F.when(q == quantity, F.col(column)).otherwise(price)
    found = F.col("product_id").isNotNull()
    err = F.when(~found, F.lit("invalid_product")).when(~q.between(1, 3) | q.isNull(), F.lit("invalid_quantity"))
    return j.select("request_id", *carry, "line_no", "product_slug", "product_id", q.alias("quantity"),
                    F.when(found, price).cast("long").alias("unit_price"),
                    F.when(found, price).cast("long").alias("total_price"), err.alias("line_error"))


def reconcile_totals(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per request: the line sum, or the first bad line's error and slug, and
    ``total_mismatch`` unless the claimed subtotal and total both equal it."""
    per = lines.groupBy("request_id").agg(
        F.sum("total_price").alias("_sum"),
        F.min_by(F.struct("line_error", "product_slug"),
                 F.when(F.col("line_error").isNotNull(), F.col("line_no"))).alias("_bad"))
    j = requests.select("request_id", F.col("subtotal").alias("claimed_subtotal"),
                        F.col("total").alias("claimed_total")).join(per, "request_id", "left")
    bad = F.col("_bad.line_error").isNotNull()
    expected = F.when(~bad, F.col("_sum")).cast("long")
    mismatch = ~bad & ((F.col("claimed_subtotal") != expected) | (F.col("claimed_total") != expected))
    return j.select("request_id", expected.alias("expected"), "claimed_subtotal", "claimed_total",
                    F.when(bad, F.col("_bad.line_error")).when(mismatch, F.lit("total_mismatch")).alias("error"),
                    F.when(bad, F.col("_bad.product_slug")).alias("error_slug"))


def existing_day_counts(existing_orders: DataFrame, prefix: str) -> DataFrame:
    """How many stored order numbers start with each ``prefix + yyyyMMdd``."""
    n = len(prefix) + 8
    key = F.substring("order_number", 1, n)
    return (existing_orders.filter(F.col("order_number").startswith(prefix) & (F.char_length("order_number") >= n))
            .groupBy(key.alias("_day_key")).agg(F.count(F.lit(1)).alias("_existing")))


def rank_within_day(df: DataFrame, day_col: str, ts_col: str, tie_col: str) -> DataFrame:
    """1-based position of each row in its day, ordered by (ts, tie).

    A day is split into one-second slices: each slice is ranked in its own
    task, and the rows of earlier slices are added from a small table of
    per-slice counts, so no task holds a whole day.
    """
    sec = F.floor(F.unix_micros(F.col(ts_col)) / 1_000_000)
    d = df.withColumn("_sec", sec)
    counts = d.groupBy(day_col, "_sec").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(day_col).orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(day_col, "_sec", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    within = Window.partitionBy(day_col, "_sec").orderBy(ts_col, tie_col)
    ranked = d.withColumn("_pos", F.row_number().over(within))
    return (ranked.join(offsets, [day_col, "_sec"])
            .withColumn("_rank", F.col("_before") + F.col("_pos"))
            .drop("_sec", "_before", "_pos"))


def number_orders(accepted: DataFrame, existing_orders: DataFrame | None, prefix: str,
                  day_counts: DataFrame | None = None) -> DataFrame:
    """Order numbers: prefix, UTC ``yyyyMMdd``, then the day's existing count
    plus the request's rank among the day's accepted requests, padded to at
    least four digits.

    ``day_counts`` (``_day_key``, ``_existing``) may give the existing counts
    kept from earlier runs instead of counting ``existing_orders`` again.
    """
    a = accepted.withColumn("order_day", F.date_format("received_at", "yyyyMMdd"))
    ranked = rank_within_day(a, "order_day", "received_at", "request_id")
    counts = day_counts if day_counts is not None else existing_day_counts(existing_orders, prefix)
    j = ranked.withColumn("_day_key", F.concat(F.lit(prefix), F.col("order_day"))) \
        .join(counts, "_day_key", "left")
    n = F.coalesce(F.col("_existing"), F.lit(0)) + F.col("_rank")
    return j.withColumn("order_number", F.concat(F.col("_day_key"), F.format_string("%04d", n))) \
        .drop("_day_key", "_existing", "_rank")


def customer_changes(accepted: DataFrame) -> DataFrame:
    """What accepted orders (with ``phone_e164``, ``customer_name``, ``received_at``, ``request_id``,
    ``order_number``) add to each phone: ``orders``, the time of the first, and the ``latest``.

    Changes of several batches can be added up in any order, see ``sum_changes``.
    """
    latest = F.struct("received_at", "request_id", "customer_name", "order_number")
    return accepted.groupBy(F.col("phone_e164").alias("phone")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("received_at").alias("first_at"), F.max(latest).alias("latest"))


def sum_changes(changes: DataFrame) -> DataFrame:
    """One row per phone from the changes of several batches."""
    return changes.groupBy("phone").agg(F.sum("orders").alias("orders"), F.min("first_at").alias("first_at"),
                                        F.max("latest").alias("latest"))


def changed_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """New and changed rows of ``customers``. Customers without a new order give no row."""
    known = customers.join(changes.select("phone"), "phone", "left_semi")
    j = changes.join(known, "phone", "left")
    is_new = F.col("id").isNull()
    last = F.col("latest.received_at")
    return j.select(
        F.when(is_new, stable_uuid(F.lit("customer"), F.col("phone"))).otherwise(F.col("id")).alias("id"),
        F.col("latest.customer_name").alias("name"),
        "phone",
        (F.coalesce(F.col("total_orders"), F.lit(0)) + F.col("orders")).cast("long").alias("total_orders"),
        F.coalesce(F.col("first_order_date"), F.col("first_at")).alias("first_order_date"),
        last.alias("last_order_date"),
        F.when(is_new, F.col("first_at")).otherwise(F.col("created_at")).alias("created_at"),
        last.alias("updated_at"),
    )


@dataclass
class OrderBatch:
    """The result of one intake run."""

    outcomes: DataFrame  # one row per distinct request
    orders: DataFrame    # new order headers
    lines: DataFrame     # new order lines
    customers: DataFrame  # new and changed customers
    changes: DataFrame   # what the new orders add to each customer
    numbers: DataFrame | None = None  # order numbers given in this batch


OUTCOME_COLUMNS = ["request_id", "received_at", "error", "error_slug", "expected_total", "order_id",
                   "order_number", "total", "tracking"]


@dataclass
class PreparedOrders:
    """Requests screened, priced and reconciled, before numbering.

    Nothing here depends on stored orders or customers, so a run split into
    several batches can prepare all of its requests at once.
    """

    requests: DataFrame  # one row per distinct request, with its first error
    lines: DataFrame     # priced lines of requests that passed screening


def prepare_orders(order_requests: DataFrame, products: DataFrame, verdicts: DataFrame | None,
                   policy: Policy = DEFAULT_POLICY, keep=None) -> PreparedOrders:
    """Validate, screen, price and reconcile; the first error of each request
    wins in the documented order."""
    keep = keep or (lambda df: df)
    s = keep(screen_orders(order_requests, verdicts, policy).drop("body")
             .withColumn("phone_e164", phones.e164(F.col("phone"))))
    priced_input = s.filter(F.col("valid") & ~F.col("blocked") & F.col("phone_e164").isNotNull())
    lines = price_lines(priced_input.select("request_id", "received_at", "items"), products, ("received_at",))
    rec = reconcile_totals(priced_input, lines)
    s = s.join(rec.select("request_id", F.col("error").alias("_rec_error"), "error_slug", "expected"),
               "request_id", "left")
    error = (F.when(~F.col("valid"), F.lit("invalid_request"))
             .when(F.col("blocked"), F.lit("order_blocked"))
             .when(F.col("phone_e164").isNull(), F.lit("invalid_ksa_phone"))
             .otherwise(F.col("_rec_error")))
    s = keep(s.withColumn("_outcome_error", error)
             .withColumn("order_id", stable_uuid(F.lit("order"), F.col("request_id"))))
    return PreparedOrders(requests=s, lines=lines)


def finish_orders(prepared: PreparedOrders, customers: DataFrame, existing_orders: DataFrame | None,
                  policy: Policy = DEFAULT_POLICY, keep=None, day_counts: DataFrame | None = None) -> OrderBatch:
    """Number accepted requests after the existing orders (or the given
    per-day counts), fold them into the customer snapshot, and build order
    rows, lines and outcomes."""
    keep = keep or (lambda df: df)
    s = prepared.requests
    accepted = s.filter(F.col("_outcome_error").isNull()).select("request_id", "order_id", "received_at", "customer_name", "phone_e164", "city",
                               F.col("expected").alias("amount"))
    numbered = keep(number_orders(accepted, existing_orders, policy.order_prefix, day_counts))
    changes = keep(customer_changes(numbered))
    new_customers = keep(changed_customers(customers, changes))
    ids = new_customers.select(F.col("phone").alias("_c_phone"), F.col("id").alias("customer_id"))
    with_cust = salted_lookup_join(numbered, ids, "phone_e164", "_c_phone", "request_id", "left")
    orders = with_cust.select(
        F.col("order_id").alias("id"), "order_number", "customer_id", "customer_name",
        F.col("phone_e164").alias("phone"), "city", F.lit("pending").alias("status"),
        F.col("amount").alias("subtotal"), F.col("amount").alias("total"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    new_lines = (prepared.lines.drop("received_at")
                 .join(numbered.select("request_id", "order_id", "received_at"), "request_id")
                 .select(stable_uuid(F.lit("line"), F.col("request_id"), F.col("line_no")).alias("id"),
                         "order_id", "product_id", "quantity", "unit_price", "total_price",
                         F.col("received_at").alias("created_at"), "line_no"))
    numbers = numbered.select("request_id", F.col("order_number").alias("_number"))
    outcomes = s.join(numbers, "request_id", "left").select(
        "request_id", "received_at", F.col("_outcome_error").alias("error"), "error_slug",
        F.when(F.col("_outcome_error") == "total_mismatch", F.col("expected")).alias("expected_total"),
        F.when(F.col("_outcome_error").isNull(), F.col("order_id")).alias("order_id"),
        F.col("_number").alias("order_number"),
        F.when(F.col("_outcome_error").isNull(), F.col("expected")).alias("total"),
        "tracking")
    return OrderBatch(outcomes=outcomes, orders=orders, lines=new_lines, customers=new_customers, changes=changes,
                      numbers=numbered.select("order_number"))


def process_orders(order_requests: DataFrame, products: DataFrame, customers: DataFrame,
                   existing_orders: DataFrame, verdicts: DataFrame | None, policy: Policy = DEFAULT_POLICY,
                   keep=None) -> OrderBatch:
    """The whole checkout intake for one batch of requests.

    ``keep`` may materialize the frames that several outputs are derived
    from, so that writing the four outputs computes each of them once.
    """
    prepared = prepare_orders(order_requests, products, verdicts, policy, keep)
    return finish_orders(prepared, customers, existing_orders, policy, keep)
