"""Invariants of the intake, ingest, export, catalog and retrieval jobs."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from souqflow.operators import catalog as C
from souqflow.operators import exports as X
from souqflow.operators import retrieval as R
from souqflow.operators import upkeep as U
from souqflow.plans import exports, intake, retrieval, traffic, upkeep
from souqflow.sources.tables import Tables

from compare import duck


def _fresh(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"{label}-")


def test_order_intake_invariants(spark, sf0001):
    t = Tables(spark, sf0001)
    store = intake.process_order_batch_into(spark, sf0001, _fresh("intake"))
    out = store.outcomes()
    distinct = t.order_requests.select("request_id").distinct().count()
    assert out.count() == distinct == out.select("request_id").distinct().count()
    accepted = out.filter(F.col("error").isNull())
    orders = store.stored_orders()
    assert orders.count() == accepted.count()
    assert orders.select("order_number").distinct().count() == orders.count()
    # Per day, new numbers continue gaplessly after the existing count.
    existing = t.shop_orders.groupBy(F.substring("order_number", 1, 11).alias("k")).count()
    new = orders.groupBy(F.substring("order_number", 1, 11).alias("k")).agg(
        F.min(F.substring("order_number", 12, 10).cast("int")).alias("lo"),
        F.max(F.substring("order_number", 12, 10).cast("int")).alias("hi"), F.count(F.lit(1)).alias("n"))
    for r in new.join(existing, "k", "left").collect():
        assert r.lo == (r["count"] or 0) + 1 and r.hi - r.lo + 1 == r.n
    # Customer counters grow by the accepted orders.
    before = t.customers.agg(F.sum("total_orders")).first()[0]
    after = store.customers().agg(F.sum("total_orders")).first()[0]
    assert after - before == accepted.count()
    assert store.customers().select("phone").distinct().count() == store.customers().count()
    # Totals equal the line sums.
    sums = store.stored_lines().groupBy("order_id").agg(F.sum("total_price").alias("s"))
    assert orders.join(sums, orders["id"] == sums["order_id"]).filter(F.col("s") != F.col("total")).count() == 0
    # A batch already stored is skipped.
    assert intake.run_batch(store, t.order_requests, "0", t.products, None) is False


def test_day_by_day_intake_equals_one_batch(spark, sf0001):
    one = intake.process_order_batch_into(spark, sf0001, _fresh("one")).outcomes()
    days = intake.daily_batch_intake_into(spark, sf0001, _fresh("days")).outcomes()
    a = sorted(tuple(r) for r in one.select("request_id", "error", "order_number", "total").collect())
    b = sorted(tuple(r) for r in days.select("request_id", "error", "order_number", "total").collect())
    assert a == b


def test_event_ingest_accounts_for_every_request_and_reruns_add_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    root = _fresh("ingest")
    for _ in range(2):
        traffic.ingest_event_requests_into(spark, t.event_requests, t.ip_lookups, f"{root}/ev", f"{root}/q")
    events = traffic.read_events(spark, f"{root}/ev")
    quarantine = spark.read.parquet(f"{root}/q")
    distinct = t.event_requests.select("request_id").distinct().count()
    assert events.count() + quarantine.count() == distinct
    assert events.select("request_id").distinct().count() == events.count()
    bad = events.filter(F.col("valid_for_metrics") != (~F.col("is_bot") & (F.col("country_code") == "SA")
                                                        & F.col("rejected_reason").isNull()))
    assert bad.count() == 0
    assert os.path.isdir(f"{root}/ev") and any(n.startswith("event_date=") for n in os.listdir(f"{root}/ev"))


def test_upsert_is_idempotent_and_reports_skips(spark, sf001):
    t = Tables(spark, sf001)
    first = C.upsert_catalog(t.products, t.catalog_updates, "2026-06-01T00:00:00")
    second = C.upsert_catalog(first, t.catalog_updates, "2026-06-01T00:00:00")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(first) == rows(second)
    assert first.select("slug").distinct().count() == first.count()
    skipped = C.skipped_updates(t.catalog_updates).collect()
    nulls = t.catalog_updates.filter(F.col("sku").isNull() | F.col("price_3").isNull()).count()
    assert len(skipped) >= nulls and all(r.reason for r in skipped)
    snap, _ = upkeep.upsert_catalog_into(spark, sf001, f"{_fresh('catalog')}/products", "2026-06-01T00:00:00")
    assert rows(snap.select(*C.PRODUCT_COLUMNS)) == rows(first)


def test_insert_missing_twice_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    once = C.insert_missing_products(t.products, t.catalog_updates, "2026-06-01T00:00:00")
    twice = C.insert_missing_products(once, t.catalog_updates, "2026-06-01T00:00:00")
    assert once.count() == twice.count() >= t.products.count()
    assert once.select("id").distinct().count() == once.count()


def test_backfill_leaves_no_null_sku(spark, sf001):
    out = upkeep.backfill_skus(spark, sf001, [("oud-royal-set", "OUD-1", "عود")])
    assert out.filter(F.col("sku").isNull()).count() == 0
    assert out.filter(F.col("slug") == "oud-royal-set").first().sku == "OUD-1"


def test_constraint_checks_find_planted_violations(spark, sf001):
    t = Tables(spark, sf001)
    tables = {n: t[n] for n in U.CHECKED_TABLES}
    # Made-up rows: a repeated id, an over-long slug, an orphan line.
    extra = tables["products"].limit(1).withColumn("slug", F.lit("x" * 101))
    tables["products"] = tables["products"].unionByName(extra)
    orphan = tables["order_items"].limit(1).withColumn("order_id", F.lit("no-such-order"))
    tables["order_items"] = tables["order_items"].unionByName(orphan)
    base = {(r.table_name, r.rule, r.column_name): r.violations
            for r in U.check_constraints({n: t[n] for n in U.CHECKED_TABLES}).collect()}
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in U.check_constraints(tables).collect()}
    assert set(got) == set(base)
    assert ("products", "not_null", "slug") in got and ("analytics_events", "ip_format", "ip_address") in got
    assert got[("products", "primary_key", "id")] >= base[("products", "primary_key", "id")] + 2
    assert got[("products", "length", "slug")] == base[("products", "length", "slug")] + 1
    assert got[("order_items", "foreign_key", "order_id")] == base[("order_items", "foreign_key", "order_id")] + 1


def test_conversion_payloads(spark, sf0001):
    e = exports.IntakeExports(spark, sf0001, as_of=dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    purchases = e.purchases()
    n = purchases.count()
    outbox = e.outbox().collect()
    assert len(outbox) == 3 * n
    for r in outbox:
        doc = json.loads(r.payload)
        ev = doc["data"][0]
        assert "access_token" not in doc and ev["event_time"] == 1780272000
        if r.platform == "meta":
            assert ev["event_name"] == "Purchase" and ev["action_source"] == "website"
            assert isinstance(ev["custom_data"]["value"], float) and ev["custom_data"]["currency"] == "SAR"
            assert all(v for k, v in ev["user_data"].items() if k in ("fbp", "fbc"))
            assert ev["custom_data"]["num_items"] == sum(c["quantity"] for c in ev["custom_data"]["contents"])
        elif r.platform == "tiktok":
            assert doc["event_source"] == "web" and ev["event"] == "CompletePayment"
            assert all(isinstance(c["price"], float) for c in ev["properties"]["contents"])
        else:
            assert ev["event_name"] == "PURCHASE" and ev["custom_data"]["value"].endswith(".0")
            assert all(isinstance(c["quantity"], str) for c in ev["custom_data"]["contents"])
        assert ev["event_id"] == r.event_id


def test_delivery_success_rules(spark):
    # Made-up outbox rows and receipts, one per success rule.
    outbox = spark.createDataFrame(
        [("r1", "o1", "n1", p, "e1", "{}") for p in ("meta", "tiktok", "snap")],
        "request_id string, order_id string, order_number string, platform string, event_id string, payload string")
    t = dt.datetime(2026, 5, 20, 12, 0)
    receipts = spark.createDataFrame([
        ("r1", "meta", t, 200, '{"events_received": 1}', None),
        ("r1", "meta", t, 200, '{"events_received": 0}', None),
        ("r1", "tiktok", t, 201, '{"code": 0}', None),
        ("r1", "tiktok", t, 200, '{"code": 40001}', None),
        ("r1", "snap", t, 200, '"ok"', None),
        ("r1", "snap", t, 202, '{}', None),
        ("r1", "snap", t, None, None, "timeout"),
    ], "request_id string, destination string, attempted_at timestamp, status_code int, body string, error string")
    got = sorted(r.platform for r in X.pixel_log(outbox, receipts).collect())
    assert got == ["meta", "snap", "tiktok"]


def test_webhook_log_response_forms(spark):
    # Made-up sheet row and receipts: JSON body, plain-text body, transport error.
    sheet = spark.createDataFrame([("o1",) + ("x",) * 11], "order_uuid string, " + ", ".join(
        f"{c} string" for c in X.SHEET_COLUMNS))
    accepted = spark.createDataFrame([("r1", "o1")], "request_id string, order_id string")
    t = dt.datetime(2026, 5, 20, 12, 0)
    receipts = spark.createDataFrame([
        ("r1", "sheet", t, 200, '{"result":"success"}', None),
        ("r1", "sheet", t, 500, "y" * 600, None),
        ("r1", "sheet", t, None, None, "connection reset")],
        "request_id string, destination string, attempted_at timestamp, status_code int, body string, error string")
    rows = X.webhook_log(sheet, accepted, receipts).collect()
    resp = sorted((r.success, r.response) for r in rows)
    assert resp[0] == (False, '{"status_code":500,"body":"' + "y" * 500 + '"}') or \
        resp[1] == (False, '{"status_code":500,"body":"' + "y" * 500 + '"}')
    assert (False, '{"error":"connection reset"}') in resp and (True, '{"result":"success"}') in resp
    assert json.loads(rows[0].payload)["order_id"] == "x"


def _items_by_order(df):
    return {r["id"]: [tuple(i) for i in r["items"]] for r in df.collect()}


def test_nested_items_match_sql(spark, sf001):
    got = _items_by_order(retrieval.nest_order_items(spark, sf001))
    want_rows = duck("""
        SELECT o.id, i.id AS item_id, i.product_id, p.slug, p.sku, coalesce(p.name_en, p.name_ar) AS name,
               i.quantity, i.total_price, i.unit_price, i.line_no
        FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id LEFT JOIN products p ON p.id = i.product_id
        ORDER BY o.id, i.line_no, i.id""", sf001)
    want: dict[str, list] = {}
    for r in want_rows.itertuples(index=False):
        lst = want.setdefault(r.id, [])
        if isinstance(r.item_id, str):
            slug = r.slug if isinstance(r.slug, str) else None
            sku = r.sku if isinstance(r.sku, str) else None
            name = r.name if isinstance(r.name, str) else None
            lst.append((r.item_id, r.product_id, slug, sku, name, int(r.quantity), int(r.total_price),
                        int(r.unit_price), int(r.total_price)))
    assert got == want


def test_order_contents_match_lines(spark, sf001):
    got = {r.order_id: r for r in exports.order_contents(spark, sf001).collect()}
    lines = duck("""SELECT i.order_id, i.quantity, i.total_price,
                           CASE WHEN p.id IS NULL THEN i.product_id ELSE p.sku END AS cid
                    FROM order_items i LEFT JOIN products p ON p.id = i.product_id
                    ORDER BY i.order_id, i.line_no, i.id""", sf001)
    want: dict[str, list] = {}
    for r in lines.itertuples(index=False):
        want.setdefault(r.order_id, []).append((r.cid if isinstance(r.cid, str) else None, int(r.quantity),
                                                int(r.total_price)))
    assert len(got) == Tables(spark, sf001).shop_orders.count()
    for oid, r in got.items():
        w = want.get(oid, [])
        assert [tuple(c) for c in r.contents] == w
        assert r.num_items == sum(q for _, q, _ in w) and list(r.content_ids) == [c for c, _, _ in w]


def test_page_and_lookup(spark, sf001):
    page = retrieval.page_orders(spark, sf001, limit=20, offset=5).collect()
    want = duck("""SELECT id FROM shop_orders ORDER BY created_at DESC, order_number DESC LIMIT 20 OFFSET 5""",
                sf001)
    assert [r.id for r in page] == list(want.id) and [r.rank for r in page] == list(range(6, 26))
    t = Tables(spark, sf001)
    o = t.shop_orders.orderBy("id").first()
    # Made-up key spellings of one stored order, plus unknown keys.
    keys = spark.createDataFrame([(o.id.upper(),), ("{" + o.id + "}",), ("urn:uuid:" + o.id,),
                                  (o.id.replace("-", ""),), (o.order_number,), (o.order_number.upper(),),
                                  ("nope",)], "lookup_key string")
    got = R.lookup_orders(keys, t.shop_orders, t.order_items, t.products).collect()
    hits = [r for r in got if r.error is None]
    assert len(got) == 7 and len(hits) == 5 and all(r.id == o.id for r in hits)


def test_salted_join_equals_plain_join(spark):
    from souqflow.operators.joins import hot_keys, salted_lookup_join
    # Made-up facts where one key carries most rows.
    facts = spark.range(3000).select(F.col("id").cast("string").alias("rid"),
                                     F.when(F.col("id") % 4 != 0, F.lit("hot"))
                                     .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"))
    dim = spark.range(60).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("dk"),
                                 F.col("id").alias("v")).unionByName(
        spark.createDataFrame([("hot", 999)], "dk string, v long"))
    hot = hot_keys(facts, "k", share=0.1).collect()
    assert [(r._hk, r._hb >= 8) for r in hot] == [("hot", True)]
    got = sorted(tuple(r) for r in salted_lookup_join(facts, dim, "k", "dk", "rid").select("rid", "k", "v").collect())
    want = sorted(tuple(r) for r in facts.join(dim, facts.k == dim.dk, "left").select("rid", "k", "v").collect())
    assert got == want and len(got) == 3000


def test_typed_load_defaults_and_type_checks(spark):
    import pytest
    from souqflow.sources.tables import load_table
    root = _fresh("typed")
    # Made-up files: an orders file whose total is text, and an event file lacking most columns.
    spark.createDataFrame([("o1", "ord1", "12")], "id string, order_number string, total string") \
        .write.parquet(f"{root}/bad_orders")
    with pytest.raises(ValueError, match="shop_orders.total"):
        load_table(spark, "shop_orders", f"{root}/bad_orders")
    spark.createDataFrame([("e1", "click", 7), ("e1", "click", 7)], "id string, event_name string, extra int") \
        .write.parquet(f"{root}/events")
    rows = load_table(spark, "analytics_events", f"{root}/events").collect()
    assert len(rows) == 2 and "extra" not in rows[0].asDict()
    r = rows[0]
    assert (r.properties, r.maxmind_payload, r.is_vpn, r.risk_score, r.bot_score, r.country_code) == \
        ("{}", "{}", False, 0.0, 0, None)
    with open(f"{root}/products.jsonl", "w") as fh:
        fh.write('{"id": "p1", "slug": "oud", "name_ar": "عود", "created_at": "2026-05-01T00:00:00Z"}\n')
    p = load_table(spark, "products", f"{root}/products.jsonl", "json").first()
    assert (p.price_1, p.price_2, p.price_3, p.active) == (199, 279, 349, True)
    assert p.created_at == dt.datetime(2026, 5, 1)


def test_constraint_checks_cover_any_declared_table(spark):
    from souqflow.sources.schemas import struct_type
    t0 = dt.datetime(2026, 5, 1)
    # Made-up catalog and offers: one offer points at a missing product, one has no name.
    products = spark.createDataFrame([("p1", "oud", "SKU1", "عود", None, 199, 279, 349, True, t0, t0)],
                                     struct_type("products"))
    offers = spark.createDataFrame([("u1", "p1", "gift", 99, True, t0), ("u2", "p9", None, 99, True, t0)],
                                   struct_type("upsell_offers"))
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in U.check_constraints({"products": products, "upsell_offers": offers}).collect()}
    assert got[("upsell_offers", "foreign_key", "product_id")] == 1
    assert got[("upsell_offers", "not_null", "name")] == 1
    assert got[("products", "unique", "slug")] == 0
