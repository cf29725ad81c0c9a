"""Stores, loads and exports over several runs, on small rows made up for the tests."""

import datetime as dt
import tempfile
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from souqflow.functions.ips import is_ip
from souqflow.functions.text import canonical_uuid
from souqflow.operators import orders as O
from souqflow.operators import reports, retrieval, risk
from souqflow.plans import exports, intake, traffic
from souqflow.policy import Policy
from souqflow.sources import tables
from souqflow.sources.schemas import struct_type
from souqflow.sources.sinks import append_new
from souqflow.sources.tables import Tables, load_table

NOON = dt.datetime(2026, 5, 20, 12, tzinfo=dt.timezone.utc)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="stored-")


def test_defaults_fill_only_the_files_that_lack_a_column(spark):
    for first in (True, False):
        path = _folder()
        with_price = spark.createDataFrame([("a", 500)], "slug string, price_1 long").coalesce(1)
        without = spark.createDataFrame([("b",)], "slug string").coalesce(1)
        for part in (with_price, without) if first else (without, with_price):
            part.write.mode("append").parquet(path)
        got = {r.slug: r.price_1 for r in load_table(spark, "products", path).collect()}
        assert got == {"a": 500, "b": 199}


def test_footers_are_read_only_for_defaults(spark, monkeypatch):
    logs, catalog = _folder(), _folder()
    for i in range(3):
        spark.createDataFrame([(f"r{i}", "{}")], "request_id string, body string").coalesce(1).write.mode("append").parquet(logs)
        spark.createDataFrame([(f"p{i}",)], "slug string").coalesce(1).write.mode("append").parquet(catalog)
    opened = []
    monkeypatch.setattr(tables, "unquote", lambda file: opened.append(file) or unquote(file))
    assert {r.request_id: r.peer_host for r in load_table(spark, "event_requests", logs).collect()} == dict.fromkeys(["r0", "r1", "r2"])
    assert not opened
    assert {r.price_1 for r in load_table(spark, "products", catalog).collect()} == {199} and len(opened) == 3


def test_patterns_end_with_the_text(spark):
    body = '{"event_name":"click","session_id":"s1","occurred_at":"2026-05-20T12:00:00Z%s"}'
    requests = spark.createDataFrame([(str(i), NOON, None, None, None, None, body % end) for i, end in enumerate(["", "\\n"])],
                                     struct_type("event_requests"))
    assert {r.request_id: r.valid for r in traffic.ev.validate_events(requests).collect()} == {"0": True, "1": False}
    key = "0123456789abcdef0123456789abcdef"
    keys = spark.createDataFrame([(key,), (key + "\n",)], "key string")
    assert [r[0] is None for r in keys.select(canonical_uuid(F.col("key"))).collect()] == [False, True]


def test_webhook_log_keeps_the_reply_as_it_came(spark):
    reply = '{"b":1.50,"a":  2}'
    sheet = spark.range(1).select(F.lit("o1").alias("order_uuid"), *[F.lit("x").alias(c) for c in exports.X.SHEET_COLUMNS])
    receipts = spark.createDataFrame([("r1", "sheet", NOON, 200, reply, None)], struct_type("delivery_receipts"))
    log = exports.X.webhook_log(sheet, spark.createDataFrame([("r1", "o1")], "request_id string, order_id string"), receipts)
    assert log.first().response == reply


class _Requests(Tables):
    """The folder's tables with other checkout requests."""

    def __init__(self, spark, folder, requests):
        super().__init__(spark, folder)
        self._cache["order_requests"] = requests


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_daily_intake_goes_on_with_new_and_late_days(spark, sf0001, monkeypatch, mode):
    requests = Tables(spark, sf0001).order_requests
    days = sorted(r[0] for r in requests.select(F.date_format("received_at", "yyyyMMdd")).distinct().collect())[:3]
    on = lambda *ds: requests.filter(F.date_format("received_at", "yyyyMMdd").isin(*ds))
    store_root, before = _folder(), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for present in ([days[1]], [days[1], days[2]], days):  # the first day comes last
            monkeypatch.setattr(intake, "Tables", lambda s, f, p=present: _Requests(s, f, on(*p)))
            store = intake.daily_batch_intake_into(spark, sf0001, store_root)
            assert store.outcomes().count() == on(*present).select("request_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert store.done_batches() == [days[1], days[2], days[0]]
    new = store.customers().agg(F.sum("total_orders")).first()[0] - store.base.customers.agg(F.sum("total_orders")).first()[0]
    assert new == store.stored_orders().count()
    whole = intake.IntakeStore(spark, _folder(), Tables(spark, sf0001))
    intake.run_batch(whole, on(*days), "all", whole.base.products, risk.build_ip_verdicts(whole.base.ip_lookups))
    for table in ("customers", "stored_orders", "stored_lines", "outcomes"):
        rows = [sorted(map(repr, getattr(s, table)().drop("batch").collect())) for s in (store, whole)]
        assert rows[0] == rows[1], table


def test_late_requests_of_a_finished_day_are_taken_in(spark, sf0001, monkeypatch):
    requests = Tables(spark, sf0001).order_requests
    first_day = requests.select(F.min(F.to_date("received_at"))).first()[0]
    day = requests.filter(F.to_date("received_at") == first_day)
    early = day.filter(F.pmod(F.xxhash64("request_id"), F.lit(2)) == 0)
    root = _folder()
    for present in (early, day, day):
        monkeypatch.setattr(intake, "Tables", lambda s, f, p=present: _Requests(s, f, p))
        store = intake.daily_batch_intake_into(spark, sf0001, root)
        assert store.outcomes().count() == present.select("request_id").distinct().count()
    assert len(store.done_batches()) == 2
    orders = store.stored_orders()
    assert orders.count() == orders.select("order_number").distinct().count() > 0


def test_batches_follow_the_order_of_completion_and_know_late_replays(spark, sf0001):
    t = Tables(spark, sf0001)
    store = intake.IntakeStore(spark, _folder(), t)
    one = t.order_requests.filter(F.pmod(F.xxhash64("request_id"), F.lit(4)) == 0)
    later = one.withColumn("received_at", F.col("received_at") + F.expr("interval 40 days"))
    for batch, rows in (("9", one), ("10", later), ("11", later)):
        assert intake.run_batch(store, rows, batch, t.products, None)
    assert store.done_batches() == ["9", "10", "11"]
    orders = store.stored_orders()
    assert orders.count() == orders.select("id").distinct().count() > 0


def test_appends_read_only_the_dates_they_touch(spark):
    path = _folder()
    rows = lambda *x: spark.createDataFrame(x, "day date, id string")
    first, second = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    append_new(rows((first, "a"), (second, "b"), (None, "c")), path, ["day", "id"], ["day"])
    append_new(rows((first, "a"), (first, "d"), (None, "e")), path, ["day", "id"], ["day"])
    assert sorted(r.id for r in spark.read.parquet(path).collect() if r.day) == ["a", "b", "d"]


def test_sheet_keeps_spaces_and_doubles_quotes(spark):
    name = '  Sara "Um" Ali '
    sheet = spark.range(1).select(*[F.lit(name).alias(c) for c in exports.X.SHEET_COLUMNS])
    path = _folder()
    exports.write_sheet_csv(sheet, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[1].startswith('"  Sara ""Um"" Ali "')


def test_outbox_without_a_platform_drops_its_old_rows(spark):
    path = _folder()
    rows = spark.createDataFrame([("meta", "1"), ("snap", "2")], "platform string, payload string")
    exports.write_outbox(rows, path)
    exports.write_outbox(rows.filter("platform = 'meta'"), path)
    assert [r.platform for r in spark.read.json(path).collect()] == ["meta"]


def test_repeated_json_keys_keep_the_last_value(spark):
    body = '{"event_name":"click","event_name":"page_view","session_id":"s1","properties":{"a":1,"a":2}}'
    request = spark.createDataFrame([("r1", NOON, "1.2.3.4", None, None, None, body)], struct_type("event_requests"))
    got = traffic.ev.validate_events(request).first()
    assert got.valid and got.event_name == "page_view"


@pytest.mark.parametrize("address", ["1.2.3.4\n", "::1\n"])
def test_an_address_has_no_line_end(spark, address):
    assert not spark.range(1).select(is_ip(F.lit(address))).first()[0]


def test_traffic_figures_of_known_events(spark):
    row = dict(session_id="s1", occurred_at=NOON, valid_for_metrics=True, country_code="SA", is_vpn=False, is_proxy=False,
               is_tor=False, is_hosting=False, is_bot=False)
    events = [row | x for x in (
        dict(event_name="page_view"), dict(event_name="page_view", session_id="s2"), dict(event_name="product_view"),
        dict(event_name="click"), dict(event_name="checkout_open"), dict(event_name="scroll", session_id="s3"),
        dict(event_name="click", valid_for_metrics=False, country_code=None),
        dict(event_name="click", valid_for_metrics=False, country_code="AE", is_proxy=True),
        dict(event_name="page_view", valid_for_metrics=False, is_bot=True, session_id="s4"))]
    schema = ", ".join(f"{k} {'timestamp' if k == 'occurred_at' else 'boolean' if isinstance(v, bool) else 'string'}"
                       for k, v in (row | dict(event_name="")).items())
    frame = spark.createDataFrame([tuple(e[k] for k in row | dict(event_name="")) for e in events], schema)
    orders = spark.createDataFrame([("o1", 300, NOON, "pending"), ("o2", 100, NOON, "cancelled")],
                                   "id string, total long, created_at timestamp, status string")
    got = reports.dashboard_metrics(orders, frame, "2026-05-20", "2026-05-20").first().asDict()
    assert got == dict(page_views=2, product_views=1, valid_clicks=1, checkout_opens=1, valid_sessions=3, rejected_non_ksa=2,
                       rejected_vpn=1, rejected_bot=1, orders=2, revenue=400, aov=200.0, conversion_rate=2.0)


def test_allowlisted_phones_pass_the_screen(spark):
    columns = "request_id string, phone string, allowed boolean, reason string, country_iso string, risk_score double"
    rows = spark.createDataFrame([("r1", "0512345678", False, "country_blocked:AE", "AE", 5.0),
                                  ("r2", "0587654321", False, "country_blocked:AE", "AE", 5.0)], columns)
    got = {r.request_id: r.allowed for r in O.apply_phone_allowlist(
        rows, Policy(allowlisted_phones=("0512345678",))).collect()}
    assert got == {"r1": True, "r2": False}


def test_gate_keeps_the_reason_of_blocked_requests(spark):
    rows = spark.createDataFrame([("r1", True, True, "hosting_provider"), ("r2", True, False, "allowed"),
                                  ("r3", False, True, "allowed")],
                                 "request_id string, valid boolean, blocked boolean, reason string")
    got = {r.request_id: (r.blocked, r.error, r.block_reason) for r in O.gate_orders(rows).collect()}
    assert got == {"r1": (True, "order_blocked", "hosting_provider"), "r2": (False, None, None)}


def test_spellings_of_a_city_count_as_one(spark):
    rows = [("Riyadh", 10), ("  RIYADH ", 20), ("الرِّياض", 30), ("جده", 1), ("Al  Khobar", 2), ("X", 3), ("", 4)]
    got = {r.city: (r.orders, r.revenue) for r in reports.city_sales(
        spark.createDataFrame(rows, "city string, total long")).collect()}
    assert got == {"riyadh": (3, 60), "jeddah": (1, 1), "khobar": (1, 2), "x": (1, 3), "": (1, 4)}


def test_batches_write_only_their_own_customers(spark, sf0001, monkeypatch):
    monkeypatch.setattr(intake, "SNAPSHOT_EVERY", 2)
    t = Tables(spark, sf0001)
    store = intake.IntakeStore(spark, _folder(), t)
    day = F.dayofyear("received_at")
    first, last = t.order_requests.agg(F.min(day), F.max(day)).first()
    for part in range(3):  # one after the other in time
        rows = t.order_requests.filter(F.floor((day - first) * 3 / (last + 1 - first)) == part)
        assert intake.run_batch(store, rows, str(part), t.products, None)
        stored = store.stored_orders()
        phones = spark.read.parquet(store.path("orders", str(part))).select("phone").distinct().count()
        assert spark.read.parquet(store.path("customer_changes", str(part))).count() == phones
    whole = intake.IntakeStore(spark, _folder(), t)
    intake.run_batch(whole, t.order_requests, "all", t.products, None)
    totals = lambda s: {(r.phone, r.id, r.total_orders, r.last_order_date) for r in s.customers().collect()}
    assert totals(store) == totals(whole) and stored.count() == whole.stored_orders().count()


def test_deep_pages_go_on_where_earlier_ones_end(spark):
    times = [NOON - dt.timedelta(minutes=7 * (i // 3)) for i in range(100)] + [None, None]
    orders = spark.createDataFrame([(f"id{i}", f"n{i:03d}", at) for i, at in enumerate(times)],
                                   "id string, order_number string, created_at timestamp")
    for column in ("customer_name", "phone", "city", "status", "subtotal", "total", "updated_at"):
        orders = orders.withColumn(column, F.lit("x"))
    lines = spark.createDataFrame([], struct_type("order_items"))
    pages = [retrieval.page_orders(orders, lines, 30, offset).collect() for offset in (0, 30, 60, 90, 120)]
    got = [(r.rank, r.id) for page in pages for r in page]
    want = sorted(range(102), key=lambda i: (times[i] is not None, times[i] or NOON, i), reverse=True)
    assert got == [(place + 1, f"id{i}") for place, i in enumerate(want)]
