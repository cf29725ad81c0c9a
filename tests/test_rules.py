"""Hand-worked cases of the screening, decoding and phone rules.

All rows here are made up for the tests: addresses, lookup documents,
request bodies and phone numbers are invented to hit one rule each.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from souqflow.functions.ips import client_ip, is_ip
from souqflow.operators import events as ev
from souqflow.operators import orders as O
from souqflow.operators import risk
from souqflow.sources.schemas import struct_type

T0 = dt.datetime(2026, 5, 20, 12, 0, tzinfo=dt.timezone.utc)


def _lookups(spark, rows):
    data = [(ip, T0 + dt.timedelta(minutes=m), status, p, s) for ip, m, status, p, s in rows]
    return spark.createDataFrame(data, struct_type("ip_lookups"))


# (ip, primary document, secondary document, expected allowed, expected reason)
VERDICT_CASES = [
    ("1.0.0.1", '{"country":{"iso_code":"sa"},"traits":{},"risk":{"risk_score":10}}', None, True, "allowed"),
    ("1.0.0.2", '{"country":{"iso_code":"AE"}}', None, False, "country_blocked:AE"),
    ("1.0.0.3", "{}", None, False, "country_blocked:"),
    ("1.0.0.4", '{"country":{"iso_code":"SA"},"traits":{"is_anonymous_vpn":true,"is_tor_exit_node":1}}', None,
     False, "anonymous_ip:vpn+tor"),
    ("1.0.0.5", '{"country":{"iso_code":"SA"},"traits":{"is_hosting_provider":true}}', None, False,
     "hosting_provider"),
    ("1.0.0.6", '{"country":{"iso_code":"SA"},"risk":{"risk_score":75}}', None, False, "high_risk_score:75"),
    ("1.0.0.7", '{"country":{"iso_code":"SA"},"risk":{"risk_score":0},"traits":{"ip_risk":75.0}}', None, False,
     "high_risk_score:75.0"),
    ("1.0.0.8", '{"country":{"iso_code":"SA"},"risk":{"risk_score":"75"}}', None, True, "maxmind_exception"),
    ("1.0.0.9", '{"country":null}', None, True, "maxmind_exception"),
    ("1.0.1.1", '{"country":{"iso_code":"SA"}}', '{"security":{"vpn":"false"}}', False,
     "secondary_provider_anonymous_ip"),
    ("1.0.1.2", '{"country":{"iso_code":"SA"}}', '{"fraud_score":"91.5"}', False,
     "secondary_provider_high_risk:91.5"),
    ("1.0.1.3", '{"country":{"iso_code":"SA"}}', '{"fraud_score":null,"risk_score":99}', True, "allowed"),
    ("1.0.1.4", '{"country":{"iso_code":"SA"}}', '{"privacy":{"hosting":true}}', True, "allowed"),
    ("1.0.1.5", '{"country":{"iso_code":"SA"}}', '{"datacenter":[1]}', False, "secondary_provider_hosting"),
    ("1.0.1.6", '{"country":{"iso_code":"SA"}}', '{"risk":{"score":"75d"},"vpn":0}', True, "allowed"),
]


def test_verdict_rules(spark):
    rows = [(ip, 0, "ok", p, s) for ip, p, s, _, _ in VERDICT_CASES]
    rows += [("2.0.0.1", 0, "timeout", None, None), ("2.0.0.2", 0, "api_error", None, None)]
    got = {r.ip: r for r in risk.build_ip_verdicts(_lookups(spark, rows)).collect()}
    for ip, _, _, allowed, reason in VERDICT_CASES:
        assert (got[ip].allowed, got[ip].reason) == (allowed, reason), ip
    assert got["1.0.0.1"].country_iso == "SA"
    assert got["1.0.0.8"].country_iso is None and got["1.0.0.8"].risk_score == 0.0
    assert got["1.0.1.1"].provider == "secondary_vpn_provider" and got["1.0.1.1"].is_vpn
    assert got["1.0.1.2"].risk_score == 91.5
    assert got["1.0.0.2"].provider is None
    assert (got["2.0.0.1"].reason, got["2.0.0.2"].reason) == ("maxmind_timeout", "maxmind_api_error")


def test_latest_lookup_wins(spark):
    rows = [("3.0.0.1", 5, "ok", '{"country":{"iso_code":"AE"}}', None),
            ("3.0.0.1", 9, "ok", '{"country":{"iso_code":"SA"}}', None),
            ("3.0.0.1", 1, "timeout", None, None)]
    got = risk.build_ip_verdicts(_lookups(spark, rows)).collect()
    assert len(got) == 1 and got[0].reason == "allowed"


def test_missing_address_fails_open(spark):
    req = spark.createDataFrame([("r1", "9.9.9.9")], "request_id string, client_ip string")
    v = risk.build_ip_verdicts(_lookups(spark, [("1.0.0.2", 0, "ok", '{"country":{"iso_code":"AE"}}', None)]))
    r = risk.attach_ip_verdicts(req, v).first()
    assert (r.allowed, r.reason, r.country_iso) == (True, "maxmind_api_error", None)


def test_bot_score(spark):
    df = spark.createDataFrame([("a", "Bottle/1.0"), ("b", "Headless Selenium"), ("c", None),
                                ("d", "botbotbot"), ("e", "Mozilla/5.0")], "id string, user_agent string")
    got = {r.id: (r.bot_score, r.is_bot) for r in ev.score_bots(df).collect()}
    assert got == {"a": (1, True), "b": (2, True), "c": (0, False), "d": (1, True), "e": (0, False)}


def test_client_ip_precedence(spark):
    rows = [(" 5.5.5.5 ", "6.6.6.6", "7.7.7.7", "5.5.5.5"),
            (" ", "6.6.6.6", "7.7.7.7", ""),
            ("", " 6.6.6.6 , 8.8.8.8", "7.7.7.7", "6.6.6.6"),
            (None, "", "7.7.7.7", "7.7.7.7"),
            (None, None, None, "0.0.0.0")]
    df = spark.createDataFrame(rows, "a string, b string, c string, want string")
    out = df.select(client_ip(F.col("a"), F.col("b"), F.col("c")).alias("got"), "want").collect()
    assert [r.got for r in out] == [r.want for r in out]


@pytest.mark.parametrize("addr,ok", [("10.0.0.1", True), ("256.1.1.1", False), ("fd00:0:d158::f367", True),
                                     ("::ffff:10.0.0.1", True), ("1:2:3:4:5:6:7:8", True), ("abc", False),
                                     ("", False), ("1.2.3", False)])
def test_address_syntax(spark, addr, ok):
    df = spark.createDataFrame([(addr,)], "a string")
    assert df.select(is_ip(F.col("a"))).first()[0] is ok


def _event_requests(spark, bodies):
    rows = [(f"r{i}", T0, None, None, "1.1.1.1", "ua", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, struct_type("event_requests"))


def test_event_body_validation(spark):
    bodies = ['{"event_name":"Page_View","session_id":"s1"}',
              '{"event_name":"","session_id":"s1"}',
              '{"event_name":"x","session_id":"s1","properties":null}',
              '{"event_name":7,"session_id":"s1"}',
              '{"event_name":"x","session_id":"s1","occurred_at":"2026-05-20T10:00:00+03:00"}',
              '{"event_name":"x","session_id":"s1","occurred_at":"yesterday"}',
              '{"event_name":"x"',
              '{"event_name":"' + "e" * 61 + '","session_id":"s1"}',
              '{"event_name":"x","session_id":"s1","properties":"{}"}']
    got = {r.request_id: r for r in ev.validate_events(_event_requests(spark, bodies)).collect()}
    assert [got[f"r{i}"].valid for i in range(len(bodies))] == [True, False, False, False, True, False, False,
                                                                 False, False]
    assert got["r0"].event_name == "Page_View"
    assert got["r4"].occurred_at == dt.datetime(2026, 5, 20, 7, 0)
    assert all(got[f"r{i}"].error for i in (1, 2, 3, 5, 6, 7, 8))


def test_event_gap_filling(spark):
    bodies = ['{"event_name":"click","session_id":"s","user_agent":"","product_slug":"",'
              '"properties":{"product_slug":"oud","order_number":12}}']
    r = ev.normalize_events(_event_requests(spark, bodies)).first()
    assert (r.user_agent, r.product_slug, r.order_number, r.occurred_at) == ("ua", "oud", "12",
                                                                           dt.datetime(2026, 5, 20, 12, 0))


PHONES = [("0512345678", "+966512345678"), ("512345678", "+966512345678"), ("+966512345678", "+966512345678"),
          ("051 234-5678", "+966512345678"), ("+96651234567", None), ("9660512345678", None), ("0412345678", None),
          ("٠٥١٢٣٤٥٦٧٨", None)]


def _order_requests(spark, bodies):
    rows = [(f"o{i}", T0, None, None, "1.1.1.1", "ua", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, struct_type("order_requests"))


def _order(name="Sara", phone="0512345678", items='[{"product_slug":"oud","quantity":1}]', total=199, extra=""):
    return (f'{{"customer_name":"{name}","phone":"{phone}","city":"Riyadh","items":{items},'
            f'"subtotal":{total},"total":{total}{extra}}}')


def test_order_body_validation(spark):
    bodies = [_order(), _order(name="S"), _order(phone="0512345678\\n"), _order(items="[]"),
              _order(items='[{"product_slug":"oud","quantity":"2"}]'),
              _order(items='[{"product_slug":"oud","quantity":4}]'), _order(total=-1),
              _order(extra=',"tracking":{}'), _order(extra=',"tracking":{"fbp":"' + "x" * 201 + '"}'),
              _order(phone="96651234567"), _order(phone="5١٢٣٤٥٦٧٨"), _order(phone="٥١٢٣٤٥٦٧٨")]
    got = {r.request_id: r.valid for r in O.validate_orders(_order_requests(spark, bodies)).collect()}
    assert [got[f"o{i}"] for i in range(len(bodies))] == [True, False, False, False, True, False, False, True,
                                                          False, True, True, False]


def test_bundle_pricing_and_inactive_products(spark):
    products = spark.createDataFrame(
        [("p1", "oud", 199, 279, 349, True), ("p2", "old", 10, 20, 30, False)],
        "id string, slug string, price_1 long, price_2 long, price_3 long, active boolean")
    req = spark.createDataFrame(
        [("r1", [("oud", 2), ("oud", 3), ("old", 1), ("Oud", 1)])],
        "request_id string, items array<struct<product_slug:string,quantity:int>>")
    got = sorted(O.price_lines(req, products).collect(), key=lambda r: r.line_no)
    assert [(r.unit_price, r.total_price, r.line_error) for r in got] == [
        (279, 279, None), (349, 349, None), (None, None, "invalid_product"), (None, None, "invalid_product")]


def test_order_numbers_continue_after_existing(spark):
    existing = spark.createDataFrame([("ord202605200001",), ("ord202605200007",), ("xyz20260520",)],
                                     "order_number string")
    acc = spark.createDataFrame(
        [(f"r{i}", T0 + dt.timedelta(seconds=i % 3)) for i in range(5)], "request_id string, received_at timestamp")
    got = sorted((r.received_at, r.request_id, r.order_number)
                 for r in O.number_orders(acc, existing, "ord").collect())
    assert [n for _, _, n in got] == [f"ord2026052000{k:02d}" for k in range(3, 8)]
    big = spark.createDataFrame([(f"ord20260520{k:04d}",) for k in range(1, 10000)], "order_number string")
    one = spark.createDataFrame([("r", T0)], "request_id string, received_at timestamp")
    assert O.number_orders(one, big, "ord").first().order_number == "ord2026052010000"


def test_order_numbers_with_bursts_and_ties(spark):
    # Made-up burst: many requests in the same second, some at the same instant.
    rows = [(f"r{i:03d}", T0 + dt.timedelta(microseconds=(i // 3) * 10)) for i in range(120)]
    rows += [(f"s{i:03d}", T0 + dt.timedelta(hours=1, seconds=i % 7)) for i in range(50)]
    acc = spark.createDataFrame(rows, "request_id string, received_at timestamp")
    existing = spark.createDataFrame([("ord202605200001",)], "order_number string")
    got = sorted((r.received_at, r.request_id, r.order_number) for r in O.number_orders(acc, existing, "ord").collect())
    assert [n for _, _, n in got] == [f"ord20260520{k:04d}" for k in range(2, 172)]
