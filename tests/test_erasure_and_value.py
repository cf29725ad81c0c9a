"""Erasure, spending forecasts and abandoned checkouts on rows made up for the tests."""

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from souqflow.operators import sessions, shopper_value
from souqflow.plans.erasure import TABLES, erase_customers
from souqflow.sources.schemas import struct_type
from souqflow.sources.tables import Tables, table_path

START = dt.datetime(2026, 5, 1, 7, tzinfo=dt.timezone.utc)
ALI, HUDA = "+966511111111", "+966522222222"  # invented numbers


@pytest.fixture(scope="module")
def shop(spark):
    """Two shoppers share the session s2; one order request is there twice."""
    body = lambda **fields: json.dumps(fields)
    rows = {
        "customers": [dict(id="c1", phone=ALI), dict(id="c2", phone=HUDA), dict(id="c3", phone="abc")],
        "shop_orders": [dict(id="o1", order_number="n1", phone="0511111111", customer_id="c1", customer_name="Ali", total=5),
                        dict(id="o2", order_number="n2", phone=HUDA, customer_id="c2", customer_name="Huda", total=7),
                        dict(id="o3", order_number="n3", phone="abc", customer_id="c3", customer_name="C", total=9)],
        "order_requests": [dict(request_id="r1", body=body(phone="٠٥١١١١١١١١")), dict(request_id="r1", body=body(phone="٠٥١١١١١١١١")),
                           dict(request_id="r2", body=body(phone="522222222")), dict(request_id="r3", body=body(phone=511111111)),
                           dict(request_id="r4", body="{broken")],
        "checkout_sessions": [dict(request_id="r1", session_id="s1"), dict(request_id="r2", session_id="s2"), dict(request_id="r3", session_id=None)],
        "delivery_receipts": [dict(request_id=r, destination="sheet") for r in ("r1", "r1", "r2", "r3", "r9")],
        "event_requests": [dict(request_id=f"e{i}", body=body(session_id=s)) for i, s in enumerate(["s1", "s2", "s2", "S1", None, 1])]
        + [dict(request_id="e9", body="nothing")],
        "analytics_events": [dict(id=str(i), session_id=s, order_number=n) for i, (s, n) in enumerate(
            [("s1", None), ("s2", "n1"), ("s2", None), ("s3", "n3"), ("s4", "n9"), ("s3", None)])],
    }
    folder = tempfile.mkdtemp(prefix="shop-")
    for name in TABLES:
        schema = struct_type(name)
        made = [tuple(row.get(c) for c in schema.names) for row in rows[name]]
        spark.createDataFrame(made, schema).withColumn("extra", F.lit(1)).write.parquet(f"{folder}/{name}")
    return folder


def _ids(tables, name, key):
    return sorted(r[0] for r in tables[name].select(key).collect())


def test_erased_people_leave_only_their_sales(spark, shop):
    cleaned = f"{tempfile.mkdtemp(prefix='cleaned-')}/tables"
    asked = spark.createDataFrame([("511111111",), (ALI,), ("nobody",), (None,), ("0533333333",)], "phone string")
    report = {r.phone: tuple(r)[1:] for r in erase_customers(spark, shop, asked, cleaned).collect()}
    assert report == {ALI: (1, 2, 2, 3, 3), "+966533333333": (0, 0, 0, 0, 0)}
    t = Tables(spark, cleaned)
    assert _ids(t, "customers", "id") == ["c2", "c3"]
    assert _ids(t, "order_requests", "request_id") == ["r2", "r3", "r4"]
    assert _ids(t, "checkout_sessions", "request_id") == ["r2", "r3"]
    assert _ids(t, "delivery_receipts", "request_id") == ["r2", "r3", "r9"]
    assert _ids(t, "event_requests", "request_id") == ["e3", "e4", "e5", "e9"]
    assert _ids(t, "analytics_events", "id") == ["3", "4", "5"]
    orders = {r.id: (r.customer_id, r.customer_name, r.phone, r.total) for r in t.shop_orders.collect()}
    assert orders == {"o1": (None, "", "", 5), "o2": ("c2", "Huda", HUDA, 7), "o3": ("c3", "C", "abc", 9)}
    assert spark.read.parquet(table_path(cleaned, "customers")).columns[-1] == "extra"
    review = spark.read.parquet(table_path(cleaned, "unreadable_phones")).collect()
    assert sorted(r.request_id for r in review) == ["r3", "r4"]
    again = erase_customers(spark, cleaned, asked).collect()
    assert {tuple(r)[1:] for r in again} == {(0, 0, 0, 0, 0)} and len(again) == 2


def test_rows_of_two_people_count_for_both(spark, shop):
    both = spark.createDataFrame([(ALI,), (HUDA,)], "phone string")
    report = {r.phone: tuple(r)[1:] for r in erase_customers(spark, shop, both).collect()}
    assert report == {ALI: (1, 2, 2, 3, 3), HUDA: (1, 1, 1, 2, 2)}


def test_spending_forecast_beats_the_mean_and_sees_no_later_order(spark):
    r = random.Random(3)
    rows = []
    for i in range(1500):
        eager = r.choice([0.005, 0.01, 0.1])  # orders a day
        rows += [(f"p{i}", r.randint(100, 300), START + dt.timedelta(days=d)) for d in range(112) if r.random() < eager]
    rows.append(("p0", 100, START + dt.timedelta(days=111)))
    schema = "phone string, total long, created_at timestamp"
    cut = START.date() + dt.timedelta(days=84)
    got = shopper_value.forecast_spending(spark.createDataFrame(rows, schema)).collect()
    first = {x.phone: x for x in got if x.from_day == cut}
    spent = lambda a, b: {p: sum(t for q, t, at in rows if q == p and a <= (at - START).days < b) for p in list(first)[:50]}
    assert set(first) == {p for p, _, at in rows if at.date() < cut}
    assert {p: first[p].actual for p in list(first)[:50]} == spent(84, 112)
    assert {x.phone for x in got if x.from_day > cut} == {p for p, *_ in rows}
    assert all(x.actual is None for x in got if x.from_day > cut) and all(x.forecast >= 0 for x in got)
    before = {p: 0 for p in first}
    for p, total, at in rows:
        if p in before and 56 <= (at - START).days < 84:
            before[p] += total
    mean = sum(before.values()) / len(before)
    assert sum((x.forecast - x.actual) ** 2 for x in first.values()) < 0.8 * sum((mean - x.actual) ** 2 for x in first.values())
    later = [(p, 9 * t if at.date() >= cut else t, at) for p, t, at in rows]
    changed = shopper_value.forecast_spending(spark.createDataFrame(later, schema)).where(F.col("from_day") == F.lit(cut)).collect()
    assert {x.phone: round(x.forecast, 6) for x in changed} == {p: round(x.forecast, 6) for p, x in first.items()}


def test_short_histories_have_a_forecast(spark):
    schema = "phone string, total long, created_at timestamp"
    assert shopper_value.forecast_spending(spark.createDataFrame([], schema)).collect() == []
    [only] = shopper_value.forecast_spending(spark.createDataFrame([("p", 100, START)], schema)).collect()
    assert only.actual is None and only.forecast >= 0


def test_abandoned_checkouts_match_a_walk(spark):
    r = random.Random(5)
    at = lambda: START + dt.timedelta(minutes=r.choice([0, 1, 1, 2, 30, 61, 200]))
    events = [(f"s{r.randint(0, 50)}", r.choice(["checkout_open", "click", "Checkout_open"]), at(), f"e{i:03d}", r.choice([None, "oud", "musk"]))
              for i in range(300)]
    orders = [(r.choice([None, *(f"s{i}" for i in range(50))]), at(), f"o{i}") for i in range(40)]
    now, want = START + dt.timedelta(minutes=121), {}
    for session in {e[0] for e in events}:
        own = [e for e in events if e[0] == session]
        opened = max((e[2] for e in own if e[1] == "checkout_open"), default=None)
        if opened and opened + dt.timedelta(hours=1) <= now and not any(o[0] == session and o[1] >= opened for o in orders):
            seen = max(((e[2], e[3], e[4]) for e in own if e[4] and e[2] <= opened), default=(None,))
            want[session] = (opened, seen[-1])
    moments = sessions.checkout_moments(
        spark.createDataFrame(events + events[:9], "session_id string, event_name string, occurred_at timestamp, request_id string, product_slug string"),
        spark.createDataFrame(orders, "session_id string, received_at timestamp, request_id string"))
    got = sessions.abandoned_checkouts(moments, F.lit(now)).collect()
    assert len(got) == len(want) > 5
    assert {x.session_id: (x.opened_at.astimezone(dt.timezone.utc), x.product_slug) for x in got} == want
