"""Jobs checked row by row against plain-Python versions of their rules."""

import datetime
import json
import math
import re

import pandas as pd
from pyspark.sql import functions as F

from souqflow.plans import intake, reports, retrieval, traffic
from souqflow.sources.tables import Tables

from compare import duck

def _client_ip(real, fwd, peer):
    if isinstance(real, str) and real:
        return real.strip()
    if isinstance(fwd, str) and fwd:
        return fwd.split(",")[0].strip()
    if isinstance(peer, str):
        return peer
    return "0.0.0.0"


def test_client_addresses_match_python_rules(spark, sf001):
    reqs = duck("SELECT DISTINCT request_id, x_real_ip, x_forwarded_for, peer_host FROM event_requests", sf001)
    want = {r.request_id: _client_ip(r.x_real_ip, r.x_forwarded_for, r.peer_host) for r in reqs.itertuples()}
    got = {r.request_id: r.client_ip for r in traffic.resolve_client_ips(spark, sf001).collect()}
    assert got == want


def test_dashboard_parts_equal_their_reports(spark, sf001):
    d = reports.dashboard(spark, sf001, "2026-03-05", "2026-04-20").first()
    m = reports.dashboard_metrics(spark, sf001, "2026-03-05", "2026-04-20").first()
    assert d.metrics.asDict() == m.asDict()
    series = [tuple(r) for r in reports.daily_series(spark, sf001, "2026-03-05", "2026-04-20").collect()]
    assert [tuple(r) for r in d.series] == series and len(series) == 47
    products = reports.product_breakdown(spark, sf001, "2026-03-05", "2026-04-20").drop("rank").collect()
    assert [tuple(r) for r in d.products] == [tuple(r) for r in products]
    assert tuple(d.funnel) == (m.page_views, m.product_views, m.valid_clicks, m.checkout_opens, m.orders)


def test_outcome_summary_adds_up(spark, sf001):
    out = intake.order_outcome_summary(spark, sf001)
    per_day = {r.day: r.n for r in out.groupBy("day").agg(F.sum("requests").alias("n")).collect()}
    reqs = Tables(spark, sf001).order_requests
    want = {r.day: r.n for r in reqs.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count_distinct("request_id").alias("n")).collect()}
    assert per_day == want
    assert out.filter((F.col("outcome") != "accepted") & (F.col("revenue") != 0)).count() == 0


def test_search_matches_python_filter(spark, sf001):
    # The default window spans every day with data, so every stored order is a candidate;
    # '_' in the search text matches any one character.
    res = retrieval.search_orders(spark, sf001, status="delivered", search="_5", limit=500).collect()
    orders = duck("SELECT id, order_number, customer_name, phone, status, created_at FROM shop_orders", sf001)
    pat = re.compile(".*.5.*", re.S | re.I)
    keep = orders[(orders.status == "delivered") & orders.apply(
        lambda r: any(pat.match(str(x)) for x in (r.order_number, r.customer_name, r.phone)), axis=1)]
    keep = keep.sort_values(["created_at", "order_number"], ascending=[False, False]).head(500)
    assert [r.id for r in res] == list(keep.id) and [r.rank for r in res] == list(range(1, len(res) + 1))


def _filled(body_value, prop_value):
    """Body field, else the same property (non-text values as JSON), empty text falling through."""
    if isinstance(body_value, str) and body_value != "":
        return body_value
    if prop_value is None:
        return None
    if isinstance(prop_value, str):
        return prop_value or None
    return prop_value


def test_event_gap_filling_matches_python_rules(spark, sf001):
    valid = {r.request_id for r in traffic.validate_event_requests(spark, sf001).filter("valid").collect()}
    reqs = duck("SELECT DISTINCT request_id, header_user_agent, body FROM event_requests", sf001)
    got = {r.request_id: r for r in traffic.normalize_events(spark, sf001).collect()}
    assert set(got) == valid
    for r in reqs.itertuples():
        if r.request_id not in valid:
            continue
        body = json.loads(r.body)
        props = body.get("properties") or {}
        header = r.header_user_agent if isinstance(r.header_user_agent, str) else None
        ua = body.get("user_agent") or header or ""
        g = got[r.request_id]
        assert g.user_agent == ua, r.request_id
        for field in ("product_slug", "order_number"):
            want = _filled(body.get(field), props.get(field))
            have = getattr(g, field)
            if want is None or isinstance(want, str):
                assert have == want, (r.request_id, field)
            else:
                assert json.loads(have) == want, (r.request_id, field)


def _valid_event(body):
    try:
        d = json.loads(body)
    except ValueError:
        return False
    if not isinstance(d, dict):
        return False
    name, session = d.get("event_name"), d.get("session_id")
    if not (isinstance(name, str) and 1 <= len(name) <= 60 and isinstance(session, str)
            and 1 <= len(session) <= 120):
        return False
    when = d.get("occurred_at")
    if when is not None:
        if not isinstance(when, str):
            return False
        try:
            datetime.datetime.fromisoformat(when.replace("Z", "+00:00"))
        except ValueError:
            return False
    for k in ("path", "url", "referrer", "user_agent", "product_slug", "order_number"):
        if d.get(k) is not None and not isinstance(d.get(k), str):
            return False
    return "properties" not in d or isinstance(d["properties"], dict)


def _check_event_validity(spark, folder):
    reqs = duck("SELECT DISTINCT request_id, body FROM event_requests", folder)
    want = {r.request_id: _valid_event(r.body) for r in reqs.itertuples()}
    got = {r.request_id: r.valid for r in traffic.validate_event_requests(spark, folder).collect()}
    assert got == want


def test_event_validity_matches_python_rules(spark, sf001):
    _check_event_validity(spark, sf001)


def test_event_validity_matches_python_rules_on_odd_rows(spark, data_root):
    _check_event_validity(spark, f"{data_root}/odd")


_PHONE = re.compile(r"(\+966|966|05|5)\d{8}\Z")
_INT_TEXT = re.compile(r"\s*[+-]?\d+\s*\Z", re.A)
_TRACKING_CAPS = {"event_id": 120, "page_url": 500, "referrer": 500, "user_agent": 500, "fbp": 200, "fbc": 200,
                  "ttclid": 200, "ttp": 200, "sc_click_id": 200, "sc_cookie1": 200}


def _lax_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and _INT_TEXT.match(v):
        return int(v)
    return None


def _text(v, lo, hi):
    return isinstance(v, str) and lo <= len(v) <= hi


def _valid_order(body):
    try:
        d = json.loads(body)
    except ValueError:
        return False
    if not isinstance(d, dict):
        return False
    if not (_text(d.get("customer_name"), 2, 100) and _text(d.get("city"), 2, 100)):
        return False
    phone = d.get("phone")
    if not (isinstance(phone, str) and _PHONE.match(phone)):
        return False
    items = d.get("items")
    if not (isinstance(items, list) and items):
        return False
    for it in items:
        q = _lax_int(it.get("quantity")) if isinstance(it, dict) else None
        if not (isinstance(it, dict) and _text(it.get("product_slug"), 1, 100) and q is not None and 1 <= q <= 3):
            return False
    for k in ("subtotal", "total"):
        n = _lax_int(d.get(k))
        if n is None or n < 0:
            return False
    tracking = d.get("tracking")
    if tracking is not None:
        if not isinstance(tracking, dict):
            return False
        for k, cap in _TRACKING_CAPS.items():
            v = tracking.get(k)
            if v is not None and not (isinstance(v, str) and len(v) <= cap):
                return False
    return True


def _check_order_validity(spark, folder):
    reqs = duck("SELECT DISTINCT request_id, body FROM order_requests", folder)
    want = {r.request_id: _valid_order(r.body) for r in reqs.itertuples()}
    got = {r.request_id: r.valid for r in intake.validate_order_requests(spark, folder).collect()}
    bad = [k for k in want if got.get(k) != want[k]]
    assert not bad, [(k, want[k]) for k in bad[:5]]


def test_order_validity_matches_python_rules(spark, sf001):
    _check_order_validity(spark, sf001)


def test_order_validity_matches_python_rules_on_odd_rows(spark, data_root):
    _check_order_validity(spark, f"{data_root}/odd")


def test_pricing_and_reconciling_match_python_rules(spark, sf001):
    products = duck("SELECT id, slug, price_1, price_2, price_3 FROM products WHERE active", sf001)
    active = {r.slug: r for r in products.itertuples()}
    reqs = duck("SELECT DISTINCT request_id, body FROM order_requests", sf001)
    want_lines, want_rec = {}, {}
    for r in reqs.itertuples():
        if not _valid_order(r.body):
            continue
        d = json.loads(r.body)
        total, bad = 0, None
        for i, it in enumerate(d["items"], start=1):
            q = _lax_int(it["quantity"])
            p = active.get(it["product_slug"])
            price = None if p is None else int((p.price_1, p.price_2, p.price_3)[q - 1])
            err = "invalid_product" if p is None else None
            want_lines[(r.request_id, i)] = (None if p is None else p.id, q, price, err)
            if err and bad is None:
                bad = (err, it["product_slug"])
            total += price or 0
        claimed = (_lax_int(d["subtotal"]), _lax_int(d["total"]))
        if bad:
            want_rec[r.request_id] = (None, bad[0], bad[1])
        else:
            ok = claimed == (total, total)
            want_rec[r.request_id] = (total, None if ok else "total_mismatch", None)
    lines = intake.price_order_lines(spark, sf001).collect()
    got_lines = {(r.request_id, r.line_no): (r.product_id, r.quantity, r.total_price, r.line_error) for r in lines}
    assert got_lines == want_lines
    assert all(r.unit_price == r.total_price for r in lines)
    got_rec = {r.request_id: (r.expected, r.error, r.error_slug)
               for r in intake.reconcile_order_totals(spark, sf001).collect()}
    assert got_rec == want_rec
