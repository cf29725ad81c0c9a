"""Session, shopper, product and reach reports against plain Python on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from souqflow.operators import exports, products, reach, risk, sessions
from souqflow.operators.joins import as_of_join
from souqflow.sources.tables import Tables

START = dt.datetime(2026, 5, 20, 10, tzinfo=dt.timezone.utc)
EVENTS = "session_id string, event_name string, occurred_at timestamp, request_id string, properties string"
ORDERS = "request_id string, received_at timestamp, total long, session_id string"


def _utc(t):
    return None if t is None else t.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module")
def activity():
    r = random.Random(1)
    names = [*sessions.STEPS, "scroll", "Page_View"]
    at = lambda: START + dt.timedelta(minutes=r.choice([0, 1, 1, 2, 30, 61, 200, 1500]))  # many ties
    sources = ['{"utm_source":" Meta "}', '{"utm_source":"META"}', '{"utm_source":"  "}', '{"utm_source":5}', "{}", '{"utm_source":"snap"}']
    events = [(f"s{r.randint(0, 60)}", r.choice(names), at(), f"e{i}", r.choice(sources)) for i in range(400)]
    events += [("busy", r.choice(names), at(), f"b{i}", "{}") for i in range(300)]
    orders = [(f"o{i}", at(), r.randint(100, 900), r.choice([None, "only orders", f"s{r.randint(0, 60)}"])) for i in range(60)]
    return events, orders


def _walk(events, orders):
    moments, out = defaultdict(list), {}
    steps = {name: i for i, name in enumerate(sessions.STEPS, 1)}
    for session, name, at, *_ in events:
        moments[session].append((steps.get(name), at, 0))
    for _, at, total, session in orders:
        if session is not None:
            moments[session].append((5, at, total))
    for session, seen in moments.items():
        step, reached = 0, None
        while later := [at for s, at, _ in seen if s == step + 1 and (reached is None or at >= reached)]:
            step, reached = step + 1, min(later)
        out[session] = (step, reached, sum(s == 5 for s, *_ in seen), sum(x[2] for x in seen))
    return out


def test_funnel_follows_each_session_in_order(spark, activity):
    events, orders = activity
    funnel = sessions.session_funnel(spark.createDataFrame(events, EVENTS), spark.createDataFrame(orders, ORDERS)).cache()
    want = _walk(events, orders)
    assert {r.session_id: (r.step, _utc(r.step_at), r.orders, r.revenue) for r in funnel.collect()} == want
    assert {r.step: r.sessions for r in sessions.sessions_by_step(funnel).collect()} == {
        s: sum(w[0] >= s for w in want.values()) for s in range(1, 6)}


def test_every_order_counts_for_one_source(spark, activity):
    events, orders = activity
    first = {}
    for session, _, at, request, properties in sorted(events, key=lambda e: (e[2], e[3])):
        name = properties.split(":")[-1].strip('"} ').lower() if '":"' in properties else ""
        if name:
            first.setdefault(session, name)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for session, (_, _, n, revenue) in _walk(events, orders).items():
        row = want[first.get(session)]
        row[:] = row[0] + 1, row[1] + (n > 0), row[2] + n, row[3] + revenue
    for _, _, total, session in orders:
        if session is None:
            want[None][2:] = want[None][2] + 1, want[None][3] + total
    got = sessions.revenue_by_source(spark.createDataFrame(events, EVENTS), spark.createDataFrame(orders, ORDERS)).collect()
    assert {r.source: [r.sessions, r.buyers, r.orders, r.revenue] for r in got} == dict(want)
    assert all(r.buyer_share == pytest.approx(r.buyers / r.sessions) for r in got)
    assert sum(r.revenue for r in got) == sum(o[2] for o in orders)


def test_product_pairs(spark):
    r = random.Random(3)
    lines = [(f"o{r.randint(0, 40)}", r.choice("aaaabcdefg?")) for _ in range(200)] + [("gone", "a"), ("gone", "b")]
    baskets = defaultdict(set)
    for order, product in lines:
        if order != "gone" and product != "?":
            baskets[order].add(product)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    frame = lambda ids: spark.createDataFrame([(i,) for i in ids], "id string")
    got = products.products_bought_together(frame([f"o{i}" for i in range(41)]), spark.createDataFrame(
        lines, "order_id string, product_id string"), frame("abcdefghij")).collect()
    assert {(x.product_a, x.product_b): (x.together, x.orders_a, x.orders_b) for x in got} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    for x in got:
        assert (x.share_a, x.share_b, x.lift) == pytest.approx((x.together / x.orders_a, x.together / x.orders_b,
                                                                x.together * len(baskets) / x.orders_a / x.orders_b))


def test_forecast_looks_back_only_and_beats_its_bound(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    got = products.forecast_demand(t.products, t.shop_orders, t.order_items).toPandas()
    last = t.shop_orders.agg(F.max(F.to_date("created_at"))).first()[0]
    cutoff = last - dt.timedelta(13)
    per_day = products.daily_demand(t.shop_orders, t.order_items).toPandas()
    window = per_day[(per_day.day < cutoff) & (per_day.day >= cutoff - dt.timedelta(28))]
    mean = window.groupby("product_id").units.sum() / 28
    past, ahead = got[got.day <= last], got[got.day > last]
    assert len(got) == 28 * t.products.where("active").count() == 2 * len(past)
    assert ahead.demand.isna().all() and np.isfinite(got.forecast).all() and (got.forecast >= 0).all()
    units = {(p, d): u for p, d, u in per_day.itertuples(index=False)}
    assert all(d == units.get((p, day), 0) for p, day, d, _ in past.itertuples(index=False))
    plain = ((past.product_id.map(mean).fillna(0) - past.demand) ** 2).sum()
    assert ((past.forecast - past.demand) ** 2).sum() <= 1.02 * plain
    early = t.shop_orders.where(F.to_date("created_at") < F.lit(cutoff))
    later = products.forecast_demand(t.products, early.union(t.shop_orders.where(F.to_date("created_at") == F.lit(last)).limit(1)),
                                     t.order_items).toPandas()
    same = past.merge(later, on=["product_id", "day"])
    assert len(same) == len(past) and same.forecast_x.to_numpy() == pytest.approx(same.forecast_y.to_numpy())


def test_forecast_finds_weekdays_and_takes_short_histories():
    weekly = np.tile([0, 0, 0, 0, 0, 14, 14], 12).astype(float)
    forecast = products.forecast_series(weekly)
    assert forecast[5] > 2 * forecast[0]
    for days in (0, 1, 20, 30):
        assert np.isfinite(products.forecast_series(np.ones(days))).all()


def test_latest_history_not_after_each_fact(spark):
    r = random.Random(4)
    at = lambda: START + dt.timedelta(minutes=r.randint(0, 600))
    facts = [(i, r.choice(["hot", "hot", "a", "b", "none"]), at()) for i in range(400)]
    history = list({(k, t): (k, t, i) for i in range(60) for k, t in [(r.choice(["hot", "a", "b"]), at())]}.values())
    got = as_of_join(spark.createDataFrame(facts, "i int, k string, t timestamp"),
                     spark.createDataFrame(history, "k string, t timestamp, v int"), "k", "t", "k", "t", "then").collect()
    want = {i: max(((h[1], h[2]) for h in history if h[0] == k and h[1] <= t), default=(None, None))[1] for i, k, t in facts}
    assert {x.i: x.then and x.then.v for x in got} == want and len(got) == 400


def test_later_lookups_do_not_change_what_was_known(spark):
    hour = dt.timedelta(hours=1)
    fine, vpn = '{"country":{"iso_code":"SA"}}', '{"country":{"iso_code":"SA"},"traits":{"is_anonymous_vpn":true}}'
    lookups = spark.createDataFrame(
        [("1.1.1.1", START, "ok", fine, None), ("1.1.1.1", START, "ok", fine, None), ("1.1.1.1", START + 2 * hour, "ok", vpn, None),
         ("1.1.1.1", START + hour, "timeout", None, None)],
        "ip string, looked_up_at timestamp, status string, primary_json string, secondary_json string")
    requests = spark.createDataFrame(
        [("order", f"r{i}", START + i * hour, "1.1.1.1") for i in (-1, 0, 1, 2, 30)] + [("event", "r0", START, "2.2.2.2")],
        "source string, request_id string, received_at timestamp, client_ip string")
    got = {(x.source, x.request_id): tuple(x)[4:] for x in risk.verdicts_at_arrival(requests, lookups).collect()}
    assert got == {("order", "r-1"): (True, "maxmind_api_error", False, True), ("order", "r0"): (True, "allowed", False, True),
                   ("order", "r1"): (True, "maxmind_timeout", False, True),
                   ("order", "r2"): (False, "anonymous_ip:vpn", False, False), ("order", "r30"): (False, "anonymous_ip:vpn", False, False),
                   ("event", "r0"): (True, "maxmind_api_error", True, False)}


def test_one_success_settles_a_delivery(spark):
    sheet = spark.createDataFrame([(f"id{i}", *[str(i)] * len(exports.SHEET_COLUMNS)) for i in range(4)],
                                  ["order_uuid", *exports.SHEET_COLUMNS])
    accepted = spark.createDataFrame([(f"r{i}", f"id{i}") for i in range(4)], "request_id string, order_id string")
    outbox = spark.createDataFrame([("r0", "meta", "0", "{}"), ("r1", "snap", "1", "{}")],
                                   "request_id string, platform string, order_number string, payload string")
    hour = dt.timedelta(hours=1)
    receipts = [("r0", "sheet", START, 500, None), ("r0", "sheet", START, 500, None), ("r1", "sheet", START, 204, ""),
                ("r1", "sheet", START + hour, 500, ""), ("r0", "meta", START, 200, '{"events_received":0}'),
                ("r1", "snap", START, 200, "{}"), ("r9", "sheet", START, 500, ""), ("r2", "Sheet", START, 200, "")]
    got = exports.redelivery_queue(sheet, outbox, accepted, spark.createDataFrame(
        receipts, "request_id string, destination string, attempted_at timestamp, status_code int, body string")).collect()
    assert {(x.request_id, x.destination): (x.order_number, x.attempts, _utc(x.last_attempt_at)) for x in got} == {
        ("r0", "sheet"): ("0", 2, START), ("r0", "meta"): ("0", 1, START), ("r2", "sheet"): ("2", 0, None),
        ("r3", "sheet"): ("3", 0, None)}


def test_reach_of_any_days_from_summaries(spark, tmp_path):
    r = random.Random(5)
    rows = [(START + dt.timedelta(days=r.choice([0, 1, 2, 9, 30])), f"s{r.randint(0, 3000)}", r.choice([None, f"a{r.randint(0, 900)}"]),
             r.random() < .9) for _ in range(9000)]
    events = spark.createDataFrame(rows, "occurred_at timestamp, session_id string, ip_address string, valid_for_metrics boolean")
    path, late = str(tmp_path), F.pmod(F.xxhash64("session_id"), F.lit(10)) == 0
    reach.add_to_summaries(events.where(~late), path, "1")
    for _ in range(2):  # running a batch again adds nothing
        reach.add_to_summaries(events.where(late), path, "2")
    summaries = reach.read_summaries(spark, path)

    def near(got, first, last):
        there = [x for x in rows if x[3] and first <= x[0].date() <= last]
        assert got.events == len(there)
        assert got.sessions == pytest.approx(len({x[1] for x in there}), rel=0.05)
        assert got.addresses == pytest.approx(len({x[2] for x in there} - {None}), rel=0.05)

    got = reach.audience_reach(summaries).collect()
    assert len(got) == 5 * 3 and summaries.count() == 5
    for row in got:
        near(row, row.day - dt.timedelta(row.period - 1), row.day)
    first = START.date()
    near(reach.reach_between(summaries, first, first + dt.timedelta(9)).first(), first, first + dt.timedelta(9))
    assert reach.reach_between(summaries, first + dt.timedelta(3), first + dt.timedelta(5)).first().sessions == 0
