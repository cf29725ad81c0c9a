"""Search lists, lost checkouts and price changes against plain Python on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from souqflow.operators import catalog, recovery, retrieval, search

START = dt.datetime(2026, 5, 1, 7, tzinfo=dt.timezone.utc)


def test_each_text_finds_what_one_search_finds(spark):
    r = random.Random(1)
    names = ["Sara Ali", "sara  ALI", "ماجد الزهراني", "100% Oud_Shop", "a\\b", "İpek", "", "x"]
    rows = [(f"ord2026050{r.randint(1, 9)}{i:04d}", START + dt.timedelta(minutes=r.randint(0, 50)), r.randint(0, 900), r.choice(names),
             f"+9665{r.randint(0, 999):08d}") for i in range(300)]
    orders = spark.createDataFrame(rows, "order_number string, created_at timestamp, total long, customer_name string, phone string")
    texts = ["", "%", "_" * 20, "_" * 21, "_" * 30, "sara ali", "SARA", "Sara%ali", "s_ra", "الزهراني", "100%", r"100\%", r"oud\_", "a\\b", "a\\\\b",
             "\\", "b\\", "0", "05", "00001", "0000123", "ord2026", "+9665", "nothing like it", " ", "i", "x", "X", "%5%1%", *[x[4][-5:] for x in rows[:30]]]
    got = {x.search: tuple(x)[1:] for x in search.answer_searches(
        spark.createDataFrame([(t,) for t in texts + texts[:5]], "search string"), orders).collect()}
    assert set(got) == set(texts)
    aggregates = []
    for i, text in enumerate(texts):
        hit = F.lit(True)
        if text:
            pattern = retrieval._like_escape(text)
            hit = F.col("order_number").ilike(pattern) | F.col("customer_name").ilike(pattern) | F.col("phone").ilike(pattern)
        aggregates.append(F.struct(F.count_if(hit), F.coalesce(F.sum(F.when(hit, F.col("total"))), F.lit(0)),
                                   F.max(F.when(hit, F.struct("created_at", "order_number")))["order_number"]).alias(str(i)))
    want = orders.agg(*aggregates).first()
    assert {t: tuple(want[i]) for i, t in enumerate(texts)} == got


def test_only_shoppers_without_a_later_order_are_lost(spark):
    hour = dt.timedelta(hours=1)
    item = lambda slug, n: {"product_slug": slug, "quantity": n}
    requests = [("r1", START, "0511111111", "Ali", "total_mismatch", [item("oud", 1)]),
                ("r2", START + hour, "966511111111", None, "invalid_product", [item("oud", 2), item("gone", 1), item("old", 1), item("oud", 9)]),
                ("r3", START, "0522222222", "B", "order_blocked", None), ("r4", START, "0522222222", "B", None, [item("oud", 1)]),
                ("r5", START + hour, "0533333333", "C", "invalid_request", None), ("r6", START, "nobody", "D", "invalid_request", None),
                ("r7", START, "0544444444", "E", "total_mismatch", [item("oud", 3)])]
    frame = spark.createDataFrame(requests, "request_id string, received_at timestamp, phone string, customer_name string, "
                                            "_outcome_error string, items array<struct<product_slug: string, quantity: int>>")
    orders = spark.createDataFrame([("+966533333333", START), ("+966544444444", START + hour), ("", START)], "phone string, created_at timestamp")
    products = spark.createDataFrame([("p1", "oud", 10, 18, 25, True), ("p2", "old", 5, 6, 7, False)],
                                     "id string, slug string, price_1 long, price_2 long, price_3 long, active boolean")
    got = {x.phone[-1]: tuple(x)[1:3] + tuple(x)[4:] for x in recovery.lost_checkouts(frame, orders, products).collect()}
    assert got == {"1": (None, 2, "invalid_product", 18), "3": ("C", 1, "invalid_request", 0)}


def test_sales_around_price_changes(spark):
    r = random.Random(2)
    products = spark.createDataFrame([(f"p{s}", s, 10, 18, 25) for s in "abc"],
                                     "id string, slug string, price_1 long, price_2 long, price_3 long")
    feed = [(i, r.choice("abcz "), r.choice([None, "k", "k", "k"]), "n", r.choice([10, 10, 12]), 18, r.choice([25, 25, 30]),
             START + dt.timedelta(days=r.choice([-40, 1, 3, 3, 10, 33, 90]), hours=r.choice([0, 5]))) for i in range(60)]
    orders = [(f"o{i}", START + dt.timedelta(minutes=r.randint(0, 60 * 24 * 45))) for i in range(300)]
    lines = [(f"o{r.randint(0, 310)}", r.choice(["pa", "pa", "pb", "pc"]), r.randint(1, 3), r.randint(10, 90)) for _ in range(900)]
    got = catalog.price_change_effects(
        products, spark.createDataFrame(feed, "update_id long, slug string, sku string, name_ar string, price_1 long, price_2 long, "
                                              "price_3 long, issued_at timestamp"),
        spark.createDataFrame(orders, "id string, created_at timestamp"),
        spark.createDataFrame(lines, "order_id string, product_id string, quantity int, total_price long")).collect()
    at, most = dict(orders), dt.timedelta(days=14)
    midnight = lambda t: t.replace(hour=0, minute=0, second=0, microsecond=0)
    opened, closed = midnight(min(at.values())), midnight(max(at.values())) + dt.timedelta(days=1)
    clamp = lambda t: min(max(t, opened), closed)
    want = {}
    for slug in "abc":
        now, changes = [10, 18, 25], []
        for update in sorted((u for u in feed if u[1] == slug and u[2]), key=lambda u: (u[7], u[0])):
            if list(update[4:7]) != now:
                changes.append((update[0], update[7], now, list(update[4:7])))
            now = list(update[4:7])
        for i, (update, when, old, new) in enumerate(changes):
            begins = clamp(max([when - most, *([changes[i - 1][1]] if i else [])]))
            ends = clamp(min([when + most, *([changes[i + 1][1]] if i + 1 < len(changes) else [])]))
            turns = clamp(when)
            sums = []
            for lo, hi in ((begins, turns), (turns, ends)):
                own = [x for x in lines if x[1] == f"p{slug}" and x[0] in at and lo <= at[x[0]] < hi]
                sums.append(((hi - lo).total_seconds() / 3600, sum(x[2] for x in own), sum(x[3] for x in own)))
            want[update] = (f"p{slug}", old, new, *[pytest.approx(x) for pair in zip(*sums) for x in pair])
    assert {x.update_id: (x.product_id, x.old_prices, x.new_prices, *tuple(x)[5:]) for x in got} == want and len(want) > 10
