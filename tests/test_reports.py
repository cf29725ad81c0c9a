import pytest

from souqflow.plans import reports as jobs

from compare import duck


def test_reversed_window_is_empty(spark, sf001):
    from souqflow.operators import reports
    from souqflow.sources.tables import Tables
    t = Tables(spark, sf001)
    assert reports.daily_series(t.shop_orders, t.analytics_events, "2026-04-10", "2026-04-01").count() == 0
    kpis = reports.order_kpis(t.shop_orders, "2026-04-10", "2026-04-01").first()
    assert (kpis.orders, kpis.revenue, kpis.aov) == (0, 0, 0.0)
    m = reports.dashboard_metrics(t.shop_orders, t.analytics_events, "2026-04-10", "2026-04-01").first()
    assert m.conversion_rate == 0.0 and m.valid_clicks == 0


def test_daily_series_totals_match_dashboard(spark, sf001):
    from pyspark.sql import functions as F
    series = jobs.daily_series(spark, sf001, "2026-03-05", "2026-03-20")
    assert series.count() == 16
    tot = series.agg(F.sum("valid_clicks"), F.sum("orders"), F.sum("revenue")).first()
    m = jobs.dashboard_metrics(spark, sf001, "2026-03-05", "2026-03-20").first()
    assert tuple(tot) == (m.valid_clicks, m.orders, m.revenue)


def test_window_filter_reaches_scan(spark, sf001):
    df = jobs.orders_in_window(spark, sf001, "2026-03-05", "2026-03-20")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    assert "GreaterThanOrEqual(created_at" in pushed and "LessThan(created_at" in pushed


def test_approx_daily_sessions_within_bound(spark, sf001):
    got = {r.day: r for r in jobs.approx_daily_sessions(spark, sf001).collect()}
    want = duck("""SELECT (occurred_at AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT session_id) s, count(*) n
                   FROM analytics_events WHERE valid_for_metrics GROUP BY 1""", sf001)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        r = got[rec.day.date() if hasattr(rec.day, "date") else rec.day]
        assert r.events == rec.n
        assert abs(r.sessions - rec.s) <= 0.05 * rec.s


def test_approx_daily_addresses_within_bound(spark, sf001):
    from pyspark.sql import functions as F
    from souqflow.functions.ips import client_ip
    from souqflow.sources.tables import Tables
    req = Tables(spark, sf001).event_requests
    exact = {r.day: r for r in req.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count_distinct(client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host"))).alias("a"),
        F.count_distinct("request_id").alias("n")).collect()}
    for r in jobs.approx_daily_addresses(spark, sf001).collect():
        assert r.requests == exact[r.day].n
        assert abs(r.addresses - exact[r.day].a) <= 0.05 * exact[r.day].a


def test_order_value_quantiles_ranks(spark, sf001):
    totals = duck("SELECT status, total FROM shop_orders", sf001)
    for r in jobs.order_value_quantiles(spark, sf001).collect():
        vals = sorted(totals[totals.status == r.status].total.tolist())
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, v
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_top_clicked_products(spark, sf001):
    got = jobs.approx_top_clicked_products(spark, sf001).collect()
    exact = duck("""SELECT product_slug, count(*) n FROM analytics_events
                    WHERE valid_for_metrics AND event_name = 'click' AND product_slug IS NOT NULL
                    GROUP BY 1 ORDER BY n DESC""", sf001)
    counts = dict(zip(exact.product_slug, exact.n))
    total = int(exact.n.sum())
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.clicks - counts[r.product_slug]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    names = {r.product_slug for r in got}
    for slug, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert slug in names
