"""Dashboard reports over stored orders and classified events.

A window ``(from_date, to_date)`` is inclusive of both UTC days: rows from
midnight UTC on ``from_date`` up to, not including, the midnight after
``to_date``. Orders are windowed on ``created_at`` and events on
``occurred_at``. Every status of order counts.

Totals that combine the two tables are computed from a union of their
projected rows and a single aggregation, so each table is scanned once and
no join of one-row frames is needed. Day series add one zero row per day of
the window to the union, which zero-fills missing days without a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FUNNEL_STAGES = ("page_views", "product_views", "valid_clicks", "checkout_opens", "orders")
# Event names counted by the funnel stages, in stage order (orders come from the order table).
STAGE_EVENT_NAMES = {"page_views": "page_view", "product_views": "product_view",
                     "valid_clicks": "click", "checkout_opens": "checkout_open"}


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def window_bounds(from_date, to_date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(_as_date(from_date), dt.time.min, tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(_as_date(to_date) + dt.timedelta(days=1), dt.time.min, tzinfo=dt.timezone.utc)
    return start, end


def window_days(from_date, to_date) -> int:
    return max(0, (_as_date(to_date) - _as_date(from_date)).days + 1)


def in_date_window(df: DataFrame, column: str, from_date, to_date) -> DataFrame:
    """Rows whose ``column`` lies in the window; a reversed window is empty.

    The bounds are timestamp literals, so the filter reaches the Parquet scan
    as pushed filters and prunes row groups by their statistics.
    """
    start, end = window_bounds(from_date, to_date)
    c = F.col(column)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


def orders_in_window(orders: DataFrame, from_date, to_date) -> DataFrame:
    return in_date_window(orders, "created_at", from_date, to_date)


def order_kpis(orders: DataFrame, from_date, to_date) -> DataFrame:
    """One row: order count, revenue (64-bit sum of totals) and mean total."""
    w = orders_in_window(orders, from_date, to_date)
    return w.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("revenue"),
        F.coalesce(F.avg("total"), F.lit(0.0)).cast("double").alias("aov"),
    )


def _traffic_aggs(valid: Column, name: Column, is_event: Column | None = None) -> list[Column]:
    ev = is_event if is_event is not None else F.lit(True)
    invalid = ev & ~valid
    return [
        F.count_if(ev & valid & (name == "page_view")).alias("page_views"),
        F.count_if(ev & valid & (name == "product_view")).alias("product_views"),
        F.count_if(ev & valid & (name == "click")).alias("valid_clicks"),
        F.count_if(ev & valid & (name == "checkout_open")).alias("checkout_opens"),
        F.count_distinct(F.when(ev & valid, F.col("session_id"))).alias("valid_sessions"),
        F.count_if(invalid & ~F.col("country_code").eqNullSafe("SA")).alias("rejected_non_ksa"),
        F.count_if(invalid & (F.col("is_vpn") | F.col("is_proxy") | F.col("is_tor") | F.col("is_hosting"))).alias("rejected_vpn"),
        F.count_if(invalid & F.col("is_bot")).alias("rejected_bot"),
    ]


def traffic_kpis(events: DataFrame, from_date, to_date) -> DataFrame:
    """One row of eight traffic-quality counts over the window's events.

    Event names match exactly. ``rejected_non_ksa`` counts invalid events whose
    country is anything but ``SA``, null included; ``rejected_vpn`` counts VPN,
    proxy, Tor or hosting; ``rejected_bot`` counts bots. They may overlap.
    """
    w = in_date_window(events, "occurred_at", from_date, to_date)
    return w.agg(*_traffic_aggs(F.col("valid_for_metrics"), F.col("event_name")))


_TRAFFIC_COLS = ["event_name", "session_id", "valid_for_metrics", "country_code",
                 "is_vpn", "is_proxy", "is_tor", "is_hosting", "is_bot"]


def dashboard_metrics(orders: DataFrame, events: DataFrame, from_date, to_date) -> DataFrame:
    """Traffic and order figures of a window in one row, with the conversion
    rate orders / valid clicks (0.0 without clicks; it may exceed 1)."""
    ev = (in_date_window(events, "occurred_at", from_date, to_date)
          .select(F.lit(True).alias("_event"), *_TRAFFIC_COLS, F.lit(None).cast("long").alias("total")))
    od = (orders_in_window(orders, from_date, to_date)
          .select(F.lit(False).alias("_event"), F.col("total")))
    u = ev.unionByName(od, allowMissingColumns=True)
    is_event = F.col("_event")
    out = u.agg(
        *_traffic_aggs(F.coalesce(F.col("valid_for_metrics"), F.lit(False)), F.col("event_name"), is_event),
        F.count_if(~is_event).alias("orders"),
        F.coalesce(F.sum(F.when(~is_event, F.col("total"))), F.lit(0)).cast("long").alias("revenue"),
        F.coalesce(F.avg(F.when(~is_event, F.col("total"))), F.lit(0.0)).cast("double").alias("aov"),
    )
    return out.withColumn(
        "conversion_rate",
        F.when(F.col("valid_clicks") > 0, F.col("orders") / F.col("valid_clicks")).otherwise(F.lit(0.0)).cast("double"))


def funnel_steps(metrics: DataFrame) -> DataFrame:
    """Five rows (step, stage, count) from a one-row metrics frame.

    The stages are independent totals, so a later stage may be larger.
    """
    pairs = ", ".join(f"{i + 1}, '{s}', cast({s} as bigint)" for i, s in enumerate(FUNNEL_STAGES))
    return metrics.select(F.expr(f"stack(5, {pairs}) as (step, stage, count)")) \
        .select(F.col("step").cast("int"), "stage", F.col("count").cast("long"))


def _day_spine(spark, from_date, to_date, **zeros) -> DataFrame:
    n = window_days(from_date, to_date)
    start = _as_date(from_date)
    return spark.range(0, n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"),
        *[F.lit(v).cast("long").alias(k) for k, v in zeros.items()])


def daily_series(orders: DataFrame, events: DataFrame, from_date, to_date) -> DataFrame:
    """One row per day of the window, ascending and zero-filled.

    ``valid_clicks`` counts valid events named ``click`` on the day they
    occurred (late arrivals count on their own day); ``orders`` and
    ``revenue`` cover orders of any status created that day.
    """
    spark = orders.sparkSession
    spine = _day_spine(spark, from_date, to_date, valid_clicks=0, orders=0, revenue=0)
    clicks = (in_date_window(events, "occurred_at", from_date, to_date)
              .filter(F.col("valid_for_metrics") & (F.col("event_name") == "click"))
              .select(F.to_date("occurred_at").alias("day"), F.lit(1).cast("long").alias("valid_clicks")))
    ords = (orders_in_window(orders, from_date, to_date)
            .select(F.to_date("created_at").alias("day"), F.lit(1).cast("long").alias("orders"),
                    F.col("total").cast("long").alias("revenue")))
    u = spine.unionByName(clicks, allowMissingColumns=True).unionByName(ords, allowMissingColumns=True)
    return (u.groupBy("day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("valid_clicks", "orders", "revenue")])
            .orderBy("day")
            .select(F.date_format("day", "yyyy-MM-dd").alias("date"), "valid_clicks", "orders", "revenue"))


def daily_funnel(orders: DataFrame, events: DataFrame, from_date, to_date) -> DataFrame:
    """The five funnel totals for every day of the window, one row per (day, step)."""
    spark = orders.sparkSession
    stages = list(FUNNEL_STAGES)
    spine = _day_spine(spark, from_date, to_date, **{s: 0 for s in stages})
    name = F.col("event_name")
    ev = (in_date_window(events, "occurred_at", from_date, to_date)
          .filter(F.col("valid_for_metrics") & name.isin(*STAGE_EVENT_NAMES.values()))
          .select(F.to_date("occurred_at").alias("day"),
                  *[(name == STAGE_EVENT_NAMES[s]).cast("long").alias(s) for s in stages[:4]]))
    od = orders_in_window(orders, from_date, to_date).select(
        F.to_date("created_at").alias("day"), F.lit(1).cast("long").alias("orders"))
    u = spine.unionByName(ev, allowMissingColumns=True).unionByName(od, allowMissingColumns=True)
    per_day = u.groupBy("day").agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in stages])
    pairs = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(stages))
    return per_day.select("day", F.expr(f"stack(5, {pairs}) as (step, stage, count)")) \
        .select("day", F.col("step").cast("int"), "stage", F.col("count").cast("long"))


def product_breakdown(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                      events: DataFrame, from_date, to_date) -> DataFrame:
    """Per-product clicks, orders, revenue and conversion rate in the window.

    Every catalog product appears, active or not, sold or not. Clicks match the
    product's slug exactly; lines of in-window orders (any status) are
    aggregated per product before joining the catalog, so revenue is never
    multiplied by clicks. Ranked by revenue, then orders, descending, then slug.
    """
    clicks = (in_date_window(events, "occurred_at", from_date, to_date)
              .filter(F.col("valid_for_metrics") & (F.col("event_name") == "click") & F.col("product_slug").isNotNull())
              .groupBy("product_slug").agg(F.count(F.lit(1)).alias("valid_clicks")))
    win_orders = orders_in_window(orders, from_date, to_date).select(F.col("id").alias("order_id"))
    sold = (order_items.select("order_id", "product_id", "total_price")
            .join(win_orders, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("total_price").alias("revenue")))
    p = products.select(F.col("id").alias("product_id"), F.col("slug").alias("product_slug"),
                        F.coalesce("name_en", "name_ar").alias("name"), "sku")
    out = (p.join(sold, "product_id", "left").join(clicks, "product_slug", "left")
           .select("product_slug", "name", "sku",
                   F.coalesce("valid_clicks", F.lit(0)).cast("long").alias("valid_clicks"),
                   F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                   F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue")))
    out = out.withColumn("conversion_rate", F.when(F.col("valid_clicks") > 0, F.col("orders") / F.col("valid_clicks"))
                         .otherwise(F.lit(0.0)).cast("double"))
    # The catalog is a small, fixed dimension, so one ordered pass over it is cheap.
    order = Window.orderBy(F.desc("revenue"), F.desc("orders"), F.asc("product_slug"))
    return out.select(F.row_number().over(order).alias("rank"), *out.columns).orderBy("rank")


def dashboard(products: DataFrame, order_items: DataFrame, orders: DataFrame, events: DataFrame,
              from_date, to_date) -> DataFrame:
    """The admin dashboard as one nested row: metrics, series, products, funnel.

    Each part is reduced to a single row holding only its own column; the
    three rows are stacked and folded into one by a global aggregation, so
    no join is needed. The series and product lists are bounded by the days
    of the window and the catalog size.
    """
    metrics = dashboard_metrics(orders, events, from_date, to_date)
    series = daily_series(orders, events, from_date, to_date)
    pb = product_breakdown(products, order_items, orders, events, from_date, to_date)
    m = metrics.select(F.struct(*metrics.columns).alias("metrics"), F.struct(*FUNNEL_STAGES).alias("funnel"))
    s = series.agg(F.array_sort(F.collect_list(F.struct(*series.columns))).alias("series"))
    p = pb.agg(F.array_sort(F.collect_list(F.struct(*pb.columns))).alias("products")) \
        .select(F.transform("products", lambda x: x.dropFields("rank")).alias("products"))
    parts = m.unionByName(s, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    return parts.agg(*[F.any_value(c, ignoreNulls=True).alias(c) for c in ("metrics", "series", "products", "funnel")])


def rejections_by_reason_daily(events: DataFrame) -> DataFrame:
    """Per UTC day of occurrence and stored rejection reason: rejected events,
    their distinct sessions and distinct non-null addresses."""
    return (events.filter(~F.col("valid_for_metrics"))
            .groupBy(F.to_date("occurred_at").alias("day"), "rejected_reason")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("ip_address").alias("addresses")))


def traffic_by_address(events: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` client addresses by rejected events, with their traffic.

    Aggregation is partial per partition, so one address sending a large share
    of traffic costs no more than any other; the top-k is taken per partition
    and merged, and only the final ``top`` rows are ranked.
    """
    per_ip = events.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("valid_for_metrics")).alias("rejected"),
        F.count_if(F.col("is_bot")).alias("bots"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"))
    order = [F.desc("rejected"), F.desc("events"), F.asc_nulls_last("ip_address")]
    top_rows = per_ip.orderBy(*order).limit(top)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *per_ip.columns) \
        .orderBy("rank")


def late_event_restatement(events: DataFrame) -> DataFrame:
    """Per day of occurrence: valid clicks counted by the day's own midnight
    cut-off versus the final count, and the longest arrival delay."""
    clicks = events.filter(F.col("valid_for_metrics") & (F.col("event_name") == "click"))
    day = F.to_date("occurred_at")
    cutoff = F.to_timestamp(F.date_add(day, 1))
    delay = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    out = clicks.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("final_clicks"),
        F.count_if(F.col("received_at") < cutoff).alias("on_time_clicks"),
        F.max(delay).alias("_max_delay"))
    return out.select(
        "day", "final_clicks", "on_time_clicks",
        (F.col("final_clicks") - F.col("on_time_clicks")).alias("late_clicks"),
        F.greatest(F.floor(F.col("_max_delay") / 1_000_000), F.lit(0)).cast("long").alias("max_delay"),
        ((F.col("final_clicks") - F.col("on_time_clicks")) / F.col("final_clicks")).cast("double").alias("late_share"))


def product_daily_sales(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and UTC day of the order: distinct orders, units, revenue and
    the revenue of cancelled or returned orders. Lines of missing orders drop."""
    o = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"),
                      F.col("status").isin("cancelled", "returned").alias("_cancelled"))
    lines = order_items.select("order_id", "product_id", "quantity", "total_price").join(o, "order_id")
    agg = lines.groupBy("product_id", "day").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_price").cast("long").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_cancelled"), F.col("total_price"))), F.lit(0)).cast("long").alias("cancelled_revenue"))
    p = products.select(F.col("id").alias("product_id"), F.col("slug").alias("product_slug"))
    return agg.join(p, "product_id", "left").select(
        "product_id", "day", "product_slug", "orders", "units", "revenue", "cancelled_revenue")


def customer_order_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: count, value and span of their stored orders (matched by
    phone as stored), and the gap to the snapshot's ``total_orders`` counter."""
    per_phone = orders.groupBy("phone").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("long").alias("revenue"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
        F.count_if(F.col("status").isin("cancelled", "returned")).alias("cancelled"))
    c = customers.select("id", "phone", "total_orders")
    j = c.join(per_phone, "phone", "left")
    return j.select(
        "id", "phone",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        "first_order", "last_order",
        F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"),
        (F.col("total_orders") - F.coalesce("orders", F.lit(0))).cast("long").alias("counter_gap"))


def delivery_success_daily(receipts: DataFrame) -> DataFrame:
    """Per UTC day and destination: attempts, 2xx attempts, transport errors,
    distinct requests and the success rate of attempts."""
    code = F.col("status_code")
    out = receipts.groupBy(F.to_date("attempted_at").alias("day"), "destination").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if((code >= 200) & (code <= 299)).alias("ok_attempts"),
        F.count_if(code.isNull()).alias("transport_errors"),
        F.count_distinct("request_id").alias("requests"))
    return out.withColumn("success_rate", (F.col("ok_attempts") / F.col("attempts")).cast("double"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly cohorts of customers (by stored phone) and their return.

    A customer's cohort is the UTC month of their first order. Per cohort and
    month offset (0 for the first month): how many of the cohort's customers
    ordered in that month, beside the cohort's size. Orders are first reduced
    to one row per customer and month.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    months = orders.filter(F.col("phone").isNotNull()).select("phone", month.alias("_m")).distinct()
    active = months.withColumn("cohort_month", F.min("_m").over(Window.partitionBy("phone"))).groupBy(
        "cohort_month", F.months_between("_m", "cohort_month").cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = active.filter("month_offset = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("share"))


# Common spellings of Saudi cities and the name to report them under.
CITY_ALIASES = {"الرياض": "riyadh", "جدة": "jeddah", "الدمام": "dammam", "مكة": "mecca", "المدينة": "medina",
                "الخبر": "khobar", "al khobar": "khobar", "تبوك": "tabuk", "أبها": "abha", "حائل": "hail",
                "بريدة": "buraidah"}


def fold_city(name: Column) -> Column:
    """One form for a name's spellings: no case, Arabic marks, letter variants or extra white space."""
    bare = F.regexp_replace(F.lower(name), "[\u064B-\u065F\u0670\u0640]", "")
    return F.regexp_replace(F.regexp_replace(F.translate(bare, "أإآٱىة", "اااايه"), r"(?U)\s+", " "), "^ | $", "")


def city_sales(orders: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Orders of any status and their revenue per city, its spellings counted as one.

    ``aliases`` replaces whole names after folding; its own spellings are folded too.
    """
    aliases = CITY_ALIASES if aliases is None else aliases
    city = fold_city(F.col("city"))
    if aliases:
        names = F.map_from_entries(F.array_distinct(F.array(*[
            F.struct(fold_city(F.lit(k)), F.lit(v)) for k, v in aliases.items()])))
        city = F.coalesce(F.try_element_at(names, city), city)
    return orders.groupBy(city.alias("city")).agg(F.count(F.lit(1)).alias("orders"),
                                                  F.sum("total").cast("long").alias("revenue"))
