"""Report jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables. Window jobs take
``from_date`` and ``to_date``; left out, the window spans every UTC day that
has an order or an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, orders, products, reach, reports, shopper_value, shoppers
from ..session import materialize, pin_session, run_folder
from ..sources.tables import Tables, distinct_requests
from .traffic import with_client_ip


def data_window(t: Tables) -> tuple[str, str]:
    """First and last UTC day holding an order or an event (one small aggregate)."""
    o = t.shop_orders.select(F.to_date("created_at").alias("d"))
    e = t.analytics_events.select(F.to_date("occurred_at").alias("d"))
    row = o.unionByName(e).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if row is None or row["lo"] is None:
        return "1970-01-01", "1970-01-01"
    return row["lo"].isoformat(), row["hi"].isoformat()


def _setup(spark: SparkSession, tables_dir: str, from_date, to_date):
    pin_session(spark)
    t = Tables(spark, tables_dir)
    if from_date is None or to_date is None:
        lo, hi = data_window(t)
        from_date = from_date or lo
        to_date = to_date or hi
    return t, from_date, to_date


def orders_in_window(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.orders_in_window(t.shop_orders, f, to).select("id", "order_number", "status", "total", "created_at")


def order_kpis(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.order_kpis(t.shop_orders, f, to)


def traffic_kpis(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.traffic_kpis(t.analytics_events, f, to)


def dashboard_metrics(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.dashboard_metrics(t.shop_orders, t.analytics_events, f, to)


def funnel_steps(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    return reports.funnel_steps(dashboard_metrics(spark, tables_dir, from_date, to_date))


def daily_series(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.daily_series(t.shop_orders, t.analytics_events, f, to)


def daily_funnel(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.daily_funnel(t.shop_orders, t.analytics_events, f, to)


def product_breakdown(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.product_breakdown(t.products, t.order_items, t.shop_orders, t.analytics_events, f, to)


def dashboard(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    t, f, to = _setup(spark, tables_dir, from_date, to_date)
    return reports.dashboard(t.products, t.order_items, t.shop_orders, t.analytics_events, f, to)


def rejections_by_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return reports.rejections_by_reason_daily(Tables(spark, tables_dir).analytics_events)


def traffic_by_address(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    pin_session(spark)
    return reports.traffic_by_address(Tables(spark, tables_dir).analytics_events, top)


def late_event_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return reports.late_event_restatement(Tables(spark, tables_dir).analytics_events)


def product_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    t = Tables(spark, tables_dir)
    return reports.product_daily_sales(t.products, t.order_items, t.shop_orders)


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    t = Tables(spark, tables_dir)
    return reports.customer_order_history(t.customers, t.shop_orders)


def delivery_success_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return reports.delivery_success_daily(Tables(spark, tables_dir).delivery_receipts)


def approx_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return approx.approx_daily_sessions(Tables(spark, tables_dir).analytics_events)


def approx_daily_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return approx.approx_daily_addresses(Tables(spark, tables_dir).event_requests)


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return approx.order_value_quantiles(Tables(spark, tables_dir).shop_orders)


def approx_top_clicked_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    pin_session(spark)
    return approx.top_clicked_products(Tables(spark, tables_dir).analytics_events, k)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return reports.customer_cohorts(Tables(spark, tables_dir).shop_orders)


def city_sales(spark: SparkSession, tables_dir: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Orders and revenue per city, with its different spellings counted as one."""
    pin_session(spark)
    return reports.city_sales(Tables(spark, tables_dir).shop_orders, aliases)


def audience_reach(spark: SparkSession, tables_dir: str, periods: tuple[int, ...] = (1, 7, 28),
                   summaries_path: str | None = None) -> DataFrame:
    """Distinct sessions and addresses over the periods that end with each day, from stored daily summaries."""
    pin_session(spark)
    path = summaries_path or f"{run_folder(spark, 'audience')}/summaries"
    reach.add_to_summaries(Tables(spark, tables_dir).analytics_events, path, "all")
    return reach.audience_reach(reach.read_summaries(spark, path), periods)


def linked_shoppers(spark: SparkSession, tables_dir: str, max_phones: int = 10) -> DataFrame:
    """Phone numbers grouped by the addresses they order from, with the orders they lost."""
    pin_session(spark)
    t = Tables(spark, tables_dir)
    phones = orders.normalize_order_phones(t.order_requests).select("request_id", F.col("phone_e164").alias("phone"))
    requests = with_client_ip(distinct_requests(t.order_requests)).select("request_id", "client_ip").join(phones, "request_id")
    return shoppers.linked_shoppers(materialize(requests), t.shop_orders, max_phones)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two products that share an order, and how much more often than chance they do."""
    pin_session(spark)
    t = Tables(spark, tables_dir)
    return products.products_bought_together(t.shop_orders, t.order_items, t.products)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each active product per day: two weeks back beside their forecast, and two weeks ahead."""
    pin_session(spark)
    t = Tables(spark, tables_dir)
    return products.forecast_demand(t.products, t.shop_orders, t.order_items)


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer spends: the last four weeks beside their forecast, and the next four."""
    pin_session(spark)
    return shopper_value.forecast_spending(Tables(spark, tables_dir).shop_orders)
