"""Order retrieval jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports, search
from ..operators import retrieval as R
from ..session import materialize, pin_session
from ..sources.tables import Tables
from .reports import data_window


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    pin_session(spark)
    return Tables(spark, tables_dir)


def nest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.nest_order_items(t.shop_orders, t.order_items, t.products).select("id", "order_number", "items")


def present_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.present_orders(R.nest_order_items(t.shop_orders, t.order_items, t.products))


def search_orders(spark: SparkSession, tables_dir: str, from_date=None, to_date=None, status: str | None = None,
                  search: str | None = None, limit: int = 100) -> DataFrame:
    """Admin search; the window defaults to every day holding data."""
    t = _tables(spark, tables_dir)
    if from_date is None or to_date is None:
        lo, hi = data_window(t)
        from_date, to_date = from_date or lo, to_date or hi
    w = reports.orders_in_window(t.shop_orders, from_date, to_date)
    return R.search_orders(w, t.order_items, t.products, status, search, limit, materialize)


def page_orders(spark: SparkSession, tables_dir: str, limit: int = 50, offset: int = 0) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.page_orders(t.shop_orders, t.order_items, limit, offset, materialize)


def lookup_orders(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.lookup_orders(keys, t.shop_orders, t.order_items, t.products)


def get_orders_by_id(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.get_orders(ids, t.shop_orders, t.order_items)


def answer_search_list(spark: SparkSession, tables_dir: str, searches: DataFrame | None = None) -> DataFrame:
    """The orders that each text of a long list finds: their number, revenue and the newest.

    ``searches`` has a column ``search``; left out, every customer is searched by name and by the end of the phone.
    """
    pin_session(spark)
    t = Tables(spark, tables_dir)
    if searches is None:
        searches = t.customers.select(F.col("name").alias("search")).union(t.customers.select(F.right("phone", F.lit(5))))
    return search.answer_searches(searches, t.shop_orders)
