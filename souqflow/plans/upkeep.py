"""Table upkeep jobs: typed loads, catalog feed, SKU backfill, rule checks,
customer rebuilds and request replay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import upkeep as U
from ..session import pin_session, run_folder
from ..sources.sinks import write_snapshot
from ..sources.tables import Tables, load_table, table_path


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    pin_session(spark)
    return Tables(spark, tables_dir)


def load_typed_table(spark: SparkSession, tables_dir: str, name: str = "shop_orders",
                     fmt: str = "parquet") -> DataFrame:
    """Every row of one table in its declared columns and types."""
    pin_session(spark)
    return load_table(spark, name, table_path(tables_dir, name), fmt)


def _feed_time(updates: DataFrame):
    """Default ``as_of`` of a catalog run: the latest issue time in the feed."""
    return updates.agg(F.max("issued_at")).first()[0]


def upsert_catalog_into(spark: SparkSession, tables_dir: str, out_path: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Apply the feed and write the new products snapshot to ``out_path``
    (never over the input). Returns the written snapshot and the skipped
    updates with their ``update_id``."""
    t = _tables(spark, tables_dir)
    as_of = as_of if as_of is not None else _feed_time(t.catalog_updates)
    write_snapshot(C.upsert_catalog(t.products, t.catalog_updates, as_of), out_path)
    snapshot = spark.read.schema(t.products.schema).parquet(out_path)
    return snapshot, C.skipped_updates(t.catalog_updates)


def upsert_catalog(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    snapshot, _ = upsert_catalog_into(spark, tables_dir, f"{run_folder(spark, 'catalog')}/products", as_of)
    return snapshot.select(*C.PRODUCT_COLUMNS)


def insert_missing_products(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _tables(spark, tables_dir)
    as_of = as_of if as_of is not None else _feed_time(t.catalog_updates)
    return C.insert_missing_products(t.products, t.catalog_updates, as_of)


def backfill_skus(spark: SparkSession, tables_dir: str, patches: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """SKU backfill with an optional short list of (slug, sku, name_ar) patches."""
    t = _tables(spark, tables_dir)
    p = None
    if patches:
        p = spark.createDataFrame(patches, "slug string, sku string, name_ar string")
    return C.backfill_skus(t.products, p)


def replay_catalog_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return C.replay_catalog_feed(t.products, t.catalog_updates)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.check_constraints({n: t[n] for n in U.CHECKED_TABLES})


def rebuild_customers_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.rebuild_customers_from_orders(t.customers, t.shop_orders)


def request_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.request_replay_report({"event": t.event_requests, "order": t.order_requests})


def price_change_effects(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """What each product sold before and after every price change of the catalog feed."""
    pin_session(spark)
    t = Tables(spark, tables_dir)
    return C.price_change_effects(t.products, t.catalog_updates, t.shop_orders, t.order_items, days)
