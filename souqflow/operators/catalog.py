"""Catalog upkeep: apply the product feed, add missing products, backfill SKUs.

Products are a mutable dimension keyed by slug. Each job returns a new
snapshot (Parquet has no row-level updates), computed as a join of the old
snapshot with one winning update per slug. Slugs compare exactly as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import stable_uuid
from .joins import as_of_join

PRODUCT_COLUMNS = ["id", "slug", "sku", "name_ar", "name_en", "price_1", "price_2", "price_3", "active",
                   "created_at", "updated_at"]
# Update fields the products table forbids to be null.
REQUIRED_UPDATE_FIELDS = ("sku", "name_ar", "price_1", "price_2", "price_3")


def _ts(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def _usable(updates: DataFrame) -> Column:
    ok = F.lit(True)
    for c in REQUIRED_UPDATE_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return ok


def skipped_updates(updates: DataFrame) -> DataFrame:
    """Updates that cannot be applied, with the first null required field."""
    reason = F.lit(None).cast("string")
    for c in reversed(REQUIRED_UPDATE_FIELDS):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return updates.filter(~_usable(updates)).select("update_id", "slug", reason.alias("reason"))


def winning_updates(updates: DataFrame) -> DataFrame:
    """One usable update per slug: latest ``issued_at``, then highest ``update_id``.

    ``max_by`` is a partial aggregate, so a slug updated very often is
    reduced on each partition before the shuffle.
    """
    row = F.struct("update_id", "sku", "name_ar", "name_en", "price_1", "price_2", "price_3", "issued_at")
    return (updates.filter(_usable(updates)).groupBy("slug")
            .agg(F.max_by(row, F.struct("issued_at", "update_id")).alias("w"))
            .select("slug", "w.*"))


def _new_product(w: DataFrame, created: Column) -> list[Column]:
    return [stable_uuid(F.lit("product"), F.col("slug")).alias("id"), F.col("slug"), F.col("sku"),
            F.col("name_ar"), F.col("name_en"), F.col("price_1"), F.col("price_2"), F.col("price_3"),
            F.lit(True).alias("active"), created.alias("created_at"), created.alias("updated_at")]


def upsert_catalog(products: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Products with the feed applied by slug.

    A winning update of an existing slug overwrites SKU, names (a null
    English name included) and prices and re-activates the product, keeping
    its id and timestamps. A new slug becomes a product created ``as_of``.
    Products without an update are unchanged.
    """
    w = winning_updates(updates).select("slug", *[F.col(c).alias(f"u_{c}") for c in
                                                  ("sku", "name_ar", "name_en", "price_1", "price_2", "price_3")],
                                        F.lit(True).alias("_upd"))
    j = products.join(w, "slug", "full")
    upd = F.coalesce(F.col("_upd"), F.lit(False))
    is_new = F.col("id").isNull()
    t = _ts(as_of)

    def take(c: str) -> Column:
        return F.when(upd, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c)

    return j.select(
        F.when(is_new, stable_uuid(F.lit("product"), F.col("slug"))).otherwise(F.col("id")).alias("id"),
        "slug", take("sku"), take("name_ar"), take("name_en"), take("price_1"), take("price_2"), take("price_3"),
        F.when(upd, F.lit(True)).otherwise(F.col("active")).alias("active"),
        F.when(is_new, t).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_new, t).otherwise(F.col("updated_at")).alias("updated_at"))


def insert_missing_products(products: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Every product unchanged, plus the winning update of each absent slug."""
    w = winning_updates(updates).join(products.select("slug"), "slug", "left_anti")
    return products.select(*PRODUCT_COLUMNS).unionByName(w.select(*_new_product(w, _ts(as_of))))


def backfill_skus(products: DataFrame, patches: DataFrame | None = None) -> DataFrame:
    """Apply (slug, sku, name_ar) patches, then give null SKUs the slug;
    ``duplicate_sku`` flags SKUs shared by several products."""
    p = products
    if patches is not None:
        pt = patches.select("slug", F.col("sku").alias("_p_sku"), F.col("name_ar").alias("_p_name"),
                            F.lit(True).alias("_patched")).dropDuplicates(["slug"])
        p = p.join(pt, "slug", "left")
        hit = F.coalesce(F.col("_patched"), F.lit(False))
        p = p.withColumn("sku", F.when(hit, F.col("_p_sku")).otherwise(F.col("sku"))) \
            .withColumn("name_ar", F.when(hit, F.col("_p_name")).otherwise(F.col("name_ar")))
    p = p.withColumn("sku", F.coalesce(F.col("sku"), F.col("slug")))
    shared = p.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    return p.join(shared, "sku").select("id", "slug", "sku", "name_ar", (F.col("_n") > 1).alias("duplicate_sku"))


def replay_catalog_feed(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The feed applied one UTC day of ``issued_at`` at a time, in day order,
    each day stamped with its end (next midnight UTC).

    Computed in one pass rather than a loop over days: the last day's winner
    of a slug is its overall winner, a new slug is created at the end of the
    day of its first usable update, and ``days_changed`` counts the days with
    a usable update.
    """
    usable = updates.filter(_usable(updates))
    day_end = F.to_timestamp(F.date_add(F.to_date("issued_at"), 1))
    per_slug = usable.groupBy("slug").agg(F.min(day_end).alias("_first_end"),
                                          F.count_distinct(F.to_date("issued_at")).alias("days_changed"))
    snap = upsert_catalog(products, updates, F.lit(None))
    j = snap.join(per_slug, "slug", "left")
    existed = products.select("slug", F.lit(True).alias("_existed"))
    j = j.join(existed, "slug", "left")
    new = F.col("_existed").isNull()
    return j.select("slug", "sku", "price_1", "price_2", "price_3", "active",
                    F.when(new, F.col("_first_end")).otherwise(F.col("created_at")).alias("created_at"),
                    F.coalesce(F.col("days_changed"), F.lit(0)).cast("long").alias("days_changed"))


def price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Each usable update that changes a price of a stored product, when the feed is applied one by one:
    ``update_id, product_id, changed_at, old_prices, new_prices``."""
    prices = F.array("price_1", "price_2", "price_3")
    in_order = Window.partitionBy("slug").orderBy("issued_at", "update_id")
    known = products.select("slug", F.col("id").alias("product_id"), prices.alias("stored"))
    fed = updates.where(_usable(updates)).select("slug", "update_id", "issued_at", prices.alias("new_prices")).join(known, "slug")
    fed = fed.withColumn("old_prices", F.coalesce(F.lag("new_prices").over(in_order), "stored"))
    return fed.where("old_prices <> new_prices").select("update_id", "product_id", F.col("issued_at").alias("changed_at"),
                                                        "old_prices", "new_prices")


def price_change_effects(products: DataFrame, updates: DataFrame, orders: DataFrame, order_items: DataFrame,
                         days: int = 14) -> DataFrame:
    """Units and revenue of each product before and after every change of its prices.

    The time before begins at the product's previous change, the time after ends at its next one; both
    last at most ``days`` and lie within the days that have orders. Each order line looks up the change
    before it, which knows the one after it, so lines and changes are never paired.
    """
    span = orders.agg(F.date_trunc("day", F.min("created_at")).alias("opened"),
                      (F.date_trunc("day", F.max("created_at")) + F.expr("interval 1 day")).alias("closed"))
    order = Window.partitionBy("product_id").orderBy("changed_at", "update_id")
    most = F.expr(f"interval {24 * days} hours")
    at, begins, ends = F.col("changed_at"), F.lag("changed_at").over(order), F.lead("changed_at").over(order)
    within = lambda time: F.least(F.greatest(time, F.col("opened")), F.col("closed"))
    changes = price_changes(products, updates).crossJoin(F.broadcast(span)).select(  # one row
        "*", within(F.greatest(at - most, begins)).alias("begins"), within(F.least(at + most, ends)).alias("ends"),
        within(at).alias("turns")).withColumns({"next_id": F.lead("update_id").over(order), "next_begins": F.lead("begins").over(order)})
    first = changes.groupBy("product_id").agg(F.min_by(F.struct("update_id", "begins"), F.struct("changed_at", "update_id")).alias("f"))
    history = changes.select("product_id", "changed_at", "update_id", "ends", "next_id", "next_begins").union(first.select(
        "product_id", F.lit("1900-01-01").cast("timestamp"), F.lit(None).cast("long"), F.lit(None).cast("timestamp"), "f.update_id", "f.begins"))
    # Of changes at the same time only the last has a time after it.
    history = history.groupBy("product_id", "changed_at").agg(F.max_by(F.struct("update_id", "ends", "next_id", "next_begins"),
                                                                      F.coalesce("update_id", F.lit(0))).alias("c")).select("product_id", "changed_at", "c.*")
    lines = order_items.select("order_id", "product_id", "quantity", "total_price").join(
        orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("at")), "order_id")
    dated = as_of_join(lines, history, "product_id", "at", "product_id", "changed_at", "last", "day").where("last is not null")
    sold = dated.select("quantity", "total_price", F.explode(F.array(
        F.struct(F.when(F.col("at") < F.col("last.ends"), F.col("last.update_id")).alias("update_id"), F.lit(True).alias("after")),
        F.struct(F.when(F.col("at") >= F.col("last.next_begins"), F.col("last.next_id")).alias("update_id"), F.lit(False).alias("after"))
    )).alias("side")).where("side.update_id is not null").groupBy("side.update_id").agg(*[
        F.sum(F.when(F.col("side.after") == after, F.col(c))).alias(f"{n}_{when}")
        for c, n in (("quantity", "units"), ("total_price", "revenue")) for when, after in (("before", False), ("after", True))])
    hours = lambda a, b: ((F.unix_micros(b) - F.unix_micros(a)) / 3.6e9)
    return changes.join(sold, "update_id", "left").select(
        "update_id", "product_id", "changed_at", "old_prices", "new_prices", hours(F.col("begins"), F.col("turns")).alias("hours_before"),
        hours(F.col("turns"), F.col("ends")).alias("hours_after"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units_before", "units_after", "revenue_before", "revenue_after")])
