"""Products that sell together, and how much of each will be ordered next."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 14
HISTORY = 84  # days that a forecast looks back on
# Candidate models: how much weight a day keeps per day of age, and how far weekdays may differ (0 to 1).
FADING = (1.0, 0.98, 0.95, 0.9)
WEEKDAYS = (0.0, 0.5)


def products_bought_together(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every two products with a common order: in how many they meet, and how much more often than chance.

    An order's products are gathered once, at most the whole catalog, and pairs are counted before they
    are shuffled, so a product that most orders hold costs one row per task and partner.
    """
    lines = order_items.select("order_id", "product_id").join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    singles = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    after = baskets.where(F.size("basket") > 1).select("basket", F.posexplode("basket").alias("at", "product_a"))
    pairs = after.select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("together"))
    total = baskets.agg(F.count("*").alias("n"))
    counted = (pairs.join(singles.toDF("product_a", "orders_a"), "product_a").join(singles.toDF("product_b", "orders_b"), "product_b")
               .crossJoin(F.broadcast(total)))  # one row
    return counted.select(
        "product_a", "product_b", "together", "orders_a", "orders_b", (F.col("together") / F.col("orders_a")).alias("share_a"),
        (F.col("together") / F.col("orders_b")).alias("share_b"),
        (F.col("together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def daily_demand(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units of each product ordered per UTC day: ``product_id, day, units``."""
    dated = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"))
    return order_items.select("order_id", "product_id", "quantity").join(dated, "order_id").groupBy("product_id", "day").agg(
        F.sum("quantity").cast("long").alias("units"))


def forecast_demand(products: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units of each active product per day: the last two weeks beside their forecast, and the next two.

    The past days are forecast from orders before them only, so their error tells what to expect. Every
    product is a short daily series, zero-filled, and takes the model that would have forecast its
    earlier fortnights best.
    """
    last = orders.agg(F.max(F.to_date("created_at"))).first()[0]
    schema = "product_id string, day date, demand long, forecast double"
    if last is None:
        return orders.sparkSession.createDataFrame([], schema)
    first = last - dt.timedelta(HISTORY + HORIZON - 1)
    opened = orders.agg(F.min(F.to_date("created_at"))).first()[0]
    sold = daily_demand(orders, order_items).where(F.col("day") >= F.lit(first))
    series = products.where("active").select(F.col("id").alias("product_id")).join(sold, "product_id", "left")
    known = min(HISTORY + HORIZON, (last - opened).days + 1)

    def one_product(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        units = np.zeros(HISTORY + HORIZON)
        rows = rows[rows["units"].notna()]
        np.add.at(units, [(day - first).days for day in rows["day"]], rows["units"].to_numpy(float))
        units = units[-known:]
        forecast = np.r_[forecast_series(units[:-HORIZON]), forecast_series(units)]
        days = [last + dt.timedelta(i) for i in range(1 - HORIZON, HORIZON + 1)]
        past = np.r_[np.zeros(HORIZON), units][-HORIZON:]
        return pd.DataFrame({"product_id": key[0], "day": days,
                             "demand": pd.array([*past.astype(int), *[None] * HORIZON], "Int64"), "forecast": forecast})

    return series.groupBy("product_id").applyInPandas(one_product, schema)


def forecast_series(units: np.ndarray) -> np.ndarray:
    """The next ``HORIZON`` days of a daily series, none below 0.

    Models are compared on up to three earlier fortnights, each forecast from the days before it. The flat
    mean of four weeks is kept unless another one is clearly better.
    """
    models = [(fading, weekdays) for fading in FADING for weekdays in WEEKDAYS]
    errors = np.zeros(len(models))
    for end in range(len(units) - HORIZON, max(27, len(units) - 4 * HORIZON), -HORIZON):
        errors += [((_model(units[:end], *m) - units[end:end + HORIZON]) ** 2).sum() for m in models]
    best = int(errors.argmin())
    return _model(units, *models[best if errors[best] < 0.95 * errors[0] else 0])


def _model(units: np.ndarray, fading: float, weekdays: float) -> np.ndarray:
    if not len(units):
        return np.zeros(HORIZON)
    recent = units[-28:] if fading == 1 else units
    age = np.arange(len(recent))[::-1]
    level = np.average(recent, weights=fading ** age)
    share = np.ones(7)
    if weekdays and level and len(recent) >= 28:
        of_day = [recent[age % 7 == (6 - d) % 7].mean() for d in range(7)]  # the days after the last one
        share += weekdays * (np.array(of_day) / max(np.mean(of_day), 1e-9) - 1)
    return np.maximum(0, level * np.tile(share, -(-HORIZON // 7))[:HORIZON])
