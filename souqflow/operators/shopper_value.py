"""What each customer is likely to spend next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 28
HISTORY = 84  # days of orders that a forecast looks back on


def forecast_spending(orders: DataFrame) -> DataFrame:
    """Each phone's spending in the last four weeks beside its forecast, and the forecast of the next four:
    ``phone, from_day, actual, forecast``.

    A straight line turns how often a phone ordered lately into what it spends next. It is fitted on the period
    before the forecast one, so a forecast never sees the days it is for. Phones that ordered before a period
    get a row for it. Where history is too short for a line, a phone is taken to go on as before.
    """
    days = orders.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    if days[1] is None:
        return orders.sparkSession.createDataFrame([], "phone string, from_day date, actual long, forecast double")
    starts = [days[1] + dt.timedelta(1 - n * PERIOD) for n in (2, 1, 0)]
    known = [min(HISTORY, (s - days[0]).days) for s in starts]
    periods = F.array(*[F.struct(F.lit(s).alias("from_day"), F.lit(max(k, 1)).alias("known")) for s, k in zip(starts, known)])
    age = F.date_diff("from_day", "day")  # above 0 for orders before the period
    recent = (age > 0) & (age <= HISTORY)
    phones = orders.select("phone", "total", F.to_date("created_at").alias("day"), F.inline(periods)).groupBy(
        "phone", "from_day", "known").agg(
        F.max(age > 0).alias("old"), F.count_if(recent).alias("orders"),
        F.coalesce(F.sum(F.when(recent, F.col("total"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(age.between(1 - PERIOD, 0), F.col("total"))), F.lit(0)).cast("long").alias("actual")).where("old")
    phones = phones.withColumn("rate", F.col("orders") * PERIOD / F.col("known"))
    lines = phones.groupBy(F.date_add("from_day", PERIOD).alias("from_day")).agg(
        F.regr_slope("actual", "rate").alias("slope"), F.regr_intercept("actual", "rate").alias("level"))
    as_before = F.col("before") * PERIOD / F.col("known")
    line = F.col("level") + F.col("slope") * F.col("rate")
    return phones.where(F.col("from_day") > F.lit(starts[0])).join(F.broadcast(lines), "from_day", "left").select(  # three lines
        "phone", "from_day", F.when(F.col("from_day") == F.lit(starts[1]), F.col("actual")).alias("actual"),
        F.greatest(F.lit(0.0), F.coalesce(line, as_before)).alias("forecast"))
