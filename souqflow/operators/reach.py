"""Distinct sessions and addresses of any range of days, from one stored summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size of a sketch as a power of two: 16 KB, with a standard error of 0.8 %.
SKETCH_SIZE = 14
SUMMARY = "day date, events long, sessions binary, addresses binary"


def summarize_days(events: DataFrame) -> DataFrame:
    """One row per UTC day of ``occurred_at``: the number of valid events, and sketches of their
    sessions and addresses. Sketches can be merged without counting anyone twice."""
    return events.where("valid_for_metrics").groupBy(F.to_date("occurred_at").alias("day")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("session_id", SKETCH_SIZE).alias("sessions"),
        F.hll_sketch_agg("ip_address", SKETCH_SIZE).alias("addresses"))


def _merge(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("events").alias("events"), F.hll_union_agg("sessions").alias("sessions"),
                                   F.hll_union_agg("addresses").alias("addresses"))


def add_to_summaries(events: DataFrame, path: str, batch_id: str) -> None:
    """Add events that newly arrived, late ones too, to the summaries of the days they occurred on.

    A batch has a folder of its own, so running it again changes nothing.
    """
    summarize_days(events).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per day, with everything that arrived for it."""
    return _merge(spark.read.schema(SUMMARY).parquet(path), "day")


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Events, sessions and addresses from ``first`` to ``last``, both included: one row, read from summaries only."""
    within = _merge(summaries.where(F.col("day").between(F.lit(first), F.lit(last))))
    return within.select(F.coalesce("events", F.lit(0)).alias("events"), *_estimates())


def audience_reach(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with events and each period of days that ends with it: events, sessions and addresses.

    Each summary is handed to the days whose periods it lies in, at most as many as the longest period has.
    """
    days = F.broadcast(summaries.select("day"))  # one short row per day
    lengths = F.explode(F.array(*map(F.lit, periods)))
    handed = summaries.withColumn("period", lengths).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("period") - 1)))
    handed = handed.withColumn("day", F.date_add("day", F.col("ahead"))).join(days, "day")
    return _merge(handed, "day", "period").select("day", "period", "events", *_estimates())


def _estimates():
    return [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("long").alias(c) for c in ("sessions", "addresses")]
