"""Approximate traffic and basket statistics for cheap dashboards over long ranges.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries. Both merge partial sketches per partition, so memory per task stays
fixed however large a day or a status grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ips import client_ip

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_sessions(events: DataFrame) -> DataFrame:
    """Per UTC day with valid events: estimated distinct sessions, exact events."""
    return (events.filter(F.col("valid_for_metrics"))
            .groupBy(F.to_date("occurred_at").alias("day"))
            .agg(F.approx_count_distinct("session_id", DISTINCT_RSD).alias("sessions"),
                 F.count(F.lit(1)).alias("events")))


def approx_daily_addresses(event_requests: DataFrame) -> DataFrame:
    """Per UTC day of arrival: estimated distinct resolved client addresses and
    the exact number of distinct requests. Repeated deliveries of a request are
    identical rows, so they change neither count.

    The two counts are separate aggregations joined on the day: combined in
    one aggregation, the exact distinct count would group by request id and
    give every request its own copy of the address sketch.
    """
    ip = client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host"))
    d = event_requests.select(F.to_date("received_at").alias("day"), "request_id", ip.alias("client_ip"))
    addresses = d.groupBy("day").agg(F.approx_count_distinct("client_ip", DISTINCT_RSD).alias("addresses"))
    requests = d.select("day", "request_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    return addresses.join(requests, "day").select("day", "addresses", "requests")


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Per status: exact order count and approximate p50, p90, p99 totals.
    Each returned value is the total of an actual order of that status."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("status", "orders", *[F.col("_q")[i].cast("long").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


def top_clicked_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most clicked product slugs among valid ``click`` events.

    One pass: a hash aggregate with map-side combining counts slugs per
    partition and merges the partial counts, then a distributed top-k keeps
    ``k`` rows. The counts it reports are exact, which is within any error bound.
    """
    counts = (events.filter(F.col("valid_for_metrics") & (F.col("event_name") == "click")
                            & F.col("product_slug").isNotNull())
              .groupBy("product_slug").agg(F.count(F.lit(1)).alias("clicks")))
    return counts.orderBy(F.desc("clicks"), F.asc("product_slug")).limit(k)
