"""What browser sessions did in order, what they bought, and which advertising brought them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.ips import strip
from .joins import salted_lookup_join

# Steps of the funnel; an accepted order is the fifth.
STEPS = ("page_view", "product_view", "click", "checkout_open")
ORDER = len(STEPS) + 1


def _go_on(reached: Column, moment: Column) -> Column:
    return F.when(moment["step"] == reached["step"] + 1, moment).otherwise(reached)


def session_funnel(events: DataFrame, orders: DataFrame) -> DataFrame:
    """How far each session got in order: ``session_id, step, step_at, orders, revenue``.

    Step 1 is reached at the earliest ``page_view``, each later one at the earliest event of its name (or order)
    at or after the step before it. ``events`` has ``session_id, event_name, occurred_at`` and ``orders`` has
    ``session_id, received_at, total``; orders without a session are left out.

    A session's hours are walked apart, from every step it may enter them with, and then strung
    together. So a task holds the different moments of one hour of a session, however busy it is.
    """
    step = F.lit(None).cast("int")
    for number, name in enumerate(STEPS, 1):
        step = F.when(F.col("event_name") == name, F.lit(number)).otherwise(step)
    moments = events.select("session_id", F.col("occurred_at").alias("at"), step.alias("step"),
                            F.lit(None).cast("long").alias("total")).unionByName(
        orders.where("session_id is not null").select("session_id", F.col("received_at").alias("at"),
                                                      F.lit(ORDER).alias("step"), F.col("total").cast("long").alias("total")))
    hours = moments.groupBy("session_id", F.date_trunc("hour", "at").alias("hour")).agg(
        F.array_sort(F.collect_set(F.when(F.col("step").isNotNull(), F.struct("at", "step")))).alias("moments"),
        F.count_if(F.col("step") == ORDER).alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"))
    moment = "struct<at: timestamp, step: int>"
    start = [F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(s).alias("step")).cast(moment) for s in range(ORDER)]
    walked = hours.withColumn("ends", F.array(*[F.aggregate("moments", s, _go_on) for s in start]))
    sessions = walked.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("hour", "ends"))).alias("hours"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))

    def string_together(reached: Column, hour: Column) -> Column:
        end = F.get(hour["ends"], reached["step"])
        return F.when(end["step"] > reached["step"], end).otherwise(reached)

    last = sessions.withColumn("last", F.aggregate("hours", start[0], string_together))
    return last.select("session_id", "last.step", F.col("last.at").alias("step_at"), "orders", "revenue")


def sessions_by_step(funnel: DataFrame) -> DataFrame:
    """How many sessions reached each step: ``step, name, sessions``."""
    counts = funnel.agg(*[F.count_if(F.col("step") >= s).alias(f"s{s}") for s in range(1, ORDER + 1)])
    names = [*STEPS, "order"]
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(s).alias("step"), F.lit(names[s - 1]).alias("name"), F.col(f"s{s}").alias("sessions")) for s in range(1, ORDER + 1)])))


def session_sources(events: DataFrame) -> DataFrame:
    """The campaign source of each session that has one: ``session_id, source``.

    It is ``utm_source`` in the properties of the earliest event where that is a text, without outer
    white space and in lower case.
    """
    named = events.select("session_id", "occurred_at", "request_id",
                          F.lower(strip(J.as_string(J.at(J.parse("properties"), "$.utm_source")))).alias("source"))
    return named.where("source <> ''").groupBy("session_id").agg(
        F.min_by("source", F.struct("occurred_at", "request_id")).alias("source"))


def revenue_by_source(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, buyers, orders and revenue per campaign source, one row each and one for none.

    Every order counts once: one without a session, or whose session has no source, counts under null.
    """
    sessions = session_funnel(events, orders).join(session_sources(events), "session_id", "left")
    rows = sessions.select("source", F.lit(1).alias("session"), (F.col("orders") > 0).cast("int").alias("buyer"), "orders",
                           "revenue").unionByName(orders.where("session_id is null").select(
        F.lit(None).cast("string").alias("source"), F.lit(0).alias("session"), F.lit(0).alias("buyer"),
        F.lit(1).cast("long").alias("orders"), F.col("total").cast("long").alias("revenue")))
    out = rows.groupBy("source").agg(*[F.sum(c).cast("long").alias(n) for c, n in (
        ("session", "sessions"), ("buyer", "buyers"), ("orders", "orders"), ("revenue", "revenue"))])
    return out.withColumn("buyer_share", F.coalesce(F.try_divide("buyers", "sessions"), F.lit(0.0)))


def checkout_moments(events: DataFrame, orders: DataFrame) -> DataFrame:
    """What tells whether a session left its checkout: ``session_id, at, request_id, kind, product_slug``.

    ``kind`` is ``open`` for an opened checkout, ``view`` for another event with a product, and ``order``.
    Repeated rows do no harm to :func:`abandoned_checkouts`.
    """
    kind = F.when(F.col("event_name") == "checkout_open", "open").when(F.col("product_slug").isNotNull(), "view")
    seen = events.select("session_id", F.col("occurred_at").alias("at"), "request_id", kind.alias("kind"), "product_slug")
    return seen.where("kind is not null").unionByName(orders.where("session_id is not null").select(
        "session_id", F.col("received_at").alias("at"), "request_id", F.lit("order").alias("kind"),
        F.lit(None).cast("string").alias("product_slug")))


def abandoned_checkouts(moments: DataFrame, now: Column, minutes: int = 60) -> DataFrame:
    """Sessions whose last opened checkout is ``minutes`` old at ``now`` and brought no order since:
    ``session_id, opened_at, product_slug``, with the product seen last until then.

    It depends on the moments alone, not on their order, so late ones correct the list.
    """
    last = moments.groupBy("session_id").agg(F.max(F.when(F.col("kind") == "open", F.col("at"))).alias("opened_at"),
                                             F.max(F.when(F.col("kind") == "order", F.col("at"))).alias("ordered_at"))
    left = last.where((F.col("ordered_at").isNull() | (F.col("ordered_at") < F.col("opened_at")))
                      & (F.timestamp_add("MINUTE", F.lit(minutes), "opened_at") <= now)).select(
        F.col("session_id").alias("session"), "opened_at")
    seen = salted_lookup_join(moments.where("product_slug is not null"), left, "session_id", "session", "request_id", "inner")
    product = seen.where("at <= opened_at").groupBy("session").agg(
        F.max_by("product_slug", F.struct("at", "request_id")).alias("product_slug"))
    return left.join(product, "session", "left").withColumnRenamed("session", "session_id")
