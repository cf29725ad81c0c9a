"""Structured Streaming versions of the ingest and logging jobs.

Every job reads its source with an explicit schema, keeps its progress in a
checkpoint folder, and writes each micro-batch so that replaying it after a
failure rewrites exactly the same files: outputs are partitioned by the
micro-batch id and written with dynamic partition overwrite. Tables that
change over time (verdicts, daily counts) are stored merge-on-read: each
micro-batch adds the new values of the keys it touched, and readers take the
newest value per key.

No job sets a watermark: the shop keeps events however late they arrive.

Spark runs a micro-batch in a session without adaptive execution, where each
join keeps its full number of tasks however few rows arrive. So order intake
writes the micro-batch once and goes on in the session that started the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import events as ev
from ..operators import exports as X
from ..operators import orders as O
from ..operators import risk, sessions
from ..plans.intake import IntakeStore, run_batch
from ..plans.traffic import EVENT_TABLE_SCHEMA
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from ..sources.schemas import struct_type
from ..sources.tables import distinct_requests
from ..functions.ips import client_ip

BATCH_COL = "batch"


def batch_label(batch_id: int) -> str:
    """Zero-padded micro-batch id, so labels sort in batch order."""
    return f"{batch_id:012d}"


def read_stream(spark: SparkSession, table: str, path: str, files_per_batch: int = 1) -> DataFrame:
    """A table's files as a stream in arrival order, with the declared schema."""
    return (spark.readStream.schema(struct_type(table)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write one micro-batch under its own ``batch=`` partition, replacing
    whatever an earlier attempt of the same micro-batch wrote."""
    out = df.withColumn(BATCH_COL, F.lit(batch_label(batch_id)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH_COL).format(fmt).save(path))


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# -- clickstream ingest ----------------------------------------------------

def stream_events(requests: DataFrame, verdicts: DataFrame | None, events_path: str, quarantine_path: str,
                  checkpoint: str, policy: Policy = DEFAULT_POLICY, available_now: bool = True) -> StreamingQuery:
    """Classify a stream of raw clickstream requests into the event table.

    A request id seen in any earlier micro-batch is dropped by streaming
    de-duplication (its state lives in the checkpoint), so a copy delivered
    later is stored once. Each micro-batch is screened against the static
    verdict table, and its events are written partitioned by UTC event date.
    """
    cols = [f.name for f in EVENT_TABLE_SCHEMA.fields]

    def batch(df: DataFrame, batch_id: int) -> None:
        events, quarantine = ev.screen_event_requests(df, verdicts, policy, keep=materialize)
        write_batch(events.select(*cols), events_path, batch_id, ["event_date"])
        write_batch(quarantine, quarantine_path, batch_id)

    return _start(requests.dropDuplicates(["request_id"]), batch, checkpoint, available_now, "event-ingest")


def read_stream_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).select(*[f.name for f in EVENT_TABLE_SCHEMA.fields])


# -- IP verdicts -------------------------------------------------------------

def stream_ip_verdicts(lookups: DataFrame, path: str, checkpoint: str, policy: Policy = DEFAULT_POLICY,
                       available_now: bool = True) -> StreamingQuery:
    """Keep one verdict per address current as lookups arrive in any order.

    A streaming aggregation keeps each address's latest lookup as state and
    emits, per micro-batch, the addresses it touched; their verdicts are
    evaluated and added as that micro-batch's part of the table.
    """
    rank_key = F.struct((-F.unix_micros("looked_up_at")).alias("t"), "status", "primary_json", "secondary_json")
    row = F.struct("looked_up_at", "status", "primary_json", "secondary_json")
    latest = lookups.groupBy("ip").agg(F.min_by(row, rank_key).alias("r")).select("ip", "r.*")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(risk.evaluate_lookups(df, policy), path, batch_id)

    stream = latest.writeStream.outputMode("update")
    w = stream.foreachBatch(batch).option("checkpointLocation", checkpoint).queryName("ip-verdicts")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_latest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest row per key of a merge-on-read table."""
    t = spark.read.parquet(path)
    newest = t.groupBy(key).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return t.join(newest, [key, BATCH_COL]).drop(BATCH_COL)


# -- daily traffic -----------------------------------------------------------

DAILY_TRAFFIC_COLUMNS = ["day", "events", "page_views", "product_views", "valid_clicks", "checkout_opens",
                         "rejected"]


def daily_traffic_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of occurrence: all events, the four valid funnel counts
    and rejected events. Works on a batch or a stream."""
    valid = F.col("valid_for_metrics")
    name = F.col("event_name")
    return events.groupBy(F.to_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(valid & (name == "page_view")).alias("page_views"),
        F.count_if(valid & (name == "product_view")).alias("product_views"),
        F.count_if(valid & (name == "click")).alias("valid_clicks"),
        F.count_if(valid & (name == "checkout_open")).alias("checkout_opens"),
        F.count_if(~valid).alias("rejected"))


def stream_daily_traffic(events: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running daily counts over a stream of classified events, no watermark:
    an event arriving days late still updates the day it occurred on. Each
    micro-batch adds the new totals of the days it touched."""
    counts = daily_traffic_counts(events)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    w = (counts.writeStream.outputMode("update").foreachBatch(batch)
         .option("checkpointLocation", checkpoint).queryName("daily-traffic"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# -- delivery logs -----------------------------------------------------------

def stream_delivery_logs(receipts: DataFrame, outbox: DataFrame, sheet: DataFrame, accepted: DataFrame,
                         pixel_path: str, webhook_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append pixel and webhook log rows as delivery receipts stream in.

    The outbox, sheet rows and accepted requests are static; receipts of
    unknown orders find no partner and are dropped.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(X.pixel_log(outbox, df), pixel_path, batch_id)
        write_batch(X.webhook_log(sheet, accepted, df), webhook_path, batch_id)

    return _start(receipts, batch, checkpoint, available_now, "delivery-logs")


# -- order intake ------------------------------------------------------------

def stream_orders(requests: DataFrame, store: IntakeStore, products: DataFrame, verdicts: DataFrame | None,
                  exports_root: str, checkpoint: str, policy: Policy = DEFAULT_POLICY, as_of=None,
                  available_now: bool = True) -> StreamingQuery:
    """Order intake per micro-batch, then that batch's sheet rows and outbox.

    Day counters and customer totals come from the tables earlier batches
    wrote to the store, so numbering continues across batches. A request id
    seen in an earlier micro-batch is dropped by streaming de-duplication,
    and the store never orders a request twice either. The store
    skips a micro-batch it already completed; its exports are rewritten
    in place either way.
    """
    spark = requests.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        df = materialize(df, spark)  # read by the intake and by the exports
        run_batch(store, df, label, products, verdicts, policy)
        orders = spark.read.schema(struct_type("shop_orders")).parquet(store.path("orders", label))
        lines = spark.read.schema(struct_type("order_items")).parquet(store.path("lines", label))
        outcomes = spark.read.parquet(store.path("outcomes", label))
        write_batch(X.sheet_rows(orders, lines, store.base.products), f"{exports_root}/sheet", batch_id)
        reqs = distinct_requests(df).withColumn(
            "client_ip", client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host")))
        contents = X.order_contents(orders, lines, store.base.products)
        purchases = materialize(X.purchases(outcomes, orders, contents, X.hash_identities(orders), reqs))
        write_batch(X.conversion_outbox(purchases, policy, as_of), f"{exports_root}/outbox", batch_id,
                    ["platform"], fmt="json")

    return _start(requests.dropDuplicates(["request_id"]), batch, checkpoint, available_now, "order-intake")


# -- abandoned checkouts -----------------------------------------------------

def stream_checkouts(event_requests: DataFrame, order_requests: DataFrame, checkout_sessions: DataFrame, products: DataFrame,
                     verdicts: DataFrame | None, path: str, checkpoint: str, policy: Policy = DEFAULT_POLICY,
                     available_now: bool = True) -> StreamingQuery:
    """Note what browser sessions do at the checkout while events and orders stream in.

    Both streams run in one query, so one checkpoint covers them. A micro-batch only adds its own moments and
    the latest arrival it saw; ``read_abandoned_checkouts`` makes the list from them at any time.
    Requests delivered twice need no state, as a moment counts once however often it is noted.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        df = materialize(df)
        raw_events, raw_orders = (df.where(F.col("log") == log).drop("log") for log in ("events", "orders"))
        events, _ = ev.screen_event_requests(raw_events, verdicts, policy, keep=materialize)
        accepted = O.prepare_orders(raw_orders, products, verdicts, policy, keep=materialize).requests.where("_outcome_error is null")
        moments = sessions.checkout_moments(events.where("valid_for_metrics"), accepted.join(checkout_sessions, "request_id"))
        arrival = raw_events.agg(F.max("received_at").alias("at")).where("at is not null").withColumn("kind", F.lit("arrival"))
        write_batch(moments.unionByName(arrival, allowMissingColumns=True), path, batch_id)

    both = event_requests.withColumn("log", F.lit("events")).unionByName(order_requests.withColumn("log", F.lit("orders")))
    return _start(both, batch, checkpoint, available_now, "checkouts")


def read_abandoned_checkouts(spark: SparkSession, path: str, minutes: int = 60) -> DataFrame:
    """Sessions to remind of their checkout, as of the latest event that has arrived."""
    noted = spark.read.parquet(path)
    arrival = F.col("kind") == "arrival"
    now = noted.where(arrival).agg(F.max("at")).scalar()
    return sessions.abandoned_checkouts(noted.where(~arrival), now, minutes)


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every micro-batch part of an append-only output, without the batch column."""
    return spark.read.format(fmt).load(path).drop(BATCH_COL)
