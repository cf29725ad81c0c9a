"""Traffic-quality jobs: IP verdicts, clickstream decoding and event ingest.

Each job takes a session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.ips import client_ip, is_ip
from ..operators import events as ev
from ..operators import risk
from ..policy import DEFAULT_POLICY, Policy
from ..session import pin_session, materialize, run_folder
from ..sources.schemas import struct_type
from ..sources.sinks import append_new
from ..sources.tables import Tables, distinct_requests


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    pin_session(spark)
    return Tables(spark, tables_dir)


def primary_ip_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.primary_ip_signals(_tables(spark, tables_dir).ip_lookups)


def primary_ip_verdicts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return risk.primary_ip_verdicts(_tables(spark, tables_dir).ip_lookups, policy)


def secondary_ip_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.secondary_ip_signals(_tables(spark, tables_dir).ip_lookups)


def merge_ip_verdicts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return risk.merge_ip_verdicts(_tables(spark, tables_dir).ip_lookups, policy)


def build_ip_verdicts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return risk.build_ip_verdicts(_tables(spark, tables_dir).ip_lookups, policy)


def with_client_ip(requests: DataFrame) -> DataFrame:
    return requests.withColumn("client_ip", client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host")))


def resolve_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = distinct_requests(_tables(spark, tables_dir).event_requests)
    return with_client_ip(req).select("request_id", "client_ip", is_ip(F.col("client_ip")).alias("ip_valid"))


def attach_ip_verdicts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every checkout request with its address's verdict."""
    t = _tables(spark, tables_dir)
    req = with_client_ip(distinct_requests(t.order_requests)).select("request_id", "client_ip")
    out = risk.attach_ip_verdicts(req, risk.build_ip_verdicts(t.ip_lookups, policy), policy)
    return out.drop("provider", "provider_payload")


def validate_event_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.validate_events(_tables(spark, tables_dir).event_requests)


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.normalize_events(_tables(spark, tables_dir).event_requests)


def score_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.score_bots(_tables(spark, tables_dir).analytics_events)


def classify_events(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = _tables(spark, tables_dir)
    events, _ = ev.screen_event_requests(t.event_requests, risk.build_ip_verdicts(t.ip_lookups, policy), policy)
    return events.select("request_id", "ip_address", "country_code", "is_vpn", "is_proxy", "is_tor", "is_hosting",
                         "is_bot", "bot_score", "risk_score", "vpn_provider", "valid_for_metrics", "rejected_reason")


def reclassify_stored_events(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return ev.reclassify_stored_events(_tables(spark, tables_dir).analytics_events, policy)


EVENT_TABLE_SCHEMA = StructType(
    [f for f in struct_type("analytics_events").fields]
    + [StructField("request_id", struct_type("event_requests")["request_id"].dataType, True),
       StructField("event_date", DateType(), True)])


def store_events(events: DataFrame, quarantine: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Append classified events (partitioned by UTC event date) and quarantined
    requests, skipping request ids already stored, so a rerun adds nothing."""
    cols = [f.name for f in EVENT_TABLE_SCHEMA.fields]
    # A request always lands on the same event date, so the date is part of
    # the key and a rerun reads back only the dates it writes.
    append_new(events.select(*cols), events_path, ["event_date", "request_id"], ["event_date"])
    append_new(quarantine, quarantine_path, ["request_id"])


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(events_path)


def ingest_event_requests_into(spark: SparkSession, event_requests: DataFrame, ip_lookups: DataFrame,
                               events_path: str, quarantine_path: str,
                               policy: Policy = DEFAULT_POLICY) -> None:
    """The batch event ingest: screen the requests and store the outcome."""
    pin_session(spark)
    verdicts = materialize(risk.build_ip_verdicts(ip_lookups, policy))
    events, quarantine = ev.screen_event_requests(event_requests, verdicts, policy, keep=materialize)
    store_events(materialize(events), quarantine, events_path, quarantine_path)


def ingest_event_requests(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ingest the folder's raw clickstream into a new event table and return it."""
    t = _tables(spark, tables_dir)
    folder = run_folder(spark, "event-ingest")
    ingest_event_requests_into(spark, t.event_requests, t.ip_lookups, f"{folder}/analytics_events",
                               f"{folder}/event_quarantine", policy)
    return read_events(spark, f"{folder}/analytics_events").select(*ev.EVENT_COLUMNS)


def verdicts_at_arrival(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every request by the newest lookup known when it arrived, and whether today's lookups judge it otherwise."""
    t = _tables(spark, tables_dir)
    requests = [with_client_ip(distinct_requests(log.select("request_id", "received_at", "x_real_ip", "x_forwarded_for", "peer_host")))
                .select(F.lit(source).alias("source"), "request_id", "received_at", "client_ip")
                for source, log in (("event", t.event_requests), ("order", t.order_requests))]
    return risk.verdicts_at_arrival(materialize(requests[0].union(requests[1])), t.ip_lookups, policy)
