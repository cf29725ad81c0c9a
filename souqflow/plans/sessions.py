"""Session reports over a folder of raw requests: funnel, reach of each step and campaign sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import orders as O
from ..operators import risk, sessions
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize, pin_session
from ..sources.tables import Tables


def _activity(spark: SparkSession, tables_dir: str, policy: Policy) -> tuple[DataFrame, DataFrame]:
    """The valid events, and the accepted orders with their session, null where it isn't known."""
    pin_session(spark)
    t = Tables(spark, tables_dir)
    verdicts = materialize(risk.build_ip_verdicts(t.ip_lookups, policy))
    events, _ = ev.screen_event_requests(t.event_requests, verdicts, policy)
    events = events.where("valid_for_metrics").select("session_id", "event_name", "occurred_at", "request_id", "properties")
    accepted = O.prepare_orders(t.order_requests, t.products, verdicts, policy, keep=materialize).requests.where(
        "_outcome_error is null").select("request_id", "received_at", F.col("expected").alias("total"))
    return materialize(events), materialize(accepted.join(t.checkout_sessions, "request_id", "left"))


def session_funnel(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The last step each session reached in order, and what it bought."""
    return sessions.session_funnel(*_activity(spark, tables_dir, policy))


def sessions_by_step(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many sessions reached each step of the funnel in order."""
    return sessions.sessions_by_step(session_funnel(spark, tables_dir, policy))


def revenue_by_source(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each campaign source brought in sessions, buyers, orders and revenue."""
    return sessions.revenue_by_source(*_activity(spark, tables_dir, policy))
