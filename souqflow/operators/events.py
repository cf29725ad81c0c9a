"""Clickstream intake: decode request bodies, fill gaps, score bots, classify.

Every step is a projection over the request rows (no shuffle) except the
verdict lookup, a join on the client address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.ips import client_ip, is_ip
from ..functions.text import stable_uuid
from ..policy import DEFAULT_POLICY, Policy
from ..sources.tables import distinct_requests
from .joins import hot_keys
from .risk import attach_ip_verdicts

# User-agent words that mark automated clients; each counts once.
BOT_KEYWORDS = ("bot", "crawler", "spider", "headless", "phantom", "selenium")

# Optional text fields of an event body, in declared order.
OPTIONAL_TEXT = ("path", "url", "referrer", "user_agent", "product_slug", "order_number")

# An ISO-8601 date-time: date, time with optional fraction, optional Z or offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?\z"

SLUG_MAX, ORDER_NUMBER_MAX = 100, 30


def _text_len_between(v: Column, lo: int, hi: int) -> Column:
    s = J.as_string(v)
    return J.is_string(v) & F.char_length(s).between(lo, hi)


def decode_event_bodies(requests: DataFrame) -> DataFrame:
    """Decode each body against the event schema.

    Adds ``valid``, ``error`` (a code naming the first failing field) and the
    decoded fields, which only mean something for valid rows. Strings must be JSON
    strings (a number is rejected), ``properties`` must be an object when
    present and defaults to ``{}``, and ``occurred_at`` must be an ISO-8601
    date-time when present (no offset means UTC).

    The body is parsed once into a variant column and its fields are read in
    a second projection, so each field test refers to a column rather than
    re-parsing the text.
    """
    names = ("event_name", "session_id", "occurred_at", "properties", *OPTIONAL_TEXT)
    parsed = requests.withColumn("_v", J.parse(F.col("body")))
    staged = parsed.select("*", J.is_object(F.col("_v")).alias("_obj"),
                           *[J.at(F.col("_v"), f"$.{k}").alias(f"_f_{k}") for k in names],
                           J.at(F.col("_v"), "$.properties.product_slug").alias("_prop_slug"),
                           J.at(F.col("_v"), "$.properties.order_number").alias("_prop_order_number"))
    f = {k: F.col(f"_f_{k}") for k in names}
    occ_text = J.as_string(f["occurred_at"])
    staged = staged.withColumn("_occ_text", occ_text)
    occ_text = F.col("_occ_text")
    occ_ts = F.when(occ_text.rlike(ISO_DATETIME), F.try_to_timestamp(occ_text))
    staged = staged.withColumn("_occ_ts", occ_ts)
    occ_ok = (f["occurred_at"].isNull() | J.is_json_null(f["occurred_at"])
              | (J.is_string(f["occurred_at"]) & F.col("_occ_ts").isNotNull()))
    checks: list[tuple[str, Column]] = [
        ("invalid_json", F.col("_obj")),
        ("invalid_event_name", _text_len_between(f["event_name"], 1, 60)),
        ("invalid_session_id", _text_len_between(f["session_id"], 1, 120)),
        ("invalid_occurred_at", occ_ok),
    ]
    for k in OPTIONAL_TEXT:
        checks.append((f"invalid_{k}", f[k].isNull() | J.is_json_null(f[k]) | J.is_string(f[k])))
    checks.append(("invalid_properties", f["properties"].isNull() | J.is_object(f["properties"])))
    error = F.lit(None).cast("string")
    for code, ok in reversed(checks):
        error = F.when(~F.coalesce(ok, F.lit(False)), F.lit(code)).otherwise(error)
    staged = staged.withColumn("error", error)
    props = f["properties"]
    return J.evaluate_once(staged.select(
        *requests.columns,
        F.col("error").isNull().alias("valid"), "error",
        J.as_string(f["event_name"]).alias("event_name"),
        J.as_string(f["session_id"]).alias("session_id"),
        F.col("_occ_ts").alias("body_occurred_at"),
        *[J.as_string(f[k]).alias(f"body_{k}") for k in OPTIONAL_TEXT],
        F.when(props.isNull(), F.lit("{}")).otherwise(F.to_json(props)).alias("properties"),
        "_prop_slug", "_prop_order_number",
    ))


def validate_events(event_requests: DataFrame) -> DataFrame:
    """One row per distinct request: decoded name, session, time, validity."""
    d = decode_event_bodies(distinct_requests(event_requests))
    v = F.col("valid")
    return d.select("request_id", F.when(v, F.col("event_name")).alias("event_name"),
                    F.when(v, F.col("session_id")).alias("session_id"),
                    F.when(v, F.col("body_occurred_at")).alias("occurred_at"), "valid", "error")


def _property_text(p: Column) -> Column:
    """A property value as text: strings as they are, other JSON as its text."""
    return F.when(p.isNull() | J.is_json_null(p), F.lit(None).cast("string")) \
        .when(J.is_string(p), J.as_string(p)).otherwise(F.to_json(p))


def normalize_columns() -> dict[str, Column]:
    """Gap-filling rules; an empty string falls through to the next source."""
    return {
        "user_agent": F.coalesce(F.nullif(F.col("body_user_agent"), F.lit("")),
                                 F.nullif(F.col("header_user_agent"), F.lit("")), F.lit("")),
        "occurred_at": F.coalesce(F.col("body_occurred_at"), F.col("received_at")),
        "product_slug": F.coalesce(F.nullif(F.col("body_product_slug"), F.lit("")),
                                   F.nullif(_property_text(F.col("_prop_slug")), F.lit(""))),
        "order_number": F.coalesce(F.nullif(F.col("body_order_number"), F.lit("")),
                                   F.nullif(_property_text(F.col("_prop_order_number")), F.lit(""))),
    }


def normalize_events(event_requests: DataFrame) -> DataFrame:
    """Valid requests with user agent, event time, slug and order number filled."""
    d = decode_event_bodies(distinct_requests(event_requests)).filter("valid")
    n = normalize_columns()
    return d.select("request_id", *[n[k].alias(k) for k in ("user_agent", "occurred_at", "product_slug", "order_number")])


def bot_score(user_agent: Column) -> Column:
    """How many bot words occur in the lower-cased user agent, each once."""
    ua = F.lower(F.coalesce(user_agent, F.lit("")))
    total = F.lit(0)
    for k in BOT_KEYWORDS:
        total = total + ua.contains(k).cast("int")
    return total.cast("int")


def score_bots(events: DataFrame) -> DataFrame:
    """Bot score and flag for each stored event."""
    s = bot_score(F.col("user_agent"))
    return events.select("id", s.alias("bot_score"), (s > 0).alias("is_bot"))


def classify_columns(policy: Policy) -> dict[str, Column]:
    """Validity and rejection reason from the bot flag and the IP verdict.

    Valid when the verdict allows, the country is non-empty and allowed, and
    the client is no bot. A failed lookup (null country) therefore makes an
    event invalid even though it would admit an order.
    """
    allowed = list(policy.allowed_countries)
    country = F.col("country_iso")
    valid_country = F.coalesce((F.length(country) > 0) & (country.isin(*allowed) if allowed else F.lit(False)),
                               F.lit(False))
    is_bot = F.col("is_bot")
    valid = F.col("allowed") & valid_country & ~is_bot
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(is_bot, F.lit("bot_detected"))
              .when(~valid_country, F.coalesce(F.col("reason"), F.lit("country_not_verified")))
              .otherwise(F.coalesce(F.col("reason"), F.lit("not_valid_for_metrics"))))
    return {"valid_for_metrics": valid, "rejected_reason": reason}


EVENT_COLUMNS = ["request_id", "event_name", "session_id", "occurred_at", "received_at", "event_date", "path",
                 "url", "referrer", "user_agent", "product_slug", "order_number", "properties", "ip_address",
                 "country_code", "is_vpn", "is_proxy", "is_tor", "is_hosting", "is_bot", "bot_score",
                 "risk_score", "vpn_provider", "valid_for_metrics", "rejected_reason"]


def screen_event_requests(event_requests: DataFrame, verdicts: DataFrame | None,
                          policy: Policy = DEFAULT_POLICY, keep=None) -> tuple[DataFrame, DataFrame]:
    """Decode, normalise, screen and classify raw clickstream requests.

    Returns ``(events, quarantine)``: one classified event per accepted
    request, and ``(request_id, received_at, error)`` for the rest. A request
    is quarantined for an invalid body, an invalid client address, or a slug
    or order number over its column's length. ``keep`` may materialize the
    decoded requests, so that both outputs are made from one decoding.
    """
    d = decode_event_bodies(distinct_requests(event_requests))
    n = normalize_columns()
    ip = client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host"))
    d = d.select("*", *[c.alias(f"n_{k}") for k, c in n.items()], ip.alias("client_ip"))
    error = (F.when(~F.col("valid"), F.col("error"))
             .when(~is_ip(F.col("client_ip")), F.lit("invalid_client_ip"))
             .when(F.coalesce(F.char_length("n_product_slug") > SLUG_MAX, F.lit(False)), F.lit("product_slug_too_long"))
             .when(F.coalesce(F.char_length("n_order_number") > ORDER_NUMBER_MAX, F.lit(False)),
                   F.lit("order_number_too_long")))
    d = d.withColumn("_error", error)
    d = (keep or (lambda df: df))(d.select(
        "request_id", "received_at", "event_name", "session_id", "properties", "client_ip", "_error",
        *[f"body_{k}" for k in ("path", "url", "referrer")], *[f"n_{k}" for k in n]))
    quarantine = d.filter(F.col("_error").isNotNull()).select("request_id", "received_at", F.col("_error").alias("error"))
    accepted = d.filter(F.col("_error").isNull()).select(
        "request_id", "received_at", "event_name", "session_id", "properties", "client_ip",
        *[F.col(f"body_{k}").alias(k) for k in ("path", "url", "referrer")],
        *[F.col(f"n_{k}").alias(k) for k in n])
    a = accepted.withColumn("bot_score", bot_score(F.col("user_agent"))).withColumn("is_bot", F.col("bot_score") > 0)
    raw_ips = d.select("client_ip") if keep else event_requests.select(
        client_ip(F.col("x_real_ip"), F.col("x_forwarded_for"), F.col("peer_host")).alias("client_ip"))
    j = attach_ip_verdicts(a, verdicts, policy, ip_col="client_ip", spread_col="request_id",
                           hot=hot_keys(raw_ips, "client_ip"))
    c = classify_columns(policy)
    events = j.select(
        stable_uuid(F.lit("event"), F.col("request_id")).alias("id"),
        "request_id", "event_name", "session_id", "occurred_at", "received_at",
        F.to_date("occurred_at").alias("event_date"), "path", "url", "referrer", "user_agent",
        "product_slug", "order_number", "properties", F.col("client_ip").alias("ip_address"),
        F.col("country_iso").alias("country_code"), "is_vpn", "is_proxy", "is_tor", "is_hosting", "is_bot",
        "bot_score", "risk_score", F.col("provider").alias("vpn_provider"),
        c["valid_for_metrics"].alias("valid_for_metrics"), c["rejected_reason"].alias("rejected_reason"),
        F.coalesce(F.col("provider_payload"), F.lit("{}")).alias("vpn_provider_payload"),
        F.lit("{}").alias("maxmind_payload"))
    return events, quarantine


def reclassify_stored_events(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validity of stored events recomputed under ``policy`` from their stored
    signals, with the bot flag recomputed from the user agent."""
    allowed = list(policy.allowed_countries)
    is_bot = bot_score(F.col("user_agent")) > 0
    country_ok = F.coalesce(F.col("country_code").isin(*allowed), F.lit(False)) if allowed else F.lit(False)
    anon = F.col("is_vpn") | F.col("is_proxy") | F.col("is_tor")
    risky = F.col("is_hosting") | (F.col("risk_score") >= F.lit(policy.risk_threshold))
    valid = (~is_bot & country_ok & ~(F.lit(policy.block_vpn) & anon)
             & ~(F.lit(policy.block_high_risk) & F.coalesce(risky, F.lit(False))))
    return events.select("id", is_bot.alias("is_bot"), valid.alias("valid_for_metrics"),
                         (valid != F.col("valid_for_metrics")).alias("changed"))
