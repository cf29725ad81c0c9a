"""IP risk screening from stored IP-intelligence lookups.

A lookup holds the primary provider's document and, when the primary rules
allowed the address, the secondary provider's. Rules run once per address on
its latest lookup, and requests take the verdict by a join on the address,
so the cost grows with distinct addresses rather than with traffic.

Documents are parsed once into a variant column and read in staged
projections, which keeps each generated function small enough for
whole-stage code generation.

Verdict columns: allowed, country_iso, is_vpn, is_proxy, is_tor, is_hosting,
risk_score, reason, provider, provider_payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import py_float_text
from ..policy import DEFAULT_POLICY, Policy
from .joins import as_of_join, salted_lookup_join

VERDICT_COLS = ["allowed", "country_iso", "is_vpn", "is_proxy", "is_tor", "is_hosting",
                "risk_score", "reason", "provider", "provider_payload"]
PRIMARY_SIGNALS = ["country", "vpn", "proxy", "tor", "hosting", "risk", "risk_text", "broken"]
SECONDARY_SIGNALS = ["vpn", "proxy", "tor", "hosting", "score"]
_RAISES = "__raises__"


def _fail_open(reason: Column | str) -> dict[str, Column]:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return {
        "allowed": F.lit(True), "country_iso": F.lit(None).cast("string"),
        "is_vpn": F.lit(False), "is_proxy": F.lit(False), "is_tor": F.lit(False), "is_hosting": F.lit(False),
        "risk_score": F.lit(0.0), "reason": r,
        "provider": F.lit(None).cast("string"), "provider_payload": F.lit(None).cast("string"),
    }


def with_primary_signals(df: DataFrame, json_col: str = "primary_json", prefix: str = "p_") -> DataFrame:
    """Add the primary document's country, anonymity flags and risk.

    ``broken`` marks documents the rules cannot read: not an object, or
    ``country``, ``traits`` or ``risk`` present but not objects, or
    ``country.iso_code`` present but not text. The risk is
    ``risk.risk_score`` unless that is absent or zero, then
    ``traits.ip_risk``, else 0; it is null when the value used is JSON null or
    not a number. ``risk_text`` spells the number as the document does.
    """
    parsed = df.withColumn("_pv", J.parse(F.col(json_col)))
    v = F.col("_pv")
    paths = {"_pc": "$.country", "_pi": "$.country.iso_code", "_pt": "$.traits", "_pr": "$.risk",
             "_ps": "$.risk.risk_score", "_pip": "$.traits.ip_risk",
             "_pvpn": "$.traits.is_anonymous_vpn", "_pap": "$.traits.is_anonymous_proxy",
             "_ppp": "$.traits.is_public_proxy", "_ptor": "$.traits.is_tor_exit_node",
             "_phost": "$.traits.is_hosting_provider"}
    staged = parsed.select("*", J.is_object(v).alias("_pobj"), *[J.at(v, p).alias(k) for k, p in paths.items()])
    c = F.col
    score = c("_ps")
    fallback = (score.isNull()
                | (J.is_number(score) & (J.as_double(score) == 0.0))
                | ((J.kind(score) == "BOOLEAN") & ~F.variant_get(score, "$", "boolean")))
    staged = staged.withColumn("_pfb", fallback)
    staged = staged.withColumn("_pch", F.when(c("_pfb"), c("_pip")).otherwise(score))
    broken = (~c("_pobj")
              | (c("_pc").isNotNull() & ~J.is_object(c("_pc")))
              | (c("_pi").isNotNull() & ~J.is_string(c("_pi")))
              | (c("_pt").isNotNull() & ~J.is_object(c("_pt")))
              | (c("_pr").isNotNull() & ~J.is_object(c("_pr"))))
    chosen = c("_pch")
    out = staged.select(
        *df.columns,
        F.when(c("_pi").isNull(), F.lit("")).otherwise(F.upper(J.as_string(c("_pi")))).alias(prefix + "country"),
        J.truthy(c("_pvpn")).alias(prefix + "vpn"),
        (J.truthy(c("_pap")) | J.truthy(c("_ppp"))).alias(prefix + "proxy"),
        J.truthy(c("_ptor")).alias(prefix + "tor"),
        J.truthy(c("_phost")).alias(prefix + "hosting"),
        F.when(chosen.isNull(), F.lit(0.0)).when(J.is_number(chosen), J.as_double(chosen)).alias(prefix + "risk"),
        F.when(chosen.isNull(), F.lit("0.0"))
        .when(c("_pfb"), F.get_json_object(c(json_col), "$.traits.ip_risk"))
        .otherwise(F.get_json_object(c(json_col), "$.risk.risk_score")).alias(prefix + "risk_text"),
        F.coalesce(broken, F.lit(True)).alias(prefix + "broken"),
    )
    return J.evaluate_once(out)


def primary_reason(policy: Policy, prefix: str = "p_") -> Column:
    """The first primary block rule that fires, else ``allowed``.

    Reaching the risk rule with an unreadable score yields a marker that the
    verdict turns into the ``maxmind_exception`` fail-open.
    """
    def s(name: str) -> Column:
        return F.col(prefix + name)

    allowed_countries = list(policy.allowed_countries)
    anon = F.concat(F.lit("anonymous_ip:"),
                    F.concat_ws("+", F.when(s("vpn"), F.lit("vpn")), F.when(s("proxy"), F.lit("proxy")),
                                F.when(s("tor"), F.lit("tor"))))
    country_ok = s("country").isin(*allowed_countries) if allowed_countries else F.lit(False)
    return (
        F.when(~country_ok, F.concat(F.lit("country_blocked:"), s("country")))
        .when(F.lit(policy.block_vpn) & (s("vpn") | s("proxy") | s("tor")), anon)
        .when(F.lit(policy.block_high_risk) & s("hosting"), F.lit("hosting_provider"))
        .when(F.lit(policy.block_high_risk) & s("risk").isNull(), F.lit(_RAISES))
        .when(F.lit(policy.block_high_risk) & (s("risk") >= F.lit(policy.risk_threshold)),
              F.concat(F.lit("high_risk_score:"), s("risk_text")))
        .otherwise(F.lit("allowed"))
    )


def with_primary_verdict(df: DataFrame, policy: Policy, prefix: str = "p_") -> DataFrame:
    """Add verdict columns from primary signals (readable documents only)."""
    r = df.withColumn("_preason", primary_reason(policy, prefix))
    raised = F.col("_preason") == _RAISES

    def s(name: str) -> Column:
        return F.col(prefix + name)

    cols = {
        "allowed": F.when(raised, F.lit(True)).otherwise(F.col("_preason") == "allowed"),
        "country_iso": F.when(raised, F.lit(None).cast("string")).otherwise(s("country")),
        "is_vpn": F.when(raised, F.lit(False)).otherwise(s("vpn")),
        "is_proxy": F.when(raised, F.lit(False)).otherwise(s("proxy")),
        "is_tor": F.when(raised, F.lit(False)).otherwise(s("tor")),
        "is_hosting": F.when(raised, F.lit(False)).otherwise(s("hosting")),
        "risk_score": F.when(raised, F.lit(0.0)).otherwise(s("risk")),
        "reason": F.when(raised, F.lit("maxmind_exception")).otherwise(F.col("_preason")),
    }
    return r.select(*df.columns, *[c.alias(k) for k, c in cols.items()])


def with_secondary_signals(df: DataFrame, json_col: str = "secondary_json", prefix: str = "s_") -> DataFrame:
    """Add four flags and a score from the secondary provider's document.

    A flag is set at top level, under ``security`` or under ``privacy``
    (hosting: top level, ``security`` or ``datacenter``), by Python
    truthiness. The score is the first present key of ``fraud_score``,
    ``risk_score``, ``risk.score``, read as Python's ``float(x or 0)`` with
    failures, NaN and infinities as 0.
    """
    parsed = df.withColumn("_sv", J.parse(F.col(json_col)))
    v = F.col("_sv")
    flags = {"vpn": ["$.vpn", "$.security.vpn", "$.privacy.vpn"],
             "proxy": ["$.proxy", "$.security.proxy", "$.privacy.proxy"],
             "tor": ["$.tor", "$.security.tor", "$.privacy.tor"],
             "hosting": ["$.hosting", "$.security.hosting", "$.datacenter"]}
    staged = parsed.select(
        "*", J.is_object(v).alias("_sobj"),
        F.coalesce(J.at(v, "$.fraud_score"), J.at(v, "$.risk_score"), J.at(v, "$.risk.score")).alias("_sscore"),
        *[J.at(v, p).alias(f"_s{k}{i}") for k, ps in flags.items() for i, p in enumerate(ps)])
    out_cols = []
    for k, ps in flags.items():
        t = J.truthy(F.col(f"_s{k}0"))
        for i in range(1, len(ps)):
            t = t | J.truthy(F.col(f"_s{k}{i}"))
        out_cols.append(t.alias(prefix + k))
    return J.evaluate_once(staged.select(*df.columns, F.col("_sobj").alias(prefix + "is_object"), *out_cols,
                                         J.py_float(F.col("_sscore")).alias(prefix + "score")))


def _merge(df: DataFrame, policy: Policy) -> DataFrame:
    """Fold secondary signals into verdicts whose primary reason is ``allowed``.

    Flags are OR-ed and the higher score kept; then the secondary's own
    values face three block rules, first match wins.
    """
    s = with_secondary_signals(df)
    c = F.col
    # The secondary rules run only after the primary rules allowed the
    # address, never after a fail-open.
    applies = (c("reason") == "allowed") & c("s_is_object")
    anon = c("s_vpn") | c("s_proxy") | c("s_tor")
    reason = (F.when(F.lit(policy.block_vpn) & anon, F.lit("secondary_provider_anonymous_ip"))
              .when(F.lit(policy.block_high_risk) & c("s_hosting"), F.lit("secondary_provider_hosting"))
              .when(F.lit(policy.block_high_risk) & (c("s_score") >= F.lit(policy.risk_threshold)),
                    F.concat(F.lit("secondary_provider_high_risk:"), py_float_text(c("s_score")))))
    s = s.withColumn("_applies", applies).withColumn("_sreason", reason)
    a = c("_applies")
    cols = {
        "allowed": F.when(a, c("_sreason").isNull()).otherwise(c("allowed")),
        "is_vpn": F.when(a, c("is_vpn") | c("s_vpn")).otherwise(c("is_vpn")),
        "is_proxy": F.when(a, c("is_proxy") | c("s_proxy")).otherwise(c("is_proxy")),
        "is_tor": F.when(a, c("is_tor") | c("s_tor")).otherwise(c("is_tor")),
        "is_hosting": F.when(a, c("is_hosting") | c("s_hosting")).otherwise(c("is_hosting")),
        "risk_score": F.when(a, F.greatest(c("risk_score"), c("s_score"))).otherwise(c("risk_score")),
        "reason": F.when(a, F.coalesce(c("_sreason"), c("reason"))).otherwise(c("reason")),
        "provider": F.when(a, F.lit("secondary_vpn_provider")),
        "provider_payload": F.when(a, c("secondary_json")),
    }
    keep = [x for x in df.columns if x not in cols]
    return s.select(*keep, *[v.alias(k) for k, v in cols.items()])


def _ok_with_primary(ip_lookups: DataFrame) -> DataFrame:
    return ip_lookups.filter((F.col("status") == "ok") & F.col("primary_json").isNotNull())


def primary_ip_signals(ip_lookups: DataFrame) -> DataFrame:
    """One row per ok lookup with a primary document: its flattened signals
    (null when the document is broken)."""
    s = with_primary_signals(_ok_with_primary(ip_lookups))
    readable = ~F.col("p_broken")
    return s.select("ip", "looked_up_at",
                    *[F.when(readable, F.col("p_" + k)).alias(k) for k in PRIMARY_SIGNALS if k != "broken"],
                    F.col("p_broken").alias("broken"))


def primary_ip_verdicts(ip_lookups: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The primary rules applied to every readable ok lookup."""
    s = with_primary_signals(_ok_with_primary(ip_lookups)).filter(~F.col("p_broken"))
    return with_primary_verdict(s, policy).select(
        "ip", "looked_up_at", *[c for c in VERDICT_COLS if c not in ("provider", "provider_payload")])


def secondary_ip_signals(ip_lookups: DataFrame) -> DataFrame:
    """One row per ok lookup whose secondary document is an object."""
    s = with_secondary_signals(ip_lookups.filter(F.col("status") == "ok"))
    return s.filter("s_is_object").select("ip", "looked_up_at", *[F.col("s_" + k).alias(k) for k in SECONDARY_SIGNALS])


def merge_ip_verdicts(ip_lookups: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Primary verdicts with the secondary document folded in where the
    primary rules allowed the address."""
    s = with_primary_signals(_ok_with_primary(ip_lookups)).filter(~F.col("p_broken"))
    v = with_primary_verdict(s, policy).select(
        "ip", "looked_up_at", "secondary_json", *[c for c in VERDICT_COLS if c not in ("provider", "provider_payload")])
    m = _merge(v, policy)
    return m.select("ip", "looked_up_at", "allowed", "is_vpn", "is_proxy", "is_tor", "is_hosting",
                    "risk_score", "reason", "provider", "provider_payload")


def latest_lookups(ip_lookups: DataFrame, keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Each address's latest lookup; ties go to the smallest
    (status, primary_json, secondary_json), nulls first.

    ``min_by`` is a hash aggregate with a partial step, so an address with
    many lookups is reduced before the shuffle.
    """
    rank_key = F.struct((-F.unix_micros("looked_up_at")).alias("t"), "status", "primary_json", "secondary_json")
    row = F.struct("looked_up_at", "status", "primary_json", "secondary_json")
    return (ip_lookups.groupBy(*keys).agg(F.min_by(row, rank_key).alias("r"))
            .select("ip", "r.*"))


def evaluate_lookups(lookups: DataFrame, policy: Policy = DEFAULT_POLICY, keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """A verdict per lookup row, beside its ``keys``: fail-open for failed lookups and
    unreadable documents, primary rules for ok ones, then the secondary rules."""
    s = with_primary_signals(lookups.select(*keys, "status", "primary_json", "secondary_json"))
    s = with_primary_verdict(s, policy)
    status = F.col("status")
    readable = (status == "ok") & F.col("primary_json").isNotNull() & ~F.col("p_broken")
    failed = (F.when(status == "api_error", F.lit("maxmind_api_error"))
              .when(status == "timeout", F.lit("maxmind_timeout"))
              .otherwise(F.lit("maxmind_exception")))
    fo = _fail_open(failed)
    base = s.select(*keys, "secondary_json", *[
        F.when(readable, F.col(c)).otherwise(fo[c]).alias(c)
        for c in VERDICT_COLS if c not in ("provider", "provider_payload")])
    return _merge(base, policy).select(*keys, *VERDICT_COLS)


def build_ip_verdicts(ip_lookups: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One screening verdict per address, from its latest lookup."""
    return evaluate_lookups(latest_lookups(ip_lookups), policy)


def attach_ip_verdicts(requests: DataFrame, verdicts: DataFrame | None, policy: Policy = DEFAULT_POLICY,
                       ip_col: str = "client_ip", spread_col: str = "request_id",
                       hot: DataFrame | None = None) -> DataFrame:
    """Each request with its address's verdict columns added.

    An address without a verdict fails open with ``maxmind_api_error``; with
    screening disabled every request gets ``maxmind_disabled``, and without
    any lookup table ``no_credentials``. The join never multiplies requests:
    verdicts hold one row per address, and the salted join spreads a hot
    address over many tasks. ``hot`` may name the hot addresses, counted on
    a cheaper source than ``requests`` (see ``salted_lookup_join``).
    """
    if not policy.geo_enabled or verdicts is None:
        fo = _fail_open("maxmind_disabled" if not policy.geo_enabled else "no_credentials")
        return requests.select("*", *[fo[c].alias(c) for c in VERDICT_COLS])
    v = verdicts.select(F.col("ip").alias("_v_ip"), *VERDICT_COLS, F.lit(True).alias("_found"))
    j = salted_lookup_join(requests, v, ip_col, "_v_ip", spread_col, "left", hot)
    fo = _fail_open("maxmind_api_error")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return j.select(*requests.columns, *[F.when(found, F.col(c)).otherwise(fo[c]).alias(c) for c in VERDICT_COLS])


def verdicts_at_arrival(requests: DataFrame, ip_lookups: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The verdict of the newest lookup known when each request arrived, and whether today's differs.

    ``requests`` has one row per ``source`` and ``request_id``, with ``client_ip`` and ``received_at``. Each
    lookup is judged once, and each request takes the last one not after its arrival. Without one it
    fails open, as an address without any lookup does.
    """
    each = latest_lookups(ip_lookups, ("ip", "looked_up_at"))
    judged = evaluate_lookups(each, policy, ("ip", "looked_up_at")).select("ip", "looked_up_at", "allowed", "reason")
    then = as_of_join(requests, judged, "client_ip", "received_at", "ip", "looked_up_at", "_then")
    now = attach_ip_verdicts(then, build_ip_verdicts(ip_lookups, policy), policy)
    unknown, none = _fail_open("maxmind_api_error"), F.col("_then").isNull()
    allowed = F.when(none, unknown["allowed"]).otherwise(F.col("_then.allowed"))
    return now.select("source", "request_id", "client_ip", "_then.looked_up_at", allowed.alias("allowed"),
                      F.when(none, unknown["reason"]).otherwise(F.col("_then.reason")).alias("reason"),
                      F.col("allowed").alias("allowed_now"), (allowed != F.col("allowed")).alias("changed"))
