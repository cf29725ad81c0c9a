"""Client address resolution and address syntax checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_H = r"[0-9a-fA-F]{1,4}"
# IPv6 in its eight-group, compressed and mixed forms (the mixed form is
# checked by swapping its dotted tail for two groups).
IPV6_GROUPS = (
    rf"({_H}:){{7}}{_H}|({_H}:){{1,7}}:|({_H}:){{1,6}}:{_H}|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}|({_H}:){{1,3}}(:{_H}){{1,4}}|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}|:((:{_H}){{1,7}}|:)"
)

_WS_EDGES = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's ``str.strip``."""
    return F.regexp_replace(c, _WS_EDGES, "")


def is_ipv4(c: Column) -> Column:
    return F.coalesce(c.rlike(rf"^{IPV4}\z"), F.lit(False))


def is_ipv6(c: Column) -> Column:
    mixed = c.rlike(rf"^.*:{IPV4}\z")
    groups = F.when(mixed, F.regexp_replace(c, rf"{IPV4}\z", "0:0")).otherwise(c)
    return F.coalesce(groups.rlike(rf"^({IPV6_GROUPS})\z"), F.lit(False))


def is_ip(c: Column) -> Column:
    """A syntactically valid IPv4 dotted quad or IPv6 address."""
    return is_ipv4(c) | is_ipv6(c)


def client_ip(x_real_ip: Column, x_forwarded_for: Column, peer_host: Column) -> Column:
    """The request's client address, by proxy-header precedence.

    X-Real-IP stripped when it is non-empty before stripping; else the first
    X-Forwarded-For entry stripped; else the peer host; else ``0.0.0.0``.
    """
    return (
        F.when(x_real_ip.isNotNull() & (x_real_ip != ""), strip(x_real_ip))
        .when(x_forwarded_for.isNotNull() & (x_forwarded_for != ""),
              strip(F.substring_index(x_forwarded_for, ",", 1)))
        .when(peer_host.isNotNull(), peer_host)
        .otherwise(F.lit("0.0.0.0"))
    )
