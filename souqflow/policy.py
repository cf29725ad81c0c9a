"""Screening and export settings, passed to jobs as plain values.

Every field becomes a literal in the Spark plan, so Catalyst folds the rules
that a setting switches off.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Platform:
    """An ad platform that receives purchase conversions."""

    name: str  # meta, tiktok or snap
    pixel_id: str = ""
    test_event_code: str = ""


@dataclass(frozen=True)
class Policy:
    # IP screening
    geo_enabled: bool = True
    allowed_countries: tuple[str, ...] = ("SA",)
    block_vpn: bool = True
    block_high_risk: bool = True
    risk_threshold: float = 50.0
    # Phones that skip every IP rule on checkout (never on clickstream events).
    allowlisted_phones: tuple[str, ...] = ()
    # Checkout phone pattern: +966, 966, 05 or 5 followed by exactly eight digits.
    phone_pattern: str = r"(\+966|966|05|5)\p{Nd}{8}"
    # Order numbering
    order_prefix: str = "ord"
    # Conversion exports
    conversions_enabled: bool = True
    platforms: tuple[Platform, ...] = field(default_factory=lambda: (
        Platform("meta"), Platform("tiktok"), Platform("snap")))
    site_origin: str = "https://shop.example.test"

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    def platform(self, name: str) -> Platform | None:
        for p in self.platforms:
            if p.name == name:
                return p
        return None


DEFAULT_POLICY = Policy()
