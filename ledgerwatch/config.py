"""Rule thresholds, severity weights and rule metadata."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Thresholds:
    """Tunable limits of the six rules.

    Amounts are US dollars.  Comparisons: large ``>=``; structuring band
    ``lo <= amount < hi``; rapid fire strictly more than ``rapid_fire_per_day``;
    velocity ``>=``; shared address ``>=`` distinct users; pass-through deposit
    ``>=`` the minimum, outflow in ``(t0, t0 + window]`` and
    ``ratio_lo <= outflow / deposit <= ratio_hi``.
    """

    large_tx_usd: Decimal = Decimal("100000.00")
    band_lo_usd: Decimal = Decimal("90000.00")
    band_hi_usd: Decimal = Decimal("100000.00")
    rapid_fire_per_day: int = 5
    velocity_24h_usd: Decimal = Decimal("1000000.00")
    shared_min_users: int = 5
    pass_window_hours: int = 24
    pass_min_deposit_usd: Decimal = Decimal("50000.00")
    pass_ratio_lo: Decimal = Decimal("0.8")
    pass_ratio_hi: Decimal = Decimal("1.5")
    # Fixed parts of the rules.
    structuring_min_count: int = 2
    evidence_amounts: int = 5
    velocity_window_hours: int = 24
    address_prefix_chars: int = 10


DEFAULT_THRESHOLDS = Thresholds()

# Severity weights of the additive risk score.
SEVERITY_WEIGHTS = {"LOW": 1, "MEDIUM": 2, "HIGH": 4, "CRITICAL": 8}

# Built-in rules in evaluation order; on equal weight the later rule becomes a
# user's top rule.
RULE_ORDER = (
    "LARGE_TRANSACTION",
    "STRUCTURING",
    "RAPID_FIRE",
    "HIGH_VELOCITY",
    "SHARED_ADDRESS",
    "PASS_THROUGH",
)

# Severity of each built-in rule.
RULE_SEVERITY = {
    "LARGE_TRANSACTION": "MEDIUM",
    "STRUCTURING": "HIGH",
    "RAPID_FIRE": "HIGH",
    "HIGH_VELOCITY": "HIGH",
    "SHARED_ADDRESS": "CRITICAL",
    "PASS_THROUGH": "HIGH",
}

# Display labels used in summaries; other rules are shown under their own name.
RULE_LABELS = {
    "SHARED_ADDRESS": "Shared address",
    "LARGE_TRANSACTION": "Large transaction",
    "STRUCTURING": "Structuring",
    "HIGH_VELOCITY": "High velocity",
    "RAPID_FIRE": "Rapid-fire",
    "PASS_THROUGH": "Pass-through",
}
