"""Explainable financial-crime screening of transfer ledgers on Apache Spark.

Six transparent rules (large transfers, structuring, rapid-fire withdrawals,
high 24-hour outflow, shared destination addresses and pass-through deposits)
turn a ledger into an auditable alert table and an additive risk score per
user.  Every step is a DataFrame plan, so Catalyst prunes, pushes filters to
the scan and plans the shuffles.
"""

from ledgerwatch.config import DEFAULT_THRESHOLDS, Thresholds

__all__ = ["DEFAULT_THRESHOLDS", "Thresholds"]
