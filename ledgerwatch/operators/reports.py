"""Summaries over alerts and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import RULE_LABELS
from ledgerwatch.operators.scoring import severity_weight


def monitoring_kpis(transfers: DataFrame, flags: DataFrame) -> DataFrame:
    """Transfers analysed, users, alerts raised and users flagged (exact counts).

    Each input is aggregated to one row on its own, and the two rows are put together.
    """
    ledger = transfers.agg(
        F.count_distinct("tx_id").alias("n_transactions"), F.count_distinct("user_id").alias("n_users")
    )
    alerts = flags.agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("user_id").alias("n_users_flagged")
    )
    names = [*ledger.columns, *alerts.columns]
    return ledger.unionByName(alerts, allowMissingColumns=True).agg(*(F.max(n).alias(n) for n in names))


def rule_label(rule):
    labels = F.create_map(*[x for k, v in RULE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, rule), rule)


def alerts_by_rule(flags: DataFrame) -> DataFrame:
    """Alert count per rule with its display label."""
    return flags.groupBy("rule").agg(F.count(F.lit(1)).alias("n_alerts")).select(
        "rule", rule_label(F.col("rule")).alias("label"), "n_alerts"
    )


def rule_severity(flags: DataFrame) -> DataFrame:
    """Worst severity seen per rule, compared by weight."""
    return flags.groupBy("rule").agg(
        F.max_by("severity", severity_weight(F.col("severity"))).alias("severity")
    )


def top_risk_users(scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest scores, ties by user id; planned as a bounded top-k."""
    top = scores.orderBy(F.desc("risk_score"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("risk_score"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "user_id",
        "risk_score",
        "n_flags",
        "top_rule",
    )
