"""Case files: everything known about a flagged user in one record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema
from ledgerwatch.operators import rules, scoring
from ledgerwatch.operators.evidence import alert_evidence_transfers
from ledgerwatch.schema import MONEY_SUM


def _listed(rows: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    """Per user the list of ``fields``, sorted by ``order``."""
    rest = [f for f in fields if f not in order]
    ordered = F.array_sort(F.collect_list(F.struct(*order, *rest)))
    return rows.groupBy("user_id").agg(
        F.transform(ordered, lambda r: F.struct(*(r[f].alias(f) for f in fields))).alias(name)
    )


def case_files(
    flags: DataFrame, evidence: DataFrame, accounts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One record per user of ``flags`` with score, alerts, supporting transfers, account and reviews.

    ``evidence`` holds the distinct supporting transfers with ``user_id``,
    ``amount_usd`` and ``timestamp``.  A record holds all alerts of its user, so
    it grows with the number of shared addresses that the user pays.
    """
    alerts = _listed(
        flags, ["rule", "detail", "evidence"], ["rule", "severity", "detail", "evidence"], "alerts"
    )
    support = evidence.groupBy("user_id").agg(
        F.count("*").alias("n_transfers"),
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("evidence_usd"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    fields = ["review_id", "reviewed_at", "outcome", "analyst_note"]
    judged = _listed(reviews, ["reviewed_at", "review_id"], fields, "reviews")
    return (
        scoring.risk_scores(flags)
        .join(accounts.select("user_id", "name", "country", "kyc_level", "status"), "user_id", "left")
        .join(alerts, "user_id")
        .join(support, "user_id", "left")
        .join(judged, "user_id", "left")
        .select(
            *schema.SCORE_COLUMNS,
            "name",
            "country",
            "kyc_level",
            "status",
            "alerts",
            F.coalesce("n_transfers", F.lit(0)).cast("long").alias("n_transfers"),
            F.coalesce("evidence_usd", F.lit(0)).cast(MONEY_SUM).alias("evidence_usd"),
            "first_at",
            "last_at",
            F.coalesce("reviews", F.array()).alias("reviews"),
        )
    )


def write_case_files(
    spark: SparkSession, transfers: DataFrame, accounts: DataFrame, reviews: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``cases`` and their ``supporting_transfers``, replacing earlier ones; returns the cases read back."""

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    flags = written(rules.all_flags(transfers), "alerts")
    support = alert_evidence_transfers(transfers).select("user_id", "tx_id").distinct()
    # Copies are removed after the join, which has brought them together.
    rows = transfers.select(*schema.TRANSFER_COLUMNS).drop("user_id")
    support = written(support.join(rows, "tx_id").distinct(), "supporting_transfers")
    return written(case_files(flags, support, accounts, reviews), "cases")
