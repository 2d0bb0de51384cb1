"""Ledger quality checks: replays, field problems, completeness, orphans, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.timekeys import MICROS_PER_DAY, MICROS_PER_SECOND, calendar_day, epoch_micros
from ledgerwatch.schema import MONEY_SUM, TRANSFER_COLUMNS
from ledgerwatch.sources.ledger import collapse_replays


def duplicate_report(transfers: DataFrame) -> DataFrame:
    """Transfers delivered more than once, with their number of copies."""
    return (
        transfers.groupBy("tx_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.max("user_id").alias("user_id"),
            F.max("ingested_at").alias("ingested_at"),
        )
        .filter(F.col("n_copies") > 1)
    )


def problem_checks() -> dict:
    """Problems a transfer can have, each with the condition that detects it."""
    return {
        "null_user": F.col("user_id").isNull(),
        "null_time": F.col("timestamp").isNull(),
        "null_amount": F.col("amount_usd").isNull(),
        "non_positive_amount": F.col("amount_usd") <= 0,
        "withdrawal_without_address": (F.col("direction") == "withdrawal")
        & F.col("to_address").isNull(),
        "deposit_with_address": (F.col("direction") == "deposit") & F.col("to_address").isNotNull(),
        "address_whitespace": F.col("to_address") != F.trim(F.col("to_address")),
        "arrived_before_time": F.col("ingested_at") < F.col("timestamp"),
    }


def ledger_validation(transfers: DataFrame) -> DataFrame:
    """One row per (tx_id, problem) that applies; clean transfers are absent."""
    tx = collapse_replays(transfers.select(*TRANSFER_COLUMNS))
    found = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in problem_checks().items()])
    )
    return tx.select("tx_id", F.explode(found).alias("problem"))


def ledger_quality_summary(transfers: DataFrame) -> DataFrame:
    """Rows, distinct transfers and null counts per column, in one aggregation.

    Copies of a transfer are identical, so each null count is taken over the
    rows whose copy number is one: a row counts when it is the first copy seen
    by a per-transfer aggregate, computed with one grouping on ``tx_id``.
    """
    per_tx = transfers.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.max(F.col(c).isNull().cast("int")).alias(f"_null_{c}") for c in TRANSFER_COLUMNS],
    )
    totals = per_tx.agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_transfers"),
        *[F.sum(f"_null_{c}").cast("long").alias(c) for c in TRANSFER_COLUMNS],
    )
    stacked = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in TRANSFER_COLUMNS]
        )
    ).alias("s")
    return totals.select("n_rows", "n_transfers", stacked).select(
        "s.column_name",
        "n_rows",
        "n_transfers",
        "s.n_null",
        (F.col("s.n_null") / F.col("n_transfers")).cast("double").alias("null_share"),
    )


def orphan_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger users with no account row (exact id match), with their activity."""
    tx = collapse_replays(
        transfers.filter(F.col("user_id").isNotNull()).select(
            "tx_id", "user_id", "amount_usd", "timestamp"
        )
    )
    per_user = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("total_usd"),
        F.min("timestamp").alias("first_at"),
    )
    return per_user.join(accounts.select("user_id"), "user_id", "left_anti")


def _lag_micros():
    """Arrival delay in microseconds."""
    return epoch_micros(F.col("ingested_at")) - epoch_micros(F.col("timestamp"))


def late_arrivals(transfers: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per transfer day: transfers, those arriving more than a day late, worst lag."""
    tx = collapse_replays(
        transfers.filter(F.col("timestamp").isNotNull()).select(
            "tx_id", "amount_usd", "timestamp", "ingested_at"
        )
    ).withColumn("lag", _lag_micros())
    late = F.col("lag") > late_hours * (MICROS_PER_DAY // 24)
    return tx.groupBy(calendar_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.floor(F.max("lag") / MICROS_PER_SECOND).cast("long").alias("max_lag_seconds"),
        F.coalesce(F.sum(F.when(late, F.col("amount_usd"))), F.lit(0)).cast(MONEY_SUM).alias("late_usd"),
    )


def ingest_lag_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay (rank error 1/accuracy),
    the exact maximum and the number of transfers."""
    tx = collapse_replays(
        transfers.filter(F.col("timestamp").isNotNull()).select("tx_id", "timestamp", "ingested_at")
    ).withColumn("lag", (_lag_micros() / MICROS_PER_SECOND).cast("double"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return tx.agg(
        F.count(F.lit(1)).alias("n_transfers"),
        q.alias("q"),
        F.max("lag").alias("max_seconds"),
    ).select(
        "n_transfers",
        F.col("q")[0].alias("p50_seconds"),
        F.col("q")[1].alias("p90_seconds"),
        F.col("q")[2].alias("p99_seconds"),
        "max_seconds",
    )

