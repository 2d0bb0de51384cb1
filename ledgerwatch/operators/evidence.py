"""Audit trail: the ledger transfers that support each alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerwatch.functions.timekeys import calendar_day, hours_micros
from ledgerwatch.operators import measures as m
from ledgerwatch.operators.rules import closest_pass_through


def _rows(df: DataFrame, rule: str, address=None) -> DataFrame:
    return df.select(
        "user_id",
        F.lit(rule).alias("rule"),
        "tx_id",
        (address if address is not None else F.lit(None).cast("string")).alias("to_address"),
    )


def alert_evidence_transfers(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per (user, rule, supporting tx_id) of every alert.

    Copies of a transfer are removed from the supporting rows at the end, where
    the ledger is already narrowed down to them.
    """
    large = m.user_rows(transfers, m.amount_at_least(th.large_tx_usd), ["amount_usd"])

    band = m.user_rows(transfers, m.amount_in_band(th.band_lo_usd, th.band_hi_usd), ["amount_usd"])
    band_users = (
        band.groupBy("user_id").count().filter(F.col("count") >= th.structuring_min_count).select("user_id")
    )
    structuring = band.join(band_users, "user_id", "left_semi")

    busiest = (
        m.busiest_days(m.daily_withdrawals(transfers))
        .filter(F.col("peak") > th.rapid_fire_per_day)
        .select("user_id", F.col("busiest_day").alias("day"))
    )
    day_rows = m.user_rows(
        transfers, m.is_withdrawal() & F.col("timestamp").isNotNull(), ["timestamp"], collapse=False
    ).withColumn("day", calendar_day(F.col("timestamp")))
    rapid = day_rows.join(busiest, ["user_id", "day"], "left_semi")

    used = m.used_withdrawals(transfers, collapse=False)
    peaks = (
        m.peak_outflow(transfers, th.velocity_window_hours)
        .filter(F.col("peak_usd") >= th.velocity_24h_usd)
        .select("user_id", F.col("peak_at"))
    )
    window = hours_micros(th.velocity_window_hours)
    velocity = (
        used.join(peaks, "user_id")
        .withColumn("_end", m.epoch_micros(F.col("peak_at")))
        .filter((F.col("t") > F.col("_end") - window) & (F.col("t") <= F.col("_end")))
    )

    shared = m.shared_address_edges(m.paid_addresses(transfers), th.shared_min_users).select("to_address", "user_id")
    paying = m.user_rows(
        transfers, m.is_withdrawal() & F.col("to_address").isNotNull(), ["to_address"], collapse=False
    ).join(shared, ["to_address", "user_id"], "left_semi")

    out = m.deposit_outflow(transfers, th.pass_min_deposit_usd, th.pass_window_hours)
    best = closest_pass_through(
        out.filter(
            m.within_ratio(F.col("sent_usd"), F.col("amount_usd"), th.pass_ratio_lo, th.pass_ratio_hi)
        )
    ).withColumn("_t0", m.epoch_micros(F.col("deposit_at")))
    forwarded = (
        used.join(best.select("user_id", "_t0"), "user_id")
        .filter(
            (F.col("t") > F.col("_t0")) & (F.col("t") <= F.col("_t0") + hours_micros(th.pass_window_hours))
        )
        .select("user_id", "tx_id")
    )
    deposit = best.select("user_id", "tx_id")

    parts = [
        _rows(large, "LARGE_TRANSACTION"),
        _rows(structuring, "STRUCTURING"),
        _rows(rapid, "RAPID_FIRE"),
        _rows(velocity, "HIGH_VELOCITY"),
        _rows(paying, "SHARED_ADDRESS", F.col("to_address")),
        _rows(forwarded.unionByName(deposit), "PASS_THROUGH"),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.distinct()
