"""What every possible threshold of each rule would flag, and how reviews judged those users."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerwatch.operators import measures as m
from ledgerwatch.operators.profiles import latest_outcomes
from ledgerwatch.schema import MONEY_SUM
from ledgerwatch.session import stored


def totals_from_above(rows: DataFrame, group: str, value: str, counts: list[str]) -> DataFrame:
    """``rows`` with each of ``counts`` replaced by its total over rows of ``value`` or higher.

    ``rows`` has one row for each ``group`` and ``value``.  It is written in ranges
    of both; a total is then the rest of its range plus the ranges above, so a
    group with very many values is spread over many tasks.
    """
    ranged = stored(
        rows.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()), "calibration"
    )
    above = Window.partitionBy(group).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy(group, "_range")
        .agg(*(F.sum(c).alias(f"_{c}") for c in counts))
        .select(group, "_range", *(F.coalesce(F.sum(f"_{c}").over(above), F.lit(0)).alias(f"_{c}") for c in counts))
    )
    inside = Window.partitionBy(group, "_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.select(group, "_range", value, *(F.sum(c).over(inside).alias(c) for c in counts))
    return totals.join(ranges, [group, "_range"]).select(
        group, value, *((F.col(c) + F.col(f"_{c}")).alias(c) for c in counts)
    )


def rule_measures(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``(rule, user_id, measure)``: what each rule compares with its threshold, where above 0.

    Pass-through measures the largest deposit, of any size, that was forwarded
    within the rule's time and ratio.
    """
    amounts = transfers.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.max("amount_usd").alias("measure"))
    band = m.user_rows(transfers, m.amount_in_band(th.band_lo_usd, th.band_hi_usd), [])
    edges = m.address_edges(transfers)
    shared = edges.join(m.address_users(edges), "to_address")
    forwarded = m.pass_through_candidates(
        transfers, Decimal("0.01"), th.pass_window_hours, th.pass_ratio_lo, th.pass_ratio_hi
    )
    per_rule = {
        "LARGE_TRANSACTION": amounts,
        "STRUCTURING": band.groupBy("user_id").agg(F.count("*").alias("measure")),
        "RAPID_FIRE": m.busiest_days(m.daily_withdrawals(transfers)).withColumnRenamed("peak", "measure"),
        "HIGH_VELOCITY": m.peak_outflow(transfers, th.velocity_window_hours).withColumnRenamed("peak_usd", "measure"),
        "SHARED_ADDRESS": shared.groupBy("user_id").agg(F.max("n_users").alias("measure")),
        "PASS_THROUGH": forwarded.groupBy("user_id").agg(F.max("amount_usd").alias("measure")),
    }
    parts = [
        rows.select(F.lit(rule).alias("rule"), "user_id", F.col("measure").cast(MONEY_SUM).alias("measure"))
        for rule, rows in per_rule.items()
    ]
    return reduce(DataFrame.unionAll, parts).filter("measure > 0")


def threshold_calibration(transfers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(rule, threshold, n_users, n_confirmed, n_cleared)`` for each value a user reaches.

    Counts are of users at or above the threshold, and of those whose latest
    concluded review confirmed or cleared them.
    """
    judged = rule_measures(transfers).join(latest_outcomes(reviews), "user_id", "left")
    counts = judged.groupBy("rule", F.col("measure").alias("threshold")).agg(
        F.count("*").alias("n_users"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_confirmed"),
        F.count(F.when(F.col("label") == 0, 1)).alias("n_cleared"),
    )
    return totals_from_above(counts, "rule", "threshold", ["n_users", "n_confirmed", "n_cleared"])
