"""The six screening rules and the alert table.

A rule is a function from the typed ledger (replays allowed) to alerts with
the five string columns ``user_id, rule, severity, detail, evidence``.  Each
computes a threshold-free measure (``measures``), applies its thresholds and
renders the explanation text with JVM-side string functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS, RULE_SEVERITY, Thresholds
from ledgerwatch.functions import text
from ledgerwatch.operators import measures as m
from ledgerwatch.schema import ALERT_COLUMNS

Rule = Callable[[DataFrame, Thresholds], DataFrame]


def alert(rule: str, detail: Column, evidence: Column) -> Column:
    """An alert without its user, as one value."""
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(RULE_SEVERITY[rule]).alias("severity"),
        detail.alias("detail"),
        evidence.alias("evidence"),
    )


def _alerts(df: DataFrame, rule: str, detail: Column, evidence: Column) -> DataFrame:
    extra = [F.col("_address")] if "_address" in df.columns else []
    return df.select(
        F.col("user_id"),
        F.lit(rule).alias("rule"),
        F.lit(RULE_SEVERITY[rule]).alias("severity"),
        detail.alias("detail"),
        evidence.alias("evidence"),
        *extra,
    )


def large_transactions(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Users with transfers at or above the large threshold, either direction."""
    rows = m.user_rows(transfers, m.amount_at_least(th.large_tx_usd), ["amount_usd"])
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("amount_usd").alias("max_usd"),
        F.sum("amount_usd").alias("total_usd"),
    )
    return large_alerts(per_user, th)


def large_alerts(per_user: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Large-transfer alerts from per-user ``n, max_usd, total_usd``."""
    return _alerts(
        per_user,
        "LARGE_TRANSACTION",
        text.large_detail(F.col("n"), F.lit(th.large_tx_usd)),
        text.large_evidence(F.col("max_usd"), F.col("total_usd")),
    )


def first_rows(rows: DataFrame, k: int, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The first ``k`` rows per group by (timestamp, tx_id), null times last, numbered as ``rn``.

    ``row_number() <= k`` is planned with a map-side partial group limit, so
    each map task ships at most ``k`` rows per group.
    """
    order = Window.partitionBy(*by).orderBy(F.col("timestamp").asc_nulls_last(), F.col("tx_id"))
    return rows.withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= k)


def first_amounts(rows: DataFrame, k: int, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The amounts of the first ``k`` rows per group, in order."""
    return first_rows(rows, k, by).groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rn", "amount_usd"))), lambda s: s["amount_usd"]
        ).alias("amounts")
    )


def structuring(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Users with repeated transfers just below the threshold (no time window)."""
    band = m.user_rows(
        transfers, m.amount_in_band(th.band_lo_usd, th.band_hi_usd), ["amount_usd", "timestamp"]
    )
    counts = (
        band.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= th.structuring_min_count)
    )
    return structuring_alerts(counts.join(first_amounts(band, th.evidence_amounts), "user_id"), th)


def structuring_alerts(per_user: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Structuring alerts from per-user ``n`` and the first ``amounts`` in the band."""
    return _alerts(
        per_user.filter(F.col("n") >= th.structuring_min_count),
        "STRUCTURING",
        text.structuring_detail(F.col("n"), F.lit(th.band_lo_usd), F.lit(th.band_hi_usd)),
        text.structuring_evidence(F.col("amounts")),
    )


def rapid_fire(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Users with more than the daily limit of withdrawals on a calendar day."""
    return rapid_fire_alerts(m.busiest_days(m.daily_withdrawals(transfers)), th)


def rapid_fire_alerts(per_user: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rapid-fire alerts from per-user ``peak`` and ``busiest_day``."""
    return _alerts(
        per_user.filter(F.col("peak") > th.rapid_fire_per_day),
        "RAPID_FIRE",
        text.rapid_fire_detail(F.col("peak"), F.lit(th.rapid_fire_per_day)),
        text.rapid_fire_evidence(F.col("busiest_day")),
    )


def high_velocity(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Users whose trailing 24-hour withdrawal total reaches the velocity limit."""
    return velocity_alerts(m.peak_outflow(transfers, th.velocity_window_hours), th)


def velocity_alerts(per_user: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Velocity alerts from per-user ``peak_usd`` and ``total_usd``."""
    return _alerts(
        per_user.filter(F.col("peak_usd") >= th.velocity_24h_usd),
        "HIGH_VELOCITY",
        text.velocity_detail(F.col("peak_usd"), F.lit(th.velocity_24h_usd)),
        text.velocity_evidence(F.col("total_usd")),
    )


def shared_addresses(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One alert per (shared address, user paying it).

    The join of the address counts with the edges of shared addresses is an
    equi-join that AQE splits if one address is paid by very many users.
    """
    return shared_alerts(m.paid_addresses(transfers), th)


def shared_alerts(
    pairs: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    keep_address: bool = False,
    hashes: DataFrame | None = None,
) -> DataFrame:
    """Shared-address alerts from (to_address, user_id) pairs, which may repeat.

    ``hashes`` limits the addresses, see ``measures.shared_address_edges``.

    ``keep_address`` adds the full address as a sixth column, for callers that
    later replace the alerts of particular addresses.
    """
    shared = m.shared_address_edges(pairs, th.shared_min_users, hashes)
    alerts = shared_pair_alerts(shared, th, keep_address=True)
    return alerts if keep_address else alerts.select(*ALERT_COLUMNS)


def shared_pair_alerts(
    pairs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS, keep_address: bool = False
) -> DataFrame:
    """Alerts of users and shared addresses, ``(to_address, user_id, n_users)``."""
    alerts = _alerts(
        pairs.withColumn("_address", F.col("to_address")),
        "SHARED_ADDRESS",
        text.shared_detail(F.col("n_users")),
        text.shared_evidence(F.col("to_address"), F.col("n_users"), th.address_prefix_chars),
    )
    return alerts if keep_address else alerts.select(*ALERT_COLUMNS)


def closest_pass_through(candidates: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per group, the candidate with the smallest |ratio - 1|, then earliest, then smallest id."""
    key = F.struct(
        m.ratio_distance(F.col("sent_usd"), F.col("amount_usd")).alias("d"),
        F.col("deposit_at"),
        F.col("tx_id"),
    )
    payload = F.struct("tx_id", "deposit_at", "amount_usd", "sent_usd")
    return candidates.groupBy(*by).agg(F.min_by(payload, key).alias("best")).select(
        *by, "best.*"
    )


def pass_through(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Users who forward a material deposit straight back out."""
    out = m.deposit_outflow(transfers, th.pass_min_deposit_usd, th.pass_window_hours)
    qualifying = out.filter(
        m.within_ratio(F.col("sent_usd"), F.col("amount_usd"), th.pass_ratio_lo, th.pass_ratio_hi)
    )
    return pass_through_alerts(closest_pass_through(qualifying), th)


def pass_through_alerts(per_user: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Pass-through alerts from each user's closest ``deposit_at, amount_usd, sent_usd``."""
    return _alerts(
        per_user.withColumn("pct", text.half_even_percent(F.col("sent_usd"), F.col("amount_usd"))),
        "PASS_THROUGH",
        text.pass_through_detail(
            F.col("amount_usd"), F.col("sent_usd"), F.lit(th.pass_window_hours), F.col("pct")
        ),
        text.pass_through_evidence(F.col("deposit_at"), F.col("pct")),
    )


def outflow_alerts(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Alerts of ``rapid_fire``, ``high_velocity`` and ``pass_through``, with one shuffle of the ledger for all three."""
    days = m.daily_outflows(
        transfers,
        th.pass_min_deposit_usd,
        th.pass_ratio_lo,
        th.pass_ratio_hi,
        th.velocity_window_hours,
        th.pass_window_hours,
    )
    return outflow_alerts_of(m.add_up_outflows(days), th)


def outflow_alerts_of(per_user: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The alerts of ``outflow_alerts`` from per-user ``busiest, peak_usd, outflow_usd, closest``."""
    peak, closest = F.col("busiest.n"), F.col("closest")
    pct = text.half_even_percent(closest["sent_usd"], closest["amount_usd"])
    found = {
        "RAPID_FIRE": (
            peak > th.rapid_fire_per_day,
            text.rapid_fire_detail(peak, F.lit(th.rapid_fire_per_day)),
            text.rapid_fire_evidence(F.date_from_unix_date(-F.col("busiest.before"))),
        ),
        "HIGH_VELOCITY": (
            F.col("peak_usd") >= th.velocity_24h_usd,
            text.velocity_detail(F.col("peak_usd"), F.lit(th.velocity_24h_usd)),
            text.velocity_evidence(F.col("outflow_usd")),
        ),
        "PASS_THROUGH": (
            closest.isNotNull(),
            text.pass_through_detail(closest["amount_usd"], closest["sent_usd"], F.lit(th.pass_window_hours), pct),
            text.pass_through_evidence(closest["deposit_at"], pct),
        ),
    }
    alerts = [F.when(raised, alert(rule, *texts)) for rule, (raised, *texts) in found.items()]
    return per_user.select("user_id", F.inline(F.array_compact(F.array(*alerts))))


# Built-in rules in evaluation order.
RULES: tuple[Rule, ...] = (
    large_transactions,
    structuring,
    rapid_fire,
    high_velocity,
    shared_addresses,
    pass_through,
)

# The rules that ``outflow_alerts`` screens together.
OUTFLOW_RULES: tuple[Rule, ...] = (rapid_fire, high_velocity, pass_through)


def all_flags(
    transfers: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[Rule] = RULES,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Bag union of every rule's alerts; duplicates are kept.

    Callers extend the screen by passing ``extra_rules``: any function of
    ``(transfers, thresholds)`` returning the five alert columns.
    """
    screens = [*rules, *extra_rules]
    if all(screens.count(rule) == 1 for rule in OUTFLOW_RULES):
        screens = [rule for rule in screens if rule not in OUTFLOW_RULES] + [outflow_alerts]
    parts = [rule(transfers, th).select(*ALERT_COLUMNS) for rule in screens]
    return reduce(DataFrame.unionByName, parts)
