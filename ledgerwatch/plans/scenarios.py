"""The six rules under every threshold scenario of a settings table, in one job.

The ledger-sized work is done once per scenario-independent measure (daily
withdrawal peaks, peak 24-hour outflow, address user counts) and once per
distinct pass-through window; thresholds are then applied by joining the
small per-user or per-address measures with the settings table.  The settings
table holds a handful of scenarios and does not grow with the ledger, so it is
broadcast.  Only rows that can qualify somewhere (amounts at or above the
smallest large threshold, inside the widest band, deposits at or above the
smallest minimum) are paired with thresholds.  Scenarios mostly differ in one
rule, so such rows are paired once with each distinct setting of their rule, and
the resulting alerts go to all scenarios that have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS, RULE_ORDER
from ledgerwatch.functions import text
from ledgerwatch.functions.timekeys import epoch_micros, hours_micros
from ledgerwatch.operators import measures as m
from ledgerwatch.operators.intervals import interval_sums
from ledgerwatch.operators.rules import alert, closest_pass_through
from ledgerwatch.operators.scoring import risk_scores
from ledgerwatch.schema import ALERT_COLUMNS, MONEY_SUM

SCENARIO_ALERT_COLUMNS = ["scenario_id", *ALERT_COLUMNS]


def _alerts(df: DataFrame, rule: str, detail, evidence) -> DataFrame:
    return df.select("scenario_id", "user_id", alert(rule, detail, evidence).alias("a")).select(
        "scenario_id", "user_id", "a.*"
    )


def _alerts_by_setting(df: DataFrame, settings: DataFrame, by: list[str], rule: str, detail, evidence) -> DataFrame:
    """Alerts found for each setting ``by`` of a rule, for every scenario that has it."""
    found = df.select(*by, "user_id", alert(rule, detail, evidence).alias("a"))
    return found.join(_settings(settings.select("scenario_id", *by)), by).select("scenario_id", "user_id", "a.*")


def _settings(settings: DataFrame) -> DataFrame:
    return F.broadcast(settings)


def _between(transfers: DataFrame, settings: DataFrame, least: str, below: str | None = None) -> DataFrame:
    """Transfers with an amount that some scenario can accept, before any shuffle."""
    widest = settings.agg(F.min(least).alias("_lo"), *([F.max(below).alias("_hi")] if below else []))
    fits = F.col("amount_usd") >= F.col("_lo")
    return transfers.join(F.broadcast(widest), fits & (F.col("amount_usd") < F.col("_hi")) if below else fits, "left_semi")


def scenario_large(transfers: DataFrame, settings: DataFrame) -> DataFrame:
    transfers = _between(transfers, settings, "large_tx_usd")
    rows = m.user_rows(transfers, F.col("amount_usd").isNotNull(), ["amount_usd"])
    s = _settings(settings.select("large_tx_usd").distinct())
    pairs = rows.join(s, rows["amount_usd"] >= s["large_tx_usd"])
    per = pairs.groupBy("user_id", "large_tx_usd").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("amount_usd").alias("max_usd"),
        F.sum("amount_usd").alias("total_usd"),
    )
    return _alerts_by_setting(
        per,
        settings,
        ["large_tx_usd"],
        "LARGE_TRANSACTION",
        text.large_detail(F.col("n"), F.col("large_tx_usd")),
        text.large_evidence(F.col("max_usd"), F.col("total_usd")),
    )


def scenario_structuring(transfers: DataFrame, settings: DataFrame) -> DataFrame:
    th = DEFAULT_THRESHOLDS
    transfers = _between(transfers, settings, "band_lo_usd", "band_hi_usd")
    rows = m.user_rows(transfers, F.col("amount_usd").isNotNull(), ["amount_usd", "timestamp"])
    limits = ["band_lo_usd", "band_hi_usd"]
    s = _settings(settings.select(*limits).distinct())
    band = rows.join(
        s, (rows["amount_usd"] >= s["band_lo_usd"]) & (rows["amount_usd"] < s["band_hi_usd"])
    )
    key = ["user_id", *limits]
    counts = (
        band.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= th.structuring_min_count)
    )
    order = Window.partitionBy(*key).orderBy(F.col("timestamp").asc_nulls_last(), F.col("tx_id"))
    first = band.withColumn("rn", F.row_number().over(order)).filter(
        F.col("rn") <= th.evidence_amounts
    )
    listed = first.groupBy(*key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rn", "amount_usd"))), lambda x: x["amount_usd"]
        ).alias("amounts")
    )
    joined = counts.join(listed, key)
    return _alerts_by_setting(
        joined,
        settings,
        limits,
        "STRUCTURING",
        text.structuring_detail(F.col("n"), F.col("band_lo_usd"), F.col("band_hi_usd")),
        text.structuring_evidence(F.col("amounts")),
    )


def scenario_outflows(transfers: DataFrame, settings: DataFrame) -> DataFrame:
    """Rapid-fire and velocity alerts, from one pass over the withdrawals."""
    days = m.daily_outflows(transfers, before_hours=DEFAULT_THRESHOLDS.velocity_window_hours)
    s = _settings(settings.select("scenario_id", "rapid_fire_per_day", "velocity_24h_usd"))
    count, per_day = F.col("busiest.n"), F.col("rapid_fire_per_day")
    peak, limit = F.col("peak_usd"), F.col("velocity_24h_usd")
    rapid = alert(
        "RAPID_FIRE",
        text.rapid_fire_detail(count, per_day),
        text.rapid_fire_evidence(F.date_from_unix_date(-F.col("busiest.before"))),
    )
    velocity = alert("HIGH_VELOCITY", text.velocity_detail(peak, limit), text.velocity_evidence(F.col("outflow_usd")))
    raised = F.array(F.when(count > per_day, rapid), F.when(peak >= limit, velocity))
    users = m.add_up_outflows(days).join(s, (count > per_day) | (peak >= limit))
    return users.select("scenario_id", "user_id", F.inline(F.array_compact(raised)))


def scenario_shared(transfers: DataFrame, settings: DataFrame) -> DataFrame:
    fewest = settings.agg(F.min("shared_min_users")).scalar()
    s = _settings(settings.select("scenario_id", "shared_min_users"))
    pairs = m.shared_address_edges(m.paid_addresses(transfers), fewest).join(s, F.col("n_users") >= s["shared_min_users"])
    return _alerts(
        pairs,
        "SHARED_ADDRESS",
        text.shared_detail(F.col("n_users")),
        text.shared_evidence(F.col("to_address"), F.col("n_users"), DEFAULT_THRESHOLDS.address_prefix_chars),
    )


def scenario_pass_through(transfers: DataFrame, settings: DataFrame) -> DataFrame:
    # Copies of deposits and withdrawals are removed inside the shuffle of the sums.
    deposits = m.user_rows(
        _between(transfers, settings, "pass_min_deposit_usd"),
        m.is_deposit() & F.col("timestamp").isNotNull() & F.col("amount_usd").isNotNull(),
        ["amount_usd", "timestamp"],
        collapse=False,
    )
    # One query per (deposit, window length) that some scenario can accept.
    windows = _settings(settings.groupBy("pass_window_hours").agg(F.min("pass_min_deposit_usd").alias("least")))
    queries = (
        deposits.join(windows, F.col("amount_usd") >= F.col("least"))
        .withColumn("t", epoch_micros(F.col("timestamp")))
        .withColumn("qid", F.struct("tx_id", "pass_window_hours"))
    )
    withdrawals = m.used_withdrawals(transfers, collapse=False).select("tx_id", "user_id", "t", "amount_usd")
    sums = interval_sums(
        withdrawals,
        queries,
        key="user_id",
        time="t",
        values={"sent_usd": "amount_usd"},
        query_id="qid",
        lower=F.lit(0).cast("long"),
        upper=hours_micros(F.col("pass_window_hours")),
        payload=["user_id", "timestamp", "amount_usd"],
        collapse=True,
        data_id="tx_id",
    ).select(
        "qid.*",
        "user_id",
        F.col("timestamp").alias("deposit_at"),
        "amount_usd",
        F.col("sent_usd").cast(MONEY_SUM).alias("sent_usd"),
    )
    limits = ["pass_window_hours", "pass_min_deposit_usd", "pass_ratio_lo", "pass_ratio_hi"]
    accepted = (F.col("amount_usd") >= F.col("pass_min_deposit_usd")) & m.within_ratio(
        F.col("sent_usd"), F.col("amount_usd"), F.col("pass_ratio_lo"), F.col("pass_ratio_hi")
    )
    candidates = sums.join(_settings(settings.select(*limits).distinct()), "pass_window_hours").filter(accepted)
    best = closest_pass_through(candidates, ("user_id", *limits)).withColumn(
        "pct", text.half_even_percent(F.col("sent_usd"), F.col("amount_usd"))
    )
    return _alerts_by_setting(
        best,
        settings,
        limits,
        "PASS_THROUGH",
        text.pass_through_detail(F.col("amount_usd"), F.col("sent_usd"), F.col("pass_window_hours"), F.col("pct")),
        text.pass_through_evidence(F.col("deposit_at"), F.col("pct")),
    )


SCENARIO_RULES = (
    scenario_large,
    scenario_structuring,
    scenario_outflows,
    scenario_shared,
    scenario_pass_through,
)


def scenario_flags(transfers: DataFrame, settings: DataFrame) -> DataFrame:
    """Alerts of every scenario, with texts showing that scenario's thresholds."""
    parts = [rule(transfers, settings).select(*SCENARIO_ALERT_COLUMNS) for rule in SCENARIO_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scenario_scores(flags: DataFrame) -> DataFrame:
    """Risk scores per (scenario, user)."""
    return risk_scores(flags, by=("scenario_id",))


def threshold_sweep(flags: DataFrame, settings: DataFrame) -> DataFrame:
    """Alerts and flagged users per (scenario, rule), zero where a rule is silent."""
    counts = flags.groupBy("scenario_id", "rule").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("user_id").alias("n_users")
    )
    grid = settings.select(
        "scenario_id", "scenario_name", F.explode(F.array(*[F.lit(r) for r in RULE_ORDER])).alias("rule")
    )
    return grid.join(counts, ["scenario_id", "rule"], "left").select(
        "scenario_id",
        "scenario_name",
        "rule",
        F.coalesce("n_alerts", F.lit(0)).cast("long").alias("n_alerts"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def scenario_flag_diff(flags: DataFrame, settings: DataFrame, default_id: int = 1) -> DataFrame:
    """(scenario, user, rule) held in exactly one of a scenario and the default."""
    held = flags.select("scenario_id", "user_id", "rule").distinct()
    default = held.filter(F.col("scenario_id") == default_id).select("user_id", "rule")
    others = held.filter(F.col("scenario_id") != default_id)
    added = others.join(default, ["user_id", "rule"], "left_anti").withColumn("change", F.lit("added"))
    ids = _settings(settings.select("scenario_id").filter(F.col("scenario_id") != default_id))
    expected = default.join(ids)
    removed = expected.join(others, ["scenario_id", "user_id", "rule"], "left_anti").withColumn(
        "change", F.lit("removed")
    )
    cols = ["scenario_id", "user_id", "rule", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))
