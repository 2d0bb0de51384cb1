"""Risk scores as of the end of every calendar day, in one pass over the ledger.

A snapshot for day D screens only rows timestamped before D + 1 day.  Scores
depend on how many alerts of each rule a user holds, not on their texts, and
the rules are prefix-monotone except pass-through:

- large, structuring, rapid fire and velocity fire from a first day on (the
  day of the first large transfer, of the second band transfer, of the first
  busy day, of the first withdrawal whose trailing window reaches the limit);
- a shared-address alert for (user, address) exists from the later of the
  day the user first paid the address and the day the address gained its
  last needed user;
- a deposit's outflow window is cut at midnight on its own day and complete
  from the next day on, so a deposit qualifies on its day by its partial sum
  and on every later day by its full sum.

Each (user, rule) becomes a run of days.  Runs are added up by user at the days
where a score changes, and only the scores are expanded with ``sequence``, so the
work grows with the ledger plus the output, never with one pass per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS, RULE_ORDER, RULE_SEVERITY, SEVERITY_WEIGHTS, Thresholds
from ledgerwatch.functions.timekeys import MICROS_PER_DAY, calendar_day, epoch_micros, hours_micros
from ledgerwatch.operators import measures as m
from ledgerwatch.operators.intervals import interval_sums


def _first_day(df: DataFrame, rule: str, day: Column) -> DataFrame:
    return df.groupBy("user_id").agg(F.min(day).alias("from_day")).select(
        "user_id", F.lit(rule).alias("rule"), "from_day", F.lit(None).cast("date").alias("only_day")
    )


def rule_days(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """(user_id, rule, from_day, only_day): one alert of ``rule`` on every day
    from ``from_day`` on, or on ``only_day`` alone (pass-through partial windows)."""
    timed = transfers.filter(F.col("timestamp").isNotNull())
    day = calendar_day(F.col("timestamp"))

    large = _first_day(
        m.user_rows(timed, m.amount_at_least(th.large_tx_usd), ["timestamp"]), "LARGE_TRANSACTION", day
    )

    band = m.user_rows(timed, m.amount_in_band(th.band_lo_usd, th.band_hi_usd), ["timestamp"])
    order = Window.partitionBy("user_id").orderBy("timestamp", "tx_id")
    nth = band.withColumn("rn", F.row_number().over(order)).filter(
        F.col("rn") == th.structuring_min_count
    )
    structuring = _first_day(nth, "STRUCTURING", day)

    busy = m.daily_withdrawals(timed).filter(F.col("n_withdrawals") > th.rapid_fire_per_day)
    rapid = _first_day(busy, "RAPID_FIRE", F.col("day"))

    series = m.trailing_outflow(timed, th.velocity_window_hours).filter(
        F.col("window_usd") >= th.velocity_24h_usd
    )
    velocity = _first_day(series, "HIGH_VELOCITY", day)

    paid = (
        timed.filter(F.col("user_id").isNotNull() & m.is_withdrawal() & F.col("to_address").isNotNull())
        .groupBy("to_address", "user_id")
        .agg(F.min(day).alias("paid_day"))
    )
    kth = Window.partitionBy("to_address").orderBy("paid_day", "user_id")
    shared_day = (
        paid.withColumn("rn", F.row_number().over(kth))
        .filter(F.col("rn") == th.shared_min_users)
        .select("to_address", F.col("paid_day").alias("shared_day"))
    )
    shared = paid.join(shared_day, "to_address").select(
        "user_id",
        F.lit("SHARED_ADDRESS").alias("rule"),
        F.greatest("paid_day", "shared_day").alias("from_day"),
        F.lit(None).cast("date").alias("only_day"),
    )

    passing = pass_through_days(timed, th)
    return large.unionByName(structuring).unionByName(rapid).unionByName(velocity).unionByName(
        shared
    ).unionByName(passing)


def pass_through_days(timed: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Pass-through runs: partial windows on the deposit's day, full ones after.

    A window of ``pass_window_hours`` can span several midnights; every cut
    before the window closes is a separate query of its own day.
    """
    deposits = m.user_rows(
        timed, m.is_deposit() & m.amount_at_least(th.pass_min_deposit_usd), ["amount_usd", "timestamp"]
    ).withColumn("t", epoch_micros(F.col("timestamp")))
    window = hours_micros(th.pass_window_hours)
    day0 = F.unix_date(calendar_day(F.col("timestamp"))).cast("long")
    # Cut k (k = 0, 1, ...) ends just before midnight k + 1 days after the deposit's day.
    n_cuts = F.floor((F.col("t") + window) / MICROS_PER_DAY).cast("long") - day0
    cuts = deposits.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), n_cuts)))
    end_of_cut = (day0 + F.col("k") + 1) * MICROS_PER_DAY - 1
    queries = cuts.withColumn(
        "upper", F.least(end_of_cut - F.col("t"), window)
    ).withColumn("full", end_of_cut - F.col("t") >= window).withColumn(
        "qid", F.struct("tx_id", "k")
    ).withColumn("cut_day", F.date_from_unix_date((day0 + F.col("k")).cast("int")))
    withdrawals = m.used_withdrawals(timed, collapse=False).select("tx_id", "user_id", "t", "amount_usd")
    sums = interval_sums(
        withdrawals,
        queries,
        key="user_id",
        time="t",
        values={"sent_usd": "amount_usd"},
        query_id="qid",
        lower=F.lit(0).cast("long"),
        upper=F.col("upper"),
        payload=["user_id", "amount_usd", "full", "cut_day"],
        collapse=True,
        data_id="tx_id",
    )
    ok = sums.filter(
        m.within_ratio(F.col("sent_usd"), F.col("amount_usd"), th.pass_ratio_lo, th.pass_ratio_hi)
    )
    return ok.select(
        "user_id",
        F.lit("PASS_THROUGH").alias("rule"),
        F.when(F.col("full"), F.col("cut_day")).alias("from_day"),
        F.when(~F.col("full"), F.col("cut_day")).alias("only_day"),
    )


def daily_risk_snapshots(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per (day, flagged user) with the scores of that day's snapshot."""
    timed = transfers.filter(F.col("timestamp").isNotNull())
    span = timed.agg(
        F.min(calendar_day(F.col("timestamp"))).alias("lo"), F.max(calendar_day(F.col("timestamp"))).alias("hi")
    ).first()
    if span.lo is None:
        return timed.sparkSession.createDataFrame(
            [], "day date, user_id string, risk_score bigint, n_flags bigint, top_rule string"
        )
    last = F.lit(span.hi)
    # Each run adds an alert on its first day and, if it is one day long, takes it back on the next.
    begins = F.struct(F.coalesce("from_day", "only_day").alias("day"), F.lit(1).alias("gain"))
    ends = F.when(F.col("only_day").isNotNull(), F.struct(F.date_add("only_day", 1).alias("day"), F.lit(-1).alias("gain")))
    changes = (
        rule_days(transfers, th)
        .select("user_id", "rule", F.inline(F.array_compact(F.array(begins, ends))))
        .filter(F.col("day") <= last)
        .groupBy("user_id", "day")
        .agg(*(F.sum(F.when(F.col("rule") == r, F.col("gain")).otherwise(0)).alias(r) for r in RULE_ORDER))
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    held = changes.select(
        "user_id",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"),
        *(F.sum(r).over(so_far).alias(r) for r in RULE_ORDER),
    )
    # Shared-address alerts count once per address; other rules hold at most one alert a day.
    n = {r: F.col(r) if r == "SHARED_ADDRESS" else F.least(F.col(r), F.lit(1)) for r in RULE_ORDER}
    weight = {r: SEVERITY_WEIGHTS[RULE_SEVERITY[r]] for r in RULE_ORDER}
    # The heaviest rule comes first, and of equal ones the later.
    ranked = sorted(RULE_ORDER, key=lambda r: (weight[r], RULE_ORDER.index(r)), reverse=True)
    scores = held.select(
        "user_id",
        "day",
        "until",
        reduce(Column.__add__, (n[r] * weight[r] for r in RULE_ORDER)).cast("long").alias("risk_score"),
        reduce(Column.__add__, n.values()).cast("long").alias("n_flags"),
        F.coalesce(*(F.when(F.col(r) > 0, F.lit(r)) for r in ranked)).alias("top_rule"),
    )
    # Days are written out last, so none of them is shuffled.
    days = F.explode(F.sequence("day", "until")).alias("day")
    return scores.filter("n_flags > 0").select(days, "user_id", "risk_score", "n_flags", "top_rule")
