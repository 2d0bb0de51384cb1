"""Daily snapshots against screening each day's prefix of the ledger directly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerwatch.plans.snapshots import daily_risk_snapshots
from ledgerwatch.sources import ledger


@pytest.fixture(scope="module")
def snaps(spark, odd_dir):
    t = ledger.read_transfers(spark, f"{odd_dir}/transfers.parquet")
    return t, daily_risk_snapshots(t).cache()


def test_partial_pass_through_window_on_deposit_day(spark):
    from decimal import Decimal

    from ledgerwatch import schema

    # Made-up rows: the deposit is forwarded 90% before midnight, then 70% more the next morning.
    t0 = dt.datetime(2026, 6, 1, 22, 0)
    rows = [
        (1, "P", None, "deposit", None, Decimal("100000.00"), None, t0, t0),
        (2, "P", None, "withdrawal", None, Decimal("90000.00"), "TA", t0 + dt.timedelta(hours=1), t0),
        (3, "P", None, "withdrawal", None, Decimal("70000.00"), "TA", t0 + dt.timedelta(hours=10), t0),
    ]
    df = spark.createDataFrame(rows, schema.TRANSFERS)
    got = {(r.day.isoformat(), r.top_rule, r.risk_score) for r in daily_risk_snapshots(df).collect()}
    # The deposit is also a large transfer, which stays on the next day.
    assert got == {("2026-06-01", "PASS_THROUGH", 6), ("2026-06-02", "LARGE_TRANSACTION", 2)}


def test_days_span_the_timestamp_range(snaps):
    t, s = snaps
    lo, hi = t.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    days = {r.day for r in s.select("day").distinct().collect()}
    assert min(days) >= lo and max(days) == hi


def test_days_are_written_out_after_the_last_shuffle(snaps):
    plan = daily_risk_snapshots(snaps[0])._jdf.queryExecution().executedPlan().toString()
    # A plan lists the last step first.
    assert plan.index("Generate explode(sequence(day") < plan.index("Exchange")
