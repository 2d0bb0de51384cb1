"""The synthetic ledger is reproducible and follows its profile distributions."""

from pyspark.sql import functions as F

from ledgerwatch.operators import rules
from ledgerwatch.sources.synthetic import synthetic_transfers
from tests.helpers import normalized


def test_same_seed_same_rows_at_any_partitioning(spark):
    a = synthetic_transfers(spark, n_users=300, seed=7, partitions=1).collect()
    b = synthetic_transfers(spark, n_users=300, seed=7, partitions=7).collect()
    assert normalized(a) == normalized(b)
    c = synthetic_transfers(spark, n_users=300, seed=8).collect()
    assert normalized(a) != normalized(c)


def test_shapes_and_ranges(spark):
    df = synthetic_transfers(spark, n_users=3000, days=14, seed=42)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("tx_id").alias("ids"),
        F.avg((F.col("direction") == "withdrawal").cast("int")).alias("w"),
        F.min("amount_usd").alias("lo"),
        F.max("amount_usd").alias("hi"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
        F.sum(F.when((F.col("direction") == "deposit") & F.col("to_address").isNotNull(), 1).otherwise(0)).alias("bad"),
        F.min(F.length("to_address")).alias("alen"),
    ).collect()[0]
    assert row.n == row.ids
    assert 0.67 < row.w < 0.73
    assert row.lo >= 20 and row.hi <= 4_000_000
    assert str(row.t0) >= "2026-06-01" and str(row.t1) < "2026-06-15"
    assert row.bad == 0 and row.alen == 34


def test_rules_fire_on_generated_ledger(spark):
    df = synthetic_transfers(spark, n_users=400, seed=42)
    fired = {r.rule for r in rules.all_flags(df).select("rule").distinct().collect()}
    assert {"LARGE_TRANSACTION", "STRUCTURING", "SHARED_ADDRESS"} <= fired
