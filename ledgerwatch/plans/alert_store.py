"""A persistent alert store merged after every monitoring run.

The store keeps one row per (user_id, rule, evidence) ever alerted, with the
time it was first and last seen, whether the latest run still raised it and
how many identical alerts that run raised.  Each merge is one full outer join
on the key between the store and the run's alerts (reduced per key first),
written as a new version so a failed merge never damages the previous one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["user_id", "rule", "evidence"]
STORE_SCHEMA = (
    "user_id string, rule string, evidence string, severity string, detail string, "
    "n_copies bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, active boolean"
)


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORE_SCHEMA)


def merge_alerts(store: DataFrame, alerts: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The store after a run at ``run_at`` raised ``alerts``."""
    run = F.lit(run_at).cast("timestamp_ntz")
    fresh = alerts.groupBy(*KEY).agg(
        F.max("severity").alias("n_severity"),
        F.max("detail").alias("n_detail"),
        F.count(F.lit(1)).alias("n_n"),
    )
    joined = store.join(fresh, KEY, "full_outer")
    seen = F.col("n_n").isNotNull()
    return joined.select(
        *KEY,
        F.when(seen, F.col("n_severity")).otherwise(F.col("severity")).alias("severity"),
        F.when(seen, F.col("n_detail")).otherwise(F.col("detail")).alias("detail"),
        F.when(seen, F.col("n_n")).otherwise(F.col("n_copies")).alias("n_copies"),
        F.coalesce(F.col("first_seen"), run).alias("first_seen"),
        F.when(seen, run).otherwise(F.col("last_seen")).alias("last_seen"),
        seen.alias("active"),
    )


def latest_store(spark: SparkSession, store_dir: str) -> tuple[int, DataFrame]:
    """Number and rows of the newest version in ``store_dir``; 0 and none where there is no store yet."""
    try:
        versions = spark.read.schema(f"{STORE_SCHEMA}, v int").parquet(store_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # an unreadable store must not look like a new one
            raise
        return 0, empty_store(spark)
    latest = versions.agg(F.max("v")).first()[0] or 0
    return latest, versions.filter(F.col("v") == latest).drop("v")


def upsert_runs(
    spark: SparkSession,
    runs: list[tuple[dt.datetime, DataFrame]],
    store_dir: str,
) -> DataFrame:
    """Merge successive runs into the store in ``store_dir``, each as a new version; return the last.

    Runs that are not newer than the last run in the store are left out, so
    repeating a call changes nothing.
    """
    version, store = latest_store(spark, store_dir)
    known = store.agg(F.max("last_seen")).first()[0]
    for run_at, alerts in runs:
        if known is not None and run_at <= known:
            continue
        version += 1
        path = f"{store_dir}/v={version}"
        # Appending keeps a version without alerts, which reads as if it were not there.
        merge_alerts(store, alerts, run_at).write.mode("append").parquet(path)
        store = spark.read.schema(STORE_SCHEMA).parquet(path)
    return store
