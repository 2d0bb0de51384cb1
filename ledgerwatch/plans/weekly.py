"""Monitoring by calendar week, each week as if the ledger held nothing else.

All weeks are screened in one pass; no window, count or shared address reaches
across the edge of a week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema
from ledgerwatch.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerwatch.operators import measures as m
from ledgerwatch.operators import periods, scoring


def week_of(time: Column) -> Column:
    """The Monday of a time's week."""
    return F.to_date(F.date_trunc("week", F.to_date(time)))


def _week_alerts(transfers: DataFrame, th: Thresholds) -> DataFrame:
    """Alerts whose users carry their week in front of their id."""
    dated = transfers.filter("timestamp IS NOT NULL").withColumn("period", week_of(F.col("timestamp")))
    paid = F.col("user_id").isNotNull() & m.is_withdrawal() & F.col("to_address").isNotNull()
    edges = dated.filter(paid).select("period", "to_address", "user_id").distinct()
    return periods.user_alerts(dated, th).unionAll(periods.address_alerts(edges, th))


def weekly_flags(transfers: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The alerts of each week with its Monday, ``week_start``; rows without time are left out."""
    return periods.with_period(_week_alerts(transfers, th), "week_start")


def weekly_run(
    spark: SparkSession,
    transfers: DataFrame,
    out_dir: str,
    weeks: Sequence[dt.date] | None = None,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write alerts and risk scores by week; returns all weeks' alerts read back.

    With ``weeks`` (Mondays), only these are screened and only their outputs
    replaced, also if nothing is left to report.
    """
    tables = {"alerts": schema.ALERTS, "risk_scores": schema.RISK_SCORES}
    if weeks is not None:
        transfers = transfers.filter(week_of(F.col("timestamp")).isin(*weeks))
    screened = f"{out_dir}/screened"
    _week_alerts(transfers, th).write.mode("overwrite").parquet(screened)
    flags = spark.read.schema(schema.ALERTS).parquet(screened)
    for name, rows in {"alerts": flags, "risk_scores": scoring.risk_scores(flags)}.items():
        found = periods.with_period(rows, "week_start").select("week_start", *tables[name].fieldNames())
        if weeks is None:
            found.write.mode("overwrite").partitionBy("week_start").parquet(f"{out_dir}/{name}")
        for week in weeks or ():
            one = found.filter(F.col("week_start") == F.lit(week)).drop("week_start")
            one.write.mode("overwrite").parquet(f"{out_dir}/{name}/week_start={week}")
    return read_weeks(spark, out_dir, "alerts")


def read_weeks(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The ``alerts`` or ``risk_scores`` of all weeks written to ``out_dir``."""
    rows = schema.ALERTS if table == "alerts" else schema.RISK_SCORES
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.fields)
    found = spark.read.schema(f"{columns}, week_start date").parquet(f"{out_dir}/{table}")
    return found.select("week_start", *rows.fieldNames())
