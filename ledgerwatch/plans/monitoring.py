"""The monitoring job: ledger in; alerts, scores, summaries and exports out.

Stages are separated by written tables: the typed ledger is written once and
read back for the rules, and the alerts are written once and read back for
scores, summaries and exports.  Each read starts a fresh, short lineage, so a
lost executor recomputes at most one stage, and the alerts are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schema
from ledgerwatch.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerwatch.operators import reports, rules, scoring
from ledgerwatch.sources import export, ledger


@dataclass(frozen=True)
class MonitoringOutputs:
    """Locations written by one monitoring run under its output folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def csv(self, name: str) -> str:
        return f"{self.root}/csv/{name}"


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def export_csv(
    spark: SparkSession, transfers: DataFrame, out_dir: str, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Write the ledger, alerts and scores as CSV; return the alerts read back."""
    out = MonitoringOutputs(out_dir)
    flags_path = out.table("alerts")
    write_table(rules.all_flags(transfers, th), flags_path)
    flags = spark.read.schema(schema.ALERTS).parquet(flags_path)
    export.write_csv(ledger.transactions(transfers), out.csv("ledger"))
    export.write_csv(flags, out.csv("alerts"))
    export.write_csv(scoring.risk_scores(flags), out.csv("risk_scores"))
    return export.read_csv(spark, out.csv("alerts"), schema.ALERTS)


def monitoring_run(
    spark: SparkSession,
    transfers_path: str,
    out_dir: str,
    th: Thresholds = DEFAULT_THRESHOLDS,
    top_k: int = 5,
) -> DataFrame:
    """Run the whole screen and return the risk scores read back from the output."""
    out = MonitoringOutputs(out_dir)
    transfers = ledger.read_transfers(spark, transfers_path)

    write_table(ledger.transactions(transfers), out.table("ledger"))
    typed = ledger.mark_collapsed(spark.read.schema(schema.TRANSFERS).parquet(out.table("ledger")))

    write_table(rules.all_flags(typed, th), out.table("alerts"))
    flags = spark.read.schema(schema.ALERTS).parquet(out.table("alerts"))

    write_table(scoring.risk_scores(flags), out.table("risk_scores"))
    scores = spark.read.schema(schema.RISK_SCORES).parquet(out.table("risk_scores"))

    write_table(reports.monitoring_kpis(typed, flags), out.table("kpis"))
    write_table(reports.alerts_by_rule(flags), out.table("alerts_by_rule"))
    write_table(reports.top_risk_users(scores, top_k), out.table("top_risk_users"))

    export.write_csv(typed, out.csv("ledger"))
    export.write_csv(flags, out.csv("alerts"))
    export.write_csv(scores, out.csv("risk_scores"))
    return spark.read.schema(schema.RISK_SCORES).parquet(out.table("risk_scores"))
