"""From delivered landing lines to updated alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import rules, scoring
from ledgerwatch.operators.changes import alert_copies
from ledgerwatch.sources import feed, ledger


def feed_run(spark: SparkSession, transfers: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge ``lines`` into the ledger and screen it before and after.

    Writes ``quarantine``, ``ledger``, ``alerts`` and ``risk_scores``, replacing
    earlier ones.  Returns each distinct alert row with its number of copies
    before and after the merge.  ``transfers`` must not be read from ``out_dir``.
    """

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    written(feed.feed_quarantine(lines), "quarantine")
    merged = ledger.mark_collapsed(written(feed.upsert_ledger(transfers, feed.feed_transfers(lines)), "ledger"))
    after = written(rules.all_flags(merged), "alerts")
    written(scoring.risk_scores(after), "risk_scores")
    return written(alert_copies(rules.all_flags(transfers), after), "alert_copies")
