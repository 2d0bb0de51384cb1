"""Differences between two alert tables, counted over whole alert rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import ALERT_COLUMNS


def alert_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct alert row of either table with its numbers of copies, ``n_before`` and ``n_after``."""
    rows = before.select(*ALERT_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        after.select(*ALERT_COLUMNS, F.lit(0), F.lit(1))
    )
    return rows.groupBy(*ALERT_COLUMNS).agg(F.sum("old").alias("n_before"), F.sum("new").alias("n_after"))
