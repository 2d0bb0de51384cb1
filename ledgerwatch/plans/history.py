"""What the monitoring knew at a point in time, and how alerts changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerwatch.functions.timekeys import MICROS_PER_HOUR, epoch_micros
from ledgerwatch.operators.rules import all_flags
from ledgerwatch.schema import ALERT_COLUMNS


def ingested_by(transfers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Rows that had reached the ledger at ``cutoff`` (zone-less)."""
    return transfers.filter(F.col("ingested_at") <= F.lit(cutoff).cast("timestamp_ntz"))


def flags_as_of(
    transfers: DataFrame, cutoff: dt.datetime, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The alert table computed only from rows ingested by ``cutoff``."""
    return all_flags(ingested_by(transfers, cutoff), th)


def alert_delta(
    transfers: DataFrame,
    earlier: dt.datetime,
    later: dt.datetime,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """(user, rule) pairs whose alerts differ between two cut-offs.

    Equal alerts are counted for each cut-off, and the counts are then compared
    by (user, rule), so that a user with very many alerts is never gathered.
    """
    counts = _alert_counts(flags_as_of(transfers, earlier, th), flags_as_of(transfers, later, th))
    status = (
        F.when(F.sum("na") == 0, F.lit("new"))
        .when(F.sum("nb") == 0, F.lit("gone"))
        .when(F.bool_or(F.col("na") != F.col("nb")), F.lit("changed"))
    )
    return counts.groupBy("user_id", "rule").agg(status.alias("status")).filter("status IS NOT NULL")


def _alert_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each distinct alert row with how often ``a`` (``na``) and ``b`` (``nb``) hold it."""
    a = a.withColumn("_a", F.lit(1)).withColumn("_b", F.lit(0))
    b = b.withColumn("_a", F.lit(0)).withColumn("_b", F.lit(1))
    return a.unionByName(b).groupBy(*ALERT_COLUMNS).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))


def on_time(transfers: DataFrame, late_hours: int = 24) -> DataFrame:
    """Rows that arrived within ``late_hours`` of happening (null times count as on time)."""
    lag = epoch_micros(F.col("ingested_at")) - epoch_micros(F.col("timestamp"))
    return transfers.filter(F.col("timestamp").isNull() | (lag <= late_hours * MICROS_PER_HOUR))


def late_arrival_impact(
    transfers: DataFrame, late_hours: int = 24, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Alert rows whose multiplicity differs with and without late rows."""
    counts = _alert_counts(all_flags(on_time(transfers, late_hours), th), all_flags(transfers, th))
    return counts.filter(F.col("na") != F.col("nb")).select(
        *ALERT_COLUMNS,
        F.when(F.col("nb") > F.col("na"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("nb") - F.col("na")).cast("long").alias("n"),
    )
