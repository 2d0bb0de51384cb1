"""Validation and typing of raw landing lines, and merging them into the ledger.

Every check is a JVM-side regular expression or a ``try_`` constructor, so an
invalid line yields a reason instead of an error and the whole feed is
validated in one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import MONEY, TRANSFER_COLUMNS

# Accepted layouts, applied after trimming spaces.
TX_ID_PATTERN = r"^[0-9]{1,18}\z"
USER_ID_PATTERN = r"^U[0-9]{10}\z"
AMOUNT_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?\z"
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9](\.[0-9]{1,6})?)\z"
DIRECTIONS = ("withdrawal", "deposit")


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name))


def parsed_amount() -> Column:
    """The amount as decimal(18,2), or null when it is not a plain positive amount."""
    raw = _trimmed("amount_usd")
    plain = F.regexp_replace(F.regexp_replace(raw, ",", ""), r"^0+(?=[0-9])", "")
    value = F.try_to_number(plain, F.lit("9999999999999999.99"))
    ok = F.regexp_like(raw, F.lit(AMOUNT_PATTERN))
    return F.when(ok & (value > 0), value.cast(MONEY))


def parsed_time() -> Column:
    """The timestamp as timestamp_ntz, or null unless it is a real calendar time."""
    raw = _trimmed("timestamp")
    part = lambda i: F.regexp_extract(raw, TIME_PATTERN, i)
    made = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(16,6)"),
    )
    return F.when(F.regexp_like(raw, F.lit(TIME_PATTERN)), made)


def typed_lines(feed: DataFrame) -> DataFrame:
    """Each distinct landing line with its parsed fields and first failing check."""
    lines = feed.distinct()
    tx_ok = F.regexp_like(_trimmed("tx_id"), F.lit(TX_ID_PATTERN))
    user_ok = F.regexp_like(_trimmed("user_id"), F.lit(USER_ID_PATTERN))
    direction = F.lower(_trimmed("direction"))
    dir_ok = direction.isin(*DIRECTIONS)
    reason = (
        F.when(~F.coalesce(tx_ok, F.lit(False)), F.lit("bad_tx_id"))
        .when(~F.coalesce(user_ok, F.lit(False)), F.lit("bad_user_id"))
        .when(~F.coalesce(dir_ok, F.lit(False)), F.lit("bad_direction"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
        .when(F.col("_time").isNull(), F.lit("bad_timestamp"))
    )
    return (
        lines.withColumn("_amount", parsed_amount())
        .withColumn("_time", parsed_time())
        .withColumn("reason", reason)
        .withColumn("_tx", F.when(tx_ok, _trimmed("tx_id").cast("long")))
        .withColumn("_user", _trimmed("user_id"))
        .withColumn("_direction", direction)
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid lines, once each, with the first reason they fail."""
    return typed_lines(feed).filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason"
    )


# Order of competing lines for one tx_id: latest arrival, then file name, then line number.
ORDER_COLUMNS = ("ingested_at", "_source_file", "_line_no")


def candidate_rows(feed: DataFrame) -> DataFrame:
    """Valid lines typed as ledger rows, with the keys that order competing lines."""
    valid = typed_lines(feed).filter(F.col("reason").isNull())
    return valid.select(
        F.col("_tx").alias("tx_id"),
        F.col("_user").alias("user_id"),
        F.col("name"),
        F.col("_direction").alias("direction"),
        F.col("asset"),
        F.col("_amount").alias("amount_usd"),
        F.col("to_address"),
        F.col("_time").alias("timestamp"),
        F.col("received_at").alias("ingested_at"),
        F.col("source_file").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """One candidate per tx_id, the greatest by ``ORDER_COLUMNS``.

    Taking the greatest is associative, so candidates reduced per batch of
    lines and reduced again give the same row as one reduction over all lines.
    """
    columns = [*TRANSFER_COLUMNS, "_source_file", "_line_no"]
    return (
        candidates.groupBy(F.col("tx_id").alias("_key"))
        .agg(F.max_by(F.struct(*columns), F.struct(*ORDER_COLUMNS)).alias("r"))
        .select("r.*")
    )


def feed_transfers(feed: DataFrame) -> DataFrame:
    """Valid lines typed as ledger rows, one per tx_id: the latest arrival wins,
    then the greatest file name, then the greatest line number."""
    return latest_candidates(candidate_rows(feed)).select(*TRANSFER_COLUMNS)


def upsert_ledger(transfers: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Merge typed feed transfers into the ledger by tx_id; a later arrival wins.

    Ledger replays collapse because they agree in every column.  On equal
    arrival times the ledger row stays.  Planned as one aggregation on tx_id.
    """
    ledger = transfers.select(*TRANSFER_COLUMNS).withColumn("_from_ledger", F.lit(1))
    incoming = feed_rows.select(*TRANSFER_COLUMNS).withColumn("_from_ledger", F.lit(0))
    both = ledger.unionByName(incoming)
    # The order comes first; only copies agree in both of its columns, so the others never decide.
    order = ["ingested_at", "_from_ledger"]
    row = F.struct(*order, *(c for c in TRANSFER_COLUMNS if c not in ("tx_id", *order)))
    return both.groupBy("tx_id").agg(F.max(row).alias("r")).select("tx_id", "r.*").select(*TRANSFER_COLUMNS)
