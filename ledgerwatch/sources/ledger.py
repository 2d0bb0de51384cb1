"""Typed ledger access.

The ledger may hold replayed deliveries of a transfer: rows equal in ``tx_id``
are identical copies.  Because copies agree in every column, any filter or
projection commutes with collapsing them, so rules filter and prune first and
collapse afterwards; the collapse then shuffles only the rows a rule needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema

# Column metadata on ``tx_id`` recording that a frame holds one row per transfer.
ONE_ROW_PER_TRANSFER = "ledgerwatch.one_row_per_transfer"

# Most marks of replayed transfers that are sent to every task: more of them let fewer other rows pass.
REPLAY_MARKS = 1 << 22


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    """The ledger with the explicit transfer schema (replays still present)."""
    return spark.read.schema(schema.TRANSFERS).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.ACCOUNTS).parquet(path)


def read_rule_settings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.RULE_SETTINGS).parquet(path)


def read_case_reviews(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.CASE_REVIEWS).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.TRANSFER_FEED).parquet(path)


def mark_collapsed(df: DataFrame) -> DataFrame:
    """Record that ``df`` already holds one row per ``tx_id`` (a written typed ledger).

    The mark travels with the ``tx_id`` column through filters and projections,
    and rules then skip the collapse and its shuffle.  Reading a table with an
    explicit schema drops it.
    """
    return df.withColumn(
        "tx_id", F.col("tx_id").alias("tx_id", metadata={ONE_ROW_PER_TRANSFER: True})
    )


def is_collapsed(df: DataFrame) -> bool:
    return "tx_id" in df.columns and bool(df.schema["tx_id"].metadata.get(ONE_ROW_PER_TRANSFER))


def collapse_replays(df: DataFrame) -> DataFrame:
    """One row per ``tx_id`` of a projection that includes ``tx_id``.

    Rows equal in ``tx_id`` are identical copies, so removing duplicate rows
    collapses them.  ``distinct`` plans as a hash aggregate with a map-side
    partial step over near-unique keys, so the shuffle is even whatever the
    skew of users.  Because every column is a grouping key, column pruning
    above it cannot alter it, and branches reading the same projection share
    one exchange.  A frame marked by ``mark_collapsed`` is returned unchanged.
    """
    if is_collapsed(df):
        return df
    return df.distinct()


def transactions(transfers: DataFrame) -> DataFrame:
    """The typed ledger with one row per transfer, values unchanged.

    Few transfers are delivered more than once.  Their ids are found first and go to
    every task, folded into a bounded number of marks.  Rows without a mark stay where
    they are read; only the others are shuffled to collapse them.
    """
    rows = transfers.select(*schema.TRANSFER_COLUMNS)
    if is_collapsed(rows):
        return rows
    mark = F.pmod(F.hash("tx_id"), F.lit(REPLAY_MARKS)).alias("_mark")
    replayed = rows.groupBy("tx_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marks = F.broadcast(replayed.select(mark).distinct())
    marked = rows.select("*", mark)
    once = marked.join(marks, "_mark", "left_anti").select(*schema.TRANSFER_COLUMNS)
    return once.unionByName(collapse_replays(marked.join(marks, "_mark", "left_semi").select(*schema.TRANSFER_COLUMNS)))
