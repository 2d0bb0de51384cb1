"""Gapless numbering of rows within groups of any size.

A group's rows are spread over parts by a hash of their unique key.  Counts
per part give each part's first number, and rows are numbered inside their
part, so no task needs a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a task sorts at once, on average.
PART_ROWS = 1_000_000
LEAST_PARTS = 16


def number_rows(rows: DataFrame, group: str, key: list[str], name: str) -> DataFrame:
    """``rows`` with a column ``name`` counting from 0 without gaps within each ``group``.

    ``key`` identifies a row.  ``rows`` is read twice, so it should be stored.
    """
    parts = max(LEAST_PARTS, rows.count() // PART_ROWS)
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        spread.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*key))
    return (
        spread.withColumn("_inside", inside)
        .join(first, [group, "_part"])
        .withColumn(name, (F.col("_first") + F.col("_inside") - 1).cast("long"))
        .drop("_part", "_inside", "_first")
    )
