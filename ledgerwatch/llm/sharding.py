"""Shards of near-equal size by histogram sort.

Rows are ordered by a fixed-width hexadecimal key: the hash of their content,
then their id.  A shard is a range of that order.  The boundaries are found by
counting the exact bytes below candidate keys: each pass splits only the key
prefixes that still hold a boundary sixteenfold to 4,096-fold and narrows them
down, until a boundary is closer to its target than the tolerance.  Rows with
equal content stay in one shard unless that would exceed the tolerance; then
their ids decide.  Only the counts of a few thousand prefixes reach the
driver, whatever the number of rows, and rows are exchanged once.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.numbering import number_rows
from ledgerwatch.session import stored

DIGITS = 3
KEY_DIGITS = 32


def order_key(content: Column, doc_id: Column) -> Column:
    """Sort key of 32 hexadecimal digits: content hash, then id."""
    part = lambda c: F.lpad(F.hex(c), 16, "0")
    return F.concat(part(F.xxhash64(content)), part(doc_id.cast("long")))


def splitters(rows: DataFrame, n_shards: int, tolerance: float) -> list[str]:
    """Keys at which shards 1 to ``n_shards - 1`` begin, for ``rows(key, size)``.

    Each boundary misses its target by at most ``tolerance`` times the mean
    shard size, or by half a row.
    """
    total, targets, found, depth = 0, [], {}, 0
    open_at = {"": 0}  # bytes below each prefix that still holds a boundary
    while open_at and depth < KEY_DIGITS:
        inside = rows if depth == 0 else rows.filter(F.substring("key", 1, depth).isin(*open_at))
        depth = min(depth + DIGITS, KEY_DIGITS)
        counts = (
            inside.groupBy(F.substring("key", 1, depth).alias("prefix"))
            .agg(F.sum("size").alias("size"))
            .orderBy("prefix")
            .collect()
        )
        if depth == DIGITS:
            total = sum(r["size"] for r in counts)
            targets = [total * (i + 1) / n_shards for i in range(n_shards - 1)]
        narrowed = {}
        for outer, below in open_at.items():
            at = below
            for r in (r for r in counts if r["prefix"].startswith(outer)):
                after = at + r["size"]
                first, last = bisect.bisect_left(targets, at), bisect.bisect_left(targets, after)
                for i in range(first, last):
                    if i in found:
                        continue
                    nearest = min(targets[i] - at, after - targets[i])
                    if nearest <= tolerance * total / n_shards or depth == KEY_DIGITS:
                        low = targets[i] - at <= after - targets[i]
                        found[i] = r["prefix"] if low else r["prefix"] + "~"
                    else:
                        narrowed[r["prefix"]] = at
                at = after
        open_at = narrowed
    return [found.get(i, "~") for i in range(len(targets))]


def shard_by_size(rows: DataFrame, n_shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0) to ``rows``.

    ``rows`` needs a unique ``doc_id``, a positive ``size`` and a ``key`` as
    ``order_key`` makes it; other columns travel along.  No rows give no
    shards; with fewer rows than shards, some shards stay empty.
    """
    rows = stored(rows, "shards")
    bounds = splitters(rows, n_shards, tolerance)
    shard = sum((F.when(F.col("key") >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    return number_rows(placed, "shard", ["doc_id"], "slot")
