"""Sums over time intervals per key, with one shuffle of the rows.

``rangeBetween`` over a bounded sliding frame re-aggregates the frame at each
row, and a window partitioned by the key alone puts a whole key on one task.
A key may hold a large share of all rows (an omnibus account), so neither
holds up at scale.  Instead time is cut into blocks, each (key, block) is one
group, and a group takes all it needs along in the shuffle that builds it:

* trailing sums at the data rows use blocks as long as the interval.  A row then
  counts in its own block from its time on and in the next one until it
  leaves the interval, so it is sent to both, and a running sum gives the result;
* sums for separate queries use blocks of a day.  A query is sent to each block
  its interval touches, as probes that read the running sum at the interval's
  ends; only the probes are then added up by query.

An account holding a tenth of a month's ledger puts a 1/300 share of all rows on
one running-sum task; the sums need no totals per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ledgerwatch.functions.timekeys import MICROS_PER_DAY

DEFAULT_BLOCK_MICROS = MICROS_PER_DAY


def _offset(value: Column | int) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("long")


def _block(time: Column, micros: int) -> Column:
    return ((time - F.pmod(time, F.lit(micros))) / F.lit(micros)).cast("long")


def _sum_type(value: DataType) -> DataType | str:
    return DecimalType(38, value.scale) if isinstance(value, DecimalType) else value


def _by_block(rows: DataFrame, collapse: bool) -> DataFrame:
    """``rows`` grouped for the running sums, without copies if asked."""
    return rows.repartition("_k", "_b").distinct() if collapse else rows


def _in_block() -> WindowSpec:
    return Window.partitionBy("_k", "_b").orderBy("_t")


def _so_far() -> WindowSpec:
    return _in_block().rangeBetween(Window.unboundedPreceding, Window.currentRow)


def interval_sums(
    data: DataFrame,
    queries: DataFrame | None,
    *,
    key: str,
    time: str,
    values: Mapping[str, str],
    query_id: str,
    lower: Column | int,
    upper: Column | int,
    payload: Sequence[str] = (),
    block_micros: int = DEFAULT_BLOCK_MICROS,
    collapse: bool = False,
    data_id: str | None = None,
) -> DataFrame:
    """For each query row, sum each value over data rows of the same key with
    time in ``(q.time + lower, q.time + upper]``.

    ``time`` is a long microsecond key present in both inputs; ``lower`` and
    ``upper`` are microsecond offsets, constants or columns of ``queries``, and
    ``lower`` is not above ``upper``.  ``values`` maps each output name to a data
    column; null values count as zero.  With ``queries=None`` every data row is a
    query ending at its own time (``lower`` must then be a negative number and
    ``upper`` 0).  Returns ``query_id``, the payload columns of the query and one
    sum column per entry of ``values``.

    With ``collapse`` the inputs may hold identical copies of a row (replays);
    copies fall into the same (key, block) partition, so they are removed
    there, after the shuffle the sums need anyway, instead of by a shuffle of
    their own.  A data row is then identified by ``data_id`` (the query id
    when ``queries`` is None), so distinct rows with equal values stay apart.
    """
    payload = [c for c in payload if c != query_id]
    if queries is None:
        return _trailing_sums(data, key, time, values, query_id, -lower, payload, collapse)
    if collapse and data_id is None:
        raise ValueError("collapse with separate queries needs data_id")

    kinds = [data.schema[v].dataType for v in values.values()]
    # The key is there anyway and need not travel twice.
    carried = [c for c in payload if c != key]
    data_rows = data.select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        *[F.coalesce(v, F.lit(0).cast(kind)).alias(f"_v{i}") for i, (v, kind) in enumerate(zip(values.values(), kinds))],
        F.lit(None).cast(queries.schema[query_id].dataType).alias("_q"),
        F.lit(None).cast("int").alias("_sign"),
        *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in carried],
        *([F.col(data_id).alias("_id")] if collapse else []),
    )
    start, end = F.col(time) + _offset(lower), F.col(time) + _offset(upper)
    touched = F.sequence(_block(start, block_micros), _block(end, block_micros))
    last = lambda b: F.least(end, (b + 1) * block_micros - 1)
    ends = F.concat(
        F.array(F.struct(start.alias("t"), F.lit(-1).alias("sign"))),
        F.transform(touched, lambda b: F.struct(last(b).alias("t"), F.lit(1).alias("sign"))),
    )
    probes = queries.select(F.col(key).alias("_k"), F.col(query_id).alias("_q"), *carried, F.explode(ends).alias("_e")).select(
        "_k",
        F.col("_e.t").alias("_t"),
        *[F.lit(0).cast(kind).alias(f"_v{i}") for i, kind in enumerate(kinds)],
        "_q",
        F.col("_e.sign").alias("_sign"),
        *carried,
        *([F.lit(None).cast(data.schema[data_id].dataType).alias("_id")] if collapse else []),
    )
    rows = _by_block(data_rows.unionByName(probes).withColumn("_b", _block(F.col("_t"), block_micros)), collapse)
    so_far = _so_far()
    read = rows.select(
        "_k", "_q", "_sign", *carried, *[F.sum(f"_v{i}").over(so_far).alias(f"_c{i}") for i in range(len(kinds))]
    ).filter("_q IS NOT NULL")
    # All probes of a query carry the same payload, so it is part of the key.
    sums = read.groupBy("_q", "_k", *carried).agg(
        *[
            F.sum(F.when(F.col("_sign") > 0, F.col(f"_c{i}")).otherwise(-F.col(f"_c{i}"))).cast(_sum_type(kind)).alias(name)
            for i, (name, kind) in enumerate(zip(values, kinds))
        ]
    )
    kept = [F.col("_k" if c == key else c).alias(c) for c in payload]
    return sums.select(F.col("_q").alias(query_id), *kept, *values)


def _trailing_sums(
    data: DataFrame,
    key: str,
    time: str,
    values: Mapping[str, str],
    row_id: str,
    length: int,
    payload: Sequence[str],
    collapse: bool,
) -> DataFrame:
    """Each data row with the sums over ``(time - length, time]`` of its key."""
    kinds = [data.schema[v].dataType for v in values.values()]
    carried = [c for c in payload if c not in (key, time)]
    leaves = F.col("_leaves")
    rows = data.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_leaves")).select(
        F.col(key).alias("_k"),
        F.when(leaves, F.col(time) + length).otherwise(F.col(time)).alias("_t"),
        leaves,
        F.col(row_id).alias("_q"),
        *[F.coalesce(v, F.lit(0).cast(kind)).alias(f"_v{i}") for i, (v, kind) in enumerate(zip(values.values(), kinds))],
        *[F.when(~leaves, F.col(c)).alias(c) for c in carried],
    )
    rows = _by_block(rows.withColumn("_b", _block(F.col("_t"), length)), collapse)
    so_far = _so_far()
    whole = _in_block().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(i: int, kind: DataType) -> Column:
        value = F.col(f"_v{i}")
        before = F.coalesce(F.sum(F.when(leaves, value)).over(whole), F.lit(0).cast(kind))
        return (before + F.sum(F.when(leaves, -value).otherwise(value)).over(so_far)).cast(_sum_type(kind))

    sums = rows.select("*", *[total(i, kind).alias(name) for i, (name, kind) in enumerate(zip(values, kinds))])
    names = {key: "_k", time: "_t"}
    kept = [F.col(names.get(c, c)).alias(c) for c in payload]
    return sums.filter(~leaves).select(F.col("_q").alias(row_id), *kept, *values)
