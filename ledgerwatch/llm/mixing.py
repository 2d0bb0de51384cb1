"""Mixing sources of text to target weights.

Every source gets a number of words to contribute.  The order of the mix is a
low-discrepancy schedule: slot after slot, multiples of the golden ratio modulo
one are mapped through the cumulative targets, so every stretch of the mix holds
each source in close to its share.  A source's documents, in shuffled order and
repeated as often as needed, are cut into blocks of equal length, and its k-th
slot takes its k-th block.

Only sizes and ids are moved; running totals are taken in parts of a source,
so that no task needs a whole one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import stored

BLOCK_WORDS = 4096
#: Documents or slots of one source that a task sorts at once, on average.
PART_ROWS = 1_000_000
LEAST_PARTS = 16
_PERIOD = 1 << 31
_GOLDEN = 1327217885  # the golden ratio's fraction times the period, made odd
_LEAST_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """``(source, source_size, number, target)`` for each source of ``sizes(source, size)``.

    Sources are numbered in the order of their names, null last, and weigh
    ``weights`` in turn.  Targets are proportional to the weights and add up to
    ``share`` times all sizes.  None exceeds ``most`` times its source's size;
    what a source can't give, the others share by weight.
    """
    if not 0 <= share <= most:
        raise ValueError("share must be between 0 and most")
    named = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("number", F.row_number().over(named) - 1)
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)),
        (F.pmod("number", F.lit(len(weights))) + 1).cast("int"),
    )
    # Sources fill up in the order of what they can give for their weight.  The level of
    # those that never fill up is the highest one on the way.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        numbered.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("wanted") - filled) / left)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            "number",
            F.least("most", F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _running_total(rows: DataFrame, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over earlier rows of the same ``number`` (by part, then order)."""
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("number", part).agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(earlier(Window.partitionBy("number").orderBy(part)))
    parts = parts.select("number", part, F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum(value).over(earlier(Window.partitionBy("number", part).orderBy(*order)))
    return (
        rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(parts, ["number", part])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


def schedule(targets: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """``(number, rank, slot)``: which source each slot takes, and its rank among that source's.

    Slots find their source by cells of the unit interval, so that a slot is
    compared with the few sources of its cell only.
    """
    cells = max(_LEAST_CELLS, n_sources)
    cell = lambda x: F.floor(x * cells).cast("int")
    order = Window.orderBy("number")
    total = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = (
        targets.filter("target > 0")
        .withColumn("high", F.sum("target").over(order) / F.sum("target").over(total))
        .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
        .withColumn("high", F.when(F.lead("number").over(order).isNull(), 1.0).otherwise(F.col("high")))
        .withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
        .select("number", "low", "high", "cell")
    )
    point = F.pmod(F.pmod("id", F.lit(_PERIOD)) * F.lit(_GOLDEN), F.lit(_PERIOD)) / F.lit(float(_PERIOD))
    slots = targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"))
    taken = (
        slots.withColumn("cell", cell(F.col("point")))
        .join(spans, "cell")
        .filter("point >= low AND point < high")
        .select("number", "slot", F.floor(F.col("slot") / PART_ROWS).alias("part"), F.lit(1).alias("one"))
    )
    return _running_total(taken, "part", ["slot"], "one", "rank").select("number", "rank", "slot")


def mix(
    sizes: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix documents of ``sizes(doc_id, source, size)``; gives the documents and the mix.

    The documents come back with ``source_size`` and ``target`` (see
    ``source_targets``).  The mix has one row per stretch of a document:
    ``slot, number, place, doc_id, first_word, n_words``; sorted by the first
    three, it is the text to train on.  A source gives its target, rounded to
    whole words, and passes through its documents again only when it has given
    all of them, so no document gives more than ``most`` times its size.  Blocks
    that the schedule has no slot for come last.

    Rows without ``doc_id`` are left out; of rows that share one, the one with
    the smallest source and size counts.  Null sizes are 0, and documents
    without words give nothing.  The same rows give the same mix.
    """
    one = F.min(F.struct("source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    documents = stored(
        sizes.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(one.alias("one")).select("doc_id", "one.*"),
        "mixing",
    )
    targets = stored(source_targets(documents, weights, share, most), "mixing")
    found = targets.agg(F.sum("target").alias("words"), F.count("*").alias("sources")).first()
    n_slots = int((found["words"] or 0) // block_words) + 1
    order = schedule(targets, n_slots, found["sources"])

    parts = max(LEAST_PARTS, documents.count() // PART_ROWS)
    joined = stored(
        documents.join(targets, documents["source"].eqNullSafe(targets["source"])).select(
            "doc_id", "size", documents["source"], "source_size", "number", "target"
        ),
        "mixing",
    )
    shuffled = joined.withColumn("hash", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "part", F.pmod("hash", F.lit(parts))
    )
    placed = _running_total(shuffled.filter("size > 0"), "part", ["hash", "doc_id"], "size", "start")
    block = lambda word: F.floor(word / block_words)
    stretches = (
        placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most))))
        .withColumn("at", F.col("start") + F.col("turn") * F.col("source_size"))
        .withColumn("end", F.least(F.col("at") + F.col("size"), F.round("target").cast("long")))
        .filter("at < end")
        .withColumn("rank", F.explode(F.sequence(block(F.col("at")), block(F.col("end") - 1))))
        .withColumn("from", F.greatest("at", F.col("rank") * block_words))
        .withColumn("to", F.least("end", (F.col("rank") + 1) * block_words))
    )
    mixed = stretches.join(order, ["number", "rank"], "left").select(
        F.coalesce("slot", F.lit(n_slots)).alias("slot"),
        "number",
        F.col("from").alias("place"),
        "doc_id",
        (F.col("from") - F.col("at")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("n_words"),
    )
    return joined.select("doc_id", "source", "size", "source_size", "target"), mixed
