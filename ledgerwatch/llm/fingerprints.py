"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

Each run of five words is hashed once.  The hash picks a bin, and every bin
keeps its smallest hash.  An empty bin borrows from a filled one, chosen by a
hash of both bins, so equal sets borrow alike.  Of each bin the low eight bits
are stored; how often unrelated bins agree by chance is known and taken out
when fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
BINS = 128
BITS = 8
TRIES = 8
_BIN_SHIFT = 64 - 7  # the top seven bits of a hash pick one of 128 bins
#: Rows in one range when looking for neighbours, until there are this many ranges.
RANGE_ROWS = 2000
RANGES = 100_000


def fingerprints(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the packed fingerprint of column ``text`` to ``docs`` as hexadecimal column ``name``.

    Null and blank texts have an empty fingerprint.
    """
    # Spark splits at a single character much faster than at a pattern.
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    run = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WORDS)))
    last = F.greatest(F.size("_words") - WORDS, F.lit(0))
    bin_of = lambda h: F.shiftrightunsigned(h, _BIN_SHIFT).cast("int")
    # Sorted hashes lie bin by bin, each with its smallest first.
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_hashes", i - 1)))
    pair = lambda b, h: F.struct(b.alias("bin"), h.alias("hash"))
    filled = F.transform("_mins", lambda h: pair(bin_of(h), h))
    bins = F.array(*(F.lit(i) for i in range(BINS)))
    empty = F.transform(
        F.array_except(bins, F.transform("_mins", bin_of)),
        lambda i: pair(i, F.lit(None).cast("long")),
    )
    # An empty bin tries random bins; if all are empty too, it ranks the filled ones.
    tried = lambda i: [F.get("_bins", F.pmod(F.hash(i, F.lit(t)), BINS))["hash"] for t in range(TRIES)]
    ranked = lambda i: F.array_min(F.transform("_mins", lambda h: pair(F.hash(i, bin_of(h)), h)))
    value = lambda b, i: F.coalesce(b["hash"], *tried(i), ranked(i)["hash"])
    low = lambda h: F.lpad(F.hex(h.bitwiseAND((1 << BITS) - 1)), BITS // 4, "0")
    packed = F.array_join(F.transform("_bins", lambda b, i: low(value(b, i))), "")
    return (
        docs.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn("_hashes", F.sort_array(F.transform(F.sequence(F.lit(0), last), run)))
        .withColumn("_mins", F.filter("_hashes", first))
        .withColumn("_bins", F.sort_array(F.concat(filled, empty)))
        .withColumn(name, F.when(F.size("_words") > 0, packed).otherwise(""))
        .drop("_words", "_hashes", "_mins", "_bins")
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1; two empty ones are alike."""
    width = BITS // 4
    at = F.sequence(F.lit(1), F.lit(BINS * width), F.lit(width))
    same = F.size(F.filter(at, lambda i: F.substr(a, i, F.lit(width)) == F.substr(b, i, F.lit(width))))
    chance = 2.0**-BITS
    share = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(share)


def with_next(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add ``value`` of the row with the next smaller ``key``; the smallest gets the largest's.

    ``key`` is a unique whole number.  Rows are dealt by ranges of keys.  The
    largest key of each range is also needed in the next range above, which
    receives a copy of that row.  The largest keys alone are put in order and
    broadcast; there are about ``RANGES`` of them at most.
    """
    spread = rows.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count("*").alias("n")).first()
    if not spread["n"]:
        return rows.withColumn(name, value)
    share = max(RANGE_ROWS / spread["n"], 1 / RANGES)
    width = max(1, int((spread["high"] - spread["low"] + 1) * share))
    dealt = rows.withColumn("_range", F.floor((F.col(key) - spread["low"]) / width))
    tops = dealt.groupBy("_range").agg(F.max(key).alias(key))
    above = F.lead("_range").over(Window.orderBy("_range"))
    lowest = F.min("_range").over(Window.partitionBy())
    sent = tops.select(key, F.coalesce(above, lowest).alias("_above"))
    copied = dealt.join(F.broadcast(sent), key, "left")
    to = F.array(
        F.struct(F.col("_range").alias("to"), F.lit(True).alias("own")),
        F.struct(F.col("_above").alias("to"), F.lit(False).alias("own")),
    )
    doubled = copied.withColumn("_to", F.explode(F.filter(to, lambda t: t["to"].isNotNull())))
    # The copy from below, or for the lowest range from the very top, comes last.
    order = Window.partitionBy("_to.to").orderBy(F.desc("_to.own"), F.desc(key))
    return (
        doubled.withColumn(name, F.lead(value).over(order))
        .filter("_to.own")
        .drop("_range", "_above", "_to")
    )
