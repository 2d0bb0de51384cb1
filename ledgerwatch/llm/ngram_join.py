"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The join is exact.  Documents with equal sets are joined as one.  A document
with too many n-grams that no other one holds is similar to none; a share of all
n-grams, picked by hash, is counted to find most such documents.  The others meet
in blocks, and each block is joined with signature trees.

Blocks: the n-grams of a document are ordered by how many documents hold them.
Two similar sets always share one of their rarest n-grams, so many that the rest
alone would not make them similar.  Sharing one of these links documents, and the
connected documents form a block; unrelated documents hardly ever share n-grams
that are rare in both.  Blocks too large for one task are cut into pieces, and
every pair of pieces is joined in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm import membership, words
from ledgerwatch.llm.signature_tree import SignatureTree, groups, similar_pairs
from ledgerwatch.operators.graph import connected_components
from ledgerwatch.session import stored

PIECE_SHINGLES = 1_000_000
PIECE_DOCS = 2048
#: Share of n-grams that are counted, as a multiple of the share in which similar sets may differ.
COUNTED = 1.75


def _profiles(n: int):
    """Size and digest of every document's set."""

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, first, second = [], [], []
        for hashes, _, _ in words.scan_all(batch["text"], lower=True):
            shingles = words.shingle_set(hashes, n)
            sizes.append(len(shingles))
            first.append(words.mix(shingles).sum(dtype=np.uint64))
            second.append(words.mix(~shingles).sum(dtype=np.uint64))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest1": pa.array(np.array(first, np.uint64).view(np.int64)),
                "digest2": pa.array(np.array(second, np.uint64).view(np.int64)),
            }
        )

    return words.per_batch(profile)


def _sets_of(n: int, wanted: np.ndarray, share: float = 1.0):
    """The sets of documents that the filter ``wanted`` lets through, or the lowest ``share`` of hashes."""

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(membership.may_hold(wanted, batch["doc_id"].to_numpy())))
        found = [
            words.shingle_set(hashes, n) for hashes, _, _ in words.scan_all(batch["text"], lower=True)
        ]
        if share < 1:
            end = np.uint64(int(share * 2**64))
            found = [s[: np.searchsorted(s, end)] for s in found]
        return pa.record_batch({"doc_id": batch["doc_id"], "shingles": _lists(found)})

    return words.per_batch(sets)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    )


def _candidates(texts: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """``classes`` without most of those that are similar to no other.

    A set has at least ``percent`` / 100 of its n-grams in common with a similar one.
    """
    share = min(1.0, COUNTED * (100 - percent) / 100)
    some = _sets_of(n, membership.build(classes.select("doc_id")), share)
    single = (
        texts.mapInArrow(some, "doc_id long, shingles array<long>")
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter("doc_id = last")
        .groupBy("doc_id")
        .agg(F.count("*").alias("single"))
    )
    alone = 100 * F.coalesce("single", F.lit(0)) > (100 - percent) * F.col("n_shingles")
    return classes.join(single, "doc_id", "left").filter(~alone).drop("single")


def _join_block(percent: int):
    """Links of one pair of pieces: per document its number of links and a linked document."""

    def join(table: pa.Table) -> pa.Table:
        ids, piece = table["doc_id"].to_numpy(), table["piece"].to_numpy()
        copies = table["copies"].to_numpy()
        sets = [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        own, other = (np.flatnonzero(piece == table[k][0].as_py()) for k in ("i", "j"))
        links = np.zeros((len(ids), len(ids)), dtype=bool)
        if len(own) and len(other):
            tree = SignatureTree([sets[k] for k in own])
            same = own[0] == other[0]
            across = tree if same else SignatureTree([sets[k] for k in other])
            links[np.ix_(own, other)] = similar_pairs(tree, across, percent)
            links |= links.T
        return pa.table({"doc_id": ids, "linked": ids[groups(links)], "links": links @ copies})

    return join


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, key)``: the rarest n-grams of each set, of which similar sets share at least one.

    ``sets`` has ``doc_id, n_shingles, shingles``.  Similar sets have ``least`` n-grams
    in common, so one of them is among the first ``n_shingles - least + 1`` of each
    set in any common order.  N-grams of one document alone come first and are left out.
    """
    each = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("key"))
    held = each.groupBy("key").agg(F.count("*").alias("docs")).filter("docs > 1")
    own = Window.partitionBy("doc_id")
    least = F.ceil(F.col("n_shingles") * percent / 100)
    return (
        each.join(held, "key")
        .withColumn("place", F.row_number().over(own.orderBy("docs", "key")))
        .withColumn("shared", F.count("*").over(own))
        .filter(F.col("place") <= F.col("shared") - least + 1)
        .select("doc_id", "key")
    )


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, block)`` for documents that share one of their rarest n-grams with another."""
    keys = stored(rarest_shingles(sets, percent), "ngram_join")
    shared = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .select("key", "first")
    )
    edges = keys.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).toDF("doc_id", "block")


def _pieces(members: DataFrame, percent: int) -> DataFrame:
    """Cut blocks into pieces and repeat each document for every pair its piece is in.

    Blocks that fit one task stay whole.  Others are first cut into levels of
    set size, so that similar documents lie in the same or in adjoining levels.
    """
    count = F.greatest(
        F.ceil(F.sum("n_shingles") / PIECE_SHINGLES), F.ceil(F.count("*") / PIECE_DOCS)
    ).cast("int")
    ratio = math.log(100 / percent) * 1.0001
    level = F.when(F.col("tasks") > 1, F.floor(F.log("n_shingles") / ratio)).otherwise(0).cast("int")
    levelled = members.join(members.groupBy("block").agg(count.alias("tasks")), "block").withColumn(
        "level", level
    )
    pieces = levelled.groupBy("block", "level").agg(count.alias("pieces"))
    number = lambda piece: F.col("level").cast("long") * (1 << 32) + piece
    cut = levelled.join(pieces, ["block", "level"]).withColumn(
        "piece", number(F.pmod(F.xxhash64("doc_id"), "pieces"))
    )
    others = pieces.select(
        "block",
        F.col("level").alias("other_level"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), number)).alias("other"),
    )
    return (
        cut.join(others, "block")
        .filter(F.abs(F.col("level") - F.col("other_level")) <= 1)
        .withColumn("i", F.least("piece", "other"))
        .withColumn("j", F.greatest("piece", "other"))
        .select("block", "doc_id", "copies", "piece", "i", "j")
    )


def ngram_components(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every document.

    ``docs`` needs a unique ``doc_id`` and a ``text``; rows without id are left out.
    Words are runs of other than ASCII white space, with A-Z lower-cased.  A document's set holds its
    distinct runs of ``n`` words, or its whole sequence if it is shorter.  Two
    documents link when their Jaccard similarity is at least ``percent`` / 100;
    a component is named by its smallest ``doc_id``.  Null, empty and blank
    texts have an empty set and link with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    schema = "doc_id long, n_shingles long, digest1 long, digest2 long"
    profiles = stored(texts.mapInArrow(_profiles(n), schema), "ngram_join")
    equal = ["n_shingles", "digest1", "digest2"]
    classes = stored(
        profiles.filter("n_shingles > 0")
        .groupBy(*equal)
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "ngram_join",
    )
    candidates = stored(
        _candidates(texts, classes.select("doc_id", "n_shingles", "copies"), n, percent), "ngram_join"
    )
    wanted = membership.build(candidates.select("doc_id"))
    sets = stored(
        texts.mapInArrow(_sets_of(n, wanted), "doc_id long, shingles array<long>").join(
            candidates, "doc_id"
        ),
        "ngram_join",
    )
    members = stored(candidates.join(_blocks(sets, percent), "doc_id"), "ngram_join")
    links = stored(
        _pieces(members, percent)
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("block", "i", "j")
        .applyInArrow(_join_block(percent), "doc_id long, linked long, links long"),
        "ngram_join",
    )
    components = connected_components(links.select(F.col("doc_id").alias("a"), F.col("linked").alias("b")))
    # These count the document itself, once.
    degrees = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .select(
            *equal,
            F.coalesce("component", "doc_id").alias("component"),
            (F.coalesce("links", "copies") - 1).alias("links"),
        )
    )
    return profiles.join(found, equal, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def first_of_similar(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``docs`` without those that a component of similar documents holds a smaller id of."""
    found = ngram_components(docs, n, percent)
    later = found.filter("doc_id > component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")
