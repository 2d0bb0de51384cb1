"""Removal of long word sequences that an earlier document already holds.

Seed: every run of ``min_words`` words contains an anchor, the shorter run with
the smallest hash in it (winnowing).  Anchors found in two different documents
are the seeds.  Extend: each seed is extended word by word to both sides, as far
as a repeat of ``min_words`` words around it can reach, and every such stretch is
matched with the first document that holds the same words.  Matching
stretches that touch are joined to maximal repeats, and these are cut out.

A seed costs as many rows as it has places in the corpus, never as many as it
has pairs of places.  Documents with equal words are compared once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import membership, words
from ledgerwatch.session import stored


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        covered += step
    return out


def anchors(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """The anchor of every run of ``min_words`` words."""
    short = (min_words + 1) // 2
    return window_minima(words.runs(hashes, short), min_words - short + 1)


def _profiles(min_words: int):
    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, found = [], [], []
        for (hashes, _, _), text in zip(
            words.scan_all(batch["text"]), batch["text"], strict=True
        ):
            counts.append(len(hashes))
            plain = b" ".join((text.as_py() or "").encode().split())
            digests.append(hashlib.sha256(plain).digest()[:16])
            found.append(words.distinct(anchors(hashes, min_words)))
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(counts, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "anchors": pa.ListArray.from_arrays(offsets, np.concatenate(found).view(np.int64)),
            }
        )

    return words.per_batch(profile)


def _stretches(min_words: int):
    """Every run of ``min_words`` words around a seed: document, first word and hash."""

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts, found = [], [], []
        for doc_id, seeds, (hashes, _, _) in zip(
            batch["doc_id"].to_pylist(), batch["seeds"], words.scan_all(batch["text"]), strict=True
        ):
            known = np.sort(seeds.values.to_numpy().view(np.uint64))
            own = anchors(hashes, min_words)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            start = np.flatnonzero(known[at] == own)
            ids.append(np.full(len(start), doc_id, np.int64))
            starts.append(start)
            found.append(words.runs(hashes, min_words)[start])
        return pa.record_batch(
            {
                "doc_id": np.concatenate(ids),
                "start": np.concatenate(starts).astype(np.int64),
                "stretch": np.concatenate(found).view(np.int64),
            }
        )

    return words.per_batch(extend)


def repeated_stretches(docs: DataFrame, min_words: int = 50) -> tuple[DataFrame, DataFrame]:
    """Where the words of earlier documents repeat, as two tables by ``doc_id``.

    The first lists the copies: documents with the same words, ``min_words`` or
    more, as a document with a smaller id.  The second has the ``starts`` of
    repeated runs of ``min_words`` words in the other documents.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    schema = "doc_id long, n_words long, digest binary, anchors array<long>"
    profiles = stored(texts.mapInArrow(_profiles(min_words), schema), "repeats").filter(
        F.col("n_words") >= min_words
    )
    firsts = stored(profiles.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "repeats")
    copies = profiles.join(firsts.withColumnRenamed("doc_id", "first"), "digest").filter(
        "doc_id > first"
    )
    places = (
        profiles.join(firsts.select("doc_id"), "doc_id")
        .select("doc_id", F.explode("anchors").alias("anchor"))
    )
    shared = (
        places.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .select("anchor")
    )
    seeds = stored(
        places.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("seeds")),
        "repeats",
    )
    seeded = texts.mapInArrow(membership.only(seeds.select("doc_id")), texts.schema)
    stretches = stored(
        seeded.join(seeds, "doc_id").mapInArrow(
            _stretches(min_words), "doc_id long, start long, stretch long"
        ),
        "repeats",
    )
    earliest = (
        stretches.groupBy("stretch")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .select("stretch", "first")
    )
    repeated = (
        stretches.join(earliest, "stretch")
        .filter("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )
    return copies.select("doc_id").distinct(), stored(repeated, "repeats")


def _cut(min_words: int):
    """Remove the repeats of each text; what is left has single spaces."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, counts, spans = [], [], []
        for text, starts, copied in zip(
            batch["text"].to_pylist(), batch["starts"], batch["copied"].to_pylist(), strict=True
        ):
            parts = (text or "").encode().split()
            change = np.zeros(len(parts) + 1, dtype=np.int64)
            if copied:
                change[[0, len(parts)]] = 1, -1
            elif starts.is_valid:
                at = starts.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + min_words, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
            spans.append(
                [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            )
            counts.append(len(parts))
            kept.append(b" ".join(p for p, g in zip(parts, gone.tolist(), strict=True) if not g))
        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(counts, pa.int64()),
                "removed": pa.array(spans, pa.list_(span)),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    return words.per_batch(cut)


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, n_words, removed, text)`` of every document after the cut.

    ``docs`` needs a unique ``doc_id`` and a ``text``; rows without id are left
    out.  Words are runs of other than ASCII white space.  A word goes if it
    lies in a run of ``min_words`` words that also starts in a document with a
    smaller id, as the documents were before any cut.  ``removed`` lists maximal
    repeats by first word and end.  Null and empty texts have no words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    copies, repeated = repeated_stretches(docs, min_words)
    changes = stored(
        copies.select("doc_id", F.lit(True).alias("copied")).join(repeated, "doc_id", "full"),
        "repeats",
    )
    ids = changes.select("doc_id")
    schema = "doc_id long, n_words long, removed array<struct<start:long,end:long>>, text string"
    as_is = texts.mapInArrow(membership.only(ids, inside=False), texts.schema).select(
        "*", F.lit(None).cast("boolean").alias("copied"), F.lit(None).cast("array<long>").alias("starts")
    )
    changed = texts.mapInArrow(membership.only(ids), texts.schema).join(changes, "doc_id", "left")
    return as_is.unionByName(changed).mapInArrow(_cut(min_words), schema)
