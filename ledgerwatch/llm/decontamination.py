"""Search of a corpus for benchmark passages, tolerant of substituted words.

Spaced seeds: a mask picks some of up to ten words in a row and ignores the
others, so a passage with replaced words still agrees under some mask somewhere.
Items of fewer than ten words are compared as a whole.
Hashes of the masked words of benchmark and corpus are joined.  Each hit
aligns a document with a passage; the aligned words are then compared around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import membership, words
from ledgerwatch.session import stored

#: Items of fewer words must be there word for word.
SPAN = 10
#: Positions compared under each mask.  Together they hit every passage that ``overlap`` accepts.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 7, 8), (0, 1, 2, 3, 4))
#: Words that must be aligned, or the whole passage if it is shorter.
LEAST_WORDS = 20
LEAST_SHARE = 0.8


def masks_of(n_words: int) -> tuple[tuple[int, ...], ...]:
    """The masks for an item of so many words."""
    return MASKS if n_words >= SPAN else (tuple(range(n_words)),) if n_words else ()


def seeds(hashes: np.ndarray, masks: tuple[tuple[int, ...], ...]) -> tuple[np.ndarray, np.ndarray]:
    """First word and masked hash of every place where a mask fits."""
    factors = words.powers(0x9FB21C651E98DF25, SPAN + 1)
    starts, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for mask in masks:
        n = max(0, len(hashes) - mask[-1])
        total = np.full(n, sum(1 << at for at in mask), dtype=np.uint64)
        for at in mask:
            total += hashes[at : at + n] * factors[at + 1]
        starts.append(np.arange(n))
        found.append(words.mix(total))
    return np.concatenate(starts), np.concatenate(found)


def _hits(id_name: str, wanted: np.ndarray | None = None, masks: tuple[tuple[int, ...], ...] = ()):
    """Seeds of every item, or of a corpus those under ``masks`` that the filter lets through."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts, found = [], [], []
        for row_id, (hashes, _, _) in zip(
            batch[id_name].to_pylist(), words.scan_all(batch["text"], lower=True), strict=True
        ):
            at, own = seeds(hashes, masks_of(len(hashes)) if wanted is None else masks)
            own = own.view(np.int64)
            if wanted is not None:
                keep = membership.may_hold(wanted, own)
                at, own = at[keep], own[keep]
            found.append(own)
            starts.append(at)
            ids.append(np.full(len(own), row_id, np.int64))
        return pa.record_batch(
            {id_name: np.concatenate(ids), "at": np.concatenate(starts), "seed": np.concatenate(found)}
        )

    return words.per_batch(find)


def _lengths(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Numbers of words of the items, where ``SPAN`` stands for all longer ones too."""
    found = [min(len(h), SPAN) for h, _, _ in words.scan_all(batch["text"])]
    return pa.record_batch({"n": pa.array(found, pa.int64())})


def _word_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [h.tobytes() for h, _, _ in words.scan_all(batch["text"], lower=True)]
    return pa.record_batch({"item_id": batch["item_id"], "item": pa.array(found, pa.binary())})


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First word, end and number of equal words where ``item`` lies at word ``shift`` of a text.

    None unless some ``LEAST_WORDS`` aligned words, or the whole item if it is
    shorter, agree in ``LEAST_SHARE`` of them; items under ``SPAN`` words, in all.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    width = min(LEAST_WORDS, len(item))
    if not width or high - low < width:
        return None
    equal = item[low:high] == text[low + shift : high + shift]
    sums = np.concatenate(([0], np.cumsum(equal)))
    share = LEAST_SHARE if width >= SPAN else 1
    good = np.flatnonzero(sums[width:] - sums[:-width] >= share * width)
    if not len(good):
        return None
    first, end = int(good[0]), int(good[-1]) + width
    return first + low + shift, end + low + shift, int(sums[end] - sums[first])


def _verify(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for doc_id, hits, (text, _, _) in zip(
        batch["doc_id"].to_pylist(),
        batch["hits"].to_pylist(),
        words.scan_all(batch["text"], lower=True),
        strict=True,
    ):
        for hit in hits:
            found = overlap(text, np.frombuffer(hit["item"], np.uint64), hit["shift"])
            if found:
                rows.append((doc_id, hit["item_id"], *found))
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    names = ("doc_id", "item_id", "start_word", "end_word", "equal_words")
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start_word, end_word, equal_words)`` of each benchmark passage found.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; rows without id are left out.  A-Z are lower-cased.  Null and empty
    texts match nothing, and items of fewer than ten words only word for word.  A
    passage that a document repeats is listed for every place.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    item_seeds = stored(
        items.mapInArrow(_hits("item_id"), "item_id long, at long, seed long"), "benchmark"
    )
    lengths = items.select("text").mapInArrow(words.per_batch(_lengths), "n long").distinct().collect()
    masks = tuple(mask for r in sorted(lengths) for mask in masks_of(r["n"]))
    wanted = membership.build(item_seeds.select("seed"))
    hits = texts.mapInArrow(_hits("doc_id", wanted, masks), "doc_id long, at long, seed long")
    shifts = (
        hits.join(item_seeds.withColumnRenamed("at", "item_at"), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    item_words = items.mapInArrow(words.per_batch(_word_hashes), "item_id long, item binary")
    found = stored(
        shifts.join(item_words, "item_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("hits")),
        "benchmark",
    )
    # Stored, as two Python steps in one task would keep twice the workers alive for later jobs.
    hit = stored(texts.mapInArrow(membership.only(found.select("doc_id")), texts.schema), "benchmark")
    schema = "doc_id long, item_id long, start_word long, end_word long, equal_words long"
    return hit.join(found, "doc_id").mapInArrow(words.per_batch(_verify), schema).distinct()


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage of ``SPAN`` words or more.

    Shorter passages, such as the answer "yes", are everyday words and remove nothing.
    """
    telling = contaminated(docs, benchmark).filter(F.col("end_word") - F.col("start_word") >= SPAN)
    return docs.join(telling.select("doc_id").distinct(), "doc_id", "left_anti")
