"""Packing of tokenised documents into sequences of fixed length.

How many pieces there are of each length is all that packing depends on, and
there are at most as many lengths as a sequence has tokens.  The plan is made
from these counts on the driver: sums of one, two and three lengths are looked
up for combinations that exactly fill a sequence, each is used as often as its
lengths last, and what is left is packed best fit.  A plan holds patterns, each
with the number of sequences that repeat it.  Pieces then find their place by
their length and their number among the pieces of that length.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import words
from ledgerwatch.llm.numbering import number_rows
from ledgerwatch.session import stored

CACHED_WORDS = 200_000
CACHED_STEMS = 100_000
_PUNCTUATION = ".,;:!?"


class WordTokenizer(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers by UTF-8 word.

    For tokenizers that never join two words, keep letters and punctuation
    apart and ignore case.  Ids of words seen before are kept, with and without
    the punctuation after them, as most words of a corpus repeat.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.stems: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        ids = self.stems.get(word)
        if ids is None:
            if word.isascii() and word.isalpha():  # lower-case letters need no normalising
                tokens = [t.id for t in self.model.tokenize(word)]
            else:
                tokens = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
            if len(self.stems) < CACHED_STEMS:
                self.stems[word] = ids
        return ids

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        stem = word.rstrip(_PUNCTUATION)
        if stem.lower().isalpha():  # not so where lower case adds a mark, as with a dotted capital I
            ids = self._encode(stem.lower() if stem.isascii() else stem)
            if len(stem) < len(word):
                ids += self._encode(word[len(stem) :])
        else:
            ids = self._encode(word)
        if len(self) < CACHED_WORDS:
            self[raw] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its known words for later tasks of the process."""
    return WordTokenizer(path)


def _cut(path: str, capacity: int, last: int, with_ids: bool):
    end = struct.pack("<I", last)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = word_tokenizer(path)
        docs, pieces, found = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = tokenizer.ids((text.as_py() or "").encode()) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                docs.append(doc_id)
                pieces.append(piece)
                found.append(ids[start : start + 4 * capacity])
        lengths = np.array([len(x) // 4 for x in found], dtype=np.int64)
        columns = {
            "doc_id": pa.array(docs, pa.int64()),
            "piece": pa.array(pieces, pa.int32()),
            "length": pa.array(lengths),
            "ids_crc32": pa.array([zlib.crc32(x) for x in found], pa.int64()),
        }
        if with_ids:
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))
        return pa.record_batch(columns)

    return words.per_batch(cut)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, last: int = 1, with_ids: bool = True
) -> DataFrame:
    """``(doc_id, piece, length, ids_crc32, ids)``: the ids of each document, ended by ``last``.

    Only documents longer than ``capacity`` are cut, into pieces of that length
    and a rest.  Null and empty texts hold the last id alone; rows without id
    are left out.  ``tokenizer`` is a file every executor can read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    schema = "doc_id long, piece int, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return texts.mapInArrow(_cut(tokenizer, capacity, last, with_ids), schema)


class _Stock:
    """Numbers of pieces by length, and the combinations of lengths they allow."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        self.left[list(counts)] = list(counts.values())

    def largest(self, most: int) -> int:
        """The largest length in stock up to ``most``, or 0."""
        fitting = np.flatnonzero(self.left[: most + 1])
        return int(fitting[-1]) if len(fitting) else 0

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths in stock with the sum ``total``, the larger as large as can be."""
        first = np.arange(total - 1, (total - 1) // 2, -1)
        other = total - first
        fits = (self.left[first] > 0) & (self.left[other] > (first == other))
        return (int(first[fits.argmax()]), int(other[fits.argmax()])) if fits.any() else ()

    def exactly(self, total: int) -> tuple[int, ...]:
        """One, two or three lengths in stock with the sum ``total``, or none."""
        if self.left[total]:
            return (total,)
        if found := self.pair(total):
            return found
        for first in np.flatnonzero(self.left[: total - 1])[::-1].tolist():
            if 3 * first < total:
                break
            self.left[first] -= 1
            found = self.pair(total - first)
            self.left[first] += 1
            if found:
                return (first, *found)
        return ()


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths, each with its number of sequences, that use up ``counts``."""
    stock, patterns = _Stock(counts, capacity), []
    while longest := stock.largest(capacity):
        pattern, gap = [longest], capacity - longest
        stock.left[longest] -= 1
        while gap and (added := stock.exactly(gap) or (stock.largest(gap),)) != (0,):
            pattern += added
            gap -= sum(added)
            np.subtract.at(stock.left, list(added), 1)
        uses = Counter(pattern)
        more = min(int(stock.left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            stock.left[length] -= more * n
        patterns.append((more + 1, tuple(pattern)))
    return patterns


@dataclass
class Places:
    """For each length, consecutive numbers of pieces that lie in consecutive sequences."""

    first: np.ndarray  # length and number in one sortable value
    sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length << 44) + number

    @classmethod
    def of(cls, patterns: list[tuple[int, tuple[int, ...]]]) -> Places:
        used, sequence, rows = Counter(), 0, []
        for times, pattern in patterns:
            offset = 0
            for length in pattern:
                rows.append(((length << 44) + used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        return cls(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T)


def _place(places: Places):
    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = places.key(batch["length"].to_numpy(), batch["number"].to_numpy())
        at = np.searchsorted(places.first, key, side="right") - 1
        sequence = places.sequence[at] + key - places.first[at]
        added = {"sequence_id": pa.array(sequence), "offset": pa.array(places.offset[at])}
        return pa.record_batch(
            {n: batch[n] for n in batch.schema.names if n != "number"} | added
        )

    return words.per_batch(place)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Sequences hold at most ``capacity`` tokens without gaps.  No pieces give no
    sequences.
    """
    pieces = stored(pieces, "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    places = Places.of(plan(counts, capacity))
    return numbered.select(*pieces.columns, "number").mapInArrow(
        _place(places), f"{schema}, sequence_id long, offset long"
    )
