"""Phrases whose words occur together more often than apart, from whole texts.

Texts are cut into chunks where their content says so: a chunk ends, and the
next one begins, with a run of words whose hash is a multiple of ``CHUNK_WORDS``.
Copied passages are cut alike, so the corpus becomes a dictionary of distinct
chunks with frequencies, and phrases are counted once per distinct chunk.
Neighbouring chunks overlap by one word less than the longest phrase; a phrase
that begins in the overlap is counted in the later chunk only.

Longer phrases are counted after shorter ones, and only where the phrases that
they begin and end with may be frequent enough.  A fixed-size filter tells that;
it lets some others through, which their own count then removes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm import membership, words
from ledgerwatch.session import stored

CHUNK_WORDS = 64
_SPACE, _BREAK = b" \n"
#: A-Z in lower case, tabs as spaces, and every character that ends a piece as a line feed.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 strings at ``data[start:end]``."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])
    ).cast(pa.string())


def _cut(overlap: int):
    """Chunks of every text, in plain form, with their language.

    In plain form, words are parted by a space, or by a line feed where a piece
    ends.  Only the last chunk of a text ends in a line feed.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.as_py() or b"" for t in batch["text"].cast(pa.large_binary())]
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        raw = np.frombuffer(bytearray(b"\n".join([*texts, b""]).translate(_PLAIN)), np.uint8)
        hashes, starts, ends = words.scan(raw.tobytes())
        n = len(hashes)
        text = np.searchsorted(text_starts, starts, "right") - 1
        first = np.diff(text, prepend=-1) > 0

        breaks = np.concatenate(([0], np.cumsum(raw == _BREAK)))
        piece_ends = breaks[np.append(starts[1:], len(raw))[:n]] > breaks[ends]
        raw[ends] = np.where(piece_ends, _BREAK, _SPACE)
        edges = np.zeros(len(raw) + 1, dtype=np.int8)
        edges[starts] += 1
        edges[ends + 1] -= 1
        data = raw[np.cumsum(edges[:-1]) > 0]  # each word and one character after it
        word_ends = np.cumsum(ends - starts + 1) - 1
        word_starts = word_ends - (ends - starts)

        same_text = text[: max(0, n - overlap + 1)] == text[overlap - 1 :]
        begins = first.copy()
        begins[: len(same_text)] |= same_text & (words.runs(hashes, overlap) % np.uint64(CHUNK_WORDS) == 0)
        begins = np.flatnonzero(begins)
        following = np.append(begins[1:], n)[: len(begins)]
        last_of_text = np.append(first, True)[following]
        last = np.where(last_of_text, following - 1, following + overlap - 1)
        chunks = _slices(data, word_starts[begins], word_ends[last] + last_of_text)
        return pa.record_batch({"lang": batch["lang"].take(pa.array(text[begins])), "chunk": chunks})

    return words.per_batch(cut)


@functools.cache
def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _count(length: int, overlap: int, frequent: np.ndarray | None):
    """Phrases of ``length`` words in each batch of chunks, with their counts.

    ``frequent`` is the filter of keys of phrases that are one word shorter.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = [c.as_py() for c in batch["chunk"].cast(pa.binary())]
        data = b"\n".join([*chunks, b""])
        hashes, starts, ends = words.scan(data)
        n = max(0, len(hashes) - length + 1)
        raw = np.frombuffer(data, np.uint8)
        chunk_starts = np.cumsum([0, *(len(c) + 1 for c in chunks)])
        chunk = np.searchsorted(chunk_starts, starts, "right") - 1

        # Phrases in the overlap with the next chunk are counted there.
        open_ended = np.array([not c.endswith(b"\n") for c in chunks], dtype=bool)
        words_after = np.cumsum(np.bincount(chunk, minlength=len(chunks)))[chunk] - np.arange(len(chunk))
        good = (~open_ended[chunk] | (words_after > overlap))[:n]
        joined = raw[ends] == _SPACE
        for k in range(length - 1):
            good &= joined[k : k + n]
        language = np.array([_language_key(v.as_py()) for v in batch["lang"]], dtype=np.uint64)[chunk]
        if frequent is not None:
            parts = words.mix(words.runs(hashes, length - 1) ^ language[: n + 1]).view(np.int64)
            may_be = membership.may_hold(frequent, parts)
            good &= may_be[:-1] & may_be[1:]
        keys = words.mix(words.runs(hashes, length) ^ language[:n])[good].view(np.int64)
        at = np.flatnonzero(good)
        keys, one, group = np.unique(keys, return_index=True, return_inverse=True)
        copies = np.zeros(len(keys), dtype=np.int64)
        np.add.at(copies, group, batch["copies"].to_numpy()[chunk[at]])
        at = at[one]
        return pa.record_batch(
            {
                "lang": batch["lang"].take(pa.array(chunk[at])),
                "phrase": _slices(raw, starts[at], ends[at + length - 1]),
                "key": keys,
                "n": copies,
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield count(batch)

    return run


def phrase_counts(docs: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """``(lang, phrase, key, n)`` of words, pairs and so on up to ``longest`` words, each stored.

    Words are counted in full, longer phrases if they occur ``least`` times or more.
    """
    if longest < 2:
        raise ValueError("longest must be 2 or more")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    dictionary = stored(
        texts.mapInArrow(_cut(longest - 1), "lang string, chunk string")
        .groupBy("lang", "chunk")
        .agg(F.count("*").alias("copies")),
        "phrases",
    )
    found: list[DataFrame] = []
    for length in range(1, longest + 1):
        frequent = membership.build(found[-1].filter(F.col("n") >= least).select("key")) if found else None
        counts = (
            dictionary.mapInArrow(
                _count(length, longest - 1, frequent), "lang string, phrase string, key long, n long"
            )
            .groupBy("lang", "phrase", "key")
            .agg(F.sum("n").alias("n"))
        )
        found.append(stored(counts if length == 1 else counts.filter(F.col("n") >= least), "phrases"))
    return found


def _first_words(phrase: str, n: int) -> F.Column:
    return F.substring_index(phrase, " ", n)


def _rest(phrase: str, first: F.Column) -> F.Column:
    return F.substr(F.col(phrase), F.char_length(first) + 2)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, held_percent: int = 50
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    ``docs`` needs ``lang`` (null: ``und``) and ``text``; null and empty texts
    hold nothing, and repeated rows count each time.  Texts are split at
    ``.,;:!?`` and line ends, then into words at spaces and tabs, with A-Z
    lower-cased.  A phrase of 2 to ``longest`` words that occurs ``a >= least``
    times is cut in two where ``score = a * a * 1000000 div (l * r)`` is lowest,
    ``l`` and ``r`` being the counts of the two parts; ``n`` is the number of all
    words.  A phrase is left out if a longer one that holds it occurs at least
    ``held_percent`` / 100 as often.
    """
    levels = phrase_counts(docs, longest, least)
    totals = levels[0].groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = [level.filter(F.col("n") >= least).select("lang", "phrase", "n") for level in levels]
    parts = functools.reduce(DataFrame.unionAll, frequent[:-1])

    cuts, holders = [], []
    for length, level in enumerate(frequent[1:], 2):
        for k in range(1, length):
            first = _first_words("phrase", k)
            cuts.append(
                level.select(
                    "lang", "phrase", F.col("n").alias("a"), F.lit(k).alias("k"),
                    first.alias("first"), _rest("phrase", first).alias("rest"),
                )
            )
        if length > 2:
            inner = [_first_words("phrase", length - 1), _rest("phrase", _first_words("phrase", 1))]
            holders.append(
                level.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("n").alias("holder"))
            )
    part = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    big = lambda c: F.col(c).cast("decimal(38,0)")
    score = F.expr("a2 div lr")
    scored = (
        functools.reduce(DataFrame.unionAll, cuts)
        .join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .withColumn("a2", big("a") * big("a") * F.lit(1_000_000).cast("decimal(38,0)"))
        .withColumn("lr", big("l") * big("r"))
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    if holders:
        held = functools.reduce(DataFrame.unionAll, holders).groupBy("lang", "phrase").agg(
            F.max("holder").alias("holder")
        )
        scored = scored.join(held, ["lang", "phrase"], "left").filter(
            100 * F.coalesce("holder", F.lit(0)) < held_percent * F.col("a")
        )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
        )
    )
