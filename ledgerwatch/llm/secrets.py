"""Search for credentials in whole texts.

Known forms are found with patterns.  Other strings are judged by two character
models, one of random strings and one of ordinary words and identifiers: a
string is a secret if the first explains it better by a margin per character.
The models count which character follows which.  Their samples are labelled by
the corpus itself: the values that the patterns find are random strings, and all
other text is ordinary, also where its words are joined to identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import words

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that the models judge.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: How much better the model of random strings must be, in nats per character.
MARGIN = 0.5

_ALPHABET = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
CLASSES = len(_ALPHABET) + 1  # 0 stands for any other byte
_DIGITS, _LOWER, _UPPER, _JOINTS = slice(1, 11), slice(11, 37), slice(37, 63), slice(63, CLASSES)
#: Weight of words in identifiers beside those in running text.
IDENTIFIERS = 0.05
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[list(_ALPHABET)] = np.arange(1, CLASSES)

Span = tuple[int, int, int]  # start, number of the kind, end


def known_secrets(text: str) -> list[Span]:
    """Matches of the known forms by start, then kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def transitions(data: bytes) -> np.ndarray:
    """How often each class of characters follows each other one, as one flat array."""
    kinds = _CLASS[np.frombuffer(data, np.uint8)]
    return np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transitions of random strings and of all text in one partition."""
    counts = np.zeros((2, CLASSES * CLASSES), dtype=np.int64)
    for batch in batches:
        for value in batch["text"]:
            text = value.as_py() or ""
            counts[1] += transitions(text.encode())
            past = 0
            for start, _, end in known_secrets(text):
                if start >= past:  # a value of two forms counts once
                    value = re.split("[:=\"'\x20]", text[start:end])[-1]
                    counts[0] += transitions(value.encode())
                past = max(past, end)
    sample, pair = np.nonzero(counts)
    yield pa.record_batch({"sample": sample, "pair": pair, "n": counts[sample, pair]})


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of random to ordinary for each transition, from all of ``docs``."""
    counts = np.zeros((2, CLASSES * CLASSES))
    rows = docs.select("text").mapInArrow(_count, "sample long, pair long, n long")
    for r in rows.groupBy("sample", "pair").agg(F.sum("n").alias("n")).collect():
        counts[r["sample"], r["pair"]] = r["n"]
    counts[1] -= counts[0]
    return log_ratios(*counts.reshape(2, CLASSES, CLASSES))


def as_identifiers(counts: np.ndarray) -> np.ndarray:
    """Transitions to expect where the words of a text stand in identifiers, paths and rules.

    Words are then written in capitals, or joined by a sign or a capital, and a
    rule repeats one sign.  Few texts of a corpus may show that.
    """
    out = np.zeros(counts.shape)
    inner, last, first = counts[_LOWER, _LOWER], counts[_LOWER, 0], counts[0, _LOWER] + counts[0, _UPPER]
    for letters in (_LOWER, _UPPER):
        out[letters, letters] += inner
        out[letters, _JOINTS] += last[:, None]
        out[_JOINTS, letters] += first
    out[_LOWER, _UPPER] += np.outer(last, first) / max(first.sum(), 1)
    out[_DIGITS, _JOINTS] += counts[_DIGITS, 0][:, None]
    numbers = counts[0, _DIGITS]  # joined as often as words are, as in dates
    out[_JOINTS, _DIGITS] += numbers * (first.sum() / max(numbers.sum(), 1))
    out[_JOINTS, _JOINTS] += np.eye(CLASSES - _JOINTS.start) * first.sum()
    return out


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of random to ordinary for each transition, from the counts of both."""
    ordinary = ordinary + IDENTIFIERS * as_identifiers(ordinary)
    logs = [np.log((c + 1) / (c + 1).sum(axis=1, keepdims=True)) for c in (random, ordinary)]
    return (logs[0] - logs[1]).ravel()


def all_secrets(text: str, ratios: np.ndarray) -> list[Span]:
    """Known secrets, and other strings that look random, by start, then kind."""
    found = known_secrets(text)
    added, at = [], 0
    for start, _, end in [*found, (len(text), 0, len(text))]:
        # What is left of a string beside a known secret is judged by itself.
        for m in _CANDIDATE.finditer(text, at, max(at, start)):
            if ratios @ transitions(m[0].encode()) > MARGIN * (len(m[0]) - 1):
                added.append((m.start(), 3, m.end()))
        at = max(at, end)
    return sorted(found + added) if added else found


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every document; a secret has ``kind``, ``start`` and ``end``.

    Positions count code points.  ``docs`` needs ``doc_id`` and ``text``; null and
    empty texts hold no secrets.
    """
    ratios = train(docs)
    secret = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            [
                {"kind": KINDS[kind], "start": start, "end": end}
                for start, kind, end in all_secrets(text.as_py() or "", ratios)
            ]
            for text in batch["text"]
        ]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "secrets": pa.array(found, pa.list_(secret))}
        )

    schema = "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(words.per_batch(find), schema)


def redact(text: str, secrets: list[Span], mark: str) -> str:
    """``text`` with every secret replaced by ``mark``; overlapping ones count as one."""
    parts, at = [], 0
    for start, _, end in secrets:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of ``text`` replaced by ``mark``; null texts stay null.

    A column ``n_chars`` is brought up to date.
    """
    ratios = train(docs)

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [
            text and redact(text, all_secrets(text, ratios), mark)
            for text in batch["text"].to_pylist()
        ]
        at = batch.schema.names.index("text")
        return batch.set_column(at, "text", pa.array(texts, pa.string()))

    cleaned = docs.mapInArrow(words.per_batch(clean), docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
