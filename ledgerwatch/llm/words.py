"""Word hashes of whole texts, computed with numpy inside Spark tasks.

A word is a run of bytes other than space and tab to carriage return.  Its
hash is a polynomial over random 64-bit values of its bytes, taken from prefix
sums, so that one vectorised pass hashes every word of a text.  Texts are read
in segments cut at spaces; memory beyond the segment is eight bytes a word.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 17
ROWS_AT_ONCE = 500
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8, so that its powers differ in their low bits
_SPACES = b" \t\n\x0b\x0c\r"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if lower:
        values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=1)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for segments of up to ``n`` bytes."""
    return powers(_BASE, n), powers(pow(_BASE, -1, 1 << 64), n)


@functools.cache
def _is_space() -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(_SPACES)] = True
    return flags


def _segments(data: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of at least ``SEGMENT_BYTES`` that end before a space or at the end."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        yield start, end
        start = end


def scan(data: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of a UTF-8 text."""
    found = []
    for lo, hi in _segments(data):
        raw = np.frombuffer(data, np.uint8, hi - lo, lo)
        space = np.ones(len(raw) + 2, dtype=bool)
        space[1:-1] = _is_space()[raw]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _power_tables(max(2 * SEGMENT_BYTES, len(raw)))
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(lower)[raw] * up[: len(raw)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        found.append((hashes, starts + lo, ends + lo))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def scan_all(
    texts: pa.Array, lower: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``scan`` of each text of an Arrow column in turn; null is an empty text.

    Short texts are joined and scanned together.
    """
    waiting, size = [], 0
    for value in texts.cast(pa.large_binary()):
        waiting.append(value.as_py() or b"")
        size += len(waiting[-1])
        if size >= SEGMENT_BYTES:
            yield from _scan_joined(waiting, lower)
            waiting, size = [], 0
    yield from _scan_joined(waiting, lower)


def _scan_joined(
    texts: list[bytes], lower: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    hashes, starts, ends = scan(b" ".join(texts), lower)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    at = np.searchsorted(starts, offsets)
    for offset, i, j in zip(offsets, at, at[1:], strict=False):
        yield hashes[i:j], starts[i:j] - offset, ends[i:j] - offset


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words, by first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if length <= 8:
        total = np.zeros(n, dtype=np.uint64)
        for k, p in enumerate(powers(_BASE, length)):
            total += hashes[k : k + n] * p
        return mix(total)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * powers(pow(_BASE, -1, 1 << 64), n))


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingles of ``length`` words; of fewer words, their whole sequence as one."""
    if 0 < len(hashes) < length:
        return runs(hashes, len(hashes)) + np.uint64(len(hashes))
    return distinct(runs(hashes, length))


def per_batch(
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adapt a function of some rows to ``mapInArrow``.

    Batches are cut, as a few hundred texts and what is made of them fill less
    memory than a whole batch; empty ones are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield function(batch.slice(start, ROWS_AT_ONCE))

    return run
