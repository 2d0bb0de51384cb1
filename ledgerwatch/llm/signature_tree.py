"""Signature trees: set similarity joins inside one block of documents.

A leaf holds a few documents.  Every node keeps the OR of its documents' token
bitmaps, the range of their set sizes, and the most tokens that one of them
loses to shared bits.  Two trees are walked together from their roots; a pair
of nodes is dropped when even its largest possible overlap is too small for any
pair below it.  What remains at the leaves is counted exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITMAP_BITS = 4096
FANOUT = 8
LEAF_DOCS = 64
LEAF_TOKENS = 1 << 16


@dataclass
class Level:
    bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    lost: np.ndarray


class SignatureTree:
    """A tree over sorted distinct token arrays; ``order`` maps tree order to input order."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], sizes))
        self.sets = [sets[i] for i in self.order]
        self.sizes = sizes[self.order]
        self.leaf_docs = int(np.clip(LEAF_TOKENS // max(1, sizes.max()), 1, LEAF_DOCS))
        bits = np.zeros((len(sets), BITMAP_BITS // 8), dtype=np.uint8)
        for row, tokens in zip(bits, self.sets, strict=True):
            flags = np.zeros(BITMAP_BITS, dtype=bool)
            flags[(tokens % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
            row[:] = np.packbits(flags)
        bits = bits.view(np.uint64)
        lost = self.sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [self._above(Level(bits, self.sizes, self.sizes, lost), self.leaf_docs)]
        while len(self.levels[-1].lost) > 1:
            self.levels.append(self._above(self.levels[-1], FANOUT))

    @staticmethod
    def _above(below: Level, fanout: int) -> Level:
        at = np.arange(0, len(below.lost), fanout)
        return Level(
            np.bitwise_or.reduceat(below.bits, at),
            np.minimum.reduceat(below.smallest, at),
            np.maximum.reduceat(below.largest, at),
            np.maximum.reduceat(below.lost, at),
        )

    def leaf(self, i: int) -> slice:
        return slice(i * self.leaf_docs, min((i + 1) * self.leaf_docs, len(self.sets)))


def is_similar(overlap: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` reach a Jaccard similarity of ``percent`` / 100."""
    return 100 * overlap >= percent * (a + b - overlap)


def _node_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> np.ndarray:
    """Pairs of leaves that may hold similar documents; each pair once within one tree."""
    depth = max(len(left.levels), len(right.levels))
    pairs = np.zeros((1, 2), dtype=np.int64)
    for height in reversed(range(depth)):
        a, b = (t.levels[min(height, len(t.levels) - 1)] for t in (left, right))
        p, q = pairs.T
        common = np.bitwise_count(a.bits[p] & b.bits[q]).sum(axis=1, dtype=np.int64)
        most = np.minimum(
            common + np.minimum(a.lost[p], b.lost[q]), np.minimum(a.largest[p], b.largest[q])
        )
        pairs = pairs[(100 + percent) * most >= percent * (a.smallest[p] + b.smallest[q])]
        if left is right:
            pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
        if height:
            pairs = _children(pairs, left, right, height)
    return pairs


def _children(
    pairs: np.ndarray, left: SignatureTree, right: SignatureTree, height: int
) -> np.ndarray:
    for side, tree in enumerate((left, right)):
        if height < len(tree.levels):  # else the shorter tree waits at its root
            below = np.repeat(pairs, FANOUT, axis=0)
            below[:, side] = below[:, side] * FANOUT + np.tile(np.arange(FANOUT), len(pairs))
            pairs = below[below[:, side] < len(tree.levels[height - 1].lost)]
    return pairs


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of the intersections of every set of ``a`` with every set of ``b``."""
    tokens = np.concatenate(a)
    words = np.unique(tokens)
    out = np.zeros((len(words), len(a) + len(b)), dtype=np.float32)
    if not len(words):
        return np.zeros((len(a), len(b)), dtype=np.int64)
    for column, tokens in enumerate([*a, *b]):
        at = np.searchsorted(words, tokens)
        at[at == len(words)] = 0
        out[at[words[at] == tokens], column] = 1
    return np.rint(out[:, : len(a)].T @ out[:, len(a) :]).astype(np.int64)


def similar_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> np.ndarray:
    """Matrix of links between the documents of two trees, or within one, in input order."""
    links = np.zeros((len(left.sets), len(right.sets)), dtype=bool)
    for p, q in _node_pairs(left, right, percent):
        i, j = left.leaf(p), right.leaf(q)
        overlap = _overlaps(left.sets[i], right.sets[j])
        found = is_similar(overlap, left.sizes[i, None], right.sizes[None, j], percent)
        links[np.ix_(left.order[i], right.order[j])] = found
        if left is right:
            links[np.ix_(left.order[j], left.order[i])] = found.T
    return links


def groups(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    first = np.full(len(links), -1)
    for start in range(len(links)):
        if first[start] < 0:
            first[start] = start
            waiting = [start]
            while waiting:
                new = np.flatnonzero(links[waiting.pop()] & (first < 0))
                first[new] = start
                waiting.extend(new.tolist())
    return first
