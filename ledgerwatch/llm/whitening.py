"""Whitening of embeddings by their leading principal components.

Entries are taken in whole steps, so sums over any number of vectors are exact.
Each distinct vector counts once.  Spark adds up the covariance; its leading
eigenvectors are then found by contour integration: a circle in the complex
plane encloses the wanted eigenvalues only, solving shifted systems along it
filters everything else out of a few random vectors, and a Rayleigh-Ritz step
turns what is left into eigenvectors.  The number of eigenvalues above a value
is known from the signs of the pivots of a shifted matrix, which places the
circle and proves that none is missing.  Matrices on the driver have the size of the dimensions,
whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import stored

STEPS = 64  # to one unit of an entry
POINTS = 16  # on the upper half of the circle
_MOST_ROUNDS = 200


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side entries of a tridiagonal matrix with the same eigenvalues.

    One reflection a column clears what is further than one place off the diagonal.
    """
    rest, diagonal, side = matrix.astype(np.float64), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        column, rest = rest[1:, 0].copy(), rest[1:, 1:]
        length = float(np.linalg.norm(column))
        side.append(length**2)
        column[0] += length if column[0] >= 0 else -length
        norm = float(np.linalg.norm(column))
        if norm:
            column /= norm
            moved = rest @ column
            moved -= (column @ moved) * column
            rest = rest - 2 * (np.outer(column, moved) + np.outer(moved, column))
    return np.array([*diagonal, *rest.ravel()]), np.array(side)


def eigenvalues_above(form: tuple[np.ndarray, np.ndarray], value: float) -> int:
    """Number of eigenvalues of a ``tridiagonal`` form above ``value``: its positive pivots."""
    diagonal, side = form
    above, pivot, tiny = 0, np.inf, 1e-300
    for d, s in zip(diagonal.tolist(), [0.0, *side.tolist()], strict=True):
        pivot = d - value - s / pivot
        pivot = pivot or tiny
        above += pivot > 0
    return above


def _edge(form: tuple[np.ndarray, np.ndarray], k: int, low: float, high: float) -> float:
    """The k-th largest eigenvalue, to a millionth of the range from ``low`` to ``high``."""
    tolerance = 1e-6 * (high - low)
    while high - low > tolerance:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(form, middle) >= k else (low, middle)
    return low


def _enclosed(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Unit vectors, as columns, of the ``inside`` eigenvalues between ``low`` and ``high``."""
    centre, radius = (high + low) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    shifted = ((centre + radius * t) * np.eye(len(matrix)) - matrix for t in turns)
    project = sum((radius * t * np.linalg.inv(s)).real for t, s in zip(turns, shifted, strict=True))
    vectors = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), 2 * inside + 4)))
    scale, best = np.abs(matrix).max(), np.inf
    for _ in range(_MOST_ROUNDS):
        basis, _ = np.linalg.qr(project @ vectors)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        found = (low < values) & (values <= high)
        error = float(np.abs(matrix @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0))
        if found.sum() == inside:
            if error < 1e-12 * scale and error >= best / 2:  # as exact as it gets
                return vectors[:, found]
            best = min(best, error)
    raise ArithmeticError("the components did not converge")


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues under a 10**12th of the largest count as zero and are left out.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not bound:
        return np.empty(0), np.empty((len(matrix), 0))
    form = tridiagonal(matrix)
    top = _edge(form, 1, 0.0, bound * 1.01) + 2e-6 * bound
    found = eigenvalues_above(form, 1e-12 * top)
    k = min(k, found)
    # The lowest circle ends between two eigenvalues; ones too close to part are all taken.
    inside, last = k, _edge(form, k, 0.0, top)
    low = last / 2
    while inside < found:
        following = _edge(form, inside + 1, 0.0, top)
        low = (last + following) / 2
        if last - following > 1e-5 * top:
            break
        inside, last, low = inside + 1, following, following / 2
    low = max(low, 1e-12 * top)

    # Several circles, as one around large and small values could not tell the small ones apart.
    bases, high, above = [], top, 0
    while high > low:
        end = high / 8 if high / 8 > 2 * low else low
        inside = eigenvalues_above(form, end) - above
        if inside:
            bases.append(_enclosed(matrix, end, high, inside))
        high, above = end, above + inside
    basis, _ = np.linalg.qr(np.concatenate(bases, axis=1))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:k], (basis @ turned)[:, ::-1][:, :k]


def _per_batch(function: Callable[[np.ndarray], dict], column: str = "steps"):
    """A ``mapInArrow`` function that gives one row for the vectors of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row = function(_matrix(batch[column]))
                yield pa.record_batch({name: pa.array([value]) for name, value in row.items()})

    return run


def _matrix(codes: pa.Array) -> np.ndarray:
    """Vectors from their bytes, one per row."""
    return np.frombuffer(b"".join(c.as_py() for c in codes), np.int64).reshape(len(codes), -1)


def _added_up(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of all arrays of ``parts(values)``, entry by entry."""
    entries = (
        parts.select(F.posexplode("values").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    out = np.zeros(size, dtype=np.float64 if entries and isinstance(entries[0][1], float) else np.int64)
    for at, value in entries:
        out[at] = value
    return out


def _in_steps(batch: pa.RecordBatch) -> pa.Array:
    """Each vector's entries as whole steps, in bytes."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    steps = np.floor(STEPS * flat).astype(np.int64).reshape(batch.num_rows, -1)
    return pa.array([row.tobytes() for row in steps], pa.binary())


def usable_vectors(rows: DataFrame, vector_id: str, vector: str) -> tuple[DataFrame, int]:
    """``(vector_id, vector)`` of finite vectors of the usual length, and that length.

    Null vectors and those with null or non-finite entries are left out, as are
    all that don't have the most frequent length (of several, the longest).
    """
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # NaN counts as larger
    found = rows.select(
        F.col(vector_id).alias("vector_id"), F.col(vector).cast("array<double>").alias("vector")
    ).filter(F.col("vector").isNotNull() & F.forall("vector", finite))
    usual = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    first = usual.first()
    size = first["size"] if first else 0
    return found.filter((F.size("vector") == size) & (F.size("vector") > 0)), size


def whitened(
    rows: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", components: int = 16
) -> DataFrame:
    """``(vector_id, component, n, deviation, whitened, explained, identity_error)``.

    One row for each usable vector (see ``usable_vectors``) and component,
    numbered from 1 by falling variance.  Entries are taken in steps of one
    ``STEPS``-th, rounded down.  ``n`` is the number of distinct vectors, which
    the model is fitted on; ``deviation`` the squared distance of ``n`` times
    the vector from their sum (null where it does not fit 64 bits); ``whitened``
    the vector's coordinate, of variance 1 among distinct vectors;
    ``explained`` the component's share of all variance; and ``identity_error``
    how far the measured covariance of the coordinates is from the identity.
    Fewer components come back where fewer have any variance, and none for
    fewer than two distinct vectors.
    """
    usable, size = usable_vectors(rows, vector_id, vector)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"steps": _in_steps(batch)})

    distinct = stored(usable.select("vector").mapInArrow(encode, "steps binary").distinct(), "whitening")
    n = distinct.count()
    sums = _added_up(
        distinct.mapInArrow(_per_batch(lambda x: {"values": x.sum(axis=0)}), "values array<long>"), size
    )
    middle = np.array([round(int(s) / max(n, 1)) for s in sums], dtype=np.int64)
    offset = np.array([(int(s) - n * int(m)) / max(n, 1) for s, m in zip(sums, middle, strict=True)])

    def products(x: np.ndarray) -> dict:
        centred = (x - middle).astype(np.float64)
        return {"values": (centred.T @ centred).ravel()}

    parts = distinct.mapInArrow(_per_batch(products), "values array<double>")
    covariance = _added_up(parts, size * size).astype(np.float64).reshape(size, size) / max(n, 1)
    covariance -= np.outer(offset, offset)
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    coordinates = lambda x: (x - middle - offset) @ scaled

    def spread(x: np.ndarray) -> dict:
        at = coordinates(x)
        return {"values": np.concatenate([at.sum(axis=0), (at.T @ at).ravel()])}

    k = len(values)
    moments = _added_up(distinct.mapInArrow(_per_batch(spread), "values array<double>"), k + k * k) / max(n, 1)
    measured = moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k])
    error = float(np.abs(measured - np.eye(k)).max(initial=0))
    explained = values / np.trace(covariance) if k else values
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle, strict=True)], dtype=np.int64)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(_in_steps(batch))
            far = n * (x - middle) - rest
            fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((far * far).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch(
                {
                    "vector_id": batch["vector_id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), n, dtype=np.int64),
                    "deviation": deviation.take(pa.array(each)),
                    "whitened": coordinates(x).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(each), error),
                }
            )

    id_type = usable.schema["vector_id"].dataType.simpleString()
    return usable.mapInArrow(
        transform,
        f"vector_id {id_type}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double",
    )
