"""Whitening of embeddings: projection on the leading principal components, scaled to unit variance.

The components are eigenvectors of the covariance, which is never formed. The
Jacobi-Davidson method only needs its products with a few vectors, and each of these
is one pass over the vectors, summed up in every task. The driver holds a small
subspace: Rayleigh-Ritz gives the best approximations within it, pairs whose residual
has reached double precision are locked, and for the others MINRES solves the
projected correction equation, whose solutions enlarge the subspace.

Entries are coded as whole numbers (``STEPS`` steps per unit), so equal vectors and
exact sums are well defined, and every distinct vector counts once in the fit.

Defined cases: vectors that are NULL or hold NULL, NaN, infinite or huge entries
(``LARGEST`` or more) are left out, and so are those whose length is not the most
frequent one; repeated rows are all returned but fitted once; components without
variance are not returned, so a single distinct vector or a table without rows gives no row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate

COMPONENTS = 16
STEPS, OFFSET = 64, 1_000_000
LARGEST = 1 << 30
# Residual, as a share of the largest eigenvalue, at which a pair is locked.
TOLERANCE = 1e-13
# Eigenvalues below this share of the largest are taken for zero.
NO_VARIANCE = 1e-12
INNER_STEPS = 8
OUTER_STEPS = 200
SEED = 13
# Bytes of packed vectors per row.
BLOCK_BYTES = 1 << 20
JOB = "whitening"

Product = Callable[[np.ndarray], np.ndarray]


def _outside(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` without their parts in ``basis``; the second pass removes what rounding left."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``vectors`` add to ``basis``."""
    vectors = _outside(basis, vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300))
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    left = _outside(basis, left[:, sizes > 1e-10])
    return np.linalg.qr(left)[0]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right, for all columns at once, by ``steps`` MINRES steps."""
    x = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    before, v = np.zeros_like(right), right / np.maximum(beta, 1e-300)
    rest, beta = beta, np.zeros_like(beta)
    older, old = np.zeros_like(right), np.zeros_like(right)
    cosines, sines = [np.ones_like(beta)] * 2, [np.zeros_like(beta)] * 2
    for _ in range(steps):
        w = product(v) - beta * before
        alpha = (v * w).sum(axis=0)
        w -= alpha * v
        following = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and by a new one.
        third, second = sines[0] * beta, cosines[0] * beta
        second, first = cosines[1] * second + sines[1] * alpha, cosines[1] * alpha - sines[1] * second
        size = np.maximum(np.hypot(first, following), 1e-300)
        cosines, sines = [cosines[1], first / size], [sines[1], following / size]
        direction = (v - second * old - third * older) / size
        x = x + cosines[1] * rest * direction
        rest = -sines[1] * rest
        older, old, before, v, beta = old, direction, v, w / np.maximum(following, 1e-300), following
    return x


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive matrix and their unit eigenvectors, by Jacobi-Davidson.

    The matrix is only known by its products with blocks of vectors.
    """
    wanted = min(wanted, size)
    values, locked = np.empty(0), np.empty((size, 0))
    basis = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, min(size, 2 * wanted))))[0]
    images = product(basis)
    for _ in range(OUTER_STEPS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        still = wanted - len(values)
        residuals = images[:, :still] - basis[:, :still] * ritz[:still]
        scale = max(ritz[0], *values[:1], 1e-300)
        good = np.linalg.norm(residuals, axis=0) <= TOLERANCE * np.sqrt(size) * scale
        done = len(good) if good.all() else int(good.argmin())
        values, locked = np.append(values, ritz[:done]), np.hstack((locked, basis[:, :done]))
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        ritz, basis, images, residuals = ritz[done:], basis[:, done:], images[:, done:], residuals[:, done:]
        found = np.hstack((locked, basis[:, : still - done]))

        def corrected(vectors: np.ndarray, found=found, shifts=ritz[: still - done]) -> np.ndarray:
            vectors = _outside(found, vectors)
            return _outside(found, product(vectors) - shifts * vectors)

        if basis.shape[1] + still - done > max(4 * wanted, 2 * still):
            basis, images = basis[:, : 2 * (still - done)], images[:, : 2 * (still - done)]
        spanned = np.hstack((locked, basis))
        room = size - spanned.shape[1]
        if not room:
            new = np.empty((size, 0))
        elif room <= still - done:  # what is missing from the whole space
            new = _directions(np.eye(size), spanned)[:, :room]
        else:
            new = _directions(minres(corrected, -_outside(found, residuals), INNER_STEPS), spanned)
        if new.shape[1]:
            basis, images = np.hstack((basis, new)), np.hstack((images, product(new)))
        else:  # nothing is left to add: only the rounding of the products remains
            images = product(basis)
    raise ArithmeticError(f"{wanted - len(values)} components have not reached double precision")


def _summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of the flat arrays that ``part`` gives; empty without rows."""

    def sums(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "value"])

    found = rows.mapInArrow(sums, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).toArrow()
    total = np.empty(found.num_rows, np.float64 if kind == "double" else np.int64)
    total[found["i"].to_numpy()] = found["value"].to_numpy()
    return total


@dataclass
class Whitener:
    """``sums`` of the ``n`` distinct coded vectors, the scaled components (one per column) and what they explain."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _centred(codes: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The coded vectors less their mean; the whole part of the mean is taken off exactly."""
    return (codes - sums // n).astype(np.float64) - (sums % n) / n


def fit_whitening(coded: DataFrame, length: int, components: int = COMPONENTS) -> Whitener:
    """Fit to the distinct vectors in column ``x`` of ``coded``, all of one length."""
    distinct = write_intermediate(coded.select("x").distinct(), JOB, "distinct")
    n = distinct.count()
    if n < 2 or not length:
        return Whitener(n, np.zeros(length, np.int64), np.empty((length, 0)), np.empty(0), 0.0)
    sums = _summed(distinct, lambda batch: _matrix(batch.column(0), length).sum(axis=0), "long")

    def packed(batches):
        rows = max(1, BLOCK_BYTES // (8 * length))
        for batch in batches:
            vectors = _centred(_matrix(batch.column(0), length), n, sums)
            yield pa.RecordBatch.from_arrays([pa.array([vectors[i : i + rows].tobytes() for i in range(0, len(vectors), rows)], pa.binary())], ["vectors"])

    blocks = write_intermediate(distinct.mapInArrow(packed, "vectors binary"), JOB, "centred")

    def over_vectors(function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _summed(blocks, lambda batch: sum(function(np.frombuffer(b, np.float64).reshape(-1, length)).ravel() for b in batch.column(0).to_pylist())) / n

    def product(vectors: np.ndarray) -> np.ndarray:
        return over_vectors(lambda own: own.T @ (own @ vectors)).reshape(vectors.shape)

    values, vectors = leading_eigenpairs(product, length, components)
    varied = values > NO_VARIANCE * max(values[0], 0)
    values, scaled = values[varied], vectors[:, varied] / np.sqrt(values[varied])
    trace = over_vectors(lambda own: (own**2).sum(axis=0)).sum()
    if not len(values):
        return Whitener(n, sums, scaled, values, 0.0)
    covariance = over_vectors(lambda own: (own @ scaled).T @ (own @ scaled)).reshape(len(values), -1)
    return Whitener(n, sums, scaled, values / trace, float(np.abs(covariance - np.eye(len(values))).max()))


def squared_deviations(codes: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per vector the exact sum of (n * x - sum)^2 over its entries; None where it exceeds 64 bits."""
    shifted, rest = codes - sums // n, sums % n
    if len(codes) and (int(np.abs(shifted).max()) + 1) * n < (1 << 31) / max(1, codes.shape[1]) ** 0.5:
        return ((n * shifted - rest) ** 2).sum(axis=1).tolist()
    exact = [sum((n * a - b) ** 2 for a, b in zip(row, rest.tolist(), strict=True)) for row in shifted.tolist()]
    return [value if value < 1 << 63 else None for value in exact]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per remaining vector and component, the first component being 1.

    Columns: the id, component, n (distinct vectors), deviation (how far the vector is from
    the mean, see ``squared_deviations``), whitened, explained (the component's share of the
    variance) and identity_error (how far the whitened vectors' covariance is from the identity).
    """
    usable = F.expr(f"forall(v, c -> c IS NOT NULL AND abs(c) < {LARGEST})")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("v IS NOT NULL").where(usable)
    rows = rows.select("id", F.transform("v", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    rows = rows.where(F.size("x") == length)
    fit = fit_whitening(rows, length, components)

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def projected(column: pa.Array) -> pa.Array:
        codes = _matrix(column, length)
        scores = _centred(codes, fit.n, fit.sums) @ fit.scaled
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * scores.shape[1]
        return pa.StructArray.from_arrays([pa.array(squared_deviations(codes, fit.n, fit.sums), pa.int64()),
                                           pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel()))], ["deviation", "whitened"])

    if not fit.scaled.shape[1]:
        rows = rows.where("false").select("id", F.expr("struct(0L AS deviation, array(0D) AS whitened) AS p"))
    else:
        rows = rows.select("id", projected("x").alias("p"))
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    rows = rows.select("id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return rows.select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
