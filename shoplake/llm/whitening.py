"""Whiten embeddings: project them on the eigenvectors of their covariance, scaled to unit variance.

Components are turned into whole numbers first, so that sums over all vectors
are exact and do not depend on how Spark deals out the rows. Each task adds up
products of its vectors, moved by the rounded mean to keep them small, and
Spark adds the tasks' sums entry by entry.

The covariance is as small as the square of the width, so its eigenvectors are
found in one place: numpy's float32 solution is corrected by the matrix
iterations of Ogita and Aishima, multiplied in extended precision. They converge
quadratically where eigenvalues lie apart. Where they cluster, each cluster's
own small eigenproblem, moved by its mean so that the gaps count in full, is
solved and turns its vectors before the next iteration.

Defined results: vectors that are null, empty, of another length than most, or
hold null or non-finite components or some of 2**40 or more take no part; repeated rows count each; a
component without variance (all vectors in a plane, or only one vector) cannot
be scaled and is left out; without vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
ROUNDS = 12
LARGEST = 2.0 ** 40
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")
# Sums over one batch of this many rows stay exact in a long while moved components stay under 2**25.
BATCH_ROWS = 4096


class Spread(NamedTuple):
    """Count, sums per dimension and covariance of all vectors."""

    n: int
    sums: list[int]
    covariance: np.ndarray


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """id and x: the usable vectors with their components as whole numbers."""
    double = F.col("embedding").cast("array<double>")
    finite = F.forall(double, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), double.alias("v")).where(F.coalesce(finite, F.lit(False)) & (F.size("v") > 0))
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("v") == (width["width"] if width else 0))
    return rows.select("id", F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def added_up(rows: DataFrame, value) -> dict[tuple[int, int], int]:
    """Sums over all rows, exact, of the entries of the two-dimensional array of longs that ``value`` gives per batch.

    Only sums leave the tasks, and Spark adds them per entry; what comes back
    has one number per entry, however many rows there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                x = matrix(batch.column(batch.num_columns - 1).slice(at, BATCH_ROWS))
                # Python's numbers don't overflow, whatever a task reads.
                part = value(x).astype(object)
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            sums = pa.array([Decimal(int(v)) for v in total.ravel()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), sums], names=["i", "j", "s"])

    parts = rows.mapInArrow(run, "i int, j int, s decimal(38,0)")
    return {(r.i, r.j): int(r.s) for r in parts.groupBy("i", "j").agg(F.sum("s").alias("s")).collect()}


def spread(rows: DataFrame) -> Spread | None:
    """The spread of the vectors in column x, or nothing without vectors."""
    first = added_up(rows, lambda x: np.concatenate([x.sum(0), [len(x)]])[None, :])
    if not first:
        return None
    width = len(first) - 1
    n, sums = first[0, width], [first[0, k] for k in range(width)]
    middle = np.array([round(Fraction(s, n)) for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        moved = x - middle
        # Products of doubles are fast, and exact as long as no sum reaches 2**53.
        small = int(np.abs(moved).max(initial=0)) ** 2 * len(moved) < 1 << 53
        moved = moved.astype(np.float64) if small else moved.astype(object)
        return (moved.T @ moved).astype(np.int64 if small else object)

    second = added_up(rows, products)
    rest = [Fraction(s, n) - int(m) for s, m in zip(sums, middle, strict=True)]
    v = np.empty((width, width), np.longdouble)
    for (i, j), total in second.items():
        exact = Fraction(total, n) - rest[i] * rest[j]
        high = float(exact)
        v[i, j] = np.longdouble(high) + np.longdouble(float(exact - Fraction(high)))
    return Spread(n, sums, v)


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Runs of neighbours in falling ``values`` that lie within ``gap`` of each other."""
    cuts = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    return [part for part in np.split(np.arange(len(values)), cuts) if len(part) > 1]


def eigenvectors(a: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision."""
    a = np.asarray(a, np.longdouble)
    scale = np.abs(a).max(initial=0)
    if scale == 0:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    before = np.inf
    for _ in range(rounds):
        r = one - x.T @ x
        # Rounding makes the product slightly lopsided, which narrow gaps would blow up.
        s = x.T @ (a @ x)
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        # Nearer eigenvalues than this cannot be told apart by what s and r still have of error.
        gap = float(2 * (np.linalg.norm(off.astype(np.float64)) + np.linalg.norm(r.astype(np.float64))))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        near = np.abs(values[None, :] - values[:, None]) <= gap
        apart = np.where(near, 1, values[None, :] - values[:, None])
        e = np.where(near, r / 2, (s + values[None, :] * r) / apart)
        x = x + x @ e
        for group in clusters(values, gap):
            part = x[:, group]
            inner = part.T @ (a @ part) - values[group].mean() * (part.T @ part)
            width = np.abs(inner).max()
            if width > 0:
                turn = np.linalg.eigh((inner / width).astype(np.float64))[1][:, ::-1]
                x[:, group] = part @ turn.astype(np.longdouble)
        change = float(np.abs(e).max())
        if change < 1e-17 or (change > before / 2 and np.abs(r).max() < 1e-14):
            break
        before = change
    x = x / np.sqrt((x * x).sum(0))
    values = (x * (a @ x)).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate and the fit's figures.

    ``vectors`` has the columns vec_id and embedding. ``deviation`` is the sum
    over dimensions of (n * x - sum)^2, null where it exceeds a long;
    ``explained`` is the component's share of the variance, and
    ``identity_error`` says how far the covariance of all whitened coordinates,
    measured after the projection, is from the identity.
    """
    rows = whole_numbers(vectors)
    fit = spread(rows)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    values, axes = eigenvectors(fit.covariance)
    total = np.trace(fit.covariance)
    kept = int((values[:components] > total * 1e-15 * len(values)).sum())
    n, sums = fit.n, np.array(fit.sums, object)
    middle = np.array([round(Fraction(s, n)) for s in fit.sums])
    rest = np.array([float(Fraction(s, n) - int(m)) for s, m in zip(fit.sums, middle, strict=True)])
    projection = (axes[:, :kept] / np.sqrt(values[:kept])).astype(np.float64)
    share = (values[:kept] / total).astype(np.float64)

    def coordinates(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - rest) @ projection

    error = identity_error(rows, coordinates, n, kept)

    def deviations(x: np.ndarray) -> list[int | None]:
        widest = int(np.abs(x - middle).max(initial=0)) + 1
        exact = np.int64 if (n * widest) ** 2 * x.shape[1] < 1 << 63 else object
        from_mean = n * (x - middle).astype(exact) - (sums - n * middle.astype(object)).astype(exact)
        return [int(d) if d < 1 << 63 else None for d in (from_mean * from_mean).sum(1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                x, count = matrix(part.column(1)), part.num_rows
                each = pa.array(np.repeat(np.arange(count), kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)),
                     pa.array(np.full(count * kept, n)), pa.array(deviations(x), pa.int64()).take(each),
                     pa.array(coordinates(x).ravel()), pa.array(np.tile(share, count)), pa.array(np.full(count * kept, error))],
                    names=[c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(run, WHITENED)


def identity_error(rows: DataFrame, coordinates, n: int, width: int) -> float:
    """The largest entry, whatever its sign, of the covariance of all coordinates minus the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, means = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                y = coordinates(matrix(batch.column(1).slice(at, BATCH_ROWS)))
                products += y.T @ y
                means += y.sum(0)
        i, j = np.indices((width + 1, width))
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                          pa.array(np.concatenate([products, means[None, :]]).ravel())], names=["i", "j", "s"])

    sums = np.zeros((width + 1, width))
    for r in rows.mapInArrow(run, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        sums[r.i, r.j] = r.s / n
    means = sums[-1]
    return float(np.abs(sums[:-1] - np.outer(means, means) - np.eye(width)).max(initial=0))
