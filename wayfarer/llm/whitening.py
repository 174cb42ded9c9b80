"""Whiten embeddings: project them on their principal components, each scaled to variance 1.

Tasks sum up the centred scatter of the different vectors, a square table as wide as a vector, and the
driver takes it apart. A Cholesky factorisation that always goes on with the largest remaining
diagonal entry gives a factor with as many columns as the scatter has rank. Jacobi rotations of its
columns, two at a time, make them orthogonal: their squared lengths are then the eigenvalues, and the
columns, scaled to length 1, the components. The scatter is never multiplied out again, so small
eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.session import fresh_work_dir

#: Steps to a unit: vectors are whitened as whole numbers of them.
SCALE = 256
_MAX_LONG = 2.0**63


class Whitening(NamedTuple):
    """What a table of ``n`` different vectors gives: sums by dimension, eigenvalues, components (columns), total variance, and the error."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L times its transpose equal to ``scatter``; it has a column for each rank, and is triangular in order of the pivots."""
    left = np.array(scatter, np.float64)
    least = len(left) * np.finfo(np.float64).eps * left.diagonal().max(initial=0.0)
    columns = []
    while len(columns) < len(left) and left.diagonal().max() > least:
        pivot = int(left.diagonal().argmax())
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot, :] = left[:, pivot] = 0.0
    return np.array(columns).reshape(-1, len(left)).T


def jacobi(factor: np.ndarray, max_sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of ``factor`` times its transpose.

    In each round, every column is turned together with one other, until all have met in a sweep.
    """
    columns = factor.T.copy()
    players = np.arange(len(columns) + len(columns) % 2)
    for _ in range(max_sweeps):
        turned = False
        for _ in range(len(players) - 1):
            a, b = players[:len(players) // 2], players[:len(players) // 2 - 1:-1]
            both = (a < len(columns)) & (b < len(columns))
            a, b = a[both], b[both]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", u, v) for u, v in ((x, x), (y, y), (x, y)))
            open_ = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if open_.any():
                turned = True
                a, b, x, y, xx, yy, xy = (v[open_] for v in (a, b, x, y, xx, yy, xy))
                ratio = (yy - xx) / (2 * xy)
                t = np.where(ratio >= 0, 1.0, -1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                c = 1 / np.hypot(1.0, t)
                s = c * t
                columns[a], columns[b] = c[:, None] * x - s[:, None] * y, s[:, None] * x + c[:, None] * y
            players[1:] = np.roll(players[1:], 1)
        if not turned:
            break
    lengths = np.linalg.norm(columns, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, (columns[order] / lengths[order, None]).T


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the square table that ``of`` makes of some of them; each task sums up its own."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of(_matrix(batch, width))
            total = part if total is None else total + part
        rows = [] if total is None else total.tolist()
        yield pa.record_batch({"i": pa.array(range(len(rows)), pa.int32()), "row": pa.array(rows, pa.list_(pa.float64()))})

    cells = vectors.mapInArrow(add, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    table = cells.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((int(table["i"].max()) + 1,) * 2)
    out[table["i"], table["j"]] = table["value"]
    return out


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from a table with different vectors ``x`` of one length; None if it is empty.

    The error is the largest entry by which the covariance of the whitened vectors, read once more,
    differs from the identity.
    """
    sums = vectors.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).orderBy("i").toPandas()
    if not len(sums):
        return None
    n, total, width = int(sums["n"][0]), sums["sum"].to_numpy(np.int64), len(sums)
    mean = total / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(vectors, width, scatter) / n
    values, directions = jacobi(pivoted_cholesky(covariance))
    values, directions = values[:components], directions[:, :components]
    scaled = directions / np.sqrt(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return w.T @ w

    error = float(np.abs(_summed(vectors, width, whitened) / n - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(n, total, values, directions, float(np.trace(covariance)), error)


def whiten(docs: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector on the ``components`` components of greatest variance.

    Entries count in whole steps of ``1 / SCALE``, rounded down. Each different vector counts once for
    the components. Returns a row for each vector and component: ``vec_id, component`` (from 1),
    ``n`` (different vectors), ``deviation`` (the squared distance of ``n`` times the vector from the sum
    of all, null beyond a bigint), ``whitened, explained`` (the component's share of the variance) and
    ``identity_error`` (see ``fit_whitening``). Rows without a vector, with an empty one, or with a null or
    non-finite entry are left out; so are vectors of another length than most have (the longer, if
    two are equally common), and components without variance, so that equal vectors give no rows.
    Rows may repeat; other columns are ignored.
    """
    spark, at = docs.sparkSession, fresh_work_dir(docs.sparkSession, "whitening")
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE))
    docs = docs.where(_usable(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), steps.alias("x"))
    width = docs.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 1
    docs = docs.where(F.size("x") == width)
    docs.select("x").distinct().write.parquet(at)
    fit = fit_whitening(spark.read.parquet(at), components)
    kept = len(fit.values) if fit else 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole) if kept else 0, 10_000):
                batch = whole.slice(start, 10_000)
                x = _matrix(batch, width)
                away = fit.n * x - fit.sums
                fits = (np.square(fit.n * x.astype(np.float64) - fit.sums)).sum(axis=1) < _MAX_LONG
                rows = np.repeat(np.arange(len(batch)), kept)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"].take(pa.array(rows)), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch)),
                    "n": np.full(len(rows), fit.n), "deviation": pa.array(np.square(away).sum(axis=1)[rows], mask=~fits[rows]),
                    "whitened": ((x - fit.sums / fit.n) @ (fit.components / np.sqrt(fit.values))).ravel(),
                    "explained": np.tile(fit.values / fit.trace, len(batch)), "identity_error": np.full(len(rows), fit.identity_error)})

    return docs.mapInArrow(project, f"vec_id {docs.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
                                    "whitened double, explained double, identity_error double")
