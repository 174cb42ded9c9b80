"""One-hot encoding and ridge regression on Spark ML.

Levels of each categorical column are the sorted distinct values - a small aggregate, one
list per column, as Spark ML's own indexers collect. The ridge fit uses Spark ML's
``LinearRegression`` with the normal-equation solver: the design's cross-products are
aggregated across the cluster and only that ``(k + 1)``-square system reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OneHotLevels:
    """Fitted levels: ``(name, column expression, sorted levels)`` per encoded column."""

    blocks: tuple[tuple[str, Column, tuple], ...]

    @property
    def terms(self) -> list[str]:
        return [f"{name}={level}" for name, _, levels in self.blocks for level in levels]

    @property
    def size(self) -> int:
        return sum(len(levels) for _, _, levels in self.blocks)


def fit_one_hot(df: DataFrame, columns: Sequence[tuple[str, Column]]) -> OneHotLevels:
    """Levels of each ``(name, expression)``: its distinct non-NULL values in ascending order."""
    row = df.agg(*[F.sort_array(F.collect_set(expr)).alias(name) for name, expr in columns]).first()
    return OneHotLevels(tuple((name, expr, tuple(row[name] or [])) for name, expr in columns))


def one_hot(levels: OneHotLevels) -> Column:
    """``array<double>``: per block, 1.0 at the row's level and 0.0 elsewhere; an unseen level is
    all zeros. Every level is kept; none is dropped as a baseline."""
    def indicator(e: Column):
        return lambda level: F.when(level == e, F.lit(1.0)).otherwise(F.lit(0.0))

    parts = []
    for _, expr, lv in levels.blocks:
        if lv:
            parts.append(F.transform(F.array(*[F.lit(v) for v in lv]), indicator(expr)))
    return F.concat(*parts) if parts else F.array().cast("array<double>")


@dataclass(frozen=True)
class RidgeFit:
    intercept: float
    weights: tuple[float, ...]
    model: object | None


def fit_ridge(df: DataFrame, features: str, label: str, alpha: float = 0.1) -> RidgeFit:
    """Minimise ``sum (y - b - w.x)^2 + alpha * |w|^2`` with a free intercept ``b``.

    Spark's normal-equation solver minimises ``SSE / (2n) + regParam / (2 std(y)) * |w|^2``
    (label standardised, features not), so ``regParam = alpha * std_pop(y) / n`` gives the
    same minimiser. A constant label gives ``w = 0`` and ``b = y``.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd"), F.avg(label).alias("mean")).first()
    n, sd = stats["n"], stats["sd"]
    width = len(df.select(features).first()[0]) if n else 0
    if not n:
        raise ValueError("cannot fit a ridge model on no rows")
    if not sd:
        return RidgeFit(float(stats["mean"]), tuple([0.0] * width), None)
    data = df.select(array_to_vector(F.col(features)).alias("_x"), F.col(label).cast("double").alias("_y"))
    lr = LinearRegression(featuresCol="_x", labelCol="_y", solver="normal", elasticNetParam=0.0,
                          standardization=False, fitIntercept=True, regParam=float(alpha) * sd / n)
    model = lr.fit(data)
    return RidgeFit(float(model.intercept), tuple(float(v) for v in model.coefficients.toArray()), model)


def predict(fit: RidgeFit, df: DataFrame, features: str, out: str = "predicted") -> DataFrame:
    """Add ``out = b + w.x`` as a JVM-side expression over the feature array."""
    w = F.array(*[F.lit(v) for v in fit.weights]) if fit.weights else F.array().cast("array<double>")
    dot = F.aggregate(F.zip_with(F.col(features), w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return df.withColumn(out, F.lit(fit.intercept) + dot)


def r2_frame(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row ``n, r2`` with ``r2 = 1 - sum (a - p)^2 / sum (a - mean a)^2``.

    The total sum of squares is ``sum a^2 - n mean^2`` computed as ``n * var_pop``; NULL with
    fewer than 2 rows or a constant ``actual``.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(actual) - F.col(predicted)) ** 2).alias("sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"),
    )
    val = F.when((F.col("n") >= 2) & (F.col("sst") > 0), F.lit(1.0) - F.col("sse") / F.col("sst"))
    return agg.select("n", val.alias("r2"))


def cross_products(df: DataFrame, part: str, features: str, label: str) -> dict[int, np.ndarray]:
    """For each part of the rows, the sums of products of all columns of ``(1, features, label)``.

    These square tables hold all that ridge fits and their scores need, and those of several parts add
    up. Rows with equal features are summed up first, so one pass over the data is enough for any
    number of fits; the driver gets tables as wide as the model.
    """
    alike = df.groupBy(part, features).agg(F.count("*").cast("double").alias("n"), F.sum(label).alias("y"), F.sum(F.col(label) ** 2).alias("yy"))
    alike = alike.withColumn("width", F.size(features))
    entries = F.filter(F.transform(F.concat(F.array(F.lit(1.0)), F.col(features)), lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda e: e["v"] != 0)
    column, own = F.col("width") + 1, F.explode(entries).alias("a")
    one = alike.select(part, "n", "y", "width", own, entries.alias("others"))
    squares = one.select(part, "n", "a", F.explode("others").alias("b")).select(part, "a.i", F.col("b.i").alias("j"), (F.col("n") * F.col("a.v") * F.col("b.v")).alias("value"))
    labels = one.select(part, "a.i", column.alias("j"), (F.col("y") * F.col("a.v")).alias("value"))
    rows = squares.unionByName(labels).unionByName(alike.select(part, column.alias("i"), column.alias("j"), F.col("yy").alias("value")))
    found = rows.groupBy(part, "i", "j").agg(F.sum("value").alias("value")).toPandas()
    width = int(found["i"].max()) + 1 if len(found) else 0
    out = {}
    for name, cells in found.groupby(part):
        table = out[int(name)] = np.zeros((width, width))
        table[cells["i"], cells["j"]] = cells["value"]
        table[-1, :] = table[:, -1]
    return out


def solve_ridge(moments: np.ndarray, alpha: float) -> np.ndarray:
    """Intercept and weights that minimise the squared errors plus ``alpha`` times the squared weights, the intercept free."""
    n, mean = moments[0, 0], moments[0, 1:-1] / moments[0, 0]
    spread = moments[1:-1, 1:-1] - n * np.outer(mean, mean)
    weights = np.linalg.solve(spread + alpha * np.eye(len(mean)), moments[1:-1, -1] - mean * moments[0, -1])
    return np.append(moments[0, -1] / n - mean @ weights, weights)


def r2_of(moments: np.ndarray, fit: np.ndarray) -> float | None:
    """R squared of a fit on the rows that ``moments`` sums up; None for fewer than two or a constant label."""
    total = moments[-1, -1] - moments[0, -1] ** 2 / max(1.0, moments[0, 0])
    error = np.append(-fit, 1.0)
    return float(1 - error @ moments @ error / total) if moments[0, 0] >= 2 and total > 0 else None
