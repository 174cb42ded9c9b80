"""Seeded, exactly sized splits that do not depend on partitioning or file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are ordered by a 64-bit hash of (key, seed); the top 16 bits name one of 65,536 buckets.
_BUCKET_SHIFT = 48


def train_test_split(df: DataFrame, key: str, seed: int, fraction: float = 0.85,
                     out: str = "in_training") -> DataFrame:
    """Add boolean ``out``: exactly ``floor(n * fraction)`` rows are True.

    The rows are those first in the order of ``xxhash64(key, seed)`` (ties by key), so the
    split looks random with respect to every other column and is the same for the same seed
    and rows whatever the partitioning. No global sort: rows are counted per hash bucket, the
    cumulative counts (at most 65,536 rows) locate the bucket holding the cut, and only that
    bucket is ranked.
    """
    if seed is None:
        raise ValueError("a seed is required for a reproducible split")
    h = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(int(seed)))).withColumn(
        "_hb", F.shiftright(F.col("_h"), _BUCKET_SHIFT))
    counts = h.groupBy("_hb").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    counts = counts.select(
        "_hb", "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.floor(F.sum("_cnt").over(everything) * F.lit(float(fraction))).alias("_k"),
    )
    h = h.join(F.broadcast(counts), "_hb")
    whole = h.where((F.col("_before") + F.col("_cnt") <= F.col("_k")) | (F.col("_before") >= F.col("_k")))
    whole = whole.withColumn(out, F.col("_before") + F.col("_cnt") <= F.col("_k"))
    cut = h.where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_cnt") > F.col("_k")))
    in_cut = Window.partitionBy("_hb").orderBy("_h", key)
    cut = cut.withColumn(out, F.col("_before") + F.row_number().over(in_cut) <= F.col("_k"))
    return whole.unionByName(cut).drop("_h", "_hb", "_cnt", "_before", "_k")


def assign_folds(df: DataFrame, key: str, seed: int, folds: int, out: str = "fold") -> DataFrame:
    """Add ``out`` in ``0..folds-1`` from a seeded hash of the key (near-equal folds)."""
    return df.withColumn(out, F.pmod(F.xxhash64(F.col(key), F.lit(int(seed)), F.lit("fold")), F.lit(folds)).cast("int"))
