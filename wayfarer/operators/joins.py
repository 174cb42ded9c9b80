"""Null-aware exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_flagged(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``NOT IN (SELECT dim_key FROM dim WHERE flag)``.

    SQL semantics, three-valued: if the flagged set is empty every row is kept, NULL keys
    included; otherwise NULL keys are dropped, and if the flagged set itself holds a NULL no
    row survives. Keys absent from ``dim`` and keys whose flag is NULL are kept.

    The exclusion is a plain left-anti equi-join, which Spark may broadcast (small flagged
    set) or shuffle (large set, with adaptive skew splitting of hot keys); the two set-level
    facts come from one-row scalar subqueries. Spark's own null-aware anti join needs the
    whole flagged set broadcast, which does not hold at scale.
    """
    flagged = dim.where(F.col(flag) == F.lit(True)).select(F.col(dim_key).alias("_flagged_key"))
    facts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_flagged_key").isNull()).alias("n_null"))
    n_flagged = facts.select("n").scalar()
    n_null = facts.select("n_null").scalar()
    kept = df.join(flagged, df[key] == flagged["_flagged_key"], "left_anti")
    return kept.where((n_flagged == F.lit(0)) | (F.col(key).isNotNull() & (n_null == F.lit(0))))
