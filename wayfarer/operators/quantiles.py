"""Exact quantiles that do not hold a whole group in one task's memory.

``percentile`` keeps every distinct value of a group in one hash map and cannot spill, so a
large group - or a global quantile - does not survive at scale. Here each quantile is found in
steps that Spark spreads over tasks:

1. per group, the row count and a sketch (``percentile_approx``) give a narrow bracket of values
   around each wanted rank. Its ends lie twice the sketch's error away from the rank, so the rank
   is inside. A group of no more rows than the sketch keeps is its own bracket;
2. per group, the rows below each bracket are counted;
3. inside a bracket - about ``4 / accuracy`` of the group - equal values become one row with a
   count. The bracket is cut into slots of equal width, whose totals tell which slot holds the
   wanted ranks; only the distinct values of that slot are sorted in one task.

The result equals linear-interpolation quantiles (``percentile``, NumPy's default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.sources.sinks import store

DEFAULT_ACCURACY = 10_000
SLOTS = 1000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles of ``value`` (NULLs ignored) per group of ``by``, one row per (group, p).

    Columns: ``*by, p_index, p, value``. Groups without values, or with a NULL key, have no rows.
    ``df`` is read three times.
    """
    by = list(by)
    base = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ends = [min(1.0, max(0.0, float(p) + side * 2.0 / accuracy)) for p in probs for side in (-1, 1)]
    sketch = store(base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", ends, accuracy).alias("_ends")), "quantile-sketch")

    def bracket(i: int, p: float) -> Column:
        whole = F.col("_n") <= accuracy
        return F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"), (F.lit(p) * (F.col("_n") - 1)).alias("pos"),
                        F.when(whole, F.col("_min")).otherwise(F.col("_ends")[2 * i]).alias("lo"),
                        F.when(whole, F.col("_max")).otherwise(F.col("_ends")[2 * i + 1]).alias("hi"))

    brackets = sketch.select(*by, F.array(*[bracket(i, float(p)) for i, p in enumerate(probs)]).alias("_b"))
    below = store(_with(base, brackets, by, "_b").groupBy(*by).agg(F.array(
        *[F.count_if(F.col("_v") < F.col("_b")[i]["lo"]) for i in range(len(probs))]).alias("_below")), "quantile-ranks")

    rows = _with(_with(base, brackets, by, "_b"), below, by, "_below")
    inside = F.filter("_b", lambda b: (F.col("_v") >= b["lo"]) & (F.col("_v") <= b["hi"]))
    rows = rows.select(*by, "_v", "_below", F.explode(inside).alias("_t")).select(*by, "_v", "_t.*", F.col("_below")[F.col("_t.i")].alias("skip"))
    values = rows.groupBy(*by, "i", "p", "pos", "lo", "hi", "skip", "_v").agg(F.count(F.lit(1)).alias("_c"))
    share = F.coalesce(F.try_divide(F.col("_v") - F.col("lo"), F.col("hi") - F.col("lo")), F.lit(0.0))
    values = values.withColumn("slot", F.least(F.floor(F.nanvl(share, F.lit(0.0)) * SLOTS), F.lit(SLOTS - 1)))

    low, high = F.floor("pos"), F.ceil("pos")
    slots = values.groupBy(*by, "i", "pos", "skip", "slot").agg(F.sum("_c").alias("_c"))
    upto = F.col("skip") + F.sum("_c").over(Window.partitionBy(*by, "i").orderBy("slot"))
    slots = slots.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("_c"))
    slots = slots.where((F.col("_before") <= high) & (F.col("_upto") > low)).select(*by, "i", "slot", "_before")

    ranked = values.join(slots, [*by, "i", "slot"]).withColumn(
        "_upto", F.col("_before") + F.sum("_c").over(Window.partitionBy(*by, "i", "slot").orderBy("_v")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_c") <= rank), F.col("_v")))

    found = ranked.groupBy(*by, "i", "p", "pos").agg(at(low).alias("_lo"), at(high).alias("_hi"))
    between = F.col("_lo") + (F.col("pos") - low) * (F.col("_hi") - F.col("_lo"))
    # Equal neighbours give exactly that value (no 0 * inf or rounding drift).
    return found.select(*by, F.col("i").alias("p_index"), "p",
                        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(between).alias("value"))


def _with(rows: DataFrame, facts: DataFrame, by: list[str], col: str) -> DataFrame:
    """``rows`` with their group's ``col``; the facts of all rows together are one row, read as a scalar."""
    return rows.join(facts, by) if by else rows.withColumn(col, facts.select(col).scalar())


def quantile_row(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Global quantiles as one row with one column per name; NULLs if there are no values."""
    q = exact_quantiles(df, value, probs, accuracy=accuracy)
    return q.agg(*[F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(n) for i, n in enumerate(names)])


def approx_quantile_row(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Global quantiles from a sketch: each within ``n / accuracy`` ranks of the exact one."""
    q = df.agg(F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("_q"))
    return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
