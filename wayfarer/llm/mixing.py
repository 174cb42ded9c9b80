"""Mix sources to target weights with balanced samples.

A source with a target of 2.4 times its size is taken twice, and a sample of its documents once
more. The sample is balanced by the cube method: the documents' chances, equal at first, move along
directions that change neither the expected number of documents nor the expected number of words,
until each is 0 or 1. For these two totals, three open documents always have such a direction, so
at most two stay open. Blocks of a source are treated in parallel; what each leaves open meets in
larger blocks, and the last two documents of a source land on the choice nearest to its target.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root
from wayfarer.sources.sinks import store

#: Documents of a source that one task treats at a time.
BLOCK = 20_000
#: The most that is taken of a document, in times its size.
MAX_REPEATS = 3
#: Places, as a power of two, of the table that tells how often a document is taken.
_PLACE_BITS = 26
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_number, source_size, target`` for a table of ``source, size``.

    Sources in code-point order, null last, have the weights in turn. Targets share the total of
    all sizes by weight, but none exceeds ``max_repeats`` times its source's size; the excess goes
    to the others by weight. A source capped at the level ``t`` of the target for weight 1 is one
    whose cap, over its weight, is below ``t``; in the order of that ratio, ``t`` is highest where
    all that are to be capped have been.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = by_source.withColumn("source_number", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod("source_number", F.lit(len(weights))).cast("int") + 1))
    table = table.withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_number")
    before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(every) - before) / onwards)
    target = F.least("cap", F.max("level").over(every) * F.col("weight"))
    return table.select("source", "source_number", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """How often to take each document so that every source's words come near its target.

    Returns, for each row, ``doc_id, source, size`` (words between white space; null: 0),
    ``source_size, target`` (see ``source_targets``) and ``copies``, from 0 to MAX_REPEATS. The same
    rows and seed give the same result however the rows are dealt out. Documents without words have
    no copies. Rows may repeat; each is a document of its own.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(F.broadcast(targets.checkpoint()), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = rows.withColumn("copies", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("int")).withColumn(
        "chance", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))

    done, level = rows.where("chance = 0"), 0
    rows = rows.where("chance > 0")
    while True:
        blocks = rows.groupBy("source_number").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).checkpoint()
        last = (blocks.agg(F.max("blocks")).first()[0] or 1) == 1
        dealt = rows.join(F.broadcast(blocks), "source_number").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), "blocks"))
        names = rows.columns
        moved = dealt.groupBy("source_number", "block").applyInPandas(_mover(names, f"{seed} {level}", last), rows.schema).checkpoint()
        done = done.unionByName(moved.where("chance = 0"))
        if last:
            return done.select("doc_id", "source", "size", "source_size", "target", "copies")
        rows, level = moved.where("chance > 0"), level + 1


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mix: each row of ``docs`` as often as it is taken, numbered from 1 in ``copy``.

    Rows that share an id are taken equally often, as often as that of them which is taken most.
    """
    taken = mix_sources(docs, id_col, text_col, source_col, weights, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    told, joined = _told_copies(docs, id_col, store(taken, "taken-documents"))
    numbers = F.array(*map(F.lit, range(1, MAX_REPEATS + 1)))
    return told.unionByName(joined).select("row.*", F.explode(F.filter(numbers, lambda n: n <= F.col("copies"))).alias("copy"))


def _told_copies(docs: DataFrame, id_col: str, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``row, copies``: all rows of ``docs`` as a table tells, with -1 where it cannot; then those few, by a join.

    Only the latter's texts are moved. Ids have places in the table by hash. It tells ``copies``
    where all documents of a place are taken equally often, and has one size however many there are.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << _PLACE_BITS))

    # Four bits for each place: which of the numbers from 0 to MAX_REPEATS its documents have.
    cells = taken.select(place("doc_id").alias("place"), "copies").groupBy(F.shiftright("place", 4).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 16 * 4 + copies as int)))").alias("bits")).toPandas()
    table = np.zeros(1 << _PLACE_BITS - 4, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    held = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("int")
    def told(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        numbers = held.value[at >> 4] >> (at & 15) * 4 & 15
        return pd.Series(np.array([-1, 0, 1, -1, 2, -1, -1, -1, 3, -1, -1, -1, -1, -1, -1, -1], np.int32)[numbers])

    # Each row as a whole, so that its columns may have any names.
    whole = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    number = told(place("id"))
    rest = whole.where(number < 0)
    return (whole.select("row", number.alias("copies")),
            rest.join(taken, rest["id"].eqNullSafe(taken["doc_id"])).select("row", "copies"))


def _mover(names: list[str], seed: str, last: bool):
    def move(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "chance"], kind="stable").reset_index(drop=True)
        chance, size = rows["chance"].tolist(), rows["size"].tolist()
        left = balance(chance, size, random.Random(f"{seed} {rows['source_number'][0]} {rows['block'][0]}"))
        if last:
            land(chance, size, left)
        taken = [c == 1 for c in chance]
        return rows.assign(copies=rows["copies"] + taken, chance=[0.0 if t else c for c, t in zip(chance, taken, strict=True)])[names]
    return move


def balance(chance: list[float], size: list[int], rng: random.Random) -> list[int]:
    """Move chances to 0 or 1 in place, keeping their sum and their sum weighted by size; return the at most two left open."""
    order = list(range(len(chance)))
    rng.shuffle(order)
    units: Iterator[int] = iter(order)
    open_units: list[int] = []
    while True:
        while len(open_units) < 3:
            if (k := next(units, None)) is None:
                return open_units
            if 0 < chance[k] < 1:
                open_units.append(k)
        a, b, c = open_units
        way = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        ahead = min((1 - chance[k]) / w if w > 0 else -chance[k] / w for k, w in zip(open_units, way, strict=True) if w)
        back = min(chance[k] / w if w > 0 else (chance[k] - 1) / w for k, w in zip(open_units, way, strict=True) if w)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for k, w in zip(open_units, way, strict=True):
            moved = chance[k] + step * w
            chance[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_units = [k for k in open_units if 0 < chance[k] < 1]


def land(chance: list[float], size: list[int], left: list[int]) -> None:
    """Settle the last open units so that the words taken are nearest to those expected."""
    expected = sum(chance[k] * size[k] for k in left)
    best = min(range(1 << len(left)), key=lambda pick: abs(sum(size[k] for i, k in enumerate(left) if pick >> i & 1) - expected))
    for i, k in enumerate(left):
        chance[k] = float(best >> i & 1)
