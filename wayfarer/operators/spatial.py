"""Assign points to the region containing them, as an equi-join on grid cells.

The regions are indexed once (a Spark job over the boundary table):

* each part's bounding box is covered by square cells of ``cell`` degrees (a power of two, so
  cell numbers are exact);
* a cell that no edge touches is entirely inside or outside the part - its centre decides; an
  inside cell needs no test at all;
* a cell that an edge touches keeps only the edges of its latitude band that reach its
  longitude or further east - the only ones a point of the cell can lie on or send its +x ray
  across.

The index has one row per cell with the candidate parts in region order. Points find their
cell by arithmetic and join it on equality. The index is stored, so Spark knows its size: while it
is small, Spark broadcasts it, and point work is one hash lookup plus a few edge tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import strictly_inside
from wayfarer.sources.sinks import store

DEFAULT_CELL = 0.25


def region_edges(regions: DataFrame) -> DataFrame:
    """One row per polygon edge: ``ordinal, part, x1, y1, x2, y2`` (rings closed implicitly)."""
    parts = regions.select("ordinal", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("ordinal", "part", F.explode("rings").alias("ring")).where(F.size("ring") >= 2)
    n = F.size("ring")
    edges = rings.select("ordinal", "part", F.explode(F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.get(F.col("ring"), i)[0].alias("x1"), F.get(F.col("ring"), i)[1].alias("y1"),
            F.get(F.col("ring"), (i + 1) % n)[0].alias("x2"), F.get(F.col("ring"), (i + 1) % n)[1].alias("y2")),
    )).alias("e"))
    return edges.select("ordinal", "part", "e.*")


def build_region_index(regions: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """The cell index: ``cx, cy, cands`` with ``cands`` an array of ``(ordinal, full, edges)``
    sorted by ordinal."""
    s = F.lit(float(cell))
    edges = region_edges(regions)
    boxes = edges.groupBy("ordinal", "part").agg(
        F.min(F.least("x1", "x2")).alias("xmin"), F.max(F.greatest("x1", "x2")).alias("xmax"),
        F.min(F.least("y1", "y2")).alias("ymin"), F.max(F.greatest("y1", "y2")).alias("ymax"))
    cells = boxes.select(
        "ordinal", "part",
        F.explode(F.sequence(F.floor(F.col("xmin") / s), F.floor(F.col("xmax") / s))).alias("cx"),
        F.sequence(F.floor(F.col("ymin") / s), F.floor(F.col("ymax") / s)).alias("cys"),
    ).select("ordinal", "part", "cx", F.explode("cys").alias("cy"))
    # each edge, once per latitude band (cell row) its y-span meets
    banded = edges.select(
        "ordinal", "part", F.struct("x1", "y1", "x2", "y2").alias("e"),
        F.explode(F.sequence(F.floor(F.least("y1", "y2") / s), F.floor(F.greatest("y1", "y2") / s))).alias("cy"))
    x0 = F.col("cx") * s
    joined = cells.join(banded, ["ordinal", "part", "cy"], "left").where(
        F.col("e").isNull() | (F.greatest(F.col("e.x1"), F.col("e.x2")) >= x0))
    touches = ((F.least(F.col("e.x1"), F.col("e.x2")) <= x0 + s) & (F.greatest(F.col("e.x1"), F.col("e.x2")) >= x0)
               & (F.least(F.col("e.y1"), F.col("e.y2")) <= (F.col("cy") + 1) * s)
               & (F.greatest(F.col("e.y1"), F.col("e.y2")) >= F.col("cy") * s))
    per_cell = joined.groupBy("ordinal", "part", "cx", "cy").agg(
        F.collect_list("e").alias("edges"), F.max(F.coalesce(touches, F.lit(False))).alias("boundary"))
    cxm = (F.col("cx") + F.lit(0.5)) * s
    cym = (F.col("cy") + F.lit(0.5)) * s
    classified = per_cell.withColumn(
        "full", ~F.col("boundary") & strictly_inside(F.col("edges"), cxm, cym)).where(
        F.col("boundary") | F.col("full"))
    cand = F.struct(F.col("ordinal"), F.col("full"),
                    F.when(F.col("full"), F.array().cast(per_cell.schema["edges"].dataType))
                    .otherwise(F.col("edges")).alias("edges"))
    return classified.groupBy("cx", "cy").agg(F.sort_array(F.collect_list(cand)).alias("cands"))


def stored_region_index(regions: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """The cell index, stored, for several calls of :func:`assign_region`."""
    return store(build_region_index(regions, cell), "region-index")


def assign_region(points: DataFrame, regions: DataFrame, lng: str = "lng", lat: str = "lat", how: str = "inner",
                  cell: float = DEFAULT_CELL, out: str = "ordinal", index: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the lowest ordinal of the regions strictly containing each point.

    A point with a NULL coordinate is in no region; NaN must be made NULL. ``how="inner"`` drops points inside no
    region; ``how="left"`` keeps them with NULL. ``index`` is the stored index of ``regions`` with the
    same ``cell``, if there is one already.
    """
    index = stored_region_index(regions, cell) if index is None else index
    s = F.lit(float(cell))
    px, py = F.col(lng), F.col(lat)
    p = points.withColumn("_cx", F.floor(px / s)).withColumn("_cy", F.floor(py / s))
    j = p.join(index, (F.col("_cx") == index["cx"]) & (F.col("_cy") == index["cy"]), "left")
    hits = F.filter(F.col("cands"), lambda c: c["full"] | strictly_inside(c["edges"], px, py))
    j = j.withColumn(out, F.get(hits, 0)["ordinal"]).drop("_cx", "_cy", "cx", "cy", "cands")
    return j.where(F.col(out).isNotNull()) if how == "inner" else j
