"""The nearest region of points that lie in none, exact however far away it is.

Which edge is nearest depends on where a point is, but near points have the same few candidates. The
cells that hold points are therefore narrowed down together: large cells start with all edges, and
each step cuts a cell into smaller ones that keep only the edges their cell may need. If the
centre of a cell has its nearest edge at distance d, no point of the cell is nearest to an edge more
than d plus the cell's diagonal away from the centre. The steps cost by cells, not by points;
points then join their cell and compare its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.spatial import region_edges
from wayfarer.sources.sinks import store

#: Sides of the cells in degrees, powers of two so that their numbers are exact.
CELLS = (64.0, 16.0, 4.0, 1.0, 0.25)
#: Distances that differ by no more are equal; a distance below it is none.
EQUAL = 1e-9


def distance_to_edge(x: Column, y: Column, e: Column) -> Column:
    """Planar distance of a point from the segment ``e`` of ``x1, y1, x2, y2``."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    along = F.coalesce(F.try_divide((x - e["x1"]) * dx + (y - e["y1"]) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - e["x1"] - along * dx, y - e["y1"] - along * dy)


def nearest_edges(points: DataFrame, edges: DataFrame, lng: str = "lng", lat: str = "lat") -> DataFrame:
    """For each smallest cell with points, the edges that may be nearest to one of its points: ``cx, cy, e``."""
    at = [F.floor(F.col(c) / CELLS[-1]) for c in (lng, lat)]
    occupied = store(points.select(at[0].alias("cx"), at[1].alias("cy")).distinct(), "occupied-cells")
    held = edges.select(F.struct("x1", "y1", "x2", "y2", "ordinal").alias("e"), F.explode(_range(180)).alias("px")).withColumn("py", F.explode(_range(90)))
    parent = CELLS[0]
    for size in CELLS:
        cells = occupied.select(*(F.floor(F.col(c) / int(size / CELLS[-1])).alias(c) for c in ("cx", "cy"))).distinct()
        ratio = int(parent / size)
        inside = (F.floor(F.col("cx") / ratio) == F.col("px")) & (F.floor(F.col("cy") / ratio) == F.col("py"))
        middle = [(F.col(c) + 0.5) * size for c in ("cx", "cy")]
        measured = held.join(cells, inside).select("cx", "cy", "e", distance_to_edge(*middle, F.col("e")).alias("d"))
        least = F.min("d").over(Window.partitionBy("cx", "cy"))
        possible = measured.withColumn("least", least).where(F.col("d") <= F.col("least") + size * 2 ** 0.5 + 1e-6)
        found = store(possible.select("cx", "cy", "e"), "nearest-edges")
        held, parent = found.withColumnsRenamed({"cx": "px", "cy": "py"}), size
    return found


def _range(end: int) -> Column:
    return F.sequence(F.lit(int(-end // CELLS[0])), F.lit(int(end // CELLS[0])))


def nearest_region(points: DataFrame, regions: DataFrame, id_col: str = "point_id", lng: str = "lng", lat: str = "lat") -> DataFrame:
    """The region with the edge nearest to each point, and how far away it is: ``point_id, ordinal, distance``.

    Distances are planar, in degrees, and count holes' edges too. Of regions equally near, the lowest
    ordinal wins. Ids must be unique, and coordinates on the map: -180 to 180 and -90 to 90. Without
    any edge there are no rows.
    """
    # An edge that two regions share is theirs in both directions; the lower ordinal may speak for both.
    one, other = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    edges = region_edges(regions).groupBy(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).agg(F.min("ordinal").alias("ordinal"))
    edges = edges.select("ordinal", F.col("a.x").alias("x1"), F.col("a.y").alias("y1"), F.col("b.x").alias("x2"), F.col("b.y").alias("y2"))
    cells = nearest_edges(points, edges, lng, lat)
    points = points.select(F.col(id_col).alias("point_id"), F.col(lng).alias("x"), F.col(lat).alias("y"))
    here = (F.floor(F.col("x") / CELLS[-1]) == F.col("cx")) & (F.floor(F.col("y") / CELLS[-1]) == F.col("cy"))
    pairs = points.join(cells, here).select("point_id", F.col("e.ordinal").alias("ordinal"), distance_to_edge(F.col("x"), F.col("y"), F.col("e")).alias("d"))
    by_region = pairs.groupBy("point_id", "ordinal").agg(F.min(F.when(F.col("d") < EQUAL, 0.0).otherwise(F.col("d"))).alias("d"))
    near = by_region.groupBy("point_id").agg(F.min("d").alias("distance"), F.collect_list(F.struct("ordinal", "d")).alias("regions"))
    tied = F.filter("regions", lambda r: r["d"] <= F.col("distance") + EQUAL)
    return near.select("point_id", F.array_min(tied)["ordinal"].alias("ordinal"), "distance")
