"""Boundaries with fewer vertices that still fit together.

Where a vertex has two edges, one line passes through it, whichever regions lie on its sides. Vertices
with more or fewer edges, such as corners where three regions meet, stay and cut the borders into lines.
A line is simplified by itself and alike from either side, so neighbours keep the same shared border.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.spatial import region_edges


def kept_of_line(line: np.ndarray, tolerance: float) -> list[int]:
    """Places of the inner vertices that stay: the one farthest from the straight line between the ends, if that is
    farther than ``tolerance``, and those that stay on both sides of it."""
    out, todo = [], [(0, len(line) - 1)]
    while todo:
        a, z = todo.pop()
        if z - a < 2:
            continue
        # The ends in order, so that the distances are the same to the last digit in either direction.
        (x1, y1), (x2, y2) = sorted([tuple(line[a]), tuple(line[z])])
        x, y = line[a + 1:z].T
        dx, dy = x2 - x1, y2 - y1
        length = dx * dx + dy * dy
        along = np.clip(((x - x1) * dx + (y - y1) * dy) / length, 0, 1) if length else 0.0
        distance = np.hypot(x - x1 - along * dx, y - y1 - along * dy)
        if distance.max() > tolerance:
            k = a + 1 + min(np.flatnonzero(distance == distance.max()), key=lambda i: (x[i], y[i]))
            out.append(int(k))
            todo += [(a, k), (k, z)]
    return out


def simplified_ring(ring: np.ndarray, fixed: np.ndarray, tolerance: float) -> np.ndarray:
    """The vertices of an open ring that stay, in their order; those that are ``fixed`` do, and cut it into lines.

    A ring without fixed vertices is cut at its smallest one and the one farthest from that.
    """
    n, cuts = len(ring), np.flatnonzero(fixed)
    if not len(cuts):
        smallest = min(range(n), key=lambda i: tuple(ring[i]))
        away = np.hypot(*(ring - ring[smallest]).T)
        farthest = min(np.flatnonzero(away == away.max()), key=lambda i: tuple(ring[i]))
        cuts = np.unique([smallest, farthest])
    stays = set(cuts.tolist())
    for a, z in zip(cuts, np.append(cuts[1:], cuts[0] + n), strict=True):
        places = np.arange(a, z + 1) % n
        stays.update(places[kept_of_line(ring[places], tolerance)].tolist())
    return ring[sorted(stays)]


def simplify_boundaries(regions: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """``regions`` with a ``geometry`` of fewer vertices, none farther than ``tolerance`` from the border that stays.

    A ring left with fewer than three vertices is dropped, and an outer ring's part with it; a region may
    so lose all its parts. Vertices that follow themselves count once.
    """
    edges = region_edges(regions).select(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")).alias("a"), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y")).alias("b")).where("a != b")
    ends = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().select(F.explode(F.array("a", "b")).alias("v"))
    corners = ends.groupBy("v").count().where("count != 2").select("v.x", "v.y", F.lit(True).alias("fixed"))
    rings = regions.select("ordinal", F.posexplode("geometry").alias("part", "rings")).select("ordinal", "part", F.posexplode("rings").alias("ring", "vertices"))
    vertices = rings.select("ordinal", "part", "ring", F.posexplode("vertices").alias("place", "v")).select(
        "ordinal", "part", "ring", "place", F.col("v")[0].alias("x"), F.col("v")[1].alias("y")).join(corners, ["x", "y"], "left").withColumn("fixed", F.coalesce("fixed", F.lit(False)))

    def simplify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        ring = rows[["x", "y"]].to_numpy()
        new = (ring != np.roll(ring, -1, axis=0)).any(axis=1)  # the last vertex repeats the first
        kept = simplified_ring(ring[new], rows["fixed"].to_numpy(bool)[new], tolerance) if new.any() else ring[:0]
        out = pd.DataFrame({**{c: rows[c].iloc[:1] for c in ("ordinal", "part", "ring")}, "vertices": [np.append(kept, kept[:1], axis=0).tolist()]})
        return out if len(np.unique(kept, axis=0)) >= 3 else out.iloc[:0]

    simple = vertices.groupBy("ordinal", "part", "ring").applyInPandas(simplify, "ordinal int, part int, ring int, vertices array<array<double>>")
    parts = simple.groupBy("ordinal", "part").agg(F.array_sort(F.collect_list(F.struct("ring", "vertices"))).alias("rings")).where("rings[0].ring = 0")
    shapes = parts.groupBy("ordinal").agg(F.array_sort(F.collect_list(F.struct("part", F.col("rings.vertices").alias("vertices")))).alias("parts"))
    shapes = shapes.select("ordinal", F.col("parts.vertices").alias("geometry"))
    none = F.array().cast(shapes.schema["geometry"].dataType)
    return regions.drop("geometry").join(shapes, "ordinal", "left").withColumn("geometry", F.coalesce("geometry", none)).select(*regions.columns)
