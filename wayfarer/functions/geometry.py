"""Planar point-in-polygon tests as JVM-side array expressions.

Edges are structs ``(x1, y1, x2, y2)``. A point is inside a polygon part when a ray towards +x
crosses its edges an odd number of times (outer ring and holes together: even-odd rule) and
it lies on none of them - a point on a border, outer or hole, is outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """The point lies on segment ``e`` (collinear and within its box); exact for shared vertices."""
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == F.lit(0.0))
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def crosses(e: Column, px: Column, py: Column) -> Column:
    """The ray from the point towards +x crosses ``e`` (half-open in y, so vertices count once)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (py - e["y1"]) * F.try_divide(e["x2"] - e["x1"], e["y2"] - e["y1"])
    return straddles & (px < x_at)


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment over ``edges`` (all rings of one part), borders excluded."""
    n_cross = F.size(F.filter(edges, lambda e: crosses(e, px, py)))
    return (~F.exists(edges, lambda e: on_edge(e, px, py))) & ((n_cross % 2) == 1)
