import numpy as np
import pytest

from tests.conftest import scale_dir
from wayfarer.operators.nearest import nearest_region
from wayfarer.plans import regions as R
from wayfarer.sources import load_table


def plain(points, regions):
    """Every edge measured for every point: ordinal and distance."""
    edges = [(r.ordinal, *a, *b) for r in regions for part in r.geometry for ring in part for a, b in zip(ring, ring[1:] + ring[:1])]
    ordinal, x1, y1, x2, y2 = np.array(edges).T
    dx, dy = x2 - x1, y2 - y1
    length = np.where(dx * dx + dy * dy > 0, dx * dx + dy * dy, 1)
    out = {}
    for i, x, y in points:
        t = np.clip(((x - x1) * dx + (y - y1) * dy) / length, 0, 1)
        d = np.hypot(x - x1 - t * dx, y - y1 - t * dy)
        d[d < 1e-9] = 0
        out[i] = (int(ordinal[d <= d.min() + 1e-9].min()), d.min())
    return out


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_squares_by_hand(spark):
    hole = square(2.0, 2.0, 4.0)
    regions = spark.createDataFrame([(0, [[square(-170.0, -80.0, 1.0)]]), (1, [[square(0.0, 0.0, 10.0), hole[::-1]]]), (2, [[square(10.0, 0.0, 10.0)]])],
                                    "ordinal int, geometry array<array<array<array<double>>>>")
    points = [(1, 5.0, 12.0), (2, -3.0, 14.0), (3, 10.0, 5.0), (4, 4.0, 3.5), (5, 10.0, -7.0), (6, -180.0, -90.0), (7, 180.0, 90.0)]
    got = {r.point_id: (r.ordinal, r.distance) for r in nearest_region(spark.createDataFrame(points, "id int, lng double, lat double"), regions, "id").collect()}
    want = {1: (1, 2.0), 2: (1, 5.0), 3: (1, 0.0), 4: (1, 1.5), 5: (1, 7.0), 6: (0, 200 ** 0.5), 7: (2, (160 ** 2 + 80 ** 2) ** 0.5)}
    assert got == {i: (o, pytest.approx(d, abs=1e-12)) for i, (o, d) in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_equals_measuring_every_edge(spark, scale):
    d = scale_dir(scale)
    points = [tuple(r) for r in R.unassigned_points(spark, d).select("point_id", "lng", "lat").collect() if abs(r.lng) <= 180 and abs(r.lat) <= 90]
    regions = load_table(spark, d, "regions").collect()
    names = {r.ordinal: r.name for r in regions}
    got = {r.point_id: (r.ordinal, r.name, r.distance) for r in R.nearest_region_for_unassigned_points(spark, d).collect()}
    assert len(points) > 100
    assert got == {i: (o, names[o], pytest.approx(dist, abs=1e-12)) for i, (o, dist) in plain(points, regions).items()}
