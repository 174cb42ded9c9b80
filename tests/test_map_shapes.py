import math

import numpy as np
import pytest

from tests.conftest import scale_dir
from wayfarer.operators.simplify import simplify_boundaries
from wayfarer.plans import regions as R
from wayfarer.sources import load_table, read_regions


def edges_of(rings):
    for ring in rings:
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if tuple(a) != tuple(b):
                yield tuple(sorted((tuple(a), tuple(b))))


def walk_lines(edges):
    """Lines of the whole map, followed from vertex to vertex: each from one corner to the next, or round."""
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    corners, left, lines = {v for v in near if len(near[v]) != 2}, set(edges), []

    def follow(v, w):
        line = [v, w]
        left.discard(tuple(sorted((v, w))))
        while line[-1] not in corners and line[-1] != line[0]:
            [nxt] = [u for u in near[line[-1]] if tuple(sorted((line[-1], u))) in left]
            left.discard(tuple(sorted((line[-1], nxt))))
            line.append(nxt)
        return line

    for v in sorted(corners):
        for w in near[v]:
            if tuple(sorted((v, w))) in left:
                lines.append(follow(v, w))
    while left:
        start = min(v for e in left for v in e)
        ring = follow(start, near[start][0])
        k = min(range(1, len(ring) - 1), key=lambda i: (-math.dist(ring[0], ring[i]), ring[i]))
        lines += [ring[:k + 1], ring[k:]]
    return lines


def distance(p, a, b):
    a, b = sorted((a, b))
    length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length)) if length else 0
    return math.hypot(p[0] - a[0] - t * (b[0] - a[0]), p[1] - a[1] - t * (b[1] - a[1]))


def simple_line(line, tolerance):
    if len(line) < 3:
        return set(line)
    far = max(distance(p, line[0], line[-1]) for p in line[1:-1])
    if far <= tolerance:
        return {line[0], line[-1]}
    k = min((p, i) for i, p in enumerate(line) if 0 < i < len(line) - 1 and abs(distance(p, line[0], line[-1]) - far) < 1e-12)[1]
    return simple_line(line[:k + 1], tolerance) | simple_line(line[k:], tolerance)


def plain(regions, tolerance):
    """The map taken as one set of lines, each simplified once; regions then keep the vertices that are left."""
    stays = set().union(*(simple_line(x, tolerance) for x in walk_lines({e for r in regions for part in r.geometry for e in edges_of(part)})))
    out = {}
    for r in regions:
        parts = []
        for part in r.geometry:
            rings = [[v for v in map(tuple, ring[:-1]) if v in stays] for ring in part]
            if len(set(rings[0])) >= 3:
                parts.append([[*map(list, x), list(x[0])] for x in rings if len(set(x)) >= 3])
        out[r.ordinal] = parts
    return out


def test_simplified_map_equals_simplifying_its_lines(spark, tmp_path):
    d = scale_dir("sf0.001")
    regions = load_table(spark, d, "regions").collect()
    got = {r.ordinal: r.geometry for r in R.simplified_map_boundaries(spark, d, geojson=str(tmp_path / "map.geojson")).collect()}
    assert got == plain(regions, 0.1)
    vertices = [sum(len(ring) for g in shapes for part in g for ring in part) for shapes in (got.values(), [r.geometry for r in regions])]
    assert vertices[0] < 0.8 * vertices[1]
    assert {r.id for r in read_regions(spark, str(tmp_path / "map.geojson")).collect()} == {r.id for r in regions}


def test_small_shapes_by_hand(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [2.0, 4.05], [0.0, 4.0], [0.0, 0.0]]
    speck = [[9.0, 9.0], [9.01, 9.0], [9.0, 9.01], [9.0, 9.0]]
    hole = [[1.0, 1.0], [1.01, 1.0], [1.01, 1.01], [1.0, 1.0]]
    regions = spark.createDataFrame([(0, [[square, hole], [speck]]), (1, [[speck]])], "ordinal int, geometry array<array<array<array<double>>>>")
    got = {r.ordinal: r.geometry for r in simplify_boundaries(regions).collect()}
    assert got == {0: [[[v for v in square if v != [2.0, 4.05]]]], 1: []}


def test_neighbours_and_similarity(spark):
    d = scale_dir("sf0.01")
    regions = load_table(spark, d, "regions").collect()
    totals = {r.state: r.total_widgets for r in R.state_totals(spark, d).collect()}
    edges = {r.name: {e for part in r.geometry for e in edges_of(part)} for r in regions}
    value = np.array([totals.get(r.name, 0.0) for r in regions])
    got = {r.name: r for r in R.region_neighbour_similarity(spark, d).collect()}
    alike = []
    for r, own in zip(regions, value):
        near = [totals.get(n, 0.0) for n in edges if n != r.name and edges[n] & edges[r.name]]
        row = got[r.name]
        assert (row.total_widgets, row.neighbours) == (pytest.approx(own), len(near))
        if near:
            alike.append((own - value.mean()) * (np.mean(near) - value.mean()) / value.var())
            assert (row.neighbour_mean, row.similarity) == (pytest.approx(np.mean(near)), pytest.approx(alike[-1]))
        else:
            assert row.neighbour_mean is row.similarity is None
    assert got[None].similarity == pytest.approx(np.mean(alike)) and got[None].total_widgets == pytest.approx(value.sum())
    assert 2 * got[None].neighbours == sum(r.neighbours for r in got.values() if r.name)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_hotspots_equal_a_flood_fill(spark, scale):
    d = scale_dir(scale)
    points = R.distinct_points(spark, d).toPandas()
    valued = points[points["widgets"].notna()]
    valued = valued[valued["widgets"] <= np.quantile(valued["widgets"], 0.995)]
    valued = valued[valued["lng"].between(-180, 180) & valued["lat"].between(-90, 90)]
    cells = valued.groupby([np.floor(valued["lng"] / 0.25), np.floor(valued["lat"] / 0.25)])["widgets"].agg(["sum", "count"])
    dense = cells[cells["sum"] >= np.quantile(cells["sum"], 0.9)]
    left, want = {k: tuple(v) for k, v in zip(dense.index, dense.to_numpy())}, {}
    while left:
        todo, area = [min(left)], {}
        while todo:
            c = todo.pop()
            if c in left:
                area[c] = left.pop(c)
                todo += [(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        x, y = min(area)
        want[x / 4, y / 4] = (len(area), sum(v[1] for v in area.values()), pytest.approx(sum(v[0] for v in area.values())))
    got = {(r.west, r.south): (r.cells, r.points, r.total_widgets) for r in R.widget_hotspots(spark, d).collect()}
    assert got == want and len(got) > 5
