"""Reading and writing boundaries as GeoJSON. All regions are made up for the tests."""

import json

import pytest

from wayfarer.plans.regions import widget_map
from wayfarer.sources import read_geojson, write_geojson

OUTER, HOLE, ISLAND = ([[x, y], [x + d, y], [x + d, y + d], [x, y + d], [x, y]] for x, y, d in ((10.5, 10, 4), (11, 11, 1), (20, 20, 2)))
FEATURES = [
    ("AA", 'Quote " and ]', {"type": "Polygon", "coordinates": [OUTER, HOLE]}),
    ("BB", "\u00c9toile", {"type": "MultiPolygon", "coordinates": [[ISLAND], [[[p[0] + 10, p[1]] for p in ISLAND]]]}),
    ("CC", None, None),
]


@pytest.fixture
def boundaries(tmp_path):
    path = tmp_path / "regions.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": i, "properties": {"name": n}, "geometry": g} for i, n, g in FEATURES]}, indent=1))
    return str(path)


def test_polygons_with_holes_and_parts(spark, boundaries):
    rows = read_geojson(spark, boundaries).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["id"], r["name"]) for r in rows] == [(k, i, n) for k, (i, n, _) in enumerate(FEATURES)]
    assert [r["geometry"] for r in rows] == [[FEATURES[0][2]["coordinates"][0:]], FEATURES[1][2]["coordinates"], None]


def test_written_file_is_one_collection(spark, boundaries, tmp_path):
    write_geojson(read_geojson(spark, boundaries), str(tmp_path / "out"), ["name"])
    (part,) = (tmp_path / "out").glob("part-*")
    found = json.loads(part.read_text())
    assert found["type"] == "FeatureCollection"
    assert [(f["id"], f["properties"]["name"], f["geometry"]) for f in found["features"]] == FEATURES


def test_map_from_files(spark, boundaries, tmp_path):
    points = tmp_path / "points.csv"
    points.write_text("point_id,lng,lat,widgets\n1,10.7,10.5,2000000\n1,10.7,10.5,2000000\n2,11.5,11.5,5\n3,30.5,20.5,7\n4,,20,1\n5,0,0,9000000\n")
    codes = spark.createDataFrame([(FEATURES[0][1], "AA")], "name string, code string")
    got = {r["id"]: tuple(r)[2:] for r in widget_map(spark, str(points), boundaries, codes, str(tmp_path / "map")).collect()}
    assert got == {"AA": (1, 1, 2.0, 6), "BB": (2, 0, None, None), "CC": (0, 0, None, None)}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "map/rejects")).collect()] == [(4, "coordinates")]
    (csv,) = (tmp_path / "map/totals").glob("part-*")
    assert csv.read_text().splitlines()[0] == "state,total_widgets"
