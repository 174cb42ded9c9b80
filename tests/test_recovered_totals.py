import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from wayfarer.plans import regions as R
from wayfarer.sources.tables import GEOCODES_SCHEMA, POINTS_SCHEMA, REGIONS_SCHEMA


def _square(x, y, side):
    return [[[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]]


def _names(region):
    """A made-up geocoder response that names ``region``."""
    return json.dumps([{"types": ["administrative_area_level_1", "political"], "address_components": [{"long_name": region}]}])


def test_each_point_is_placed_by_the_first_way_that_gives_a_region(spark):
    regions = spark.createDataFrame([(0, "South", "S", _square(0.0, 0.0, 10.0)), (1, "N\u00e9w", "N", _square(20.0, 50.0, 10.0))], REGIONS_SCHEMA)
    nan = float("nan")
    points = spark.createDataFrame([
        (1, 5.0, 5.0, 1.0), (2, 55.0, 25.0, 2.0), (3, 40.0, 40.0, 4.0), (4, 10.05, 5.0, 8.0), (5, 10.2, 5.0, 16.0),
        (6, None, 5.0, 32.0), (7, nan, 5.0, 64.0), (8, 5.0, 5.0, 128.0), (9, 10.0, 5.0, 256.0), (10, 500.0, 5.0, 512.0)], POINTS_SCHEMA)
    geocodes = spark.createDataFrame([(3, _names("Ne\u0301w"), None), (6, _names("South"), None), (8, _names("N\u00e9w"), None), (5, _names("Elsewhere"), None)], GEOCODES_SCHEMA)
    got = {(r.state, r.way): (r.points, r.total_widgets) for r in R.recovered_totals(points, regions, geocodes).collect()}
    assert got == {("South", "boundary"): (2, 129), ("N\u00e9w", "exchanged"): (1, 2), ("N\u00e9w", "geocode"): (1, 4), ("South", "geocode"): (1, 32),
                   ("South", "nearest"): (2, 8 + 256), (None, "none"): (3, 16 + 64 + 512)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_totals_agree_with_the_other_jobs(spark, scale):
    d = scale_dir(scale)
    rows = R.widget_totals_recovered(spark, d).collect()
    kept = R.widget_trim(spark, d).agg(F.count("*"), F.sum("widgets")).first()
    assert (sum(r.points for r in rows), sum(r.total_widgets for r in rows)) == pytest.approx(tuple(kept))
    assert {r.state: r.total_widgets for r in rows if r.way == "boundary"} == pytest.approx(dict(map(tuple, R.state_totals(spark, d).collect())))
    assert all((r.way == "none") == (r.state is None) for r in rows)
