"""Small hand-built inputs with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from wayfarer.operators.joins import exclude_flagged
from wayfarer.operators.quantiles import exact_quantiles, quantile_row
from wayfarer.operators.spatial import assign_region
from wayfarer.operators.split import train_test_split
from wayfarer.plans.trips import cancellation_rates

TRIP_SCHEMA = "uuid string, driver_uuid string, request_at timestamp_ntz, status string"
DRIVER_SCHEMA = "uuid string, is_test_account boolean"


def _t(h):
    return dt.datetime(2016, 1, 1, h)


@pytest.mark.parametrize("flagged,expected", [
    (["1"], {"2"}),
    (["1", None], set()),
    ([], {"1", "2", None}),
])
def test_not_in_semantics(spark, flagged, expected):
    df = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    dim = spark.createDataFrame([(f, True) for f in flagged] + [("9", False)], "id string, flag boolean")
    got = {r["k"] for r in exclude_flagged(df, "k", dim, "id", "flag").collect()}
    assert got == expected


def _history_trips(spark, extra=()):
    rows = [("a", "d", _t(1), "cancelled"), ("b", "d", _t(2), "completed"),
            ("c", "d", _t(2), "completed"), ("e", "d", _t(3), "cancelled")] + list(extra)
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.mark.parametrize("n,end,expected", [
    (100, "first", {"a": 1.0, "b": 1 / 3, "c": 1 / 3, "e": 0.5}),
    (2, "first", {"a": 1.0, "b": 0.5, "c": 0.5, "e": 0.5}),
    (2, "last", {"a": 1.0, "b": 0.0, "c": 0.0, "e": 0.5}),
])
def test_running_rates_with_ties(spark, n, end, expected):
    drivers = spark.createDataFrame([], DRIVER_SCHEMA)
    out = cancellation_rates(_history_trips(spark), drivers, n=n, end=end, bounded_name="b")
    got = {r["trip_uuid"]: r["b"] for r in out.collect()}
    assert got == pytest.approx(expected)
    cum = {r["trip_uuid"]: r["pct_cancelled"] for r in out.collect()}
    assert cum == pytest.approx({"a": 1.0, "b": 1 / 3, "c": 1 / 3, "e": 0.5})


def test_null_time_has_null_rates_and_joins_no_history(spark):
    drivers = spark.createDataFrame([], DRIVER_SCHEMA)
    trips = _history_trips(spark, extra=[("z", "d", None, "cancelled")])
    got = {r["trip_uuid"]: (r["pct_cancelled"], r["b"]) for r in
           cancellation_rates(trips, drivers, n=100, bounded_name="b").collect()}
    assert got["z"] == (None, None)
    assert got["e"] == pytest.approx((0.5, 0.5))


def test_square_with_hole(spark):
    outer = [[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]
    hole = [[4.0, 4.0], [4.0, 6.0], [6.0, 6.0], [6.0, 4.0], [4.0, 4.0]]
    regions = spark.createDataFrame([(0, "Square", "SQ", [[outer, hole]])],
                                    "ordinal int, name string, id string, geometry array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 4.0), (3, 5.0, 5.0), (4, 0.0, 5.0), (5, 4.0, 5.0),
                                 (6, 10.0, 10.0), (7, 11.0, 5.0)], "point_id long, lng double, lat double")
    got = {r["point_id"]: r["ordinal"] for r in assign_region(pts, regions, how="left").collect()}
    assert got == {1: 0, 2: 0, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_overlap_goes_to_lower_ordinal(spark):
    sq = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]]
    regions = spark.createDataFrame([(3, "B", "BB", sq), (1, "A", "AA", sq)],
                                    "ordinal int, name string, id string, geometry array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0)], "point_id long, lng double, lat double")
    assert assign_region(pts, regions).first()["ordinal"] == 1


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)], "x double")
    r = quantile_row(df, "x", [0.005, 0.995], ["lo", "hi"]).first()
    assert (r["lo"], r["hi"]) == pytest.approx((5.995, 995.005))
    small = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = quantile_row(small, "x", [0.25, 0.5, 0.75], ["q1", "m", "q3"]).first()
    assert (q["q1"], q["m"], q["q3"]) == pytest.approx((1.75, 3.0, 5.5))
    g = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "g string, x double")
    res = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(g, "x", [0.5], by=["g"]).collect()}
    assert res == {("a", 0.5): 2.0, ("b", 0.5): 5.0}


def test_split_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(101)], "k long")
    s = train_test_split(df, "k", seed=3).toPandas()
    assert s["in_training"].sum() == 85 and len(s) == 101
    again = train_test_split(df.repartition(7), "k", seed=3).toPandas().set_index("k").sort_index()
    assert (s.set_index("k").sort_index()["in_training"] == again["in_training"]).all()
    with pytest.raises(ValueError):
        train_test_split(df, "k", seed=None)


def test_percent_of_real_drivers(spark, tmp_path):
    from wayfarer.plans.trips import non_test_driver_percentage, non_test_driver_percentage_integer
    d = str(tmp_path)
    spark.createDataFrame([("a", False), ("b", True), ("c", None)], DRIVER_SCHEMA).write.parquet(
        f"{d}/driver.parquet")
    assert non_test_driver_percentage(spark, d).first()[0] == pytest.approx(100 / 3)
    assert non_test_driver_percentage_integer(spark, d).first()[0] == 33


def test_no_python_udf_or_cartesian_in_plans(spark):
    import os
    from wayfarer.plans import regions, trips
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for df in [trips.cancellation_rate_table(spark, d), regions.state_totals(spark, d)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_numbers_and_dates_are_parsed_strictly(spark):
    from wayfarer.functions.columns import parse_date, parse_number

    texts = ["12", "1,234.5", "-3", ".5", "12d", "12f", "Infinity", "NaN", "1.2.3", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()]
    assert got == [12.0, 1234.5, -3.0, 0.5] + [None] * 7
    dates = ["2016-01-31", "1/31/2016", "2016-01-31 00:00:00", " 2016-01-31 ", "n/a"]
    got = [str(r[0]) for r in spark.createDataFrame([(t,) for t in dates], "t string").select(parse_date("t")).collect()]
    assert got == ["2016-01-31"] * 3 + ["None"] * 2


def test_responses_are_whole_json_arrays(spark):
    from wayfarer.functions.geocode import response_problem

    good = ["[]", "[1,2]", '["a"]', "[[]]", "\n[]", '[{"types": ["x"]}]']
    bad = ["[] trailing", "[{'types': []}]", "{}", "[1", "7", "", "[]] trailing", "[]]", "[],1", "[], []", "[1],[2", '[{"a": 1, "a": 2}]']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string").select(response_problem("t")).collect()]
    assert got == [None] * len(good) + ["malformed"] * len(bad) + ["missing"]


def test_reports_are_written(spark, tmp_path):
    from wayfarer.plans import accidents, regions, trips

    d = scale_dir("odd")
    totals = regions.state_totals(spark, d, csv_path=str(tmp_path / "t"), rejects_to=str(tmp_path / "r")).collect()
    [part] = (tmp_path / "t").glob("part-*.csv")
    lines = part.read_text(encoding="utf-8").splitlines()
    assert lines[0] == "state,total_widgets" and len(lines) == len(totals) + 1
    assert [r.state for r in totals] == sorted(r.state for r in totals)
    assert set(spark.read.parquet(str(tmp_path / "r")).columns) == {"point_id", "reason"}
    assert accidents.accident_rows_rejected(spark, d, quarantine_to=str(tmp_path / "q")).count() == spark.read.parquet(str(tmp_path / "q")).count() > 0
    name = f"rates_{tmp_path.name}".replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    first = trips.cancellation_rate_table(spark, d, save_as=f"{name}.cancellation_rate")
    assert spark.table(f"{name}.cancellation_rate").count() == first.count()
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        trips.cancellation_rate_table(spark, d, save_as=f"{name}.cancellation_rate")


def test_quantiles_of_mostly_equal_values(spark):
    """Large groups, over nine tenths of one equal value, agree with NumPy at every rank."""
    rng = np.random.default_rng(5)
    values = np.where(rng.random(60_000) < 0.77, 3.0, np.round(rng.lognormal(1, 3, 60_000), 3))
    values[:3] = [-np.inf, np.inf, 1e300]
    df = spark.createDataFrame(pd.DataFrame({"g": np.arange(60_000) % 2, "x": values})).repartition(5)
    probs = [0.0, 0.005, 0.1, 0.25, 0.5, 0.75, 0.9, 0.995]
    found = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "x", probs, by=["g"]).collect()}
    for g in (0, 1):
        for p in probs:
            ranked = np.sort(values[g::2])
            at = p * (len(ranked) - 1)
            low, high = ranked[int(np.floor(at))], ranked[int(np.ceil(at))]
            assert found[g, p] == pytest.approx(low if low == high else low + (at - np.floor(at)) * (high - low), rel=1e-12)
    every = {r["p"]: r["value"] for r in exact_quantiles(df, "x", [0.5, 0.995]).collect()}
    assert every == {p: pytest.approx(np.quantile(values, p)) for p in (0.5, 0.995)}


def test_csv_reports_keep_texts_unchanged(spark, tmp_path):
    from wayfarer.sources import read_csv, write_csv

    rows = spark.createDataFrame([(" Padded ", 1.5), ('say "yes", twice', 2.0), ("\ttab", None), ("back\\slash", 0.1)], "state string, total_widgets double")
    write_csv(rows, str(tmp_path / "t"), ["state"])
    assert set(map(tuple, read_csv(spark, str(tmp_path / "t"), rows.schema).collect())) == set(map(tuple, rows.collect()))


def test_city_needs_more_trips_than_the_threshold(spark, tmp_path):
    import datetime as dt

    from wayfarer.plans import trips

    cities = [("a", "Above"), ("b", "Exactly"), ("c", "Merged"), ("d", "Merged")]
    spark.createDataFrame([(u, n, "United States", "-05:00") for u, n in cities], "uuid string, city_name string, country_name string, timezone string").write.parquet(f"{tmp_path}/city.parquet")
    at = dt.datetime(2017, 1, 15, 12)
    rows = [(f"{c}{i}", f"driver {i % drivers}", c, "completed", at, at) for c, n, drivers in (("a", 4, 2), ("b", 3, 1), ("c", 2, 2), ("d", 2, 1)) for i in range(n)]
    columns = "uuid string, driver_uuid string, city_uuid string, status string, request_at timestamp_ntz, completed_at timestamp_ntz"
    spark.createDataFrame([*rows, rows[4]], columns).write.parquet(f"{tmp_path}/trips.parquet")
    for job in (trips.trips_per_driver_by_city, trips.trips_per_driver_by_city_approx):
        assert {tuple(r) for r in job(spark, str(tmp_path), min_trips=3).collect()} == {("Above", 2.0), ("Merged", 2.0)}


def test_estimated_profile_is_near_the_exact_one(spark):
    from wayfarer.plans import regions

    d = scale_dir("sf0.01")
    exact, near = regions.widget_profile(spark, d).first(), regions.widget_profile_approx(spark, d).first()
    values = np.sort([r.widgets for r in regions.distinct_points(spark, d).where("widgets is not null").select("widgets").collect()])
    for name, p in (("raw_median", 0.5), ("cut_high", 0.995)):
        rank = np.searchsorted(values, near[name]) / len(values)
        assert abs(rank - p) < 0.002 and (near.raw_min, near.raw_max) == (exact.raw_min, exact.raw_max)
