import datetime as dt

import pytest

from tests.conftest import duck_for, scale_dir
from tests.helpers import assert_same_rows
from wayfarer.plans import supply as S

CASES = [(S.city_peak_trips_in_progress, S.CITY_PEAK_TRIPS_IN_PROGRESS_SQL), (S.city_active_drivers, S.CITY_ACTIVE_DRIVERS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_supply_jobs_match_sql(spark, scale, job, sql):
    assert sorted(map(tuple, job(spark, scale_dir(scale)).collect())) == sorted(duck_for(scale_dir(scale)).execute(sql).fetchall())


def test_trips_in_progress_over_midnight_with_ties_and_copies(spark):
    spans = [("a", "1T10:00", "1T10:20"), ("b", "1T10:10", "1T10:30"), ("c", "1T10:20", "1T10:40"), ("c", "1T10:20", "1T10:40"),
             ("d", "1T23:50", "4T00:10"), ("e", "3T12:00", "3T12:01"), ("f", "3T12:00", "3T12:05"), ("g", "3T13:00", "3T13:00"), ("h", "3T14:00", None)]
    at = {t: dt.datetime.fromisoformat(f"2016-05-0{t}") for s in spans for t in s[1:] if t}
    trips = spark.createDataFrame([(u, "x", at[a], at.get(b)) for u, a, b in spans],
                                  "uuid string, city_uuid string, request_at timestamp_ntz, completed_at timestamp_ntz")
    got = {r["at"]: r["load"] for r in S.trips_in_progress(trips).collect()}
    assert got == {at["1T10:00"]: 1, at["1T10:10"]: 2, at["1T10:20"]: 2, at["1T23:50"]: 1, at["3T12:00"]: 3}


def test_members_active_lately(spark):
    days = spark.createDataFrame([("x", m, dt.date(2016, 5, d)) for m, d in [("a", 1), ("a", 2), ("b", 2), ("b", 5), ("a", 9)]], "k string, m string, day date")
    got = [(r["day"].day, r["on_day"], r["lately"]) for r in S.active_over(days, "k", "m", "day", 3).orderBy("day").collect()]
    assert got == [(1, 1, 1), (2, 2, 2), (3, 0, 2), (4, 0, 2), (5, 1, 1), (6, 0, 1), (7, 0, 1), (8, 0, 0), (9, 1, 1)]


def test_days_without_change_are_filled_in_last(spark):
    """Sixty years between two days of activity: no step after the filling shuffles or joins them."""
    days = spark.createDataFrame([("x", "a", dt.date(1960, 1, 1)), ("x", "a", dt.date(2020, 1, 1))], "k string, m string, day date")
    counts = S.active_over(days, "k", "m", "day", 28)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Generate explode(sequence") < plan.index("Window")
    assert counts.count() == 21916 and counts.where("lately = 1").count() == 29 and counts.where("on_day = 1").count() == 2


def test_cities_are_numbers_while_drivers_are_counted(spark, monkeypatch):
    kinds = []
    monkeypatch.setattr(S, "active_over", lambda days, key, *rest, count=S.active_over, **more: kinds.append(dict(days.dtypes)[key]) or count(days, key, *rest, **more))
    assert S.city_active_drivers(spark, scale_dir("sf0.001")).count() > 0 and kinds == ["bigint"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_driver_shifts_match_sql(spark, scale):
    assert_same_rows(S.driver_shifts(spark, scale_dir(scale)), duck_for(scale_dir(scale)).execute(S.DRIVER_SHIFTS_SQL).df())


def test_shifts_run_over_midnight_and_behind_long_trips(spark):
    spans = [("1T08:00", "1T08:30"), ("1T08:20", "1T08:40"), ("1T12:00", "1T12:30"), ("1T16:30", "1T17:00"),  # the pauses: 3:20 and 4:00
             ("1T22:00", "3T01:00"), ("2T10:00", "2T10:30"), ("3T04:59", "3T05:00"), ("3T04:59", "3T05:01"), ("3T09:01", "3T09:01:30")]
    at = {t: dt.datetime.fromisoformat(f"2016-05-0{t}") for span in spans for t in span}
    trips = spark.createDataFrame([(str(i), "x", at[a], at[b]) for i, (a, b) in enumerate(spans)],
                                  "uuid string, driver_uuid string, request_at timestamp_ntz, completed_at timestamp_ntz")
    got = [tuple(r)[1:] for r in S.shifts(trips).orderBy("shift_start").collect()]
    assert got == [(at["1T08:00"], at["1T12:30"], 3, 70), (at["1T16:30"], at["1T17:00"], 1, 30),
                   (at["1T22:00"], at["3T05:01"], 4, 27 * 60 + 2), (at["3T09:01"], at["3T09:01:30"], 1, 0.5)]
