import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for, scale_dir
from wayfarer.plans import forecasts
from wayfarer.plans.forecasts import cancellation_chances, trip_cancellation_forecast
from wayfarer.sources import store

EARLIER_SHARE_SQL = """
SELECT count(DISTINCT CASE WHEN status = 'cancelled' THEN uuid END) / count(DISTINCT uuid) FROM trips
WHERE status IN ('completed', 'cancelled') AND driver_uuid IS NOT NULL AND request_at < TIMESTAMP '2017-01-01'
  AND NOT EXISTS (SELECT 1 FROM driver d WHERE d.uuid = driver_uuid AND d.is_test_account)"""
SCHEMA = "uuid string, driver_uuid string, city_uuid string, request_at timestamp_ntz, flag int"


def _loss(y, p):
    return -np.mean(np.where(y, np.log(p), np.log1p(-p)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_overall_share(spark, scale):
    d = scale_dir(scale)
    got = trip_cancellation_forecast(spark, d).toPandas()
    assert got["trip_uuid"].is_unique and got["probability"].between(0, 1, inclusive="neither").all()
    share = duck_for(d).execute(EARLIER_SHARE_SQL).fetchone()[0]
    y = got["cancelled"].to_numpy(bool)
    losses = _loss(y, got["probability"].to_numpy()), _loss(y, np.full(len(y), share))
    assert len(y) < 1000 or losses[0] < 0.99 * losses[1], losses


def _trips(spark, rows):
    return spark.createDataFrame([(str(i), who, "c" if i % 2 else None, dt.datetime(year, 1, 1 + i % 28), flag) for i, (who, year, flag) in enumerate(rows)], SCHEMA)


def test_chances_depend_on_earlier_trips_only(spark):
    past = [("often", 2016, int(i % 10 != 0)) for i in range(100)] + [("seldom", 2016, int(i % 10 == 0)) for i in range(100)]
    new = [("often", 2017, 0), ("seldom", 2017, 1), ("unknown", 2017, 1)]
    chances = [{r.driver_uuid: r.probability for r in cancellation_chances(_trips(spark, past + [(w, y, f ^ flip) for w, y, f in new]), "2017-01-01 00:00:00").collect()} for flip in (0, 1)]
    assert chances[0] == pytest.approx(chances[1])
    assert chances[0]["often"] > 0.8 > chances[0]["unknown"] > 0.2 > chances[0]["seldom"]
    alone = cancellation_chances(_trips(spark, new), "2017-01-01 00:00:00")
    assert alone.where(F.col("probability").isNull()).count() == 3
    same = cancellation_chances(_trips(spark, [("a", 2016, 0), ("b", 2016, 0), ("a", 2017, 1)]), "2017-01-01 00:00:00").collect()
    assert len(same) == 1 and 0 < same[0].probability < 0.5


def test_earlier_trips_are_stored_without_their_names(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(forecasts, "store", lambda df, purpose: stored.setdefault(f"{purpose}-{len(stored)}" if purpose in stored else purpose, store(df, purpose)))
    rows = [("a", 2016, 0), ("b", 2016, 1), ("a", 2016, 1), ("a", 2017, 1)]
    assert [r.trip_uuid for r in cancellation_chances(_trips(spark, rows), "2017-01-01 00:00:00").collect()] == ["3"]
    assert [r.uuid for r in stored["trip-traits"].where("uuid is not null").collect()] == ["3"]
    assert stored["trip-odds"].where("driver_uuid is not null").count() == 1
