import pytest

from tests.conftest import duck_for, scale_dir
from tests.helpers import assert_same_rows
from wayfarer.plans import trips as T

CASES = [
    (T.non_test_driver_percentage, T.NON_TEST_DRIVER_PERCENTAGE_SQL),
    (T.non_test_driver_percentage_integer, T.NON_TEST_DRIVER_PERCENTAGE_INTEGER_SQL),
    (T.completed_trips, T.COMPLETED_TRIPS_SQL),
    (T.completed_trips_half_open, T.COMPLETED_TRIPS_HALF_OPEN_SQL),
    (T.trips_without_test_drivers, T.TRIPS_WITHOUT_TEST_DRIVERS_SQL),
    (T.trip_local_request_time, T.TRIP_LOCAL_REQUEST_TIME_SQL),
    (T.trips_per_driver_by_city, T.TRIPS_PER_DRIVER_BY_CITY_SQL),
    (T.trips_per_driver_by_city_id, T.TRIPS_PER_DRIVER_BY_CITY_ID_SQL),
    (T.cancellation_rate_table, T.CANCELLATION_RATE_TABLE_SQL),
    (T.cancellation_rate_latest100, T.CANCELLATION_RATE_LATEST100_SQL),
    (T.driver_trip_history_counts, T.DRIVER_TRIP_HISTORY_COUNTS_SQL),
    (T.driver_retention_cohorts, T.DRIVER_RETENTION_COHORTS_SQL),
    (T.first_n_trips_per_driver, T.FIRST_N_TRIPS_PER_DRIVER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_jobs_match_sql(spark, scale, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d).execute(sql).df())
