"""Trip KPIs: real-driver share, completed trips, trips per driver by city in local time,
and running cancellation rates per driver."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.columns import in_period, ratio, to_local_time, ts_literal
from wayfarer.operators.history import BOUNDED, HIST_FLAGS, HIST_N, first_n_per_key, flag_of, running_shares
from wayfarer.operators.joins import exclude_flagged
from wayfarer.session import fresh_work_dir
from wayfarer.sources import load_table, save_table

CANCELLED = "cancelled"
COMPLETED = "completed"

# Largest offset of any zone from UTC is under a day; a UTC pre-filter widened by a day keeps
# every trip whose local time can fall in a local period, and reaches the parquet scan.
_ZONE_SLACK = dt.timedelta(days=1)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips")


def _drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "driver")


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip uuid. Repeated deliveries of a trip are identical rows."""
    return trips.dropDuplicates(["uuid"])


def without_test_drivers(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips whose driver is not a test account, with SQL ``NOT IN`` semantics."""
    return exclude_flagged(trips, "driver_uuid", drivers, "uuid", "is_test_account")


# -- real-driver share -------------------------------------------------------------------------

def non_test_driver_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 x drivers known not to be test accounts / all drivers, as a double.

    A NULL flag counts in the denominator only; an empty table gives NULL.
    """
    d = _drivers(spark, data_dir)
    real = F.count_if(F.col("is_test_account") == F.lit(False))
    return d.agg(F.try_divide(real.cast("double") * F.lit(100.0), F.count(F.lit(1)).cast("double"))
                 .alias("not_test_driver_percentage"))


def non_test_driver_percentage_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same share in integer arithmetic, truncated as dialects with integer division do."""
    d = _drivers(spark, data_dir)
    real = F.count_if(F.col("is_test_account") == F.lit(False))
    total = F.count(F.lit(1))
    pct = F.when(total > 0, F.floor((real * F.lit(100)) / total).cast("bigint"))
    return d.agg(pct.alias("not_test_driver_percentage"))


# -- completed trips -------------------------------------------------------------------------

def completed_trips_between(trips: DataFrame, drivers: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Distinct completed trips of non-test drivers with ``completed_at`` in the period."""
    done = trips.where((F.col("status") == F.lit(COMPLETED)) & in_period("completed_at", start, end, closed))
    kept = without_test_drivers(done.select("uuid", "driver_uuid"), drivers)
    return kept.agg(F.count_distinct("uuid").alias("completed_trips"))


def completed_trips(spark: SparkSession, data_dir: str, start: str = "2016-01-01 00:00:00",
                    end: str = "2016-12-31 23:59:59") -> DataFrame:
    """Trips completed in ``[start, end]`` (both inclusive, UTC) by drivers that are not test accounts."""
    return completed_trips_between(_trips(spark, data_dir), _drivers(spark, data_dir), start, end, "both")


def completed_trips_half_open(spark: SparkSession, data_dir: str, start: str = "2016-01-01 00:00:00",
                              end: str = "2017-01-01 00:00:00") -> DataFrame:
    """Completed trips over ``[start, end)``, so no fraction of the period's last second is lost."""
    return completed_trips_between(_trips(spark, data_dir), _drivers(spark, data_dir), start, end, "left")


def trips_without_test_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip left after removing test-account trips (SQL ``NOT IN``)."""
    t = _trips(spark, data_dir).select("uuid", "driver_uuid")
    kept = dedupe_trips(without_test_drivers(t, _drivers(spark, data_dir)))
    return kept.select(F.col("uuid").alias("trip_uuid"), "driver_uuid")


# -- local time and trips per driver -----------------------------------------------------------

def trip_local_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's request time on its city's wall clock (zone id with DST rules, or fixed offset)."""
    t = dedupe_trips(_trips(spark, data_dir).select("uuid", "city_uuid", "request_at"))
    c = load_table(spark, data_dir, "city").select(F.col("uuid").alias("_city"), "timezone")
    j = t.join(c, t["city_uuid"] == F.col("_city"), "inner")
    return j.select(F.col("uuid").alias("trip_uuid"), "city_uuid", "timezone",
                    to_local_time("request_at", "timezone").alias("request_at_local"))


def local_month_trips(trips: DataFrame, cities: DataFrame, country: str, start, end) -> DataFrame:
    """Distinct trips of ``country``'s cities whose local request time is in ``[start, end]``.

    Returns ``uuid, driver_uuid, city_uuid, city_name, request_at_local``.
    """
    lo, hi = _as_dt(start) - _ZONE_SLACK, _as_dt(end) + _ZONE_SLACK
    t = trips.where((F.col("request_at") >= ts_literal(lo)) & (F.col("request_at") <= ts_literal(hi)))
    t = t.select("uuid", "driver_uuid", "city_uuid", "request_at")
    c = cities.where(F.col("country_name") == F.lit(country)).select(
        F.col("uuid").alias("_city"), "city_name", "timezone")
    j = t.join(c, t["city_uuid"] == F.col("_city"), "inner")
    j = j.withColumn("request_at_local", to_local_time("request_at", "timezone"))
    j = j.where(in_period("request_at_local", start, end, "both"))
    return dedupe_trips(j.select("uuid", "driver_uuid", "city_uuid", "city_name", "request_at_local"))


def _per_driver(grouped, exact: bool = True, rsd: float = 0.01):
    drivers = F.count_distinct("driver_uuid") if exact else F.approx_count_distinct("driver_uuid", rsd)
    return grouped.agg(F.count(F.lit(1)).alias("trips"), drivers.alias("drivers"))


def trips_per_driver_by_city(spark: SparkSession, data_dir: str, country: str = "United States",
                             start: str = "2017-01-01 00:00:00", end: str = "2017-01-31 23:59:59",
                             min_trips: int = 100000) -> DataFrame:
    """Average trips per active driver for each city name of ``country`` with more than
    ``min_trips`` trips in the local period. Namesake cities merge; all statuses and test
    drivers count."""
    m = local_month_trips(_trips(spark, data_dir), load_table(spark, data_dir, "city"), country, start, end)
    g = _per_driver(m.groupBy("city_name")).where(F.col("trips") > F.lit(min_trips))
    return g.select("city_name", ratio("trips", "drivers").alias("average_trip_per_driver"))


def trips_per_driver_by_city_approx(spark: SparkSession, data_dir: str, country: str = "United States",
                                    start: str = "2017-01-01 00:00:00", end: str = "2017-01-31 23:59:59",
                                    min_trips: int = 100000, rsd: float = 0.01) -> DataFrame:
    """As :func:`trips_per_driver_by_city` with the distinct driver count estimated (HyperLogLog++,
    relative standard deviation ``rsd``); trip counts and the set of rows stay exact."""
    m = local_month_trips(_trips(spark, data_dir), load_table(spark, data_dir, "city"), country, start, end)
    g = _per_driver(m.groupBy("city_name"), exact=False, rsd=rsd).where(F.col("trips") > F.lit(min_trips))
    return g.select("city_name", ratio("trips", "drivers").alias("average_trip_per_driver"))


def trips_per_driver_by_city_id(spark: SparkSession, data_dir: str, country: str = "United States",
                                start: str = "2017-01-01 00:00:00", end: str = "2017-01-31 23:59:59",
                                min_trips: int = 0) -> DataFrame:
    """Trips, drivers and trips per driver for every city id of ``country`` in the local period,
    without merging namesakes."""
    m = local_month_trips(_trips(spark, data_dir), load_table(spark, data_dir, "city"), country, start, end)
    g = _per_driver(m.groupBy("city_uuid", "city_name")).where(F.col("trips") > F.lit(min_trips))
    return g.select("city_uuid", "city_name", "trips", "drivers",
                    ratio("trips", "drivers").alias("average_trip_per_driver"))


# -- running cancellation rates ----------------------------------------------------------------

def cancellation_history(trips: DataFrame, n: int = 100, end: str = "first") -> tuple[DataFrame, DataFrame]:
    """Split trips into (rows with running counts and shares, rows that have no history), copies once.

    Rows with NULL driver or request time match no history and join no other row's history.
    """
    t = trips.select("uuid", "driver_uuid", "request_at", flag_of(F.col("status") == F.lit(CANCELLED)).alias("_flag"))
    hist = running_shares(t, "driver_uuid", "request_at", "uuid", "_flag", n=n, end=end)
    orphans = dedupe_trips(t.where(F.col("driver_uuid").isNull() | F.col("request_at").isNull()))
    return hist, orphans


def cancellation_rates(trips: DataFrame, drivers: DataFrame, n: int = 100, end: str = "first",
                       bounded_name: str = "pct_cancelled_last100") -> DataFrame:
    """Per kept trip: cancelled share of the driver's history and of a bounded part of it."""
    kept = without_test_drivers(trips.select("uuid", "driver_uuid", "request_at", "status"), drivers)
    rated, orphans = cancellation_history(kept, n=n, end=end)
    out = rated.select("driver_uuid", F.col("uuid").alias("trip_uuid"),
                       ratio(HIST_FLAGS, HIST_N).alias("pct_cancelled"), F.col(BOUNDED).alias(bounded_name))
    none = orphans.select("driver_uuid", F.col("uuid").alias("trip_uuid"),
                          F.lit(None).cast("double").alias("pct_cancelled"),
                          F.lit(None).cast("double").alias(bounded_name))
    return out.unionByName(none)


def driver_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the real drivers who began in each month, how many drive in each later month.

    Trips are first reduced to one row per driver and month, which all later steps work on.
    """
    trips = _trips(spark, data_dir).where("driver_uuid is not null and request_at is not null")
    active = trips.select("driver_uuid", F.trunc(F.to_date("request_at"), "month").alias("month")).distinct()
    tests = _drivers(spark, data_dir).where("is_test_account").select(F.col("uuid").alias("driver_uuid"))
    active = active.join(tests, "driver_uuid", "left_anti").withColumn("cohort", F.min("month").over(Window.partitionBy("driver_uuid")))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = active.groupBy("cohort", since).agg(F.count("*").alias("active_drivers"))
    began = F.max(F.when(F.col("months_since") == 0, F.col("active_drivers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_drivers", began).select(
        "cohort", "months_since", "cohort_drivers", "active_drivers", (F.col("active_drivers") / F.col("cohort_drivers")).alias("retention"))


def cancellation_rate_table(spark: SparkSession, data_dir: str, n: int = 100, save_as: str | None = None) -> DataFrame:
    """Per trip: the driver's cancelled share so far and over the driver's earliest ``n`` trips so far.

    The result is written as the catalog table ``save_as``, failing if it exists; by default as
    ``cancellation_rate`` in a new database.
    """
    df = cancellation_rates(_trips(spark, data_dir), _drivers(spark, data_dir), n=n, end="first")
    if not save_as:
        place = fresh_work_dir(spark, "rates")
        database = os.path.basename(place).replace("-", "_")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{place}'")
        save_as = f"{database}.cancellation_rate"
    return save_table(df, save_as)


def cancellation_rate_latest100(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per trip: cancelled share so far and over the latest ``n`` trips up to and including it."""
    return cancellation_rates(_trips(spark, data_dir), _drivers(spark, data_dir), n=n, end="last",
                              bounded_name="pct_cancelled_latest100")


def driver_trip_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: the driver's trips and cancelled trips requested at or before it (ties included)."""
    hist, orphans = cancellation_history(_trips(spark, data_dir))
    out = hist.select(F.col("uuid").alias("trip_uuid"), "driver_uuid",
                      F.col(HIST_N).cast("bigint").alias("trips_so_far"),
                      F.col(HIST_FLAGS).cast("bigint").alias("cancelled_so_far"))
    none = orphans.select(F.col("uuid").alias("trip_uuid"), "driver_uuid",
                          F.lit(None).cast("bigint").alias("trips_so_far"),
                          F.lit(None).cast("bigint").alias("cancelled_so_far"))
    return out.unionByName(none)


def first_n_trips_per_driver(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Each driver's first ``n`` trips in (request time, trip uuid) order, ranked from 1."""
    t = dedupe_trips(_trips(spark, data_dir).select("uuid", "driver_uuid", "request_at", "status"))
    firsts = first_n_per_key(t, "driver_uuid", "request_at", "uuid", n)
    return firsts.select("driver_uuid", F.col("uuid").alias("trip_uuid"), F.col("_rank").cast("int").alias("trip_rank"),
                         "request_at", "status")


def _as_dt(v) -> dt.datetime:
    return v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(str(v))


# -- reference SQL (DuckDB dialect) -----------------------------------------------------------
# Each statement states what the job above returns, by a different method where one exists
# (self-joins instead of running windows). Tables are views named after the input tables.

NON_TEST_DRIVER_PERCENTAGE_SQL = """
SELECT CAST(100.0 * count(*) FILTER (WHERE is_test_account = false) / nullif(count(*), 0) AS DOUBLE)
       AS not_test_driver_percentage
FROM driver
"""

NON_TEST_DRIVER_PERCENTAGE_INTEGER_SQL = """
SELECT CAST((100 * count(*) FILTER (WHERE is_test_account = false)) // nullif(count(*), 0) AS BIGINT)
       AS not_test_driver_percentage
FROM driver
"""

COMPLETED_TRIPS_SQL = """
SELECT CAST(count(DISTINCT uuid) AS BIGINT) AS completed_trips
FROM trips
WHERE status = 'completed'
  AND completed_at >= TIMESTAMP '2016-01-01 00:00:00'
  AND completed_at <= TIMESTAMP '2016-12-31 23:59:59'
  AND driver_uuid NOT IN (SELECT uuid FROM driver WHERE is_test_account)
"""

COMPLETED_TRIPS_HALF_OPEN_SQL = """
SELECT CAST(count(DISTINCT uuid) AS BIGINT) AS completed_trips
FROM trips
WHERE status = 'completed'
  AND completed_at >= TIMESTAMP '2016-01-01 00:00:00'
  AND completed_at < TIMESTAMP '2017-01-01 00:00:00'
  AND driver_uuid NOT IN (SELECT uuid FROM driver WHERE is_test_account)
"""

TRIPS_WITHOUT_TEST_DRIVERS_SQL = """
SELECT DISTINCT uuid AS trip_uuid, driver_uuid
FROM trips
WHERE driver_uuid NOT IN (SELECT uuid FROM driver WHERE is_test_account)
"""

# DuckDB knows zone ids but not fixed offsets such as '-05:00'; those are added as minutes.
LOCAL_REQUEST_TIME_SQL = """CAST(timezone(CASE WHEN regexp_full_match(c.timezone, '[+-][0-9]{2}:[0-9]{2}') THEN 'UTC'
                        ELSE c.timezone END, timezone('UTC', t.request_at)) AS TIMESTAMP)
   + CASE WHEN regexp_full_match(c.timezone, '[+-][0-9]{2}:[0-9]{2}')
          THEN (CASE WHEN substr(c.timezone, 1, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(c.timezone, 2, 2) AS INTEGER) * 60 + CAST(substr(c.timezone, 5, 2) AS INTEGER))
               * INTERVAL 1 MINUTE
          ELSE INTERVAL 0 MINUTE END"""

TRIP_LOCAL_REQUEST_TIME_SQL = """
SELECT DISTINCT t.uuid AS trip_uuid, t.city_uuid, c.timezone,
       {local} AS request_at_local
FROM trips t JOIN city c ON t.city_uuid = c.uuid
""".replace("{local}", LOCAL_REQUEST_TIME_SQL)

_LOCAL_JANUARY = """
WITH tc AS (
  SELECT DISTINCT t.uuid, t.driver_uuid, c.uuid AS city_uuid, c.city_name,
         {local} AS local_at
  FROM trips t JOIN city c ON t.city_uuid = c.uuid
  WHERE c.country_name = 'United States'
), jan AS (
  SELECT * FROM tc
  WHERE local_at >= TIMESTAMP '2017-01-01 00:00:00' AND local_at <= TIMESTAMP '2017-01-31 23:59:59'
)
""".replace("{local}", LOCAL_REQUEST_TIME_SQL)

TRIPS_PER_DRIVER_BY_CITY_SQL = _LOCAL_JANUARY + """
SELECT city_name, CAST(count(DISTINCT uuid) AS DOUBLE) / nullif(count(DISTINCT driver_uuid), 0)
       AS average_trip_per_driver
FROM jan GROUP BY city_name HAVING count(DISTINCT uuid) > 100000
"""

TRIPS_PER_DRIVER_BY_CITY_ID_SQL = _LOCAL_JANUARY + """
SELECT city_uuid, city_name, CAST(count(DISTINCT uuid) AS BIGINT) AS trips,
       CAST(count(DISTINCT driver_uuid) AS BIGINT) AS drivers,
       CAST(count(DISTINCT uuid) AS DOUBLE) / nullif(count(DISTINCT driver_uuid), 0) AS average_trip_per_driver
FROM jan GROUP BY city_uuid, city_name HAVING count(DISTINCT uuid) > 0
"""

_KEPT_TRIPS = """
WITH k AS (
  SELECT DISTINCT uuid, driver_uuid, request_at, status FROM trips
  WHERE driver_uuid NOT IN (SELECT uuid FROM driver WHERE is_test_account)
), h AS (
  SELECT a.uuid, a.driver_uuid, count(*) AS n, count(*) FILTER (WHERE b.status = 'cancelled') AS c
  FROM k a JOIN k b ON a.driver_uuid = b.driver_uuid AND b.request_at <= a.request_at
  GROUP BY a.uuid, a.driver_uuid
), ranked AS (
  SELECT a.uuid, a.driver_uuid, a.status,
         (SELECT count(*) FROM k b WHERE b.driver_uuid = a.driver_uuid
            AND (b.request_at < a.request_at OR (b.request_at = a.request_at AND b.uuid <= a.uuid))) AS rn
  FROM k a WHERE a.driver_uuid IS NOT NULL AND a.request_at IS NOT NULL
)
"""

CANCELLATION_RATE_TABLE_SQL = _KEPT_TRIPS + """
, head AS (
  SELECT driver_uuid, count(*) FILTER (WHERE status = 'cancelled') AS c100
  FROM ranked WHERE rn <= 100 GROUP BY driver_uuid
)
SELECT k.driver_uuid, k.uuid AS trip_uuid,
       CAST(h.c AS DOUBLE) / h.n AS pct_cancelled,
       CASE WHEN h.n IS NULL THEN NULL
            WHEN h.n <= 100 THEN CAST(h.c AS DOUBLE) / h.n
            ELSE CAST(head.c100 AS DOUBLE) / 100 END AS pct_cancelled_last100
FROM k LEFT JOIN h ON k.uuid = h.uuid LEFT JOIN head ON k.driver_uuid = head.driver_uuid
"""

CANCELLATION_RATE_LATEST100_SQL = _KEPT_TRIPS + """
, last AS (
  SELECT h.uuid, count(*) FILTER (WHERE r.status = 'cancelled') AS c, count(*) AS m
  FROM h JOIN ranked r ON r.driver_uuid = h.driver_uuid AND r.rn <= h.n AND r.rn > h.n - 100
  GROUP BY h.uuid
)
SELECT k.driver_uuid, k.uuid AS trip_uuid,
       CAST(h.c AS DOUBLE) / h.n AS pct_cancelled,
       CAST(last.c AS DOUBLE) / last.m AS pct_cancelled_latest100
FROM k LEFT JOIN h ON k.uuid = h.uuid LEFT JOIN last ON k.uuid = last.uuid
"""

DRIVER_TRIP_HISTORY_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT uuid, driver_uuid, request_at, status FROM trips)
SELECT a.uuid AS trip_uuid, a.driver_uuid,
       CASE WHEN a.driver_uuid IS NOT NULL AND a.request_at IS NOT NULL THEN
       CAST((SELECT count(*) FROM k b WHERE b.driver_uuid = a.driver_uuid AND b.request_at <= a.request_at)
            AS BIGINT) END AS trips_so_far,
       CASE WHEN a.driver_uuid IS NOT NULL AND a.request_at IS NOT NULL THEN
       CAST((SELECT count(*) FROM k b WHERE b.driver_uuid = a.driver_uuid AND b.request_at <= a.request_at
             AND b.status = 'cancelled') AS BIGINT) END AS cancelled_so_far
FROM k a
"""

FIRST_N_TRIPS_PER_DRIVER_SQL = """
WITH k AS (SELECT DISTINCT uuid, driver_uuid, request_at, status FROM trips
           WHERE driver_uuid IS NOT NULL AND request_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY driver_uuid ORDER BY request_at, uuid) AS rn FROM k)
SELECT driver_uuid, uuid AS trip_uuid, CAST(rn AS INTEGER) AS trip_rank, request_at, status
FROM r WHERE rn <= 100
"""

DRIVER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT driver_uuid, CAST(date_trunc('month', request_at) AS DATE) AS month FROM trips
  WHERE driver_uuid IS NOT NULL AND request_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM driver d WHERE d.uuid = trips.driver_uuid AND d.is_test_account)),
began AS (SELECT driver_uuid, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_drivers FROM began GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_drivers,
       count(*) AS active_drivers, count(*) / cohort_drivers AS retention
FROM active JOIN began USING (driver_uuid) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_drivers"""
