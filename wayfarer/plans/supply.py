"""Driver supply: the most trips under way at once and active drivers by city, and each driver's shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.columns import to_local_time
from wayfarer.plans.trips import LOCAL_REQUEST_TIME_SQL, dedupe_trips, without_test_drivers
from wayfarer.sources import load_table, store


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose local time is known: ``city_uuid, city_name, timezone``."""
    cities = load_table(spark, data_dir, "city").where("timezone is not null")
    return cities.select(F.col("uuid").alias("city_uuid"), "city_name", "timezone")


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """How many trips each city has under way at each moment at which one begins: ``city_uuid, at, load``.

    A trip lasts from ``request_at`` up to, but not including, ``completed_at``; others do not count.
    Beginnings and ends are summed up by moment and added up in time order within each city and day;
    what is still under way at midnight comes from the totals of the days before, so no task holds
    more than a city's day.
    """
    trips = dedupe_trips(trips.where("request_at < completed_at").select("uuid", "city_uuid", "request_at", "completed_at"))
    begin = F.struct(F.col("request_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    end = F.struct(F.col("completed_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    moments = trips.select("city_uuid", F.explode(F.array(begin, end)).alias("m")).groupBy("city_uuid", "m.at").agg(
        F.sum("m.change").alias("change"), F.sum("m.begun").alias("begun")).withColumn("day", F.to_date("at"))
    before = Window.partitionBy("city_uuid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("city_uuid", "day").agg(F.sum("change").alias("change")).select(
        "city_uuid", F.lit(None).cast("timestamp_ntz").alias("at"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"),
        F.lit(0).alias("begun"), "day")
    so_far = F.sum("change").over(Window.partitionBy("city_uuid", "day").orderBy(F.col("at").asc_nulls_first()))
    return moments.unionByName(carried).withColumn("load", so_far).where("begun > 0").select("city_uuid", "at", "load")


def city_peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once in each city on each of its local days, and when that was first so.

    Trips of every status and driver count, also those begun the day before. A day is that of the
    request on the city's clock; ``peak_at`` is in UTC.
    """
    load = trips_in_progress(load_table(spark, data_dir, "trips")).join(_cities(spark, data_dir), "city_uuid")
    day = F.to_date(to_local_time("at", "timezone")).alias("day")
    peak = load.groupBy("city_uuid", "city_name", day).agg(F.min(F.struct((-F.col("load")).alias("load"), "at")).alias("peak"))
    return peak.select("city_uuid", "city_name", "day", (-F.col("peak.load")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def active_over(days: DataFrame, key: str, member: str, day: str, length: int, about: DataFrame | None = None) -> DataFrame:
    """For every calendar day from a key's first to its last, how many members were active on it and lately.

    ``days`` has one row for each key, member and day of activity. Returns ``key, day, on_day, lately``:
    the members active on the day, and on it or one of the ``length - 1`` days before, counted
    exactly. Each active day counts until the member's next one or until it is too old, so
    the spans of a member never overlap and a running sum of their begins and ends is the answer.
    It holds until the next change, so the days between are filled in last, where no later step has to
    hold them. ``about`` has one row for each key, whose other columns are added.
    """
    follow = F.lead(day).over(Window.partitionBy(key, member).orderBy(day))
    spans = days.select(key, F.col(day).alias("day"), F.least(F.date_add(day, length), follow).alias("until"))
    begin = F.struct("day", F.lit(1).alias("change"), F.lit(1).alias("begun"))
    end = F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    changes = spans.select(key, F.explode(F.array(begin, end)).alias("c")).groupBy(key, "c.day").agg(
        F.sum("c.change").alias("change"), F.sum("c.begun").alias("on_day"))
    by_day = Window.partitionBy(key).orderBy("day")
    last = F.max(F.when(F.col("on_day") > 0, F.col("day"))).over(Window.partitionBy(key))
    steps = changes.select(key, F.col("day").alias("since"), "on_day", F.sum("change").over(by_day).alias("lately"),
                           F.date_sub(F.lead("day").over(by_day), 1).alias("until"), last.alias("last")).where("since <= last")
    if about is not None:
        steps = steps.join(about, key)
    filled = steps.withColumn("day", F.explode(F.sequence("since", F.least("until", "last"))))
    on_day = F.when(F.col("day") == F.col("since"), F.col("on_day")).otherwise(0)
    more = [c for c in about.columns if c != key] if about is not None else []
    return filled.select(key, *more, "day", on_day.alias("on_day"), "lately")


def city_active_drivers(spark: SparkSession, data_dir: str, length: int = 28) -> DataFrame:
    """Drivers with a trip in each city on each local day, and on it or one of the ``length - 1`` days before.

    Test accounts do not count; drivers that are unknown or not marked do. Days without trips have
    rows too, from the city's first day to its last.
    """
    trips = load_table(spark, data_dir, "trips").where("driver_uuid is not null and request_at is not null").select("driver_uuid", "city_uuid", "request_at")
    trips = without_test_drivers(trips, load_table(spark, data_dir, "driver"))
    # A number for each city takes a fifth of its id's memory in every step.
    cities = store(_cities(spark, data_dir).withColumn("city", F.monotonically_increasing_id()), "numbered-cities")
    day = F.to_date(to_local_time("request_at", "timezone")).alias("day")
    active = trips.join(cities, "city_uuid").select("city", "driver_uuid", day).distinct()
    counts = active_over(active, "city", "driver_uuid", "day", length, about=cities.drop("timezone"))
    return counts.select("city_uuid", "city_name", "day", F.col("on_day").alias("drivers_on_day"), F.col("lately").alias("active_drivers"))


def shifts(trips: DataFrame, driver: str = "driver_uuid", pause_hours: int = 4) -> DataFrame:
    """Each driver's trips, cut into shifts where at least ``pause_hours`` pass without a trip under way.

    ``trips`` has one row per trip: ``uuid``, the driver, ``request_at`` and a later ``completed_at``.
    Returns ``driver, shift_start, shift_end, trips, busy_minutes``; overlapping trips keep a driver
    busy once. A trip needs to know when all earlier ones had ended: those of its day are in its
    window, those of the days before are summed up by day. Days are then reduced to their pieces of shifts,
    which are put together, so no task sorts all trips of a busy driver.
    """
    trips = trips.withColumn("day", F.to_date("request_at"))
    earlier = Window.partitionBy(driver).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = trips.groupBy(driver, "day").agg(F.max("completed_at").alias("latest")).select(driver, "day", F.max("latest").over(earlier).alias("days_before"))
    in_day = Window.partitionBy(driver, "day").orderBy("request_at", "uuid")
    ended = F.greatest("days_before", F.max("completed_at").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    rows = trips.join(days, [driver, "day"]).withColumn("ended", ended)
    begins = F.col("ended").isNull() | (F.col("request_at") >= F.col("ended") + F.make_dt_interval(hours=F.lit(pause_hours)))
    free_from = F.greatest("request_at", "ended")
    busy = F.when(F.col("completed_at") > free_from, F.col("completed_at") - free_from)
    rows = rows.withColumn("begins", begins.cast("int")).withColumn("busy", busy).withColumn("piece", F.sum("begins").over(in_day))
    pieces = rows.groupBy(driver, "day", "piece").agg(
        F.min("request_at").alias("shift_start"), F.max("completed_at").alias("shift_end"), F.count("*").alias("trips"), F.sum("busy").alias("busy"))
    number = F.sum(F.when(F.col("piece") > 0, 1).otherwise(0)).over(Window.partitionBy(driver).orderBy("day", "piece"))
    whole = pieces.withColumn("shift", number).groupBy(driver, "shift").agg(
        F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), F.sum("trips").alias("trips"), F.sum("busy").alias("busy"))
    minutes = sum((F.date_part(F.lit(unit), "busy").cast("double") * n for unit, n in (("DAY", 1440), ("HOUR", 60), ("MINUTE", 1))), F.lit(0.0))
    return whole.select(driver, "shift_start", "shift_end", "trips", (minutes + F.date_part(F.lit("SECOND"), "busy").cast("double") / 60).alias("busy_minutes"))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each driver worked: shifts between pauses of four hours or more, over midnight if need be.

    Trips of every status that end after they begin count; those of test accounts do not.
    """
    trips = load_table(spark, data_dir, "trips").where("driver_uuid is not null and request_at < completed_at")
    trips = without_test_drivers(trips.select("uuid", "driver_uuid", "request_at", "completed_at"), load_table(spark, data_dir, "driver"))
    return shifts(dedupe_trips(trips))


# -- the same results in SQL (DuckDB dialect) --------------------------------------------------

_LOCAL_DAY = f"CAST({LOCAL_REQUEST_TIME_SQL} AS DATE)"

CITY_PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT DISTINCT uuid, city_uuid, request_at, completed_at FROM trips WHERE request_at < completed_at),
load AS (SELECT t.uuid, t.city_uuid, t.request_at, count(*) AS n
         FROM t JOIN t AS u ON u.city_uuid = t.city_uuid AND u.request_at <= t.request_at AND t.request_at < u.completed_at
         GROUP BY ALL),
days AS (SELECT t.city_uuid, c.city_name, {_LOCAL_DAY} AS day, t.n, t.request_at
         FROM load t JOIN city c ON c.uuid = t.city_uuid WHERE c.timezone IS NOT NULL)
SELECT city_uuid, city_name, day, n AS peak_trips, min(request_at) AS peak_at
FROM days WHERE (city_uuid, day, n) IN (SELECT (city_uuid, day, max(n)) FROM days GROUP BY city_uuid, day)
GROUP BY ALL"""

CITY_ACTIVE_DRIVERS_SQL = f"""
WITH a AS (SELECT DISTINCT t.city_uuid, c.city_name, t.driver_uuid, {_LOCAL_DAY} AS day
           FROM trips t JOIN city c ON c.uuid = t.city_uuid
           WHERE c.timezone IS NOT NULL AND t.request_at IS NOT NULL AND t.driver_uuid IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM driver d WHERE d.uuid = t.driver_uuid AND d.is_test_account)),
s AS (SELECT city_uuid, city_name, min(day) AS first, max(day) AS last FROM a GROUP BY ALL),
d AS (SELECT city_uuid, city_name, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT d.city_uuid, d.city_name, d.day, count(DISTINCT CASE WHEN a.day = d.day THEN a.driver_uuid END) AS drivers_on_day,
       count(DISTINCT a.driver_uuid) AS active_drivers
FROM d LEFT JOIN a ON a.city_uuid = d.city_uuid AND a.day BETWEEN d.day - 27 AND d.day GROUP BY ALL"""


DRIVER_SHIFTS_SQL = """
WITH t AS (SELECT DISTINCT uuid, driver_uuid, request_at, completed_at FROM trips
           WHERE driver_uuid IS NOT NULL AND request_at < completed_at
             AND NOT EXISTS (SELECT 1 FROM driver d WHERE d.uuid = driver_uuid AND d.is_test_account)),
p AS (SELECT *, max(completed_at) OVER (PARTITION BY driver_uuid ORDER BY request_at, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended FROM t),
s AS (SELECT *, count(*) FILTER (ended IS NULL OR request_at >= ended + INTERVAL 4 HOUR) OVER (PARTITION BY driver_uuid ORDER BY request_at, uuid) AS shift FROM p)
SELECT driver_uuid, min(request_at) AS shift_start, max(completed_at) AS shift_end, count(*) AS trips,
       sum(greatest(0, epoch_us(completed_at) - epoch_us(greatest(request_at, coalesce(ended, request_at))))) / 60e6 AS busy_minutes
FROM s GROUP BY driver_uuid, shift"""
