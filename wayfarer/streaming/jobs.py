"""Streaming versions of the trip, accident and regional jobs.

Every job takes ``(spark, data_dir)`` and optionally ``source`` (a folder that receives new
parquet files; by default the table in ``data_dir``) and ``work_dir`` (where progress and the
result live; pass the same folder again to resume after a stop). It processes what is
available, then returns the maintained result table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.columns import in_period, nan_to_null, ratio, to_local_time
from wayfarer.operators.history import BOUNDED, HIST_FLAGS, HIST_N, RANK, RANK_FLAGS, flag_of, running_shares
from wayfarer.operators.spatial import assign_region, stored_region_index
from wayfarer.plans.accidents import PER_MILLION, parse_accidents
from wayfarer.plans.regions import invalid_points, valid_coordinates
from wayfarer.plans.trips import CANCELLED, COMPLETED
from wayfarer.sources import load_table
from wayfarer.sources.sinks import store
from wayfarer.sources.tables import ACCIDENTS_RAW_SCHEMA, POINTS_SCHEMA, TRIPS_SCHEMA, table_path
from wayfarer.streaming.runtime import add_rows, job_dir, read_log, read_result, run_available, stream_table


def _source(data_dir: str, name: str, source: str | None) -> str:
    return source or table_path(data_dir, name)


def _test_driver_rule(stream: DataFrame, drivers: DataFrame) -> DataFrame:
    """SQL ``NOT IN`` exclusion of test-account trips for a stream; the driver table is static.

    The set-level facts (is the flagged set empty, does it hold a NULL) are read once from the
    static table; the exclusion itself is a stream-static left-anti join.
    """
    flagged = drivers.where(F.col("is_test_account") == F.lit(True)).select(F.col("uuid").alias("_flagged"))
    facts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_flagged").isNull()).alias("nn")).first()
    if facts["n"] == 0:
        return stream
    if facts["nn"] > 0:
        return stream.where(F.lit(False))
    kept = stream.join(flagged, F.col("driver_uuid") == F.col("_flagged"), "left_anti")
    return kept.where(F.col("driver_uuid").isNotNull())


def _adder(table: str, finish=lambda rows: rows):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_rows(finish(batch), table, batch_id)
    return on_batch


# -- trips ------------------------------------------------------------------------------------

COMPLETED_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("completed_trips", T.LongType())])


def completed_trips_stream(spark: SparkSession, data_dir: str, source: str | None = None, work_dir: str | None = None,
                           start: str = "2016-01-01 00:00:00", end: str = "2017-01-01 00:00:00") -> DataFrame:
    """Completed trips per UTC month of completion, from ``start`` until before ``end``, kept
    current as trips arrive (late and repeated deliveries included)."""
    wd = job_dir(spark, "completed-trips", work_dir)
    trips = stream_table(spark, _source(data_dir, "trips", source), TRIPS_SCHEMA)
    done = trips.where((F.col("status") == F.lit(COMPLETED)) & in_period("completed_at", start, end, closed="left"))
    done = _test_driver_rule(done.select("uuid", "driver_uuid", "completed_at"), load_table(spark, data_dir, "driver"))
    counts = done.dropDuplicates(["uuid"]).groupBy(F.trunc("completed_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("completed_trips"))
    table = os.path.join(wd, "result")
    run_available(counts, wd, _adder(table))
    return read_result(spark, table, COMPLETED_SCHEMA, ["month"])


_SHARE_FIELDS = [T.StructField("trips", T.LongType()), T.StructField("cancelled", T.LongType()), T.StructField("cancelled_share", T.DoubleType())]
SHARE_SCHEMA = T.StructType([T.StructField("driver_uuid", T.StringType()), *_SHARE_FIELDS])
TREND_SCHEMA = T.StructType([T.StructField("driver_uuid", T.StringType()), T.StructField("week", T.DateType()), *_SHARE_FIELDS])


def _cancelled_shares(spark: SparkSession, trips: DataFrame, drivers: DataFrame, work_dir: str, schema: T.StructType) -> DataFrame:
    """Trips, cancelled trips and their share for each value of the leading columns of ``schema``; rows with a NULL there do not count."""
    keys = [n for n in schema.names if n not in ("trips", "cancelled", "cancelled_share")]
    kept = _test_driver_rule(trips, drivers).dropna(subset=keys)
    counts = kept.dropDuplicates(["uuid"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("status") == F.lit(CANCELLED)).alias("cancelled"))
    table = os.path.join(work_dir, "result")
    run_available(counts, work_dir, _adder(table, lambda b: b.withColumn("cancelled_share", ratio("cancelled", "trips"))))
    return read_result(spark, table, schema, keys)


def driver_cancel_share_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                               work_dir: str | None = None) -> DataFrame:
    """Each driver's trips, cancelled trips and cancelled share so far, kept by driver."""
    wd = job_dir(spark, "driver-cancel-share", work_dir)
    trips = stream_table(spark, _source(data_dir, "trips", source), TRIPS_SCHEMA).select("uuid", "driver_uuid", "status")
    return _cancelled_shares(spark, trips, load_table(spark, data_dir, "driver"), wd, SHARE_SCHEMA)


def driver_cancellation_trend_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                     work_dir: str | None = None) -> DataFrame:
    """Each driver's trips, cancelled trips and cancelled share by week of request (its Monday, UTC).

    A late trip counts in its own week, however late; trips without driver or request time do not count."""
    wd = job_dir(spark, "driver-cancellation-trend", work_dir)
    trips = stream_table(spark, _source(data_dir, "trips", source), TRIPS_SCHEMA).select(
        "uuid", "driver_uuid", F.trunc("request_at", "week").alias("week"), "status")
    return _cancelled_shares(spark, trips, load_table(spark, data_dir, "driver"), wd, TREND_SCHEMA)


DRIVER_CANCELLATION_TREND_SQL = """
SELECT driver_uuid, CAST(date_trunc('week', request_at) AS DATE) AS week, count(DISTINCT uuid) AS trips,
       count(DISTINCT CASE WHEN status = 'cancelled' THEN uuid END) AS cancelled,
       count(DISTINCT CASE WHEN status = 'cancelled' THEN uuid END) / count(DISTINCT uuid) AS cancelled_share
FROM trips
WHERE driver_uuid IS NOT NULL AND request_at IS NOT NULL
  AND driver_uuid NOT IN (SELECT uuid FROM driver WHERE is_test_account AND uuid IS NOT NULL)
GROUP BY ALL
"""


DRIVER_MONTH_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("driver_uuid", T.StringType()), T.StructField("n", T.LongType()), T.StructField("part", T.LongType())])


def city_month_trips_per_driver_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                       work_dir: str | None = None, country: str = "United States") -> DataFrame:
    """Trips per driver by city name and local calendar month, kept current as trips arrive.

    Each micro-batch adds its new trips, counted by city name, local month and driver; the result sums
    these counts up.
    """
    wd = job_dir(spark, "city-month", work_dir)
    trips = stream_table(spark, _source(data_dir, "trips", source), TRIPS_SCHEMA)
    cities = load_table(spark, data_dir, "city").where(F.col("country_name") == F.lit(country)).select(
        F.col("uuid").alias("_city"), "city_name", "timezone")
    t = trips.join(cities, F.col("city_uuid") == F.col("_city"), "inner")
    t = t.withColumn("_local", to_local_time("request_at", "timezone")).where(F.col("_local").isNotNull())
    t = t.select("uuid", "driver_uuid", "city_name", F.trunc("_local", "month").alias("month")).dropDuplicates(["uuid"])
    table = os.path.join(wd, "driver_counts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("city_name", "month", "driver_uuid").agg(F.count(F.lit(1)).alias("n"))
        add_rows(counts.withColumn("part", F.lit(batch_id).cast("long")), table, batch_id)

    run_available(t, wd, on_batch, output_mode="append")
    parts = read_result(spark, table, DRIVER_MONTH_SCHEMA, ["city_name", "month", "driver_uuid", "part"])
    per_driver = parts.groupBy("city_name", "month", "driver_uuid").agg(F.sum("n").alias("n"))
    rows = per_driver.groupBy("city_name", "month").agg(F.sum("n").alias("trips"), F.count("driver_uuid").alias("drivers"))
    return rows.withColumn("average_trip_per_driver", ratio("trips", "drivers"))


RATE_SCHEMA = T.StructType([
    T.StructField("driver_uuid", T.StringType()), T.StructField("trip_uuid", T.StringType()),
    T.StructField("pct_cancelled", T.DoubleType()), T.StructField("pct_cancelled_last100", T.DoubleType())])
_HISTORY_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("driver_uuid", T.StringType()),
    T.StructField("request_at", T.TimestampNTZType()), T.StructField("flag", T.IntegerType()), T.StructField("attempt", T.StringType()), T.StructField("month", T.DateType())])
_PLACE_SCHEMA = T.StructType([
    T.StructField("driver_uuid", T.StringType()), T.StructField("place", T.LongType()), T.StructField("head_flags", T.LongType())])
_MONTHS_SCHEMA = T.StructType([
    T.StructField("driver_uuid", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("_bn", T.LongType()), T.StructField("_bf", T.LongType()), T.StructField("part", T.LongType())])
_HEADS_SCHEMA = T.StructType([T.StructField("driver_uuid", T.StringType()), T.StructField("head_flags", T.LongType())])


def cancellation_rate_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                             work_dir: str | None = None, n: int = 100) -> DataFrame:
    """The cancellation-rate table maintained as trips arrive; a late trip revises the rows of
    its driver's later trips.

    A new trip changes nothing before its request. So a micro-batch reads its drivers' trips from the
    month of their earliest new trip on, and writes the rows from that trip on. What came before is
    known from two small tables: trips by driver and month, and the cancelled ones among each
    driver's first ``n`` trips. Pass the same ``n`` when resuming.

    New trips are written once, to the history, and read from there under the name of the attempt
    that wrote them.
    """
    wd = job_dir(spark, "cancellation-rate", work_dir)
    trips = stream_table(spark, _source(data_dir, "trips", source), TRIPS_SCHEMA)
    trips = trips.select("uuid", "driver_uuid", "request_at", flag_of(F.col("status") == F.lit(CANCELLED)).alias("flag"),
                         F.trunc("request_at", "month").alias("month"))
    kept = _test_driver_rule(trips, load_table(spark, data_dir, "driver")).dropDuplicates(["uuid"])
    table, history, months, heads = (os.path.join(wd, name) for name in ("result", "history", "months", "heads"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session, attempt = batch.sparkSession, uuid.uuid4().hex
        add_rows(batch.withColumn("attempt", F.lit(attempt)), history, batch_id, by="month")
        trips_so_far = read_log(session, history, _HISTORY_SCHEMA)
        arrived = trips_so_far.where(F.col("attempt") == attempt)
        undated = F.col("driver_uuid").isNull() | F.col("request_at").isNull()
        none = F.lit(None).cast("double")
        add_rows(arrived.where(undated).select("driver_uuid", F.col("uuid").alias("trip_uuid"), none.alias("pct_cancelled"),
                                               none.alias("pct_cancelled_last100")), table, batch_id)
        counts = store(arrived.where(~undated).groupBy("driver_uuid", "month").agg(
            F.count("*").alias("_bn"), F.sum("flag").alias("_bf"), F.min("request_at").alias("since")), "new-trips-by-month")
        since = store(counts.groupBy("driver_uuid").agg(F.min("since").alias("since"), F.min("month").alias("since_month")), "changed-drivers")
        first = since.agg(F.min("since_month")).first()[0]
        if first is None:
            return
        add_rows(counts.drop("since").withColumn("part", F.lit(batch_id).cast("long")), months, batch_id)

        before = read_result(session, months, _MONTHS_SCHEMA, ["driver_uuid", "month", "part"]).join(since, "driver_uuid").where("month < since_month")
        before = store(before.groupBy("driver_uuid").agg(
            F.max("month").cast("timestamp_ntz").alias("_bucket"), F.sum("_bn").alias("_bn"), F.sum("_bf").alias("_bf")), "earlier-trips")
        later = trips_so_far.where(F.col("month") >= F.lit(first)).join(since, "driver_uuid").where("month >= since_month")
        known = read_result(session, heads, _HEADS_SCHEMA, ["driver_uuid"]).join(before.where(F.col("_bn") >= n), "driver_uuid", "left_semi")
        rated = running_shares(later.select("uuid", "driver_uuid", "request_at", "flag", "since"), "driver_uuid", "request_at", "uuid", "flag",
                               n=n, earlier=before, heads=known).where("request_at >= since")
        add_rows(rated.select("driver_uuid", F.col("uuid").alias("trip_uuid"), ratio(HIST_FLAGS, HIST_N).alias("pct_cancelled"),
                              F.col(BOUNDED).alias("pct_cancelled_last100"), F.col(RANK).cast("long").alias("place"),
                              F.col(RANK_FLAGS).cast("long").alias("head_flags")), table, batch_id)
        reached = read_log(session, table, _PLACE_SCHEMA).where((F.col("_batch") == batch_id) & (F.col("place") == n))
        add_rows(reached.select("driver_uuid", "head_flags"), heads, batch_id)

    run_available(kept, wd, on_batch, output_mode="append")
    return read_result(spark, table, RATE_SCHEMA, ["trip_uuid"])


# -- accidents and regions --------------------------------------------------------------------

MONTH_RATE_SCHEMA = T.StructType([
    T.StructField("Month_Ending", T.DateType()), T.StructField("Miles", T.DoubleType()),
    T.StructField("Reported_Accidents", T.DoubleType()), T.StructField("Accident_Rate", T.DoubleType())])


def accident_rate_by_month_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                  work_dir: str | None = None) -> DataFrame:
    """Monthly accident rate kept current while report files arrive; equals the batch result."""
    wd = job_dir(spark, "accident-month", work_dir)
    raw = stream_table(spark, _source(data_dir, "accidents_raw", source), ACCIDENTS_RAW_SCHEMA)
    clean = parse_accidents(raw.dropDuplicates(["report_id"]), dedupe=False).where(F.col("reason").isNull())
    sums = clean.groupBy("Month_Ending").agg(F.sum("Miles").alias("Miles"),
                                             F.sum("Reported_Accidents").alias("Reported_Accidents"))
    table = os.path.join(wd, "result")
    def finish(b: DataFrame) -> DataFrame:
        return b.withColumn("Accident_Rate", F.try_divide(F.col("Reported_Accidents"), F.col("Miles")) * F.lit(PER_MILLION))

    run_available(sums, wd, _adder(table, finish))
    return read_result(spark, table, MONTH_RATE_SCHEMA, ["Month_Ending"])


PART_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("total_widgets", T.DoubleType()), T.StructField("part", T.LongType())])
SKIPPED_SCHEMA = T.StructType([T.StructField("point_id", T.LongType()), T.StructField("reason", T.StringType())])


def region_totals_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Widget totals per region kept current while points arrive (no quantile cut: it needs the
    whole input). Points that cannot be placed or summed are skipped and listed, with the reason,
    in the table ``work_dir/skipped`` (see ``skipped_points``)."""
    wd = job_dir(spark, "region-totals", work_dir)
    regions = load_table(spark, data_dir, "regions")
    pts = stream_table(spark, _source(data_dir, "points", source), POINTS_SCHEMA).dropDuplicates(["point_id"])
    names = regions.select(F.col("ordinal").alias("_o"), F.col("name").alias("state"))
    table = os.path.join(wd, "result")
    index = stored_region_index(regions)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        add_rows(invalid_points(batch.withColumn("widgets", nan_to_null("widgets"))), os.path.join(wd, "skipped"), batch_id)
        usable = batch.where(valid_coordinates() & F.col("widgets").isNotNull() & ~F.isnan("widgets"))
        sums = assign_region(usable, regions, how="inner", index=index).groupBy("ordinal").agg(F.sum("widgets").alias("total_widgets"))
        sums = sums.join(names, F.col("ordinal") == F.col("_o")).select("state", "total_widgets", F.lit(batch_id).cast("long").alias("part"))
        add_rows(sums, table, batch_id)

    run_available(pts, wd, on_batch, output_mode="append")
    parts = read_result(spark, table, PART_SCHEMA, ["state", "part"])
    return parts.groupBy("state").agg(F.sum("total_widgets").alias("total_widgets"))


def skipped_points(spark: SparkSession, work_dir: str) -> DataFrame:
    """``point_id, reason`` of the points that ``region_totals_stream`` has skipped in ``work_dir``."""
    return read_result(spark, os.path.join(work_dir, "skipped"), SKIPPED_SCHEMA, ["point_id"])
