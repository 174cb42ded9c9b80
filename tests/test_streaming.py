import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for, scale_dir
from tests.helpers import assert_same_rows
from wayfarer.plans import accidents as A
from wayfarer.plans import regions as R
from wayfarer.plans import trips as T
from wayfarer.session import checkpoint_root
from wayfarer.sources import load_table
from wayfarer.streaming import jobs as S


def _deliver_in_chunks(spark, df, folder, chunks=3):
    """Write ``df`` into ``folder`` in ``chunks`` files, yielding after each file arrives."""
    parts = df.withColumn("_c", F.pmod(F.xxhash64(*df.columns), F.lit(chunks)))
    for c in range(chunks):
        parts.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(folder)
        yield c


def _rows(df, keys):
    return sorted(tuple(r) for r in df.orderBy(*keys).collect())


def test_completed_trips_stream_resumes_and_equals_batch(spark, tmp_path):
    d = scale_dir("sf0.01")
    src, work = str(tmp_path / "trips"), str(tmp_path / "work")
    for _ in _deliver_in_chunks(spark, load_table(spark, d, "trips"), src):
        out = S.completed_trips_stream(spark, d, source=src, work_dir=work)
    total = out.agg(F.sum("completed_trips")).first()[0]
    assert total == T.completed_trips(spark, d).first()[0]
    # a restart with nothing new changes nothing
    again = S.completed_trips_stream(spark, d, source=src, work_dir=work)
    assert _rows(again, ["month"]) == _rows(out, ["month"])


def test_cancellation_rate_stream_late_trips_revise(spark, tmp_path):
    d = scale_dir("odd")
    src, work = str(tmp_path / "trips"), str(tmp_path / "work")
    for _ in _deliver_in_chunks(spark, load_table(spark, d, "trips"), src):
        out = S.cancellation_rate_stream(spark, d, source=src, work_dir=work)
    batch = T.cancellation_rate_table(spark, d)
    got = {r["trip_uuid"]: (r["pct_cancelled"], r["pct_cancelled_last100"]) for r in out.collect()}
    exp = {r["trip_uuid"]: (r["pct_cancelled"], r["pct_cancelled_last100"]) for r in batch.collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, rel=1e-12) if v[0] is not None else got[k] == v


def test_accident_month_stream_equals_batch(spark, tmp_path):
    d = scale_dir("odd")
    src, work = str(tmp_path / "acc"), str(tmp_path / "work")
    for _ in _deliver_in_chunks(spark, load_table(spark, d, "accidents_raw"), src, chunks=2):
        out = S.accident_rate_by_month_stream(spark, d, source=src, work_dir=work)
    got = {r[0]: r[1:] for r in out.collect()}
    exp = {r[0]: r[1:] for r in A.accident_rate_by_month(spark, d).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k], rel=1e-9)


def test_region_totals_stream_equals_batch_without_cut(spark, tmp_path):
    d = scale_dir("sf0.01")
    src, work = str(tmp_path / "pts"), str(tmp_path / "work")
    for _ in _deliver_in_chunks(spark, load_table(spark, d, "points"), src, chunks=2):
        out = S.region_totals_stream(spark, d, source=src, work_dir=work)
    pts = R.distinct_points(spark, d).where(R.valid_coordinates() & F.col("widgets").isNotNull())
    exp = {r[0]: r[1] for r in R.region_totals(pts, load_table(spark, d, "regions")).collect()}
    got = {r[0]: r[1] for r in out.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k], rel=1e-9)


def test_share_and_city_month_streams(spark, tmp_path):
    d = scale_dir("sf0.001")
    share = S.driver_cancel_share_stream(spark, d, work_dir=str(tmp_path / "w1")).toPandas()
    kept = T.without_test_drivers(load_table(spark, d, "trips"), load_table(spark, d, "driver"))
    kept = T.dedupe_trips(kept).where(F.col("driver_uuid").isNotNull())
    exp = kept.groupBy("driver_uuid").agg(F.count(F.lit(1)).alias("trips"),
                                          F.count_if(F.col("status") == "cancelled").alias("cancelled")).toPandas()
    m = share.merge(exp, on="driver_uuid", suffixes=("", "_b"))
    assert len(m) == len(exp) == len(share)
    assert (m["trips"] == m["trips_b"]).all() and (m["cancelled"] == m["cancelled_b"]).all()
    cm = S.city_month_trips_per_driver_stream(spark, d, work_dir=str(tmp_path / "w2")).toPandas()
    jan = cm[cm["month"].astype(str) == "2017-01-01"].set_index("city_name")
    byid = T.trips_per_driver_by_city(spark, d, min_trips=0).toPandas().set_index("city_name")
    assert set(jan.index) == set(byid.index)
    for c in byid.index:
        assert jan.loc[c, "average_trip_per_driver"] == pytest.approx(byid.loc[c, "average_trip_per_driver"])
    assert os.path.isdir(str(tmp_path / "w2" / "checkpoint"))


def test_streams_survive_an_empty_first_batch_and_repeats_across_files(spark, tmp_path):
    d, src = scale_dir("sf0.001"), str(tmp_path / "trips")
    trips = load_table(spark, d, "trips")
    trips.where("status = 'cancelled'").limit(5).coalesce(1).write.parquet(src)
    jobs = [S.completed_trips_stream, S.driver_cancel_share_stream, S.cancellation_rate_stream]
    assert jobs[0](spark, d, source=src, work_dir=str(tmp_path / "0")).collect() == []
    late = trips.where("status = 'completed' and driver_uuid is not null").limit(1).withColumn("uuid", F.lit("late")).withColumn(
        "completed_at", F.lit("2016-12-31 23:59:59.5").cast("timestamp_ntz"))
    late = late.withColumn("driver_uuid", F.lit("new driver"))
    for _ in range(2):  # the same trip, delivered in two files
        late.coalesce(1).write.mode("append").parquet(src)
        out = [job(spark, d, source=src, work_dir=str(tmp_path / str(i))) for i, job in enumerate(jobs)]
    assert [(str(r.month), r.completed_trips) for r in out[0].collect()] == [("2016-12-01", 1)]
    assert [r.trips for r in out[1].where("driver_uuid = 'new driver'").collect()] == [1]
    assert out[2].where("trip_uuid = 'late'").count() == 1


def test_region_stream_lists_skipped_points(spark, tmp_path):
    d, work = scale_dir("odd"), str(tmp_path / "w")
    S.region_totals_stream(spark, d, work_dir=work).collect()
    skipped = {r.point_id for r in S.skipped_points(spark, work).collect()}
    assert skipped >= {r.point_id for r in load_table(spark, d, "points").dropDuplicates(["point_id"]).where("lng is null or widgets is null").collect()}


def test_cancellation_rate_stream_needs_only_the_months_that_change(spark, tmp_path):
    """Made-up trips of one driver: in order, then late ones before and after the first three."""
    d, src, work = scale_dir("sf0.001"), str(tmp_path / "trips"), str(tmp_path / "work")
    columns = "uuid string, driver_uuid string, city_uuid string, status string, request_at timestamp_ntz, completed_at timestamp_ntz"
    every = []
    for files, days in enumerate([["01-05", "01-06", "02-07"], ["03-01", "03-01"], ["04-02"], ["02-20"], ["01-01"], ["05-01"]]):
        rows = [(f"{files}-{i}", "made up", None, "cancelled" if (files + i) % 2 else "completed", dt.datetime.fromisoformat(f"2016-{day}"), None)
                for i, day in enumerate(days)]
        every += rows
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(src)
        got = {r.trip_uuid: (r.pct_cancelled, r.pct_cancelled_last100) for r in S.cancellation_rate_stream(spark, d, src, work, n=3).collect()}
        for uuid, at in ((r[0], r[4]) for r in every):
            past = [status == "cancelled" for when, _, status in sorted((r[4], r[0], r[3]) for r in every) if when <= at]
            assert got[uuid] == pytest.approx((sum(past) / len(past), sum(past[:3]) / len(past[:3])))
        assert len(got) == len(every)
    written = spark.read.parquet(f"{work}/result").groupBy("_batch").count().orderBy("_batch").collect()
    assert [r["count"] for r in written] == [3, 2, 1, 4, 8, 1]  # only rows from the earliest new trip on


def test_city_month_and_trend_streams_resume(spark, tmp_path):
    d, src = scale_dir("odd"), str(tmp_path / "trips")
    for _ in _deliver_in_chunks(spark, load_table(spark, d, "trips"), src):
        months = S.city_month_trips_per_driver_stream(spark, d, source=src, work_dir=str(tmp_path / "m"))
        weeks = S.driver_cancellation_trend_stream(spark, d, source=src, work_dir=str(tmp_path / "w"))
        shares = S.driver_cancel_share_stream(spark, d, source=src, work_dir=str(tmp_path / "s"))
    assert _rows(months, ["city_name", "month"]) == _rows(S.city_month_trips_per_driver_stream(spark, d), ["city_name", "month"])
    assert _rows(shares, ["driver_uuid"]) == _rows(S.driver_cancel_share_stream(spark, d), ["driver_uuid"])
    assert_same_rows(weeks, duck_for(d).execute(S.DRIVER_CANCELLATION_TREND_SQL).df())


def test_cancellation_rate_stream_writes_new_trips_once(spark, tmp_path):
    """New trips go to the history only, not to a checkpoint besides."""
    d, work = scale_dir("sf0.001"), str(tmp_path / "w")
    root = checkpoint_root(spark)
    copies = glob.glob(f"{root}/**/rdd-*", recursive=True)
    rates = S.cancellation_rate_stream(spark, d, work_dir=work)
    assert glob.glob(f"{root}/**/rdd-*", recursive=True) == copies
    assert spark.read.parquet(f"{work}/history").count() == rates.count() > 0
