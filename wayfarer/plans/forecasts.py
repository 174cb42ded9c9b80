"""How likely each new trip is to be cancelled, learned from earlier trips."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import ts_literal
from wayfarer.operators.history import flag_of
from wayfarer.plans.trips import CANCELLED, COMPLETED, dedupe_trips, without_test_drivers
from wayfarer.sources import load_table
from wayfarer.sources.sinks import store

#: What a trip's chance may depend on.
TRAITS = ("driver_uuid", "city_uuid", "hour", "weekday")
#: For each row to predict; rows to learn from have the folds 0, 1, ...
NEW = -1


def log_odds(rows: DataFrame, trait: str, label: str, share: float, prior: float) -> DataFrame:
    """The log odds of ``label`` by value of ``trait``, as each fold of the rows may know them.

    A fold's own rows are left out, so that no row helps to describe itself; the fold ``NEW`` gets all.
    ``prior`` rows with the overall ``share`` are added to each value, which keeps rare ones near it.
    """
    folds = store(rows.groupBy(trait, "fold").agg(F.count("*").alias("n"), F.sum(label).alias("yes")), "trait-counts")
    every = folds.groupBy(trait).agg(F.sum("n").alias("all_n"), F.sum("yes").alias("all_yes"))
    others = folds.join(every, trait).select(trait, "fold", (F.col("all_n") - F.col("n")).alias("n"), (F.col("all_yes") - F.col("yes")).alias("yes"))
    known = others.unionByName(every.select(trait, F.lit(NEW).alias("fold"), F.col("all_n").alias("n"), F.col("all_yes").alias("yes")))
    odds = F.log((F.col("yes") + prior * share) / (F.col("n") - F.col("yes") + prior * (1 - share)))
    return known.select(trait, "fold", odds.alias(f"{trait}_odds"))


def cancellation_chances(trips: DataFrame, start: str, prior: float = 20.0, folds: int = 5) -> DataFrame:
    """The chance that each trip requested from ``start`` on is cancelled: ``trip_uuid, driver_uuid, cancelled, probability``.

    ``trips`` has one row per trip: ``uuid, driver_uuid, city_uuid, request_at, flag`` (1 if cancelled).
    Trips before ``start`` give the cancelled share by driver, city, hour and weekday, and a logistic
    regression weighs them. Values never seen before count as average. Without earlier trips the
    probability is NULL.
    """
    past = F.col("request_at") < ts_literal(start)
    # Only new trips are named in the result: the others, most of them, go without their names.
    new = F.col("fold") == NEW
    rows = store(trips.select(
        F.when(~past, F.col("uuid")).alias("uuid"), "driver_uuid", F.coalesce("city_uuid", F.lit("")).alias("city_uuid"), "flag", F.hour("request_at").alias("hour"), F.weekday("request_at").alias("weekday"),
        F.when(past, F.pmod(F.xxhash64("uuid"), F.lit(folds)).cast("int")).otherwise(NEW).alias("fold")), "trip-traits")
    n, yes = rows.where(~new).agg(F.count("*"), F.sum("flag")).first()
    outcome = [F.col("uuid").alias("trip_uuid"), "driver_uuid", (F.col("flag") == 1).alias("cancelled")]
    if not n:
        return rows.where(new).select(*outcome, F.lit(None).cast("double").alias("probability"))
    share = (yes + 0.5) / (n + 1)
    described = rows
    for trait in TRAITS:
        described = described.join(store(log_odds(rows.where(~new), trait, "flag", share, prior), "trait-odds"), [trait, "fold"], "left")
        if trait == "driver_uuid":
            described = described.withColumn(trait, F.when(new, F.col(trait)))
    average = F.log(F.lit(share / (1 - share)))
    described = store(described.select("uuid", "driver_uuid", "flag", "fold", F.array(*(F.coalesce(f"{t}_odds", average) for t in TRAITS)).alias("odds")), "trip-odds")
    described = described.withColumn("features", array_to_vector("odds"))
    model = LogisticRegression(labelCol="flag", regParam=1e-4).fit(described.where(~new))
    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array("probability")[1]))
    return model.transform(described.where(new)).select(*outcome, chance.alias("probability"))


def trip_cancellation_forecast(spark: SparkSession, data_dir: str, start: str = "2017-01-01 00:00:00") -> DataFrame:
    """Chances for the trips requested from ``start`` on (UTC), learned from all before.

    Trips count that were completed or cancelled and whose driver and request time are known, without
    those of test accounts.
    """
    trips = load_table(spark, data_dir, "trips").where(F.col("status").isin(COMPLETED, CANCELLED)).dropna(subset=["driver_uuid", "request_at"])
    trips = trips.select("uuid", "driver_uuid", "city_uuid", "request_at", flag_of(F.col("status") == CANCELLED).alias("flag"))
    return cancellation_chances(dedupe_trips(without_test_drivers(trips, load_table(spark, data_dir, "driver"))), start)
