"""Accident reports: cleaning with a quarantine, accidents per million miles by dimension,
box statistics, autoregressive forecasts and a ridge model of per-report rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.columns import nan_to_null, parse_date, parse_number, rate, strip_prefix
from wayfarer.operators.forecast import backtest_ar, fit_ar, forecast_next, lag_features
from wayfarer.operators.quantiles import exact_quantiles
from wayfarer.operators.regression import cross_products, fit_one_hot, fit_ridge, one_hot, predict, r2_frame, r2_of, solve_ridge
from wayfarer.operators.segments import level_changes
from wayfarer.operators.split import assign_folds, train_test_split
from wayfarer.session import checkpoint_root, fresh_work_dir
from wayfarer.sources import ACCIDENTS_RAW_SCHEMA, load_table, read_csv_text, store, write_table

RATE_CAP = 2000.0          # accidents per million miles; rows at or above it are implausible
PER_MILLION = 1_000_000.0
AR_ORDER = 6
RIDGE_ALPHA = 0.1
TRAIN_FRACTION = 0.85
SKETCH_SIZE = 1000         # values a quantile sketch keeps at its top level; ranks are then within 0.4%

CLEAN_COLUMNS = ["report_id", "Month_Ending", "Segment", "City", "Product", "Miles", "Reported_Accidents"]


# -- cleaning ---------------------------------------------------------------------------------

def parse_accidents(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed reports, one per report id, with ``rate`` and ``reason`` (the first rule broken, or NULL).

    Rules, in order: ``miles`` (missing, unparseable or not positive), ``accidents`` (missing,
    NaN or negative), ``month``, ``segment``, ``city``, ``product`` (labels that do not parse),
    ``rate`` (at or above the cap).
    """
    r = raw.dropDuplicates(["report_id"]) if dedupe else raw
    typed = r.select(
        "report_id",
        parse_date("Month_Ending").alias("Month_Ending"),
        F.col("Segment"),
        strip_prefix("City", 5).alias("City"),
        strip_prefix("Product", 8).alias("Product"),
        parse_number("Miles").alias("Miles"),
        nan_to_null(F.col("Reported_Accidents").cast("double")).alias("Reported_Accidents"),
    ).withColumn("rate", rate("Reported_Accidents", "Miles", PER_MILLION))
    reason = (F.when(F.col("Miles").isNull() | (F.col("Miles") <= 0), F.lit("miles"))
              .when(F.col("Reported_Accidents").isNull() | (F.col("Reported_Accidents") < 0), F.lit("accidents"))
              .when(F.col("Month_Ending").isNull(), F.lit("month"))
              .when(F.col("Segment").isNull(), F.lit("segment"))
              .when(F.col("City").isNull(), F.lit("city"))
              .when(F.col("Product").isNull(), F.lit("product"))
              .when(F.col("rate") >= F.lit(RATE_CAP), F.lit("rate")))
    return typed.withColumn("reason", reason)


def clean_reports(raw: DataFrame) -> DataFrame:
    """Reports that pass every rule, typed."""
    return parse_accidents(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "accidents_raw")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reports(_raw(spark, data_dir))


def clean_accidents(spark: SparkSession, data_dir: str, write_to: str | None = None) -> DataFrame:
    """Typed, valid accident reports under the rate cap, written to the parquet table ``write_to`` (by default a new one)."""
    df = _clean(spark, data_dir)
    return write_table(df, write_to or fresh_work_dir(spark, "clean-accidents"))


def accident_rows_rejected(spark: SparkSession, data_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Reports that cleaning drops, each with the first rule it breaks; optionally written."""
    df = parse_accidents(_raw(spark, data_dir)).where(F.col("reason").isNotNull()).select("report_id", "reason")
    return write_table(df, quarantine_to or fresh_work_dir(spark, "rejected-accidents"))


def accident_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that pass every rule but the rate cap, for inspection before removal."""
    p = parse_accidents(_raw(spark, data_dir))
    return p.where(F.col("reason") == F.lit("rate")).select("report_id", "Miles", "Reported_Accidents", "rate")


# -- rates by dimension -----------------------------------------------------------------------

def rate_by(clean: DataFrame, *by: str) -> DataFrame:
    """Sums of miles and accidents per group and their ratio per million miles (ratio of sums)."""
    g = clean.groupBy(*by).agg(F.sum("Miles").alias("Miles"), F.sum("Reported_Accidents").alias("Reported_Accidents"))
    return g.withColumn("Accident_Rate", rate("Reported_Accidents", "Miles", PER_MILLION))


def accident_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million miles for each month end."""
    return rate_by(_clean(spark, data_dir), "Month_Ending")


def accident_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million miles for each segment label as stored."""
    return rate_by(_clean(spark, data_dir), "Segment")


def accident_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million miles for each city number."""
    return rate_by(_clean(spark, data_dir), "City")


def accident_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million miles for each product number."""
    return rate_by(_clean(spark, data_dir), "Product")


DIMENSIONS = (("month", "Month_Ending"), ("segment", "Segment"), ("city", "City"), ("product", "Product"))


def accident_rate_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four rate tables in one scan (grouping sets), keyed by (dimension, value as text)."""
    return rate_tables(_clean(spark, data_dir))


def rate_tables(clean: DataFrame) -> DataFrame:
    """Rates of clean reports by each of DIMENSIONS: ``dimension, value, Miles, Reported_Accidents, Accident_Rate``."""
    clean = clean.select(
        F.date_format("Month_Ending", "yyyy-MM-dd").alias("Month_Ending"), "Segment",
        F.col("City").cast("string").alias("City"), F.col("Product").cast("string").alias("Product"),
        "Miles", "Reported_Accidents")
    cols = [c for _, c in DIMENSIONS]
    g = clean.groupingSets([[c] for c in cols], *cols).agg(
        F.sum("Miles").alias("Miles"), F.sum("Reported_Accidents").alias("Reported_Accidents"),
        *[F.grouping(c).alias(f"_g_{c}") for c in cols])
    dim = F.lit(None).cast("string")
    val = F.lit(None).cast("string")
    for name, c in DIMENSIONS:
        dim = F.when(F.col(f"_g_{c}") == 0, F.lit(name)).otherwise(dim)
        val = F.when(F.col(f"_g_{c}") == 0, F.col(c)).otherwise(val)
    return g.select(dim.alias("dimension"), val.alias("value"), "Miles", "Reported_Accidents",
                    rate("Reported_Accidents", "Miles", PER_MILLION).alias("Accident_Rate"))


def accident_rate_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million miles for each city and month with clean reports."""
    return rate_by(_clean(spark, data_dir), "City", "Month_Ending")


def city_accident_ratio_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's accidents, relative to those expected from the common rates of its segments and products.

    Reports are summed per city, segment and product first, so the common rates are taken over at
    most one row per city.
    """
    cells = rate_by(_clean(spark, data_dir), "City", "Segment", "Product")
    pair = Window.partitionBy("Segment", "Product")
    expected = F.col("Miles") * F.sum("Reported_Accidents").over(pair) / F.sum("Miles").over(pair)
    cities = cells.withColumn("_expected", expected).groupBy("City").agg(
        F.sum("Reported_Accidents").alias("Reported_Accidents"), F.sum("_expected").alias("expected_accidents"))
    return cities.withColumn("accident_ratio", F.try_divide("Reported_Accidents", "expected_accidents"))


# -- box statistics ---------------------------------------------------------------------------

def box_stats(df: DataFrame, by: str, value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within ``whis`` IQR of
    the quartiles, and the count of rows beyond the whiskers, per group."""
    df = store(df.select(by, value).where(F.col(value).isNotNull()), "box-values")
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by=[by])
    quart = q.groupBy(by).agg(*[F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(n)
                                for i, n in enumerate(["q1", "median", "q3"])])
    quart = store(quart.withColumn("iqr", F.col("q3") - F.col("q1")), "quartiles")
    lo = F.col("q1") - F.lit(whis) * F.col("iqr")
    hi = F.col("q3") + F.lit(whis) * F.col("iqr")
    rows = df.join(quart, by)
    v = F.col(value)
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )


def accident_rate_box_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of per-report accident rates for each product."""
    return rate_boxes(_clean(spark, data_dir))


def rate_boxes(clean: DataFrame) -> DataFrame:
    """Box statistics of the rates of clean reports, by product."""
    c = clean.withColumn("rate", rate("Reported_Accidents", "Miles", PER_MILLION))
    return box_stats(c, "Product", "rate").select("Product", "n", "q1", "median", "q3", "whisker_low",
                                                  "whisker_high", "outliers")


# -- autoregressive forecasts -----------------------------------------------------------------

def monthly_rates(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rate per month end (and per key): ``(*keys, Month_Ending, rate)``."""
    g = clean.groupBy(*keys, "Month_Ending").agg(F.sum("Miles").alias("_m"), F.sum("Reported_Accidents").alias("_a"))
    return g.select(*keys, "Month_Ending", rate("_a", "_m", PER_MILLION).alias("rate"))


def accident_lag_features(spark: SparkSession, data_dir: str, p: int = AR_ORDER) -> DataFrame:
    """The monthly rate series with its ``p`` previous values on each row."""
    return lag_features(monthly_rates(_clean(spark, data_dir)), [], "Month_Ending", "rate", p)


def accident_ar_forecast(spark: SparkSession, data_dir: str, p: int = AR_ORDER) -> DataFrame:
    """Next month's overall rate from an AR(``p``) least-squares fit of the monthly series."""
    return forecast_next(monthly_rates(_clean(spark, data_dir)), [], "Month_Ending", "rate", p)


def accident_ar_coefficients_by_product(spark: SparkSession, data_dir: str, p: int = AR_ORDER) -> DataFrame:
    """AR(``p``) coefficients of each product's monthly rate series, one row per term."""
    fit = fit_ar(monthly_rates(_clean(spark, data_dir), ["Product"]), ["Product"], "Month_Ending", "rate", p)
    return fit.select("Product", "term", "coefficient")


def accident_forecast_by_product(spark: SparkSession, data_dir: str, p: int = AR_ORDER) -> DataFrame:
    """Next month's rate for each product from its own AR(``p``) fit."""
    return forecast_next(monthly_rates(_clean(spark, data_dir), ["Product"]), ["Product"], "Month_Ending", "rate", p)


def accident_history_with_forecast(spark: SparkSession, data_dir: str, p: int = AR_ORDER) -> DataFrame:
    """The monthly series plus its one-step forecast as the next month (absent if NULL)."""
    series = monthly_rates(_clean(spark, data_dir))
    hist = series.select("Month_Ending", "rate", F.lit(False).alias("is_forecast"))
    fc = forecast_next(series, [], "Month_Ending", "rate", p).where(F.col("predicted_rate").isNotNull())
    return hist.unionByName(fc.select("Month_Ending", F.col("predicted_rate").alias("rate"),
                                      F.lit(True).alias("is_forecast")))


def accident_forecast_backtest(spark: SparkSession, data_dir: str, p: int = AR_ORDER) -> DataFrame:
    """Every past month's rate beside its forecast from the months before it, overall (``all``) and by product."""
    clean = store(_clean(spark, data_dir).select("Month_Ending", "Product", "Miles", "Reported_Accidents"), "clean-accidents")
    by_product = monthly_rates(clean, ["Product"]).withColumn("series", F.col("Product").cast("string")).drop("Product")
    series = monthly_rates(clean).withColumn("series", F.lit("all")).unionByName(by_product)
    past = backtest_ar(series, "series", "Month_Ending", "rate", p)
    return past.withColumnsRenamed({"actual": "actual_rate", "predicted": "predicted_rate", "previous": "previous_rate"})


def accident_rate_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of at least a year over which each product's monthly rate kept to one level."""
    found = level_changes(monthly_rates(_clean(spark, data_dir), ["Product"]), "Product", "Month_Ending", "rate")
    return found.withColumnsRenamed({"first": "first_month", "last": "last_month", "periods": "months"})


# -- quantiles of any period ------------------------------------------------------------------

def monthly_rate_sketches(clean: DataFrame) -> DataFrame:
    """A quantile sketch of the reports' rates for each product and month: ``Product, Month_Ending, n, sketch``."""
    value = rate("Reported_Accidents", "Miles", PER_MILLION)
    return clean.groupBy("Product", "Month_Ending").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def rate_boxes_of_periods(sketches: DataFrame) -> DataFrame:
    """Number of reports, quartiles and 95% quantile of each product's rates from any month to any later one.

    Reads the table of ``monthly_rate_sketches``, never the reports. From each first month on, the next
    month's sketch is merged into the one so far, so a period costs one merge however long it is.
    """
    month = F.struct("Month_Ending", "n", "sketch")
    later = sketches.groupBy("Product").agg(F.array_sort(F.collect_list(month)).alias("months"))
    later = later.select("Product", F.posexplode("months").alias("at", "first"), "months")
    rest = F.slice("months", F.col("at") + 2, F.size("months"))

    def merged(so_far: Column, month: Column) -> Column:
        last = F.element_at(so_far, -1)
        return F.array_append(so_far, F.struct(month["Month_Ending"].alias("Month_Ending"), (last["n"] + month["n"]).alias("n"),
                                               F.kll_sketch_merge_double(last["sketch"], month["sketch"]).alias("sketch")))

    periods = later.select("Product", F.col("first.Month_Ending").alias("first_month"), F.explode(F.aggregate(rest, F.array("first"), merged)).alias("p"))
    quantile = F.kll_sketch_get_quantile_double("p.sketch", F.array(*map(F.lit, (0.25, 0.5, 0.75, 0.95))))
    periods = periods.select("Product", "first_month", F.col("p.Month_Ending").alias("last_month"), F.col("p.n").alias("n"), quantile.alias("q"))
    return periods.select("Product", "first_month", "last_month", "n", *(F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3", "p95"))))


def accident_rate_box_any_period(spark: SparkSession, data_dir: str, sketches_to: str | None = None) -> DataFrame:
    """Quartiles and upper tail of each product's rates for every span of months.

    The monthly sketches are written to the parquet table ``sketches_to``, by default a new one, which
    ``rate_boxes_of_periods`` can read again for later questions.
    """
    sketches = monthly_rate_sketches(_clean(spark, data_dir))
    return rate_boxes_of_periods(write_table(sketches, sketches_to or fresh_work_dir(spark, "rate-sketches")))


# -- report from a delivered file -------------------------------------------------------------

def accident_report(spark: SparkSession, csv_path: str, write_to: str | None = None) -> DataFrame:
    """All rate tables and next month's forecast from a CSV extract with a header.

    Returns the rows of ``rate_tables`` and one of dimension ``forecast``, unless the series is too
    short for one. Clean reports, rejected ones with the first rule they break, and box statistics
    by product are written to the parquet tables ``clean``, ``rejected`` and ``boxes`` in the folder
    ``write_to``, by default a new one. Columns may come in any order; an empty field is missing.
    """
    write_to = write_to or fresh_work_dir(spark, "accident-report")
    text = read_csv_text(spark, csv_path)
    raw = text.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in ACCIDENTS_RAW_SCHEMA])
    parsed = store(parse_accidents(raw), "parsed-accidents")
    write_table(parsed.where(F.col("reason").isNotNull()).select("report_id", "reason"), f"{write_to}/rejected")
    clean = write_table(parsed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS), f"{write_to}/clean")
    write_table(rate_boxes(clean), f"{write_to}/boxes")
    forecast = forecast_next(monthly_rates(clean), [], "Month_Ending", "rate", AR_ORDER).where(F.col("predicted_rate").isNotNull())
    nothing = F.lit(None).cast("double")
    return rate_tables(clean).unionByName(forecast.select(
        F.lit("forecast").alias("dimension"), F.date_format("Month_Ending", "yyyy-MM-dd").alias("value"), nothing.alias("Miles"),
        nothing.alias("Reported_Accidents"), F.col("predicted_rate").alias("Accident_Rate")))


# -- ridge model ------------------------------------------------------------------------------

def encoded_reports(clean: DataFrame):
    """Clean reports with ``label`` (row rate) and one-hot ``features`` of segment code, city and
    product; the levels are fitted on all of ``clean``."""
    levels = fit_one_hot(clean, [("segment", strip_prefix("Segment", 8, as_int=False)),
                                 ("city", F.col("City")), ("product", F.col("Product"))])
    enc = clean.select("report_id", rate("Reported_Accidents", "Miles", PER_MILLION).alias("label"),
                       one_hot(levels).alias("features"))
    return enc, levels


def accident_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encoding of segment, city and product for every clean report."""
    enc, _ = encoded_reports(_clean(spark, data_dir))
    return enc.select("report_id", "features")


def accident_train_test_split(spark: SparkSession, data_dir: str, seed: int,
                              fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Seeded split of clean reports: exactly ``floor(n * fraction)`` rows in training."""
    c = _clean(spark, data_dir).select("report_id")
    return train_test_split(c, "report_id", seed, fraction).select("report_id", "in_training")


def accident_ridge_coefficients(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge regression of per-report rate on the one-hot features over all clean reports."""
    enc, levels = encoded_reports(_clean(spark, data_dir))
    fit = fit_ridge(enc, "features", "label", alpha)
    rows = [("intercept", fit.intercept)] + list(zip(levels.terms, fit.weights))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _split_encoded(spark: SparkSession, data_dir: str, seed: int, fraction: float):
    enc, levels = encoded_reports(_clean(spark, data_dir))
    split = train_test_split(enc, "report_id", seed, fraction)
    # Several fits read the split; materialise it once in the shared checkpoint folder.
    checkpoint_root(spark)
    return split.checkpoint(eager=True), levels


def accident_rate_model(spark: SparkSession, data_dir: str, seed: int, alpha: float = RIDGE_ALPHA,
                        fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Held-out predictions from a ridge model fitted on a seeded ``fraction`` of clean reports."""
    split, _ = _split_encoded(spark, data_dir, seed, fraction)
    fit = fit_ridge(split.where("in_training"), "features", "label", alpha)
    test = predict(fit, split.where(~F.col("in_training")), "features")
    return test.select("report_id", F.col("label").alias("actual"), "predicted")


def accident_model_r2(spark: SparkSession, data_dir: str, seed: int, alpha: float = RIDGE_ALPHA,
                      fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Training and test sizes and the R squared of the rate model on its test rows."""
    split, _ = _split_encoded(spark, data_dir, seed, fraction)
    fit = fit_ridge(split.where("in_training"), "features", "label", alpha)
    test = predict(fit, split.where(~F.col("in_training")), "features")
    score = r2_frame(test, "label", "predicted").select(F.col("n").alias("n_test"), "r2")
    n_train = split.agg(F.count_if("in_training").alias("n_train"))
    # Both are single-row aggregates; the score is read through one scalar subquery.
    s = score.select(F.struct("n_test", "r2").alias("_s")).scalar()
    return n_train.select("n_train", s["n_test"].alias("n_test"), s["r2"].alias("r2"))


def accident_ridge_cv(spark: SparkSession, data_dir: str, seed: int,
                      alphas: Sequence[float] = (0.01, 0.1, 1.0, 10.0), folds: int = 3,
                      fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Choose the ridge penalty by ``folds``-fold cross-validated R squared on the training rows,
    then refit on all training rows and score on the test rows.

    One row per candidate: ``alpha, mean_cv_r2, selected, test_r2`` (``test_r2`` for the chosen
    penalty only). Folds come from a seeded hash of the report id. All fits and scores are worked out
    from one table of cross-products for each fold, so the reports are read once.
    """
    enc, _ = encoded_reports(_clean(spark, data_dir))
    split = assign_folds(train_test_split(enc, "report_id", seed, fraction), "report_id", seed, folds)
    sums = cross_products(split.withColumn("part", F.when(F.col("in_training"), F.col("fold")).otherwise(-1)), "part", "features", "label")
    test, train = sums.pop(-1, None), sum(sums.values())
    scores = []
    for a in alphas:
        valid = [s for own in sums.values() if (s := r2_of(own, solve_ridge(train - own, a))) is not None] if len(sums) > 1 else []
        scores.append((float(a), sum(valid) / len(valid) if valid else None))
    best = max((s for s in scores if s[1] is not None), key=lambda s: s[1], default=(float(alphas[0]), None))[0]
    test_r2 = r2_of(test, solve_ridge(train, best)) if test is not None and len(sums) else None
    rows = [(a, m, a == best, test_r2 if a == best else None) for a, m in scores]
    return spark.createDataFrame(rows, "alpha double, mean_cv_r2 double, selected boolean, test_r2 double")




# -- reference SQL (DuckDB dialect) -----------------------------------------------------------
# NaN is also recognised through its text form: DuckDB's isnan misses some stored NaN values.

_PARSED = """
WITH r AS (SELECT DISTINCT * FROM accidents_raw),
p0 AS (
  SELECT report_id,
         CAST(COALESCE(try_strptime(trim(Month_Ending), '%Y-%m-%d'), try_strptime(trim(Month_Ending), '%m/%d/%Y'),
                       try_strptime(trim(Month_Ending), '%Y-%m-%d %H:%M:%S')) AS DATE) AS Month_Ending,
         Segment,
         TRY_CAST(trim(substr(City, 6)) AS INTEGER) AS City,
         TRY_CAST(trim(substr(Product, 9)) AS INTEGER) AS Product,
         TRY_CAST(replace(Miles, ',', '') AS DOUBLE) AS m0,
         Reported_Accidents AS a0
  FROM r),
p AS (
  SELECT report_id, Month_Ending, Segment, City, Product,
         CASE WHEN (isnan(m0) OR lower(CAST(m0 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE m0 END AS Miles,
         CASE WHEN (isnan(a0) OR lower(CAST(a0 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE a0 END AS Reported_Accidents
  FROM p0),
q AS (
  SELECT *, Reported_Accidents / Miles * 1000000 AS rate,
         CASE WHEN Miles IS NULL OR Miles <= 0 THEN 'miles'
              WHEN Reported_Accidents IS NULL OR Reported_Accidents < 0 THEN 'accidents'
              WHEN Month_Ending IS NULL THEN 'month'
              WHEN Segment IS NULL THEN 'segment'
              WHEN City IS NULL THEN 'city'
              WHEN Product IS NULL THEN 'product'
              WHEN Reported_Accidents / Miles * 1000000 >= 2000 THEN 'rate' END AS reason
  FROM p),
clean AS (SELECT report_id, Month_Ending, Segment, City, Product, Miles, Reported_Accidents FROM q WHERE reason IS NULL)
"""

CLEAN_ACCIDENTS_SQL = _PARSED + "SELECT * FROM clean"

ACCIDENT_ROWS_REJECTED_SQL = _PARSED + "SELECT report_id, reason FROM q WHERE reason IS NOT NULL"

ACCIDENT_RATE_OUTLIERS_SQL = _PARSED + "SELECT report_id, Miles, Reported_Accidents, rate FROM q WHERE reason = 'rate'"


def _rate_sql(col: str) -> str:
    return _PARSED + f"""
SELECT {col}, sum(Miles) AS Miles, sum(Reported_Accidents) AS Reported_Accidents,
       sum(Reported_Accidents) / sum(Miles) * 1000000 AS Accident_Rate
FROM clean GROUP BY {col}"""


ACCIDENT_RATE_BY_CITY_MONTH_SQL = _rate_sql("City, Month_Ending")
CITY_ACCIDENT_RATIO_ADJUSTED_SQL = _PARSED + """,
common AS (SELECT Segment, Product, sum(Reported_Accidents) / sum(Miles) AS r FROM clean GROUP BY ALL)
SELECT City, sum(Reported_Accidents) AS Reported_Accidents, sum(Miles * r) AS expected_accidents,
       sum(Reported_Accidents) / nullif(sum(Miles * r), 0) AS accident_ratio
FROM clean JOIN common USING (Segment, Product) GROUP BY City"""
ACCIDENT_RATE_BY_MONTH_SQL = _rate_sql("Month_Ending")
ACCIDENT_RATE_BY_SEGMENT_SQL = _rate_sql("Segment")
ACCIDENT_RATE_BY_CITY_SQL = _rate_sql("City")
ACCIDENT_RATE_BY_PRODUCT_SQL = _rate_sql("Product")

ACCIDENT_RATE_ALL_DIMENSIONS_SQL = _PARSED + """
SELECT 'month' AS dimension, strftime(Month_Ending, '%Y-%m-%d') AS value, sum(Miles) AS Miles,
       sum(Reported_Accidents) AS Reported_Accidents, sum(Reported_Accidents) / sum(Miles) * 1000000 AS Accident_Rate
FROM clean GROUP BY Month_Ending
UNION ALL
SELECT 'segment', Segment, sum(Miles), sum(Reported_Accidents), sum(Reported_Accidents) / sum(Miles) * 1000000
FROM clean GROUP BY Segment
UNION ALL
SELECT 'city', CAST(City AS VARCHAR), sum(Miles), sum(Reported_Accidents), sum(Reported_Accidents) / sum(Miles) * 1000000
FROM clean GROUP BY City
UNION ALL
SELECT 'product', CAST(Product AS VARCHAR), sum(Miles), sum(Reported_Accidents),
       sum(Reported_Accidents) / sum(Miles) * 1000000
FROM clean GROUP BY Product
"""

ACCIDENT_RATE_BOX_BY_PRODUCT_SQL = _PARSED + """
, rated AS (SELECT Product, Reported_Accidents / Miles * 1000000 AS rate FROM clean),
qs AS (SELECT Product, quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS median,
              quantile_cont(rate, 0.75) AS q3, count(*) AS n FROM rated GROUP BY Product),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qs)
SELECT f.Product, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(r.rate) FILTER (WHERE r.rate >= f.lo) AS whisker_low,
       max(r.rate) FILTER (WHERE r.rate <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE r.rate < f.lo OR r.rate > f.hi) AS BIGINT) AS outliers
FROM f JOIN rated r ON r.Product = f.Product
GROUP BY f.Product, f.n, f.q1, f.median, f.q3
"""

ACCIDENT_LAG_FEATURES_SQL = _PARSED + """
, m AS (SELECT Month_Ending, sum(Reported_Accidents) / sum(Miles) * 1000000 AS rate FROM clean GROUP BY Month_Ending)
SELECT Month_Ending, rate,
       lag(rate, 1) OVER w AS lag_1, lag(rate, 2) OVER w AS lag_2, lag(rate, 3) OVER w AS lag_3,
       lag(rate, 4) OVER w AS lag_4, lag(rate, 5) OVER w AS lag_5, lag(rate, 6) OVER w AS lag_6
FROM m WINDOW w AS (ORDER BY Month_Ending)
"""
