"""Autoregressive fits and one-step forecasts of period series.

Spark builds the series (aggregation) and the lag rows (a window per series key); each
series' least-squares system - one row per period, ``p + 1`` columns - is solved with NumPy
in a grouped pandas function. A series has one row per period, so the Python side sees
bounded input however large the underlying tables are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lag_features(series: DataFrame, keys: Sequence[str], period: str, value: str, p: int = 6) -> DataFrame:
    """Each period with the ``p`` previous values of its series, by position (gaps are not filled)."""
    w = Window.partitionBy(*keys).orderBy(period) if keys else Window.orderBy(period)
    return series.select(*keys, period, value, *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in range(1, p + 1)])


def ar_terms(p: int) -> list[str]:
    return ["intercept"] + [f"lag_{k}" for k in range(1, p + 1)]


def fit_ar(series: DataFrame, keys: Sequence[str], period: str, value: str, p: int = 6) -> DataFrame:
    """AR(p) coefficients per series: rows ``(*keys, term, coefficient, forecast)``.

    Least squares on an intercept and exactly ``p`` lags; when several minimisers exist, the
    least-norm one. ``term`` is ``intercept`` or ``lag_k``; ``forecast`` is the one-step
    prediction ``c + sum a_k r_(T+1-k)``. With ``p`` periods or fewer every coefficient and the
    forecast are NULL.
    """
    keys = list(keys) if keys else ["_series"]
    src = series.select(*[k for k in keys if k != "_series"], period, value)
    if keys == ["_series"]:
        src = src.withColumn("_series", F.lit(0))
    key_fields = [f for f in src.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("forecast", T.DoubleType()),
    ])
    terms = ar_terms(p)
    columns = [f.name for f in out_schema.fields]

    # Self-contained (NumPy and pandas only), so executors need nothing but those installed.
    def solve(pdf):
        import numpy
        import pandas
        pdf = pdf.sort_values(period)
        r = pdf[value].to_numpy(dtype="float64")
        t = len(r)
        if t <= p:
            coefs, fc = [None] * (p + 1), None
        else:
            x = numpy.column_stack([numpy.ones(t - p)] + [r[p - k:t - k] for k in range(1, p + 1)])
            coef = numpy.linalg.lstsq(x, r[p:], rcond=None)[0]
            coefs = [float(c) for c in coef]
            fc = float(coef[0] + sum(coef[k] * r[t - k] for k in range(1, p + 1)))
        out = {k: [pdf[k].iloc[0]] * (p + 1) for k in keys}
        out.update({"term": terms, "coefficient": coefs, "forecast": [fc] * (p + 1)})
        return pandas.DataFrame(out, columns=columns)

    res = src.groupBy(*keys).applyInPandas(solve, out_schema)
    return res.drop("_series") if keys == ["_series"] else res


def forecast_next(series: DataFrame, keys: Sequence[str], period: str, value: str, p: int = 6) -> DataFrame:
    """One-step forecast per series at the month end after its last period:
    ``(*keys, <period>, predicted_rate)``; the forecast is NULL with ``p`` periods or fewer."""
    keys = list(keys)
    fit = fit_ar(series, keys, period, value, p).where(F.col("term") == F.lit("intercept")).select(
        *keys, F.col("forecast").alias("predicted_rate"))
    nxt = series.groupBy(*keys).agg(F.last_day(F.add_months(F.max(period), 1)).alias(period))
    if not keys:
        # One series: both sides are single rows; the forecast is a scalar subquery.
        return nxt.select(period, fit.select("predicted_rate").scalar().alias("predicted_rate"))
    return nxt.join(fit, keys, "left").select(*keys, period, "predicted_rate")


def backtest_ar(series: DataFrame, key: str, period: str, value: str, p: int = 6) -> DataFrame:
    """What :func:`fit_ar` would have forecast for every past period from those before it.

    Rows ``key, period, actual, predicted, previous`` for each period with more than ``p`` earlier ones
    in its series; ``previous`` is the value just before, the forecast to beat. Lags are counted by
    position. Each fit sees only the rows of lags that ended before its period, so later periods
    change nothing; the least-norm minimiser is taken if there are several.
    """
    def past(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        r = pdf[value].to_numpy(np.float64)
        lags = np.column_stack([np.ones(max(0, len(r) - p)), *(r[p - k:len(r) - k] for k in range(1, p + 1))]) if len(r) > p else np.zeros((0, p + 1))
        predicted = [lags[t - p] @ np.linalg.lstsq(lags[:t - p], r[p:t], rcond=None)[0] for t in range(p + 1, len(r))]
        rest = pdf.iloc[p + 1:]
        return pd.DataFrame({key: rest[key], period: rest[period], "actual": r[p + 1:], "predicted": predicted, "previous": r[p:-1][:len(rest)]})

    types = {f.name: f.dataType.simpleString() for f in series.schema.fields}
    return series.select(key, period, value).groupBy(key).applyInPandas(
        past, f"{key} {types[key]}, {period} {types[period]}, actual double, predicted double, previous double")
