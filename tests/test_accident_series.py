import datetime as dt
import itertools
import math

import numpy as np
import pytest

from tests.conftest import scale_dir
from wayfarer.operators.forecast import backtest_ar
from wayfarer.operators.segments import best_division
from wayfarer.operators.split import assign_folds, train_test_split
from wayfarer.plans import accidents as A


def plain_forecast(r, p=6):
    """Fit the rows one by one from a copy of the series that ends before the month in question."""
    rows = [[1.0, *(r[s - k] for k in range(1, p + 1))] for s in range(p, len(r))]
    return np.array([1.0, *(r[len(r) - k] for k in range(1, p + 1))]) @ np.linalg.lstsq(np.array(rows), np.array(r[p:]), rcond=None)[0]


def test_backtest_sees_no_later_month(spark):
    d = scale_dir("sf0.01")
    got = {(r.series, r.Month_Ending): r for r in A.accident_forecast_backtest(spark, d).collect()}
    clean = A._clean(spark, d)
    series = {"all": A.monthly_rates(clean).collect()}
    for r in A.monthly_rates(clean, ["Product"]).collect():
        series.setdefault(str(r.Product), []).append(r)
    expected = 0
    for name, rows in series.items():
        rows.sort(key=lambda r: r.Month_Ending)
        rates = [r.rate for r in rows]
        for t in range(7, len(rows)):
            row, expected = got[name, rows[t].Month_Ending], expected + 1
            assert (row.actual_rate, row.previous_rate) == (pytest.approx(rates[t]), pytest.approx(rates[t - 1]))
            assert row.predicted_rate == pytest.approx(plain_forecast(rates[:t]), rel=1e-6, abs=1e-6)
    assert len(got) == expected > 1000


def test_backtest_of_short_series(spark):
    rows = [(k, dt.date(2020, 1 + m, 1), float(m)) for k, n in (("seven", 7), ("eight", 8), ("one", 1)) for m in range(n)]
    got = backtest_ar(spark.createDataFrame(rows, "s string, d date, v double"), "s", "d", "v").collect()
    assert [(r.s, r.d.month, r.actual, r.previous) for r in got] == [("eight", 8, 7.0, 6.0)]


def test_division_equals_trying_all():
    r = np.random.default_rng(2)
    for _ in range(150):
        n, shortest = int(r.integers(1, 14)), int(r.integers(1, 4))
        values = r.integers(0, 4, n).astype(float) + 3 * (np.arange(n) > r.integers(0, n + 1))
        penalty = float(r.choice([0.0, 0.5, 2.0, 5.0]))
        options = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                ends = [*cuts, n]
                parts = [values[a:z] for a, z in zip([0, *ends], ends)]
                if min(map(len, parts)) >= shortest or k == 0:
                    options.append((round(sum(((x - x.mean()) ** 2).sum() + penalty for x in parts), 6), len(ends), ends))
        if n < 2 * shortest:
            options = [o for o in options if o[1] == 1]
        assert best_division(values, shortest, penalty) == min(options)[2]


def test_stretches_cover_each_series(spark):
    rows = A.accident_rate_level_changes(spark, scale_dir("sf0.01")).collect()
    months = {r.Product: r.n for r in A.monthly_rates(A._clean(spark, scale_dir("sf0.01")), ["Product"]).groupBy("Product").count().withColumnRenamed("count", "n").collect()}
    for product, n in months.items():
        own = sorted((r for r in rows if r.Product == product), key=lambda r: r.first_month)
        assert sum(r.months for r in own) == n and (len(own) == 1 or min(r.months for r in own) >= 12)
        assert all(a.last_month < b.first_month for a, b in itertools.pairwise(own))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_of_any_period(spark, scale):
    clean = A._clean(spark, scale_dir(scale)).toPandas()
    clean["rate"] = clean["Reported_Accidents"] / clean["Miles"] * 1e6
    got = A.accident_rate_box_any_period(spark, scale_dir(scale)).collect()
    months = clean.groupby("Product")["Month_Ending"].nunique()
    assert len(got) == (months * (months + 1) // 2).sum()
    for r in got[::97]:
        rates = np.sort(clean[(clean["Product"] == r.Product) & (clean["Month_Ending"] >= r.first_month) & (clean["Month_Ending"] <= r.last_month)]["rate"])
        assert r.n == len(rates)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3), (0.95, r.p95)):
            assert (rates < v).sum() <= (p + 0.01) * r.n + 1 and (rates <= v).sum() >= (p - 0.01) * r.n - 1
            assert rates[0] <= v <= rates[-1]
        assert r.q1 <= r.median <= r.q3 <= r.p95


def _ridge(x, y, alpha):
    mean, middle = x.mean(axis=0), y.mean()
    w = np.linalg.solve((x - mean).T @ (x - mean) + alpha * np.eye(x.shape[1]), (x - mean).T @ (y - middle))
    return lambda new: middle + (new - mean) @ w


def _r2(y, predicted):
    return 1 - ((y - predicted) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_ridge_cross_validation_equals_separate_fits(spark):
    d, alphas = scale_dir("sf0.01"), (0.1, 10.0, 1000.0)
    encoded, _ = A.encoded_reports(A._clean(spark, d))
    rows = assign_folds(train_test_split(encoded, "report_id", 5), "report_id", 5, 3).toPandas()
    x, y, fold, train = np.stack(rows["features"]), rows["label"].to_numpy(), rows["fold"].to_numpy(), rows["in_training"].to_numpy()
    want = {a: np.mean([_r2(y[train & (fold == f)], _ridge(x[train & (fold != f)], y[train & (fold != f)], a)(x[train & (fold == f)])) for f in range(3)]) for a in alphas}
    best = max(want, key=want.get)
    for r in A.accident_ridge_cv(spark, d, seed=5, alphas=alphas).collect():
        assert r.mean_cv_r2 == pytest.approx(want[r.alpha], abs=1e-9) and r.selected == (r.alpha == best)
        assert (r.test_r2 is None) == (r.alpha != best)
        assert r.test_r2 is None or math.isclose(r.test_r2, _r2(y[~train], _ridge(x[train], y[train], best)(x[~train])), abs_tol=1e-9)
