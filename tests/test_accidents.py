import numpy as np
import pytest

from tests.conftest import duck_for, scale_dir
from tests.helpers import assert_same_rows
from wayfarer.plans import accidents as A
from wayfarer.sources import CSV_OPTIONS, load_table

CASES = [
    (A.clean_accidents, A.CLEAN_ACCIDENTS_SQL),
    (A.accident_rows_rejected, A.ACCIDENT_ROWS_REJECTED_SQL),
    (A.accident_rate_outliers, A.ACCIDENT_RATE_OUTLIERS_SQL),
    (A.accident_rate_by_month, A.ACCIDENT_RATE_BY_MONTH_SQL),
    (A.accident_rate_by_segment, A.ACCIDENT_RATE_BY_SEGMENT_SQL),
    (A.accident_rate_by_city, A.ACCIDENT_RATE_BY_CITY_SQL),
    (A.accident_rate_by_product, A.ACCIDENT_RATE_BY_PRODUCT_SQL),
    (A.accident_rate_by_city_month, A.ACCIDENT_RATE_BY_CITY_MONTH_SQL),
    (A.city_accident_ratio_adjusted, A.CITY_ACCIDENT_RATIO_ADJUSTED_SQL),
    (A.accident_rate_all_dimensions, A.ACCIDENT_RATE_ALL_DIMENSIONS_SQL),
    (A.accident_rate_box_by_product, A.ACCIDENT_RATE_BOX_BY_PRODUCT_SQL),
    (A.accident_lag_features, A.ACCIDENT_LAG_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_accident_jobs_match_sql(spark, scale, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d).execute(sql).df())


def _ar_numpy(r, p=6):
    t = len(r)
    x = np.column_stack([np.ones(t - p)] + [r[p - k:t - k] for k in range(1, p + 1)])
    coef = np.linalg.lstsq(x, r[p:], rcond=None)[0]
    return coef, coef[0] + sum(coef[k] * r[t - k] for k in range(1, p + 1))


def test_ar_forecast_matches_numpy(spark):
    d = scale_dir("sf0.01")
    series = A.accident_rate_by_month(spark, d).orderBy("Month_Ending").toPandas()
    _, expected = _ar_numpy(series["Accident_Rate"].to_numpy())
    got = A.accident_ar_forecast(spark, d).collect()
    assert len(got) == 1
    assert str(got[0]["Month_Ending"]) == "2017-01-31"
    assert got[0]["predicted_rate"] == pytest.approx(expected, rel=1e-9)
    hist = A.accident_history_with_forecast(spark, d).toPandas()
    assert len(hist) == len(series) + 1 and hist["is_forecast"].sum() == 1


def test_ar_by_product_matches_numpy(spark):
    d = scale_dir("odd")
    clean = A.clean_accidents(spark, d).toPandas()
    coefs = A.accident_ar_coefficients_by_product(spark, d).toPandas()
    fc = A.accident_forecast_by_product(spark, d).toPandas().set_index("Product")
    for prod, g in clean.groupby("Product"):
        m = g.groupby("Month_Ending")[["Miles", "Reported_Accidents"]].sum().sort_index()
        r = (m["Reported_Accidents"] / m["Miles"] * 1e6).to_numpy()
        got = coefs[coefs["Product"] == prod].set_index("term")["coefficient"]
        if len(r) <= 6:
            assert got.isna().all() and np.isnan(fc.loc[prod, "predicted_rate"])
            continue
        coef, pred = _ar_numpy(r)
        assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
        assert fc.loc[prod, "predicted_rate"] == pytest.approx(pred, rel=1e-6, abs=1e-9)


def _ridge_numpy(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ w, w


def test_ridge_coefficients_match_closed_form(spark):
    d = scale_dir("sf0.01")
    feats = A.accident_one_hot_features(spark, d).toPandas().sort_values("report_id")
    clean = A.clean_accidents(spark, d).toPandas().sort_values("report_id")
    x = np.array(feats["features"].tolist())
    y = (clean["Reported_Accidents"] / clean["Miles"] * 1e6).to_numpy()
    # each report has exactly one level per block
    assert (x.sum(axis=1) == 3).all()
    b, w = _ridge_numpy(x, y, 0.1)
    got = A.accident_ridge_coefficients(spark, d).toPandas().set_index("term")["coefficient"]
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    np.testing.assert_allclose(got.iloc[1:].to_numpy(), w, rtol=1e-5, atol=1e-7)
    assert list(got.index[1:5]) == ["segment=Alpha", "segment=Bravo", "segment=Civic", "segment=Delta"]


def test_split_is_exact_and_stable(spark):
    d = scale_dir("sf0.01")
    a = A.accident_train_test_split(spark, d, seed=7).toPandas().set_index("report_id").sort_index()
    n = len(a)
    assert a["in_training"].sum() == int(n * 0.85)
    b = A.accident_train_test_split(spark, d, seed=7).toPandas().set_index("report_id").sort_index()
    assert (a["in_training"] == b["in_training"]).all()
    c = A.accident_train_test_split(spark, d, seed=8).toPandas().set_index("report_id").sort_index()
    assert not (a["in_training"] == c["in_training"]).all()


def test_model_and_r2_agree(spark):
    d = scale_dir("sf0.01")
    pred = A.accident_rate_model(spark, d, seed=11).toPandas()
    r2 = A.accident_model_r2(spark, d, seed=11).first()
    split = A.accident_train_test_split(spark, d, seed=11).toPandas()
    assert r2["n_test"] == len(pred) == (~split["in_training"]).sum()
    assert r2["n_train"] == split["in_training"].sum()
    a, p = pred["actual"].to_numpy(), pred["predicted"].to_numpy()
    expected = 1 - ((a - p) ** 2).sum() / ((a - a.mean()) ** 2).sum()
    assert r2["r2"] == pytest.approx(expected, rel=1e-9)


def test_report_from_csv_equals_tables(spark, tmp_path):
    """The report of an extract, its columns reordered, is that of the table it was made from."""
    d = scale_dir("odd")
    raw = load_table(spark, d, "accidents_raw")
    raw.select(*reversed(raw.columns)).write.options(**CSV_OPTIONS).csv(str(tmp_path / "extract"))
    report = A.accident_report(spark, str(tmp_path / "extract"), str(tmp_path / "out"))
    assert_same_rows(report.where("dimension != 'forecast'"), A.accident_rate_all_dimensions(spark, d).toPandas())
    expected = [r["predicted_rate"] for r in A.accident_ar_forecast(spark, d).collect() if r["predicted_rate"] is not None]
    assert [r["Accident_Rate"] for r in report.where("dimension = 'forecast'").collect()] == pytest.approx(expected)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/rejected")), A.accident_rows_rejected(spark, d).toPandas())
    assert spark.read.parquet(str(tmp_path / "out/boxes")).count() == A.accident_rate_by_product(spark, d).count()
