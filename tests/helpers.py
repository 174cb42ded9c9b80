import datetime as dt
import math

import pandas as pd


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 9):
    return [tuple(_norm(v, digits) for v in rec) for rec in pdf.itertuples(index=False)]


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 9, rel: float | None = None):
    """Compare a Spark result with a DuckDB result as multisets of rounded rows."""
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_pdf.columns), (list(s.columns), list(duck_pdf.columns))
    rel = 1e-9 if rel is None else rel
    # rows are paired after sorting on a coarse rounding, then floats compared with a tolerance
    a, b = rows_of(s, 6), rows_of(duck_pdf, 6)
    assert len(a) == len(b), (len(a), len(b))
    order_a = sorted(range(len(a)), key=lambda i: tuple((x is None, str(x)) for x in a[i]))
    order_b = sorted(range(len(b)), key=lambda i: tuple((x is None, str(x)) for x in b[i]))
    bad = []
    for i, j in zip(order_a, order_b):
        x, y = _exact(s.iloc[i]), _exact(duck_pdf.iloc[j])
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > rel * max(1.0, abs(v)):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    assert not bad, bad[:5]


def _exact(row):
    return tuple(_norm(v, 17) for v in row)
