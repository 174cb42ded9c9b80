import datetime as dt

import pytest

from wayfarer.operators.history import BOUNDED, HIST_FLAGS, HIST_N, running_shares

ROWS = [("a" if i % 3 else "b", f"{i:02}", dt.datetime(2016, 1, 1 + i // 8, i % 4), int(i % 5 < 2)) for i in range(60)]


@pytest.mark.parametrize("end", ["first", "last"])
@pytest.mark.parametrize("busy", [5, 30, 1000])
def test_shares_are_the_same_however_busy_a_key_is(spark, end, busy):
    """Two keys with ties and copies: both cut by day, one of them, none."""
    df = spark.createDataFrame(ROWS + ROWS[::7], "k string, id string, at timestamp_ntz, flag int")
    got = {r["id"]: (r[HIST_N], r[HIST_FLAGS], r[BOUNDED]) for r in running_shares(df, "k", "at", "id", "flag", n=6, end=end, busy=busy).collect()}
    assert len(got) == len(ROWS)
    for k, i, at, _ in ROWS:
        past = [f for _, _, f in sorted((t, j, f) for key, j, t, f in ROWS if key == k and t <= at)]
        part = past[:6] if end == "first" else past[-6:]
        assert got[i] == pytest.approx((len(past), sum(past), sum(part) / len(part)))


@pytest.mark.parametrize("end", ["first", "last"])
def test_rows_of_usual_keys_meet_in_no_join(spark, end):
    """The part for all but busy keys has windows by key only, and joins nothing but the short list of busy keys."""
    df = spark.createDataFrame(ROWS, "k string, id string, at timestamp_ntz, flag int")
    plan = running_shares(df, "k", "at", "id", "flag", end=end)._jdf.queryExecution().sparkPlan().children().head().toString()
    assert plan.count("Window [") == 3 and plan.count("Join") == plan.count("BroadcastHashJoin") == 1
