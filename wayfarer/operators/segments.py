"""Where a series settled at a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def best_division(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the stretches of the cheapest division of a series end.

    A stretch costs the squared distances of its values from their mean, plus ``penalty``, and has at
    least ``shortest`` values; a series too short for two is one. On equal cost the fewest
    stretches win, then the earliest changes. Each stretch's cost comes from running sums, and the best
    division up to each place from the best ones before it.
    """
    n = len(values)
    if n < 2 * shortest:
        return [n]
    centred = values - values.mean()
    total, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred * centred))
    equal = 1e-9 * (squares[-1] + penalty)
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * n
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if (before := best[start]) is None:
                continue
            spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
            option = (before[0] + max(0.0, spread) + penalty, before[1] + 1, [*before[2], end])
            now = best[end]
            if now is None or option[0] < now[0] - equal or (option[0] <= now[0] + equal and option[1:] < now[1:]):
                best[end] = option
    return best[n][2]


def level_changes(series: DataFrame, key: str, period: str, value: str, shortest: int = 12) -> DataFrame:
    """Stretches of each series between lasting changes: ``key, first, last, periods, level``.

    A new stretch must pay for itself: it costs twice the variance of the noise, judged by the steps
    from one value to the next, times the logarithm of the series' length. A series has one row for each
    period, so one fits into a task however many reports it sums up.
    """
    def divide(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        r = pdf[value].to_numpy(np.float64)
        noise = np.square(np.diff(r)).sum() / (2 * max(1, len(r) - 1))
        ends = best_division(r, shortest, 2 * noise * np.log(len(r)))
        starts = [0, *ends[:-1]]
        dates = pdf[period].tolist()
        return pd.DataFrame({key: pdf[key].iloc[0], "first": [dates[a] for a in starts], "last": [dates[z - 1] for z in ends],
                             "periods": [z - a for a, z in zip(starts, ends, strict=True)], "level": [r[a:z].mean() for a, z in zip(starts, ends, strict=True)]})

    types = {f.name: f.dataType.simpleString() for f in series.schema.fields}
    return series.select(key, period, value).groupBy(key).applyInPandas(
        divide, f"{key} {types[key]}, first {types[period]}, last {types[period]}, periods int, level double")
