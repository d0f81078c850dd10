"""Dates on which the daily calls of a reason moved to a new lasting level."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import date_lit

#: Observed dates that a level lasts at least.
STRETCH = 14


def best_cuts(series: list[int], stretch: int = STRETCH) -> list[int]:
    """Where to cut a series into stretches of a steady level.

    The cuts minimise the squared distances of all values from the mean of their stretch, plus
    twice the series' variance times the logarithm of its length for each cut.  Of
    equal choices, fewer and then earlier cuts win.  Sums are exact, so the order of rows can't decide.
    """
    n = len(series)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    def spread(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)

    if n < 2 * stretch:
        return []
    price = 2 * float(spread(0, n)) / n * math.log(n)
    # Best (distance, cuts) of the first b values with a fixed number of cuts.
    best = {b: (spread(0, b), ()) for b in range(stretch, n + 1)}
    choice, cost = best[n][1], float(best[n][0])
    while True:
        longer = {}
        for b in range(stretch, n + 1):
            options = [(best[a][0] + spread(a, b), (*best[a][1], a)) for a in range(stretch, b - stretch + 1) if a in best]
            if options:
                longer[b] = min(options)
        if n not in longer:
            return list(choice)
        best = longer
        now = float(best[n][0]) + price * len(best[n][1])
        if now < cost and not math.isclose(now, cost, rel_tol=1e-12):
            choice, cost = best[n][1], now


def level_shifts(day_grid: DataFrame, as_of: dt.date) -> DataFrame:
    """Shift dates of the total and of each class, with the calls per observed date before and after.

    ``day_grid`` has every node's calls on every observed date, so a series is as long as the
    calendar, whatever the number of calls.  Nodes with fewer calls than dates are left out.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("call_date")
        dates, series = rows["call_date"].tolist(), [int(n) for n in rows["call_count"]]
        found = []
        if sum(series) >= len(series):
            cuts = [0, *best_cuts(series), len(series)]
            means = [sum(series[a:b]) / (b - a) for a, b in zip(cuts[:-1], cuts[1:])]
            found = [(rows["level"].iloc[0], rows["l1"].iloc[0], dates[cut], *pair) for cut, pair in zip(cuts[1:-1], zip(means[:-1], means[1:]))]
        return pd.DataFrame(found, columns=["level", "l1", "shift_date", "avg_before", "avg_after"])

    series = day_grid.filter((F.col("level") <= 1) & (F.col("call_date") < date_lit(as_of))).select("level", "l1", "call_date", "call_count")
    return series.groupBy("level", "l1").applyInPandas(shifts, "level int, l1 string, shift_date date, avg_before double, avg_after double")
