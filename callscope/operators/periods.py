"""Observed calendar and the period table.

Averages in the reports divide by *observed* dates (dates with at least one
kept call), not calendar days.  The period table ``(month, period,
call_date)`` says which observed dates make up each month's periods:

* ``mtd``            – dates of the month before ``as_of`` (or up to it, when the
  profile counts today);
* ``full``           – every observed date of the month;
* ``previous_full``  – every observed date of the previous calendar month;
* ``baseline``       – ``previous_full``, unless the profile overrides the
  month's baseline with an explicit date range.

The table is bounded by the length of the history (at most 4 x 31 rows per
month), never by call volume, so broadcasting it is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.profile import Profile

PERIODS = ("mtd", "full", "previous_full", "baseline")


def observed_calendar(dated: DataFrame) -> DataFrame:
    """Distinct observed dates with their month and the month's number of observed dates."""
    d = dated.select("call_date").distinct().withColumn("month", F.trunc("call_date", "month"))
    return d.withColumn("days_in_month_observed", F.count(F.lit(1)).over(Window.partitionBy("month")).cast("long"))


def mtd_predicate(as_of: dt.date, include_as_of: bool, date_col: str = "call_date") -> Column:
    d = F.col(date_col)
    return d <= date_lit(as_of) if include_as_of else d < date_lit(as_of)


def period_table(calendar: DataFrame, p: Profile, as_of: dt.date, include_as_of: bool | None = None) -> DataFrame:
    """``(month, period, call_date)`` for every month of the calendar (and the month after)."""
    incl = p.today_in_mtd if include_as_of is None else include_as_of
    cal = calendar.select("call_date", F.trunc("call_date", "month").alias("m"))
    mtd = cal.filter(mtd_predicate(as_of, incl)).select(F.col("m").alias("month"), F.lit("mtd").alias("period"), "call_date")
    full = cal.select(F.col("m").alias("month"), F.lit("full").alias("period"), "call_date")
    prev = cal.select(F.add_months("m", 1).alias("month"), F.lit("previous_full").alias("period"), "call_date")
    overridden = [o[0] for o in p.baseline_overrides]
    base = prev.filter(~F.col("month").isin(*[date_lit(m) for m in overridden]) if overridden else F.lit(True))
    base = base.withColumn("period", F.lit("baseline"))
    parts = [mtd, full, prev, base]
    for month, first, last in p.baseline_overrides:
        parts.append(
            cal.filter(F.col("call_date").between(date_lit(first), date_lit(last))).select(
                date_lit(month).alias("month"), F.lit("baseline").alias("period"), "call_date"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def period_days(periods: DataFrame) -> DataFrame:
    """Per month: number of dates in each period (``<period>_days``), months with data only."""
    aggs = [F.count_if(F.col("period") == k).alias(f"{k}_days") for k in PERIODS]
    return periods.groupBy("month").agg(*aggs).filter(F.col("full_days") > 0)


def month_sequence(first: dt.date, last: dt.date) -> Column:
    """Array of month starts from ``first`` to ``last`` (both truncated to months)."""
    f = dt.date(first.year, first.month, 1)
    l = dt.date(last.year, last.month, 1)
    return F.sequence(date_lit(f), date_lit(l), F.expr("INTERVAL 1 MONTH"))


def day_sequence(first: dt.date, last: dt.date) -> Column:
    return F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 DAY"))


def kpi_periods(calendar: DataFrame, p: Profile, as_of: dt.date, include_as_of: bool | None = None) -> DataFrame:
    """``(month, period, call_date)`` with the report's two KPI periods, ``mtd`` and ``baseline``,
    for the shown months."""
    t = period_table(calendar, p, as_of, include_as_of)
    return t.filter(
        F.col("period").isin("mtd", "baseline")
        & (F.col("month") >= date_lit(p.months_from))
        & (F.col("month") <= date_lit(dt.date(as_of.year, as_of.month, 1)))
    )


def shown_months(calendar: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Months with data from the display floor to the month of ``as_of``."""
    return (
        calendar.select(F.trunc("call_date", "month").alias("month"))
        .distinct()
        .filter((F.col("month") >= date_lit(p.months_from)) & (F.col("month") <= date_lit(as_of)))
    )
