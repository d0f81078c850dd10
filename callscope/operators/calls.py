"""Scoping and cleaning of call records.

The first step of every job: keep the line's calls, then add the calendar,
cleaned reason labels and durations as plain column expressions.  Filters are
written against the raw columns so they reach the Parquet reader as pushed
filters (``call_type``, ``queue_name`` and the ``call_time`` range).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import clean_label, date_lit, hms_seconds, phone_key, ts_ntz_lit
from callscope.profile import Profile

ONE_DAY = dt.timedelta(days=1)


def queue_predicate(p: Profile, time_col: str = "call_time") -> Column:
    """OR of ``queue = q AND from <= time < to`` over the line's queue rules."""
    t = F.col(time_col)
    conds = []
    for rule in p.queues:
        c = F.col("queue_name") == rule.queue
        if rule.valid_from is not None:
            c = c & (t >= ts_ntz_lit(rule.valid_from))
        if rule.valid_to is not None:
            c = c & (t < ts_ntz_lit(rule.valid_to))
        conds.append(c)
    return reduce(or_, conds)


def scope_calls(calls: DataFrame, p: Profile, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """The line's calls from ``start`` (default: the profile's history floor) to ``as_of``.

    Call type and queue names compare exactly (no trimming, case-sensitive);
    queue membership may depend on the call date, the cutover day using the
    new rule.  Calls stamped after ``as_of`` are ignored.
    """
    first = start or p.history_from
    scoped = calls.filter(
        (F.col("call_type") == p.call_type)
        & (F.col("call_time") >= ts_ntz_lit(first))
        & (F.col("call_time") < ts_ntz_lit(as_of + ONE_DAY))
        & queue_predicate(p)
    )
    if "call_date" in calls.columns:
        # Ingested calls are stored by call date: the same range on the
        # partition column lets Spark skip whole date folders.
        scoped = scoped.filter(F.col("call_date").between(date_lit(first), date_lit(as_of)))
    return scoped


def _add_missing(calls: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Add the derived columns a table does not already carry (ingested calls
    carry them all, parsed once at ingest)."""
    missing = [c.alias(name) for name, c in derived.items() if name not in calls.columns]
    return calls.select("*", *missing) if missing else calls


def add_calendar(calls: DataFrame) -> DataFrame:
    """``call_date``, ``call_hour`` and ``month`` (first day) of the wall-clock call time."""
    d = F.to_date("call_time")
    return _add_missing(calls, {"call_date": d, "call_hour": F.hour("call_time"), "month": F.trunc(d, "month")})


def clean_dispositions(calls: DataFrame, default: str = "Missed") -> DataFrame:
    """``class`` and ``code``: trimmed reason labels, ``Missed`` when null or blank."""
    return _add_missing(calls, {
        "class": clean_label(F.col("disposition_class"), default),
        "code": clean_label(F.col("disposition_code"), default),
    })


def add_durations(calls: DataFrame) -> DataFrame:
    """``talk_sec``, ``acw_sec`` and ``ivr_sec``; invalid duration text is null."""
    return _add_missing(calls, {
        "talk_sec": hms_seconds(F.col("user_talk_time")),
        "acw_sec": hms_seconds(F.col("acw_duration")),
        "ivr_sec": hms_seconds(F.col("ivr_time")),
    })


def missed_expr(p: Profile) -> Column:
    """Whether a call was missed, under the line's rule.

    ``class``: the trimmed class is null, empty or ``Missed`` (the legacy
    ``(Unclassified)`` label is *not* missed here).  ``talk``: the agent talk
    time is null or exactly ``00:00:00``.
    """
    if p.missed_rule == "talk":
        return F.col("user_talk_time").isNull() | (F.col("user_talk_time") == "00:00:00")
    t = F.trim(F.col("disposition_class"))
    return t.isNull() | (t == "") | (t == "Missed")


def handle_time_expr(p: Profile) -> Column:
    """Handle time in seconds, or null when the call does not count toward AHT.

    Service: talk + ACW over calls with talk > 0.  Sales: talk + ACW over every
    answered call, a null talk time counting as 0.  A null ACW is 0 in both.
    """
    acw = F.coalesce(F.col("acw_sec"), F.lit(0))
    if p.aht_rule == "answered":
        return F.when(~missed_expr(p), F.coalesce(F.col("talk_sec"), F.lit(0)) + acw)
    return F.when(F.col("talk_sec") > 0, F.col("talk_sec") + acw)


def line_calls(calls: DataFrame, p: Profile, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """Scoped calls with calendar and cleaned labels."""
    return clean_dispositions(add_calendar(scope_calls(calls, p, as_of, start)))


def recent_days(df: DataFrame, as_of: dt.date, days: int, date_col: str = "call_date") -> DataFrame:
    """Rows dated from ``as_of - days`` to ``as_of``."""
    return df.filter(F.col(date_col) >= date_lit(as_of - dt.timedelta(days=days)))


def recent_calls(calls: DataFrame, p: Profile, as_of: dt.date, days: int | None = None) -> DataFrame:
    """Line calls of the intraday lookback, scanned only over those dates."""
    n = p.intraday_lookback_days if days is None else days
    first = max(p.history_from, as_of - dt.timedelta(days=n))
    return line_calls(calls, p, as_of, start=first)


def add_phone_key(df: DataFrame, col: str = "phone", out: str = "phone_key") -> DataFrame:
    """Last ten digits of a phone column; rows with fewer than ten digits are dropped."""
    return df.withColumn(out, phone_key(F.col(col))).filter(F.col(out).isNotNull())
