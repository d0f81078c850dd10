"""Typed literals that never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(d: dt.date) -> Column:
    """A DATE literal."""
    return F.lit(d.isoformat()).cast("date")


def ts_ntz_lit(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall clock, no zone); a date means its midnight."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
