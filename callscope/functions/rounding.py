"""Rounding rules used by the reports.

* ``half_even``      – banker's rounding to an integer (the report's integers).
* ``half_even_1dp``  – banker's rounding of the exact binary value to one
  decimal, through ``format_number`` with a ``0.0`` pattern (``bround`` would
  round the shortest decimal text instead: 0.15 -> 0.2 rather than 0.1).
* ``half_up_js``     – ``floor(x + 0.5)``, the browser's ``Math.round``.
* ``ratio_pct_half_up_1dp`` – ``round(a / b * 100, 1)`` half up, computed in
  exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(c: Column) -> Column:
    return F.bround(c, 0).cast("long")


def half_even_1dp(c: Column) -> Column:
    return F.call_function("format_number", c, F.lit("0.0")).cast("double")


def half_up_js(c: Column) -> Column:
    return F.floor(c + F.lit(0.5)).cast("long")


def ratio_pct_half_up_1dp(num: Column, den: Column) -> Column:
    """``round(num / den * 100, 1)`` rounding halves up; null when ``den`` is 0."""
    n = num.cast("long")
    d = den.cast("long")
    tenths = F.floor((n * 2000 + d) / (d * 2))
    return F.when(d > 0, (tenths / 10.0).cast("double"))
