"""Whole jobs over a folder of exports.

``callscope.plans.line.LineReport`` assembles the operators for one line
(service or sales) and one reporting date.  ``service``, ``sales`` and
``storage`` expose one function per published table, each taking
``(spark, data_dir)``: ``data_dir`` holds ``calls.parquet``,
``surveys.parquet`` and ``bookings.parquet``.
"""

import datetime as dt

# Reporting date used when none is given: the last (partial) day of the
# delivered exports.  Calls stamped later are clock errors and are ignored.
DEFAULT_AS_OF = dt.date(2026, 7, 14)
