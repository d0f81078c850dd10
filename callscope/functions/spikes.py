"""The volume-tiered spike rule shared by every report.

``rise = (value - baseline) / baseline``.  A value is a spike when the rise
reaches the threshold of its volume tier, chosen by the unrounded value:

* ``|value| >= 100``: rise >= 0.15
* ``|value| >= 20``:  rise >= 0.25
* otherwise:         rise >= 1.00

A null input, a baseline <= 0 or a rise <= 0 gives ``(False, 0)``.  The
shown percentage is ``rise * 100`` rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volume tiers: (minimum absolute value, minimum rise).
TIERS = ((100.0, 0.15), (20.0, 0.25), (0.0, 1.00))


def tier_threshold(value: Column) -> Column:
    v = F.abs(value)
    (big, big_rise), (mid, mid_rise), (_, low_rise) = TIERS
    return F.when(v >= big, big_rise).when(v >= mid, mid_rise).otherwise(low_rise)


def spike_rise(value: Column, baseline: Column) -> Column:
    """``(value - baseline) / baseline`` when defined and positive, else null."""
    b = baseline.cast("double")
    v = value.cast("double")
    rise = F.when(b > 0, (v - b) / b)
    return F.when(rise > 0, rise)


def spike_flag(value: Column, baseline: Column) -> Column:
    rise = spike_rise(value, baseline)
    return F.coalesce(rise >= tier_threshold(value.cast("double")), F.lit(False))


def spike_pct(value: Column, baseline: Column) -> Column:
    rise = spike_rise(value, baseline)
    return F.coalesce(F.bround(rise * 100.0, 0).cast("long"), F.lit(0).cast("long"))
