"""Column-expression helpers.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from callscope.functions.literals import date_lit, ts_ntz_lit
from callscope.functions.text import clean_label, phone_digits, phone_key
from callscope.functions.durations import hms_seconds
from callscope.functions.times import parse_booking_time, parse_survey_time, wall_micros
from callscope.functions.rounding import half_even, half_even_1dp, half_up_js, ratio_pct_half_up_1dp
from callscope.functions.spikes import spike_rise, spike_flag, spike_pct, tier_threshold

__all__ = [
    "date_lit",
    "ts_ntz_lit",
    "clean_label",
    "phone_digits",
    "phone_key",
    "hms_seconds",
    "parse_booking_time",
    "parse_survey_time",
    "wall_micros",
    "half_even",
    "half_even_1dp",
    "half_up_js",
    "ratio_pct_half_up_1dp",
    "spike_rise",
    "spike_flag",
    "spike_pct",
    "tier_threshold",
]
