"""Column helpers on hand-worked values, including threshold edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions import (
    half_even,
    half_even_1dp,
    half_up_js,
    hms_seconds,
    parse_booking_time,
    parse_survey_time,
    phone_key,
    ratio_pct_half_up_1dp,
    spike_flag,
    spike_pct,
)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


@pytest.mark.parametrize(
    "value,baseline,flag,pct",
    [
        (115, 100, True, 15),
        (114, 100, False, 14),
        (100, 86, True, 16),
        (99, 86, False, 15),
        (20, 16, True, 25),
        (99.6, 85, False, 17),
        (19, 10, False, 90),
        (18, 9, True, 100),
        (5, 0, False, 0),
        (8, 10, False, 0),
        (None, 10, False, 0),
        (10, None, False, 0),
    ],
)
def test_spike_rule_tiers(spark, value, baseline, flag, pct):
    df = spark.createDataFrame([(None if value is None else float(value), None if baseline is None else float(baseline))], "v double, b double")
    row = df.select(spike_flag(F.col("v"), F.col("b")).alias("f"), spike_pct(F.col("v"), F.col("b")).alias("p")).first()
    assert (row.f, row.p) == (flag, pct)


def test_durations(spark):
    values = ["00:02:00", "0:01:05", "23:59:59", "24:00:00", "25:61:00", "n/a", "-", "", None, "0:01:5", "00:00:00"]
    got = _one(spark, values, "s string", hms_seconds)
    assert got == [120, 65, 86399, None, None, None, None, None, None, None, 0]


def test_phone_keys(spark):
    values = ["9000000001", "+91-9000000001", "09000000001", " 9000000001 ", "12345", "anonymous", "", None, "91 90000 00001"]
    got = _one(spark, values, "s string", phone_key)
    assert got == ["9000000001"] * 4 + [None] * 4 + ["9000000001"]


def test_survey_times(spark):
    values = ["03/05/26 9:07 PM", "3/5/26 9:07 AM", " 12/31/26 12:00 AM ", "7/4/26 12:30 PM", "13/05/26 9:07 PM",
              "2026-05-09 17:48", "", None, "02/30/26 1:00 PM", "3/5/26 9:07pm", "3/5/26 9:07 pm", "3/5/26 9:07PM"]
    got = _one(spark, values, "s string", parse_survey_time)
    assert got == [
        dt.datetime(2026, 3, 5, 21, 7),
        dt.datetime(2026, 3, 5, 9, 7),
        dt.datetime(2026, 12, 31, 0, 0),
        dt.datetime(2026, 7, 4, 12, 30),
        None, None, None, None, None, None, None, None,
    ]


def test_booking_times(spark):
    values = ["2026-05-03 09:07:05", "2026-5-3 9:07", " 2026-03-06 05:01:17 ", "pending", "", None, "2026-02-30 10:00"]
    got = _one(spark, values, "s string", parse_booking_time)
    assert got == [
        dt.datetime(2026, 5, 3, 9, 7, 5),
        dt.datetime(2026, 5, 3, 9, 7),
        dt.datetime(2026, 3, 6, 5, 1, 17),
        None, None, None, None,
    ]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (6.25,), (0.15,), (0.35,), (-2.5,)], "x double")
    rows = df.select(half_even(F.col("x")).alias("i"), half_even_1dp(F.col("x")).alias("d"), half_up_js(F.col("x")).alias("j")).collect()
    assert [r.i for r in rows] == [2, 4, 6, 0, 0, -2]
    # One decimal, half to even on the exact binary value (0.15 is just below 0.15).
    assert [r.d for r in rows] == [2.5, 3.5, 6.2, 0.1, 0.3, -2.5]
    assert [r.j for r in rows] == [3, 4, 6, 0, 0, -2]


def test_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 16), (3, 4), (0, 0), (1, 8)], "s long, n long")
    got = [r[0] for r in df.select(ratio_pct_half_up_1dp(F.col("s"), F.col("n"))).collect()]
    assert got == [6.3, 75.0, None, 12.5]
