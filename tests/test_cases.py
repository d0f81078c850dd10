"""Hand-worked cases for each threshold edge and odd rule of the reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.operators import conversion as CV
from callscope.plans.line import LineReport
from callscope.profile import SALES, SERVICE, SERVICE_WORKBOOK
from tests.builders import at, bookings, calls, surveys

D = dt.date


def test_missed_and_handle_time_rules(spark):
    day = D(2026, 5, 4)
    rows = [
        {"call_time": at(day, 9), "disposition_class": "X", "user_talk_time": "00:02:00", "acw_duration": "00:00:30"},
        {"call_time": at(day, 9), "disposition_class": None, "user_talk_time": "00:01:00", "acw_duration": None},
        {"call_time": at(day, 9), "disposition_class": "X", "user_talk_time": "n/a", "acw_duration": "00:00:30"},
        {"call_time": at(day, 9), "disposition_class": "X", "user_talk_time": None, "acw_duration": None},
        {"call_time": at(day, 9), "disposition_class": "X", "user_talk_time": "00:00:00", "acw_duration": None},
    ]
    svc = LineReport(calls(spark, rows), SERVICE, D(2026, 5, 10)).daily_metrics.first()
    assert (svc.total_calls, svc.missed_calls, svc.avg_aht_sec) == (5, 1, 105.0)
    sales_rows = [dict(r, queue_name="sales_queue") for r in rows]
    sal = LineReport(calls(spark, sales_rows), SALES, D(2026, 5, 10)).daily_metrics.first()
    assert (sal.total_calls, sal.missed_calls, sal.avg_aht_sec) == (5, 2, 80.0)


def test_survey_response_rules(spark):
    answers = ["5", "4", "3", "04", "#", "No Input", " ", None]
    svc = surveys(spark, [{"call_date_and_time": "05/04/26 9:07 AM", "feedback_input": a} for a in answers])
    r = LineReport(None, SERVICE, D(2026, 5, 10), surveys=svc).daily_csat.first()
    assert (r.total_surveyed, r.total_responded, r.csat_satisfied) == (8, 5, 2)
    sal = surveys(spark, [{"call_date_and_time": "5/4/26 9:07 PM", "feedback_input": a, "queue_name": "sales_queue"} for a in answers])
    r = LineReport(None, SALES, D(2026, 5, 10), surveys=sal).daily_csat.first()
    assert (r.surveys_sent, r.numeric_responses, r.satisfied, r.csat_pct) == (8, 4, 3, 75.0)


def test_csat_weighting(spark):
    """Two complete days, 1 of 1 and 1 of 9: service averages days, sales divides sums."""
    d1, d2 = D(2026, 5, 4), D(2026, 5, 5)
    call_rows = [{"call_time": at(d, 10)} for d in (d1, d2)]
    fb = [("05/04/26 9:00 AM", "5")] + [("05/05/26 9:00 AM", "5")] + [("05/05/26 9:00 AM", "1")] * 8
    s = surveys(spark, [{"call_date_and_time": t, "feedback_input": a} for t, a in fb])
    r = LineReport(calls(spark, call_rows), SERVICE, D(2026, 5, 10), surveys=s).csat_rate()
    mtd = r.filter((F.col("month") == D(2026, 5, 1)) & (F.col("period") == "mtd")).first()
    assert round(mtd.csat_pct, 1) == 55.6
    sal_calls = calls(spark, [dict(c, queue_name="sales_queue") for c in call_rows])
    s2 = surveys(spark, [{"call_date_and_time": t, "feedback_input": a, "queue_name": "sales_queue"} for t, a in fb])
    r2 = LineReport(sal_calls, SALES, D(2026, 5, 10), surveys=s2).csat_rate()
    mtd2 = r2.filter((F.col("month") == D(2026, 5, 1)) & (F.col("period") == "mtd")).first()
    assert round(mtd2.csat_pct, 1) == 20.0


def test_repeat_callers_within_a_day(spark):
    day = D(2026, 5, 4)
    rows = [{"call_time": at(day, 9), "phone": p} for p in ("6000000001", "6000000001", " 6000000001", "6000000002")]
    rep = LineReport(calls(spark, rows), SERVICE, D(2026, 5, 10))
    r = rep.daily_repeat_callers.first()
    assert (r.unique_callers, r.total_calls, r.repeat_callers) == (2, 4, 1)
    rate = rep.repeat_rate().filter((F.col("month") == D(2026, 5, 1)) & (F.col("period") == "mtd")).first()
    assert rate.repeat_pct == 50.0


def test_first_call_per_key_is_the_earliest(spark):
    day = D(2026, 5, 4)
    rows = [
        {"call_time": at(day, 15), "phone": "+91-9000000001", "disposition_class": "Sales-Plans", "queue_name": "sales_queue"},
        {"call_time": at(day, 9, 0, 0), "phone": "9000000001", "disposition_class": "Sales-Plans", "queue_name": "sales_queue"},
        {"call_time": at(day, 10), "phone": "12345", "disposition_class": "Sales-Plans", "queue_name": "sales_queue"},
    ]
    leads = LineReport(calls(spark, rows), SALES, D(2026, 5, 10)).first_calls.collect()
    assert [(r.phone_key, r.first_call_time) for r in leads] == [("9000000001", at(day, 9))]


def test_lead_classes_use_like_patterns(spark):
    day = D(2026, 5, 4)
    rows = [
        {"call_time": at(day, 9), "phone": f"900000000{i}", "disposition_class": c, "queue_name": "sales_queue"}
        for i, c in enumerate(["Sales Desk", "Salem", "Sale", " Sale/X "])
    ]
    leads = LineReport(calls(spark, rows), SALES, D(2026, 5, 10)).first_calls.collect()
    # 'Sale_%' matches 'Salem' and 'Sales Desk' (any one character after 'Sale').
    assert sorted(r.phone_key for r in leads) == ["9000000000", "9000000001", "9000000003"]


@pytest.mark.parametrize(
    "booking,converted",
    [
        ("2026-03-01 09:59:00", False),
        ("2026-03-01 10:00:00", False),
        ("2026-03-01 10:00:01", True),
        ("2026-03-08 23:59", True),
        ("2026-03-09 00:00", False),
        ("2026-02-28 23:00", False),
    ],
)
def test_conversion_window(spark, booking, converted):
    leads = spark.createDataFrame(
        [(D(2026, 3, 1), "9000000001", dt.datetime(2026, 3, 1, 10, 0, 0))],
        "call_date date, phone_key string, first_call_time timestamp_ntz",
    )
    b = CV.clean_bookings(bookings(spark, [{"mobile": "91-9000000001", "booking_confirm_time": booking}] * 2))
    got = CV.converted_leads(leads, b).count()
    assert got == (1 if converted else 0)


def test_one_booking_converts_several_lead_days(spark):
    leads = spark.createDataFrame(
        [(D(2026, 3, 1), "9000000001", dt.datetime(2026, 3, 1, 10)), (D(2026, 3, 2), "9000000001", None)],
        "call_date date, phone_key string, first_call_time timestamp_ntz",
    )
    b = CV.clean_bookings(bookings(spark, [{"mobile": "9000000001", "booking_confirm_time": "2026-03-03 10:00"}] * 2))
    assert CV.converted_leads(leads, b).count() == 2


def test_dated_queue_and_merge_cutovers(spark):
    rows = [
        {"call_time": at(D(2026, 3, 31), 9), "queue_name": "booking_queue", "disposition_class": "Others"},
        {"call_time": at(D(2026, 4, 1), 9), "queue_name": "booking_queue", "disposition_class": "Others"},
        {"call_time": at(D(2026, 5, 31), 9), "queue_name": "sales_queue", "disposition_class": "Sale_Coverage"},
        {"call_time": at(D(2026, 6, 1), 9), "queue_name": "sales_queue", "disposition_class": "Sale_Coverage"},
    ]
    rep = LineReport(calls(spark, rows), SALES, D(2026, 6, 10))
    lvl1 = {(r.call_date, r.l1) for r in rep.rollup.filter("level = 1").collect()}
    assert lvl1 == {
        (D(2026, 3, 31), "Others"),
        (D(2026, 5, 31), "Sale_Coverage"),
        (D(2026, 6, 1), "Sales Queue"),
    }


def _ten_days_with_one_busy(spark):
    rows = []
    for i in range(10):
        rows.append({"call_time": at(D(2026, 5, 1 + i), 9), "disposition_class": "Others", "disposition_code": "General"})
    rows += [{"call_time": at(D(2026, 5, 3), 10), "disposition_class": "Solo", "disposition_code": "Only"}] * 30
    # Previous month: the busy class occurs every day once.
    for i in range(10):
        rows.append({"call_time": at(D(2026, 4, 1 + i), 9), "disposition_class": "Solo", "disposition_code": "Only"})
    return calls(spark, rows)


def test_matrix_zero_fills_but_class_highlights_do_not(spark):
    rep = LineReport(_ten_days_with_one_busy(spark), SERVICE, D(2026, 5, 11))
    m = rep.monthly_spikes.filter((F.col("month") == D(2026, 5, 1)) & (F.col("l1") == "Solo")).collect()
    assert {(r.level, r.mtd_avg) for r in m} == {(1, 3.0), (2, 3.0)}
    hl = rep.month_highlights.filter(F.col("month") == D(2026, 5, 1)).collect()
    got = {(r.l1, r.l2): (r.v, r.b) for r in hl}
    # The class scores 30 (only its own date); the code is zero-filled (3) against 1.
    assert got[("Solo", None)] == (30.0, 1.0)
    assert got[("Solo", "Only")] == (3.0, 1.0)


def test_missing_previous_month_gives_no_baseline(spark):
    rows = [{"call_time": at(D(2026, 2, 3), 9)}, {"call_time": at(D(2026, 4, 3), 9)}]
    rep = LineReport(calls(spark, rows), SERVICE, D(2026, 4, 30))
    apr = rep.monthly_spikes.filter((F.col("month") == D(2026, 4, 1)) & (F.col("level") == 0)).first()
    assert (apr.prev_avg, apr.is_spike, apr.pct) == (0.0, False, 0)


def test_trend_total_rules(spark):
    rows = [
        {"call_time": at(D(2026, 5, 4), 9), "disposition_class": "A"},
        {"call_time": at(D(2026, 5, 5), 9), "disposition_class": "B"},
    ]
    c = calls(spark, rows)
    html = LineReport(c, SERVICE, D(2026, 5, 10)).class_trend.filter("class = '__TOTAL__'").first()
    book = LineReport(c, SERVICE_WORKBOOK, D(2026, 5, 10)).class_trend.filter("class = '__TOTAL__'").first()
    assert (html.avg, html.avg_int) == (1.0, 0)
    assert (book.avg, book.avg_int) == (1.0, 1)


def _hour_rows(day_counts: dict, hour: int, queue: str = "high_pain_queue"):
    rows = []
    for day, n in day_counts.items():
        rows += [{"call_time": at(day, hour), "queue_name": queue}] * n
        rows.append({"call_time": at(day, 3), "queue_name": queue})  # keeps the date observed
    return rows


def test_same_hour_baseline_and_rounding(spark):
    as_of = D(2026, 5, 10)
    days = {D(2026, 5, 7): 10, D(2026, 5, 8): 0, D(2026, 5, 9): 0, as_of: 1}
    svc = LineReport(calls(spark, _hour_rows(days, 9)), SERVICE, as_of).hourly_baseline
    r = svc.filter((F.col("call_date") == as_of) & (F.col("call_hour") == 9)).first()
    assert (round(r.baseline, 6), r.baseline_1dp) == (round(10 / 3, 6), 3.3)
    sal = LineReport(calls(spark, _hour_rows(days, 9, "sales_queue")), SALES, as_of).hourly_tiered_spikes
    r2 = sal.filter((F.col("call_date") == as_of) & (F.col("call_hour") == 9)).first()
    assert r2.baseline == pytest.approx(10 / 3)


def test_flat_and_tiered_hourly_rules(spark):
    as_of = D(2026, 5, 10)
    days = {D(2026, 5, 9): 10, as_of: 12}
    svc = LineReport(calls(spark, _hour_rows(days, 9)), SERVICE, as_of).hourly_severity
    assert svc.filter((F.col("call_date") == as_of) & (F.col("call_hour") == 9)).first().severity == "orange"
    sal = LineReport(calls(spark, _hour_rows(days, 9, "sales_queue")), SALES, as_of).hourly_tiered_spikes
    assert sal.filter((F.col("call_date") == as_of) & (F.col("call_hour") == 9)).first().is_spike is False


def test_pending_slots_today_and_zero_before(spark):
    as_of = D(2026, 5, 10)
    rows = [{"call_time": at(D(2026, 5, 9), 10)}, {"call_time": at(as_of, 10)}]
    grid = LineReport(calls(spark, rows), SERVICE, as_of).hour_grid
    got = {(r.call_date, r.call_hour): r.call_count for r in grid.filter("call_hour in (9, 10)").collect()}
    assert got == {(D(2026, 5, 9), 9): 0, (D(2026, 5, 9), 10): 1, (as_of, 9): None, (as_of, 10): 1}


def test_spike_drivers_new_labels(spark):
    as_of = D(2026, 5, 10)
    rows = _hour_rows({D(2026, 5, 9): 10}, 9)
    rows = [dict(r, disposition_class="Old") for r in rows]
    rows += [{"call_time": at(as_of, 9), "disposition_class": "New"}] * 20
    rows += [{"call_time": at(as_of, 9), "disposition_class": "Newer"}] * 19
    svc = LineReport(calls(spark, rows), SERVICE, as_of).service_spike_drivers()
    got = {(r.call_date, r.call_hour, r["class"]): r.pct for r in svc.collect()}
    assert got == {(as_of, 9, "New"): 100}
    sal_rows = [dict(r, queue_name="sales_queue") for r in rows]
    sal = LineReport(calls(spark, sal_rows), SALES, as_of).sales_spike_drivers()
    got2 = {r["class"]: (r.pct, r.rank) for r in sal.filter(F.col("call_date") == as_of).collect()}
    assert got2["New"] == (None, 1) and got2["Newer"] == (None, 2)
