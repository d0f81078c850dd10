"""Call-back lists, repeated rows, staffed hours and reports from published tables."""

import datetime as dt

import pytest

from callscope.operators.reports import staffed_hour_matrix
from callscope.plans import service, storage
from callscope.plans.line import LineReport
from callscope.profile import SALES, SERVICE
from tests.builders import at, bookings, calls

TODAY = dt.date(2026, 7, 14)


def day(n: int) -> dt.date:
    return TODAY - dt.timedelta(days=n)


def test_open_leads(spark):
    lead = {"queue_name": "sales_queue", "disposition_class": "Sales Queue"}
    rows = [
        {**lead, "call_time": at(day(8), 9), "phone": "6000000001"},  # too long ago
        {**lead, "call_time": at(day(7), 9), "phone": "6000000002"},
        {**lead, "call_time": at(day(3), 9), "phone": "+91 6000000002"},
        {**lead, "call_time": at(day(5), 9), "phone": "6000000003"},  # booked between the calls
        {**lead, "call_time": at(day(2), 9), "phone": "6000000003"},
        {**lead, "call_time": at(day(1), 9), "phone": "6000000004"},  # booked later that day
    ]
    booked = bookings(spark, [
        {"mobile": "6000000003", "booking_confirm_time": f"{day(4)} 10:00:00"},
        {"mobile": "6000000004", "booking_confirm_time": f"{day(1)} 10:00:00"},
        {"mobile": "6000000002", "booking_confirm_time": f"{day(-1)} 10:00:00"},  # not known yet
    ])
    found = LineReport(calls(spark, rows), SALES, TODAY, bookings=booked).open_leads()
    assert sorted(map(tuple, found.collect())) == [("6000000002", 2, day(3), 4), ("6000000003", 1, day(2), 5)]


def test_repeated_records(spark):
    row = {"call_time": at(day(1), 9), "call_id": "a"}
    rows = [row, row, {**row, "call_notes": "edited"}, {**row, "call_id": "b"}, {**row, "call_time": at(day(2), 9)}]
    found = LineReport(calls(spark, rows), SERVICE, TODAY).repeated_records()
    assert sorted(map(tuple, found.select("call_date", "call_rows", "copies", "edited", "calls").collect())) == [(day(2), 1, 0, 0, 1), (day(1), 4, 1, 1, 2)]


def test_staffed_hours(spark):
    slots = [(day(n), hour, 10 * n + hour, 5.0) for n in range(1, 9) for hour in (8, 9)] + [(TODAY, 8, 3, 40.5), (TODAY, 9, None, 50.0)]
    spikes = spark.createDataFrame(slots, "call_date date, call_hour int, call_count long, baseline double")
    agents = spark.createDataFrame([(TODAY, 8, 2)], "call_date date, call_hour int, agents_on_call long")
    found = {(r["row"], r["column"]): (r["value"], r["agents_on_call"]) for r in staffed_hour_matrix(spikes, agents).collect()}
    assert len(found) == 3 * 9 and ("08:00", str(day(8))) not in found
    assert found["08:00", str(TODAY)] == (3.0, 2) and found["09:00", str(TODAY)] == (None, None)
    assert found["Total", "baseline"] == (40.5, None) and found["Total", str(day(1))] == (37.0, None)


def test_report_from_published_tables(spark, sf0001):
    found = storage.report_from_snapshot(spark, sf0001).collect()
    counts = {tuple(r)[:6]: r["value"] for r in found if r["report"] == "counts"}
    kpis = {(r["month"], r["l1"], r["period"]): r["value"] for r in found if r["report"] == "kpis"}
    matrix = service.month_matrix(spark, sf0001).select("month", "level", "l1", "l2", "period", "call_count_avg").collect()
    assert counts == {("counts", *tuple(r)[:5]): r["call_count_avg"] for r in matrix}
    expected = {(r["month"], r["kpi"], r["period"]): r["value"] for r in service.kpi_matrix(spark, sf0001).collect()}
    assert {k for k, v in kpis.items() if v is None} == {k for k, v in expected.items() if v is None}
    # Means depend on the order of addition.
    known = {k: v for k, v in expected.items() if v is not None}
    assert {k: kpis[k] for k in known} == pytest.approx(known, rel=1e-12) and len(kpis) == len(expected)


def test_published_daily_counts_are_required(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        storage.published_service_report(spark, str(tmp_path))
