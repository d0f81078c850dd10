"""Report shapes and highlight variants checked against hand-worked values or
a brute-force computation over small rows built here.

All rows are made up for the tests; some carry the export's dirt (padding,
a trailing U+00A0, blank and legacy labels, repeated rows).
"""

import datetime as dt
import json
from collections import defaultdict

import pytest

from callscope.operators import intraday as I
from callscope.operators import reports as R
from callscope.plans.line import LineReport
from callscope.profile import SALES, SERVICE
from tests.builders import at, calls, surveys

D = dt.date
AS_OF = D(2026, 6, 10)


def _service_rows():
    rows = []
    # May: two observed dates, one Refund/Status Check call each.
    for day in (D(2026, 5, 4), D(2026, 5, 5)):
        rows.append({"call_time": at(day, 9)})
        rows.append({"call_time": at(day, 11), "disposition_class": "Billing Issues", "disposition_code": "Double Charge"})
    # 8 June: three Refund calls (one padded, one repeated row) and a missed call.
    d8 = D(2026, 6, 8)
    rows += [
        {"call_time": at(d8, 9, 5), "call_id": "000000000101"},
        {"call_time": at(d8, 9, 5), "call_id": "000000000101"},
        {"call_time": at(d8, 10), "disposition_class": " Refund ", "disposition_code": "Status Check "},
        {"call_time": at(d8, 10, 30), "disposition_class": None, "disposition_code": None,
         "user_talk_time": None, "acw_duration": None, "user_id": None},
    ]
    # 9 June: three Refund calls, one legacy label, one class with a trailing U+00A0.
    d9 = D(2026, 6, 9)
    rows += [
        {"call_time": at(d9, 9)},
        {"call_time": at(d9, 9, 40)},
        {"call_time": at(d9, 12)},
        {"call_time": at(d9, 12, 10), "disposition_class": "(Unclassified)", "disposition_code": "(Unclassified)"},
        {"call_time": at(d9, 15), "disposition_class": "Others\u00a0", "disposition_code": "General Query"},
    ]
    # The reporting date itself.
    rows.append({"call_time": at(AS_OF, 8, 15), "disposition_class": "Others", "disposition_code": "General Query"})
    # Outside the line: another queue and another call type.
    rows.append({"call_time": at(d9, 9), "queue_name": "sales_queue"})
    rows.append({"call_time": at(d9, 9), "call_type": "outbound.manual.dial"})
    return rows


@pytest.fixture(scope="module")
def service_report(spark):
    survey_rows = [
        {"call_date_and_time": "06/08/26 9:07 AM", "feedback_input": "5"},
        {"call_date_and_time": "6/8/26 10:00 AM", "feedback_input": "No Input"},
        {"call_date_and_time": "13/40/26 9:00 AM", "feedback_input": "4"},
    ]
    return LineReport(calls(spark, _service_rows()), SERVICE, AS_OF, surveys=surveys(spark, survey_rows))


def _line_rows(rows):
    return [
        r for r in rows
        if r.get("queue_name", "high_pain_queue") in ("high_pain_queue", "low_pain_queue")
        and r.get("call_type", "inbound.call.dial") == "inbound.call.dial"
    ]


def test_kpi_matrix_cells(service_report):
    rows = {
        (r.month, r.kpi, r.period): r.value
        for r in R.kpi_matrix(service_report.daily_kpis(), service_report.period_kpis()).collect()
    }
    june, may = D(2026, 6, 1), D(2026, 5, 1)
    # MTD leaves the reporting date out on the service line: (4 + 5) / 2.
    assert rows[(june, "calls_per_day", "mtd")] == pytest.approx(4.5)
    assert rows[(june, "calls_per_day", "baseline")] == pytest.approx(2.0)
    assert rows[(june, "calls_per_day", "2026-06-08")] == pytest.approx(4.0)
    assert rows[(june, "calls_per_day", "2026-06-10")] == pytest.approx(1.0)
    # One blank class of four calls is missed; the legacy label is not.
    assert rows[(june, "missed_pct", "2026-06-08")] == pytest.approx(25.0)
    assert rows[(june, "missed_pct", "2026-06-09")] == pytest.approx(0.0)
    assert rows[(june, "avg_aht_sec", "2026-06-08")] == pytest.approx(70.0)
    # Two answers, one of them satisfied; the impossible date is dropped.
    assert rows[(june, "csat_pct", "2026-06-08")] == pytest.approx(100.0)
    assert (may, "calls_per_day", "2026-05-04") in rows
    periods = {k[2] for k in rows if k[0] == june}
    assert periods == {"mtd", "baseline", "2026-06-08", "2026-06-09", "2026-06-10"}


def test_hour_matrix_matches_brute_force(service_report):
    got = {(r.row, r.column): r.value for r in R.hour_matrix(service_report.hourly_severity, AS_OF).collect()}
    per_slot = defaultdict(int)
    for r in _line_rows(_service_rows()):
        t = r["call_time"]
        if D(2026, 6, 2) <= t.date() <= AS_OF and 8 <= t.hour <= 22:
            per_slot[(t.date(), t.hour)] += 1
    observed = sorted({d for d, _ in per_slot})
    for d in observed:
        for h in range(8, 23):
            want = per_slot.get((d, h), 0 if d < AS_OF else None)
            assert got[(str(h), d.isoformat())] == want
        total = sum(per_slot.get((d, h), 0) for h in range(8, 23))
        assert got[("Total", d.isoformat())] == total
    # Same-hour baselines of the reporting date over the two earlier dates.
    assert got[("9", "baseline")] == pytest.approx((2 + 2) / 2)
    pending_free = [h for h in range(8, 23) if (AS_OF, h) in per_slot]
    assert got[("Total", "baseline")] == pytest.approx(sum(got[(str(h), "baseline")] for h in pending_free))


def test_trend_series_orders_months(service_report):
    trend = service_report.class_trend.collect()
    want = defaultdict(list)
    for r in trend:
        want[r["class"]].append((r.month, r.avg_1dp))
    got = {r["class"]: [(e.month, e.value) for e in r.series] for r in R.trend_series(service_report.class_trend).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}
    # Refund: 2 calls over 2 May dates; 6 over 3 June dates.
    assert dict(got["Refund"]) == {D(2026, 5, 1): 1.0, D(2026, 6, 1): 2.0}


def test_format_report_text(spark, service_report):
    cells = {
        (r.month, r.level, r.l1, r.l2, r.column): r.text
        for r in R.format_report(service_report.monthly_spikes, service_report.month_summary, SERVICE).collect()
    }
    june = D(2026, 6, 1)
    # Refund MTD 3 per day against 1 per May date: +200 %.
    assert cells[(june, 1, "Refund", None, "mtd")] == "3 (+200%) ↑"
    assert cells[(june, 1, "Refund", None, "prev")] == "1"
    summary = {r.month: r for r in service_report.month_summary.collect()}[june]
    daily = R.format_report(service_report.monthly_spikes, service_report.month_summary, SERVICE, service_report.daily_spikes)
    labels = {r.column: (r.month_text, r.heading) for r in daily.filter(daily.month == june).collect()}
    assert labels["mtd"] == ("Jun 2026", "MTD average")
    days = {c: heading for c, (_, heading) in labels.items() if c.startswith("2026")}
    assert days and all(heading == D.fromisoformat(c).strftime("%d-%b") for c, heading in days.items())
    assert cells[(june, 0, None, None, "missed_pct")] == f"{summary.missed_pct:.1f}%"
    df = spark.createDataFrame([(125.9,), (None,), (-3.0,), (59.0,)], "s double")
    assert [r[0] for r in df.select(R.duration_text(df.s)).collect()] == ["2:05", "0:00", "0:00", "0:59"]
    df = spark.createDataFrame([(12.25,), (None,), (0.05,)], "p double")
    assert [r[0] for r in df.select(R.pct_text(df.p)).collect()] == ["12.2%", "—", "0.1%"]


def test_overall_summary_matches_components(service_report):
    got = service_report.overall_summary().first()
    months = service_report.month_summary.collect()
    tax = service_report.taxonomy.collect()
    aht = [r.avg_aht_sec for r in service_report.daily_metrics.collect() if r.avg_aht_sec is not None]
    assert got.months == len(months) and got.refreshed_at is not None
    assert got.calls == sum(m.total_calls for m in months)
    assert got.mean_missed_pct == pytest.approx(sum(m.missed_pct for m in months) / len(months))
    assert got.classes == sum(1 for t in tax if t.level == 1)
    assert got.codes == sum(1 for t in tax if t.level == 2)
    assert got.mean_aht_sec == pytest.approx(sum(aht) / len(aht))


def test_intraday_documents_match_slots(service_report):
    docs = {r.call_date: json.loads(r.document) for r in
            R.intraday_documents(service_report.hourly_severity, service_report.driver_baselines).collect()}
    sev = defaultdict(dict)
    for r in service_report.hourly_severity.collect():
        sev[r.call_date][r.call_hour] = r.call_count
    assert set(docs) == set(sev)
    by_class = defaultdict(lambda: defaultdict(dict))
    for r in _line_rows(_service_rows()):
        t = r["call_time"]
        if t.date() < D(2026, 6, 2):
            continue
        cls = (r.get("disposition_class", "Refund") or "").strip(" ") or "Missed"
        cls = "Missed" if cls == "(Unclassified)" else cls
        slot = by_class[t.date()][cls]
        slot[str(t.hour)] = slot.get(str(t.hour), 0) + 1
    dates = sorted(docs)
    for i, d in enumerate(dates):
        doc = docs[d]
        assert {h["call_hour"]: h["call_count"] for h in doc["hours"]} == sev[d]
        assert doc["classes"] == {k: dict(v) for k, v in by_class[d].items()}
        assert doc["earlier_dates"] == [x.isoformat() for x in reversed(dates[:i])]


def test_recent_highlights_use_yesterday_and_the_day_before(service_report):
    got = [(r.l1, r.l2, r.v, r.b, r.pct, r.hl_rank) for r in service_report.recent_highlights.orderBy("hl_rank").collect()]
    # Refund over 8-9 June: 3 per day against 1 per May date (+200 %);
    # its code ranks after it.
    assert got[:2] == [("Refund", None, 3.0, 1.0, 200, 1), ("Refund", "Status Check", 3.0, 1.0, 200, 2)]


def test_recent_highlights_fall_back_to_last_two_observed_dates(spark):
    rows = [r for r in _service_rows() if r["call_time"].date() != AS_OF]
    later = D(2026, 6, 12)
    rows.append({"call_time": at(later, 9)})
    report = LineReport(calls(spark, rows), SERVICE, later)
    got = {(r.l1, r.l2): (r.v, r.pct) for r in report.recent_highlights.collect()}
    # Neither 10 nor 11 June was observed: 9 and 12 June are used.
    assert got[("Refund", "Status Check")] == (2.0, 100)


def test_sales_spike_codes_only_for_classes_with_several_codes(spark):
    rows = []
    for day in (D(2026, 6, 6), D(2026, 6, 7), D(2026, 6, 8)):
        rows.append({"call_time": at(day, 10), "queue_name": "sales_queue", "disposition_class": "Sales-Price",
                     "disposition_code": "Asked"})
    spike_day = D(2026, 6, 9)
    for code, n in (("Asked", 3), ("Booked ", 2)):
        rows += [{"call_time": at(spike_day, 10, i), "queue_name": "sales_queue",
                  "disposition_class": "Sales-Price", "disposition_code": code} for i in range(n)]
    rows += [{"call_time": at(spike_day, 10, 30), "queue_name": "sales_queue",
              "disposition_class": "Refund", "disposition_code": "Status Check"}]
    report = LineReport(calls(spark, rows), SALES, AS_OF)
    spikes = {(r.call_date, r.call_hour): r.is_spike for r in report.hourly_tiered_spikes.collect()}
    assert spikes[(spike_day, 10)]
    got = [(r.call_date, r.call_hour, r["class"], r.code, r.n, r.rank)
           for r in I.sales_spike_codes(report.driver_baselines, report.hourly_tiered_spikes).collect()]
    assert sorted(got) == [
        (spike_day, 10, "Sales Queue", "Asked", 3, 1),
        (spike_day, 10, "Sales Queue", "Booked", 2, 2),
    ]


def test_sales_kpi_matrix_cells(spark):
    from tests.builders import bookings

    def sale(day, hour, **kw):
        return dict({"call_time": at(day, hour), "queue_name": "sales_queue"}, **kw)

    d8, d9 = D(2026, 6, 8), D(2026, 6, 9)
    rows = [
        sale(D(2026, 5, 5), 10, disposition_class="Refund"),
        sale(d8, 10, disposition_class="Sales-Price", phone="9000000001"),
        sale(d8, 11, disposition_class="Refund", phone="9000000002", user_talk_time=None, ivr_time=None),
        sale(d9, 11, disposition_class="Sales-Price", phone=" +91-90000 00003", ivr_time="00:01:00"),
    ]
    booked = bookings(spark, [
        {"mobile": "919000000001", "booking_confirm_time": "2026-06-09 12:00:00"},
        {"mobile": "919000000001", "booking_confirm_time": "2026-06-09 12:00:00"},  # a repeated row
    ])
    report = LineReport(calls(spark, rows), SALES, AS_OF, surveys=surveys(spark, []), bookings=booked)
    got = {(r.month, r.kpi, r.period): r.value
           for r in R.kpi_matrix(report.daily_kpis(), report.period_kpis()).collect()}
    june = D(2026, 6, 1)
    assert {k[1] for k in got} == set(SALES.kpis)
    assert got[(june, "calls_per_day", "2026-06-08")] == pytest.approx(2.0)
    # The call without talk time is missed; its wait counts as 0.
    assert got[(june, "missed_pct", "2026-06-08")] == pytest.approx(50.0)
    assert got[(june, "avg_aht_sec", "2026-06-08")] == pytest.approx(70.0)
    assert got[(june, "avg_queue_wait_sec", "2026-06-08")] == pytest.approx(15.0)
    # One lead a day; only the first is followed by a booking.
    assert got[(june, "conversion_pct", "2026-06-08")] == pytest.approx(100.0)
    assert got[(june, "conversion_pct", "2026-06-09")] == pytest.approx(0.0)
    assert got[(june, "conversion_pct", "mtd")] == pytest.approx(50.0)
    assert got[(june, "avg_queue_wait_sec", "mtd")] == pytest.approx(37.5)
    assert got[(june, "calls_per_day", "baseline")] == pytest.approx(1.0)


def test_sales_highlights_count_today_and_service_highlights_do_not(spark):
    may, june = D(2026, 5, 4), D(2026, 6, 8)
    base = [{"call_time": at(may, 10), "disposition_class": "Refund", "disposition_code": "Status Check"}]
    # One Refund call on 8 June, four more on the reporting date.
    cur = [{"call_time": at(june, 10), "disposition_class": "Refund", "disposition_code": "Status Check"}]
    today = [{"call_time": at(AS_OF, 9, i), "disposition_class": "Refund", "disposition_code": "Status Check"}
             for i in range(4)]
    rows = base + cur + today
    service = LineReport(calls(spark, rows), SERVICE, AS_OF).month_highlights.collect()
    assert [r for r in service if r.month == D(2026, 6, 1)] == []
    sales_rows = [dict(r, queue_name="sales_queue") for r in rows]
    sales = {(r.l1, r.l2): (r.v, r.b, r.pct) for r in
             LineReport(calls(spark, sales_rows), SALES, AS_OF).month_highlights.collect() if r.month == D(2026, 6, 1)}
    # 5 calls over 2 June dates against 1 per May date: +150 %.
    assert sales[("Refund", None)] == (2.5, 1.0, 150)
    assert sales[("Refund", "Status Check")] == (2.5, 1.0, 150)
