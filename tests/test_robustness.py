"""What must hold when exports change, publishes collide and inputs are bad.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from callscope.operators import conversion, intraday, reports
from callscope.plans import service, storage
from callscope.plans.line import LineReport
from callscope.profile import SALES
from callscope.session import write_text
from callscope.sources.sinks import TableSpec, publish_snapshot, read_snapshot
from tests.builders import at, bookings, calls, surveys

DAY = dt.date(2026, 7, 13)


def _export(spark, folder, rows, mode="overwrite"):
    calls(spark, rows).coalesce(1).write.mode(mode).parquet(os.path.join(folder, "calls.parquet"))
    if mode == "overwrite":
        surveys(spark, []).write.parquet(os.path.join(folder, "surveys.parquet"))


def test_counts_follow_an_export_that_grows(spark, scratch):
    _export(spark, scratch, [{"call_time": at(DAY, 10, m)} for m in range(3)])
    assert service.daily_counts(spark, scratch).first()["call_count"] == 3
    _export(spark, scratch, [{"call_time": at(DAY, 11, m)} for m in range(3)], "append")
    assert service.daily_counts(spark, scratch).first()["call_count"] == 6
    assert service.service_daily_metrics(spark, scratch).first()["total_calls"] == 6


def test_an_unreadable_manifest_leaves_the_version_before(spark, scratch):
    publish_snapshot(spark, scratch, {"t": TableSpec(spark.range(3))})
    write_text(spark, f"{scratch}/_manifests/00000002.json", "")
    assert read_snapshot(spark, scratch, "t").count() == 3
    publish_snapshot(spark, scratch, {"t": TableSpec(spark.range(5))})
    assert read_snapshot(spark, scratch, "t").count() == 5


def test_a_bookings_page_instead_of_a_file_keeps_the_old_bookings(spark, scratch):
    root, path = os.path.join(scratch, "out"), os.path.join(scratch, "bookings.parquet")
    rows = calls(spark, [{"call_time": at(DAY, 10), "queue_name": "sales_queue"}])
    good = LineReport(rows, SALES, DAY, surveys(spark, []), bookings(spark, [{"mobile": "6000000001", "booking_confirm_time": "2026-07-13 11:00"}]))
    storage.refresh(spark, good, root, "sales")
    with open(path, "w") as page:
        page.write("<html>Please sign in</html>")
    bad = LineReport(rows, SALES, DAY, surveys(spark, []), storage.read_bookings(spark, path))
    assert dict(storage.refresh(spark, bad, root, "sales"))["ingest_bookings"] == 1
    assert read_snapshot(spark, root, "ingest_bookings").count() == 1


def test_csv_rows_with_a_bad_time_are_set_aside_with_their_text(spark, scratch):
    path = os.path.join(scratch, "calls.csv")
    with open(path, "w") as f:
        f.write("call_id,call_time,call_type\n1,2026-07-13 10:00:00,x\n2,soon,x\n")
    done = storage.ingest_call_records(spark, path, os.path.join(scratch, "out"), "csv")
    assert done["quarantined"] == 1
    assert spark.read.parquet(done["quarantine"]).first()["call_time_text"] == "soon"


def test_a_corrected_export_replaces_dates_that_left_it(spark, scratch):
    out, path = os.path.join(scratch, "out"), os.path.join(scratch, "calls.parquet")
    for rows in ([{"call_time": at(DAY, 10)}, {"call_time": at(DAY - dt.timedelta(days=1), 10)}], [{"call_time": at(DAY, 10)}]):
        calls(spark, rows).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        stored = storage.ingest_call_records(spark, path, out)["calls"]
    assert spark.read.parquet(stored).count() == 1


def test_first_calls_ignore_the_session_time_zone(spark):
    missing_hour = dt.datetime(2027, 3, 14, 2, 30, 0, 500000)  # not a time in New York
    leads = calls(spark, [{"call_time": missing_hour}]).selectExpr("*", "to_date(call_time) AS call_date")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert conversion.first_calls(leads).first()["first_call_time"] == missing_hour.replace(microsecond=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_documents_keep_labels_apart_that_look_alike_when_joined(spark):
    severity = spark.createDataFrame([(DAY, 10, 5, 1.0, 1.0, "none")], "call_date date, call_hour int, call_count long, baseline double, pct double, severity string")
    drivers = spark.createDataFrame([(DAY, 10, "A", "B / C", 2), (DAY, 10, "A / B", "C", 3)], "call_date date, call_hour int, class string, code string, n long")
    codes = reports.intraday_documents(severity, drivers).first()["codes"]
    assert codes == {"A": {"B / C": {10: 2}}, "A / B": {"C": {10: 3}}}


@pytest.mark.parametrize(("n", "baseline", "pct", "band"), [(15, 12.0, 25, "red"), (23, 20.0, 15, "orange"), (17, 20.0, -15, "green"), (11, 10.0, 10, "none"), (10, 0.0, 100, "red"), (9, 9.94, None, None)])
def test_spike_codes_have_a_floor_and_bands(spark, n, baseline, pct, band):
    drivers = spark.createDataFrame([(DAY, 10, "A", "x", n, baseline)], "call_date date, call_hour int, class string, code string, n long, baseline double")
    rows = intraday.service_spike_codes(drivers, drivers.select("call_date", "call_hour", "class"), DAY).collect()
    assert [(r["pct"], r["band"]) for r in rows] == ([(pct, band)] if band else [])


def test_at_most_five_spike_codes_by_change(spark):
    rows = [(DAY, 10, "A", f"c{k}", 10 + k, 10.0) for k in range(7)]
    drivers = spark.createDataFrame(rows, "call_date date, call_hour int, class string, code string, n long, baseline double")
    got = intraday.service_spike_codes(drivers, drivers.select("call_date", "call_hour", "class").distinct(), DAY).orderBy("code_rank").collect()
    assert [r["code"] for r in got] == ["c6", "c5", "c4", "c3", "c2"]
