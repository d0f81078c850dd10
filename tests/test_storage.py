"""Snapshots, partitioned rewrites, ingest reruns and export round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callscope.plans.line import LineReport
from callscope.plans.storage import clean_call_records, ingest_call_records, refresh, write_month_reports
from callscope.profile import SERVICE
from callscope.sources import read_table
from callscope.sources.schemas import CALLS_SCHEMA, DRILL_COLUMNS
from callscope.sources.sinks import (
    PublishError,
    TableSpec,
    current_manifest,
    export_csv,
    export_json,
    publish_snapshot,
    read_csv_export,
    read_json_export,
    read_snapshot,
)
from tests.builders import at, calls


def test_failed_publish_keeps_previous_version(spark, scratch):
    root = os.path.join(scratch, "snap")
    good = spark.range(5).withColumnRenamed("id", "x")
    publish_snapshot(spark, root, {"t": TableSpec(good, check=lambda n: n > 0)})
    empty = spark.range(0).withColumnRenamed("id", "x")
    with pytest.raises(PublishError):
        publish_snapshot(spark, root, {"t": TableSpec(empty, check=lambda n: n > 0)})
    assert read_snapshot(spark, root, "t").count() == 5
    assert current_manifest(spark, root)["version"] == 1


def test_soft_table_keeps_previous_version(spark, scratch):
    root = os.path.join(scratch, "snap")
    publish_snapshot(spark, root, {"a": TableSpec(spark.range(3)), "b": TableSpec(spark.range(4), required=False)})
    rows = publish_snapshot(
        spark, root,
        {"a": TableSpec(spark.range(7)), "b": TableSpec(spark.range(0), check=lambda n: n > 0, required=False)},
    )
    assert dict(rows) == {"a": 7, "b": 4}
    assert read_snapshot(spark, root, "a").count() == 7
    assert read_snapshot(spark, root, "b").count() == 4


def test_refresh_is_repeatable(spark, sf0001, scratch):
    root = os.path.join(scratch, "service")
    report = LineReport.from_dir(spark, sf0001, SERVICE)
    first = dict(refresh(spark, report, root, "service"))
    before = current_manifest(spark, root)
    second = dict(refresh(spark, report, root, "service"))
    assert first == second
    assert set(first) == {"daily_counts", "service_daily_metrics", "hourly_counts", "service_daily_csat", "daily_repeat_callers"}
    m = current_manifest(spark, root)
    assert m["version"] == 2
    a = spark.read.parquet(before["tables"]["daily_counts"]["path"])
    b = read_snapshot(spark, root, "daily_counts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_replaces_and_quarantines(spark, scratch):
    src = os.path.join(scratch, "raw")
    rows = [
        {"call_time": at(dt.date(2026, 5, 1), 9)},
        {"call_time": at(dt.date(2026, 5, 2), 9), "user_talk_time": "25:61:00"},
        {"call_time": None},
        {"call_id": None, "call_time": at(dt.date(2026, 5, 2), 9)},
    ]
    calls(spark, rows).write.parquet(src)
    out = os.path.join(scratch, "ingested")
    for _ in range(2):
        res = ingest_call_records(spark, src, out)
    got = spark.read.parquet(res["calls"])
    assert got.count() == 2 and res["quarantined"] == 2
    assert sorted(r.call_date for r in got.select("call_date").collect()) == [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    assert got.filter(F.col("call_date") == dt.date(2026, 5, 2)).first().talk_sec is None


def test_monthly_reports_overwrite_only_their_months(spark, scratch):
    path = os.path.join(scratch, "reports")
    schema = "month date, level int, l1 string, l2 string, period string, call_count_avg double"
    m1, m2 = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    write_month_reports(spark.createDataFrame([(m1, 0, None, None, "mtd", 1.0), (m2, 0, None, None, "mtd", 2.0)], schema), path)
    write_month_reports(spark.createDataFrame([(m2, 0, None, None, "mtd", 5.0)], schema), path)
    got = {r.month: r.call_count_avg for r in spark.read.parquet(path).collect()}
    assert got == {m1: 1.0, m2: 5.0}


def test_exports_round_trip_awkward_text(spark, scratch):
    # Made-up notes with commas, quotes, newlines, padding and non-ASCII text.
    notes = ['a,b "quoted"\nsecond line', "  padded  ", "", None, "señal ठीक Grüße", "x" * 5000]
    rows = [{"call_time": at(dt.date(2026, 5, 1), 9, i, 123456 % (i + 1)), "call_notes": n, "acw_duration": "" if i % 2 else None}
            for i, n in enumerate(notes)]
    df = calls(spark, rows).select(*DRILL_COLUMNS)
    by_name = {f.name: f for f in CALLS_SCHEMA.fields}
    from pyspark.sql.types import StructType

    schema = StructType([by_name[c] for c in DRILL_COLUMNS])
    csv_path, json_path = os.path.join(scratch, "csv"), os.path.join(scratch, "json")
    export_csv(df, csv_path)
    export_json(df, json_path)
    for back in (read_csv_export(spark, csv_path, schema), read_json_export(spark, json_path, schema)):
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    text = ""
    for f in sorted(os.listdir(json_path)):
        if f.endswith(".json"):
            with open(os.path.join(json_path, f)) as fh:
                text += fh.read()
    assert '"call_notes":null' in text


def test_clean_call_records_keeps_dirty_text(spark, sf0001):
    raw = read_table(spark, sf0001, "calls")
    good, bad = clean_call_records(raw)
    assert good.count() + bad.count() == raw.count()


def test_read_rollup_casts_fills_defaults_and_tolerates_missing_optional(spark, scratch):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from callscope.sources import read_rollup

    schema = StructType([
        StructField("call_date", StringType()),
        StructField("total_calls", LongType()),
        StructField("avg_aht_sec", DoubleType()),
        StructField("low_pain_calls", LongType()),
    ])
    path = os.path.join(scratch, "metrics")
    # An older saved table: counts as text, one column not yet present.
    spark.createDataFrame(
        [("2026-07-01", "12", "95.5"), ("2026-07-02", "n/a", None)],
        "call_date string, total_calls string, avg_aht_sec string",
    ).write.parquet(path)
    got = read_rollup(spark, path, schema, defaults={"low_pain_calls": 0})
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schema]
    assert sorted(got.collect()) == [("2026-07-01", 12, 95.5, 0), ("2026-07-02", None, None, 0)]

    missing = os.path.join(scratch, "absent")
    assert read_rollup(spark, missing, schema, required=False).count() == 0
    with pytest.raises(FileNotFoundError):
        read_rollup(spark, missing, schema)


def test_missing_bookings_download_reads_as_empty(spark, scratch):
    from callscope.sources import read_bookings

    assert read_bookings(spark, os.path.join(scratch, "no-such-download.parquet")).count() == 0


def _rounded(rows):
    return sorted(
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
    )


def test_reports_from_ingested_calls_equal_reports_from_the_export(spark, odd, scratch):
    from callscope.profile import SALES

    res = ingest_call_records(spark, os.path.join(odd, "calls.parquet"), os.path.join(scratch, "ingest"))
    ingested = spark.read.parquet(res["calls"])
    raw = read_table(spark, odd, "calls")
    as_of = dt.date(2026, 7, 14)
    tables = {
        SERVICE: ["daily_counts", "daily_metrics", "daily_repeat_callers", "rollup", "monthly_spikes", "hourly_severity"],
        SALES: ["daily_counts", "daily_metrics", "rollup", "monthly_spikes", "hourly_tiered_spikes", "first_calls"],
    }
    for profile, names in tables.items():
        from_export = LineReport(raw, profile, as_of)
        from_ingest = LineReport(ingested, profile, as_of)
        for name in names:
            a, b = getattr(from_export, name), getattr(from_ingest, name)
            assert a.columns == b.columns, name
            assert _rounded(a.collect()) == _rounded(b.collect()), (profile.name, name)


def test_ingested_calls_are_pruned_by_date(spark, odd, scratch):
    res = ingest_call_records(spark, os.path.join(odd, "calls.parquet"), os.path.join(scratch, "ingest"))
    report = LineReport(spark.read.parquet(res["calls"]), SERVICE, dt.date(2026, 7, 14))
    plan = report.hourly_counts._jdf.queryExecution().executedPlan().toString()
    # The intraday lookback reads nine date folders, not the whole history.
    assert "PartitionFilters: [isnotnull(call_date" in plan
    assert ">= 2026-07-06)" in plan and "<= 2026-07-14)" in plan


def test_csv_download_binds_columns_by_name(spark, scratch):
    from callscope.operators.conversion import clean_bookings
    from callscope.sources import read_bookings

    # A made-up download: columns in another order, an extra column, a repeated
    # row, an unreadable time and a short number.
    path = os.path.join(scratch, "bookings.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("plan_code,booking_confirm_time,extra,mobile,booking_id,booking_channel\n")
        f.write("M-200,2026-5-3 9:07,x,+91 90000-00001,1,app\n")
        f.write("M-200,2026-5-3 9:07,x,+91 90000-00001,1,app\n")
        f.write("TRIAL,pending,y,9000000002,2,web\n")
        f.write("M-200, 2026-05-04 10:00:30 ,z,555,3,agent\n")
    df = read_bookings(spark, path, fmt="csv")
    assert df.columns == ["booking_id", "mobile", "booking_confirm_time", "booking_channel", "plan_code"]
    assert sorted(r.booking_id for r in df.collect()) == [1, 1, 2, 3]
    got = [(r.phone_key, r.booking_time) for r in clean_bookings(df).collect()]
    assert got == [("9000000001", dt.datetime(2026, 5, 3, 9, 7))]


def test_refresh_from_ingested_calls_publishes_the_same_counts(spark, odd, scratch):
    res = ingest_call_records(spark, os.path.join(odd, "calls.parquet"), os.path.join(scratch, "ingest"))
    surveys_df = read_table(spark, odd, "surveys")
    as_of = dt.date(2026, 7, 14)
    from_export = refresh(
        spark, LineReport(read_table(spark, odd, "calls"), SERVICE, as_of, surveys=surveys_df),
        os.path.join(scratch, "a"), "service",
    )
    from_ingest = refresh(
        spark, LineReport(spark.read.parquet(res["calls"]), SERVICE, as_of, surveys=surveys_df),
        os.path.join(scratch, "b"), "service",
    )
    assert sorted(from_export) == sorted(from_ingest)
