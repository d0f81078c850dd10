"""Streams equal batch on the same rows, across restarts and late arrivals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from callscope.plans.line import LineReport
from callscope.profile import SALES, SERVICE
from callscope.sources import read_table
from callscope.streaming import intraday as S
from tests.builders import at, calls

AS_OF = dt.date(2026, 7, 14)


def _split_source(spark, data_dir, folder, parts=4):
    """Write the call table as several files, the later ones holding older rows too."""
    raw = read_table(spark, data_dir, "calls").withColumn("_part", F.abs(F.hash("call_id", "call_time")) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        raw.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _copy(spark, src, dest):
    spark.read.parquet(src).write.mode("overwrite").parquet(dest)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_service_stream_equals_batch_across_restart(spark, sf001, scratch):
    parts = _split_source(spark, sf001, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    target, cp = os.path.join(scratch, "slots"), os.path.join(scratch, "cp")
    for i, batch in enumerate((parts[:2], parts[2:], [])):
        for p in batch:
            _copy(spark, p, os.path.join(inbox, os.path.basename(p)))
        os.makedirs(inbox, exist_ok=True)
        source = S.stream_source(spark, inbox + "/*", max_files_per_trigger=1)
        S.run_service_slots(spark, source, SERVICE, AS_OF, target, cp).awaitTermination()
    got = S.recent_slots(S.read_slots(spark, target, S.SERVICE_SLOT_SCHEMA), SERVICE, AS_OF, 8)
    batch = LineReport.from_dir(spark, sf001, SERVICE, AS_OF).slot_counts.withColumnRenamed("n", "call_count")
    cols = ["call_date", "call_hour", "class", "code", "call_count"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_sales_stream_agents_equal_batch(spark, sf001, scratch):
    parts = _split_source(spark, sf001, os.path.join(scratch, "parts"), parts=3)
    inbox = os.path.join(scratch, "inbox")
    for p in parts:
        _copy(spark, p, os.path.join(inbox, os.path.basename(p)))
    target, cp = os.path.join(scratch, "slots"), os.path.join(scratch, "cp")
    S.run_sales_slots(spark, S.stream_source(spark, inbox + "/*", 1), SALES, AS_OF, target, cp).awaitTermination()
    got = S.recent_slots(S.read_slots(spark, target, S.SALES_SLOT_SCHEMA), SALES, AS_OF, 8)
    r = LineReport.from_dir(spark, sf001, SALES, AS_OF)
    recent = r.recent(8)
    calls_per = recent.groupBy("call_date", "call_hour").agg(F.count(F.lit(1)).alias("call_count"))
    batch = calls_per.join(r.hourly_agents, ["call_date", "call_hour"], "left").fillna(0, ["agents_on_call"])
    cols = ["call_date", "call_hour", "call_count", "agents_on_call"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_stream_flags_equal_batch(spark, sf001, scratch):
    parts = _split_source(spark, sf001, os.path.join(scratch, "parts"), parts=2)
    inbox = os.path.join(scratch, "inbox")
    for p in parts:
        _copy(spark, p, os.path.join(inbox, os.path.basename(p)))
    root = os.path.join(scratch, "flags")
    S.run_spike_flags(
        spark, S.stream_source(spark, inbox + "/*", 1), SERVICE, AS_OF,
        os.path.join(root, "slots"), os.path.join(root, "flags"), os.path.join(root, "cp"),
    ).awaitTermination()
    got = S.read_slots(spark, os.path.join(root, "flags"), S.FLAG_SCHEMA)
    batch = LineReport.from_dir(spark, sf001, SERVICE, AS_OF).hourly_severity
    cols = ["call_date", "call_hour", "call_count", "baseline", "severity"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_calls_after_midnight_and_an_aged_table_equal_batch(spark, scratch):
    """The first run's reporting date must not cost the next day its early calls."""
    next_day = AS_OF + dt.timedelta(days=1)
    days = [AS_OF - dt.timedelta(days=k) for k in range(8, -1, -1)]
    first = [{"call_time": at(d, 10, m)} for d in days for m in range(4)] + [{"call_time": at(next_day, 0, 5)}]
    second = [{"call_time": at(next_day, 10, m)} for m in range(9)]
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "flags")
    for name, rows, as_of in (("a", first, AS_OF), ("b", second, next_day)):
        calls(spark, rows).coalesce(1).write.parquet(os.path.join(inbox, name))
        S.run_spike_flags(
            spark, S.stream_source(spark, inbox + "/*", 1), SERVICE, as_of,
            os.path.join(root, "slots"), os.path.join(root, "flags"), os.path.join(root, "cp"),
        ).awaitTermination()
    slots = S.read_slots(spark, os.path.join(root, "slots"), S.TOTAL_SLOT_SCHEMA)
    assert slots.filter((F.col("call_date") == next_day) & (F.col("call_hour") == 0)).first()["call_count"] == 1
    got = S.read_slots(spark, os.path.join(root, "flags"), S.FLAG_SCHEMA)
    batch = LineReport(calls(spark, first + second), SERVICE, next_day).hourly_severity
    cols = ["call_date", "call_hour", "call_count", "baseline", "severity"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_one_call_stamped_weeks_ahead_costs_no_other_call(spark, scratch):
    """Ordinary calls that come after it, before and after a restart, count in all three streams."""
    day = AS_OF - dt.timedelta(days=1)
    batches = [
        [{"call_time": at(AS_OF + dt.timedelta(days=50), 9)}, {"call_time": at(day, 9)}],
        [{"call_time": at(day, 10)}, {"call_time": at(day, 10, 1), "user_id": "b"}],
        [{"call_time": at(day, 10, 2), "user_id": "b"}, {"call_time": at(day - dt.timedelta(days=6), 23)}],
    ]
    both = [{**r, "queue_name": q} for rows in batches for r in rows for q in ("high_pain_queue", "sales_queue")]
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    for k in range(3):
        calls(spark, both[4 * k : 4 * k + 4]).coalesce(1).write.parquet(os.path.join(inbox, str(k)))
        if k == 0:
            continue  # the second start reads one old and one new file, the third only a new one
        source = S.stream_source(spark, inbox + "/*", 1)
        S.run_service_slots(spark, source, SERVICE, AS_OF, f"{root}/a", f"{root}/a-cp").awaitTermination()
        S.run_sales_slots(spark, source, SALES, AS_OF, f"{root}/b", f"{root}/b-cp").awaitTermination()
        S.run_spike_flags(spark, source, SERVICE, AS_OF, f"{root}/c", f"{root}/flags", f"{root}/c-cp").awaitTermination()
    report = LineReport(calls(spark, both), SERVICE, AS_OF)
    service = S.recent_slots(S.read_slots(spark, f"{root}/a", S.SERVICE_SLOT_SCHEMA), SERVICE, AS_OF, 8)
    cols = ["call_date", "call_hour", "class", "code", "call_count"]
    assert _rows(service, cols) == _rows(report.slot_counts.withColumnRenamed("n", "call_count"), cols)
    sales = S.recent_slots(S.read_slots(spark, f"{root}/b", S.SALES_SLOT_SCHEMA), SALES, AS_OF, 8)
    assert _rows(sales, ["call_date", "call_hour", "call_count", "agents_on_call"]) == [(day - dt.timedelta(days=6), 23, 1, 1), (day, 9, 1, 1), (day, 10, 3, 2)]
    cols = ["call_date", "call_hour", "call_count", "baseline", "severity"]
    assert _rows(S.read_slots(spark, f"{root}/flags", S.FLAG_SCHEMA), cols) == _rows(report.hourly_severity, cols)


def test_a_replayed_batch_is_not_added_twice(spark, scratch):
    """A run that stopped after publishing a batch, but before its checkpoint noted that, gets the batch again."""
    inbox, target, checkpoint = (os.path.join(scratch, name) for name in ("inbox", "slots", "cp"))
    rows = calls(spark, [{"call_time": at(AS_OF, 9)}, {"call_time": at(AS_OF, 9, 5)}])
    rows.coalesce(1).write.parquet(os.path.join(inbox, "a"))
    S.run_service_slots(spark, S.stream_source(spark, inbox + "/*"), SERVICE, AS_OF, target, checkpoint).awaitTermination()
    sink = S.SlotSink(target, checkpoint, S.SERVICE_SLOT_SCHEMA, AS_OF, lambda calls: S.service_slot_counts(calls, SERVICE))
    batch = S.scoped_stream(rows, SERVICE, AS_OF, 8)
    for batch_id, expected in ((0, 2), (1, 4), (1, 4)):
        sink(batch, batch_id)
        assert _rows(S.read_slots(spark, target, S.SERVICE_SLOT_SCHEMA), ["call_count"]) == [(expected,)]
