"""Refreshing only the dates whose calls or surveys changed."""

import datetime as dt

from pyspark.sql import functions as F

from callscope.plans import changes, storage
from callscope.plans.line import LineReport
from callscope.profile import SERVICE
from callscope.sources.sinks import TableSpec, current_manifest, publish_snapshot, read_snapshot
from tests.builders import at, calls, surveys

TODAY = dt.date(2026, 7, 14)
TABLES = ("daily_counts", "service_daily_metrics", "hourly_counts", "service_daily_csat", "daily_repeat_callers")


def day(n: int) -> dt.date:
    return TODAY - dt.timedelta(days=n)


def call(n: int, **values) -> dict:
    return {"call_time": at(day(n), 9), "call_id": f"{n}", **values}


def published(spark, root: str) -> dict:
    return {name: sorted(map(repr, read_snapshot(spark, root, name).collect())) for name in TABLES}


def report(spark, rows, answers, as_of=TODAY):
    asked = [{"survey_id": k, "call_date_and_time": f"{day(k):%m/%d/%y} 9:00 AM", "feedback_input": a} for k, a in answers.items()]
    return LineReport(calls(spark, rows), SERVICE, as_of, surveys=surveys(spark, asked))


OLD = [call(1), call(1), call(2), call(3), call(4, user_id=None, user_name="x"), call(40), call(50)]
# An edit, a removed date, a value that moved to the next column, a new date and a repeated row.
NEW = [call(1), call(1), call(2, user_talk_time="00:09:00"), call(4, user_id="x", user_name=None), call(40), call(50), call(50), call(0)]


def test_changed_dates_equal_a_full_refresh(spark, tmp_path):
    root, full = str(tmp_path / "a"), str(tmp_path / "b")
    storage.refresh(spark, report(spark, OLD, {1: "5", 2: "1", 3: "4"}, day(1)), root, "service")
    before = published(spark, root)["service_daily_csat"]
    assert len(before) == 3
    later = {1: "5", 2: "4", 5: "5"}
    found = changes.refresh_changed_dates(spark, report(spark, NEW, later), root).collect()
    assert [tuple(r) for r in found] == [(day(50), 1, 2), (day(4), 1, 1), (day(3), 1, 0), (day(2), 1, 1), (TODAY, 0, 1)]
    storage.refresh(spark, report(spark, NEW, later), full, "service")
    assert published(spark, root) == published(spark, full)
    after = published(spark, root)["service_daily_csat"]
    assert len(after) == 3 and len(set(before) & set(after)) == 1

    version = current_manifest(spark, root)
    assert changes.refresh_changed_dates(spark, report(spark, NEW[::-1], later), root).count() == 0
    assert current_manifest(spark, root) == version

    # A full refresh into the same place, then by date again.
    storage.refresh(spark, report(spark, OLD, later), root, "service")
    assert changes.refresh_changed_dates(spark, report(spark, NEW, later), root).count() == 5
    assert published(spark, root) == published(spark, full)


def test_a_publication_without_digests_counts_as_changed_on_every_date(spark, tmp_path):
    root, full = str(tmp_path / "a"), str(tmp_path / "b")
    tables = storage.service_tables(report(spark, OLD, {3: "4"}))
    publish_snapshot(spark, root, {name: TableSpec(spec.df) for name, spec in tables.items()})
    found = changes.refresh_changed_dates(spark, report(spark, NEW, {2: "4"}), root).collect()
    assert [tuple(r)[1:] for r in found] == [(1, 2), (1, 1), (1, 1), (1, 0), (1, 1), (2, 2), (0, 1)]
    storage.refresh(spark, report(spark, NEW, {2: "4"}), full, "service")
    assert published(spark, root) == published(spark, full)


def test_rows_of_changed_dates_are_read_once_for_all_tables(spark, tmp_path):
    root = str(tmp_path)
    storage.refresh(spark, report(spark, OLD, {}), root, "service")
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    later = report(spark, NEW, {})
    later.calls = later.calls.where(counted("call_id"))
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert changes.refresh_changed_dates(spark, later, root).count() == 5
    # Every row once for the digests, and once more the five rows of changed dates.
    assert read.value == len(NEW) + 5
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= kept
