"""Bring the published service tables up to date after a new export, date by date.

No date's rows in these tables depend on another date's calls.  So a refresh
publishes a digest of each date's source rows beside its tables; a later run compares the
digests, recomputes the dates that differ and takes all others from the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import ts_ntz_lit
from callscope.plans.line import LineReport
from callscope.plans.storage import DIGESTS, service_tables
from callscope.sources.sinks import TableSpec, current_manifest, publish_snapshot, read_snapshot


def published_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the published dates.  A publication without digests gives its dates with null digests, which equal none."""
    if DIGESTS in (current_manifest(spark, root) or {"tables": {}})["tables"]:
        return read_snapshot(spark, root, DIGESTS)
    calls = read_snapshot(spark, root, "service_daily_metrics").select("call_date", F.col("total_calls").alias("n"), F.lit("calls").alias("source"))
    surveys = read_snapshot(spark, root, "service_daily_csat").select("call_date", F.col("total_surveyed").alias("n"), F.lit("surveys").alias("source"))
    return calls.unionByName(surveys).withColumn("digest", F.lit(None).cast("decimal(38,0)"))


def refresh_changed_dates(spark: SparkSession, report: LineReport, root: str) -> DataFrame:
    """Update what :func:`callscope.plans.storage.refresh` published under ``root`` to the report's calls and surveys.

    All tables become visible together as one version; without any change none is
    written.  Returns each date whose calls changed, with its rows before and after.
    """
    now = report.source_digests().persist()
    part = None
    try:
        key = ["source", "call_date"]
        before = published_digests(spark, root).select(*key, F.col("n").alias("n_before"), F.col("digest").alias("digest_before"))
        differs = ~F.col("digest").eqNullSafe(F.col("digest_before")) | ~F.col("n").eqNullSafe(F.col("n_before"))
        changed = before.join(now, key, "full").where(differs).orderBy("call_date").collect()  # bounded by the calendar
        calls = [r for r in changed if r["source"] == "calls"]
        surveyed = [r["call_date"] for r in changed if r["source"] == "surveys"]

        # Another reporting date moves the days that hourly counts cover.
        first = report.as_of - dt.timedelta(days=report.p.intraday_lookback_days)
        covered = {r["call_date"] for r in now.where((F.col("source") == "calls") & (F.col("call_date") >= F.lit(first))).collect()}
        hourly = {r["call_date"] for r in read_snapshot(spark, root, "hourly_counts").select("call_date").distinct().collect()}
        if changed or covered != hourly:
            stale = sorted({r["call_date"] for r in calls} | covered - hourly)
            # Four tables need these rows: they wait on disk, without the notes, so that the export is searched for them once.
            rows = _on_dates(report.line_calls, stale).drop("call_notes").persist(StorageLevel.DISK_ONLY)
            part = LineReport(rows, report.p, report.as_of, surveys=report.surveys)
            tables = {}
            for name, spec in service_tables(part).items():
                dates = surveyed if name == "service_daily_csat" else stale
                kept = read_snapshot(spark, root, name).where(~F.col("call_date").isin(dates))
                if name == "hourly_counts":
                    kept = kept.where(F.col("call_date") >= F.lit(first))
                fresh = spec.df.where(F.col("call_date").isin(dates))
                tables[name] = TableSpec(kept.unionByName(fresh), check=spec.check)
            publish_snapshot(spark, root, tables | {DIGESTS: TableSpec(now)})
        rows = [(r["call_date"], r["n_before"] or 0, r["n"] or 0) for r in calls]
        return spark.createDataFrame(rows, "call_date date, calls_before long, calls_after long")
    finally:
        now.unpersist()
        if part:
            part.release()
            part.calls.unpersist()


def _on_dates(calls: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Calls of the given dates; the range of their times reaches the Parquet reader."""
    if not dates:
        return calls.where(F.lit(False))
    time = F.col("call_time")
    inside = (time >= ts_ntz_lit(dates[0])) & (time < ts_ntz_lit(dates[-1] + dt.timedelta(days=1)))
    return calls.where(inside & F.to_date(time).isin(dates))
