"""Ingest, publish, refresh and export jobs.

Each registered job takes ``(spark, data_dir)``, writes under a fresh folder
of the session's shared work area (see :mod:`callscope.session`) and returns
what it wrote, read back.  The underlying functions take explicit output
paths for production use.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callscope.functions import parse_booking_time, phone_key
from callscope.operators import calls as C
from callscope.operators import conversion as CV
from callscope.operators import daily as D
from callscope.operators.reports import kpi_matrix, month_matrix
from callscope.plans import DEFAULT_AS_OF
from callscope.plans import service as service_plans
from callscope.plans.line import LineReport
from callscope.profile import SALES, SERVICE
from callscope.session import work_dir
from callscope.sources import table_path
from callscope.sources.readers import read_bookings, read_calls, read_rollup, read_surveys
from callscope.sources.schemas import CALLS_SCHEMA, DRILL_COLUMNS
from callscope.sources.sinks import (
    TableSpec,
    current_manifest,
    export_csv,
    export_json,
    publish_snapshot as publish,
    read_csv_export,
    read_json_export,
    write_partitioned,
)

log = logging.getLogger(__name__)

INGESTED_CALL_COLUMNS = (
    "call_id", "call_time", "call_date", "call_hour", "call_type", "queue_name", "phone",
    "user_id", "class", "code", "talk_sec", "acw_sec", "ivr_sec",
)


# ---- ingest -----------------------------------------------------------------


def clean_call_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw call records into (clean rows, quarantined rows).

    Only a missing id or an unreadable call time quarantines a row; dirty text
    never drops one, and repeated rows stay.
    """
    bad = F.col("call_id").isNull() | F.col("call_time").isNull()
    good = raw.filter(~bad).drop("call_time_text")
    good = C.add_durations(C.clean_dispositions(C.add_calendar(good))).drop("month")
    return good, raw.filter(bad)


def ingest_call_records(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> dict:
    """Read the call export with its declared schema, quarantine rows without id
    or time, and store the cleaned calls by ``call_date``.

    An export is complete, so it replaces all that ``out`` held, dates that left
    the export included.  Quarantined CSV rows keep the text of their call time.
    """
    good, bad = clean_call_records(read_calls(spark, source, fmt, keep_text=("call_time",)))
    counts = dict(publish(spark, out, {"calls": TableSpec(good, partition_by=("call_date",)), "quarantine": TableSpec(bad)}))
    if counts["quarantine"]:
        log.warning("quarantined %d call rows without id or time", counts["quarantine"])
    return {"calls": _path(spark, out, "calls"), "quarantine": _path(spark, out, "quarantine"), "quarantined": counts["quarantine"]}


def _path(spark: SparkSession, out: str, table: str) -> str:
    return current_manifest(spark, out)["tables"][table]["path"]


def ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned call records stored by call date, read back."""
    out = work_dir(spark, "ingest_calls")
    res = ingest_call_records(spark, table_path(data_dir, "calls"), out)
    return spark.read.parquet(res["calls"]).select(*INGESTED_CALL_COLUMNS)


def ingest_survey_records(spark: SparkSession, source: str, out: str) -> dict:
    """Parse survey call times; drop and count unparseable rows; write by survey date."""
    s = D.clean_surveys(read_surveys(spark, source))
    good = s.filter(F.col("survey_time").isNotNull()).select(
        "survey_id", "survey_time", "survey_date", "source_campaign", "queue_name", "feedback_input"
    )
    kept = dict(publish(spark, out, {"surveys": TableSpec(good, partition_by=("survey_date",))}))["surveys"]
    dropped = spark.read.parquet(source).count() - kept
    if dropped:
        log.warning("dropped %d survey rows with an unreadable call time", dropped)
    return {"surveys": _path(spark, out, "surveys"), "dropped": dropped}


def ingest_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest_surveys")
    res = ingest_survey_records(spark, table_path(data_dir, "surveys"), out)
    return spark.read.parquet(res["surveys"]).select(
        "survey_id", "survey_time", "survey_date", "source_campaign", "queue_name", "feedback_input"
    )


def ingest_booking_records(spark: SparkSession, source: str | None, out: str) -> dict:
    """Distinct valid bookings keyed by phone; a missing or empty download is no bookings."""
    raw = read_bookings(spark, source)
    clean = CV.clean_bookings(raw)
    clean.write.mode("overwrite").parquet(f"{out}/bookings")
    kept_raw = raw.select(
        phone_key(F.col("mobile")).alias("k"), parse_booking_time(F.col("booking_confirm_time")).alias("t")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("k").isNull() | F.col("t").isNull()).alias("bad")).first()
    if kept_raw["bad"]:
        log.warning("dropped %d booking rows with an unusable phone or time", kept_raw["bad"])
    return {"bookings": f"{out}/bookings", "rows": kept_raw["n"], "dropped": kept_raw["bad"]}


def ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest_bookings")
    res = ingest_booking_records(spark, table_path(data_dir, "bookings"), out)
    return spark.read.parquet(res["bookings"])


# ---- publish and refresh ----------------------------------------------------


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)


#: Published beside the service tables: what each date was computed from.
DIGESTS = "date_digests"


def service_tables(report: LineReport) -> dict[str, TableSpec]:
    """The service line's published tables; daily counts must not be empty."""
    return {
        "daily_counts": TableSpec(report.daily_counts, check=lambda n: n > 0),
        "service_daily_metrics": TableSpec(report.daily_metrics),
        "hourly_counts": TableSpec(report.hourly_counts),
        "service_daily_csat": TableSpec(report.daily_csat),
        "daily_repeat_callers": TableSpec(report.daily_repeat_callers),
    }


def sales_tables(report: LineReport) -> dict[str, TableSpec]:
    """The sales line's published tables; a bad bookings download only warns."""
    return {
        "sales_daily_counts": TableSpec(report.daily_counts, check=lambda n: n > 0),
        "sales_daily_metrics": TableSpec(report.daily_metrics),
        "hourly_counts": TableSpec(report.hourly_counts),
        "hourly_agents": TableSpec(report.hourly_agents),
        "sales_daily_csat": TableSpec(report.daily_csat),
        "first_calls": TableSpec(report.first_calls),
        "ingest_bookings": TableSpec(report.clean_bookings, check=lambda n: n > 0, required=False),
    }


def refresh(spark: SparkSession, report: LineReport, root: str, line: str) -> list[tuple[str, int]]:
    """Recompute and publish all of a line's tables as one version.

    Repeatable: it is also the repair path for late or edited rows.  The
    scoped calls are not cached: each table's scan reads only its own columns
    with the line's filters pushed to Parquet, which at scale costs less than
    keeping every scoped row (notes included) in executor memory and disk.

    The service line also keeps digests of each date's source rows, from which
    :func:`callscope.plans.changes.refresh_changed_dates` goes on.
    """
    specs = service_tables(report) | {DIGESTS: TableSpec(report.source_digests())} if line == "service" else sales_tables(report)
    try:
        return [(name, rows) for name, rows in publish(spark, root, specs) if name != DIGESTS]
    finally:
        report.release()


def service_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    root = work_dir(spark, "service_refresh")
    rows = refresh(spark, LineReport.from_dir(spark, data_dir, SERVICE, as_of), root, "service")
    return _counts_frame(spark, rows)


def sales_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    root = work_dir(spark, "sales_refresh")
    rows = refresh(spark, LineReport.from_dir(spark, data_dir, SALES, as_of), root, "sales")
    return _counts_frame(spark, rows)


def published_service_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> LineReport:
    """A service report that starts from the tables published under ``root``, not from calls or surveys.

    Only the daily counts are required; another table that is missing reads as
    empty, and metrics saved without agents or low-priority calls have 0 there.
    """
    tables = (current_manifest(spark, root) or {"tables": {}})["tables"]

    def read(name: str, columns: str, **options) -> DataFrame:
        path = tables[name]["path"] if name in tables else f"{root}/{name}"
        return read_rollup(spark, path, StructType.fromDDL(columns), **options)

    report = LineReport(None, SERVICE, as_of)
    report.daily_counts = read("daily_counts", "call_date date, disposition_class string, disposition_code string, call_count long")
    report.daily_metrics = read(
        "service_daily_metrics",
        "call_date date, total_calls long, missed_calls long, avg_aht_sec double, agents_logged long, low_pain_calls long",
        defaults={"agents_logged": 0, "low_pain_calls": 0}, required=False,
    )
    report.daily_csat = read("service_daily_csat", "call_date date, total_surveyed long, total_responded long, csat_satisfied long", required=False)
    report.daily_repeat_callers = read("daily_repeat_callers", "call_date date, unique_callers long, total_calls long", required=False)
    return report


def report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service tables, then build the monthly counts and KPIs from them alone."""
    root = work_dir(spark, "report_from_snapshot")
    refresh(spark, LineReport.from_dir(spark, data_dir, SERVICE), root, "service")
    r = published_service_report(spark, root)
    nodes = month_matrix(r.monthly_spikes, r.daily_spikes, r.p)
    counts = nodes.select(F.lit("counts").alias("report"), "month", "level", "l1", "l2", "period", F.col("call_count_avg").cast("double").alias("value"))
    kpis = kpi_matrix(r.daily_kpis(), r.period_kpis()).select(F.lit("kpis").alias("report"), "month", F.col("kpi").alias("l1"), "period", "value")
    return counts.unionByName(kpis, allowMissingColumns=True)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service daily counts as a checked snapshot and report its row count."""
    root = work_dir(spark, "publish_snapshot")
    r = service_plans.report(spark, data_dir)
    rows = publish(spark, root, {"daily_counts": TableSpec(r.daily_counts, check=lambda n: n > 0)})
    return _counts_frame(spark, rows)


# ---- reports and exports ----------------------------------------------------


def write_month_reports(matrix: DataFrame, path: str) -> None:
    """One partition per month; only the months present are overwritten."""
    write_partitioned(matrix, path, ["month"])


def write_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    r = service_plans.report(spark, data_dir)
    matrix = month_matrix(r.monthly_spikes, r.daily_spikes, r.p).drop("is_spike")
    path = f"{work_dir(spark, 'monthly_reports')}/month_matrix"
    write_month_reports(matrix, path)
    return spark.read.parquet(path).select("month", "level", "l1", "l2", "period", "call_count_avg")


def _drill_schema() -> StructType:
    by_name = {f.name: f for f in CALLS_SCHEMA.fields}
    return StructType([by_name[c] for c in DRILL_COLUMNS])


def export_drill_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every drill row as header CSV and read it back."""
    path = f"{work_dir(spark, 'drill_csv')}/drill"
    export_csv(service_plans.drill_service(spark, data_dir), path)
    return read_csv_export(spark, path, _drill_schema())


def export_drill_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every drill row as JSON lines (null fields kept) and read it back."""
    path = f"{work_dir(spark, 'drill_json')}/drill"
    export_json(service_plans.drill_service(spark, data_dir), path)
    return read_json_export(spark, path, _drill_schema())


__all__ = [
    "ingest_calls",
    "ingest_surveys",
    "ingest_bookings",
    "publish_snapshot",
    "service_refresh",
    "sales_refresh",
    "write_monthly_reports",
    "export_drill_csv",
    "export_drill_json",
]
