"""Service-line tables, one function per table, each ``(spark, data_dir)``.

``data_dir`` is a folder holding the exports as ``calls.parquet``,
``surveys.parquet`` and ``bookings.parquet``.  The reporting date defaults to
:data:`callscope.plans.DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import intraday
from callscope.operators.drill import Cell
from callscope.plans import DEFAULT_AS_OF
from callscope.plans.line import LineReport
from callscope.profile import SERVICE, SERVICE_WORKBOOK

# Report cell used by the service drill-through job when none is given.
DEFAULT_SERVICE_CELL = Cell(level=2, l1="Connectivity Issues", l2="No Internet", month=dt.date(2026, 6, 1))


def report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> LineReport:
    return LineReport.from_dir(spark, data_dir, SERVICE, as_of)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service calls per day by cleaned reason class and code."""
    return report(spark, data_dir).daily_counts


def service_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, missed calls, handle time, agents and low-priority queue calls."""
    return report(spark, data_dir).daily_metrics


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service calls by date, hour, class and code over the last eight days and today."""
    return report(spark, data_dir).hourly_counts


def service_daily_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys offered, answered and satisfied per day."""
    return report(spark, data_dir).daily_csat


def daily_repeat_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique callers, their calls and repeat callers per day."""
    return report(spark, data_dir).daily_repeat_callers


def align_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPI inputs aligned to the call calendar."""
    return report(spark, data_dir).align_daily


def rollup_hierarchy_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts at total, class and class-code level."""
    return report(spark, data_dir).rollup


def observed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with a service call and the number of such dates per month."""
    return report(spark, data_dir).calendar


def discover_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hierarchy nodes seen in the history."""
    return report(spark, data_dir).taxonomy


def fill_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's count on every observed date, 0 where it had no calls."""
    return report(spark, data_dir).day_grid


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per observed day by node and month: month to date and whole month."""
    return report(spark, data_dir).monthly_averages


def monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date calls per day against the baseline month, with spike flags."""
    return report(spark, data_dir).monthly_spikes


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's daily count against its month-to-date average."""
    return report(spark, data_dir).daily_spikes


def baseline_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline averages (with the configured override) beside full previous-month averages."""
    return report(spark, data_dir).baseline_override


def monthly_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per observed day by class and month, with a total row."""
    return report(spark, data_dir).class_trend


def workbook_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class trend as the workbook shows it (total rounded once)."""
    return LineReport.from_dir(spark, data_dir, SERVICE_WORKBOOK).class_trend


def workbook_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook's monthly count report: today in MTD, no baseline override."""
    return LineReport.from_dir(spark, data_dir, SERVICE_WORKBOOK).monthly_spikes


def rank_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display order of the classes present in history."""
    return report(spark, data_dir).class_ranks


def unlisted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes present in history that no configured order lists."""
    return report(spark, data_dir).unlisted_classes


def rank_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of codes within each class and month."""
    return report(spark, data_dir).rank_children


def top_code_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 busiest codes with calls per observed day by month."""
    return report(spark, data_dir).top_code_trend


def filter_trend(spark: SparkSession, data_dir: str, cls: str = "Connectivity Issues") -> DataFrame:
    """Top-code trend rows belonging to one class."""
    return report(spark, data_dir).filter_trend(cls)


def month_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight biggest spikes per shown month among classes and codes."""
    return report(spark, data_dir).month_highlights


def recent_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top spikes of the latest month over yesterday and the day before."""
    return report(spark, data_dir).recent_highlights


def search_labels(spark: SparkSession, data_dir: str, text: str = "refund") -> DataFrame:
    """Taxonomy rows whose own label contains ``text``; totals always kept."""
    from callscope.operators.hierarchy import search_labels as search

    return search(report(spark, data_dir).taxonomy, text)


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).period_means()


def missed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).missed_rate()


def transfer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).transfer_rate()


def csat_rate_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).csat_rate()


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).repeat_rate()


def queue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).queue_share()


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).month_summary


def today_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).today_summary()


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).overall_summary()


def drill_service(spark: SparkSession, data_dir: str, cell: Cell = DEFAULT_SERVICE_CELL) -> DataFrame:
    """Raw calls behind one report cell."""
    return report(spark, data_dir).drill(cell)


def drill_preview(spark: SparkSession, data_dir: str, cell: Cell = DEFAULT_SERVICE_CELL, n: int = 500) -> DataFrame:
    """Newest ``n`` calls of a cell with the full row count."""
    from callscope.operators.drill import drill_preview as preview

    return preview(drill_service(spark, data_dir, cell), n)


def fill_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).hour_grid.select("call_date", "call_hour", "call_count")


def hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).hourly_baseline.select("call_date", "call_hour", "baseline", "baseline_1dp")


def hourly_severity_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).hourly_severity


def driver_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).driver_baselines


def intraday_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).intraday_pace()


def service_spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).service_spike_drivers()


def active_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).active_labels()


def phone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-digit caller keys of every call with a usable number."""
    from callscope.operators.conversion import phone_keys as keys
    from callscope.sources import read_table

    return keys(read_table(spark, data_dir, "calls"))


def month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from callscope.operators.reports import month_matrix as matrix

    r = report(spark, data_dir)
    return matrix(r.monthly_spikes, r.daily_spikes, r.p)




def intraday_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per lookback date for the intraday view."""
    from callscope.operators.reports import intraday_documents as documents

    r = report(spark, data_dir)
    return documents(r.hourly_severity, r.driver_baselines)


def hour_matrix(spark: SparkSession, data_dir: str, chosen: dt.date | None = None) -> DataFrame:
    """Hours against baseline, the chosen date (default: the reporting date) and earlier dates."""
    from callscope.operators.reports import hour_matrix as matrix

    r = report(spark, data_dir)
    return matrix(r.hourly_severity, chosen or r.as_of)


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered month series per class for charting."""
    from callscope.operators.reports import trend_series as series

    return series(report(spark, data_dir).class_trend)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the monthly and daily count cells and the month summary, with headings."""
    from callscope.operators.reports import format_report as fmt

    r = report(spark, data_dir)
    return fmt(r.monthly_spikes, r.month_summary, r.p, r.daily_spikes)


def kpi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (month, KPI, column): MTD, baseline and each observed day."""
    from callscope.operators.reports import kpi_matrix as matrix

    r = report(spark, data_dir)
    return matrix(r.daily_kpis(), r.period_kpis())


def service_spike_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes behind each class that drives one of today's spiking hours."""
    r = report(spark, data_dir)
    return intraday.service_spike_codes(r.driver_baselines, r.service_spike_drivers(), r.as_of)


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and edited versions among each day's call rows, which inflate its counts."""
    return report(spark, data_dir).repeated_records()
