"""Sales-line tables, one function per table, each ``(spark, data_dir)``.

The sales line scopes calls by dated queue rules, merges sales-like classes
(some spellings only from a cutover date), excludes service-only reasons,
keeps a third hierarchy level under the sales group and adds call-to-booking
conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import intraday, kpis, reports
from callscope.operators.drill import Cell
from callscope.plans import DEFAULT_AS_OF
from callscope.plans.line import LineReport
from callscope.profile import SALES, SALES_WORKBOOK

# Report cell used by the sales drill-through job when none is given.
DEFAULT_SALES_CELL = Cell(
    level=3, l1="Sales Queue", l2="Sale_Coverage Check", l3="Serviceable", month=dt.date(2026, 6, 1)
)


def report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> LineReport:
    return LineReport.from_dir(spark, data_dir, SALES, as_of)


def sales_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales calls per day by cleaned reason class and code."""
    return report(spark, data_dir).daily_counts


def sales_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, missed calls, handle time, agents and queue wait."""
    return report(spark, data_dir).daily_metrics


def sales_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales calls by date, hour, class and code over the last eight days and today."""
    return report(spark, data_dir).hourly_counts


def hourly_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct answering agents per date and hour."""
    return report(spark, data_dir).hourly_agents


def sales_daily_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys sent, numeric answers, satisfied and rounded satisfaction per day."""
    return report(spark, data_dir).daily_csat


def first_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-days: each caller's first sales-like call per day."""
    return report(spark, data_dir).first_calls


def ingest_bookings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid bookings keyed by phone."""
    return report(spark, data_dir).clean_bookings


def converted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-days followed by a booking from the same phone within seven days."""
    return report(spark, data_dir).converted_leads


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).conversion_rate()


def sales_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain means of daily sales volume, handle time, agents and queue wait per
    month-to-date (today included) and previous month."""
    return report(spark, data_dir).period_means()


def sales_missed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales missed-call percentage per month and period, as a ratio of sums."""
    return report(spark, data_dir).missed_rate()


def sales_transfer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales calls transferred to the agent queue per month and period,
    counted on the report's child labels (none under Sales Queue)."""
    return report(spark, data_dir).transfer_rate()


def sales_kpi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales KPI report in long form: one row per (month, KPI, column) with
    the month-to-date and previous-month values and each observed day."""
    from callscope.operators.reports import kpi_matrix as matrix

    r = report(spark, data_dir)
    return matrix(r.daily_kpis(), r.period_kpis())


def csat_rate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).csat_rate()


def rollup_hierarchy_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts at total, class, source-class and code level."""
    return report(spark, data_dir).rollup


def sales_monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date (today included) calls per day against the previous month."""
    return report(spark, data_dir).monthly_spikes


def sales_month_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight biggest sales spikes per shown month among classes and their
    children (source classes under Sales Queue, codes elsewhere): the whole
    month so far, today included, against the previous calendar month."""
    return report(spark, data_dir).month_highlights


def hide_idle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly node totals, dropping nodes without calls in the current month."""
    return report(spark, data_dir).hide_idle_rows


def shorten_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of the source classes under the sales group."""
    return report(spark, data_dir).shorten_labels


def drill_sales(spark: SparkSession, data_dir: str, cell: Cell = DEFAULT_SALES_CELL) -> DataFrame:
    """Raw sales calls behind one report cell."""
    return report(spark, data_dir).drill(cell)


def hourly_tiered_spikes_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report(spark, data_dir)
    return r.hourly_tiered_spikes.select("call_date", "call_hour", "call_count", "baseline", "is_spike", "severe")


def sales_spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).sales_spike_drivers()


def sales_spike_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes under each spiking sales class, when the class has several."""
    from callscope.operators.intraday import sales_spike_codes as codes

    r = report(spark, data_dir)
    return codes(r.driver_baselines, r.hourly_tiered_spikes)


def attach_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).attach_staffing()


def _month_matrix(r: LineReport) -> DataFrame:
    return reports.without_idle_nodes(reports.month_matrix(r.monthly_spikes, r.daily_spikes, r.p), r.rollup, r.p, r.as_of)


def sales_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly averages and each day's calls for every class, source class and code,
    without rows that are idle this month."""
    return _month_matrix(report(spark, data_dir))


def sales_workbook_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same on two levels, under the workbook's own labels."""
    return _month_matrix(LineReport.from_dir(spark, data_dir, SALES_WORKBOOK))


def sales_workbook_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class trend as the workbook shows it, its total rounded once from the true total."""
    return LineReport.from_dir(spark, data_dir, SALES_WORKBOOK).class_trend.select("month", "class", "avg", "avg_int")


def sales_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales calls per observed day by class and month, with a total row."""
    return report(spark, data_dir).class_trend.select("month", "class", "avg", "avg_int")


def sales_top_code_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent sales reasons below class level, with calls per observed day by month."""
    return report(spark, data_dir).top_code_trend


def sales_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, reasons, missed percentage and handle time per month, today included."""
    r = report(spark, data_dir)
    return kpis.sales_month_summary(r.rollup, r.daily_metrics, r.p)


def sales_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the sales line."""
    r = report(spark, data_dir)
    return kpis.sales_overall_summary(kpis.sales_month_summary(r.rollup, r.daily_metrics, r.p), r.rollup, r.daily_metrics)


def sales_intraday_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookback date, calls so far against same-hour baselines."""
    return intraday.sales_pace(report(spark, data_dir).hourly_tiered_spikes)


def sales_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest date's hours against baseline and earlier dates, with answering agents and totals."""
    r = report(spark, data_dir)
    return reports.staffed_hour_matrix(r.hourly_tiered_spikes.select("call_date", "call_hour", "call_count", "baseline"), r.hourly_agents)


def open_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-back list: callers of the last seven days who haven't booked yet."""
    return report(spark, data_dir).open_leads()
