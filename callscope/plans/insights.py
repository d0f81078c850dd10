"""Reports that look across calls, callers, agents, surveys and bookings.

One function per table, each ``(spark, data_dir)`` over the folder of exports.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import parse_booking_time, phone_key
from callscope.operators import callers, forecast, levels, paths, satisfaction, staffing
from callscope.operators.calls import add_phone_key
from callscope.operators.hierarchy import label_counts
from callscope.plans import DEFAULT_AS_OF
from callscope.plans.line import LineReport
from callscope.profile import SALES, SERVICE
from callscope.sources import table_path

log = logging.getLogger(__name__)

#: First bookings whose 30 days are over by the reporting date.
CUSTOMERS_FROM, CUSTOMERS_TO = dt.date(2026, 2, 1), DEFAULT_AS_OF - dt.timedelta(days=30)
#: Last date that the volume forecast learns from.
FORECAST_FROM = dt.date(2026, 6, 29)


def _service(spark: SparkSession, data_dir: str) -> LineReport:
    return LineReport.from_dir(spark, data_dir, SERVICE)


def _labelled(report: LineReport) -> DataFrame:
    return label_counts(report.line_calls, report.p, "class", "code")


def _survey_outcomes(spark: SparkSession, data_dir: str, report: LineReport) -> DataFrame:
    log_of_calls = spark.read.schema("survey_id long, call_id string").parquet(table_path(data_dir, "survey_calls"))
    return satisfaction.survey_outcomes(report.line_surveys, log_of_calls, report.as_of)


def caller_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service callers' episodes of contact, to see which problems the first contact solves."""
    report = _service(spark, data_dir)
    return callers.caller_episodes(_labelled(report), report.as_of)


def calls_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and hour, the most calls that kept agents busy at the same moment."""
    lines = []
    for profile in (SERVICE, SALES):
        report = LineReport.from_dir(spark, data_dir, profile)
        busy = staffing.calls_in_progress(staffing.busy_spans(report.line_calls), report.as_of)
        lines.append(busy.select(F.lit(profile.name).alias("line"), "*"))
    return lines[0].unionByName(lines[1])


def satisfaction_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction by month and call reason."""
    report = _service(spark, data_dir)
    return satisfaction.satisfaction_by_reason(_survey_outcomes(spark, data_dir, report), _labelled(report))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures per service agent: volume, handle time, transfers, repeat callers and satisfaction."""
    report = _service(spark, data_dir)
    return staffing.agent_scorecard(report.line_calls, _survey_outcomes(spark, data_dir, report), report.p, report.p.months_from)


def new_customer_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """What new customers call about in the 30 days after their first booking."""
    report = _service(spark, data_dir)
    booked = report.bookings.select(
        phone_key(F.col("mobile")).alias("phone_key"), parse_booking_time(F.col("booking_confirm_time")).alias("booking_time"), "booking_id", "plan_code"
    ).filter(F.col("phone_key").isNotNull() & F.col("booking_time").isNotNull())
    return callers.new_customer_issues(callers.new_customers(booked, CUSTOMERS_FROM, CUSTOMERS_TO), _labelled(report))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which the daily calls of a reason moved to a new lasting level."""
    report = _service(spark, data_dir)
    return levels.level_shifts(report.day_grid, report.as_of)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service calls expected per hour of the two weeks after ``FORECAST_FROM``; logs the error against the calls that came."""
    report = _service(spark, data_dir)
    hourly = report.line_calls.groupBy("call_date", "call_hour").agg(F.count(F.lit(1)).alias("n"))
    expected = forecast.hourly_forecast(hourly, FORECAST_FROM)
    errors = [forecast.forecast_error(f, hourly) for f in (expected, forecast.plain_forecast(hourly, FORECAST_FROM))]
    log.info("squared error of the forecast %.0f, of last week's mean %.0f", *errors)
    return expected


def distinct_callers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different customers called the service line in each week, each month and ever."""
    report = _service(spark, data_dir)
    bitmaps = callers.caller_bitmaps(report.line_calls)
    date = F.col("call_date")
    periods = F.array(
        F.struct(F.lit("week").alias("period"), F.trunc(date, "week").alias("first_date")),
        F.struct(F.lit("month").alias("period"), F.trunc(date, "month").alias("first_date")),
        F.struct(F.lit("all").alias("period"), F.lit(report.p.history_from).alias("first_date")),
    )
    dates = report.calendar.select("call_date", F.explode(periods).alias("p")).select("call_date", "p.*")
    return callers.distinct_callers(bitmaps, dates)


def handle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of the handle time per line and month, as a few long calls distort means."""
    lines = []
    for profile in (SERVICE, SALES):
        report = LineReport.from_dir(spark, data_dir, profile)
        found = staffing.handle_time_percentiles(staffing.handle_time_counts(report.line_calls, profile))
        lines.append(found.select(F.lit(profile.name).alias("line"), "*"))
    return lines[0].unionByName(lines[1])


def reason_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons that often follow each other for one service caller within 30 days, such as connectivity, then refund."""
    report = _service(spark, data_dir)
    reasons = add_phone_key(_labelled(report)).filter(F.col("l1") != report.p.missed_label)
    return paths.reason_paths(reasons)


def rise_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and date with unusually many calls, the fewest separate reasons that explain the rise."""
    lines = []
    for profile in (SERVICE, SALES):
        found = LineReport.from_dir(spark, data_dir, profile).rise_reasons()
        third = F.col("l3") if "l3" in found.columns else F.lit(None).cast("string").alias("l3")
        lines.append(found.select(F.lit(profile.name).alias("line"), "call_date", "reason_rank", "level", "l1", "l2", third, "n", "mtd_avg", "share"))
    return lines[0].unionByName(lines[1])
