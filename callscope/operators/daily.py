"""Daily aggregates: reason counts, KPIs, satisfaction and repeat callers.

These are the only steps that read call-level rows for the monthly reports.
Each is a single hash aggregation keyed by date (plus the reason labels), so
Spark combines map-side before the shuffle and the shuffled volume is
bounded by dates x labels, not by call volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import date_lit, parse_survey_time, ratio_pct_half_up_1dp
from callscope.operators.calls import add_durations, handle_time_expr, missed_expr
from callscope.profile import Profile


def daily_counts(line_calls: DataFrame) -> DataFrame:
    """``call_count`` per date and cleaned reason class and code.

    Repeated and edited rows are not deduplicated: each row counts.
    """
    return (
        line_calls.groupBy("call_date", F.col("class").alias("disposition_class"), F.col("code").alias("disposition_code"))
        .agg(F.count(F.lit(1)).alias("call_count"))
    )


def repeated_records(line_calls: DataFrame, columns: list[str]) -> DataFrame:
    """Per date, how many rows are exact copies of another and how many are edited versions of a call.

    Rows are the same when all of ``columns`` are; ``call_rows`` is ``calls`` + ``edited`` + ``copies``.
    """
    versions = line_calls.groupBy(*dict.fromkeys(["call_date", *columns])).agg(F.count(F.lit(1)).alias("n"))
    per_call = versions.groupBy("call_date", "call_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    return per_call.groupBy("call_date").agg(
        F.sum("n").alias("call_rows"),
        F.sum(F.col("n") - F.col("versions")).alias("copies"),
        F.sum(F.col("versions") - 1).alias("edited"),
        F.count(F.lit(1)).alias("calls"),
    )


def daily_metrics(line_calls: DataFrame, p: Profile) -> DataFrame:
    """One row per date: volume, missed calls, mean handle time and agents.

    The service line adds calls in its low-priority queue; the sales line adds
    the mean queue wait over all calls (a null wait counting as 0).  Agents are
    exact distinct non-null ``user_id`` values, missed calls included.
    """
    df = add_durations(line_calls)
    aggs = [
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(missed_expr(p)).alias("missed_calls"),
        F.avg(handle_time_expr(p)).cast("double").alias("avg_aht_sec"),
        F.count_distinct("user_id").alias("agents_logged"),
    ]
    if p.low_priority_queue is not None:
        aggs.append(F.count_if(F.col("queue_name") == p.low_priority_queue).alias("low_pain_calls"))
    else:
        aggs.append(F.avg(F.coalesce(F.col("ivr_sec"), F.lit(0))).cast("double").alias("avg_queue_wait_sec"))
    return df.groupBy("call_date").agg(*aggs)


def clean_surveys(surveys: DataFrame) -> DataFrame:
    """Surveys with ``survey_time`` / ``survey_date`` parsed from the call time text.

    Rows whose text does not parse keep a null time; callers drop or count them.
    """
    t = parse_survey_time(F.col("call_date_and_time"))
    return surveys.withColumn("survey_time", t).withColumn("survey_date", F.to_date(t))


def scope_surveys(surveys: DataFrame, p: Profile) -> DataFrame:
    """The line's parsed surveys dated from the history floor on."""
    s = clean_surveys(
        surveys.filter((F.col("source_campaign") == p.survey_campaign) & F.col("queue_name").isin(*p.survey_queues))
    )
    return s.filter(F.col("survey_date") >= date_lit(p.history_from))


def _numeric_score():
    t = F.trim(F.col("feedback_input"))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("decimal(38,0)"))


def daily_csat(line_surveys: DataFrame, p: Profile) -> DataFrame:
    """Surveys offered, answered and satisfied per date, under the line's rule.

    Service (``text``): any non-blank answer other than ``No Input`` and
    ``Invalid Input`` is a response; exactly ``4`` or ``5`` is satisfied.
    Sales (``numeric``): any whole number is a response (``04`` is 4); 4 or 5
    is satisfied; ``csat_pct`` is rounded half up to one decimal, 0 with no
    numeric response.
    """
    g = line_surveys.groupBy(F.col("survey_date").alias("call_date"))
    if p.survey_rule == "numeric":
        score = _numeric_score()
        out = g.agg(
            F.count(F.lit(1)).alias("surveys_sent"),
            F.count_if(score.isNotNull()).alias("numeric_responses"),
            F.count_if(score.isin(4, 5)).alias("satisfied"),
        )
        return out.withColumn(
            "csat_pct", F.coalesce(ratio_pct_half_up_1dp(F.col("satisfied"), F.col("numeric_responses")), F.lit(0.0))
        )
    return g.agg(
        F.count(F.lit(1)).alias("total_surveyed"),
        F.count_if(answered_expr()).alias("total_responded"),
        F.count_if(satisfied_expr()).alias("csat_satisfied"),
    )


def answered_expr() -> Column:
    """Whether a service survey got an answer."""
    fb = F.col("feedback_input")
    return fb.isNotNull() & (F.trim(fb) != "") & ~fb.isin("No Input", "Invalid Input")


def satisfied_expr() -> Column:
    """Whether a service survey's answer is a 4 or 5."""
    return F.coalesce(F.col("feedback_input").isin("4", "5"), F.lit(False))


def daily_repeat_callers(line_calls: DataFrame) -> DataFrame:
    """Per date: unique callers, their calls, and callers with more than one call.

    The caller is the space-trimmed phone text (spellings are not unified);
    null and blank phones are left out.  Two aggregation stages; the first
    combines map-side, so a hot caller becomes one partial row per task and
    cannot skew the shuffle.
    """
    phone = F.trim(F.col("phone"))
    per_caller = (
        line_calls.filter(phone.isNotNull() & (phone != ""))
        .groupBy("call_date", phone.alias("caller"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_caller.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("unique_callers"),
        F.sum("n").cast("long").alias("total_calls"),
        F.count_if(F.col("n") > 1).alias("repeat_callers"),
    )


def date_digests(rows: DataFrame, date: str, columns: list[str]) -> DataFrame:
    """Number of rows per date and a digest of ``columns``: their order doesn't matter, each repeated row counts."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))  # hashes skip nulls
    digest = F.sum(F.xxhash64(nulls, *columns).cast("decimal(20,0)"))
    return rows.groupBy(F.col(date).alias("call_date")).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))


def observed_dates(line_calls_or_counts: DataFrame) -> DataFrame:
    """Distinct dates having at least one kept call."""
    return line_calls_or_counts.select("call_date").distinct()


def align_daily(calendar: DataFrame, metrics: DataFrame, csat: DataFrame) -> DataFrame:
    """Daily KPI inputs on the call calendar, with selective zero filling.

    Counts become 0 on a date without a KPI row; the handle-time mean keeps its
    null; the satisfaction rate is null when nobody responded.  Survey-only
    dates vanish (left joins from the calendar).
    """
    m = metrics.select("call_date", "total_calls", "missed_calls", "avg_aht_sec")
    c = csat.select("call_date", "total_responded", "csat_satisfied")
    out = calendar.select("call_date").join(m, "call_date", "left").join(c, "call_date", "left")
    return out.select(
        "call_date",
        F.coalesce("total_calls", F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce("missed_calls", F.lit(0)).cast("long").alias("missed_calls"),
        F.col("avg_aht_sec").cast("double"),
        F.coalesce("total_responded", F.lit(0)).cast("long").alias("total_responded"),
        F.coalesce("csat_satisfied", F.lit(0)).cast("long").alias("csat_satisfied"),
        (F.try_divide(F.col("csat_satisfied").cast("double"), F.col("total_responded")) * 100.0).alias("csat_pct"),
    )
