"""How busy agents are: calls in progress at the same moment, and monthly figures per agent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit, phone_key, wall_micros
from callscope.operators.callers import called_again
from callscope.operators.calls import add_durations, handle_time_expr
from callscope.profile import Profile

#: Microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND


def busy_spans(line_calls: DataFrame) -> DataFrame:
    """``busy_from`` and ``busy_to`` of each answered call, in microseconds: talk and after-call work, once the queue wait is over.

    Rows with the same id and time are versions of one call, which lasts from the earliest start to the latest end.
    """
    calls = add_durations(line_calls).filter(F.col("talk_sec") > 0)
    wait, busy = F.coalesce("ivr_sec", F.lit(0)), F.col("talk_sec") + F.coalesce("acw_sec", F.lit(0))
    start = wall_micros(F.col("call_time")) + wait * SECOND
    spans = calls.groupBy("call_id", "call_time").agg(F.min(start).alias("busy_from"), F.max(start + busy * SECOND).alias("busy_to"))
    return spans.select("busy_from", "busy_to")


def calls_in_progress(spans: DataFrame, as_of: dt.date) -> DataFrame:
    """Per hour in which an agent is busy: the most simultaneous calls, and the mean number of calls in progress.

    A sweep over starts and ends.  Each call is cut at full hours, so hours are independent of
    each other.  An hour of any volume is swept second by second, and only the running totals of
    its seconds are carried on.
    """
    end = ((as_of - dt.date(1970, 1, 1)).days + 1) * 24
    hours = F.explode(F.sequence(F.floor(F.col("busy_from") / HOUR), F.floor((F.col("busy_to") - 1) / HOUR))).alias("hour")
    cut = spans.select("*", hours).filter(F.col("hour") < end).select(
        "hour", F.greatest("busy_from", F.col("hour") * HOUR).alias("a"), F.least("busy_to", (F.col("hour") + 1) * HOUR).alias("b")
    )
    steps = F.explode(F.array(F.struct(F.col("a").alias("t"), F.lit(1).alias("step")), F.struct(F.col("b").alias("t"), F.lit(-1).alias("step"))))
    # Starts and ends at the same moment cancel out, as such calls don't overlap.
    moments = cut.select("hour", steps.alias("s")).groupBy("hour", "s.t").agg(F.sum("s.step").alias("step"))
    moments = moments.withColumn("second", F.floor(F.col("t") / SECOND))
    within = Window.partitionBy("hour", "second").orderBy("t")
    seconds = moments.withColumn("busy", F.sum("step").over(within)).groupBy("hour", "second").agg(F.max("busy").alias("peak"), F.sum("step").alias("step"))
    before = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    peaks = seconds.withColumn("peak", F.col("peak") + F.coalesce(F.sum("step").over(before), F.lit(0))).groupBy("hour").agg(F.max("peak").alias("peak_calls"))
    means = cut.groupBy("hour").agg((F.sum(F.col("b") - F.col("a")) / HOUR).alias("mean_calls"))
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    return peaks.join(means, "hour").select(date.alias("call_date"), (F.col("hour") % 24).cast("int").alias("call_hour"), "peak_calls", "mean_calls")


def agent_scorecard(line_calls: DataFrame, survey_outcomes: DataFrame, p: Profile, first: dt.date) -> DataFrame:
    """Monthly figures per agent over answered calls from ``first`` on.

    ``survey_outcomes`` has one row per survey with its ``call_id``.  A caller who rings again within
    seven days counts as repeat, whoever took the first call.
    """
    calls = add_durations(line_calls).select(
        "call_id", "call_time", "call_date", "user_id", "user_name", "code", "talk_sec", "acw_sec", phone_key(F.col("phone")).alias("phone_key")
    )
    month = F.trunc("call_date", "month").alias("month")
    counted = (F.col("talk_sec") > 0) & F.col("user_id").isNotNull() & (F.col("call_date") >= date_lit(first))
    rows, again = called_again(calls)
    again = F.when(F.col("phone_key").isNotNull(), F.coalesce(again, F.lit(False)))
    answered = rows.filter(counted).select("*", month, again.alias("again"))
    scores = answered.groupBy("month", "user_id").agg(
        F.max("user_name").alias("user_name"),
        F.count(F.lit(1)).alias("answered_calls"),
        F.percentile(F.col("talk_sec") + F.coalesce("acw_sec", F.lit(0)), 0.5).alias("median_handle_sec"),
        (F.count_if(F.col("code") == p.transfer_code) / F.count(F.lit(1)) * 100.0).alias("transfer_pct"),
        F.try_divide(F.count_if("again") * 100.0, F.count("again")).alias("repeat_pct"),
    )
    asked = calls.filter(counted).select(month, "user_id", "call_id").distinct().join(survey_outcomes.drop("month"), "call_id")
    asked = asked.select("month", "user_id", "survey_id", "answered", "satisfied").distinct()
    liked = asked.groupBy("month", "user_id").agg(F.try_divide(F.count_if("satisfied") * 100.0, F.count_if("answered")).alias("csat_pct"))
    return scores.join(liked, ["month", "user_id"], "left")


def handle_time_counts(line_calls: DataFrame, p: Profile) -> DataFrame:
    """``(call_date, handle_sec, n)``: how many calls of each date took how long.

    Whole seconds keep this table small whatever the number of calls, and counts of several dates add up.
    """
    handled = add_durations(line_calls).select("call_date", handle_time_expr(p).alias("handle_sec")).filter(F.col("handle_sec").isNotNull())
    return handled.groupBy("call_date", "handle_sec").agg(F.count(F.lit(1)).alias("n"))


def handle_time_percentiles(counts: DataFrame) -> DataFrame:
    """Per month the calls that count toward handle time, and its exact median and 95th percentile."""
    found = counts.groupBy(F.trunc("call_date", "month").alias("month")).agg(
        F.sum("n").alias("calls"), F.percentile("handle_sec", F.array(F.lit(0.5), F.lit(0.95)), F.col("n")).alias("p")
    )
    return found.select("month", "calls", F.col("p")[0].alias("median_sec"), F.col("p")[1].alias("p95_sec"))
