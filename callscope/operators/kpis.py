"""Period KPIs: one value per (month, period) from the daily KPI tables.

Their weighting differs on purpose and is kept: handle time, queue wait,
queue share and service satisfaction are means of daily values; missed,
transfer, repeat, conversion and sales satisfaction are ratios of sums.
Every output has a row for each shown month and each period, even when the
period has no date (the value is then null or 0 as the KPI defines).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import date_lit, half_even_1dp
from callscope.operators.periods import month_sequence
from callscope.profile import Profile

KPI_PERIODS = ("mtd", "baseline")


def month_period_grid(spark_df: DataFrame, p: Profile, as_of: dt.date, periods=KPI_PERIODS) -> DataFrame:
    """``(month, period)`` for every shown month and period; built from literals."""
    spark = spark_df.sparkSession
    return (
        spark.range(1)
        .select(F.explode(month_sequence(p.months_from, as_of)).alias("month"))
        .select("month", F.explode(F.array(*[F.lit(x) for x in periods])).alias("period"))
    )


def _by_period(daily: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date, *aggs: Column) -> DataFrame:
    per = daily.join(F.broadcast(periods), "call_date").groupBy("month", "period").agg(*aggs)
    return month_period_grid(daily, p, as_of).join(per, ["month", "period"], "left")


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den) * 100.0


def period_means(metrics: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Plain means of daily volume, handle time and agents (and queue wait for sales)."""
    aggs = [
        F.avg("total_calls").cast("double").alias("avg_calls"),
        F.avg("avg_aht_sec").cast("double").alias("avg_aht_sec"),
        F.avg("agents_logged").cast("double").alias("avg_agents"),
    ]
    if "avg_queue_wait_sec" in metrics.columns:
        aggs.append(F.avg("avg_queue_wait_sec").cast("double").alias("avg_queue_wait_sec"))
    return _by_period(metrics, periods, p, as_of, *aggs)


def missed_rate(metrics: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Sum of missed over sum of calls x 100; 0 with no calls."""
    out = _by_period(
        metrics, periods, p, as_of,
        F.sum("total_calls").alias("calls"),
        F.sum("missed_calls").alias("missed"),
    )
    calls = F.coalesce("calls", F.lit(0)).cast("long")
    missed = F.coalesce("missed", F.lit(0)).cast("long")
    return out.select(
        "month", "period", calls.alias("calls"), missed.alias("missed"),
        F.coalesce(_pct(missed, calls), F.lit(0.0)).alias("missed_pct"),
    )


def daily_transfers(labelled: DataFrame, p: Profile) -> DataFrame:
    """Transferred calls per date, counted on the report's child label after
    relabelling: calls in collapsed or excluded classes, and under the group
    label of a three-level line (whose children are source classes), are not
    counted."""
    return (
        labelled.filter(F.col("l2") == p.transfer_code)
        .groupBy("call_date")
        .agg(F.sum("call_count").cast("long").alias("transfers"))
    )


def transfer_rate(metrics: DataFrame, transfers: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Transfers over all calls x 100; 0 with no calls."""
    daily = metrics.select("call_date", "total_calls").join(transfers, "call_date", "left")
    out = _by_period(
        daily, periods, p, as_of,
        F.sum(F.coalesce("transfers", F.lit(0))).alias("transfers"),
        F.sum("total_calls").alias("calls"),
    )
    t = F.coalesce("transfers", F.lit(0)).cast("long")
    c = F.coalesce("calls", F.lit(0)).cast("long")
    return out.select("month", "period", t.alias("transfers"), c.alias("calls"), F.coalesce(_pct(t, c), F.lit(0.0)).alias("transfer_pct"))


def csat_rate(csat: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Satisfaction per period.

    ``mean_daily`` (service): the mean of the defined daily percentages.
    ``ratio`` (sales): satisfied over numeric responses x 100.  Null when
    nothing was answered.  ``csat`` must already be restricted to observed dates.
    """
    if p.csat_weighting == "ratio":
        out = _by_period(
            csat, periods, p, as_of,
            F.sum("satisfied").alias("satisfied"),
            F.sum("numeric_responses").alias("numeric_responses"),
        )
        s = F.coalesce("satisfied", F.lit(0)).cast("long")
        n = F.coalesce("numeric_responses", F.lit(0)).cast("long")
        return out.select("month", "period", s.alias("satisfied"), n.alias("numeric_responses"), _pct(s, n).alias("csat_pct"))
    daily = csat.withColumn("daily_pct", _pct(F.col("csat_satisfied"), F.col("total_responded")))
    out = _by_period(daily, periods, p, as_of, F.avg("daily_pct").alias("csat_pct"))
    return out.select("month", "period", F.col("csat_pct").cast("double"))


def repeat_rate(repeats: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """(calls - daily unique callers) / calls x 100 over the period; null with no calls.

    Calling on two different days is not a repeat: uniques are summed per day.
    """
    out = _by_period(
        repeats, periods, p, as_of,
        F.sum("total_calls").alias("calls"),
        F.sum("unique_callers").alias("uniques"),
    )
    c = F.coalesce("calls", F.lit(0)).cast("long")
    u = F.coalesce("uniques", F.lit(0)).cast("long")
    return out.select("month", "period", c.alias("calls"), u.alias("uniques"), _pct(c - u, c).alias("repeat_pct"))


def queue_share(metrics: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Mean over the period's dates of the daily low-priority share x 100."""
    daily = metrics.withColumn("share", _pct(F.col("low_pain_calls"), F.col("total_calls")))
    out = _by_period(daily, periods, p, as_of, F.avg("share").alias("share_pct"))
    return out.select("month", "period", F.col("share_pct").cast("double"))


def conversion_rate(daily: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Lead-days, converted lead-days (period sums) and their percentage; null with no leads.

    ``daily`` is ``(call_date, leads, converted)``.
    """
    out = _by_period(
        daily, periods, p, as_of,
        F.sum("leads").alias("leads"),
        F.sum(F.coalesce("converted", F.lit(0))).alias("converted"),
    )
    l = F.coalesce("leads", F.lit(0)).cast("long")
    c = F.coalesce("converted", F.lit(0)).cast("long")
    return out.select("month", "period", l.alias("leads"), c.alias("converted"), _pct(c, l).alias("conversion_pct"))


def daily_label_inputs(labelled: DataFrame, p: Profile) -> DataFrame:
    """Per observed date, the transferred calls as :func:`daily_transfers` counts them."""
    transfers = F.sum(F.when(F.col("l2") == p.transfer_code, F.col("call_count")).otherwise(0)).cast("long")
    return labelled.groupBy("call_date").agg(transfers.alias("transfers"), F.lit(True).alias("observed"))


def merged_dates(parts: list[DataFrame]) -> DataFrame:
    """Tables with one row per date side by side, for observed dates only.  One small shuffle instead of a join for each table."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    merged = rows.groupBy("call_date").agg(*(F.max(c).alias(c) for c in rows.columns if c != "call_date"))
    return merged.filter("observed").drop("observed")


def daily_kpis(inputs: DataFrame, p: Profile) -> DataFrame:
    """``(call_date, kpi, value)`` from :func:`merged_dates`: the line's KPIs on each date."""

    def share(num: str, den: str) -> Column:
        return _pct(F.col(num), F.col(den))

    values = {
        "calls_per_day": lambda: F.col("total_calls"),
        "avg_aht_sec": lambda: F.col("avg_aht_sec"),
        "agents": lambda: F.col("agents_logged"),
        "avg_queue_wait_sec": lambda: F.col("avg_queue_wait_sec"),
        "missed_pct": lambda: share("missed_calls", "total_calls"),
        "transfer_pct": lambda: F.coalesce(share("transfers", "total_calls"), F.lit(0.0)),
        "csat_pct": lambda: F.col("csat_pct") if p.survey_rule == "numeric" else share("csat_satisfied", "total_responded"),
        "repeat_pct": lambda: _pct(F.col("known_calls") - F.col("known_callers"), F.col("known_calls")),
        "low_priority_share_pct": lambda: share("low_pain_calls", "total_calls"),
        "conversion_pct": lambda: share("converted", "leads"),
    }
    return inputs.select("call_date", *(values[k]().cast("double").alias(k) for k in p.kpis)).unpivot("call_date", list(p.kpis), "kpi", "value")


def period_kpis(inputs: DataFrame, periods: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """``(month, period, kpi, value)``: all of the line's KPIs per period in one aggregation.

    Each has the weighting of the function that computes it alone.  Satisfaction leaves
    ``as_of`` out of month-to-date.
    """
    answered = (F.col("period") != "mtd") | (F.col("call_date") < date_lit(as_of))

    def ratio(num: str, den: str) -> Column:
        return _pct(F.sum(num), F.sum(den))

    def mean_share(num: str, den: str) -> Column:
        return F.avg(_pct(F.col(num), F.col(den)))

    def satisfaction() -> Column:
        num, den = ("satisfied", "numeric_responses") if p.survey_rule == "numeric" else ("csat_satisfied", "total_responded")
        num, den = F.when(answered, F.col(num)), F.when(answered, F.col(den))
        return _pct(F.sum(num), F.sum(den)) if p.csat_weighting == "ratio" else F.avg(_pct(num, den))

    values = {
        "calls_per_day": lambda: F.avg("total_calls"),
        "avg_aht_sec": lambda: F.avg("avg_aht_sec"),
        "agents": lambda: F.avg("agents_logged"),
        "avg_queue_wait_sec": lambda: F.avg("avg_queue_wait_sec"),
        "missed_pct": lambda: ratio("missed_calls", "total_calls"),
        "transfer_pct": lambda: ratio("transfers", "total_calls"),
        "csat_pct": satisfaction,
        "repeat_pct": lambda: _pct(F.sum(F.col("known_calls") - F.col("known_callers")), F.sum("known_calls")),
        "low_priority_share_pct": lambda: mean_share("low_pain_calls", "total_calls"),
        "conversion_pct": lambda: ratio("converted", "leads"),
    }
    wide = _by_period(inputs, periods, p, as_of, *(values[k]().cast("double").alias(k) for k in p.kpis))
    wide = wide.fillna(0.0, [k for k in ("missed_pct", "transfer_pct") if k in p.kpis])
    return wide.unpivot(["month", "period"], list(p.kpis), "kpi", "value")


def month_summary(
    metrics: DataFrame,
    labelled: DataFrame,
    p: Profile,
    as_of: dt.date,
) -> DataFrame:
    """Per shown month: calls (``as_of`` included), distinct non-collapsed reason
    pairs, missed % (ratio of sums, 1 decimal) and mean daily handle time.

    The last two use dates before ``as_of``, or every date of the month when
    none is complete.
    """
    last = dt.date(as_of.year, as_of.month, 1)
    m = metrics.withColumn("month", F.trunc("call_date", "month")).filter(
        F.col("month").between(date_lit(p.months_from), date_lit(last))
    )
    complete = F.col("call_date") < date_lit(as_of)
    per = m.groupBy("month").agg(
        F.sum("total_calls").cast("long").alias("total_calls"),
        F.bool_or(complete).alias("_has_complete"),
        F.sum(F.when(complete, F.col("missed_calls"))).alias("_m_c"),
        F.sum(F.when(complete, F.col("total_calls"))).alias("_t_c"),
        F.avg(F.when(complete, F.col("avg_aht_sec"))).alias("_aht_c"),
        F.sum("missed_calls").alias("_m_a"),
        F.avg("avg_aht_sec").alias("_aht_a"),
    )
    missed = F.when(F.col("_has_complete"), _pct(F.col("_m_c"), F.col("_t_c"))).otherwise(_pct(F.col("_m_a"), F.col("total_calls")))
    aht = F.when(F.col("_has_complete"), F.col("_aht_c")).otherwise(F.col("_aht_a"))
    collapsed = F.col("l1").isin(*p.collapsed) if p.collapsed else F.lit(False)
    pairs = (
        labelled.withColumn("month", F.trunc("call_date", "month"))
        .filter(~collapsed)
        .groupBy("month")
        .agg(F.count_distinct("l1", "disposition_code").alias("reason_pairs"))
    )
    out = per.join(pairs, "month", "left")
    return out.select(
        "month",
        "total_calls",
        F.coalesce("reason_pairs", F.lit(0)).cast("long").alias("reason_pairs"),
        half_even_1dp(missed).alias("missed_pct"),
        aht.cast("double").alias("avg_aht_sec"),
    )


def today_summary(metrics: DataFrame, as_of: dt.date) -> DataFrame:
    """The ``as_of`` day's calls and missed % over all hours; zeros without calls."""
    t = metrics.filter(F.col("call_date") == date_lit(as_of)).agg(
        F.sum("total_calls").alias("calls"), F.sum("missed_calls").alias("missed")
    )
    calls = F.coalesce("calls", F.lit(0)).cast("long")
    return t.select(
        date_lit(as_of).alias("call_date"),
        calls.alias("calls"),
        F.coalesce(_pct(F.coalesce("missed", F.lit(0)), calls), F.lit(0.0)).alias("missed_pct"),
    )


def overall_summary(months: DataFrame, metrics: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Headline figures: shown months, classes, codes, calls in shown months,
    mean of the rounded monthly missed %, and mean daily handle time over all months.
    ``refreshed_at`` is the time of this computation."""
    m = months.agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("total_calls").cast("long").alias("calls"),
        F.avg("missed_pct").alias("mean_missed_pct"),
    )
    t = taxonomy.agg(
        F.count_if(F.col("level") == 1).alias("classes"),
        F.count_if(F.col("level") == 2).alias("codes"),
    )
    a = metrics.agg(F.avg("avg_aht_sec").alias("mean_aht_sec"))
    return m.select(
        F.col("months").cast("long"),
        t.select("classes").scalar().cast("long").alias("classes"),
        t.select("codes").scalar().cast("long").alias("codes"),
        "calls",
        F.col("mean_missed_pct").cast("double"),
        a.select("mean_aht_sec").scalar().cast("double").alias("mean_aht_sec"),
        F.current_timestamp().alias("refreshed_at"),
    )


def sales_month_summary(rollup: DataFrame, metrics: DataFrame, p: Profile) -> DataFrame:
    """Per shown month of the sales line: calls, distinct reasons, missed % (ratio of
    sums) and mean daily handle time, the reporting date included in every figure."""
    month = F.trunc("call_date", "month").alias("month")
    nodes = rollup.select(month, "level", "l1", "l2", "call_count").filter(F.col("month") >= date_lit(p.months_from))
    per = nodes.groupBy("month").agg(
        F.sum(F.when(F.col("level") == 0, F.col("call_count"))).cast("long").alias("total_calls"),
        F.count_distinct(F.when(F.col("level") == 2, F.struct("l1", "l2"))).alias("reason_pairs"),
    )
    daily = metrics.groupBy(month).agg(_pct(F.sum("missed_calls"), F.sum("total_calls")).alias("missed"), F.avg("avg_aht_sec").cast("double").alias("avg_aht_sec"))
    return per.join(daily, "month", "left").select("month", "total_calls", "reason_pairs", half_even_1dp(F.col("missed")).alias("missed_pct"), "avg_aht_sec")


def sales_overall_summary(months: DataFrame, rollup: DataFrame, metrics: DataFrame) -> DataFrame:
    """Headline figures of the sales line in one row; ``refreshed_at`` is the time of this computation."""
    seen = rollup.agg(
        F.count_distinct(F.trunc("call_date", "month")).alias("months"),
        F.count_distinct(F.when(F.col("level") == 1, F.col("l1"))).alias("classes"),
        F.count_distinct(F.when(F.col("level") == 2, F.struct("l1", "l2"))).alias("codes"),
    )
    shown = months.agg(
        F.coalesce(F.sum("total_calls"), F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce(half_even_1dp(F.avg("missed_pct")), F.lit(0.0)).alias("missed_pct"),
    )
    handled = metrics.agg(F.avg("avg_aht_sec").cast("double").alias("avg_aht_sec"))
    return seen.select(
        "*",
        shown.select("total_calls").scalar().alias("total_calls"),
        shown.select("missed_pct").scalar().alias("missed_pct"),
        handled.scalar().alias("avg_aht_sec"),
        F.current_timestamp().alias("refreshed_at"),
    )
