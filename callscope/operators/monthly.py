"""Monthly analysis on the daily node counts.

Inputs are the roll-up (``call_date``, node, ``call_count``), the observed
calendar and the taxonomy - all small, aggregated tables.  Zero filling is
done by a union with zero rows followed by one aggregation, so nodes with no
calls in a period still get a value without a join on nullable node keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit, half_even, half_even_1dp, spike_flag, spike_pct
from callscope.operators.hierarchy import node_cols
from callscope.operators.periods import PERIODS, day_sequence, month_sequence, period_days, period_table
from callscope.profile import Profile


def _safe_avg(calls: Column, days: Column) -> Column:
    return F.when(days > 0, F.coalesce(calls, F.lit(0)).cast("double") / days).otherwise(F.lit(0.0))


def join_on_nodes(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating nulls as equal (hierarchy keys are null above their level)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{c}" for c in keys])


def monthly_node_stats(
    rollup: DataFrame,
    calendar: DataFrame,
    taxonomy: DataFrame,
    p: Profile,
    as_of: dt.date,
    first_month: dt.date,
    include_as_of: bool | None = None,
) -> DataFrame:
    """Per (month, node): calls and calls per observed day in each period.

    Output columns: ``month``, the node columns, ``<period>_calls``,
    ``<period>_days`` and ``<period>_avg`` for ``mtd``, ``full``,
    ``previous_full`` and ``baseline``.  Every node of the taxonomy appears in
    every month with data between ``first_month`` and the month of ``as_of``;
    an average with no eligible date is 0.
    """
    nodes = list(node_cols(p))
    last_month = dt.date(as_of.year, as_of.month, 1)
    periods = period_table(calendar, p, as_of, include_as_of).filter(
        F.col("month").between(date_lit(first_month), date_lit(last_month))
    )
    days = period_days(periods)
    contrib = rollup.join(F.broadcast(periods), "call_date").select("month", *nodes, "period", "call_count")
    zeros = taxonomy.select(
        *nodes,
        F.explode(month_sequence(first_month, last_month)).alias("month"),
        F.lit(None).cast("string").alias("period"),
        F.lit(0).cast("long").alias("call_count"),
    )
    sums = (
        contrib.unionByName(zeros)
        .groupBy("month", *nodes)
        .agg(*[F.sum(F.when(F.col("period") == k, F.col("call_count"))).alias(f"{k}_calls") for k in PERIODS])
    )
    out = sums.join(F.broadcast(days), "month")
    cols = [F.col("month")] + [F.col(c) for c in nodes]
    for k in PERIODS:
        calls = F.coalesce(F.col(f"{k}_calls"), F.lit(0)).cast("long")
        cols += [calls.alias(f"{k}_calls"), F.col(f"{k}_days"), _safe_avg(calls, F.col(f"{k}_days")).alias(f"{k}_avg")]
    return out.select(*cols)


def with_spike(df: DataFrame, value: str, baseline: str) -> DataFrame:
    """Add ``is_spike`` and ``pct`` of ``value`` against ``baseline``."""
    v, b = F.col(value), F.col(baseline)
    return df.select("*", spike_flag(v, b).alias("is_spike"), spike_pct(v, b).alias("pct"))


def monthly_spikes(stats: DataFrame, p: Profile) -> DataFrame:
    """MTD calls per observed day against the baseline period, with the spike rule."""
    nodes = list(node_cols(p))
    out = stats.filter(F.col("month") >= date_lit(p.months_from)).select(
        "month", *nodes, F.col("mtd_avg"), F.col("baseline_avg").alias("prev_avg")
    )
    return with_spike(out, "mtd_avg", "prev_avg")


def fill_day_grid(rollup: DataFrame, calendar: DataFrame, taxonomy: DataFrame, p: Profile, first: dt.date, last: dt.date) -> DataFrame:
    """Every node on every observed date from ``first`` to ``last``: its count, 0 when absent."""
    nodes = list(node_cols(p))
    cal = calendar.select("call_date").filter(F.col("call_date").between(date_lit(first), date_lit(last)))
    zeros = (
        taxonomy.select(*nodes, F.explode(day_sequence(first, last)).alias("call_date"))
        .join(F.broadcast(cal), "call_date")
        .withColumn("call_count", F.lit(0).cast("long"))
    )
    counts = rollup.filter(F.col("call_date").between(date_lit(first), date_lit(last))).select(
        "call_date", *nodes, "call_count"
    )
    return counts.unionByName(zeros).groupBy("call_date", *nodes).agg(F.sum("call_count").cast("long").alias("call_count"))


def daily_spikes(grid: DataFrame, stats: DataFrame, p: Profile) -> DataFrame:
    """Each node's daily count against its month's MTD average (which includes later days)."""
    nodes = list(node_cols(p))
    g = grid.withColumn("month", F.trunc("call_date", "month")).withColumnRenamed("call_count", "n")
    m = stats.select("month", *nodes, "mtd_avg")
    out = join_on_nodes(g, m, ["month"] + nodes, "left").withColumn("mtd_avg", F.coalesce("mtd_avg", F.lit(0.0)))
    out = with_spike(out, "n", "mtd_avg")
    return out.select("call_date", *nodes, "n", "mtd_avg", "is_spike", "pct")


def monthly_class_trend(stats: DataFrame, p: Profile) -> DataFrame:
    """Calls per observed day by class and month, with a ``__TOTAL__`` row.

    ``avg`` is exact; ``avg_1dp`` and ``avg_int`` are rounded half to even.  The
    report's total integer adds the rounded class integers; the workbook rounds
    the true total once.
    """
    classes = stats.filter(F.col("level") == 1).select(
        "month", F.col("l1").alias("class"), F.col("full_avg").alias("avg")
    )
    classes = classes.withColumn("avg_1dp", half_even_1dp(F.col("avg"))).withColumn("avg_int", half_even(F.col("avg")))
    total = stats.filter(F.col("level") == 0).select("month", F.col("full_avg").alias("avg"))
    if p.trend_total_rule == "rounded_total":
        total = total.withColumn("avg_int", half_even(F.col("avg")))
    else:
        summed = classes.groupBy("month").agg(F.sum("avg_int").cast("long").alias("avg_int"))
        total = total.join(summed, "month", "left").withColumn("avg_int", F.coalesce("avg_int", F.lit(0)).cast("long"))
    total = total.select(
        "month", F.lit("__TOTAL__").alias("class"), "avg", half_even_1dp(F.col("avg")).alias("avg_1dp"), "avg_int"
    )
    return classes.unionByName(total)


def rank_children(spikes: DataFrame) -> DataFrame:
    """Order of codes within (month, class): MTD average descending, then code ascending."""
    w = Window.partitionBy("month", "l1").orderBy(F.desc("mtd_avg"), F.asc("l2"))
    return (
        spikes.filter(F.col("level") == 2)
        .select("month", "l1", "l2", "mtd_avg")
        .withColumn("child_rank", F.row_number().over(w).cast("int"))
    )


def top_code_trend(rollup: DataFrame, stats: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` codes with most calls over all history (codes pooled across
    classes; collapsed classes have none), with calls per observed day by month.

    Top-k over the code totals is a distributed take-ordered; only ``k`` rows
    are ranked.
    """
    totals = rollup.filter(F.col("level") == 2).groupBy(F.col("l2").alias("code")).agg(F.sum("call_count").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("code")).limit(k)
    top = top.withColumn("code_rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("code"))).cast("int"))
    per_month = (
        stats.filter(F.col("level") == 2)
        .groupBy("month", F.col("l2").alias("code"))
        .agg(F.sum("full_calls").alias("calls"), F.first("full_days").alias("days"))
    )
    out = F.broadcast(top.select("code", "code_rank")).join(per_month, "code")
    return out.select("code", "month", _safe_avg(F.col("calls"), F.col("days")).alias("avg"), "code_rank")


def code_parents(taxonomy: DataFrame, class_ranks: DataFrame) -> DataFrame:
    """Parent class of each (pooled) code: among classes having it, the last in display order."""
    ranked = taxonomy.filter(F.col("level") == 2).join(class_ranks.withColumnRenamed("class", "l1"), "l1")
    return ranked.groupBy(F.col("l2").alias("code")).agg(F.max_by("l1", "class_rank").alias("parent"))


def filter_trend(trend: DataFrame, parents: DataFrame, cls: str) -> DataFrame:
    """Top-code trend rows whose code belongs to ``cls``; no re-ranking."""
    keep = parents.filter(F.col("parent") == cls).select("code")
    return trend.join(keep, "code", "left_semi")


def hide_idle_rows(grid: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Per (month, node) total calls; in the month of ``as_of`` nodes with 0 are dropped."""
    nodes = list(node_cols(p))
    current = dt.date(as_of.year, as_of.month, 1)
    totals = (
        grid.withColumn("month", F.trunc("call_date", "month"))
        .filter(F.col("month") >= date_lit(p.months_from))
        .groupBy("month", *nodes)
        .agg(F.sum("call_count").cast("long").alias("calls"))
    )
    return totals.filter((F.col("calls") != 0) | (F.col("month") != date_lit(current)))
