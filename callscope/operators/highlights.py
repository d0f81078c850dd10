"""Month highlights: the biggest spikes among classes and codes.

Classes and codes are scored differently on purpose: a class is averaged
only over the dates on which it occurs, while a code is zero-filled over all
observed dates of the period.  The baseline override reaches codes only.
Both sides are aggregates of the daily roll-up, so every step is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.operators.monthly import with_spike
from callscope.profile import Profile


def recent_days_table(calendar: DataFrame, as_of: dt.date, month: dt.date) -> DataFrame:
    """``(month, call_date)``: yesterday and the day before when observed in ``month``;
    otherwise that month's last two observed dates (which may include ``as_of``)."""
    in_month = calendar.filter(F.trunc("call_date", "month") == date_lit(month)).select("call_date")
    wanted = [as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=2)]
    picked = in_month.filter(F.col("call_date").isin(*[date_lit(d) for d in wanted]))
    ranked = in_month.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("call_date"))))
    fallback = ranked.filter(F.col("_r") <= 2).drop("_r")
    has_picked = picked.exists()
    out = picked.unionByName(fallback.filter(~has_picked))
    return out.select(date_lit(month).alias("month"), "call_date")


def highlights(
    rollup: DataFrame,
    cur_days: DataFrame,
    code_base_days: DataFrame,
    class_base_days: DataFrame,
    class_ranks: DataFrame,
    k: int = 8,
) -> DataFrame:
    """Top ``k`` spikes per month among classes and codes.

    ``cur_days``, ``code_base_days`` and ``class_base_days`` are ``(month,
    call_date)`` tables of the current window and the baselines.  Ties follow
    the class display order, a class before its codes, then code ascending.
    """
    def n_days(t: DataFrame, name: str) -> DataFrame:
        return t.groupBy("month").agg(F.count(F.lit(1)).alias(name))

    lvl1 = rollup.filter(F.col("level") == 1).select("call_date", "l1", "call_count")
    lvl2 = rollup.filter(F.col("level") == 2).select("call_date", "l1", "l2", "call_count")

    cls_v = lvl1.join(F.broadcast(cur_days), "call_date").groupBy("month", "l1").agg(F.avg("call_count").alias("v"))
    cls_b = lvl1.join(F.broadcast(class_base_days), "call_date").groupBy("month", "l1").agg(F.avg("call_count").alias("b"))
    classes = cls_v.join(cls_b, ["month", "l1"]).withColumn("l2", F.lit(None).cast("string"))

    code_v = (
        lvl2.join(F.broadcast(cur_days), "call_date")
        .groupBy("month", "l1", "l2")
        .agg(F.sum("call_count").alias("cv"))
        .join(F.broadcast(n_days(cur_days, "cd")), "month")
        .select("month", "l1", "l2", (F.col("cv") / F.col("cd")).alias("v"))
    )
    code_b = (
        lvl2.join(F.broadcast(code_base_days), "call_date")
        .groupBy("month", "l1", "l2")
        .agg(F.sum("call_count").alias("cb"))
        .join(F.broadcast(n_days(code_base_days, "bd")), "month")
        .select("month", "l1", "l2", (F.col("cb") / F.col("bd")).alias("b"))
    )
    codes = code_v.join(code_b, ["month", "l1", "l2"])

    pooled = with_spike(classes.unionByName(codes), "v", "b").filter(F.col("is_spike"))
    # The rank table grows with the number of labels, so no broadcast hint:
    # adaptive execution broadcasts it when its measured size allows.
    ranks = class_ranks.select(F.col("class").alias("l1"), "class_rank")
    pooled = pooled.join(ranks, "l1", "left")
    w = Window.partitionBy("month").orderBy(
        F.desc("pct"), F.asc("class_rank"), F.col("l2").asc_nulls_first(), F.asc("l1")
    )
    ranked = pooled.withColumn("hl_rank", F.row_number().over(w).cast("int")).filter(F.col("hl_rank") <= k)
    return ranked.select("month", "l1", "l2", F.col("v").cast("double"), F.col("b").cast("double"), "pct", "hl_rank")


def month_window_tables(periods: DataFrame, p: Profile) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current (MTD), code baseline and class baseline ``(month, call_date)`` tables."""
    def pick(name: str) -> DataFrame:
        return periods.filter((F.col("period") == name) & (F.col("month") >= date_lit(p.months_from))).select(
            "month", "call_date"
        )

    return pick("mtd"), pick("baseline"), pick("previous_full")
