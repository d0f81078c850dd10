"""Intraday view: hourly counts, same-hour baselines, flags and spike drivers.

All steps run on hourly aggregates of the lookback (a few days x 24 hours x
labels).  The same-hour baseline of a date is the mean over up to ``W``
earlier *observed* dates at that hour, absence counting as 0.  Instead of
materialising a dense date x hour x label grid, each hourly count is sent to
the (at most ``W``) later dates whose baseline it feeds; one aggregation then
yields the current count and the baseline sum of every slot that has either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit, half_even_1dp, half_up_js, spike_flag, spike_pct, spike_rise
from callscope.operators.calls import missed_expr
from callscope.operators.hierarchy import merged_class
from callscope.profile import Profile


def hourly_counts(recent: DataFrame) -> DataFrame:
    """``call_count`` per (date, hour 0-23, cleaned class, cleaned code)."""
    return recent.groupBy(
        "call_date", "call_hour", F.col("class").alias("disposition_class"), F.col("code").alias("disposition_code")
    ).agg(F.count(F.lit(1)).alias("call_count"))


def hourly_agents(recent: DataFrame, p: Profile) -> DataFrame:
    """Distinct answering agents (non-null ``user_id``) per date and hour."""
    answered = recent.filter(~missed_expr(p) & F.col("user_id").isNotNull())
    return answered.groupBy("call_date", "call_hour").agg(F.count_distinct("user_id").alias("agents_on_call"))


def intraday_labels(recent: DataFrame, p: Profile) -> DataFrame:
    """Intraday class/code labels.

    The legacy ``(Unclassified)`` code reads as ``Missed``.  The service line
    reads the legacy class as missed too; the sales line applies its full class
    relabelling (dated merges and missed aliases) but neither excludes nor
    collapses classes.
    """
    out = recent
    if p.intraday_alias_codes:
        out = out.withColumn("code", _alias(F.col("code"), LEGACY_LABEL, "Missed"))
    if p.intraday_merge:
        return out.withColumn("class", merged_class(p, F.col("class"), F.col("call_date")))
    if p.missed_aliases:
        return out.withColumn("class", _alias(F.col("class"), LEGACY_LABEL, p.missed_label))
    return out


# The legacy label older exports used for calls without a reason.
LEGACY_LABEL = "(Unclassified)"


def _alias(c: Column, label: str, to: str) -> Column:
    return F.when(c == label, F.lit(to)).otherwise(c)


def slot_counts(labelled_recent: DataFrame) -> DataFrame:
    """Calls per (date, hour, class, code) of the lookback."""
    return labelled_recent.groupBy("call_date", "call_hour", "class", "code").agg(F.count(F.lit(1)).alias("n"))


def lookback_dates(recent: DataFrame) -> DataFrame:
    """Observed lookback dates with their 0-based position ``idx`` (ascending).

    At most ``lookback + 1`` rows, so a single ordered window is fine.
    """
    d = recent.select("call_date").distinct()
    return d.withColumn("idx", (F.row_number().over(Window.orderBy("call_date")) - 1).cast("int"))


def hours_of(p: Profile) -> Column:
    return F.sequence(F.lit(p.intraday_first_hour), F.lit(p.intraday_last_hour))


def fill_hour_grid(slots: DataFrame, dates: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Observed dates x business hours: calls in the slot; an empty slot is 0 on
    past dates and null (pending) on ``as_of`` - even an hour already past.

    ``slots`` holds per-slot counts ``n`` (any finer grouping is summed)."""
    totals = slots.groupBy("call_date", "call_hour").agg(F.sum("n").alias("n"))
    grid = dates.select("call_date", "idx", F.explode(hours_of(p)).alias("call_hour"))
    out = grid.join(totals, ["call_date", "call_hour"], "left")
    count = F.when(F.col("n").isNotNull(), F.col("n")).when(F.col("call_date") < date_lit(as_of), F.lit(0))
    return out.select("call_date", "call_hour", "idx", count.cast("long").alias("call_count"))


def hourly_baseline(grid: DataFrame, p: Profile) -> DataFrame:
    """Same-hour mean over up to ``W`` earlier observed dates; 0 with none.

    ``baseline_1dp`` is the baseline rounded half to even to one decimal.
    """
    w = Window.partitionBy("call_hour").orderBy("call_date").rowsBetween(-p.baseline_window, -1)
    out = grid.withColumn("baseline", F.coalesce(F.avg("call_count").over(w), F.lit(0.0)).cast("double"))
    return out.withColumn("baseline_1dp", half_even_1dp(F.col("baseline")))


def hourly_severity(baselines: DataFrame, p: Profile) -> DataFrame:
    """Service flags: ``red`` at +25 %, ``orange`` at +15 % against the baseline
    the line uses (rounded to one decimal for the service line).  The unrounded
    percentage decides; pending slots and baselines <= 0 are ``none``."""
    base = F.col("baseline_1dp") if p.hourly_baseline_decimals == 1 else F.col("baseline")
    pct = F.when((base > 0) & F.col("call_count").isNotNull(), (F.col("call_count") - base) / base * 100.0)
    sev = F.when(pct >= p.red_pct, "red").when(pct >= p.orange_pct, "orange").otherwise("none")
    return baselines.select(
        "call_date", "call_hour", "call_count", base.cast("double").alias("baseline"),
        pct.cast("double").alias("pct"), sev.alias("severity"),
    )


def hourly_tiered_spikes(baselines: DataFrame) -> DataFrame:
    """Sales flags: the volume-tiered spike rule on hourly counts against the
    unrounded baseline; a spike is severe when its rounded percentage is >= 25."""
    v, b = F.col("call_count"), F.col("baseline")
    rise = spike_rise(v, b)
    out = baselines.select(
        "call_date", "call_hour", "call_count", "baseline",
        spike_flag(v, b).alias("is_spike"),
        spike_pct(v, b).alias("pct"),
    )
    severe = F.col("is_spike") & (F.coalesce(half_up_js(rise * 100.0), F.lit(0)) >= 25)
    return out.withColumn("severe", severe)


def attach_staffing(slots: DataFrame, agents: DataFrame) -> DataFrame:
    """Hourly slots with the agent count of the same (date, hour); null when unknown."""
    return slots.join(agents, ["call_date", "call_hour"], "left")


def intraday_pace(severity: DataFrame) -> DataFrame:
    """Per date: calls so far, summed baselines of the non-pending slots, their %
    difference (0 without a baseline) and the numbers of red and orange slots."""
    has = F.col("call_count").isNotNull()
    out = severity.groupBy("call_date").agg(
        F.sum("call_count").cast("long").alias("calls"),
        F.sum(F.when(has, F.col("baseline"))).alias("baseline_sum"),
        F.count_if(F.col("severity") == "red").alias("red_slots"),
        F.count_if(F.col("severity") == "orange").alias("orange_slots"),
    )
    calls = F.coalesce("calls", F.lit(0)).cast("long")
    bsum = F.coalesce("baseline_sum", F.lit(0.0)).cast("double")
    diff = F.when(bsum != 0, (calls - bsum) / bsum * 100.0).otherwise(F.lit(0.0))
    return out.select("call_date", calls.alias("calls"), bsum.alias("baseline_sum"), diff.alias("diff_pct"), "red_slots", "orange_slots")


def driver_baselines(slots: DataFrame, dates: DataFrame, p: Profile, with_codes: bool = True) -> DataFrame:
    """Same-hour baselines per class (``code`` null) and per class and code.

    ``slots`` are the per-(date, hour, class, code) counts ``n``.  One row per
    (observed date, hour 0-23, label) where the current count ``n`` or the
    baseline is nonzero.  Absence on a date counts as 0 in the mean, which
    divides by the number of earlier observed dates (at most ``W``).
    """
    W = p.baseline_window
    by_code = slots.select("call_date", "call_hour", "class", "code", "n")
    by_class = by_code.groupBy("call_date", "call_hour", "class").agg(F.sum("n").alias("n")).withColumn(
        "code", F.lit(None).cast("string")
    )
    counts = by_class.unionByName(by_code) if with_codes else by_class
    idx = F.broadcast(dates.select("call_date", "idx"))
    counts = counts.join(idx, "call_date")
    targets = F.broadcast(dates.select(F.col("call_date").alias("target_date"), F.col("idx").alias("target_idx")))
    sent = (
        counts.select("call_hour", "class", "code", "n", F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + W)).alias("target_idx"))
        .join(targets, "target_idx")
        .select(F.col("target_date").alias("call_date"), "call_hour", "class", "code", F.lit(0).cast("long").alias("n"), F.col("n").alias("hist"))
    )
    own = counts.select("call_date", "call_hour", "class", "code", F.col("n").cast("long"), F.lit(0).cast("long").alias("hist"))
    agg = own.unionByName(sent).groupBy("call_date", "call_hour", "class", "code").agg(
        F.sum("n").cast("long").alias("n"), F.sum("hist").alias("hist")
    )
    agg = agg.join(idx, "call_date")
    denom = F.least(F.col("idx"), F.lit(W))
    baseline = F.when(denom > 0, F.col("hist") / denom).otherwise(F.lit(0.0)).cast("double")
    return agg.select("call_date", "call_hour", "class", "code", "n", baseline.alias("baseline"))


def active_labels(drivers: DataFrame) -> DataFrame:
    """Classes seen in a slot now or at the same hour on its baseline dates."""
    return drivers.filter(F.col("code").isNull()).select("call_date", "call_hour", "class").distinct()


def service_spike_drivers(drivers: DataFrame, severity: DataFrame, k: int = 8, floor_n: int = 20) -> DataFrame:
    """Per red/orange slot: up to ``k`` classes with count or baseline >= ``floor_n``,
    by % change (a new label scores +100), then count, then class."""
    spiking = severity.filter(F.col("severity").isin("red", "orange")).select("call_date", "call_hour")
    cls = drivers.filter(F.col("code").isNull() & ((F.col("n") >= floor_n) | (F.col("baseline") >= floor_n)))
    cls = cls.join(F.broadcast(spiking), ["call_date", "call_hour"], "left_semi")
    b = F.col("baseline")
    pct = F.when(b == 0, F.lit(100).cast("long")).otherwise(half_up_js((F.col("n") - b) / b * 100.0))
    out = cls.withColumn("pct", pct)
    w = Window.partitionBy("call_date", "call_hour").orderBy(F.desc("pct"), F.desc("n"), F.asc("class"))
    out = out.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return out.select("call_date", "call_hour", "class", "n", "baseline", "pct", "rank")


def sales_spike_drivers(drivers: DataFrame, slots: DataFrame) -> DataFrame:
    """Per spiking sales slot: every current or baseline class, by count; the %
    change is null without a baseline."""
    spiking = slots.filter(F.col("is_spike")).select("call_date", "call_hour")
    cls = drivers.filter(F.col("code").isNull() & ((F.col("n") != 0) | (F.col("baseline") != 0)))
    cls = cls.join(F.broadcast(spiking), ["call_date", "call_hour"], "left_semi")
    b = F.col("baseline")
    pct = F.when(b != 0, half_up_js((F.col("n") - b) / b * 100.0))
    w = Window.partitionBy("call_date", "call_hour").orderBy(F.desc("n"), F.asc("class"))
    out = cls.withColumn("pct", pct.cast("long")).withColumn("rank", F.row_number().over(w).cast("int"))
    return out.select("call_date", "call_hour", "class", "n", "baseline", "pct", "rank")


def sales_spike_codes(drivers: DataFrame, slots: DataFrame) -> DataFrame:
    """Codes under each spiking sales class, by count, shown only when the class
    has more than one code in that hour."""
    spiking = slots.filter(F.col("is_spike")).select("call_date", "call_hour")
    codes = drivers.filter(F.col("code").isNotNull() & (F.col("n") > 0))
    codes = codes.join(F.broadcast(spiking), ["call_date", "call_hour"], "left_semi")
    many = Window.partitionBy("call_date", "call_hour", "class")
    codes = codes.withColumn("_k", F.count(F.lit(1)).over(many)).filter(F.col("_k") > 1)
    w = Window.partitionBy("call_date", "call_hour", "class").orderBy(F.desc("n"), F.asc("code"))
    return codes.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "call_date", "call_hour", "class", "code", "n", "rank"
    )


def sales_pace(slots: DataFrame) -> DataFrame:
    """Per date: calls so far, the summed baselines of the same hours, their difference
    in whole percent (0 without a baseline) and the number of spiking hours."""
    has = F.col("call_count").isNotNull()
    out = slots.groupBy("call_date").agg(
        F.coalesce(F.sum("call_count"), F.lit(0)).cast("long").alias("calls"),
        F.coalesce(F.sum(F.when(has, F.col("baseline"))), F.lit(0.0)).alias("baseline_sum"),
        F.count_if("is_spike").alias("spike_slots"),
    )
    b = F.col("baseline_sum")
    diff = F.when(b != 0, half_up_js((F.col("calls") - b) / b * 100.0)).otherwise(F.lit(0).cast("long"))
    return out.select("call_date", "calls", "baseline_sum", diff.alias("diff_pct"), "spike_slots")


def service_spike_codes(drivers: DataFrame, classes: DataFrame, as_of: dt.date, k: int = 5, floor_n: int = 10) -> DataFrame:
    """Behind each class that drives a spiking hour of ``as_of``: up to ``k`` codes with
    count or baseline >= ``floor_n``, by % change, and the band of that change."""
    keys = ["call_date", "call_hour", "class"]
    codes = drivers.filter(F.col("code").isNotNull() & (F.col("call_date") == date_lit(as_of)))
    codes = codes.join(F.broadcast(classes.select(*keys)), keys, "left_semi").withColumn("baseline", half_even_1dp(F.col("baseline")))
    n, b = F.col("n"), F.col("baseline")
    pct = F.when(b == 0, F.lit(100).cast("long")).otherwise(half_up_js((n - b) / b * 100.0))
    band = F.when(F.col("pct") >= 25, "red").when(F.col("pct") >= 15, "orange").when(F.col("pct") <= -15, "green").otherwise("none")
    w = Window.partitionBy("call_hour", "class").orderBy(F.desc("pct"), F.desc("n"), F.asc("code"))
    out = codes.filter((n >= floor_n) | (b >= floor_n)).withColumn("pct", pct)
    out = out.withColumn("code_rank", F.row_number().over(w).cast("int")).filter(F.col("code_rank") <= k)
    return out.select("call_date", "call_hour", "class", "code", "n", "baseline", "pct", band.alias("band"), "code_rank")
