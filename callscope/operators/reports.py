"""Report shapes: long cell tables, pivots, series, nested documents and display text.

Results stay long and numeric until here; pivoting and formatting are the
last step, on already aggregated tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit, half_even, half_even_1dp
from callscope.operators.hierarchy import node_cols
from callscope.operators.monthly import join_on_nodes
from callscope.profile import Profile


def month_matrix(spikes: DataFrame, day_spikes: DataFrame, p: Profile) -> DataFrame:
    """Long form of the monthly count report: one row per (month, node, column).

    Columns are ``mtd`` (MTD average, monthly spike flag), ``prev`` (baseline
    average, never flagged) and each observed date ``YYYY-MM-DD`` of the month
    (that day's count, daily spike flag).
    """
    nodes = list(node_cols(p))
    mtd = spikes.select("month", *nodes, F.lit("mtd").alias("period"), F.col("mtd_avg").alias("call_count_avg"), "is_spike")
    prev = spikes.select("month", *nodes, F.lit("prev").alias("period"), F.col("prev_avg").alias("call_count_avg"), F.lit(False).alias("is_spike"))
    days = day_spikes.select(
        F.trunc("call_date", "month").alias("month"),
        *nodes,
        F.date_format("call_date", "yyyy-MM-dd").alias("period"),
        F.col("n").cast("double").alias("call_count_avg"),
        "is_spike",
    )
    months = spikes.select("month").distinct()
    days = days.join(F.broadcast(months), "month", "left_semi")
    return mtd.unionByName(prev).unionByName(days)


def without_idle_nodes(matrix: DataFrame, rollup: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """The matrix without nodes that have no call in ``as_of``'s month, in that month only."""
    nodes = list(node_cols(p))
    month = dt.date(as_of.year, as_of.month, 1)
    active = rollup.filter((F.col("call_date") >= date_lit(month)) & (F.col("call_count") > 0)).select(*nodes).distinct()
    now = F.col("month") == date_lit(month)
    shown = join_on_nodes(matrix.filter(now), active.withColumn("active", F.lit(True)), nodes, "inner").drop("active")
    return matrix.filter(~now).unionByName(shown)


def pivot_month(matrix: DataFrame, month: dt.date, p: Profile) -> DataFrame:
    """Wide report of one month: node rows, then MTD, previous and days newest first.

    At most 33 explicit pivot values, so the pivot needs no extra pass.
    """
    nodes = list(node_cols(p))
    first = dt.date(month.year, month.month, 1)
    last = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1) - dt.timedelta(days=1)
    days = [(last - dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    values = ["mtd", "prev"] + days
    one = matrix.filter(F.col("month") == date_lit(first))
    return one.groupBy(*nodes).pivot("period", values).agg(F.first("call_count_avg"))


def kpi_matrix(daily: DataFrame, period_values: DataFrame) -> DataFrame:
    """One row per (month, KPI, column): ``mtd`` and ``baseline`` period values,
    then each observed date's value.

    ``daily`` is ``(call_date, kpi, value)``; ``period_values`` is ``(month,
    period, kpi, value)``.
    """
    days = daily.select(
        F.trunc("call_date", "month").alias("month"),
        "kpi",
        F.date_format("call_date", "yyyy-MM-dd").alias("period"),
        F.col("value").cast("double"),
    )
    months = period_values.select("month").distinct()
    days = days.join(F.broadcast(months), "month", "left_semi")
    return period_values.select("month", "kpi", "period", F.col("value").cast("double")).unionByName(days)


def staffed_hour_matrix(spikes: DataFrame, agents: DataFrame, earlier: int = 7) -> DataFrame:
    """Hours of the latest observed date against its baseline and up to ``earlier`` dates before, with agents.

    The baseline's total covers only hours that have calls on the latest date;
    pending hours stay null.  ``spikes`` is bounded by the lookback.
    """
    recency = F.dense_rank().over(Window.orderBy(F.col("call_date").desc()))
    slots = spikes.withColumn("recency", recency).filter(F.col("recency") <= earlier + 1).join(agents, ["call_date", "call_hour"], "left")
    calls = F.col("call_count").cast("double")
    baseline = F.struct(
        F.lit("baseline").alias("column"), F.col("baseline").alias("value"),
        F.when(calls.isNotNull(), F.col("baseline")).otherwise(0.0).alias("counted"), F.lit(None).cast("long").alias("agents_on_call"),
    )
    day = F.struct(F.date_format("call_date", "yyyy-MM-dd").alias("column"), calls.alias("value"), calls.alias("counted"), "agents_on_call")
    cells = slots.select(
        hour_label(F.col("call_hour")).alias("row"),
        F.explode(F.when(F.col("recency") == 1, F.array(baseline, day)).otherwise(F.array(day))).alias("cell"),
    ).select("row", "cell.*")
    totals = cells.groupBy("column").agg(F.sum("counted").alias("value"))
    return cells.drop("counted").unionByName(totals.select(F.lit("Total").alias("row"), "*"), allowMissingColumns=True)


def hour_matrix(severity: DataFrame, chosen: dt.date) -> DataFrame:
    """Hours against the baseline of ``chosen``, ``chosen`` itself and earlier dates.

    Long form ``(row, column, value)``: rows are hours and ``Total``; columns are
    ``baseline``, the chosen date and each earlier date.  The baseline total
    skips the chosen date's pending slots; earlier dates' totals do not.
    """
    base = severity.filter(F.col("call_date") == date_lit(chosen))
    baseline_cells = base.select(
        F.col("call_hour").cast("string").alias("row"), F.lit("baseline").alias("column"), F.col("baseline").alias("value")
    )
    date_cells = severity.filter(F.col("call_date") <= date_lit(chosen)).select(
        F.col("call_hour").cast("string").alias("row"),
        F.date_format("call_date", "yyyy-MM-dd").alias("column"),
        F.col("call_count").cast("double").alias("value"),
    )
    base_total = base.agg(F.sum(F.when(F.col("call_count").isNotNull(), F.col("baseline"))).alias("value")).select(
        F.lit("Total").alias("row"), F.lit("baseline").alias("column"), "value"
    )
    date_totals = (
        severity.filter(F.col("call_date") <= date_lit(chosen))
        .groupBy(F.date_format("call_date", "yyyy-MM-dd").alias("column"))
        .agg(F.sum("call_count").cast("double").alias("value"))
        .select(F.lit("Total").alias("row"), "column", "value")
    )
    return baseline_cells.unionByName(date_cells).unionByName(base_total).unionByName(date_totals)


def trend_series(trend: DataFrame, label: str = "class", value: str = "avg_1dp") -> DataFrame:
    """One ordered series per label across months: ``array<struct<month, value>>``."""
    return trend.groupBy(label).agg(
        F.sort_array(F.collect_list(F.struct(F.col("month"), F.col(value).alias("value")))).alias("series")
    )


def intraday_documents(severity: DataFrame, drivers: DataFrame) -> DataFrame:
    """One nested document per lookback date: hourly totals, baselines and flags,
    the earlier observed dates, and per-class and per-class-code hourly counts.

    Pending slots stay null.  Maps are built from sorted entry arrays.
    """
    hours = severity.groupBy("call_date").agg(
        F.array_sort(
            F.collect_list(F.struct("call_hour", "call_count", "baseline", "pct", "severity"))
        ).alias("hours")
    )
    cls = drivers.filter(F.col("code").isNull() & (F.col("n") > 0)).groupBy("call_date", "class").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("call_hour", "n")))).alias("by_hour")
    )
    classes = cls.groupBy("call_date").agg(
        F.map_from_entries(_sort_by_key(F.collect_list(F.struct("class", "by_hour")), "class")).alias("classes")
    )
    code = drivers.filter(F.col("code").isNotNull() & (F.col("n") > 0)).groupBy("call_date", "class", "code").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("call_hour", "n")))).alias("by_hour")
    )
    in_class = code.groupBy("call_date", "class").agg(
        F.map_from_entries(_sort_by_key(F.collect_list(F.struct("code", "by_hour")), "code")).alias("by_code")
    )
    codes = in_class.groupBy("call_date").agg(
        F.map_from_entries(_sort_by_key(F.collect_list(F.struct("class", "by_code")), "class")).alias("codes")
    )
    # The lookback holds a handful of dates, so one ordered window over them is cheap.
    before = Window.orderBy("call_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        severity.select("call_date")
        .distinct()
        .withColumn("earlier_dates", F.sort_array(F.collect_list("call_date").over(before), asc=False))
    )
    doc = hours.join(classes, "call_date", "left").join(codes, "call_date", "left").join(earlier, "call_date", "left")
    return doc.withColumn(
        "document",
        F.to_json(F.struct("call_date", "hours", "earlier_dates", "classes", "codes"), {"ignoreNullFields": "false"}),
    )


def _sort_by_key(entries: Column, key: str) -> Column:
    """Sort map entries by key only (map values are not orderable)."""
    return F.array_sort(
        entries, lambda a, b: F.when(a[key] < b[key], -1).when(a[key] > b[key], 1).otherwise(0)
    )


# ---- display text --------------------------------------------------------


def int_text(c: Column) -> Column:
    """Half-even integer as text."""
    return half_even(c).cast("string")


def spike_text(value: Column, is_spike: Column, pct: Column) -> Column:
    """``12 (+25%) ↑`` for a spike, otherwise the rounded value."""
    return F.when(is_spike, F.concat(int_text(value), F.lit(" (+"), pct.cast("string"), F.lit("%) ↑"))).otherwise(
        int_text(value)
    )


def duration_text(seconds: Column) -> Column:
    """Truncated ``M:SS``; ``0:00`` when null or <= 0."""
    s = F.floor(seconds).cast("long")
    ok = seconds.isNotNull() & (seconds > 0)
    return F.when(ok, F.concat((s / 60).cast("long").cast("string"), F.lit(":"), F.lpad((s % 60).cast("string"), 2, "0"))).otherwise(
        F.lit("0:00")
    )


def pct_text(c: Column) -> Column:
    """One-decimal percentage (half even), or a dash when undefined."""
    return F.when(c.isNull(), F.lit("—")).otherwise(F.concat(F.call_function("format_number", c, F.lit("0.0")), F.lit("%")))


def format_report(spikes: DataFrame, summary: DataFrame, p: Profile, day_spikes: DataFrame | None = None) -> DataFrame:
    """Display text of the monthly count cells and the month summary.

    Rows ``(month, level, l1, l2, column, text, month_text, heading)``: ``mtd`` with spike arrows,
    ``prev`` as a rounded integer, each date of ``day_spikes`` with spike arrows, and for the total row the
    month's missed % and handle time.  ``heading`` is the column's title.
    """
    nodes = list(node_cols(p))

    def cells(df: DataFrame, column: Column, text: Column, heading: Column) -> DataFrame:
        missing = [F.lit(None).cast("string").alias(c) for c in nodes if c not in df.columns]
        df = df.select("*", *missing)
        return df.select("month", *nodes, column.alias("column"), text.alias("text"), month_label(F.col("month")).alias("month_text"), heading.alias("heading"))

    total = summary.withColumn("level", F.lit(0))
    parts = [
        cells(spikes, F.lit("mtd"), spike_text(F.col("mtd_avg"), F.col("is_spike"), F.col("pct")), F.lit("MTD average")),
        cells(spikes, F.lit("prev"), int_text(F.col("prev_avg")), F.lit("Previous average")),
        cells(total, F.lit("missed_pct"), pct_text(F.col("missed_pct")), F.lit("Missed calls")),
        cells(total, F.lit("avg_aht"), duration_text(F.col("avg_aht_sec")), F.lit("Handle time")),
    ]
    if day_spikes is not None:
        days = day_spikes.withColumn("month", F.trunc("call_date", "month")).join(F.broadcast(spikes.select("month").distinct()), "month", "left_semi")
        date = F.date_format("call_date", "yyyy-MM-dd")
        parts.append(cells(days, date, spike_text(F.col("n"), F.col("is_spike"), F.col("pct")), day_label(F.col("call_date"))))
    return reduce(DataFrame.unionByName, parts)


def month_label(c: Column) -> Column:
    """``Mar 2026``."""
    return F.date_format(c, "MMM yyyy")


def day_label(c: Column) -> Column:
    """``14-Jul``."""
    return F.date_format(c, "dd-MMM")


def hour_label(h: Column) -> Column:
    """``09:00``."""
    return F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00"))
