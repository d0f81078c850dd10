"""Reason hierarchy: relabelling, node levels, roll-ups and display order.

Relabelling runs on the small daily count table (date x class x code), never
on call rows: it is a chain of ``when`` expressions, so it is evaluated after
the first aggregation has shrunk the data.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.profile import Profile

NODE_COLS = ("level", "l1", "l2")
NODE_COLS_3 = ("level", "l1", "l2", "l3")


def node_cols(p: Profile) -> tuple[str, ...]:
    return NODE_COLS_3 if p.three_levels else NODE_COLS


def merged_class(p: Profile, cls: Column, day: Column | None = None) -> Column:
    """The display class: first match of prefix merges, dated merges, missed aliases.

    A dated merge applies from its first day on (the cutover day uses the new rule).
    """
    branches: list[tuple[Column, Column]] = []
    for m in p.merges:
        cond = reduce(or_, [cls.startswith(px) for px in m.prefixes])
        if m.valid_from is not None:
            if day is None:
                raise ValueError("a dated merge needs the call date")
            cond = cond & (day >= date_lit(m.valid_from))
        branches.append((cond, F.lit(m.target)))
    if p.missed_aliases:
        branches.append((cls.isin(*p.missed_aliases), F.lit(p.missed_label)))
    if not branches:
        return cls
    expr = F.when(branches[0][0], branches[0][1])
    for cond, val in branches[1:]:
        expr = expr.when(cond, val)
    return expr.otherwise(cls)


def aliased_code(p: Profile, code: Column) -> Column:
    """The service line reads the legacy ``(Unclassified)`` code as ``Missed`` too."""
    if p.three_levels or not p.missed_aliases or p.workbook:
        return code
    return F.when(code.isin(*p.missed_aliases), F.lit(p.missed_label)).otherwise(code)


def label_counts(
    counts: DataFrame, p: Profile, cls_col: str = "disposition_class", code_col: str = "disposition_code"
) -> DataFrame:
    """Add ``l1``/``l2``/``l3`` and drop excluded classes.

    ``counts`` has ``call_date`` and the cleaned class and code (by default the
    daily count table's ``disposition_class`` and ``disposition_code``; call
    rows pass ``class`` and ``code``).  ``l1`` is the merged class; collapsed
    classes have no children.  Under the group label of a three-level profile,
    ``l2`` is the cleaned source class and ``l3`` the code, except for missed
    and legacy codes.  The same expressions label call rows for drill-through,
    so drill rows reconcile with report cells.
    """
    src = F.col(cls_col)
    raw_code = F.col(code_col)
    code = aliased_code(p, raw_code)
    l1 = merged_class(p, src, F.col("call_date"))
    df = counts.withColumn("l1", l1)
    if p.excluded:
        df = df.filter(~F.col("l1").isin(*p.excluded))
    collapsed = F.col("l1").isin(*p.collapsed) if p.collapsed else F.lit(False)
    none = F.lit(None).cast("string")
    if p.three_levels:
        in_group = F.col("l1") == p.group_label
        return df.select(
            "*",
            F.when(collapsed, none).when(in_group, src).otherwise(code).alias("l2"),
            F.when(in_group & ~raw_code.isin(*p.no_leaf_codes), raw_code).otherwise(none).alias("l3"),
        )
    return df.select("*", F.when(collapsed, none).otherwise(code).alias("l2"))


def rollup_hierarchy(labelled: DataFrame, p: Profile) -> DataFrame:
    """Daily counts at total (0), class (1), child (2) and, if enabled, grandchild (3).

    One grouping-sets aggregate with the date in every set; a level whose own
    key is null (a collapsed class has no child) is dropped.
    """
    keys = ["l1", "l2", "l3"] if p.three_levels else ["l1", "l2"]
    sets = [["call_date"] + keys[:i] for i in range(len(keys) + 1)]
    agg = labelled.groupingSets(sets, "call_date", *keys).agg(
        F.sum("call_count").cast("long").alias("call_count"),
        F.grouping_id().alias("_gid"),
    )
    n = len(keys)
    # grouping_id has one bit per key, the last key in the lowest bit; a
    # level-k row has the last (n - k) keys aggregated away.
    level = F.lit(None).cast("int")
    for k in range(n + 1):
        level = F.when(F.col("_gid") == (2 ** (n - k) - 1), F.lit(k)).otherwise(level)
    out = agg.withColumn("level", level.cast("int"))
    keep = F.lit(True)
    for k in range(1, n + 1):
        keep = keep & ((F.col("level") != k) | F.col(keys[k - 1]).isNotNull())
    return out.filter(keep).select("call_date", "level", *keys, "call_count")


def discover_taxonomy(rollup: DataFrame, p: Profile) -> DataFrame:
    """Distinct hierarchy nodes seen on any date."""
    return rollup.select(*node_cols(p)).distinct()


def rank_classes(taxonomy: DataFrame, p: Profile) -> DataFrame:
    """Display order of the classes present: pinned top, listed middle, unlisted
    by code point, pinned bottom.  ``class_rank`` runs from 1 without gaps.

    The class table is bounded by the label vocabulary, not by call volume, so
    a single ordered window over it is cheap.
    """
    cls = F.col("class")
    top = F.array(*[F.lit(x) for x in p.pinned_top]) if p.pinned_top else F.array().cast("array<string>")
    mid = F.array(*[F.lit(x) for x in p.middle]) if p.middle else F.array().cast("array<string>")
    bot = F.array(*[F.lit(x) for x in p.pinned_bottom]) if p.pinned_bottom else F.array().cast("array<string>")
    classes = taxonomy.filter(F.col("level") == 1).select(F.col("l1").alias("class")).distinct()
    pt, pm, pb = F.array_position(top, cls), F.array_position(mid, cls), F.array_position(bot, cls)
    group = F.when(pt > 0, 0).when(pm > 0, 1).when(pb > 0, 3).otherwise(2)
    pos = F.when(pt > 0, pt).when(pm > 0, pm).when(pb > 0, pb).otherwise(0)
    w = Window.orderBy(group, pos, cls)
    return classes.withColumn("class_rank", F.row_number().over(w).cast("int"))


def unlisted_classes(taxonomy: DataFrame, p: Profile) -> DataFrame:
    """Present classes that no configured order lists (they sort alphabetically)."""
    listed = list(p.pinned_top) + list(p.middle) + list(p.pinned_bottom)
    return (
        taxonomy.filter((F.col("level") == 1) & ~F.col("l1").isin(*listed))
        .select(F.col("l1").alias("class"))
        .distinct()
    )


def shorten_label(label: Column, prefixes: tuple[str, ...]) -> Column:
    """Remove the first matching prefix (ordered list); unchanged when none matches."""
    expr = None
    for px in prefixes:
        cond = label.startswith(px)
        val = F.substring(label, len(px) + 1, 1 << 30)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return label if expr is None else expr.otherwise(label)


def shorten_labels(rollup: DataFrame, p: Profile) -> DataFrame:
    """Display labels of the source classes under the group: keys stay distinct."""
    src = (
        rollup.filter((F.col("level") == 2) & (F.col("l1") == p.group_label))
        .select("l2")
        .distinct()
    )
    return src.withColumn("label", shorten_label(F.col("l2"), p.label_prefixes))


def search_labels(report: DataFrame, text: str) -> DataFrame:
    """Rows whose own label contains ``text`` (trimmed, case-insensitive); totals stay.

    The own label is the deepest non-null of ``l3``, ``l2``, ``l1``.
    """
    q = text.strip().lower()
    if not q:
        return report
    own_cols = [c for c in ("l3", "l2", "l1") if c in report.columns]
    own = F.coalesce(*[F.col(c) for c in own_cols])
    return report.filter((F.col("level") == 0) | F.lower(own).contains(q))
