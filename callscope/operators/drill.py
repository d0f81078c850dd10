"""Drill-through: the raw calls behind one report cell.

A cell is addressed by its hierarchy node and a date or month.  The rows are
labelled with exactly the expressions that build the report, so the number of
drill rows always equals the cell's count.  It is a pruned scan with filters
and no aggregation; the preview is a distributed take-ordered.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.operators.hierarchy import label_counts
from callscope.profile import Profile
from callscope.sources.schemas import DRILL_COLUMNS


@dataclass(frozen=True)
class Cell:
    """A report cell: node ``(level, l1, l2, l3)`` and a day or a half-open month."""

    level: int
    l1: str | None = None
    l2: str | None = None
    l3: str | None = None
    day: dt.date | None = None
    month: dt.date | None = None

    def node_predicate(self) -> Column:
        cond = F.lit(True)
        for i, (name, value) in enumerate((("l1", self.l1), ("l2", self.l2), ("l3", self.l3)), start=1):
            if i <= self.level:
                cond = cond & (F.col(name) == value)
        return cond

    def date_predicate(self) -> Column:
        d = F.col("call_date")
        if self.day is not None:
            return d == date_lit(self.day)
        if self.month is not None:
            first = dt.date(self.month.year, self.month.month, 1)
            nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
            return (d >= date_lit(first)) & (d < date_lit(nxt))
        return F.lit(True)


def drill(line_calls: DataFrame, p: Profile, cell: Cell) -> DataFrame:
    """Every call row of the cell, repeats kept, with the raw drill columns unchanged."""
    labelled = label_counts(line_calls, p, cls_col="class", code_col="code")
    if p.three_levels and "l3" not in labelled.columns:
        labelled = labelled.withColumn("l3", F.lit(None).cast("string"))
    rows = labelled.filter(cell.date_predicate() & cell.node_predicate())
    return rows.select(*DRILL_COLUMNS)


def preview_order() -> list[Column]:
    rest = [c for c in DRILL_COLUMNS if c not in ("call_time", "call_id")]
    return [F.desc("call_time"), F.asc("call_id")] + [F.asc_nulls_first(c) for c in rest]


def drill_preview(rows: DataFrame, n: int = 500) -> DataFrame:
    """Newest ``n`` rows (call time descending, then id, then the other columns)
    with ``preview_rank`` and the full row count ``total_rows``."""
    order = preview_order()
    top = rows.orderBy(*order).limit(n)
    total = rows.groupBy().count().scalar()
    ranked = top.withColumn("preview_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.withColumn("total_rows", total.cast("long"))
