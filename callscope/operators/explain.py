"""The fewest separate reasons that explain a rise in calls."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit, spike_flag
from callscope.operators.hierarchy import node_cols
from callscope.operators.monthly import join_on_nodes
from callscope.profile import Profile

#: Percent of the rise that the reasons together must reach.
SHARE = 80

Path = tuple[str, ...]
#: Best choices below a node: (number of reasons, sum of their levels) to (their rise, the reasons).
Choices = dict[tuple[int, int], tuple[int, tuple[Path, ...]]]


def _better(choices: Choices, key: tuple[int, int], rise: int, reasons: tuple[Path, ...]) -> None:
    if key not in choices or rise > choices[key][0]:
        choices[key] = rise, reasons


def fewest_reasons(rises: dict[Path, int], share: int = SHARE) -> tuple[Path, ...]:
    """Nodes of the reason tree that make up ``share`` percent of the rise of its root ``()``.

    No chosen node lies below another, so no call counts twice.  Of all such choices the one with the fewest
    nodes wins, then the one whose nodes lie deepest, as "Refund, status check" says more than "Refund",
    then the one with the largest rise.  The levels are merged from the leaves up.
    """
    target = share * rises[()]
    tops = sorted((rise for path, rise in rises.items() if len(path) == 1 and rise > 0), reverse=True)
    enough = next((k for k in range(1, len(tops) + 1) if 100 * sum(tops[:k]) >= target), 0)
    if target <= 0 or not enough:
        return ()
    below: dict[Path, Choices] = {}
    for path in sorted(rises, key=lambda path: (-len(path), path)):
        choices = below.pop(path, {(0, 0): (0, ())})
        if not path:
            reached = [(-count, depth, rise, reasons) for (count, depth), (rise, reasons) in choices.items() if 100 * rise >= target]
            return max(reached, key=lambda choice: choice[:3])[3]
        if rises[path] > 0:
            _better(choices, (1, len(path)), rises[path], (path,))
        others = below.setdefault(path[:-1], {(0, 0): (0, ())})
        for (count, depth), (rise, reasons) in list(others.items()):
            for (more, deeper), (added, further) in choices.items():
                if more and count + more <= enough:
                    _better(others, (count + more, depth + deeper), rise + added, reasons + further)
    return ()


def rise_reasons(grid: DataFrame, stats: DataFrame, p: Profile, share: int = SHARE) -> DataFrame:
    """For each date on which the line's calls spiked, the fewest reasons that make up ``share`` percent of the rise.

    A rise is the day's calls (``n``) less the month's calls per observed day (``mtd_avg``), and ``share`` in the result is
    a reason's part in the line's rise.  Rises are compared as whole numbers, times the observed days.
    A date has one row for each node of the reason tree, however many calls it has.
    """
    nodes = list(node_cols(p))
    keys = nodes[1:]

    def explained(rows: pd.DataFrame) -> pd.DataFrame:
        paths = [tuple(names[:level]) for level, *names in rows[nodes].itertuples(index=False)]
        rises = dict(zip(paths, rows["rise"].tolist()))
        chosen = fewest_reasons(rises, share)
        found = rows[[path in chosen for path in paths]].sort_values(["rise", *keys], ascending=[False, *(True for _ in keys)])
        return found.assign(share=found["rise"] / rises[()], reason_rank=range(1, len(found) + 1))[columns]

    days = grid.filter(F.col("call_date") >= date_lit(p.months_from)).withColumn("month", F.trunc("call_date", "month"))
    days = join_on_nodes(days, stats.select("month", *nodes, "mtd_calls", "mtd_days", "mtd_avg"), ["month", *nodes], "inner")
    spikes = F.bool_or((F.col("level") == 0) & spike_flag(F.col("call_count"), F.col("mtd_avg"))).over(Window.partitionBy("call_date"))
    rise = (F.col("call_count") * F.col("mtd_days") - F.col("mtd_calls")).cast("long")
    rows = days.select("call_date", *nodes, F.col("call_count").alias("n"), "mtd_avg", rise.alias("rise"), spikes.alias("spikes"))
    columns = ["call_date", "reason_rank", *nodes, "n", "mtd_avg", "share"]
    schema = f"call_date date, reason_rank int, level int, {', '.join(f'{k} string' for k in keys)}, n long, mtd_avg double, share double"
    return rows.filter("spikes").drop("spikes").groupBy("call_date").applyInPandas(explained, schema)
