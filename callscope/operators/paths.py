"""Call reasons that often follow each other for one caller.

A caller follows a path of reasons if they have calls with these reasons in this order, at strictly
increasing times within a span; other calls may lie between.

Callers are dealt out to tasks, and each task counts how many of its own follow each path.  It grows the paths
reason by reason, for all of its callers at once.  Of all ways to follow the beginning of a path, the one that
started last leaves the most time for the rest, so only that one is kept.

A forwarding number can make a tenth of all calls.  The dates of such busy callers are first reduced, each on its
own, to the calls that decide when a path can start and end.  Their number depends on the reasons, not on the calls.

Frequent pairs are found first.  A longer path can be frequent only if all its pairs are, so others are never grown.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import wall_micros

#: Microseconds in an hour.
HOUR = 3_600_000_000
#: Calls from which a caller counts as busy.
BUSY = 10_000
#: Calls whose paths a task counts at once.
AT_ONCE = 500_000

CALLS = "phone_key string, call_date date, time long, reason int"
CALLS_ARROW = pa.schema([("phone_key", pa.string()), ("call_date", pa.date32()), ("time", pa.int64()), ("reason", pa.int32())])


def deciding_calls(calls: set[tuple[int, int]], length: int) -> set[tuple[int, int]]:
    """The ``(time, reason)`` of one date that the earliest and the latest way to follow any path of up to ``length`` reasons use."""
    times: dict[int, list[int]] = {}
    for time, reason in sorted(calls):
        times.setdefault(reason, []).append(time)
    kept: set[tuple[int, int]] = set()
    firsts = {(own[0], reason) for reason, own in times.items()}
    lasts = {(own[-1], reason) for reason, own in times.items()}
    for _ in range(length):
        kept |= firsts | lasts
        after, before = {time for time, _ in firsts}, {time for time, _ in lasts}
        firsts = {(own[k], reason) for reason, own in times.items() for time in after if (k := bisect_right(own, time)) < len(own)}
        lasts = {(own[k - 1], reason) for reason, own in times.items() for time in before if (k := bisect_left(own, time))}
    return kept


def count_paths(
    caller: np.ndarray, time: np.ndarray, reason: np.ndarray, length: int, span: int, pairs: frozenset[tuple[int, int]] | None = None
) -> Counter[tuple[int, ...]]:
    """How many callers follow each path of two to ``length`` reasons within ``span``.

    The calls are in order of caller and time; callers are numbered from 0.  With ``pairs``, every two reasons of a path,
    in order, must be one of these.
    """
    found: Counter[tuple[int, ...]] = Counter()
    if not len(caller):
        return found
    moment = np.concatenate([[0], np.cumsum((caller[1:] != caller[:-1]) | (time[1:] != time[:-1]))])
    # Paths to go on with, the calls that can come next, and the latest start of the path before each of these.
    open_paths = [((), np.arange(len(caller)), time)]
    while open_paths:
        path, calls, starts = open_paths.pop()
        order = np.argsort(reason[calls], kind="stable")
        last, since = calls[order], starts[order]
        reasons, callers = reason[last], caller[last]
        new_reason = np.concatenate([[True], reasons[1:] != reasons[:-1]])
        new_caller = new_reason | np.concatenate([[True], callers[1:] != callers[:-1]])
        bounds = [*np.flatnonzero(new_reason), len(last)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            longer = (*path, int(reasons[a]))
            if pairs is not None and any((before, longer[-1]) not in pairs for before in path):
                continue
            if path:
                found[longer] += int(np.count_nonzero(new_caller[a:b]))
            if len(longer) == length:
                continue
            follows = np.zeros(caller[-1] + 1, bool)
            follows[callers[a:b]] = True
            later = calls[follows[caller[calls]]]
            # Calls at the same time don't follow each other.
            end = np.searchsorted(moment[last[a:b]], moment[later]) - 1
            start = since[a:b][end]
            fits = (end >= 0) & (callers[a:b][end] == caller[later]) & (time[later] - start <= span)
            if fits.any():
                open_paths.append((longer, later[fits], start[fits]))
    return found


def _whole_callers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Callers' numbers, times and reasons of about ``AT_ONCE`` calls at a time, never cutting a caller's calls."""

    def columns(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table["phone_key"].combine_chunks()
        return table, np.concatenate([[0], np.cumsum(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))])

    def arrays(table: pa.Table, caller: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return caller, table["time"].to_numpy(), table["reason"].to_numpy()

    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= AT_ONCE:
            table, caller = columns(pa.Table.from_batches(held))
            cut = int(np.searchsorted(caller, caller[-1]))
            if cut:
                yield arrays(table[:cut], caller[:cut])
            held, rows = table[cut:].to_batches(), 0
    if held:
        yield arrays(*columns(pa.Table.from_batches(held)))


def _fewer_calls(calls: DataFrame, length: int) -> DataFrame:
    """Busy callers' calls, each date reduced to its deciding calls."""

    def reduce_dates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept(key: tuple, own: set[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(CALLS_ARROW.names, (*key, *call))) for call in deciding_calls(own, length)], schema=CALLS_ARROW)

        key, own = None, set()
        for batch in batches:
            for *now, time, reason in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    if own:
                        yield kept(key, own)
                    key, own = now, set()
                own.add((time, reason))
        if own:
            yield kept(key, own)

    dates = ["phone_key", "call_date"]
    return calls.repartition(*dates).sortWithinPartitions(*dates).mapInArrow(reduce_dates, CALLS)


def reason_paths(keyed: DataFrame, length: int = 4, hours: int = 30 * 24, one_in: int = 200, busy: int = BUSY) -> DataFrame:
    """Paths of two to ``length`` reasons that at least one in ``one_in`` callers follows, with their share of all callers.

    ``keyed`` holds calls with ``phone_key``, ``call_date``, ``call_time`` and the reason as ``l1``; ``hours`` are 24 at
    least.  Callers with more than ``busy`` calls have their dates reduced first.
    """
    # One pass gives the callers of each reason, of all reasons (no reason, no caller) and the busy callers, of whom there
    # is at most one for every ``busy`` calls.
    own = F.transform("reasons", lambda reason: F.struct(reason.alias("l1"), F.lit(None).cast("string").alias("phone_key")))
    itself = F.struct(F.lit(None).cast("string").alias("l1"), F.when(F.col("n") > busy, F.col("phone_key")).alias("phone_key"))
    per_caller = keyed.groupBy("phone_key").agg(F.collect_set("l1").alias("reasons"), F.count(F.lit(1)).alias("n"))
    counts = per_caller.select(F.explode(F.concat(own, F.array(itself))).alias("of")).groupBy("of.l1", "of.phone_key").count().collect()
    everyone = sum(r["count"] for r in counts if r["l1"] is None)
    # All parts of a frequent path are frequent, so other reasons can't be on one.
    reasons = sorted(r["l1"] for r in counts if r["l1"] is not None and r["count"] * one_in >= everyone)
    busy_callers = [r["phone_key"] for r in counts if r["phone_key"] is not None]

    names = F.array(*[F.lit(reason) for reason in reasons]).cast("array<string>")
    number = (F.array_position(names, F.col("l1")) - 1).cast("int").alias("reason")
    calls = keyed.filter(F.col("l1").isin(reasons)).select("phone_key", "call_date", wall_micros(F.col("call_time")).alias("time"), number)
    if busy_callers:
        is_busy = F.col("phone_key").isin(busy_callers)
        calls = calls.filter(~is_busy).unionByName(_fewer_calls(calls.filter(is_busy), length))

    by_caller = calls.select("phone_key", "time", "reason").repartition("phone_key").sortWithinPartitions("phone_key", "time")
    by_caller = by_caller.persist(StorageLevel.MEMORY_AND_DISK)

    def frequent(longest: int, pairs: frozenset[tuple[int, int]] | None = None) -> list[tuple[tuple[int, ...], int]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for caller, time, reason in _whole_callers(batches):
                found = count_paths(caller, time, reason, longest, hours * HOUR, pairs)
                yield pa.RecordBatch.from_arrays([pa.array(map(list, found), pa.list_(pa.int32())), pa.array(found.values(), pa.int64())], ["path", "callers"])

        found = by_caller.mapInArrow(count, "path array<int>, callers long").groupBy("path").agg(F.sum("callers").alias("callers"))
        return [(tuple(r["path"]), r["callers"]) for r in found.filter(F.col("callers") * one_in >= everyone).collect()]

    # The driver only gets reasons, pairs and paths that many callers share.
    try:
        found = frequent(length, frozenset(pair for pair, _ in frequent(2)))
    finally:
        by_caller.unpersist()
    rows = [([reasons[k] for k in path], callers) for path, callers in found]
    table = keyed.sparkSession.createDataFrame(rows, "path array<string>, callers long")
    return table.withColumn("callers_pct", F.col("callers") / F.lit(everyone) * 100.0)
