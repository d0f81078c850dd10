"""Connected components of a link table, with every step on the executors.

Each round shrinks the links inside tasks (union-find over the links of one
partition gives a star for each part found there) and then joins stars across
partitions by pointing every node at the smallest neighbour.  Rounds go on
until no link changes, about the logarithm of the longest chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.batches import stored

#: Links that one task holds for its union-find (about 100 bytes each).
TASK_LINKS = 500_000


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of this partition as (node, smallest node of its part)."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def flush() -> Iterator[pa.RecordBatch]:
        pairs = [(x, root(x)) for x in list(parent)]
        pairs = [p for p in pairs if p[0] != p[1]]
        if pairs:
            node, low = zip(*pairs)
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(low, pa.int64())], names=["a", "b"])
        parent.clear()

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
        if len(parent) > 2 * TASK_LINKS:
            yield from flush()
    yield from flush()


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``(a, b)`` links of long ids to ``(doc_id, component)``: the smallest id that each linked id can reach.

    Ids without a link to another id do not appear.  Repeated, reversed and
    self links are harmless; rows with a null id are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"), "links")
    while True:
        tasks = max(1, -(-links.count() // task_links))
        stars = links.repartition(tasks).mapInArrow(_local_stars, "a long, b long")
        if tasks == 1:
            return stored(stars.select(F.col("a").alias("doc_id"), F.col("b").alias("component")), "components")
        links, done = _across(stored(stars, "links"))
        if done:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))


def _across(stars: DataFrame) -> tuple[DataFrame, bool]:
    """One large-star and one small-star step; done when every node points at its root and at nothing else."""
    both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    larger = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct(), "links")
    low = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
    after = stored(smaller.select("x.a", "x.b").where("a > b").distinct(), "links")
    roots = after.select(F.col("b").alias("a")).distinct()
    several = after.groupBy("a").count().where("count > 1")
    return after, after.join(roots, "a", "left_semi").isEmpty() and several.isEmpty()


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like np.unique, without its overhead on short arrays."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
