"""Exact top-k search by inner product with an M-tree.

Vectors are kept in pages.  A page has a centre, a covering radius and, for each
vector, the distance to the centre; pages belong to nodes, which have the same
for their pages' centres.  For a query q and a vector x near a centre c,
``q.x <= q.c + |q| * |x - c|`` (the triangle inequality in the form that bounds
inner products).  A query visits nodes and pages best first and stops when no
bound reaches its k-th best score; stored distances rule out centres and vectors
before their product is computed.

Each task builds the trees of its own vectors and answers all queries on them, so
the vectors are neither moved nor gathered; only k rows for each query and task
are.  Queries travel in blocks of ``QUERY_BLOCK``.

Vectors that are null or hold null or non-finite components take no part, nor do rows
without a vec_id.  Of rows that share a vec_id the one with the largest vector, component by component,
counts.  Vectors of different length are not compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.batches import read_table, stored

#: Queries sent to the executors at once.
QUERY_BLOCK = 20_000
#: Vectors in a page and pages in a node, on average.
PAGE, NODE = 256, 8
#: Vectors in one tree.
TREE = 1 << 15


def _spread(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres taken from the points, and the nearest centre of each point."""
    centres = points[np.random.default_rng(11).choice(len(points), count, replace=False)]
    nearest = np.empty(len(points), np.int64)
    lengths = (centres**2).sum(1)
    for a in range(0, len(points), 4096):
        nearest[a : a + 4096] = (lengths - 2 * points[a : a + 4096] @ centres.T).argmin(1)
    return centres, nearest


class Level:
    """Points in groups around centres, with the stored distances."""

    def __init__(self, points: np.ndarray, size: int):
        self.centres, of = _spread(points, max(1, len(points) // size))
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(len(self.centres) + 1))
        self.members = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        self.distances = [np.sqrt(((points[m] - c) ** 2).sum(1)) for m, c in zip(self.members, self.centres)]
        self.radius = np.array([d.max(initial=0.0) for d in self.distances])


class Tree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.pages = Level(vectors, PAGE)
        self.nodes = Level(self.pages.centres, NODE)
        # A node covers its pages' vectors, not only their centres.
        self.reach = np.array([(d + self.pages.radius[m]).max(initial=0.0) for m, d in zip(self.nodes.members, self.nodes.distances)])

    def search(self, query: np.ndarray, own: int, best: list[tuple[float, int]], k: int) -> None:
        """Add this tree's vectors to ``best``, a heap of (score, -vec_id) of at most k."""
        length = float(np.sqrt(query @ query)) * (1 + 1e-9)
        products = self.nodes.centres @ query
        queue = [(-b, 0, n, p) for n, (b, p) in enumerate(zip((products + length * self.reach).tolist(), products.tolist()))]
        heapq.heapify(queue)
        while queue:
            bound, kind, number, product = heapq.heappop(queue)
            least = best[0][0] if len(best) == k else -np.inf
            if -bound < least - 1e-3:
                return
            if kind == 0:
                pages, distances = self.nodes.members[number], self.nodes.distances[number]
                pages = pages[product + length * (distances + self.pages.radius[pages]) >= least - 1e-3]
                products = self.pages.centres[pages] @ query
                for b, page, p in zip((products + length * self.pages.radius[pages]).tolist(), pages.tolist(), products.tolist()):
                    heapq.heappush(queue, (-b, 1, page, p))
                continue
            members = self.pages.members[number]
            members = members[product + length * self.pages.distances[number] >= least - 1e-3]
            scores, ids = self.vectors[members] @ query, self.ids[members]
            good = np.flatnonzero((scores >= least) & (ids != own))
            if len(good) > k:
                good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            for entry in zip(scores[good].tolist(), (-ids[good]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Tree]:
    """Trees over the rows of a task, one for each vector length and ``TREE`` rows."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        column, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
        sizes = np.diff(column.offsets.to_numpy())
        flat, ends = column.flatten().to_numpy().astype(np.float64), np.cumsum(sizes)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            held.setdefault(size, []).append((ids[rows], flat[(ends[rows] - size)[:, None] + np.arange(size)]))
            if sum(len(i) for i, _ in held[size]) >= TREE:
                yield Tree(*map(np.concatenate, zip(*held.pop(size))))
    for parts in held.values():
        yield Tree(*map(np.concatenate, zip(*parts)))


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and the components as floor(scale * x), without rows that lack a vec_id or have unusable components."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = embeddings.where(usable & F.col("vec_id").isNotNull())
    return one_vector_each(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("vector")))


def one_vector_each(vectors: DataFrame) -> DataFrame:
    """One row for each vec_id.  Only rows with a repeated one are grouped, after a look at the ids alone."""
    repeated = stored(vectors.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated-vectors")
    if repeated.isEmpty():
        return vectors
    chosen = vectors.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return vectors.join(repeated, "vec_id", "left_anti").union(chosen)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the k vectors of the highest inner product: query_id, rank, vec_id, score.

    Both have vec_id and vector (whole numbers).  A query's own vec_id is left
    out; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for n in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n)
        sent = spark.sparkContext.broadcast([(r.vec_id, np.array(r.vector, np.float64)) for r in part.toLocalIterator()])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple[float, int]]] = [[] for _ in sent.value]
            for tree in _trees(batches):
                for (own, query), heap in zip(sent.value, best):
                    if len(query) == tree.vectors.shape[1]:
                        tree.search(query, own, heap, k)
            rows = [(own, -minus, int(score)) for (own, _), heap in zip(sent.value, best) for score, minus in heap]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["query_id", "vec_id", "score"])

        rows = vectors.mapInArrow(run, "query_id long, vec_id long, score long")
        rows = stored(rows, "matches") if blocks > 1 else rows
        found = rows if found is None else found.union(rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def match_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), 256)
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)
