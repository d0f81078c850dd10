"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A vector is cut into equal parts, and each part position has a codebook of its own.
Codebooks are learned in rounds: every part goes to its nearest entry, then each
entry moves to the mean of its parts.

The nearest entry is found by Orchard's search.  Each entry keeps a list of all
entries by their distance from it.  A search follows the list of the best entry so
far, jumps to the list of a better one as soon as it finds one, and skips entries that it
has visited.  It ends at an entry more than twice as far away from the best one
as the sought part is: by the triangle inequality that entry and all later ones are worse.

All arithmetic is on whole numbers, so codes don't depend on how rows are
spread.  That holds while components stay below 2 ** 28 after scaling.  Only sums for
each entry travel between tasks, and codebooks have a fixed size.

Vectors that are null or hold null or non-finite components take no part, nor do
those of another length than the first.  A length that doesn't divide evenly is filled
up with zeros.  Repeated rows count each time.  Rows without a vec_id get codes, but
no codebook starts from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from callscope.llm.batches import read_table, stored

#: Groups whose totals are sent to all tasks; totals of more groups are joined by shuffling.
SENT_GROUPS = 100_000


class Codebook:
    """Entries of one part position, at most 256, each with the list of its neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.neighbours = np.argsort(gaps, 1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1)
        self.first = int(gaps.sum(1).argmin())

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point, the lower one if two are as near, and the squared distance."""
        count = len(self.entries)
        best = np.full(len(points), self.first)
        distance = self._distances(points, best)
        visited = np.zeros((len(points), count), bool)
        visited[:, self.first] = True
        place = np.zeros(len(points), np.int64)
        searching = np.arange(len(points))
        while len(searching):
            at, here = place[searching], best[searching]
            goes_on = at < count
            goes_on[goes_on] = self.gaps[here[goes_on], at[goes_on]] <= 4 * distance[searching[goes_on]]
            searching = searching[goes_on]
            entry = self.neighbours[here[goes_on], at[goes_on]]
            place[searching] += 1
            new = ~visited[searching, entry]
            rows, entry = searching[new], entry[new]
            visited[rows, entry] = True
            found = self._distances(points[rows], entry)
            better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = entry[better], found[better], 0
        return best, distance

    def _distances(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        gap = points - self.entries[entry]
        return np.einsum("ij,ij->i", gap, gap)


def scaled_vectors(embeddings: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """The rows with usable vectors; ``vector`` holds floor(scale * x) for each component x."""
    x = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    others = [c for c in embeddings.columns if c not in (vector, "vector")]
    return embeddings.where(usable).select(*others, F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("vector"))


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as rows x parts x components."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return _cut(flat.reshape(batch.num_rows, len(flat) // batch.num_rows), parts)


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    width = -(-vectors.shape[1] // parts)
    return np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1]))).reshape(len(vectors), parts, width)


class Codebooks(NamedTuple):
    """Codebooks of vectors of one length, as parts x entries x components."""

    length: int
    entries: np.ndarray

    def decode(self, codes: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return self.entries[np.arange(len(self.entries)), np.frombuffer(codes, np.uint8)].ravel()[: self.length]

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks that start as the parts of the vectors with the smallest vec_ids.

    An entry that no part goes to stays as it is.
    """
    ordered = vectors.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").select("vector")
    length = max((len(r["vector"]) for r in ordered.limit(1).collect()), default=0)
    vectors = vectors.where(F.size("vector") == length)
    first = [r["vector"] for r in ordered.where(F.size("vector") == length).limit(entries).collect()]
    books = _cut(np.array(first, np.int64).reshape(len(first), length), parts).swapaxes(0, 1)
    for _ in range(rounds if books.size else 0):
        sums = _entry_sums(vectors, books).collect()
        books = books.copy()
        for part, entry, component, count, total in sums:
            books[part, entry, component] = int(total) // count
    return Codebooks(length, books)


def _entry_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Number and sum of the parts that go to each entry, by component: one row for each number in the codebooks."""
    parts, entries, _ = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        made = [Codebook(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                cut = _parts(batch, parts)
                for k, book in enumerate(made):
                    nearest, _ = book.nearest(cut[:, k])
                    counts[k] += np.bincount(nearest, minlength=entries)
                    np.add.at(sums[k], nearest, cut[:, k])
        places = np.argwhere(np.broadcast_to(counts[:, :, None] > 0, books.shape))
        columns = [*places.T, counts[places[:, 0], places[:, 1]], sums[tuple(places.T)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "component", "n", "total"])

    rows = vectors.select("vector").mapInArrow(run, "part long, entry long, component long, n long, total long")
    return rows.groupBy("part", "entry", "component").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)")))


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The rows with ``codes`` (one byte for each part) and ``error`` (squared distance to the coded vector) in place of the vector."""
    others = [f for f in vectors.schema.fields if f.name not in ("vector", "codes", "error")]
    names = [f.name for f in others] + ["codes", "error"]
    parts, entries, _ = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [Codebook(book) for book in books.entries]
        for batch in batches:
            if not batch.num_rows:
                continue
            cut = _parts(batch, parts)
            codes, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for k, book in enumerate(made):
                codes[:, k], distance = book.nearest(cut[:, k])
                error += distance
            column = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), column, pa.array(error)], names=names)

    schema = StructType([*others, StructField("codes", BinaryType()), StructField("error", LongType())])
    usable = (F.size("vector") == books.length) & F.lit(entries > 0)
    return vectors.where(usable).select(*(f.name for f in others), "vector").mapInArrow(run, schema)


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The rows with the sum of ``value`` over all rows of the same group; rows without a group form one."""
    totals = stored(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name)), "group-totals")
    if totals.count() <= SENT_GROUPS:
        totals = F.broadcast(totals)
    return rows.join(totals, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors in eight parts of sixteen entries, with the error of each vector and of its label."""
    vectors = stored(scaled_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"), 4096), "vectors")
    books = learn_codebooks(vectors)
    coded = with_group_total(stored(encode(vectors, books), "codes"), "label", "error", "label_error")
    digest = F.lit(books.digest()).alias("codebooks_sha256")
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest)
