"""Pack documents into training sequences of a fixed number of tokens.

Each task packs its documents as they come, in bounded space.  It keeps
``WINDOWS`` sequences open.  A document goes to the open sequence where it fits
best.  If it fits nowhere, its first tokens fill up the fullest one, which is then
emitted, and the rest is placed again.  So emitted sequences have no padding and
most documents stay whole.

What is open when a task ends is merged: within the task into full sequences,
and the last few thousand tokens of each task with those of the other tasks.  The
very last sequence is cut at powers of two, which need no padding.

Null and empty texts are documents of only the end id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.batches import SMALL_SLICE, identified, read_table, slices
from callscope.llm.tokens import encoder, end_texts
from callscope.session import work_dir

LENGTH = 4096
#: Sequences that a task keeps open.
WINDOWS = 64

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Sequences merged from several tasks are numbered from here; those of task p from p * 2**32.
MERGED = 1 << 62


class Packer:
    """Places documents into open sequences; ``take`` and ``close`` return finished ones as lists of pieces.

    A piece is (document, start in it, ids, ids of the whole document).
    """

    def __init__(self, length: int = LENGTH, windows: int = WINDOWS):
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list]] = []

    def take(self, doc, ids: np.ndarray) -> Iterator[list]:
        at, total = 0, len(ids)
        while total - at >= self.length:
            yield [(doc, at, ids[at : at + self.length], total)]
            at += self.length
        while at < total:
            left = total - at
            fits = [k for k, (free, _) in enumerate(self.open) if free >= left]
            if fits:
                k = min(fits, key=lambda k: self.open[k][0])
            elif len(self.open) < self.windows:
                k = len(self.open)
                self.open.append((self.length, []))
            else:
                k = min(range(len(self.open)), key=lambda k: self.open[k][0])
            free, pieces = self.open[k]
            size = min(free, left)
            pieces.append((doc, at, ids[at : at + size], total))
            at += size
            self.open[k] = (free - size, pieces)
            if free == size:
                yield self.open.pop(k)[1]

    def close(self) -> tuple[list[list], list]:
        """Full sequences from all that is open, and the pieces of the one that stays unfilled."""
        full, last, used = [], [], 0
        for doc, at, ids, total in (piece for _, pieces in self.open for piece in pieces):
            while len(ids):
                size = min(len(ids), self.length - used)
                last.append((doc, at, ids[:size], total))
                at, ids, used = at + size, ids[size:], used + size
                if used == self.length:
                    full.append(last)
                    last, used = [], 0
        self.open = []
        return full, last


def _batch(sequences: list[tuple[int | None, int, list]]) -> pa.RecordBatch:
    rows = []
    for sequence, offset, pieces in sequences:
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
    columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]] + [pa.array([r[-1] for r in rows], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])


def _pack(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Pieces of finished sequences; those that a task leaves over have no sequence, and an offset among its leftovers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch, "text", SMALL_SLICE):
                ids, offsets = end_texts(*encode.encode(piece.column("text")), end_id)
                done = []
                for k, doc in enumerate(piece.column("doc_id").to_pylist()):
                    done.extend(packer.take(doc, ids[offsets[k] : offsets[k + 1]]))
                if done:
                    yield _batch([(number + k, 0, pieces) for k, pieces in enumerate(done)])
                number += len(done)
        full, last = packer.close()
        if full or last:
            yield _batch([(number + k, 0, pieces) for k, pieces in enumerate(full)] + [(None, 0, last)] * bool(last))

    return identified(docs).mapInArrow(run, PIECES)


def tail_cuts(size: int) -> list[int]:
    """Where a last sequence of ``size`` tokens is cut so that each part is a power of two long."""
    cuts, at = [], 0
    while at < size:
        at += 1 << (size - at).bit_length() - 1
        cuts.append(at)
    return cuts


def _merge(leftovers: DataFrame, length: int = LENGTH) -> DataFrame:
    """Leftovers of all tasks in a row, cut into sequences.  Each task left less than one sequence."""
    totals = leftovers.groupBy("task").agg(F.sum("length").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    full = total - total % length
    ends = [full + cut for cut in tail_cuts(total - full)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                at, ids, start = row["before"] + row["offset"], np.frombuffer(row["ids"], "<u4"), row["start"]
                while len(ids):
                    if at < full:
                        number, begin, end = at // length, at - at % length, at - at % length + length
                    else:
                        k = next(k for k, e in enumerate(ends) if e > at)
                        number, begin, end = full // length + k, ([full] + ends)[k], ends[k]
                    size = min(len(ids), end - at)
                    out.append((MERGED + number, at - begin, [(row["doc_id"], start, ids[:size], row["doc_tokens"])]))
                    at, ids, start = at + size, ids[size:], start + size
            if out:
                yield _batch(out)

    return leftovers.join(F.broadcast(places), "task").mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int, path: str | None = None) -> DataFrame:
    """Every document's token ids in pieces: which sequence each piece lies in, and where.

    ``ids`` holds little-endian unsigned 32-bit integers.  The tasks' sequences are
    written to ``path`` (by default a folder of this run), so that a lost executor
    can't change where pieces lie.
    """
    spark = docs.sparkSession
    path = path or work_dir(spark, "llm/packed")
    packed = _pack(docs, tokenizer, end_id)
    packed.withColumn("task", F.when(F.col("sequence_id").isNull(), F.spark_partition_id())).write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(f"{PIECES}, task int").parquet(path)
    return packed.where("task is null").drop("task").union(_merge(packed.where("task is not null")))


def packed_documents(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with a checksum of the ids of each."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
