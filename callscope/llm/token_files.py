"""Token files: the ids of all documents in a row, with compressed document boundaries.

A set of files is a Parquet folder of blocks.  Blocks in (part, block) order hold
the documents in ascending doc_id order.  A block has

* ``ids``: the token ids of its documents one after the other, little-endian, in
  ``width`` bytes each (2 where the vocabulary allows it, else 4);
* ``low`` and ``high``: the end of each document within ``ids`` in Elias-Fano code,
  which takes about 2 + log2(tokens / documents) bits for a document;
* ``doc_ids``, ``low_bits``, ``n_tokens`` and ``before`` (ids of the same part
  before this block), so that readers can go to any document directly.

Null and empty texts are documents of only the end id.  Rows without a doc_id
come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.batches import SMALL_SLICE, identified, read_table, slices
from callscope.llm.tokens import encoder, end_texts
from callscope.session import work_dir

BLOCKS = "part int, block int, before long, n_tokens long, width int, doc_ids array<long>, low_bits int, low binary, high binary, ids binary"


#: Bytes of high bits between two counts of the select structure.
STEP = 64


class Boundaries:
    """A non-decreasing list of numbers in Elias-Fano code.

    The low bits of each number are stored as they are; the rest is a row of
    bits where number i sets bit ``(number >> low_bits) + i``.  To find bit i, one 32-bit count of
    set bits is kept for every ``STEP`` bytes; only the bytes from there on are looked at.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        per_step = np.add.reduceat(np.bitwise_count(self.high), np.arange(0, len(self.high), STEP), dtype=np.uint32) if count else []
        self.counts = np.cumsum(per_step, dtype=np.uint32)

    @classmethod
    def of(cls, numbers: np.ndarray) -> Boundaries:
        count = len(numbers)
        limit = int(numbers[-1]) + 1 if count else 1
        low_bits = max(0, (limit // max(count, 1)).bit_length() - 1)
        shifts = np.arange(low_bits)
        low = np.packbits((numbers[:, None] >> shifts & 1).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros((limit >> low_bits) + count + 1, np.uint8)
        high[(numbers >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def _low_part(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8 : (b + 7) // 8], bitorder="little")[a % 8 :][: b - a]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` to ``last``, without the latter."""
        if first >= last:
            return np.zeros(0, np.int64)
        step, end = (int(np.searchsorted(self.counts, i, "right")) for i in (first, last - 1))
        before = int(self.counts[step - 1]) if step else 0
        bits = np.flatnonzero(np.unpackbits(self.high[step * STEP : (end + 1) * STEP], bitorder="little"))
        high = 8 * STEP * step + bits[first - before : last - before] - np.arange(first, last)
        return (high << self.low_bits) + self._low_part(first, last)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text with the tokenizer file and write the blocks to ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        encode = encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for batch in batches:
            for piece in slices(batch, "text", SMALL_SLICE):
                ids, offsets = end_texts(*encode.encode(piece.column("text")), end_id)
                ends = Boundaries.of(offsets[1:])
                row = [part, block, before, len(ids), width, piece.column("doc_id").to_pylist(), ends.low_bits, ends.low.tobytes(), ends.high.tobytes(), ids.astype(f"<u{width}").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _TYPES)], names=_NAMES)
                block, before = block + 1, before + len(ids)

    ordered = identified(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)


_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
_NAMES = [c.split()[0] for c in BLOCKS.split(", ")]


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in all blocks before each.

    Only one row for each written part goes through the running total.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("offset") + F.col("before"))


def documents_of(block: dict, first: int = 0, last: int | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, number of ids before it in all files, and the ids of the documents ``first`` to ``last`` of a block."""
    last = len(block["doc_ids"]) if last is None else last
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    ends = Boundaries(len(block["doc_ids"]), block["low_bits"], block["low"], block["high"])
    cuts = [*(ends.select(first - 1, first) if first else [0]), *ends.select(first, last)]
    for doc, a, b in zip(block["doc_ids"][first:last], cuts[:-1], cuts[1:]):
        yield doc, int(block["start"] + a), ids[a:b]


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, of each row with this doc_id; no other document is decoded."""
    blocks = read_blocks(spark, path).where(F.array_contains("doc_ids", doc_id))
    found = []
    for block in map(Row.asDict, blocks.orderBy("part", "block").toLocalIterator()):
        found += [ids for k, doc in enumerate(block["doc_ids"]) if doc == doc_id for _, _, ids in documents_of(block, k, k + 1)]
    return found


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc, start, ids = zip(*documents_of(batch.slice(k, 1).to_pylist()[0]))
                columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return read_blocks(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each one lies and a checksum of its ids."""
    path = work_dir(spark, "llm/token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
