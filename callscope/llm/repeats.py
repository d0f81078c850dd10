"""Remove long passages that occur more than once in a corpus, byte for byte.

A byte goes when it lies in a string of ``length`` bytes (``LENGTH`` unless the
caller says otherwise) that starts anywhere else too, in the same text or another.
Matches never cross texts.

The texts are parsed free of prefixes and positions: a rolling hash over 16 bytes
triggers where it is smallest among ``REACH`` starts in a row, so equal strings
trigger at the same place wherever they occur.  The starts that share a trigger
form a phrase.  Then, instead of ordering all suffixes of the corpus,

1. phrases are put in the order of (what follows the trigger, the whole phrase
   with its context).  Neighbours that agree in both repeat as a whole; phrases
   that agree with no neighbour in the first are unique; both are settled.
2. The few phrases between, at the edges of repeated passages, are cut into pieces of
   ``PIECE`` starts, which are put in order and settled in the same way.
3. Pieces at the very edges are put in order start by start.

Strings are compared by 128-bit hashes.  All steps read the same shuffled texts, so
the texts lie on disk once, however often they are needed.
Texts that repeat many times send one row for each slice of a task, so a
passage in a third of all texts doesn't fill one partition.

Null texts are empty; an empty text stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.llm import words
from callscope.llm.batches import document_key, identified, kept, map_texts, read_table, stored, with_neighbours

LENGTH = 400
#: Starts among which one trigger lies, 128 at most; phrases have half as many on average.
REACH = 128
#: Starts in each piece of a phrase that repeats in part.
PIECE = 8
_GRAM = 16
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: ``place`` packs the first start (from bit 15), how far behind it the last start (from bit 8) and the trigger
#: (from bit 1) lie, and whether the row is known to repeat.
ROWS = "a long, b long, doc_id long, place long"


class Hashes:
    """Hashes of any spans of some bytes."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _table(_BASE, len(data)), out=self.prefix[1:])
        self.back = _table(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words.mix((self.prefix[ends] - self.prefix[starts]) * self.back[starts])


def _table(base: int, n: int) -> np.ndarray:
    tables = kept("powers", dict)
    if base not in tables or len(tables[base]) < n:
        tables[base] = words.powers(base, max(n, 5 << 20))
    return tables[base][:n]


def phrases(data: np.ndarray, offsets: np.ndarray, hashes: Hashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and trigger of each phrase; only starts with ``length`` bytes left in their text count."""
    n = len(data) - _GRAM + 1
    if n < REACH:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n)
    low = (hashes.of(at, at + _GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    step = 1
    while step < REACH:
        low[:-step] = np.minimum(low[:-step], low[step:])
        step *= 2
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = words.run_positions(offsets[:-1], sizes)
    trigger = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if not len(starts):
        return starts, starts, starts
    new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last], trigger[first]


def _places(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and trigger from ``place``."""
    first = packed >> 15
    return first, first + (packed >> 8 & 127), first + (packed >> 1 & 127)


def _rows(hashes: Hashes, length: int, size: int, docs, begin, first, last, trigger) -> list[pa.Array]:
    """Rows to compare, for runs of starts among the ``size`` up to their trigger, in texts that begin at ``begin``.

    ``a`` stands for the bytes that all strings from these ``size`` starts share, ``b`` for all bytes of the run's own.
    Of equal rows in this slice the first goes to the others of the corpus, the rest are known to repeat.
    """
    a = hashes.of(begin + trigger, begin + trigger - size + 1 + length)
    b = hashes.of(begin + first, begin + last + length) + np.uint64(_BASE) * hashes.of(begin + first, begin + first + length // 2)
    b ^= words.mix(((trigger - first) * 1024 + last - first).astype(np.uint64))
    order = np.lexsort((b, a))
    again = np.zeros(len(a), bool)
    again[order[1:]] = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
    ahead = np.zeros(len(a), bool)
    ahead[order[:-1]] = again[order[1:]]
    # Known rows take a key of their own, so they spread over all partitions.
    a = np.where(again, words.mix(docs.astype(np.uint64) * np.uint64(_BASE) + first.astype(np.uint64)), a)
    place = first << 15 | last - first << 8 | trigger - first << 1 | again | ahead
    return [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(docs), pa.array(place)]


def _phrase_rows(length: int):
    def work(batch: pa.RecordBatch):
        data, offsets = words.text_bytes(batch.column("text"))
        hashes = Hashes(data)
        found = phrases(data, offsets, hashes, length)
        text = np.searchsorted(offsets, found[0], "right") - 1
        begin = offsets[text]
        return _rows(hashes, length, REACH, batch.column("doc_id").to_numpy()[text], begin, *(at - begin for at in found))

    return work


def _piece_rows(length: int, size: int):
    """A row for each piece of ``size`` starts, counted back from the trigger, of the places listed for each text."""

    def work(batch: pa.RecordBatch):
        data, offsets = words.text_bytes(batch.column("text"))
        listed = batch.column("places")
        first, last, trigger = _places(listed.flatten().to_numpy())
        text = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
        fits = last + length <= np.diff(offsets)[text]
        first, last, trigger, text = first[fits], last[fits], trigger[fits], text[fits]
        nearest = (trigger - last) // size
        pieces = (trigger - first) // size - nearest + 1
        first, last, trigger, text = (np.repeat(x, pieces) for x in (first, last, trigger, text))
        trigger = trigger - words.run_positions(nearest, pieces) * size
        first, last = np.maximum(first, trigger - size + 1), np.minimum(last, trigger)
        return _rows(Hashes(data), length, size, batch.column("doc_id").to_numpy()[text], offsets[text], first, last, trigger)

    return work


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order: those that repeat as a whole, and those that share only ``a`` with a neighbour (open)."""
    for table, low, high in with_neighbours(batches):
        a, b, place = (table[c].to_numpy() for c in ("a", "b", "place"))
        same_a = a[1:] == a[:-1]
        same = same_a & (b[1:] == b[:-1])
        differ = same_a & ~same
        repeated = np.insert(same, 0, False) | np.append(same, False) | (place & 1 > 0)
        part = np.insert(differ, 0, False) | np.append(differ, False)
        at = np.flatnonzero((repeated | part)[low:high]) + low
        columns = [table["doc_id"].to_numpy()[at], place[at], repeated[at], part[at]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "place", "repeated", "open"])


def _compared(rows: DataFrame) -> DataFrame:
    ordered = rows.repartition("a").sortWithinPartitions("a", "b")
    return ordered.mapInArrow(_compare, "doc_id long, place long, repeated boolean, open boolean")


def _listed(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _cut(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """What stays of a text, the bytes that go and the number of runs they form."""
    fits = last + length <= len(data)
    first, last = first[fits], last[fits]
    if not len(first):
        return data.tobytes(), 0, 0
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate(last[order] + length)
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    begin, end = begin[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
    gone = np.zeros(len(data) + 1, np.int8)
    gone[begin] += 1
    gone[end] -= 1
    stays = np.cumsum(gone[:-1], dtype=np.int8) == 0
    return data[stays].tobytes(), int((end - begin).sum()), len(begin)


def _rest(length: int):
    def work(batch: pa.RecordBatch):
        text = batch.column("text")
        data, offsets = words.text_bytes(text)
        texts, gone, runs = [], np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        raw = data.tobytes()
        for i, places in enumerate(batch.column("places")):
            a, b = int(offsets[i]), int(offsets[i + 1])
            if not places.is_valid or not len(places.values):
                texts.append(raw[a:b] if text[i].is_valid else None)
                continue
            first, last, _ = _places(places.values.to_numpy())
            rest, gone[i], runs[i] = _cut(data[a:b], first, last, length)
            texts.append(rest)
        return batch.column("row"), pa.array(texts, pa.binary()), pa.array(np.diff(offsets)), pa.array(gone), pa.array(runs)

    return work


def _cut_texts(docs: DataFrame, columns: list[str], length: int) -> DataFrame:
    """``row`` with the given columns of each document, what stays of its text (null if it has none), and sizes."""
    if length < REACH + _GRAM:
        raise ValueError(f"passages must have {REACH + _GRAM} bytes or more")
    texts = docs.select(document_key().alias("doc_id"), F.col("text").cast("string").alias("text"), F.struct(*columns).alias("row"))
    found = [stored(_compared(map_texts(identified(texts), ROWS, partial(_phrase_rows, length))), "phrases")]
    # Each join takes ``texts`` with all its columns: only equal shuffles are done once for all.
    for size in (PIECE, 1):
        edges = texts.join(_listed(found[-1].where("open")), "doc_id")
        found.append(_compared(map_texts(edges, ROWS, partial(_piece_rows, length, size))))
    repeated = reduce(DataFrame.union, (rows.where("repeated").select("doc_id", "place") for rows in found))
    rows = texts.join(_listed(repeated), "doc_id", "left").drop("doc_id")
    sizes = "kept binary, n_bytes long, n_removed long, n_spans long"
    return map_texts(rows, StructType([rows.schema["row"], *StructType.fromDDL(sizes)]), partial(_rest, length))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, the bytes that stay, the length before, the bytes removed and the number of removed runs.

    Texts are told apart by doc_id, which should be unique: rows that share one
    share their removed places too, as far as these lie in both.  Rows without a
    doc_id are told apart by their texts.  A cut may split
    a character, so what stays is binary; ``as_text`` drops such halves.
    """
    kept = F.coalesce("kept", F.lit(b"")).alias("kept")
    return _cut_texts(docs, ["doc_id"], length).select(F.col("row.doc_id").cast("long").alias("doc_id"), kept, "n_bytes", "n_removed", "n_spans")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, with all their columns, whose ``text`` has lost its repeated passages of ``length`` bytes or more; null texts stay null."""
    rest = F.when(F.col("n_removed") > 0, as_text("kept")).otherwise(F.col("kept").cast("string"))
    others = [c for c in docs.columns if c != "text"]
    cut = _cut_texts(docs, others, length)
    return cut.select(*(rest.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def as_text(column: str) -> F.Column:
    """UTF-8 bytes as text, without characters that a cut left incomplete (and without U+FFFD, which marks such)."""
    return F.regexp_replace(F.make_valid_utf8(F.col(column).cast("string")), "\uFFFD", "")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in passages of 400 bytes, with a digest of what stays."""
    rest = without_repeats(read_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
