"""Benchmark decontamination: find passages of test items in training texts.

Words are runs of ASCII letters and digits (in lower case) and non-ASCII
characters.  Every run of ``width`` words of a test item is a window; an item
with fewer words is one window as a whole.  The windows form a hash set that
each task holds; training texts are scanned window by window against it, and a
hit counts only after its words were compared.

Test sets are small and of fixed size, but the size is checked.  Beyond
``SENT_WINDOWS`` windows tasks get only a bit table of fixed size.  The windows that
it lets through are compared with the test windows in a join, so no task holds a set that grows.

Null and empty texts have no words, so they are never contaminated; a test item
without words has no window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import words
from callscope.llm.batches import identified, keyed_rows, lists, map_texts, read_table, stored

#: Windows that every task may hold, about 500 bytes each.
SENT_WINDOWS = 200_000
#: The bit table for larger sets has this many numbers of 64 bits, picked by the leading bits of a hash.
TABLE_BITS = 20
#: Parts of each test window in the join, as one passage may stand in a third of all texts.
SPREAD = 16

MARKS = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def test_windows(items: DataFrame, width: int) -> DataFrame:
    """The distinct windows of all items: number of words, hash, the words and their item."""

    def make():
        def work(batch: pa.RecordBatch):
            ids = batch.column("doc_id").to_pylist()
            data, offsets = words.text_bytes(batch.column("text"))
            data = words.lower(data)
            starts, ends, of = words.word_spans(data, offsets, words.ALPHANUMERIC)
            hashes = words.hash_spans(data, starts, ends)
            raw, out = data.tobytes(), []
            for i, item in enumerate(ids):
                n = int(of[i + 1] - of[i])
                size = min(n, width)
                if not n:
                    continue
                own = hashes[of[i] : of[i + 1]]
                rolled, _ = words.windows(own, np.array([0, n]), size)
                for k, h in enumerate(rolled.view(np.int64).tolist()):
                    at = range(of[i] + k, of[i] + k + size)
                    out.append((size, h, b" ".join(raw[starts[j] : ends[j]] for j in at).decode("utf-8", "replace"), item))
            if not out:
                return None
            size, h, said, item = zip(*out)
            return pa.array(size, pa.int32()), pa.array(h, pa.int64()), pa.array(said), pa.array(item, pa.string())

        return work

    return map_texts(items, "size int, hash long, words string, item string", make).distinct()


class WindowSet:
    """Test windows, found by hash and confirmed by their words."""

    def __init__(self, rows: list):
        self.items = defaultdict(set)
        by_size = defaultdict(set)
        for size, h, said, item in rows:
            self.items[said].add(item)
            by_size[size].add(h)
        self.hashes = {k: np.sort(np.array(sorted(v), np.int64).view(np.uint64)) for k, v in by_size.items()}
        self.seen = {k: self._bits(v) for k, v in self.hashes.items()}

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        """A table by leading bits, which rules out nearly all windows at the cost of one look-up."""
        table = np.zeros(1 << 22, bool)
        table[hashes >> np.uint64(42)] = True
        return table

    def hits(self, size: int, rolled: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.seen[size][rolled >> np.uint64(42)])
        known = self.hashes[size]
        place = np.minimum(np.searchsorted(known, rolled[at]), len(known) - 1)
        return at[known[place] == rolled[at]]


def mark_leaks(docs: DataFrame, items: DataFrame, width: int = 10, keep_text: bool = False) -> DataFrame:
    """For each document: number of words, of words inside test windows, the test items, and the hit byte spans.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Spans are
    half-open ranges of UTF-8 bytes from the first to the last word of a run of
    hit words.  One row comes back for each input row.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("doc_id"), F.col("text").cast("string").alias("text"))
    windows = test_windows(items, width).cache()
    small = windows.count() <= SENT_WINDOWS
    known = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in windows.toLocalIterator()]) if small else stored(windows, "test-windows")
    windows.unpersist()
    if not small:
        return _mark_by_join(identified(docs), known, keep_text)

    def make():
        held = WindowSet(known.value)

        def work(batch: pa.RecordBatch):
            text = Words(batch.column("text"))
            hit = np.zeros(len(text.starts) + 1, np.int64)
            found = [set() for _ in range(batch.num_rows)]
            for size in held.hashes:
                for doc, word, said in text.windows(size, held.hits):
                    if said in held.items:
                        found[doc] |= held.items[said]
                        hit[word] += 1
                        hit[word + size] -= 1
            return [batch.column("doc_id"), *([batch.column("text")] if keep_text else []), *_marks(text, hit, found)]

        return work

    return map_texts(identified(docs), _marked_schema(keep_text), make)


def _marked_schema(keep_text: bool) -> str:
    return f"doc_id long, {'text string, ' if keep_text else ''}{MARKS}"


class Words:
    """The words of a slice of texts, and their windows."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = words.text_bytes(texts)
        self.data = words.lower(data)
        self.starts, self.ends, self.of = words.word_spans(self.data, self.offsets, words.ALPHANUMERIC)
        self.hashes = words.hash_spans(self.data, self.starts, self.ends)

    def windows(self, size: int, hits: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int, str]]:
        """Text, first word and the words of each window of ``size`` words whose hash ``hits`` picks."""
        rolled, among = words.windows(self.hashes, self.of, size)
        at = hits(size, rolled)
        if not len(at):
            return
        raw = self.data.tobytes()
        text = np.searchsorted(among, at, "right") - 1
        first = self.of[text] + at - among[text]
        for doc, word in zip(text.tolist(), first.tolist()):
            spans = zip(self.starts[word : word + size].tolist(), self.ends[word : word + size].tolist())
            yield doc, word, b" ".join([raw[s:e] for s, e in spans]).decode("utf-8", "replace")


def _bit_table(windows: DataFrame) -> np.ndarray:
    """A bit for each value of the leading bits of a hash, set if a test window has it."""
    number = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bit = F.shiftrightunsigned("hash", 58 - TABLE_BITS).bitwiseAND(F.lit(63)).cast("int")
    set_bits = windows.groupBy(number.alias("number")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toPandas()
    table = np.zeros(1 << TABLE_BITS, np.int64)
    table[set_bits["number"].to_numpy()] = set_bits["bits"].to_numpy()
    return table.view(np.uint64)


def _mark_by_join(docs: DataFrame, windows: DataFrame, keep_text: bool) -> DataFrame:
    """:func:`mark_leaks` for any number of test windows.  Hits depend on the text alone, so equal rows share them."""
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(windows))
    key = ["id", "digest"]
    docs = docs.select("*", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("digest"))

    def make_candidates():
        def hits(_: int, rolled: np.ndarray) -> np.ndarray:
            bits = table.value[rolled >> np.uint64(64 - TABLE_BITS)] >> (rolled >> np.uint64(58 - TABLE_BITS) & np.uint64(63))
            return np.flatnonzero(bits & np.uint64(1))

        def work(batch: pa.RecordBatch):
            text = Words(batch.column("text"))
            rows = [(doc, word - int(text.of[doc]), size, said) for size in sizes for doc, word, said in text.windows(size, hits)]
            if not rows:
                return None
            doc, word, size, said = zip(*rows)
            return *(batch.column(k).take(pa.array(doc)) for k in key), pa.array(word, pa.int64()), pa.array(size, pa.int32()), pa.array(said)

        return work

    def make_marks():
        def work(batch: pa.RecordBatch):
            text = Words(batch.column("text"))
            hit = np.zeros(len(text.starts) + 1, np.int64)
            for doc, hits in enumerate(batch.column("hits")):
                if hits.is_valid:
                    word, size = (hits.values.field(c).to_numpy() for c in ("word", "size"))
                    np.add.at(hit, text.of[doc] + word, 1)
                    np.add.at(hit, text.of[doc] + word + size, -1)
            found = [items or () for items in batch.column("items").to_pylist()]
            return [batch.column("doc_id"), *([batch.column("text")] if keep_text else []), *_marks(text, hit, found)]

        return work

    part = F.pmod(F.xxhash64(*key), F.lit(SPREAD)).cast("int")
    candidates = map_texts(docs, "id long, digest long, word long, size int, words string", make_candidates).withColumn("part", part)
    tests = windows.select("size", "words", "item", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    found = candidates.join(tests, ["part", "size", "words"]).groupBy(*key)
    found = found.agg(F.collect_set(F.struct("word", "size")).alias("hits"), F.collect_set("item").alias("items"))
    return map_texts(docs.join(found, key, "left"), _marked_schema(keep_text), make_marks)


def _marks(text: Words, hit: np.ndarray, found: list) -> list[pa.Array]:
    """The columns of ``MARKS`` from ``hit`` (steps up and down by word) and ``found`` (items by text)."""
    starts, ends, of, offsets = text.starts, text.ends, text.of, text.offsets
    inside = np.cumsum(hit[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(inside)])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = of[1:-1][(of[1:-1] > 0) & (of[1:-1] < len(inside))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    begin, finish = np.flatnonzero(first), np.flatnonzero(last)
    base = offsets[np.searchsorted(of, begin, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(starts[begin] - base), pa.array(ends[finish] - base)], ["start", "end"])
    return [
        pa.array(np.diff(of)),
        pa.array(total[of[1:]] - total[of[:-1]]),
        pa.array([sorted(x) for x in found], pa.list_(pa.string())),
        lists(spans, np.searchsorted(begin, of)),
    ]


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no window of any test item.

    Rows that share a doc_id are one document and go together; rows without one are told apart by their texts.
    """
    rows = keyed_rows(docs)
    leaks = mark_leaks(rows, items, width).where("n_hit > 0").select("doc_id").distinct()
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def remove_leaks(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id and text of each document without its hit spans; the rest of the text stays."""
    marked = mark_leaks(docs, items, width, keep_text=True)
    raw = F.encode("text", "UTF-8")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length("text").cast("long")))
    kept = F.transform(F.arrays_zip(begins.alias("b"), ends.alias("e")), lambda x: F.decode(F.substring(raw, (x.b + 1).cast("int"), (x.e - x.b).cast("int")), "UTF-8"))
    return marked.select("doc_id", F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"))


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item, and which items they hold."""
    marks = mark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return marks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
