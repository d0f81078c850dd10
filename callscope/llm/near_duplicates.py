"""Near-duplicate documents through a MinHash LSH forest.

A document's set holds its distinct runs of five words (white space separates
words, A-Z counts as a-z); a shorter document is one run as a whole.  Documents
are linked when the sets' Jaccard similarity is 0.75 or more, and a group is
whatever links connect.

1. Each set becomes a MinHash signature.  Equal sets collapse to the smallest
   doc_id first, so thousands of copies cost one row.
2. The forest keeps ``TREES`` sorted orders of the signatures, each starting at
   another hash.  Neighbours in an order that share at least ``DEPTH`` hashes are
   candidates; where many texts are alike, the sort itself goes deeper, so a
   neighbour shares as long a prefix as the region allows.  This gives a linear
   number of pairs, which connect nearly every group.
3. Prefix regions that still hold several groups are completed: documents
   outside the region's main group are compared with all others there.
4. Signatures only rule pairs out.  A link counts after both whole sets were
   compared.

A pair of similarity 0.75 is missed with a probability of about 1e-5: it shares no prefix in
any order (5e-6), or its signatures agree too little (5e-6).  There are no caps on regions,
candidates or group sizes.

Null texts and texts without words have an empty set and are never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import words
from callscope.llm.batches import identified, keyed_rows, map_texts, passing_folder, read_table, stored, stored_at, with_neighbours
from callscope.llm.components import components, sorted_unique

WIDTH = 5
TREES, DEPTH = 32, 4
#: Hashes of a signature: the trees' own in 16 bits, and six times as many in 8 bits for better estimates.
OWN, MORE = TREES * DEPTH, 6 * TREES * DEPTH
HASHES, SIGNATURE_BYTES = OWN + MORE, 2 * OWN + MORE
#: Share of equal hashes below which a pair isn't compared; one of similarity 0.75 lies 4.4 standard deviations above.
LEAST_ALIKE = 0.687
#: Documents of a region that are compared in one block.
BLOCK = 512

_RANDOM = np.random.default_rng(5)
_FLIP = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_MULTIPLY = _RANDOM.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words of each text, repeats included, and the n + 1 offsets of the texts."""
    data, offsets = words.text_bytes(text)
    starts, ends, of = words.word_spans(data, offsets, words.NOT_SPACE)
    hashes = words.hash_spans(words.lower(data), starts, ends)
    runs, among = words.windows(hashes, of, WIDTH)
    counts = np.diff(of)
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    if not len(short):
        return runs, among
    whole = np.zeros(len(short), np.uint64)
    for k in range(WIDTH - 1):
        there = counts[short] > k
        whole[there] = words.mix(whole[there] + hashes[of[short[there]] + k] + np.uint64(k + 1))
    sizes = np.diff(among)
    sizes[short] = 1
    return np.insert(runs, among[short], whole), np.concatenate([[0], np.cumsum(sizes)])


def signatures(runs: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The MinHash signature of each text as a row of bytes; all texts must have a run."""
    own, more = np.empty((len(among) - 1, OWN), np.uint16), np.empty((len(among) - 1, MORE), np.uint8)
    narrow = (runs >> np.uint64(32)).astype(np.uint32)
    for k in range(HASHES):
        low = np.minimum.reduceat((narrow ^ _FLIP[k]) * _MULTIPLY[k], among[:-1]) * np.uint32(0x9E3779B1)
        if k < OWN:
            own[:, k] = low >> np.uint32(16)
        else:
            more[:, k - OWN] = low >> np.uint32(24)
    return np.concatenate([own.view(np.uint8), more], 1)


def read_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE_BYTES)


def prefixes(signed: np.ndarray) -> np.ndarray:
    """The hashes that each tree's order starts with, as one number for each tree."""
    return np.ascontiguousarray(signed[..., : 2 * OWN]).view(np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, set size, a 128-bit hash of the set and the signature of each document."""

    def make():
        def work(batch: pa.RecordBatch):
            runs, among = shingles(batch.column("text"))
            sizes, keys = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64)
            for i, (a, b) in enumerate(zip(among[:-1].tolist(), among[1:].tolist())):
                own = sorted_unique(runs[a:b])
                sizes[i], keys[0, i], keys[1, i] = len(own), own.sum(), (own * (own >> np.uint64(7) | np.uint64(1))).sum()
            full = np.flatnonzero(sizes)
            signed = [None] * batch.num_rows
            if len(full):
                for i, row in zip(full.tolist(), signatures(runs, np.append(among[:-1][full], among[-1]))):
                    signed[i] = row.tobytes()
            low, high = keys.view(np.int64)
            return batch.column("doc_id"), pa.array(sizes), pa.array(low), pa.array(high), pa.array(signed, pa.binary())

        return work

    return map_texts(identified(docs), "doc_id long, n_shingles long, low long, high long, signature binary", make)


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature's place in every order: the hashes it starts with, and the next ones."""
    for batch in batches:
        ids = batch.column("doc_id")
        quads = prefixes(read_signatures(batch.column("signature")))
        for tree in range(TREES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), tree, np.int32)), pa.array(quads[:, tree].copy()), pa.array(quads[:, (tree + 1) % TREES].copy()), ids],
                names=["tree", "prefix", "next", "doc_id"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order, those that share their prefix with a row beside them, with the id before them.

    The first and last row of a partition always stay: their neighbour may be
    in another partition, where completing the region finds it.
    """
    start = True
    for table, first, last in with_neighbours(batches):
        tree, prefix, doc = (table[c].to_numpy() for c in ("tree", "prefix", "doc_id"))
        same = (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1])
        after_same, before_same = np.insert(same, 0, False), np.append(same, False)
        keep = after_same | before_same
        keep[0] |= start
        keep[-1] |= last == len(doc)
        at = np.flatnonzero(keep[first:last]) + first
        before = pa.array(doc[np.maximum(at - 1, 0)], pa.int64(), mask=~after_same[at])
        yield pa.RecordBatch.from_arrays([pa.array(tree[at]), pa.array(prefix[at]), pa.array(doc[at]), before], names=["tree", "prefix", "doc_id", "before"])
        start = False


def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Share of equal hashes for each pair of signature rows."""
    equal = x == y
    own = equal[..., : 2 * OWN : 2] & equal[..., 1 : 2 * OWN : 2]
    return (own.sum(-1) + equal[..., 2 * OWN :].sum(-1)) / HASHES


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = (read_signatures(batch.column(c)) for c in ("x", "y"))
        keep = pa.array(alike(x, y) >= LEAST_ALIKE)
        yield batch.select(["a", "b"]).filter(keep)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole sets have a similarity of 0.75 or more."""
    rows = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text")), "a")
    rows = rows.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b").select("a", "b", "text", "other")

    def make():
        def work(batch: pa.RecordBatch):
            (x, of_x), (y, of_y) = shingles(batch.column("text")), shingles(batch.column("other"))
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                p, q = sorted_unique(x[of_x[i] : of_x[i + 1]]), sorted_unique(y[of_y[i] : of_y[i + 1]])
                both = np.sort(np.concatenate([p, q]))
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= 75 * (len(both) - common)
            return batch.select(["a", "b"]).filter(pa.array(keep)).columns

        return work

    return map_texts(rows, "a long, b long", make)


def _cross_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of likely duplicates from different groups, out of blocks of documents of one region.

    A pair that shares several regions comes from the first one only.
    """
    for batch in batches:
        for tree, main, outer, inner in zip(batch.column("tree").to_pylist(), batch.column("main").to_pylist(), batch.column("outer"), batch.column("inner")):
            (a, group_a, x), (b, group_b, y) = _block(outer), _block(inner)
            prefix_a, prefix_b = prefixes(x)[:, :tree], prefixes(y)[:, :tree]
            left, right = [], []
            for i in range(len(a)):
                at = np.flatnonzero((group_b != group_a[i]) & ((group_b == main) | (b > a[i])))
                at = at[~(prefix_b[at] == prefix_a[i]).any(1)]
                at = at[alike(y[at], x[i]) >= LEAST_ALIKE]
                left.append(np.full(len(at), a[i]))
                right.append(b[at])
            p, q = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(p, q)), pa.array(np.maximum(p, q))], names=["a", "b"])


def _block(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.values
    return rows.field("doc_id").to_numpy(), rows.field("component").to_numpy(), read_signatures(rows.field("signature"))


def _rest_of_regions(regions: DataFrame, signed: DataFrame, found: DataFrame) -> DataFrame:
    """Candidates that neighbourhood missed: in regions with several groups, all outside the main one against the others."""
    key = ["tree", "prefix"]
    rows = regions.select(*key, "doc_id").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    groups = rows.groupBy(*key, "component").count()
    mixed = groups.groupBy(*key).agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("size"), F.count("*").alias("groups"))
    mixed = mixed.where("groups > 1").drop("groups")
    rows = rows.join(mixed, key).join(signed.select("doc_id", "signature"), "doc_id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK)))
    member = F.collect_list(F.struct("doc_id", "component", "signature"))
    outer = rows.where("component <> main").groupBy(*key, "main", "block").agg(member.alias("outer")).drop("block")
    inner = rows.groupBy(*key, "block").agg(member.alias("inner")).drop("block")
    return outer.join(inner, key).select("tree", "main", "outer", "inner").mapInArrow(_cross_pairs, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of every document."""
    with passing_folder(docs.sparkSession, "near-duplicates") as folder:
        return stored(_groups(docs, folder), "groups")


def _groups(docs: DataFrame, folder: str) -> DataFrame:
    """The same, read from tables in ``folder``."""
    prints = stored_at(fingerprints(docs), f"{folder}/fingerprints")
    full = prints.where("n_shingles > 0")
    first = full.groupBy("low", "high").agg(F.min("doc_id").alias("first_id"))
    members = prints.select("doc_id", "n_shingles", "low", "high").join(first, ["low", "high"], "left")
    signed = stored_at(full.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature").dropDuplicates(["doc_id"]), f"{folder}/signatures")

    order = ["tree", "prefix", "next", "doc_id"]
    rows = signed.mapInArrow(_prefix_rows, "tree int, prefix long, next long, doc_id long")
    regions = stored_at(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "tree int, prefix long, doc_id long, before long"), f"{folder}/regions")
    texts = stored_at(identified(docs).join(regions.select("doc_id").distinct(), "doc_id", "left_semi"), f"{folder}/texts")

    pairs = regions.where("before is not null").select(F.least("doc_id", "before").alias("a"), F.greatest("doc_id", "before").alias("b")).distinct()
    pairs = pairs.join(signed.select(F.col("doc_id").alias("a"), F.col("signature").alias("x")), "a").join(signed.select(F.col("doc_id").alias("b"), F.col("signature").alias("y")), "b")
    pairs = stored_at(pairs.mapInArrow(_likely, "a long, b long"), f"{folder}/pairs")
    links = stored_at(_linked(pairs, texts), f"{folder}/links")
    found = components(links)

    rest = stored_at(_rest_of_regions(regions, signed, found).join(pairs, ["a", "b"], "left_anti"), f"{folder}/rest")
    found = components(found.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).union(_linked(rest, texts)))

    members = members.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    found = found.select(F.col("doc_id").alias("first_id"), "component")
    return members.join(found, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def one_row_each(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row`` of each document, once.

    Of rows that share a doc_id the one with the longest text stays.  Rows without
    a doc_id are told apart by their texts and get a large number as their id.
    """
    rows = keyed_rows(docs)
    version = F.struct(F.coalesce(F.octet_length("text"), F.lit(-1)).alias("size"), F.xxhash64("text").alias("hash"))
    several = stored(rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(version).alias("best")).where("n > 1").drop("n"), "repeated-rows")
    if several.isEmpty():
        return rows
    chosen = rows.join(several, "doc_id").where(version == F.col("best")).drop("best").dropDuplicates(["doc_id"])
    return rows.join(several, "doc_id", "left_anti").union(chosen)


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of their group; each is one row.

    A document without a doc_id stays if no document with one is in its group.
    """
    rows = one_row_each(docs)
    first = near_duplicate_groups(rows).where("doc_id = component_id").select("doc_id")
    return rows.join(first, "doc_id", "left_semi").select("row.*")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one that stays."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
