"""Toxicity of documents, also where insults are disguised.

Disguised words are read as words sent through a noisy channel: letters replaced by
look-alikes (``1d10t``), repeated, or split by spaces and marks.  Each suspicious
word is a lattice of the letters that its characters can stand for; the most
probable path under a character language model of the whole corpus restores it.
Spaces and marks between letters may also end a word, so a spaced-out or joined
sentence comes back as its words, however long it is.
Undisguised words have only one path and are taken as they are.

Words and their beginnings are then weighed by how much more often they occur in
toxic than in other labelled documents, as far as the counts prove it (a lower
confidence bound), so new words with a known stem count too.  A logistic
regression turns the strongest words of a document into its score.

Null and empty texts have no words and get the score of a text without insults.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import words
from callscope.llm.batches import SMALL_SLICE, free_kept, identified, kept, keyed_rows, map_texts, read_table, slices
from callscope.llm.labelled import fit_logistic, held_out, sample, sigmoid

#: Labelled documents that the fit reads.
SAMPLE = 40_000
#: Word weights are kept by hash, in this many cells.
CELL_BITS = 20
#: Lengths in bytes of the word beginnings that are weighed beside whole words.
STEMS = (4, 5, 6)
#: Weight from which a word counts as evidence.
STRONG = 1.0

LETTERS = 28  # end of word, a to z, any other letter
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:] = 27

#: Letters that a character is used for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Characters put between letters.
BETWEEN = "._-*~"
REPLACED, DROPPED, GUESSED = 1.0, 0.5, 2.5


def corpus_letters(docs: DataFrame) -> np.ndarray:
    """How often each run of four letters occurs in all texts; runs may cross the end of a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        counts = np.zeros(LETTERS**4, np.int64)
        for batch in batches:
            for piece in slices(batch, "text", SMALL_SLICE):
                data, _ = words.text_bytes(piece.column("text"))
                letters = _SYMBOL[words.lower(data)]
                letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])] if len(letters) else letters
                runs = ((letters[:-3] * LETTERS + letters[1:-2]) * LETTERS + letters[2:-1]) * LETTERS + letters[3:]
                counts += np.bincount(runs, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["run", "n"])

    total = np.zeros(LETTERS**4)
    rows = identified(docs).mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    for row in rows.toLocalIterator():  # at most LETTERS ** 4 rows
        total[row.run] = row.n
    return total


class Channel:
    """Restores disguised words by the most probable letters."""

    def __init__(self, counts: np.ndarray):
        four = counts.reshape((LETTERS,) * 4)
        chance = np.full((1, 1, 1, LETTERS), 1 / LETTERS)
        for level in (four.sum((0, 1, 2), keepdims=True), four.sum((0, 1), keepdims=True), four.sum(0, keepdims=True), four):
            chance = (level + 5 * chance) / (level.sum(-1, keepdims=True) + 5)
        self.cost = memoryview(-np.log(chance).reshape(-1))
        self._restore_short = lru_cache(1 << 16)(self._restore)

    def restore(self, written: str) -> str:
        """The most probable words, divided by spaces; only short texts are remembered."""
        return self._restore_short(written) if len(written) <= 64 else self._restore(written)

    def _restore(self, written: str) -> str:
        """Viterbi search over the lattice; a state is the last three letters, and 0 ends a word."""
        paths: dict[tuple, tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
        last = ""
        for char in written:
            after: dict[tuple, tuple[float, tuple | None]] = {}
            steps = _steps(char, char == last)
            for (a, b, c), (cost, said) in paths.items():
                for d, noise in steps:
                    if d is None or c == d == 0:
                        state, price, now = (a, b, c), cost + noise, said
                    else:
                        state, price, now = (b, c, d), cost + noise + self.cost[((a * LETTERS + b) * LETTERS + c) * LETTERS + d], (said, d)
                    if state not in after or price < after[state][0]:
                        after[state] = (price, now)
            paths, last = after, last if char == " " else char
        ends = [(cost + (self.cost[((a * LETTERS + b) * LETTERS + c) * LETTERS] if c else 0), said) for (a, b, c), (cost, said) in paths.items()]
        said, letters = min(ends, key=lambda end: end[0])[1], []
        while said:
            said, d = said
            letters.append(chr(96 + d) if d else " ")
        return "".join(reversed(letters)).strip()


@lru_cache(1 << 12)
def _steps(char: str, again: bool) -> list[tuple[int | None, float]]:
    """What a character can stand for, at which cost: a letter, the end of a word (0) or nothing (None)."""
    if char == " ":
        return [(None, 0.0), (0, 0.0)]
    if char.isascii() and char.isalpha():
        steps = [(ord(char) - 96, 0.0)]
    else:
        steps = [(ord(x) - 96, GUESSED if char == "*" else REPLACED) for x in LOOKS_LIKE.get(char, "")]
    divides = char in BETWEEN or not (steps or char.isalnum())
    if divides or again or not steps:
        steps.append((None, DROPPED))
    if divides:
        steps.append((0, DROPPED))
    return steps


def channel_for(letters: np.ndarray) -> Channel:
    """This process's channel for these counts, with the words that it has restored."""
    return kept(("letters", blake2b(letters.tobytes()).digest()), lambda: Channel(letters))


_LETTER = words.byte_class("abcdefghijklmnopqrstuvwxyz", False)
_PUNCTUATION = words.byte_class(".,;:?!\"'()", False)
_STANDS_FOR = words.byte_class("".join(LOOKS_LIKE) + BETWEEN, False)


_DIVIDES = re.compile(r"(?:[^\w*@$!|+]|_)+")


def _pieces(written: str) -> list[str]:
    """The disguised pieces of a word that marks divide."""
    pieces = _DIVIDES.split(written)
    return [p for p in pieces if len(p) > 2 and not p.isalpha()] if len(pieces) > 1 else []


def _parts(run: str, gaps: np.ndarray) -> list[str]:
    """A run of single characters, the same without a one-letter word at either end, and what wider gaps divide."""
    parts = [run, run[1:], run[:-1]]
    wide = (np.flatnonzero(gaps > gaps.min()) + 1).tolist()
    if wide:
        parts += [run[a:b] for a, b in zip([0, *wide], [*wide, len(run)]) if b - a > 2]
    return parts


def restored_words(data: np.ndarray, offsets: np.ndarray, channel: Channel) -> tuple[list[bytes], np.ndarray]:
    """Restored forms of all disguised words of lower-case texts, and the text each belongs to."""
    starts, ends, among = words.word_spans(data, offsets, words.NOT_SPACE)
    if not len(starts):
        return [], np.zeros(0, np.int64)
    letter, other = _LETTER[data], _STANDS_FOR[data]
    odd = np.zeros(len(data), bool)
    odd[1:-1] = other[1:-1] & (letter[:-2] | other[:-2]) & (letter[2:] | other[2:])
    odd[:-1] |= other[:-1] & letter[1:]
    odd[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    some, letters = (np.concatenate([[0], np.cumsum(x)]) for x in (odd, letter))
    disguised = np.flatnonzero((some[ends] > some[starts]) & (letters[ends] > letters[starts]))
    raw = data.tobytes()
    found = [(k, raw[starts[k] : ends[k]].decode("utf-8", "replace").lstrip(".,;:?\"'()").rstrip(".,;:?!\"'()")) for k in disguised.tolist()]

    # Marks may join whole words; a disguised one among them also counts by itself.
    found += [(k, piece) for k, written in found for piece in _pieces(written)]

    # Four or more single characters in a row, punctuation aside, may be words.
    inner = np.flatnonzero(~_PUNCTUATION[data])
    before, after = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
    at = starts.copy()
    one = after - before == 1
    at[one] = inner[before[one]]
    single = (one | (ends - starts == 1)) & (letter | other)[at]
    new = np.zeros(len(starts) + 1, bool)
    new[among] = True
    joined = single[1:] & single[:-1] & ~new[1:-1]
    first, last = np.flatnonzero(single & ~np.insert(joined, 0, False)), np.flatnonzero(single & ~np.append(joined, False)) + 1
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= 4:
            found += [(a, " ".join(part)) for part in _parts(data[at[a:b]].tobytes().decode(), starts[a + 1 : b] - ends[a : b - 1])]
    restored = [(k, word.encode()) for k, written in found for word in channel.restore(written).split()]
    text = np.searchsorted(among, np.array([k for k, _ in restored], np.int64), "right") - 1
    return [word for _, word in restored], text


def cells(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word the cells of the word and of its beginnings; too short a word repeats its own."""
    whole = words.hash_spans(data, starts, ends)
    rows = [whole]
    for size in STEMS:
        stem = words.mix(words.hash_spans(data, starts, np.minimum(starts + size, ends)) + np.uint64(size))
        rows.append(np.where(ends - starts > size, stem, whole))
    return (np.stack(rows) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def word_cells(text: pa.Array, channel: Channel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all words, restored ones included, the text of each word, and the words of each text."""
    data, offsets = words.text_bytes(text)
    data = words.lower(data)
    starts, ends, among = words.word_spans(data, offsets, words.ALPHANUMERIC)
    found = cells(data, starts, ends)
    of = np.repeat(np.arange(len(text)), np.diff(among))
    restored, where = restored_words(data, offsets, channel)
    if restored:
        sizes = np.cumsum([0, *map(len, restored)])
        full = np.flatnonzero(np.diff(sizes))
        more = cells(np.frombuffer(b"".join(restored), np.uint8), sizes[:-1][full], sizes[1:][full])
        found, of = np.concatenate([found, more], 1), np.concatenate([of, where[full]])
    return found, of, np.diff(among)


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log ratio of the rates in toxic and clean documents that the counts support with 95% confidence, at least 0."""
    a, b = np.maximum(toxic, 0) + 0.5, np.maximum(clean, 0) + 0.5
    ratio = np.log(a / (n_toxic + 1)) - np.log(b / (n_clean + 1)) - 1.64 * np.sqrt(1 / a + 1 / b)
    return np.maximum(ratio, 0).astype(np.float32)


def summarise(found: np.ndarray, of: np.ndarray, sizes: np.ndarray, tables: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Strongest word, total and number of distinct strong words, and length of each text; ``table`` says which weights a text takes."""
    n = len(sizes)
    weight = tables[table[of], found].max(0) if len(of) else np.zeros(0)
    strong = np.flatnonzero(weight >= STRONG)
    _, first = np.unique(of[strong] << CELL_BITS | found[0, strong], return_index=True)
    strong = strong[first]
    top = np.zeros(n)
    np.maximum.at(top, of[strong], weight[strong])
    total, count = np.bincount(of[strong], weight[strong], n), np.bincount(of[strong], minlength=n)
    return np.column_stack([top, np.log1p(total), np.log1p(count), np.log1p(sizes) / 5, np.ones(n)])


@dataclass
class Model:
    letters: np.ndarray
    weights: np.ndarray
    line: np.ndarray


def _sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(labels), "doc_id").select("text", "toxic")


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> Model:
    """Learn from at most ``limit`` rows of ``labels`` (doc_id, toxic 0 or 1); letters are counted in all documents."""
    spark = docs.sparkSession
    letters = corpus_letters(docs)
    chosen = sample(labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"]), limit)
    rows = _sampled(docs, chosen)
    sent = spark.sparkContext.broadcast(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        channel, counts = channel_for(sent.value), np.zeros((2, 1 + (1 << CELL_BITS)), np.int64)
        for batch in batches:
            for piece in slices(batch, "text", SMALL_SLICE):
                toxic = piece.column("toxic").to_numpy().astype(np.int64)
                found, of, _ = word_cells(piece.column("text"), channel)
                once = np.unique(np.tile(of, len(found)) << CELL_BITS | found.ravel())
                for label in (0, 1):
                    own = once[toxic[once >> CELL_BITS] == label]
                    counts[label, :-1] += np.bincount(own & (1 << CELL_BITS) - 1, minlength=1 << CELL_BITS)
                    counts[label, -1] += (toxic == label).sum()
        at = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], names=["cell", "clean", "toxic"])

    counts = np.zeros((2, 1 + (1 << CELL_BITS)))
    for cell, clean, toxic in rows.mapInArrow(count, "cell long, clean long, toxic long").groupBy("cell").agg(F.sum("clean"), F.sum("toxic")).toLocalIterator():
        counts[:, cell] = clean, toxic
    (clean, toxic), (n_clean, n_toxic) = counts[:, :-1], counts[:, -1]
    # A document's own words must not speak for its label: it is left out of the counts that describe it.
    tables = spark.sparkContext.broadcast(np.stack([evidence(toxic, clean - 1, n_toxic, n_clean), evidence(toxic - 1, clean, n_toxic, n_clean)]))

    def describe() -> object:
        channel = channel_for(sent.value)

        def work(batch: pa.RecordBatch):
            label = batch.column("toxic").to_numpy().astype(np.int64)
            x = summarise(*word_cells(batch.column("text"), channel), tables.value, label)
            return [*(pa.array(c) for c in x.T), pa.array(label)]

        return work

    described = [tuple(r) for r in map_texts(rows, "a double, b double, c double, d double, e double, toxic long", describe, limit=SMALL_SLICE).toLocalIterator()]
    x = np.array(described, np.float64).reshape(-1, 6)
    # Without any label nothing counts as toxic.
    line = fit_logistic(x[:, :-1], x[:, -1], 1e-4) if len(x) else np.array([0, 0, 0, 0, -5.0])
    return Model(letters, evidence(toxic, clean, n_toxic, n_clean), line)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        channel, weights = channel_for(sent.value.letters), sent.value.weights[None]

        def work(batch: pa.RecordBatch):
            x = summarise(*word_cells(batch.column("text"), channel), weights, np.zeros(batch.num_rows, np.int64))
            return batch.column("doc_id"), pa.array(sigmoid(x @ sent.value.line))

        return work

    return map_texts(identified(docs), "doc_id long, score double", make, limit=SMALL_SLICE)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below the threshold.

    Rows that share a doc_id are one document and go together; rows without one are told apart by their texts.
    """
    rows = keyed_rows(docs)
    toxic = score_toxicity(rows, train(docs, labels)).where(F.col("score") >= threshold).select("doc_id").distinct()
    return rows.join(toxic, "doc_id", "left_anti").select("row.*")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned without the labels of held-out ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score_toxicity(docs, train(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
