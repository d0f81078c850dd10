"""Fill-in-the-middle training texts: a document's middle moves behind its other parts.

A text is cut into lines, and two places between lines, drawn from its doc_id, divide
it into prefix, middle and suffix.  These are put out in one of two orders:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Texts travel in pieces of whole lines, keyed by document and place in the output.  One
shuffle by document and a sort within each task bring them into order, so the
output of a text of any length is written and digested piece by piece.  Sorted once more
by the places that the marks give, the same pieces give back the original text.

Null and empty texts, and texts that hold a mark themselves, stay as they are (form
``plain``).  Rows without a doc_id draw their places as an empty id.  Repeated rows give a
result each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.batches import identified, map_texts, read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Parts of the original text in order.
PARTS = [PREFIX, MIDDLE, SUFFIX]
ORDERS = {"psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}

#: Bytes of a piece, unless one line is longer.
PIECE_BYTES = 1 << 16

#: ``digest`` and ``task`` tell apart rows with the same doc_id.
KEY = ["doc_id", "digest", "task"]
PIECES = "doc_id long, digest long, task int, place long, form string, text binary"
#: Place of the row that ends a document and carries the digest of its output.
END = 1 << 62
#: Output places of one part of the original text.
PART_PLACES = 1 << 40


def divide(doc_id: int | None, text: bytes, seed: int, share: int, spm_share: int) -> tuple[str, list[tuple[bytes, int, int]], np.ndarray]:
    """The form of a document, its parts in output order as (mark, first line, last line), and the byte where each line ends.

    ``share`` percent of the texts are rearranged, ``spm_share`` percent of these in ``spm`` order.
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    if len(text) and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    ends = np.concatenate([[0], ends])
    lines = len(ends) - 1
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whether, which = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    if not lines or any(mark in text for mark in PARTS) or whether % 100 >= share:
        return "plain", [(b"", 0, lines)], ends
    a, b = sorted((first % (lines + 1), second % (lines + 1)))
    spans = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, lines)}
    form = "spm" if which % 100 < spm_share else "psm"
    return form, [(mark, *spans[mark]) for mark in ORDERS[form]], ends


def _pieces(text: bytes, parts: list[tuple[bytes, int, int]], ends: np.ndarray) -> Iterator[bytes]:
    """The output in pieces of whole lines; each part's first piece starts with its mark."""
    for mark, first, last in parts:
        while True:
            upto = min(last, max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_BYTES, "right")) - 1))
            yield mark + text[ends[first] : ends[upto]]
            first, mark = upto, b""
            if first >= last:
                break


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, spm_share: int = 50) -> DataFrame:
    """All output texts in pieces.  Each task holds whole documents, in the order of ``KEY`` and ``place``."""

    def make():
        task = TaskContext.get().partitionId()

        def work(batch: pa.RecordBatch):
            rows = []
            for doc_id, digest, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "digest", "text"))):
                raw = text.encode()
                form, parts, ends = divide(doc_id, raw, seed, share, spm_share)
                rows.extend((doc_id, digest, task, place, form, piece) for place, piece in enumerate(_pieces(raw, parts, ends)))
            return _columns(rows)

        return work

    text = F.coalesce("text", F.lit(""))
    keyed = identified(docs).select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))
    return map_texts(keyed, PIECES, make).repartition(*KEY).sortWithinPartitions(*KEY, "place")


_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.binary()]
_NAMES = [c.split()[0] for c in PIECES.split(", ")]


def _columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(column, t) for column, t in zip(zip(*rows), _TYPES)]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, int, str, bytes]]:
    """Pieces in order as (key, whether the key is new, place, form, text)."""
    before = None
    for batch in batches:
        for *key, place, form, text in zip(*(c.to_pylist() for c in batch.columns)):
            yield tuple(key), key != before, place, form, text
            before = key


def _restored_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Output pieces without their marks, each at its place in the original text, and the digest of each output.

    Equal rows of one task arrive as equal pieces in a row.  They are read once, and
    the document gets one last row for each.
    """
    rows, size = [], 0
    done, form, copies, last, part, output = None, "", 0, -1, 0, None
    for key, new, place, form_now, text in _documents(batches):
        if new:
            if done is not None:
                rows.extend([(*done, END, form, output.digest())] * copies)
            done, form, copies, last, part, output = key, form_now, 0, -1, 0, hashlib.sha256()
        copies += place == 0
        if place == last:
            continue
        last = place
        output.update(text)
        if form != "plain" and text[:3] in PARTS:
            part, text = PARTS.index(text[:3]), text[3:]
        rows.append((*key, part * PART_PLACES + place, form, text))
        size += len(text) + 100
        if size > PIECE_BYTES << 5:
            yield pa.RecordBatch.from_arrays(_columns(rows), names=_NAMES)
            rows, size = [], 0
    if done is not None:
        rows.extend([(*done, END, form, output.digest())] * copies)
        yield pa.RecordBatch.from_arrays(_columns(rows), names=_NAMES)


DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _characters(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, restored, lines, chars, open_line = [], hashlib.sha256(), 0, [0, 0, 0], False
    for key, new, place, form, text in _documents(batches):
        if new:
            restored, lines, chars, open_line = hashlib.sha256(), 0, [0, 0, 0], False
        if place < END:
            restored.update(text)
            lines += text.count(b"\n")
            chars[place // PART_PLACES] += _characters(text)
            open_line = not text.endswith(b"\n") if text else open_line
            continue
        known = (None, None) if form == "plain" else chars[:2]
        rows.append((key[0], lines + open_line, form, *known, text.hex(), restored.hexdigest()))
        if len(rows) >= 10_000:
            yield _digest_batch(rows)
            rows = []
    if rows:
        yield _digest_batch(rows)


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = [pa.array(column, t) for column, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in DIGESTS.split(", ")])


def output_digests(pieces: DataFrame) -> DataFrame:
    """Of each document from :func:`fill_in_middle`: lines, form, characters of prefix and middle, and digests of its output and of the text restored from that."""
    return pieces.mapInArrow(_restored_places, PIECES).sortWithinPartitions(*KEY, "place").mapInArrow(_restored, DIGESTS)


def output_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and whole output text of each document from :func:`fill_in_middle`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, form, copies, parts = None, "", 0, {}

        def finished() -> pa.RecordBatch:
            text = b"".join(parts.values()).decode()
            columns = [pa.array([done[0]] * copies, pa.int64()), pa.array([form] * copies), pa.array([text] * copies, pa.large_string()).cast(pa.string())]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "form", "text"])

        for key, new, place, form_now, text in _documents(batches):
            if new:
                if done is not None:
                    yield finished()
                done, form, copies, parts = key, form_now, 0, {}
            copies += place == 0
            parts[place] = text
        if done is not None:
            yield finished()

    return pieces.mapInArrow(run, "doc_id long, form string, text string")


def middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form and digests of every document's fill-in-the-middle text."""
    return output_digests(fill_in_middle(read_table(spark, folder, "documents")))
