"""Token ids of whole texts with a ``tokenizers`` file, piece by piece.

These tokenizers never form a token over the start of a run of white space.  So a text is cut before
each space that follows a visible character, and its ids are those of its pieces in a row.
Most pieces repeat.  Each worker process keeps the ids of those it has seen; it finds them by
hashes of whole arrays of pieces, compares their bytes, and asks the library only for new ones.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from callscope.llm.batches import kept
from callscope.llm.words import byte_class, hash_spans, run_positions, text_bytes

#: Pieces kept by one worker process, about 70 bytes each.  The first ones stay, as frequent words come early.
KEPT_PIECES = 2_000_000
#: Longer pieces aren't kept.
KEPT_BYTES = 256

#: New pieces that go to the library at once.
BLOCK = 20_000
#: Stands between them; a token of its own after a space.
MARK = " ~"
_SPACE, _BLANK = ord(" "), byte_class(" \t\n\v\f\r\x1c\x1d\x1e\x1f", False)


class HashTable:
    """Numbers of distinct non-zero 64-bit hashes, looked up and added as whole arrays."""

    def __init__(self, bits: int = 16):
        self.count = 0
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.mask = np.uint64((1 << bits) - 1)
        self.hashes, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for new ones."""
        slots = (hashes & self.mask).astype(np.int64)
        there = self.hashes[slots]
        found = np.where(there == hashes, self.numbers[slots], -1)
        left = np.flatnonzero((there != hashes) & (there != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & int(self.mask)
            there = self.hashes[slots[left]]
            hit = there == hashes[left]
            found[left[hit]] = self.numbers[slots[left[hit]]]
            left = left[~hit & (there != 0)]
        return found

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Add new, distinct hashes with their numbers."""
        self.count += len(hashes)
        if 2 * self.count > len(self.hashes):
            held = self.hashes != 0
            hashes, numbers = np.concatenate([self.hashes[held], hashes]), np.concatenate([self.numbers[held], numbers])
            self._clear((4 * self.count).bit_length())
        slots = (hashes & self.mask).astype(np.int64)
        while len(hashes):
            free = self.hashes[slots] == 0
            self.hashes[slots[free]] = hashes[free]
            placed = self.hashes[slots] == hashes
            self.numbers[slots[placed]] = numbers[placed]
            slots, hashes, numbers = (slots[~placed] + 1) & int(self.mask), hashes[~placed], numbers[~placed]


class Runs:
    """Runs of values one after the other; ``ends`` of run i is where run i + 1 starts."""

    def __init__(self, kind: type):
        self.values, self.ends, self.count = np.zeros(1 << 12, kind), np.zeros(1 << 12, np.int64), 0

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        used, count = self.ends[self.count], self.count + len(sizes)
        if used + len(values) > len(self.values):
            self.values = np.concatenate([self.values[:used], np.zeros(used + 2 * len(values), self.values.dtype)])
        if count >= len(self.ends):
            self.ends = np.concatenate([self.ends[: self.count + 1], np.zeros(count + len(sizes), np.int64)])
        self.values[used : used + len(values)] = values
        self.ends[self.count + 1 : count + 1] = used + np.cumsum(sizes)
        self.count = count

    def sizes(self, runs: np.ndarray) -> np.ndarray:
        return self.ends[runs + 1] - self.ends[runs]

    def take(self, runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.values[run_positions(self.ends[runs], sizes)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at each space after a character that surely isn't white space."""
    at = np.flatnonzero(data == _SPACE)
    at = at[at > 2]  # an early cut isn't needed
    before = data[at - 1]
    # White space beyond ASCII: C2 85, C2 A0, and three bytes from E1 to E3 with 80, 81 or 9A in the middle.
    far = np.flatnonzero(before >= 0x80)
    second, third = data[at[far] - 2], data[at[far] - 3]
    unsure = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A]))
    cut = ~_BLANK[before]
    cut[far[unsure]] = False
    first = np.zeros(len(data) + 1, bool)
    first[at[cut]] = True
    first[offsets] = True
    return np.flatnonzero(first[:-1])


class TextEncoder:
    """Encodes many texts at once; control strings inside texts are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        mark = self._library([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.table, self.ids, self.bytes = HashTable(), Runs(np.uint32), Runs(np.uint8)

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many each has.

        Pieces between spaces go to the library as one text, which is much faster than one by one.
        """
        between = np.array([self.mark is not None and p[0] == " " and MARK[-1] not in p and not p[-1].isspace() for p in pieces], bool)
        sizes = np.zeros(len(pieces), np.int64)
        ids = np.zeros(0, np.uint32)
        if between.any():
            joined = MARK.join(p for p, b in zip(pieces, between) if b) + MARK
            ids = np.array(self._library([joined])[0], np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            sizes[between] = np.diff(ends, prepend=-1) - 1  # fails if words didn't stay apart
        alone = self._library([p for p, b in zip(pieces, between) if not b])
        sizes[~between] = [len(i) for i in alone]
        out, joined_ids = np.zeros(int(sizes.sum()), np.uint32), np.repeat(between, sizes)
        out[joined_ids] = ids[ids != self.mark] if len(ids) else ids
        out[~joined_ids] = [i for part in alone for i in part]
        return out, sizes

    def _learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Number pieces on, with their bytes and ids."""
        raw = data.tobytes()
        for k in range(0, len(starts), BLOCK):
            a, n = starts[k : k + BLOCK], lengths[k : k + BLOCK]
            self.ids.add(*self._encode_new([raw[i : i + m].decode() for i, m in zip(a.tolist(), n.tolist())]))
            self.bytes.add(data[run_positions(a, n)], n)

    def _different(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Pieces whose bytes aren't those of their number."""
        other = self.bytes.sizes(numbers) != lengths
        like = np.flatnonzero(~other)
        unequal = np.flatnonzero(self.bytes.take(numbers[like], lengths[like]) != data[run_positions(starts[like], lengths[like])])
        other[like[np.searchsorted(np.cumsum(lengths[like]), unequal, "right")]] = True
        return np.flatnonzero(other)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the n + 1 offsets of the texts; a null text has none."""
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        lengths = np.diff(starts, append=len(data))
        hashes = hash_spans(data, starts, starts + lengths) | np.uint64(1)
        numbers = self.table.find(hashes).astype(np.int64)

        new, before = np.flatnonzero(numbers < 0), self.ids.count
        _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        fresh = new[first]
        order = np.argsort(lengths[fresh] > KEPT_BYTES, kind="stable")  # those to keep come first
        fresh, place = fresh[order], np.argsort(order)
        self._learn(data, starts[fresh], lengths[fresh])
        numbers[new] = before + place[which]
        if len(clashes := self._different(data, starts, lengths, numbers)):
            numbers[clashes] = np.arange(self.ids.count, self.ids.count + len(clashes))
            self._learn(data, starts[clashes], lengths[clashes])

        sizes = self.ids.sizes(numbers)
        ids = self.ids.take(numbers, sizes)
        keep = int((lengths[fresh] <= KEPT_BYTES).sum()) if before < KEPT_PIECES else 0
        self.table.add(hashes[fresh[:keep]], np.arange(before, before + keep, dtype=np.int32))
        self.ids.count = self.bytes.count = before + keep
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return kept(("tokenizer", path), lambda: TextEncoder(path))


def end_texts(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
