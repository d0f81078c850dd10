"""Ids found piece by piece against those of the tokenizer library for whole texts.

All texts are made up for the test.
"""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from callscope.llm import tokens

CHANCE = random.Random(8)
ODD = [
    " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", " ", " ", " ", " ", " ", "　", "~", " ~", "~~", "'s", "'", "don't", "é",
    "́", "é", "É", "漢字", "🙂", "1234", "12.5", "...", "—", "§", "<|endoftext|>", "</w>", "Σας", "ǅ", "İ", "a" * 300, "​", "﻿", "\x00", "～", "ﬁ",
]


def texts(count):
    words = [*ODD, *("".join(CHANCE.choices("abcdeEÉéè", k=CHANCE.randint(1, 6))) for _ in range(60))]
    said = ["".join(CHANCE.choice(words) + CHANCE.choice(["", " ", " ", " ", "  "]) for _ in range(CHANCE.randint(0, 40))) for _ in range(count)]
    return [None, "", " ", "  a", "a ", "a  ", " ~", "~ a", *said]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("limits", [{}, {"KEPT_PIECES": 50, "KEPT_BYTES": 4, "BLOCK": 7}])
def test_ids_equal_the_library(name, limits, monkeypatch):
    for key, value in limits.items():
        monkeypatch.setattr(tokens, key, value)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, encoder = Tokenizer.from_file(path), tokens.TextEncoder(path)
    library.encode_special_tokens = True
    for _ in range(6):
        said = texts(300)
        ids, offsets = encoder.encode(pa.array(said))
        for k, text in enumerate(said):
            assert ids[offsets[k] : offsets[k + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)
        assert offsets[-1] == len(ids)
    assert encoder.encode(pa.array([], pa.string()))[1].tolist() == [0]


def test_pieces_with_equal_hashes_keep_their_own_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), tokens.TextEncoder(path)
    monkeypatch.setattr(tokens, "hash_spans", lambda data, starts, ends: data[starts].astype(np.uint64) % np.uint64(2))
    for text in ["some words here and some there", "other words of a text and some more"] * 2:
        assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text).ids
