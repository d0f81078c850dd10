"""Test windows in training texts, against a plain search of every window."""

import random
import re

import pytest

from callscope.llm import decontaminate


def plain_marks(text, items, width):
    """Words, hit words, items and byte spans of one text, by comparing every window with every place."""

    def said(of):
        lower = (of or "").translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
        return [(m.group(), len(lower[: m.start()].encode()), len(lower[: m.end()].encode())) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    words = said(text)
    hit, found = set(), set()
    for item, item_text in items:
        test = [w for w, _, _ in said(item_text)]
        size = min(width, len(test))
        for a in range(len(test) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if [w for w, _, _ in words[b : b + size]] == test[a : a + size]:
                    hit |= set(range(b, b + size))
                    found.add(item or "")
    spans = []
    for k in sorted(hit):
        if k - 1 in hit:
            spans[-1][1] = words[k][2]
        else:
            spans.append([words[k][1], words[k][2]])
    return len(words), len(hit), sorted(found), [tuple(s) for s in spans]


@pytest.mark.parametrize("held", [decontaminate.SENT_WINDOWS, 3])
def test_marks_equal_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(decontaminate, "SENT_WINDOWS", held)
    chance = random.Random(5)

    def text(n):
        return "".join(chance.choice(["a", "B", "é", "c3", "日本"]) + chance.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    items = [(f"i{k}", text(chance.choice([1, 2, 4, 6, 9]))) for k in range(12)] + [("i3", text(5)), (None, text(4)), ("none", "?!"), ("null", None)]
    texts = [text(chance.choice([0, 1, 3, 8, 30])) for _ in range(60)] + [None, "", " ", text(3000)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, texts[-1]), (3, texts[3]), (3, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.mark_leaks(docs, tests, 4, keep_text=True).collect()
    got = sorted(((r["doc_id"], r["text"], r["n_words"], r["n_hit"], r["items"], [tuple(s) for s in r["spans"]]) for r in found), key=repr)
    assert got == sorted(((k, t, *plain_marks(t, items, 4)) for k, t in rows), key=repr)
    assert 0 < sum(not r["n_hit"] for r in found) < len(found)
