"""Fill-in-the-middle texts against a plain version that builds each text whole.

All texts are made up for the tests.
"""

import hashlib
import re
from collections import Counter

from callscope.llm import fill_in_middle as fim

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "line\n", "é漢\nÀ\nlast", "has <P> inside\nand more", "<S", "a\n<M\nP>\n", "x" * 200_000 + "\nend",
    "".join(f"line {k} é\n" for k in range(30_000)), "a\nb\nc\nd\ne\nf", "a\nb\nc\nd\ne\nf", "P>\n<", "\r\n\tx\r\n",
]


def plain(doc_id, text, seed=7, share=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_output_and_restored_text_equal_a_plain_version(spark):
    rows = [(k + 100 * copy, text, "x") for k, text in enumerate(TEXTS) for copy in range(4)]
    # Rows without an id, repeated rows and two texts under one id.
    rows += [(None, "a\nb\nc", "y"), (None, "a\nb\nc", "y"), (None, None, "y"), (3, "a\nb\nc", "y"), (5, "line\n", "y"), (5, "line\n", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    pieces = fim.fill_in_middle(table)
    expected = Counter()
    for k, text, _ in rows:
        n, form, prefix, middle, output = plain(k, text)
        expected[k, n, form, prefix, middle, sha(output), sha(text or "")] += 1
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fim.output_digests(pieces).collect())) == expected
    texts = Counter(map(tuple, fim.output_texts(pieces).collect()))
    assert texts == Counter((k, plain(k, text)[1], plain(k, text)[4]) for k, text, _ in rows)


def test_shares_and_seed(spark):
    rows = [(k, "a\nb\nc\n") for k in range(200)]
    found = fim.output_texts(fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), seed=1, share=40, spm_share=100))
    assert {(r[0], r[1], r[2]) for r in found.collect()} == {(k, plain(k, t, 1, 40, 100)[1], plain(k, t, 1, 40, 100)[4]) for k, t in rows}


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert fim.output_digests(fim.fill_in_middle(nothing)).count() == 0
