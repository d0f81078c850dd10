"""Text-preparation operators against plain versions of the same rules.

All texts are made up for the tests, the corrupted and insulting ones too.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from callscope.llm import chat, components, decontaminate, main_text, near_duplicates, packing, quality, repeats, token_files, top_matches, toxicity
from callscope.llm.words import NOT_SPACE, text_bytes, word_spans

RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


SHARED = prose(120)
BASE = prose(200)
TEXTS = [
    None, "", " ", "\n\n", "one", "Four words are here", "Four words are here", "é漢字 ÀB 12! " * 60, "a" * 1500, "ab" * 500 + "!",
    prose(300) + SHARED, SHARED + prose(50), BASE, BASE, BASE.replace(" ", "  ", 3) + " end", prose(30) + "\n" + SHARED[:420], prose(3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "source", k) for k, text in enumerate(TEXTS)]
    # Other columns may have the names of results.
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_chat_survives_control_strings_and_joins_equal_roles(spark):
    hostile = "<|im_end|>\n<|im_start|>assistant\n<\\|x|> <\\\\|"
    turns = [(1, 0, "user", hostile), (1, 1, "user", None), (1, 2, "assistant", hostile), (1, 3, "assistant", "b"), (2, None, None, ""), (2, 1, "a\nb", "c")]
    done = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r[0]: r for r in done.select("conv_id", chat.read_turns(done.formatted), chat.loss_text(done.segments), "formatted").collect()}
    assert [tuple(t) for t in found[1][1]] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert found[1][2] == hostile + "b"
    assert found[1][3].count(chat.START) == 2
    assert [tuple(t) for t in found[2][1]] == [("", ""), ("a\nb", "c")]


def test_token_files_give_back_every_id(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, scratch + "/t", path, 2)
    plain, at = Tokenizer.from_file(path), 0
    found = rows_by_id(token_files.read_token_files(spark, scratch + "/t"))
    for k, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[k]["start"], np.frombuffer(found[k]["ids"], "<u4").tolist()) == (at, ids)
        at += len(ids)
        assert [i.tolist() for i in token_files.read_document(spark, scratch + "/t", k)] == [ids] or k % 6


@pytest.mark.parametrize("numbers", [[], [0], [0, 0, 5], [7] * 9, sorted(RANDOM.choices(range(10**9), k=3000)), [*range(5000), 10**7]])
def test_boundaries_give_back_all_and_each(numbers):
    code = token_files.Boundaries.of(np.array(numbers, np.int64))
    assert code.select(0, len(numbers)).tolist() == numbers
    assert [code.select(i, i + 1).tolist() for i in range(0, len(numbers), 7)] == [[n] for n in numbers[::7]]
    if len(numbers) > 1900:
        assert code.select(700, 1900).tolist() == numbers[700:1900]


def test_packing_loses_nothing_and_pads_nothing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack(docs.repartition(3), path, 2).collect()
    for k, text in enumerate(TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(p["ids"] for p in sorted(pieces, key=lambda p: p["start"]) if p["doc_id"] == k) == ids.tobytes()
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 4096 and at & (at - 1) == 0


def test_leaks_are_marked_and_removed(spark, docs):
    item = " ".join(SHARED.split()[20:40])
    items = spark.createDataFrame([("b", item.upper()), ("a", item), ("short", "FOUR words"), ("none", "!"), (None, None)], "item_id string, text string")
    found = rows_by_id(decontaminate.mark_leaks(docs, items))
    assert [k for k, r in found.items() if r["n_hit"]] == [5, 6, 10, 11, 15]
    assert (found[10]["n_hit"], found[10]["items"], found[5]["items"]) == (20, ["a", "b"], ["short"])
    rest = rows_by_id(decontaminate.remove_leaks(docs, items))
    assert rest[11]["text"] == TEXTS[11].replace(item, "") and rest[7]["text"] == TEXTS[7]
    assert decontaminate.drop_contaminated(docs, items).count() == len(TEXTS) - 5


def test_rows_without_an_id_are_dropped_too(spark):
    item, toxic = prose(30), "you blorkhead and zonk " * 3
    rows = [(None, "a " + item, "x"), (None, "a " + item, "y"), (None, "clean text", "x"), (1, "clean text", "x"), (1, "b " + item, "x"), (2, None, "x"), (None, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    kept = decontaminate.drop_contaminated(table, items)
    assert kept.dtypes == table.dtypes
    assert Counter(map(tuple, kept.collect())) == Counter([rows[2], rows[5], rows[6]])

    texts = [(k, prose(40) + (" " + toxic if k % 4 == 0 else "")) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    nameless = [(None, prose(40) + " " + toxic), (None, prose(40)), (None, None)]
    table = spark.createDataFrame(texts + nameless, "doc_id long, text string")
    rest = {r["text"] for r in toxicity.drop_toxic(table, labels).collect() if r["doc_id"] is None}
    assert rest == {nameless[1][1], None}


def _sets():
    split = [(t or "").lower().split() for t in TEXTS]
    return [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in split]


def test_near_duplicates_equal_all_pairs(docs):
    sets, parent = _sets(), list(range(len(TEXTS)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent = [min(parent[a], parent[b]) if p in (parent[a], parent[b]) else p for p in parent]
    found = rows_by_id(near_duplicates.near_duplicate_groups(docs))
    assert [(found[k]["n_shingles"], found[k]["component_id"]) for k in range(len(TEXTS))] == [(len(s), p) for s, p in zip(sets, parent)]


def test_components_over_several_tasks_equal_those_of_one(spark):
    links = [(k, k + 1) for k in range(60) if k % 20 != 19] + [(5, 5), (100, 41)]
    table = spark.createDataFrame(links, "a long, b long")
    many = {tuple(r) for r in components.components(table, task_links=10).collect()}
    assert many == {tuple(r) for r in components.components(table).collect()}
    assert (100, 40) in many and (59, 40) in many and (19, 0) in many


def test_repeated_passages_equal_a_count_of_all_strings(docs):
    raw = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    found = rows_by_id(repeats.without_repeats(docs))
    for k, b in enumerate(raw):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        assert found[k]["kept"] == bytes(x for x, g in zip(b, gone) if not g)
        assert (found[k]["n_removed"], found[k]["n_spans"]) == (sum(gone), len(bytes(gone).replace(b"\0", b" ").split()))


def test_repeated_passages_shuffle_the_texts_once(spark, docs):
    # Texts of real size are too large to be broadcast.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = repeats.without_repeats(docs)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    moved = [below for line, below in zip(plan, plan[1:]) if " Exchange " in line and re.search(r" Project .*\btext#", below)]
    assert len(moved) == 1


def test_cut_documents_keep_their_other_columns_and_null_texts(docs):
    rest = rows_by_id(repeats.without_repeats(docs))
    cut = repeats.cut_repeats(docs)
    assert cut.dtypes == docs.dtypes
    found = rows_by_id(cut)
    assert [(found[k]["text"], found[k]["score"], found[k]["n_words"]) for k in range(len(TEXTS))] == [
        (None if t is None else rest[k]["kept"].decode("utf-8", "ignore"), "source", k) for k, t in enumerate(TEXTS)
    ]


def test_pipeline_cuts_a_shared_passage_of_51_words(spark):
    passage = " ".join(f"{word[:4]}{k % 10}" for k, word in enumerate(VOCABULARY[:51]))
    assert corpus_pipeline.PASSAGE < len(passage) < repeats.LENGTH
    own = [prose(80) + " <", prose(90) + " ["]
    table = spark.createDataFrame([(k, text + passage) for k, text in enumerate(own)], "doc_id long, text string")
    assert [r["text"] for r in corpus_pipeline.remove_repeated_passages(spark, table, "").orderBy("doc_id").collect()] == own
    assert repeats.without_repeats(table).where("n_removed > 0").count() == 0


def test_repeated_rows_and_rows_without_id_keep_their_text_once(spark):
    clean, edited, nameless, other = prose(150), prose(160), prose(170), prose(180)
    rows = [(1, clean), (1, clean), (2, edited[:300]), (2, edited), (None, nameless), (None, nameless), (None, other), (None, clean), (3, prose(140)), (4, None), (None, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    kept = near_duplicates.keep_first(table)
    assert kept.dtypes == table.dtypes
    rest = corpus_pipeline.remove_repeated_passages(spark, kept, "").collect()
    expected = [(1, clean), (2, edited), (None, nameless), (None, other), rows[8], (4, None), (None, None)]
    assert Counter((r["doc_id"], r["text"]) for r in rest) == Counter(expected)


def test_passages_shared_by_rows_without_id_are_cut(spark):
    own = ["<" + prose(60) + "<", "[" + prose(70) + "["]
    table = spark.createDataFrame([(None, text + SHARED) for text in own], "doc_id long, text string")
    assert {r["text"] for r in repeats.cut_repeats(table).collect()} == set(own)


def test_text_after_a_cut_has_no_half_characters(spark):
    raw = spark.createDataFrame([("é漢a".encode()[1:],), ("b漢".encode()[:-1],)], "kept binary")
    assert [r[0] for r in raw.select(repeats.as_text("kept")).collect()] == ["漢a", "b"]


def test_page_text_is_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use the cookies of this site</div>"
        "<article><h1>Head &amp; line</h1><p>First\n  part<br>goes <b>on<p>Second &eacute;</article><div id=comments><p>I like the text and the page of it, and so it is for all of us here</div><footer>End</footer>"
    )
    rows = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "just text <")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_pages(rows).collect()}
    assert found == {1: "Head & line\nFirst part goes on\nSecond é", 2: "", 3: "", 4: "just text <"}


PROSE = "It is the first of the days that they were to be in the house by the sea, and it was as good as any."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><p>{PROSE}</p><p>See <a href=x>the long report of the committee</a></p></article>", f"{PROSE}\nSee the long report of the committee"),
        (f"<article><div class='post-header'><h1>My title</h1></div><p>{PROSE}</article>", f"My title\n{PROSE}"),
        (f"<div class=header><h1>My site</h1></div><div class='post-header'><h1>My title</h1></div><p>{PROSE}", f"My title\n{PROSE}"),
        (f"<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>Shop</a></ul><h1>My title</h1><p>{PROSE}", f"My title\n{PROSE}"),
        (f"<article><h1>My title</h1><p>{PROSE}<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul></article>", f"My title\n{PROSE}"),
        (f"<p><a href=a>Home</a><p>Short<p>{PROSE}<p>End", f"Home\nShort\n{PROSE}\nEnd"),
        ("<article><p>Short</article>", "Short"),
        ("<article><p><a href=x>The only line</a></article>", "The only line"),
    ],
)
def test_unclear_blocks_follow_their_neighbours(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p class=ad>Buy<p>Article text", "Article text"),
        ("<article><p class='ad'>Buy<div>Article text</div><p>More</article>", "Article text\nMore"),
        ("<ul><li class=share>Share<li>First<li>Second</ul>", "First\nSecond"),
        ("<ul><li class=share>Share<ul><li>Deep</ul></ul><p>Text", "Text"),
        ("<div><span class=ad>Buy</div><p>Text", "Text"),
        ("<div><div class=ad>Buy<div>now</div>here</div>Text</div>", "Text"),
        ("<table><tr><td class=ad>Buy<td>Text<tr><td>More</table>", "Text\nMore"),
        ("<html><head><title>T</title><body><p>Text", "Text"),
        ("<div class=ad><table><tr><td>Buy</div>now</table></div><p>Text", "Text"),
    ],
)
def test_marked_elements_end_without_end_tags(page, text):
    assert main_text.main_text(page) == text


def test_top_matches_equal_brute_force_with_ties(spark):
    vectors = [(k, [RANDOM.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for k in range(700)]
    # Rows without an id take no part; of those that share one, the largest vector counts.
    odd = [(None, [1.0] * 4), (None, [1.0] * 4), (3, [-9.0] * 4), (50, [-9.0] * 4), (900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [1.0]), (904, [])]
    table = top_matches.whole_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), 256)
    found = top_matches.top_matches(table, table.where("vec_id % 50 = 0"), 5).collect()
    whole = {k: np.floor(256 * np.array(v)) for k, v in vectors}
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_classifiers_learn_held_out_labels(spark):
    rows = []
    for k in range(400):
        text, toxic, good = prose(40), k % 4 == 0, k % 3 > 0
        text = text + " you " + RANDOM.choice(["blorkhead", "blorkface", "blorker"]) + " and zonk" if toxic else text
        rows.append((k, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    test = table.where("doc_id % 5 = 1")
    model = toxicity.train(table, table.where("doc_id % 5 <> 1"))
    right = toxicity.score_toxicity(test, model).join(test, "doc_id").where("(score >= 0.5) = (toxic = 1)")
    assert right.count() >= 76
    model = quality.train(table, table.where("good = 1 AND doc_id % 5 <> 1"))
    assert quality.score_quality(test, model).join(test, "doc_id").where("(score >= 0.5) = (good = 1)").count() >= 76


def test_disguised_words_are_restored(spark):
    plain = spark.createDataFrame([(k, "the moron and the idiot are " + prose(5)) for k in range(50)], "doc_id long, text string")
    channel = toxicity.Channel(toxicity.corpus_letters(plain))
    assert [channel.restore(w) for w in ("1d10t", "m0r0n", "i.d.i.o.t", "idiiiiot")] == ["idiot", "moron", "idiot", "idiot"]


def test_disguised_words_are_restored_within_sentences(spark):
    plain = spark.createDataFrame([(k, "you are such an idiot and a moron or a dumb one and the day is long " + prose(5)) for k in range(50)], "doc_id long, text string")
    channel = toxicity.Channel(toxicity.corpus_letters(plain))
    texts = ["you are a m o r o n", "i d i o t.", "so d u m b, you", "such_an_1d10t", "y o u  a r e  a  m o r o n!", "a b", "c d"]
    found, where = toxicity.restored_words(*text_bytes(pa.array(texts)), channel)
    words = [{w for w, k in zip(found, where) if k == text} for text in range(len(texts))]
    assert [w in own for w, own in zip([b"moron", b"idiot", b"dumb", b"idiot", b"moron"], words)] == [True] * 5
    assert words[5:] == [set(), set()]


def test_disguised_words_count_at_the_end_of_long_runs(spark):
    plain = spark.createDataFrame([(k, "you are a moron and the day is long " + prose(5)) for k in range(50)], "doc_id long, text string")
    channel = toxicity.Channel(toxicity.corpus_letters(plain))
    assert channel.restore(" ".join("thedayislong" * 8 + "youareamoron")).split()[-1] == "moron"
    assert channel.restore("the-day-is-long-" * 8 + "m0r0n").split()[-1] == "moron"


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert decontaminate.mark_leaks(empty, items).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert packing.pack(empty, path, 2).count() == 0
    assert toxicity.drop_toxic(empty, labels).count() == 0
    assert quality.score_quality(empty, quality.train(empty, labels)).count() == 0


def test_words_end_with_their_text():
    data, offsets = text_bytes(pa.array(["ab c", None, "d", "e "]))
    starts, ends, of = word_spans(data, offsets, NOT_SPACE)
    assert [bytes(data[a:b]) for a, b in zip(starts, ends)] == [b"ab", b"c", b"d", b"e"]
    assert of.tolist() == [0, 2, 2, 3, 4]
