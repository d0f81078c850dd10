"""Licence detections against a plain count of phrases and against hand-picked statements.

All texts are made up for the tests.
"""

import random
import re

import pytest

from callscope.llm import licences


def labels_of(text):
    scanner = licences.Scanner(licences.signature_rules())
    said = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower().encode())
    return {d.label for d in scanner.scan(said, licences.signature_rules())}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
        ("GNU Lesser General Public License v2.1 or later", {"lgpl-2.1"}),
        ("GNU General Public Licence", {"gpl"}),
        ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc", "cc-by-nc-sa"}),
        ("available under the terms of the Mozilla Public License 2.0", {"mpl-2"}),
        ("Released under the MIT License. Later under the GPLv2.", {"mit", "gpl-2"}),
        ("Apache License, Version 2.0", {"apache-2"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", {"mit"}),
        ("permitted mit licenses", set()),
        ("Er kommt mit der Lizenz by the way", set()),
    ],
)
def test_statements(text, labels):
    assert labels_of(text) == labels


def test_there_are_hundreds_of_rules_and_each_names_its_keywords():
    rules = licences.signature_rules()
    assert len(rules) > 200
    for rule in rules:
        said = re.sub(rb"[^a-z0-9 ]", b" ", rule.find.pattern).split()
        assert all(any(word.encode() in part for part in said) for word in rule.keywords), rule


def test_phrases_equal_a_plain_count(spark):
    chance = random.Random(5)
    vocabulary = ["a", "b", "A", "under", "the", "MIT", "licence", "License", "cc", "by", "nc", "apache", "version", "2", "é", "mit,", "\n", "-"]
    texts = [None, "", "...", "a a a a", "under the mit license " * 3000] + [" ".join(chance.choices(vocabulary, k=chance.randint(1, 400))) for _ in range(300)]
    phrases = {"a a": "twice", "under the": "place", "cc by nc": "cc-by-nc", "b": "letter", "mit licence": "british", "mit license": "american"}
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_words int, found string")
    found = {r["doc_id"]: r for r in licences.licence_labels(licences.find_licences(table, phrases)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(said)) if said[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        r = found[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(said), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert not places or set(r["base_labels"].split(",")) <= set(r["labels"].split(","))
        assert (r["score"] == 1) == bool(places) or r["score"] < 1


def test_a_better_or_longer_detection_hides_what_it_contains():
    def found(*rows):
        return [d.label for d in licences.without_contained([licences.Detection(*r) for r in rows])]

    assert found(("short", "name", 2, 3, 4), ("long", "name", 1, 3, 4), ("beside", "name", 3, 5, 4)) == ["long", "beside"]
    assert found(("plain", "name", 0, 9, 4), ("exact", "sentence", 2, 3, 1)) == ["plain", "exact"]
    assert found(("exact", "sentence", 0, 9, 1), ("plain", "name", 2, 3, 4), ("asked", "phrase", 2, 3, 0)) == ["exact", "asked"]
