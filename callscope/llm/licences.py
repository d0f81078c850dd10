"""Find licence statements in texts by ordered signature rules.

Texts are read as words: runs of ASCII letters (in lower case), digits and non-ASCII
characters.  A rule is a regular expression over these words, joined by single spaces,
with keywords that a text must contain before the expression is tried.  So most texts
are passed after one look at their words.

Detections may overlap.  Rules have ranks: exact phrases, then licence sentences, tags,
statements ("licensed under ...") and plain names.  A detection goes if a detection of the same or a
better rank contains it, so "gnu general public license version 3" isn't also
reported as a general public licence of any version.  Detections of phrases that the caller
names always stay.

Null and empty texts have no words and no detections.  Repeated rows give a result each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import words
from callscope.llm.batches import identified, map_texts, read_table

#: Phrases in lower-case words whose every exact occurrence is reported, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence names: label; keywords; expression.  ``{v}`` stands for "version", "v" or nothing before a number, ``{z}`` for ".0" or nothing after it.
NAMES = """
mit             ; mit license             ; mit license
mit-0           ; mit attribution         ; mit no attribution(?: license)?
apache-1.1      ; apache 1                ; apache (?:software )?license {v}1 1
apache-2        ; apache                  ; apache (?:software |public )?license {v}2{z}
apache          ; apache license          ; apache (?:software |public )?license
bsd-2-clause    ; bsd clause              ; (?:bsd 2 clause|2 clause bsd)(?: license)?
bsd-2-clause    ; bsd simplified          ; simplified bsd license
bsd-3-clause    ; bsd clause              ; (?:bsd 3 clause|3 clause bsd)(?: license)?
bsd-3-clause    ; bsd new                 ; new bsd license
bsd-4-clause    ; bsd clause              ; (?:bsd 4 clause|4 clause bsd)(?: license)?
bsd             ; bsd license             ; bsd(?: style)? license
isc             ; isc license             ; isc license
zlib            ; zlib license            ; zlib(?: libpng)? license
libpng          ; libpng license          ; libpng license
boost-1         ; boost license           ; boost software license(?: {v}1{z})?
artistic-1      ; artistic license        ; artistic license {v}1{z}
artistic-2      ; artistic license        ; artistic license {v}2{z}
artistic        ; artistic license        ; artistic license
gpl-1           ; general public license  ; (?:gnu )?general public license {v}1{z}
gpl-2           ; general public license  ; (?:gnu )?general public license {v}2{z}
gpl-3           ; general public license  ; (?:gnu )?general public license {v}3{z}
gpl-2           ; general public version  ; version 2 of the (?:gnu )?general public license
gpl-3           ; general public version  ; version 3 of the (?:gnu )?general public license
gpl-2           ; gpl                     ; (?:gnu )?gpl {v}2{z}
gpl-3           ; gpl                     ; (?:gnu )?gpl {v}3{z}
gpl-2           ; gplv2                   ; (?:gnu )?gplv2
gpl-3           ; gplv3                   ; (?:gnu )?gplv3
gpl             ; general public license  ; (?:gnu )?general public license
gpl             ; gnu gpl                 ; gnu gpl
lgpl-2          ; library public license  ; (?:gnu )?library general public license {v}2{z}
lgpl-2.1        ; lesser public license   ; (?:gnu )?lesser general public license {v}2 1
lgpl-3          ; lesser public license   ; (?:gnu )?lesser general public license {v}3{z}
lgpl-2.1        ; lgpl                    ; (?:gnu )?lgpl {v}2 1
lgpl-3          ; lgpl                    ; (?:gnu )?lgpl {v}3{z}
lgpl            ; lesser public license   ; (?:gnu )?lesser general public license
lgpl            ; library public license  ; (?:gnu )?library general public license
agpl-3          ; affero public license   ; (?:gnu )?affero general public license {v}3{z}
agpl-3          ; agpl                    ; (?:gnu )?agpl {v}3{z}
agpl            ; affero public license   ; (?:gnu )?affero general public license
gfdl-1.2        ; documentation license   ; gnu free documentation license {v}1 2
gfdl-1.3        ; documentation license   ; gnu free documentation license {v}1 3
gfdl            ; documentation license   ; gnu free documentation license
mpl-1.1         ; mozilla public          ; mozilla public license {v}1 1
mpl-2           ; mozilla public          ; mozilla public license {v}2{z}
mpl             ; mozilla public license  ; mozilla public license
epl-1           ; eclipse public          ; eclipse public license {v}1{z}
epl-2           ; eclipse public          ; eclipse public license {v}2{z}
epl             ; eclipse public license  ; eclipse public license
cddl-1          ; distribution license    ; common development and distribution license(?: {v}1{z})?
cpl-1           ; common public license   ; common public license(?: {v}1{z})?
eupl-1.1        ; european public         ; european union public license {v}1 1
eupl-1.2        ; european public         ; european union public license {v}1 2
eupl            ; european public license ; european union public license
ofl-1.1         ; open font license       ; (?:sil )?open font license(?: {v}1 1)?
odbl-1          ; database license        ; open (?:data commons open )?database license(?: {v}1{z})?
odc-by-1        ; commons attribution     ; open data commons attribution license(?: {v}1{z})?
pddl-1          ; public domain dedication; open data commons public domain dedication(?: and license)?
python-2        ; python license          ; python (?:software foundation )?license(?: {v}2{z})?
php-3           ; php license             ; php license(?: {v}3(?: 0| 01)?)?
postgresql      ; postgresql license      ; postgresql license
openssl         ; openssl license         ; openssl license
unlicense       ; unlicense               ; the unlicense
wtfpl           ; wtfpl                   ; wtfpl
cc0-1           ; cc0                     ; cc0(?: {v}1{z})?(?: universal)?
cc0-1           ; creative commons zero   ; creative commons zero(?: {v}1{z})?
cc-by           ; cc by                   ; cc by(?: [1-4] [05])?
cc-by-sa        ; cc by sa                ; cc by sa(?: [1-4] [05])?
cc-by-nd        ; cc by nd                ; cc by nd(?: [1-4] [05])?
cc-by-nc        ; cc by nc                ; cc by nc(?: [1-4] [05])?
cc-by-nc-sa     ; cc by nc sa             ; cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd     ; cc by nc nd             ; cc by nc nd(?: [1-4] [05])?
cc-by           ; creative attribution    ; creative commons attribution(?: [1-4] [05])?
cc-by-sa        ; creative sharealike     ; creative commons attribution sharealike(?: [1-4] [05])?
cc-by-nd        ; creative noderivatives  ; creative commons attribution noderivatives(?: [1-4] [05])?
cc-by-nc        ; creative noncommercial  ; creative commons attribution noncommercial(?: [1-4] [05])?
cc-by-nc-sa     ; noncommercial sharealike; creative commons attribution noncommercial sharealike(?: [1-4] [05])?
cc-by-nc-nd     ; noncommercial noderivatives; creative commons attribution noncommercial noderivatives(?: [1-4] [05])?
"""

#: Sentences of licence texts and notices: label; keywords; expression.
SENTENCES = """
mit             ; hereby granted charge    ; permission is hereby granted free of charge to any person obtaining a copy of this software
isc             ; permission hereby granted; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
apache-2        ; compliance apache 2      ; licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
bsd             ; redistribution binary    ; redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause    ; endorse derived          ; may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause    ; advertising mentioning   ; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
zlib            ; origin misrepresented    ; the origin of this software must not be misrepresented
boost-1         ; organization obtaining   ; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
gpl-2           ; redistribute modify gnu 2; you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license
gpl-3           ; redistribute modify gnu 3; you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license
lgpl-2.1        ; redistribute modify lesser 2; you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3          ; redistribute modify lesser 3; you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license
agpl-3          ; redistribute modify affero; you can redistribute it and or modify it under the terms of the gnu affero general public license
gpl             ; redistribute modify gnu  ; you can redistribute it and or modify it under the terms of the gnu general public license
mpl-2           ; source mozilla           ; this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1         ; contents mozilla         ; the contents of this file are subject to the mozilla public license version 1 1
epl-2           ; accompanying eclipse 2   ; this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
epl-1           ; accompanying eclipse 1   ; this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
gfdl            ; document documentation   ; permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
unlicense       ; unencumbered             ; this is free and unencumbered software released into the public domain
wtfpl           ; want fuck                ; do what the fuck you want to public license
public-domain   ; public domain dedicated  ; (?:has been |is |are )?dedicated to the public domain
public-domain   ; released public domain   ; released (?:in)?to the public domain
public-domain   ; placed public domain     ; (?:has been |is |are )?placed in the public domain
cc-by           ; creative attribution     ; this work is licensed under a creative commons attribution [1-4] [05] (?:international|unported|generic) license
cc-by-sa        ; creative sharealike      ; this work is licensed under a creative commons attribution sharealike [1-4] [05] (?:international|unported|generic) license
cc0-1           ; waived copyright         ; to the extent possible under law .{1,200} has waived all copyright and related or neighboring rights
proprietary     ; rights reserved          ; all rights reserved
proprietary     ; proprietary confidential ; (?:proprietary and confidential|confidential and proprietary)
proprietary     ; reproduction prohibited  ; (?:unauthorized )?(?:reproduction|copying)(?: or distribution)? (?:of this \\w+ )?(?:is )?(?:strictly )?prohibited
non-commercial  ; non commercial only      ; for (?:personal and )?non commercial use only
non-commercial  ; noncommercial only       ; for (?:personal and )?noncommercial use only
"""

#: How a statement leads to a licence name.
LEAD = r"(?:licensed|released|distributed|available|published|provided|covered|issued|shared) under (?:a |an |the )?(?:terms (?:and conditions )?of )?(?:a |an |the )?"

#: Confidence of a detection by the kind of its rule, from the best rank on.
RANKS = {"phrase": 1.0, "sentence": 0.95, "tag": 0.95, "statement": 0.9, "name": 0.6}

#: Spellings that count as one.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed"}


class Rule(NamedTuple):
    label: str
    kind: str
    rank: int
    keywords: frozenset[str]
    find: re.Pattern


def _rule(label: str, kind: str, keywords: str, expression: str) -> Rule:
    # Whole words only; looking ahead finds places that overlap as well.
    found = re.compile(f"(?<= )(?=({expression}) )".encode())
    return Rule(label, kind, list(RANKS).index(kind), frozenset(SPELLINGS.get(w, w) for w in keywords.split()), found)


def _table(text: str) -> Iterator[tuple[str, str, str]]:
    for line in text.strip().splitlines():
        label, keywords, expression = (field.strip() for field in line.split(";", 2))
        expression = re.sub(r"\{v\}(\d)", r"(?:(?:version |v )?\1|v\1)", expression)
        yield label, keywords, expression.replace("{z}", "(?: 0)?")


def signature_rules(phrases: Mapping[str, str] = PHRASES) -> list[Rule]:
    """All rules: the phrases, sentences, and for each licence its tag, statements that lead to its name, and the name alone."""
    rules = [_rule(label, "phrase", phrase, re.escape(phrase)) for phrase, label in phrases.items()]
    rules += [_rule(label, "sentence", keywords, expression) for label, keywords, expression in _table(SENTENCES)]
    names = list(_table(NAMES))
    for label in dict.fromkeys(label for label, _, _ in names):
        tag = re.sub(r"\W", " ", label)
        rules.append(_rule(label, "tag", "spdx identifier " + tag, f"spdx license identifier {tag}(?: 0)?(?: only| or later)?"))
    rules += [_rule(label, "statement", "under " + keywords, LEAD + f"(?:{expression})") for label, keywords, expression in names]
    rules += [_rule(label, "name", keywords, expression) for label, keywords, expression in names]
    return rules


class Detection(NamedTuple):
    label: str
    kind: str
    first_word: int
    last_word: int
    rank: int


def without_contained(found: list[Detection]) -> list[Detection]:
    """Detections that no other one of the same or a better rank contains; phrases stay."""
    kept, reach = [], [-1] * len(RANKS)
    for d in sorted(found, key=lambda d: (d.first_word, -d.last_word, d.rank, d.label)):
        if d.kind == "phrase" or max(reach[: d.rank + 1]) < d.last_word:
            kept.append(d)
        reach[d.rank] = max(reach[d.rank], d.last_word)
    return kept


class Scanner:
    """Tries rules on texts that contain their keywords."""

    def __init__(self, rules: list[Rule]):
        self.keywords = sorted(set().union(*(r.keywords for r in rules)))
        place = {word: k for k, word in enumerate(self.keywords)}
        spelled = self.keywords + [other for other, word in SPELLINGS.items() if word in place]
        data, offsets = words.text_bytes(pa.array(spelled))
        hashes = words.hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.meant = np.array([place[SPELLINGS.get(w, w)] for w in spelled])[order]
        # A rule is looked up by its longest keyword, usually the rarest.
        self.by_keyword: dict[int, list[tuple[set[int], Rule]]] = defaultdict(list)
        for rule in rules:
            needed = {place[w] for w in rule.keywords}
            self.by_keyword[max(needed, key=lambda k: (len(self.keywords[k]), k))].append((needed, rule))

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, list[Rule]]]:
        """Texts that contain all keywords of a rule, with those rules."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hits = np.flatnonzero(self.hashes[at] == hashes)
        text = np.searchsorted(offsets, hits, "right") - 1
        pairs = np.unique(text * len(self.keywords) + self.meant[at[hits]])
        present: dict[int, set[int]] = defaultdict(set)
        for pair in pairs.tolist():
            present[pair // len(self.keywords)].add(pair % len(self.keywords))
        for k, found in present.items():
            rules = [rule for word in found for needed, rule in self.by_keyword.get(word, ()) if needed <= found]
            if rules:
                yield k, rules

    def scan(self, said: list[bytes], rules: list[Rule]) -> list[Detection]:
        """What the rules find in the words of one text."""
        exact = text = b" " + b" ".join(said) + b" "
        for other, word in SPELLINGS.items():  # of equal length, so places stay
            text = text.replace(f" {other} ".encode(), f" {word} ".encode())
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        found = []
        for rule in rules:
            spans = [match.span(1) for match in rule.find.finditer(exact if rule.kind == "phrase" else text)]
            if spans:
                first, last = np.searchsorted(spaces, np.array(spans).T - [[0], [1]])
                found.extend(Detection(rule.label, rule.kind, a - 1, b - 1, rule.rank) for a, b in zip(first.tolist(), last.tolist()))
        return without_contained(found)


FOUND = "doc_id long, n_words long, found array<struct<label: string, kind: string, first_word: long, last_word: long>>"
_FOUND_TYPE = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))


def find_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Of each text the number of words and all licence detections, with the places of their first and last words from 0."""
    phrases = dict(phrases)

    def make():
        scanner = Scanner(signature_rules(phrases))

        def work(batch: pa.RecordBatch):
            data, offsets = words.text_bytes(batch.column("text"))
            data = words.lower(data)
            starts, ends, of = words.word_spans(data, offsets, words.ALPHANUMERIC)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for k, rules in scanner.candidates(words.hash_spans(data, starts, ends), of):
                raw, base = data[offsets[k] : offsets[k + 1]].tobytes(), offsets[k]
                said = [raw[a:b] for a, b in zip((starts[of[k] : of[k + 1]] - base).tolist(), (ends[of[k] : of[k + 1]] - base).tolist())]
                found[k] = [d._asdict() for d in scanner.scan(said, rules)]
            return batch.column("doc_id"), pa.array(np.diff(of)), pa.array(found, _FOUND_TYPE)

        return work

    return map_texts(identified(docs), FOUND, make)


def licence_labels(found: DataFrame) -> DataFrame:
    """The labels of each text, and where its phrases stand; ``score`` is the confidence of the best detection."""
    phrases = F.filter("found", lambda d: d.kind == "phrase")
    confidence = F.create_map(*(F.lit(x) for pair in RANKS.items() for x in pair))

    def joined(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d.first_word)).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d.first_word)).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda d: F.element_at(confidence, d.kind))), F.lit(0.0)).alias("score"),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    return licence_labels(find_licences(read_table(spark, folder, "documents")))
