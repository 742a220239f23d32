"""Find license wording in texts with templates whose regions may be left out or replaced.

A template is plain wording with two kinds of marks:

* ``[[...]]`` encloses a region that a text may leave out;
* ``<<n>>`` stands for up to ``n`` words of any kind, such as a holder's name.

All other words are mandatory and must stand in a text exactly so, whatever the
case of A to Z and the punctuation.  Each template becomes a small automaton over
words, and one walk along a text runs all of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.pieces import utf8, words_of
from adlens.llm.words import groups

# Names by which a text refers to a license, by label.
MENTIONS = {
    "apache": "Apache License",
    "cc-by": "CC BY",
    "gpl": "GNU General Public License",
    "mit": "MIT License",
}

# Notices and terms that put a text under one license, by label.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. [[[[3.]] Neither the name of <<12>> nor the names of
        <<3>> contributors may be used to endorse or promote products derived from this software without specific
        prior written permission.]]""",
    "cc-by-4.0": "[[licensed under]] CC BY 4.0",
    "cc-by-nc": "CC BY-NC [[4.0]]",
    "cc-by-nc-nd": "CC BY-NC-ND [[4.0]]",
    "cc-by-nc-sa": "CC BY-NC-SA [[4.0]]",
    "cc-by-nd": "CC BY-ND [[4.0]]",
    "cc-by-sa": "CC BY-SA [[4.0]]",
    "gpl-2.0": """under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]],
        [[either]] version 2""",
    "gpl-3.0": """under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]],
        [[either]] version 3""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit-terms": """Permission is hereby granted, free of charge, to any person obtaining a copy of <<6>> (the "Software"),
        to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice [[(including the next paragraph)]] shall be included in all copies or substantial portions
        of the Software.""",
}

_MARKS = re.compile(r"(\[\[|\]\]|<<\d+>>)")


@dataclass(frozen=True)
class Wording:
    """A template's automaton: for each state, the states after a given word and after any word."""

    after_word: tuple[dict[bytes, tuple[int, ...]], ...]
    after_any: tuple[tuple[int, ...], ...]
    start: tuple[int, ...]
    end: int
    mandatory: int


def compiled(template: str) -> Wording:
    """The automaton of a template; it must begin and end with words, and at least one must be mandatory."""
    words: list[dict[bytes, int]] = [{}]
    free: list[int | None] = [None]
    skips: list[set[int]] = [set()]
    opened, mandatory = [], 0

    def state() -> int:
        words.append({}), free.append(None), skips.append(set())
        return len(words) - 1

    at = 0
    for part in _MARKS.split(template):
        if part == "[[":
            opened.append(at)
            # What follows may be skipped, so it must not share states with what precedes.
            skips[at].add(state())
            at = len(words) - 1
        elif part == "]]":
            end = state()
            skips[at].add(end)
            skips[opened.pop()].add(end)
            at = end
        elif part.startswith("<<"):
            region = [at := at] + [state() for _ in range(int(part[2:-2]))]
            end = state()
            for here, following in zip(region, region[1:]):
                free[here] = following
            for here in region:
                skips[here].add(end)
            at = end
        else:
            for word in (w for piece in words_of(part.encode()) for w in piece):
                words[at][word] = following = state()
                mandatory += not opened
                at = following

    def reached(first: int) -> tuple[int, ...]:
        found, todo = {first}, [first]
        while todo:
            new = skips[todo.pop()] - found
            found |= new
            todo += new
        return tuple(sorted(found))

    start = reached(0)
    if opened or not mandatory or at in start or any(free[s] is not None for s in start):
        raise ValueError("a template needs closed regions, a mandatory word and a word to begin with")
    return Wording(
        tuple({w: reached(s) for w, s in row.items()} for row in words),
        tuple(() if s is None else reached(s) for s in free),
        start,
        at,
        mandatory,
    )


class Scanner:
    """All templates at once: finds where the wording of each stands in a text."""

    def __init__(self, templates: dict[str, str]):
        self.labels = list(templates)
        self.wordings = [compiled(t) for t in templates.values()]
        # Templates whose wording can begin with a word.
        self.openers: dict[bytes, list[int]] = {}
        for i, wording in enumerate(self.wordings):
            for word in {w for s in wording.start for w in wording.after_word[s]}:
                self.openers.setdefault(word, []).append(i)

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[str, int, int]]]:
        """Number of words, and label, first and last word of every place, in order of their first word.

        A place extends to the last word that its template accepts.  Where
        several first words lead to the same replaced region, the place begins
        with the first of them.
        """
        found: dict[tuple[int, int], int] = {}
        active: dict[tuple[int, int], int] = {}  # (template, state): the place's first word
        at = 0
        for words in words_of(text):
            for at, word in enumerate(words, at):
                if active or word in self.openers:
                    active = self._step(active, word, at, found)
            at += len(words) > 0
        places = sorted((first, last, self.labels[i]) for (i, first), last in found.items())
        return at, [(label, first, last) for first, last, label in places]

    def _step(self, active: dict, word: bytes, at: int, found: dict) -> dict:
        reached: dict[tuple[int, int], int] = {}
        # Places begun earlier go first, so a state keeps its earliest first word.
        for (i, state), first in sorted(active.items(), key=lambda a: a[1]):
            wording = self.wordings[i]
            for following in (*wording.after_word[state].get(word, ()), *wording.after_any[state]):
                reached.setdefault((i, following), first)
        for i in self.openers.get(word, ()):
            wording = self.wordings[i]
            for state in wording.start:
                for following in wording.after_word[state].get(word, ()):
                    reached.setdefault((i, following), at)
        for i in {i for i, _ in reached}:
            first = reached.get((i, self.wordings[i].end))
            if first is not None:
                found[i, first] = at
        return reached


def find_licenses(docs: DataFrame, mentions: dict[str, str] = MENTIONS, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` and ``score`` for every row of ``docs``, from its whole text.

    ``places`` lists the label, the kind (``mention`` or ``notice``) and the
    first and last word (from 0) of all wording found.  ``score`` is 0 without
    any, and nears 1 with the number of mandatory words of the longest wording
    found: a bare name of two words gives 2/3, a whole notice more.  Null and
    empty texts have no words and no places.
    """
    kinds = ["mention"] * len(mentions) + ["notice"] * len(notices)
    labels = [*mentions, *notices]
    scanner = Scanner({i: t for i, t in enumerate([*mentions.values(), *notices.values()])})
    shared = docs.sparkSession.sparkContext.broadcast(scanner)
    place = pa.struct([("label", pa.string()), ("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def run(batches):
        for batch in batches:
            for a, b in groups(batch.column(1)):
                part, counts, places, scores = batch.slice(a, b - a), [], [], []
                for text in utf8(part.column(1)):
                    n, found = shared.value.scan(text)
                    longest = max((shared.value.wordings[i].mandatory for i, _, _ in found), default=0)
                    counts.append(n)
                    places.append([{"label": labels[i], "kind": kinds[i], "first": first, "last": last} for i, first, last in found])
                    scores.append(longest / (longest + 1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(scores, pa.float64())], ["doc_id", "n_words", "places", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, places array<struct<label string, kind string, first long, last long>>, score double")
