"""Licence wording found with templates in which some regions may vary.

A template is plain text with two kinds of markup: ``<<optional>>...<<end>>``
holds wording that may be missing, and ``<<any 0-12>>`` stands for so many words
of any kind, such as a holder's name.  All templates are compiled into one
automaton over words.  Wording outside the markup must match word for word; case
and everything between words are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Short phrases, counted wherever they stand.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices and licence texts by label.
TEMPLATES = {
    "apache-2.0": "Licensed under <<optional>>the<<end>> Apache License<<optional>>, Version<<end>> 2.0",
    "mit-notice": "<<optional>>Released<<end>><<optional>>Licensed<<end>> under the MIT License",
    "cc-by-nc": "<<optional>>Licensed under<<end>> CC BY-NC <<optional>>4.0<<end>>",
    "gpl-notice": """<<optional>>This work is<<end>> licensed under the GNU <<optional>>Lesser<<end>><<optional>>Affero<<end>>
        General Public License<<optional>>, version <<any 1-1>><<end>>""",
    "isc": """Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be included
        in all copies or substantial portions of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
        the documentation and/or other materials provided with the distribution. <<optional>>3.<<end>>
        <<optional>>Neither the name of <<any 1-20>> nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.<<end>>""",
    "copyright": "Copyright <<optional>>(c)<<end>> <<any 1-12>> all rights reserved",
}

#: Lower-case ASCII letters, digits and all other alphabets' bytes stay; the rest separates words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_MARK = re.compile(r"<<(optional|end|any (\d+)-(\d+))>>")
_ANY = None


def words(text: bytes | str | None) -> list[bytes]:
    """The words of a text in lower case (A-Z only): runs of letters, digits and non-ASCII characters."""
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(_WORDS).split()


@dataclass
class Automaton:
    """Steps from state to state by word; state sets are worked out when first met."""

    #: Per state, its steps as (word or any, next state), and the states reached without a word.
    steps: list[list[tuple[bytes | None, int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)
    labels: dict[int, str] = field(default_factory=dict)

    def _state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, label: str, template: str) -> None:
        """Adds a template; it must begin with a word, not with words of any kind."""
        if not self.steps:
            self._state()
        at, opened, last = self._state(), [], 0
        self.free[0].append(at)

        def read(wording: str) -> None:
            nonlocal at
            for word in words(wording):
                following = self._state()
                self.steps[at].append((word, following))
                at = following

        for mark in _MARK.finditer(template):
            read(template[last:mark.start()])
            last = mark.end()
            if mark[1] == "optional":
                opened.append(at)
            elif mark[1] == "end":
                end = self._state()
                self.free[at].append(end)
                self.free[opened.pop()].append(end)
                at = end
            else:
                least, most = int(mark[2]), int(mark[3])
                end = self._state()
                for n in range(most + 1):
                    if n >= least:
                        self.free[at].append(end)
                    if n < most:
                        following = self._state()
                        self.steps[at].append((_ANY, following))
                        at = following
                at = end
        read(template[last:])
        if opened:
            raise ValueError(f"template {label} leaves an optional region open")
        self.labels[at] = label

    def compile(self) -> Compiled:
        return Compiled(self)


class Compiled:
    """The automaton with its state sets numbered and every step taken looked up once."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.vocabulary = {w for steps in automaton.steps for w, _ in steps if w is not _ANY}
        self.numbers: dict[frozenset[int], int] = {}
        self.sets: list[frozenset[int]] = []
        self.accepts: list[tuple[str, ...]] = []
        self.next: list[dict[bytes | None, int]] = []
        start = self._number({0})
        if any(w is _ANY for s in self.sets[start] for w, _ in automaton.steps[s]):
            raise ValueError("a template begins with words of any kind")
        self.first = {w for s in self.sets[start] for w, _ in automaton.steps[s]}

    def _number(self, states: set[int]) -> int:
        todo, reached = list(states), set(states)
        while todo:
            for state in self.automaton.free[todo.pop()]:
                if state not in reached:
                    reached.add(state)
                    todo.append(state)
        key = frozenset(reached)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.accepts.append(tuple(sorted({self.automaton.labels[s] for s in key if s in self.automaton.labels})))
            self.next.append({})
        return self.numbers[key]

    def _step(self, state: int, word: bytes) -> int:
        """The next state set, or -1 when no template goes on with this word."""
        word = word if word in self.vocabulary else _ANY
        known = self.next[state].get(word)
        if known is None:
            reached = {to for s in self.sets[state] for w, to in self.automaton.steps[s] if w is _ANY or w == word}
            known = self.next[state][word] = self._number(reached) if reached else -1
        return known

    def matches(self, text: list[bytes]) -> list[tuple[str, int, int]]:
        """``(label, first word, words)`` of every place where a template matches, at its greatest length."""
        found = []
        first = self.first
        for start in [i for i, word in enumerate(text) if word in first]:
            state, best = 0, {}
            for at in range(start, len(text)):
                state = self._step(state, text[at])
                if state < 0:
                    break
                for label in self.accepts[state]:
                    best[label] = at + 1 - start
            found += [(label, start, n) for label, n in sorted(best.items())]
        return found


def _covered(matches: list[tuple[str, int, int]]) -> int:
    """Words that lie in at least one match; matches are in order of their first word."""
    total = end = 0
    for _, start, n in matches:
        total += max(0, start + n - max(start, end))
        end = max(end, start + n)
    return total


_MATCHES = T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first", T.LongType()),
                                     T.StructField("length", T.LongType())]))


def scan(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """``doc_id, n_words, matches, score`` for every document.

    ``matches`` has the label, first word (from 0) and number of words of every
    place where a template matches; ``score`` is the share of words in such places.
    A null text has no words; repeated rows are returned as often as they occur.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("matches", _MATCHES), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for label, template in templates.items():
            automaton.add(label, template)
        compiled = automaton.compile()
        for batch in batches:
            sizes, found, scores = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                own = words(text.as_py())
                places = compiled.matches(own)
                sizes.append(len(own))
                found.append([{"label": label, "first": at, "length": n} for label, at, n in places])
                scores.append(_covered(places) / len(own) if own else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(found, arrow.field("matches").type), pa.array(scores, pa.float64())],
                                             schema=arrow)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)
