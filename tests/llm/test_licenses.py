"""Licence templates against regular expressions and hand-made texts."""

import random
import re

import pytest

from songbook.llm.licenses import PHRASES, TEMPLATES, Automaton, scan, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _compiled(**templates):
    automaton = Automaton()
    for label, template in templates.items():
        automaton.add(label, template)
    return automaton.compile()


def test_words_match_their_definition():
    rnd = random.Random(2)
    for _ in range(300):
        text = "".join(rnd.choices("aZz09 ,.-_\n\x7f\x00éÉ漢🙂`{", k=30))
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        assert [w.decode() for w in words(text)] == WORD.findall(lowered)


def test_regions():
    found = _compiled(a="the <<optional>>very <<optional>>old<<end>><<end>> house of <<any 1-3>> stands").matches
    for text in ["The house of Usher stands", "the very house, of A. B. stands!", "THE VERY OLD HOUSE OF x y z STANDS"]:
        assert found(words(text)) == [("a", 0, len(words(text)))]
    for text in ["the old house of x stands", "the house of stands", "the house of a b c d stands", "the house of x stood", ""]:
        assert found(words(text)) == []


def test_random_templates_match_as_patterns():
    rnd = random.Random(7)
    for _ in range(150):
        template, pattern = "a ", "a "
        for _ in range(rnd.randint(1, 5)):
            word = rnd.choice("abc")
            kind = rnd.randrange(3)
            template += [f"{word} ", f"<<optional>>{word} <<end>>", "<<any 0-2>> "][kind]
            pattern += [f"{word} ", f"(?:{word} )?", "(?:\\w+ ){0,2}"][kind]
        text = rnd.choices("abcd", k=12)
        expected = []
        for start in range(12):
            ends = [n for n in range(1, 13 - start) if re.fullmatch(pattern, " ".join(text[start:start + n]) + " ")]
            expected += [("t", start, max(ends))] if ends else []
        assert _compiled(t=template).matches([w.encode() for w in text]) == expected


def test_malformed_templates_are_refused():
    with pytest.raises(ValueError):
        _compiled(a="<<any 0-3>> begins with anything")
    with pytest.raises(ValueError):
        _compiled(a="never <<optional>>closed")


def test_scan(spark):
    docs = [(1, "Licensed under CC BY-NC 4.0."), (2, "x All rights reserved. all Rights-Reserved"), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 3."), (6, "general public licenses"),
            (7, "word " * 30000 + "cc by"), (7, "Licensed under the Apache License, Version 2.0."), (None, "Released under the MIT License.")]
    rows = scan(spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as score"), PHRASES | TEMPLATES).collect()
    got = [(r.doc_id, r.n_words, [(m.label, m.first) for m in r.matches], round(r.score, 2)) for r in rows]
    assert sorted(got, key=str) == sorted([
        (1, 7, [("cc-by-nc", 0), ("cc-by", 2), ("cc-by-nc", 2)], 1.0), (2, 7, [("reserved", 1), ("reserved", 4)], 0.86), (3, 0, [], 0.0),
        (4, 0, [], 0.0), (5, 12, [("gpl-notice", 0), ("gpl-notice", 3), ("gpl", 7)], 1.0), (6, 3, [], 0.0),
        (7, 30002, [("cc-by", 30000)], 0.0), (7, 8, [("apache-2.0", 0)], 1.0),
        (None, 5, [("mit-notice", 0), ("mit-notice", 1)], 1.0)], key=str)
