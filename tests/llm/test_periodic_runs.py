"""Runs of repeated words against a search of every period of every text."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from songbook.llm import periodic_runs as pr


def brute(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(24, 3 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    words = []
    for _ in range(rng.randrange(8)):
        if rng.random() < 0.5:
            part = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.choice([1, 2, 5, 9, 20]))]
            words += (part * 10)[:rng.randrange(len(part), len(part) * 8)]
        elif words and rng.random() < 0.6:
            at = rng.randrange(len(words))
            words += words[at:at + rng.randrange(70)]
        else:
            words += [f"w{rng.randrange(100)}" for _ in range(rng.randrange(9))]
    return words


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 1 << 40))
def test_word_numbers_equal_the_search(seed):
    texts = [made_up_text(random.Random(seed + i)) for i in range(3)]
    numbers = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], np.int64)
    starts = np.cumsum([0, *map(len, texts)])
    want = [(s + int(starts[i]), n, p) for i, t in enumerate(texts) for s, n, p in brute(t)]
    assert [tuple(r) for r in pr.runs_of_texts(words, np.repeat(np.arange(3), [len(t) for t in texts])).tolist()] == want


def test_whole_texts_with_odd_rows(spark):
    rng = random.Random(11)
    texts = [" ".join(made_up_text(rng)) for _ in range(200)]
    texts += [None, "", " \t\n ", "a\x0ba " * 40, "ü\x1c " * 30, "no run here", texts[3], texts[3]]
    texts.append(" ".join(f"w{i}" for i in range(60_000)) + " " + "tail of it " * 50_000)
    rows = [(None if i % 50 == 7 else i // 2, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    got = sorted(map(repr, pr.find_runs(docs).collect()))
    want = []
    for doc_id, text, _, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = brute(words) if len(words) < 10_000 else [(60_000, 150_000, 3)]
        inside = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in inside)
        runs = ", ".join(f"Row(start={s}, length={n}, period={p})" for s, n, p in runs)
        want.append(f"Row(doc_id={doc_id}, n_words={len(words)}, runs=[{runs}], collapsed={kept!r})")
    assert got == sorted(want)
    assert pr.find_runs(docs.limit(0)).count() == 0
