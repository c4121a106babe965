"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period ``q`` that is at least three
periods and 24 words long and that no neighbouring word continues.

Runs are found on a grammar instead of the plain text.  Re-Pair replaces
repeated pairs of symbols by new ones until none repeats; the rest is paired up
until one symbol is left.  A run lies across the seam between the two halves of
exactly one symbol in the derivation of the text, so each symbol is searched
once at its own seam, however often it occurs.  What is found there is carried
to all places the symbol derives, and of overlapping finds with one period only
the largest remains.

In a run every eight words in a row occur twice, so words for which that is
untrue never enter the grammar.  Texts don't depend on each other, and a task
holds a few megabytes of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MIN_WORDS = 24
MIN_PERIODS = 3
#: Any run has this many words in a row twice.
GRAM = 8
#: Text bytes handled together; a longer text is handled alone.
PIECE_BYTES = 4_000_000
_CHUNK = 1 << 20
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class Grammar:
    """Symbols made from pairs; the first ``n_words`` symbols are words.

    ``left`` and ``right`` are the halves of a symbol, ``length`` its number of
    words and ``at`` a place in the text that it derives.  ``roots`` derive the
    groups of the text, and ``rounds`` are the ranges of symbols made together.
    """

    def __init__(self, words: np.ndarray, group: np.ndarray):
        n = int(words.max(initial=-1)) + 1
        self.n_words, self.rounds = n, []
        self.left = self.right = np.full(n, -1)
        self.length, self.at = np.ones(n, np.int64), np.zeros(n, np.int64)
        symbols, at = words.astype(np.int64), np.arange(len(words))
        while True:
            inside = group[1:] == group[:-1]
            if not inside.any():
                break
            chosen = self._pairs(symbols, inside, group)
            first, second = symbols[chosen], symbols[chosen + 1]
            _, example, number = np.unique(first * len(self.left) + second, return_index=True, return_inverse=True)
            size = len(self.left)
            self.rounds.append((size, size + len(example)))
            self.left = np.concatenate((self.left, first[example]))
            self.right = np.concatenate((self.right, second[example]))
            self.length = np.concatenate((self.length, self.length[first[example]] + self.length[second[example]]))
            self.at = np.concatenate((self.at, at[chosen[example]]))
            symbols[chosen] = size + number
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            symbols, at, group = symbols[kept], at[kept], group[kept]
        self.roots, self.root_at = symbols, at

    def _pairs(self, symbols: np.ndarray, inside: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Positions of pairs to replace at once: repeated ones that are more frequent than the
        pairs they overlap, or, if none repeats, every other pair of each group."""
        _, kind, counts = np.unique(np.where(inside, symbols[:-1] * len(self.left) + symbols[1:], -1),
                                    return_inverse=True, return_counts=True)
        scattered = (np.arange(len(counts), dtype=np.uint64) * _BASE) >> np.uint64(8)
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((scattered, np.log2(counts).astype(np.int64)))] = np.arange(1, len(counts) + 1)
        weight = np.where(inside & (counts[kind] > 1), rank[kind], 0)
        index = np.arange(len(weight))
        new = np.concatenate(([True], weight[1:] != weight[:-1]))
        weight[(index - np.maximum.accumulate(np.where(new, index, 0))) % 2 == 1] = 0  # "a a a" holds one pair
        around = np.concatenate(([0], weight, [0]))
        chosen = np.flatnonzero((weight > around[:-2]) & (weight > around[2:]))
        if len(chosen):
            return chosen
        first = np.concatenate(([True], ~inside))
        place = np.arange(len(symbols))
        return np.flatnonzero(inside & ((place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0)[:-1])


def _equal_ahead(words: np.ndarray, i: int, j: int, most: int) -> int:
    """How many of the words from ``i`` and ``j`` on agree, ``most`` at the most."""
    done, step = 0, 64
    while done < most:
        size = min(step, most - done)
        differ = words[i + done:i + done + size] != words[j + done:j + done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + size, step * 2
    return most


def _seam_runs(words: np.ndarray, backwards: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Rows ``symbol, start in it, length, period`` of the runs across each symbol's seam.

    A run across a seam holds two equal halves of one period that end, meet or
    begin there.  Sums of hashed words sort out nearly all other periods; what is
    left is compared word by word.
    """
    powers = np.full(len(words) + 1, _BASE | np.uint64(1))
    powers[0] = 1
    powers = np.cumprod(powers)
    hashed = (words.astype(np.uint64) + np.uint64(1)) * _MIX
    hashed ^= hashed >> np.uint64(29)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashed * powers[:len(words)])))
    symbols = np.flatnonzero(grammar.length >= MIN_WORDS)
    low, high = grammar.at[symbols], grammar.at[symbols] + grammar.length[symbols]
    seam = low + grammar.length[grammar.left[symbols]]
    ends = np.cumsum(grammar.length[symbols] // MIN_PERIODS)
    found = []
    for start in range(0, int(ends[-1]) if len(ends) else 0, _CHUNK):
        at = np.arange(start, min(start + _CHUNK, int(ends[-1])))
        node = np.searchsorted(ends, at, side="right")
        period = at - np.where(node > 0, ends[node - 1], 0) + 1
        for periods_before in (2, 1, 0):
            square = seam[node] - periods_before * period
            ok = np.flatnonzero((square >= low[node]) & (square + 2 * period <= high[node]))
            s, p = square[ok], period[ok]
            same = (sums[s + p] - sums[s]) * powers[p] == sums[s + 2 * p] - sums[s + p]
            found.append(np.stack((node[ok][same], p[same], s[same])))
    runs: list[tuple] = []
    here: list[tuple] = []
    current = -1
    candidates = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    for n, p, s in candidates[:, np.lexsort(candidates[::-1])].T.tolist():
        if n != current:
            current, here = n, []
        if any(p % q == 0 and a <= s and s + 2 * p <= b for a, b, q in here):
            continue  # a multiple of the period of a run that is known already
        lo, hi = int(low[n]), int(high[n])
        ahead = _equal_ahead(words, s, s + p, hi - p - s)
        last = len(words) - 1
        behind = _equal_ahead(backwards, last - s + 1, last - s - p + 1, s - lo) if ahead else 0
        a, b = s - behind, s + ahead + p
        if ahead >= p:
            here.append((a, b, p))
            if b - a >= max(MIN_WORDS, MIN_PERIODS * p):
                runs.append((symbols[n], a - lo, b - a, p))
    return np.array(runs, np.int64).reshape(-1, 4)


def _everywhere(runs: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Rows ``start, length, period`` of the runs at every place their symbols derive."""
    count = np.bincount(runs[:, 0], minlength=len(grammar.left))
    first = np.cumsum(count) - count
    wanted = count > 0
    for a, b in grammar.rounds:
        wanted[a:b] |= wanted[grammar.left[a:b]] | wanted[grammar.right[a:b]]
    placed = [np.empty((0, 3), np.int64)]
    symbols, at = grammar.roots, grammar.root_at
    while len(symbols):
        keep = wanted[symbols]
        symbols, at = symbols[keep], at[keep]
        n = count[symbols]
        which = np.repeat(first[symbols] - np.cumsum(n) + n, n) + np.arange(n.sum())
        placed.append(np.stack((np.repeat(at, n) + runs[which, 1], runs[which, 2], runs[which, 3]), axis=1))
        pairs = symbols >= grammar.n_words
        symbols, at = symbols[pairs], at[pairs]
        at = np.concatenate((at, at + grammar.length[grammar.left[symbols]]))
        symbols = np.concatenate((grammar.left[symbols], grammar.right[symbols]))
    return np.concatenate(placed)


def _largest(runs: np.ndarray) -> np.ndarray:
    """Of the finds with one period that overlap by it, the largest; of equal stretches, the smallest period."""
    start, length, period = runs.T
    runs = runs[np.lexsort((-length, start, period))]
    start, length, period = runs.T
    reach = start + length + period * (int((start + length).max(initial=0)) + 1)
    known = np.concatenate(([-1], np.maximum.accumulate(reach)[:-1])) if len(runs) else reach
    runs = runs[reach > known]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate(([True], ~again))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _in_repeated_grams(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word belongs to some ``GRAM`` words in a row that its text holds twice."""
    n = len(words) - GRAM + 1
    covered = np.zeros(len(words), bool)
    if n < 2:
        return covered
    total = text[:n].astype(np.uint64) * _MIX
    for i in range(GRAM):
        total = total * _BASE + words[i:i + n].astype(np.uint64) + np.uint64(1)
        total ^= total >> np.uint64(31)
    total[text[:n] != text[GRAM - 1:]] = 0
    order = np.argsort(total, kind="stable")
    same = (total[order][1:] == total[order][:-1]) & (total[order][1:] != 0)
    edges = np.zeros(len(words) + 1, np.int64)
    again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    edges[again] += 1
    edges[again + GRAM] -= 1
    return np.cumsum(edges)[:-1] > 0


def runs_of_texts(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of word numbers; ``text`` (rising) tells texts apart."""
    at = np.flatnonzero(_in_repeated_grams(words, text))
    if not len(at):
        return np.empty((0, 3), np.int64)
    group = np.cumsum(np.concatenate(([0], (np.diff(at) > 1) | (np.diff(text[at]) > 0))))
    at = at[np.bincount(group)[group] >= MIN_WORDS]
    if not len(at):
        return np.empty((0, 3), np.int64)
    group = np.cumsum(np.concatenate(([0], (np.diff(at) > 1) | (np.diff(text[at]) > 0))))
    kept = np.unique(words[at], return_inverse=True)[1]
    grammar = Grammar(kept, group)
    runs = _largest(_everywhere(_seam_runs(kept, kept[::-1].copy(), grammar), grammar))
    runs[:, 0] = at[runs[:, 0]]
    return runs


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(t) if (t := x.as_py()) else 0 for x in batch.column("text")], np.int64)
        part = np.cumsum(sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    Words are what ASCII white space separates, numbered from 0 and compared as
    written.  ``runs`` is sorted by start, then period.  ``collapsed`` is the text
    without the words that a run holds after its first period, joined by single
    spaces.  A null text has no words; rows are independent, so ids may be null
    or repeated.  Further columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            texts = [(t or b"").split() for t in piece.column("text").cast(pa.binary()).to_pylist()]
            numbers: dict[bytes, int] = {}
            counts = np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, counts.sum())
            first = np.cumsum(counts) - counts
            text = np.repeat(np.arange(len(texts)), counts)
            runs = runs_of_texts(words, text)
            owner = text[runs[:, 0]]
            kept = np.ones(len(words), bool)
            for start, length, period in runs.tolist():
                kept[start + period:start + length] = False
            joined = [b" ".join(t) for t in texts]
            for i in np.unique(owner).tolist():
                joined[i] = b" ".join(compress(texts[i], kept[first[i]:first[i] + counts[i]]))
            runs[:, 0] -= first[owner]
            columns = [dict(zip(RUN.names, r)) for r in runs.tolist()]
            edges = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(arrow.field(0).type), pa.array(counts),
                 pa.array([columns[a:b] for a, b in zip(edges, edges[1:])], arrow.field(2).type),
                 pa.array(joined, pa.binary()).cast(pa.string()).cast(arrow.field(3).type)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
