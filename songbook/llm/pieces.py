"""Encoding to and decoding from subword pieces with a weighted transducer.

The normaliser, the pieces and the byte fallback of a BPE piece model are
compiled into one transducer.  Its states remember the last piece read.  An arc
that reads a piece exists only if merging would leave the two pieces apart, and a
text is a sequence of pieces under BPE exactly if that holds for all neighbours;
so composed with a text, the shortest path in the tropical semiring (arcs weigh
one each) is the model's own encoding, found in one pass.

No piece holds two characters side by side that the pieces never put there, so a
text is cut between all such pairs (each start of a word is one), its parts are
composed one at a time, and the paths of common ones are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_BPE, _NORMAL, _BYTE, _USER_DEFINED = 2, 1, 6, 4
_KEPT_PATHS, _KEPT_LENGTH = 400_000, 40
_NONE: dict[str, bool] = {}
#: Bits of the hash under which pairs of characters are looked up.
_PAIR_BITS = 22


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


def _pair_hashes(text: str) -> np.ndarray:
    """A hash of each character and the next one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _PAIR_BITS)


class Transducer:
    """A piece model, compiled."""

    def __init__(self, model: bytes):
        entries, settings = [], {}
        for key, value in _fields(model):
            if key == 1:
                entries.append(dict(_fields(value)))
            else:
                settings[key] = dict(_fields(value))
        trainer, normaliser = settings.get(2, {}), settings.get(3, {})
        if trainer.get(3, 1) != _BPE or normaliser.get(2) or normaliser.get(4, 1) or any(e.get(3) == _USER_DEFINED for e in entries):
            raise ValueError("only BPE models without character map, space removal and user-defined pieces are supported")
        self.prefix = SPACE if normaliser.get(3, 1) else ""
        self.pieces: dict[str, int] = {}
        #: The negated score of each piece: the least is merged first.
        self.costs: dict[str, float] = {}
        self.bytes = [0] * 256
        #: What each id stands for in a text.
        self.spelled = [b""] * len(entries)
        for i, entry in enumerate(entries):
            name = entry[1].decode()
            if entry.get(3, _NORMAL) == _NORMAL:
                self.pieces[name] = i
                self.costs[name] = -float(np.frombuffer(entry.get(2, bytes(4)), "<f4")[0])
                self.spelled[i] = name.replace(SPACE, " ").encode()
            elif entry[3] == _BYTE:
                value = int(name[1:-1], 16)
                self.bytes[value] = i
                self.spelled[i] = bytes([value])
        #: The id of each piece, and -1 for what only begins pieces.
        self.spellings = {name[:n]: -1 for name in self.pieces for n in range(1, len(name))} | self.pieces
        #: Whether some piece may hold a pair of characters, by its hash; pairs that share one only mean fewer cuts.
        self.inside = np.zeros(1 << _PAIR_BITS, bool)
        for name in self.pieces:
            self.inside[_pair_hashes(name)] = True
        #: Whether a piece may follow another, for the pairs met so far.
        self.arcs: dict[str, dict[str, bool]] = {}
        self.n_arcs = 0
        self.paths: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: str) -> list[str]:
        """Merges neighbours into the best-scored piece, leftmost first, until none is left."""
        cost, parts = self.costs.get, list(text)
        costs = [cost(a + b, inf) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < inf:
            at = costs.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], inf)
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], inf)
        return parts

    def _arc(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before`` (nothing at the start of a word)."""
        if self.n_arcs > 4 * _KEPT_PATHS:
            self.arcs.clear()
            self.n_arcs = 0
        self.n_arcs += 1
        known = self._merged(before + piece) == ([before, piece] if before else [piece])
        self.arcs.setdefault(before, {})[piece] = known
        return known

    def _path(self, word: str) -> tuple[int, ...]:
        """The ids along the shortest path that reads ``word``.

        Only one path leads to each place in a word, so long pieces are tried
        first and a place that was left as a dead end is not entered again.
        """
        size, spellings, arcs = len(word), self.spellings, self.arcs
        reached = {0}
        trail: list[tuple[int, str, list[int]]] = []
        start, before = 0, ""
        while start < size:
            # The ends of the pieces that go on from here, shortest first; a character is always one.
            ends, end = [start + 1], start + 1
            while (known := spellings.get(word[start:end])) is not None:
                if known >= 0 and end > start + 1:
                    ends.append(end)
                end += 1
                if end > size:
                    break
            trail.append((start, before, ends))
            while True:
                start, before, ends = trail[-1]
                if not ends:
                    trail.pop()
                    continue
                end = ends.pop()
                if end in reached:
                    continue
                piece = word[start:end]
                follows = arcs.get(before, _NONE).get(piece)
                if follows or follows is None and self._arc(before, piece):
                    break
            reached.add(end)
            start, before = end, piece
        found: list[int] = []
        for piece in [before for _, before, _ in trail[1:]] + [before]:
            known = spellings.get(piece, -1)
            if known >= 0:
                found.append(known)
            else:
                found += [self.bytes[b] for b in piece.encode()]
        return tuple(found)

    def _parts(self, text: str) -> list[str]:
        """``text`` cut wherever no piece can go on."""
        cuts = np.flatnonzero(~self.inside[_pair_hashes(text)]) + 1
        return [text[start:end] for start, end in pairwise([0, *cuts.tolist(), len(text)])]

    def encode(self, text: str) -> list[int]:
        """The piece ids of a text."""
        if not text:
            return []
        words = self._parts(self.prefix + text.replace(" ", SPACE))
        if len(self.paths) > _KEPT_PATHS:
            self.paths.clear()
        paths, found = self.paths, []
        for word in words:
            path = paths.get(word)
            if path is None:
                path = self._path(word)
                if len(word) <= _KEPT_LENGTH:
                    paths[word] = path
            found += path
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space put before every text."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load(path: str) -> Transducer:
    """The transducer of a model file, compiled once per process."""
    with open(path, "rb") as file:
        return Transducer(file.read())


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _with_column(rows: DataFrame, name: str, kind: T.DataType, compute) -> DataFrame:
    """``rows`` with a new last column; ``compute`` makes it from a batch."""
    rows = rows.drop(name)
    schema = T.StructType([*rows.schema, T.StructField(name, kind)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                added = pa.array(compute(part), arrow.field(name).type)
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(part.columns, arrow)), added], schema=arrow)

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of ``text``; null for a null text, empty for an empty one.

    ``model`` is the path of a piece model (default: the one in TOKENIZER_DIR).
    """
    path = _model(model)

    def ids(batch: pa.RecordBatch) -> list:
        transducer = load(path)
        return [None if text is None else np.array(transducer.encode(text), np.int32) for text in batch.column("text").to_pylist()]

    return _with_column(docs.withColumn("text", F.col("text").cast("string")), "ids", T.ArrayType(T.IntegerType()), ids)


def decode(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``rows`` with ``decoded``, the text that ``ids`` stand for; null for a null list, while nulls in a list are skipped."""
    path = _model(model)

    def texts(batch: pa.RecordBatch) -> list:
        transducer = load(path)
        lists = (row.values for row in batch.column("ids"))
        return [None if ids is None else transducer.decode(ids.drop_null().to_numpy().tolist()) for ids in lists]

    return _with_column(rows, "decoded", T.StringType(), texts)
