"""Training sequences of related documents, packed by lexical retrieval.

Documents are cut into token windows of full length; what is left of each is
packed with its neighbours.  These rests are sorted by subject, so that related
ones lie side by side, and packed in shards of bounded size.  A shard has an
inverted index with BM25 weights, whose token statistics cover the whole corpus.
One rest after the other is a seed: the unused rests that score best for all its
tokens fill its sequence, and the one that no longer fits is cut, its rest staying
available.  So sequences are full, and only the last tokens of a shard are left
over: they are cut at powers of two, lengths at which a sequence needs no padding.

A rest's subject is the pair of leaders it resembles most.  Leaders are a fixed
number of rests, picked by a hash; they only decide which rests meet in a shard.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songbook.llm.frames import saved

LENGTH = 2048
END_ID = 1
#: Tokens of a shard, and rests that stand for the subjects of the corpus.
SHARD_TOKENS, LEADERS = 2_000_000, 128
#: Tokens that more than this share of a shard's rests hold are common.
COMMON = 0.1
K1, B = 1.2, 0.75
#: Splits text as the byte-level vocabulary's own pre-tokenizer does.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
#: Bits of a key that count within a task.
_PLACE = 36
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level BPE vocabulary in ``folder``, as ranks."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(ids, return_counts=True)


@dataclass(frozen=True)
class _Corpus:
    """What BM25 weighs tokens by: the rests that hold each token, all rests, and their mean size."""

    spread: np.ndarray
    n: int
    mean: float

    def weights(self, term: np.ndarray, count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        idf = np.log1p((self.n - self.spread[term] + 0.5) / (self.spread[term] + 0.5))
        return idf * count * (K1 + 1) / (count + K1 * (1 - B + B * size / self.mean))


class _Index:
    """An inverted index of some rests: for each token the rests that hold it, with their weights.

    Tokens that many rests hold have a whole row of weights instead of a list.
    """

    def __init__(self, corpus: _Corpus, rests: list[np.ndarray]):
        found = [_terms(ids) for ids in rests]
        self.n = len(rests)
        row = np.repeat(np.arange(self.n), [len(t) for t, _ in found])
        term = np.concatenate([t for t, _ in found]).astype(np.int64)
        sizes = np.array([len(ids) for ids in rests])
        weight = corpus.weights(term, np.concatenate([c for _, c in found]), sizes[row])
        order = np.argsort(term, kind="stable")
        _, number, size = np.unique(term, return_inverse=True, return_counts=True)
        self.terms = np.split(number, np.cumsum([len(t) for t, _ in found])[:-1])
        self.row, self.weight, self.size, self.first = row[order], weight[order], size, np.cumsum(size) - size
        common = size > COMMON * self.n
        self.place = np.where(common, np.cumsum(common) - 1, -1)
        self.whole = np.zeros((int(common.sum()), self.n))
        on = common[number]
        self.whole[self.place[number[on]], row[on]] = weight[on]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every rest for all distinct tokens of the seed."""
        terms = self.terms[seed]
        place = self.place[terms]
        rare = terms[place < 0]
        first, size = self.first[rare], self.size[rare]
        entries = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        total = np.bincount(self.row[entries], self.weight[entries], self.n).astype(np.float64, copy=False)
        for at in place[place >= 0].tolist():
            total += self.whole[at]
        return total

    def neighbours(self, seed: int, left: np.ndarray, wanted: int) -> list[int]:
        """The best rests with unused tokens, the seed aside, until these are ``wanted`` in number or none is left."""
        scores = np.where(left > 0, self.scores(seed), -1.0)
        scores[seed] = -1.0
        most = 32
        while True:
            most = min(most, self.n)
            best = np.argpartition(-scores, most - 1)[:most]
            best = best[np.lexsort((best, -scores[best]))]
            best = best[scores[best] >= 0]
            if most == self.n or left[best].sum() >= wanted:
                return best.tolist()
            most *= 4


def _fill(index: _Index, sizes: np.ndarray, length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(rest, start, length)`` that cover rests of the given sizes once."""
    left, total = sizes.copy(), int(sizes.sum())
    for seed in range(len(sizes)):
        while left[seed] and total >= length:
            chosen, space = [], length
            for piece in [seed, *index.neighbours(seed, left, length - int(left[seed]))]:
                taken = min(space, int(left[piece]))
                chosen.append((piece, int(sizes[piece] - left[piece]), taken))
                left[piece] -= taken
                space -= taken
                if not space:
                    break
            total -= length
            yield chosen
    # what is left is shorter than a sequence
    sequence = [(p, int(sizes[p] - left[p]), int(left[p])) for p in np.flatnonzero(left).tolist()]
    while total:
        space, part = 1 << (total.bit_length() - 1), []
        total -= space
        while space:
            p, start, n = sequence.pop(0)
            part.append((p, start, min(n, space)))
            if n > space:
                sequence.insert(0, (p, start + space, n - space))
            space -= min(n, space)
        yield part


def pack(rests: list[np.ndarray], corpus: _Corpus | None = None, length: int = LENGTH) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces ``(rest, start, length)`` that cover every token once.

    ``rests`` are the token ids of texts shorter than ``length``; ``corpus`` has the
    statistics to weigh tokens by (default: those of ``rests``).
    """
    if not rests:
        return
    sizes = np.array([len(ids) for ids in rests], np.int64)
    if corpus is None:
        corpus = _Corpus(np.bincount(np.concatenate([_terms(ids)[0] for ids in rests])), len(rests), sizes.mean())
    yield from _fill(_Index(corpus, rests), sizes, length)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


_CUT = pa.schema([*_PIECES, ("key", pa.int64()), ("ids", pa.binary()), ("terms", pa.binary()), ("counts", pa.binary())])
_CUT_COLUMNS = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'bigint'}" for f in _CUT)


def _cutter(folder: str, length: int):
    """Whole windows as finished rows, and the rest of each document with a key, its ids and its distinct tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(folder)
        window = key = TaskContext.get().partitionId() << _PLACE
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                    whole = len(ids) - len(ids) % length
                    for start in range(0, whole, length):
                        rows.append((doc_id, start, length, _crc(ids[start:start + length]), len(ids), window, 0, None, None, None, None))
                        window += 1
                    if whole < len(ids):
                        terms, counts = _terms(ids[whole:])
                        rows.append((doc_id, whole, len(ids) - whole, None, len(ids), None, None, key, ids[whole:].tobytes(),
                                     terms.astype("<u4").tobytes(), counts.astype("<u4").tobytes()))
                        key += 1
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CUT)], schema=_CUT)

    return run


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), "<u4")


def _corpus_of(rests: DataFrame) -> _Corpus:
    """Token statistics of all rests; the driver gets one number for each token of the vocabulary."""
    def spreads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4")
            found = np.bincount(terms, minlength=len(total))
            found[:len(total)] += total
            total = found
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counted = rests.select("terms").mapInArrow(spreads, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    spread = np.zeros(max(counted.column("term").to_pylist(), default=0) + 1, np.int64)
    spread[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    n, mean = rests.agg(F.count(F.lit(1)), F.avg("length")).first()
    return _Corpus(spread, n, mean or 1.0)


_RESTS = pa.schema([("subject", pa.int32()), ("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                    ("doc_tokens", pa.int64()), ("ids", pa.binary())])
_RESTS_COLUMNS = "subject int, key bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"


def _by_subject(rests: DataFrame, corpus: _Corpus) -> DataFrame:
    """``rests`` with the number of the two leaders that each scores best with."""
    leaders = rests.orderBy(F.xxhash64("key"), "key").limit(LEADERS).select("terms", "counts", "length").toArrow()
    weights = np.zeros((len(corpus.spread), max(1, len(leaders))), np.float32)
    for i, (terms, counts, size) in enumerate(zip(leaders["terms"], leaders["counts"], leaders["length"].to_pylist())):
        weights[_numbers(terms), i] = corpus.weights(_numbers(terms), _numbers(counts), size)
    shared = rests.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value[_numbers(terms)].sum(axis=0) for terms in batch.column("terms")]).reshape(batch.num_rows, -1)
            rows = np.arange(len(scores))
            first = scores.argmax(axis=1)
            scores[rows, first] = -1
            subject = pa.array((first * LEADERS + scores.argmax(axis=1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([subject, *(batch.column(f.name) for f in list(_RESTS)[1:])], schema=_RESTS)

    return rests.select("key", "doc_id", "start", "doc_tokens", "ids", "terms").mapInArrow(run, _RESTS_COLUMNS)


def _pack_shards(corpus: _Corpus, length: int, first_sequence: int):
    """Packs the rests of a partition, which come sorted by subject, one shard after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = first_sequence + (TaskContext.get().partitionId() << _PLACE)

        def packed(shard: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            rows, rests = [], [ids for *_, ids in shard]
            for pieces in pack(rests, corpus, length):
                offset = 0
                for rest, start, n in pieces:
                    doc_id, before, doc_tokens, ids = shard[rest]
                    rows.append((doc_id, before + start, n, _crc(ids[start:start + n]), doc_tokens, sequence, offset))
                    offset += n
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=_PIECES)

        shard, tokens = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")), map(_numbers, batch.column("ids"))):
                shard.append(row)
                tokens += len(row[-1])
                if tokens >= SHARD_TOKENS:
                    yield packed(shard)
                    shard, tokens = [], 0
        if shard:
            yield packed(shard)

    return run


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, length: int = LENGTH) -> DataFrame:
    """Packs all documents into sequences of ``length`` tokens; a row for each piece.

    A document is its text's token ids and then id 1, so a null or empty text is
    one token.  ``start`` and ``offset`` are the piece's place in its document and
    in its sequence.  A sequence shorter than ``length`` has a power of two of
    tokens.  Repeated rows are packed as often as they occur, and a null doc_id
    stays null.  ``tokenizer_folder`` holds the vocabulary (default: TOKENIZER_DIR).
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    cut = saved(rows.mapInArrow(_cutter(folder, length), _CUT_COLUMNS), "cut-documents")
    rests = cut.where("key is not null")
    corpus = _corpus_of(rests)
    sorted_rests = (saved(_by_subject(rests, corpus), "rests-by-subject").repartitionByRange("subject", "key")
                    .sortWithinPartitions("subject", "key"))
    columns = ", ".join(f"{f.name} bigint" for f in _PIECES)
    packed = sorted_rests.mapInArrow(_pack_shards(corpus, length, 1 << 62), columns)
    return cut.where("key is null").select(_PIECES.names).unionByName(packed)
