"""Removal of word windows that an earlier document already holds.

A difference cover modulo ``p`` is a set of residues in which every difference
modulo ``p`` occurs.  If two documents share a window of ``p - 1 + a`` words, at
whatever offsets, some ``a``-word anchor inside it starts at a covered position
in both.  So only anchors at covered positions are hashed and compared over the
corpus; around anchors that occur more than once the full windows are hashed,
and the smallest doc_id holding each window decides.

Documents travel in compressed blocks.  A block asks about each hash once,
however many of its documents hold it, so a passage shared by a third of the
corpus puts one entry per block in a task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from songbook.llm.frames import saved, shuffle_partitions

WINDOW = 13
#: Text bytes of a block; a longer document is a block of its own.
BLOCK_BYTES = 6_000_000
#: Perfect difference sets by modulus.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_CACHED_WORDS = 200_000


def cover(window: int) -> tuple[int, tuple[int, ...]]:
    """The period and residues used for a window length: anchors are at least as long as the period."""
    period = max(p for p in COVERS if 2 * p <= window + 1)
    return period, COVERS[period]


class _WordHashes(dict):
    """Hashes of words met lately, a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class _Block:
    """The hashes of the words of some documents, end to end; the words themselves are split off one document at a time."""

    def __init__(self, data: bytes, hashes: _WordHashes):
        self.rows = pa.ipc.open_stream(data).read_all().combine_chunks()
        per_doc = [np.fromiter((hashes[w] for w in words), np.uint64, len(words)) for words in self.words()]
        self.counts = np.fromiter(map(len, per_doc), np.int64, len(per_doc))
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        self.hashes = np.concatenate([np.empty(0, np.uint64), *per_doc])
        self.doc = np.repeat(np.arange(len(per_doc), dtype=np.int32), self.counts)
        ids = self.rows.column("doc_id")
        self.known = ids.is_valid().to_numpy()
        self.ids = ids.fill_null(0).to_numpy()

    def words(self) -> Iterator[list[bytes]]:
        """The words of each document in turn."""
        for text in self.rows.column("text").cast(pa.binary()):
            yield (text.as_py() or b"").split()

    def grams(self, size: int, way: int = 0) -> np.ndarray:
        """A hash of the ``size`` words from each position on, also across documents."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * _MULTIPLIERS[way] + self.hashes[i:i + n]
        total ^= total >> np.uint64(32)
        return total * _MULTIPLIERS[1 - way]

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each position on lie in one document that has an id."""
        n = max(0, len(self.hashes) - size + 1)
        return (self.doc[:n] == self.doc[size - 1:size - 1 + n]) & self.known[self.doc[:n]]

    def anchors(self, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the anchors and their keys: a bucket and, below it, 32 bits of hash."""
        period, residues = cover(window)
        size = window - period + 1
        n = max(0, len(self.hashes) - size + 1)
        offset = np.arange(n) - self.first[self.doc[:n]]
        at = np.flatnonzero(np.isin(offset % period, residues) & self.whole(size))
        hashes = self.grams(size)[at]
        bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
        return at, (bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _blocks(docs: DataFrame) -> DataFrame:
    """``block, data``: runs of documents, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.array([len(t) if (t := x.as_py()) else 0 for x in batch.column("text")], np.int64)
            part = np.cumsum(sizes) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 ["block", "data"])
                number += 1

    return saved(docs.mapInArrow(run, "block bigint, data binary"), "text-blocks")


def _per_bucket(block: int, bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """A row for each run of ``bucket``: the bucket, the block and the bytes of each column."""
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield int(bucket[a]), block, *(c[a:b].tobytes() for c in columns)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ANCHORS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary())])
_WINDOWS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())])


def _ask_anchors(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                keys = np.unique(_Block(data.as_py(), hashes).anchors(window, buckets)[1])
                yield _batch(list(_per_bucket(number, keys >> np.uint64(32), keys.astype(np.uint32))), _ANCHORS)

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[list[int], list[int], list[list[bytes]]]:
    """The buckets, the blocks and the other columns of all rows of a task."""
    columns: list[list] = []
    for batch in batches:
        columns = columns or [[] for _ in batch.columns]
        for whole, part in zip(columns, batch.columns):
            whole += part.to_pylist()
    return (columns[0], columns[1], columns[2:]) if columns else ([], [], [])


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block and bucket a bit per key: whether another block asked for it, too."""
    buckets, blocks, columns = _gathered(batches)
    if not buckets:
        return
    lengths = [len(x) // 4 for x in columns[0]]
    keys = np.frombuffer(b"".join(columns[0]), np.uint32) | (np.repeat(np.array(buckets, np.uint64), lengths) << np.uint64(32))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    ends = np.cumsum(lengths)
    bits = [np.packbits(again[e - n:e]).tobytes() for e, n in zip(ends, lengths)]
    yield _batch(list(zip(buckets, blocks, bits)), _ANCHORS)


def _ask_windows(window: int, buckets: int):
    """Windows around repeated anchors, each with the smallest doc_id that holds it in the block."""
    period, _ = cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for number, data, answers in zip(batch.column("block").to_pylist(), batch.column("data"), batch.column("answers").to_pylist()):
                block = _Block(data.as_py(), hashes)
                at, keys = block.anchors(window, buckets)
                asked, where, often = np.unique(keys, return_inverse=True, return_counts=True)
                sizes = np.bincount((asked >> np.uint64(32)).astype(np.int64), minlength=buckets)
                elsewhere = [np.unpackbits(np.frombuffer(a["keys"], np.uint8), count=sizes[a["bucket"]])
                             for a in sorted(answers or [], key=lambda a: a["bucket"])]
                repeated = (np.concatenate(elsewhere) > 0) | (often > 1) if elsewhere else often > 1
                met = np.zeros(len(block.hashes) + 1, np.int64)
                met[at + 1] = repeated[where]
                met = np.cumsum(met)
                starts = np.flatnonzero(block.whole(window))
                starts = starts[met[starts + period] > met[starts]]
                grams, ids = block.grams(window)[starts], block.ids[block.doc[starts]]
                bucket = (block.grams(window, 1)[starts] >> np.uint64(32)) % np.uint64(buckets)
                order = np.lexsort((ids, grams, bucket))
                grams, ids, bucket = grams[order], ids[order], bucket[order]
                new = np.concatenate(([True], (grams[1:] != grams[:-1]) | (bucket[1:] != bucket[:-1])))[:len(grams)]
                yield _batch(list(_per_bucket(number, bucket[new], grams[new], ids[new])), _WINDOWS)

    return run


def _earlier_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block the windows that a document of another block with a smaller id than any of its own holds."""
    buckets, blocks, columns = _gathered(batches)
    if not buckets:
        return
    lengths = [len(x) // 8 for x in columns[0]]
    keys, ids = np.frombuffer(b"".join(columns[0]), np.uint64), np.frombuffer(b"".join(columns[1]), np.int64)
    bucket = np.repeat(np.array(buckets, np.int32), lengths)
    order = np.lexsort((ids, keys, bucket))
    new = np.concatenate(([True], (keys[order[1:]] != keys[order[:-1]]) | (bucket[order[1:]] != bucket[order[:-1]])))
    lowest = np.empty_like(ids)
    lowest[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    ends = np.cumsum(lengths)
    found = [keys[e - n:e][lowest[e - n:e] < ids[e - n:e]].tobytes() for e, n in zip(ends, lengths)]
    yield _batch(list(zip(buckets, blocks, found)), _ANCHORS)


def _cut(window: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for data, answers in zip(batch.column("data"), batch.column("answers").to_pylist()):
                block = _Block(data.as_py(), hashes)
                starts = np.flatnonzero(block.whole(window))
                grams, ids = block.grams(window)[starts], block.ids[block.doc[starts]]
                elsewhere = np.frombuffer(b"".join(a["keys"] for a in answers or []), np.uint64)
                order = np.lexsort((ids, grams))
                new = np.concatenate(([True], grams[order[1:]] != grams[order[:-1]]))[:len(grams)]
                lowest = np.empty_like(ids)
                lowest[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
                starts = starts[(lowest < ids) | np.isin(grams, elsewhere)]
                edge = np.zeros(len(block.hashes) + 1, np.int64)
                edge[starts] += 1
                np.subtract.at(edge, starts + window, 1)
                gone = np.cumsum(edge)[:-1] > 0
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[block.first])
                kept = []
                for words, n, a, b in zip(block.words(), removed.tolist(), block.first.tolist(), block.first[1:].tolist()):
                    kept.append(b" ".join(compress(words, ~gone[a:b]) if n else words))
                own = {"n_words": pa.array(block.counts), "n_removed": pa.array(removed),
                       "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
                for part in pa.Table.from_arrays([own[f.name] if f.name in own else block.rows.column(f.name) for f in schema],
                                                 schema=schema).to_batches():
                    yield part

    return run


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every word that lies in a ``window``-word window which also starts in a
    document with a smaller doc_id.

    Words are runs of characters other than ASCII white space.  Returns the rows of
    ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined
    by single spaces; input columns of these names are replaced.  Windows are judged
    on the input, not on what is left of it.  A null text has no words.  Rows without
    a doc_id have no order: they keep all words and remove none elsewhere, and rows
    that share a doc_id do not remove each other's words.
    """
    spark = docs.sparkSession
    own = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*own).withColumn("doc_id", F.col("doc_id").cast("bigint")).withColumn("text", F.col("text").cast("string"))
    buckets = shuffle_partitions(spark)
    blocks = _blocks(docs)

    def answered(asked: DataFrame, answer) -> DataFrame:
        replies = asked.repartitionById(buckets, F.col("bucket")).mapInArrow(answer, "bucket int, block bigint, keys binary")
        per_block = replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "keys")).alias("answers"))
        return blocks.join(per_block, "block", "left")

    anchors = blocks.mapInArrow(_ask_anchors(window, buckets), "bucket int, block bigint, keys binary")
    windows = (answered(anchors, _repeated_anchors)
               .mapInArrow(_ask_windows(window, buckets), "bucket int, block bigint, keys binary, ids binary"))
    result = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_text", T.StringType())])
    return answered(windows, _earlier_windows).mapInArrow(_cut(window, to_arrow_schema(result)), result)
