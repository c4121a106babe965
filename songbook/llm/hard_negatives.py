"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it.
A hard negative has another label and scores almost as high: within a window
whose ends are fixed shares of the positive's score.

Rows are dealt into shards.  A shard keeps one list per dimension, sorted by that
component.  An anchor reads the lists step by step, each from the end that its
component's sign favours, and scores every row it meets on all dimensions.  The
score of a made-up row with the last components read bounds all rows not met
yet.  Once this threshold lies strictly below the last place of every window (or
below the window itself), no unseen row can matter, ties included.

Anchors pass through a shard as a stream, so a task holds one shard and one batch
of anchors, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songbook.llm.frames import saved
from songbook.llm.vectors import matrix, numbers, usable

SHARD_ROWS = 8192
#: Rows read from each list at first; every further step reads twice as many.
FIRST_STEP = 32
_FOUND = "anchor_id bigint, limit_score bigint, vec_id bigint, score bigint"
_EXACT = float(1 << 53)


class _SortedLists:
    """The rows of a shard with, per dimension, their order by that component."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels, self.v = numbers(rows, "vec_id"), numbers(rows, "label"), matrix(rows)
        self.rising = np.ascontiguousarray(np.argsort(self.v, axis=0).T.astype(np.int32))
        self.largest = np.abs(self.v).max(initial=0)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[np.ndarray]:
        """Positions of the ``k`` best allowed rows of each window (lowest and highest score), and all scores."""
        v = self.v
        if np.abs(anchor).max(initial=0) * self.largest * max(1, len(anchor)) >= _EXACT:  # doubles would round
            v, anchor = v.astype(np.int64), anchor.astype(np.int64)
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        n, depth, step = len(v), 0, FIRST_STEP
        met = np.zeros(n, bool)
        scores = np.zeros(n, v.dtype)
        best = [np.empty(0, np.int64)] * len(windows)
        open_windows = set(range(len(windows)))
        while open_windows and not met.all():
            end = min(n, depth + step) if len(up) + len(down) else n
            new = np.zeros(n, bool)
            new[self.rising[up, depth:end]] = True
            new[self.rising[down, n - end:n - depth]] = True
            if end == n:
                new[:] = True
            new &= ~met
            if 4 * np.count_nonzero(new) > n:  # one product over all rows costs less than picking these out
                scores = v @ anchor
            else:
                scores[new] = v[new] @ anchor
            met |= new
            threshold = (v[self.rising[up, end - 1], up] @ anchor[up]) + (v[self.rising[down, n - end], down] @ anchor[down])
            for w in list(open_windows):
                low, high = windows[w]
                inside = np.flatnonzero(met & allowed & (scores >= low) & (scores <= high))
                if len(inside) > k:
                    inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                best[w] = inside[np.lexsort((self.ids[inside], -scores[inside]))[:k]]
                if threshold < low or (len(best[w]) == k and threshold < scores[best[w][-1]]):
                    open_windows.remove(w)
            depth, step = end, step * 2
        return [(at, scores[at]) for at in best]


def _search_shards(k: int, same_label: bool, low: int, high: int):
    """Streams shards and, after each, its anchors; yields the best rows of every window."""

    def answers(lists: _SortedLists, anchors: pa.RecordBatch) -> pa.RecordBatch:
        found: list[tuple] = [(np.empty(0, np.int64),) * 4]
        limits = anchors.column("limits").to_pylist()
        for vec_id, label, v, scores in zip(numbers(anchors, "vec_id"), numbers(anchors, "label"), matrix(anchors), limits):
            allowed = ((lists.labels == label) == same_label) & (lists.ids != vec_id)
            if scores is None:
                scores, windows = [0], np.array([[-np.inf, np.inf]])
            else:
                windows = np.array([(-(-low * s // 100), high * s // 100) for s in scores])
            for limit, (at, score) in zip(scores, lists.search(v, allowed, windows, k)):
                found.append((np.full(len(at), vec_id), np.full(len(at), limit), lists.ids[at], score.astype(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                          ["anchor_id", "limit_score", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        current, lists = None, None
        for batch in batches:
            part = numbers(batch, "shard") * 2 + numbers(batch, "is_anchor")
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                shard, anchors = divmod(int(part[a]), 2)
                if shard != current:
                    current, rows, lists = shard, [], None
                if not anchors:
                    rows.append(batch.slice(a, b - a))
                elif rows:
                    lists = lists or _SortedLists(pa.Table.from_batches(rows))
                    yield answers(lists, batch.slice(a, b - a))

    return run


def _best(rows: DataFrame, anchors: DataFrame, shards: int, k: int, same_label: bool, low: int = 0, high: int = 0) -> DataFrame:
    """The ``k`` best rows of every anchor and limit over all shards, ranked."""
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("is_anchor"),
                       "vec_id", "label", "v", F.lit(None).cast("array<bigint>").alias("limits"))
    sent = anchors.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                          F.lit(1).alias("is_anchor"), "vec_id", "label", "v", "limits")
    found = (held.unionByName(sent).repartitionByRange(shards, "shard").sortWithinPartitions("shard", "is_anchor")
             .mapInArrow(_search_shards(k, same_label, low, high), _FOUND))
    place = Window.partitionBy("anchor_id", "limit_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: str | Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``table`` has ``vec_id, label, embedding``.  Components become ``floor(scale * x)``
    and a score is the integer inner product with the anchor; higher scores come
    first, ties go to the smaller vec_id.  Each anchor (a row that meets
    ``is_anchor``) has up to ``positives`` rows of its label.  For each of them up
    to ``negatives`` rows of other labels are returned whose score lies between
    ``low`` and ``high`` percent of the positive's.

    Rows with a null id or label, a null vector, or a null or non-finite component
    take no part.  Of rows that repeat a vec_id, the one with the smallest label
    and vector counts.  Further columns are ignored.
    """
    v = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    clean = usable(table, "label").where("label is not null")
    rows = saved(clean.groupBy("vec_id").agg(F.min(F.struct("label", v.alias("v"))).alias("row")).select("vec_id", "row.*"),
                 "labelled-vectors")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    anchors = rows.where(is_anchor)
    near = saved(_best(rows, anchors.withColumn("limits", F.lit(None).cast("array<bigint>")), shards, positives, True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("limits"))
    found = _best(rows, anchors.join(limits, "vec_id"), shards, negatives, False, low, high)
    return (near.join(found.withColumnRenamed("limit_score", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
