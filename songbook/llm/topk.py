"""Exact top-k inner products with a three-phase uniform threshold.

The components of a vector are dealt into slices, so a score is the sum of one
local score per slice.  First every shard lists the best local scores of each
slice with their totals; the k-th best total over all shards is a cutoff that no
result falls below.  A total of at least ``c`` needs a local score of at least
``c / slices`` in some slice, so in the second phase shards collect only entries
that reach this uniform threshold.  In the third the totals of those entries are
resolved, and the ones that reach the cutoff compete for the result.

Queries meet the candidates in blocks: a task holds one block of queries and one
shard of candidates, both of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.llm.frames import saved
from songbook.llm.vectors import matrix, numbers, usable

SLICES = 2
SHARD_ROWS, BLOCK_ROWS = 8192, 1024
_SCORES = "query_id bigint, vec_id bigint, score bigint"
_EXACT = float(1 << 53)


def _locals(queries: pa.Table, shard: pa.Table) -> list[np.ndarray]:
    """Per slice the local score of every query with every vector of the shard."""
    q, v = matrix(queries), matrix(shard)
    bound = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * max(1, q.shape[1])
    if bound >= _EXACT:  # doubles would round
        q, v = q.astype(np.int64), v.astype(np.int64)
    found = [q[:, part] @ v[:, part].T for part in np.array_split(np.arange(q.shape[1]), SLICES)]
    own = numbers(queries, "vec_id")[:, None] == numbers(shard, "vec_id")[None, :]
    for scores in found:
        if own.any():
            scores[own] = np.iinfo(np.int64).min // (2 * SLICES) if scores.dtype == np.int64 else -np.inf
    return found


def _entries(queries: pa.Table, shard: pa.Table, at: np.ndarray, column: np.ndarray, totals: np.ndarray) -> pa.Table:
    return pa.table({"query_id": numbers(queries, "vec_id")[at], "vec_id": numbers(shard, "vec_id")[column],
                     "score": totals.astype(np.int64)})


def _possible(totals: np.ndarray) -> np.ndarray:
    return totals > (np.iinfo(np.int64).min // 4 if totals.dtype == np.int64 else -np.inf)


def _list_best(k: int):
    def run(key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return _entries(queries.slice(0, 0), shard.slice(0, 0), *[np.empty(0, np.int64)] * 3)
        local = _locals(queries, shard)
        most = min(k, shard.num_rows)
        listed = np.zeros(local[0].shape, bool)
        for scores in local:
            np.put_along_axis(listed, np.argpartition(-scores, most - 1, axis=1)[:, :most], True, axis=1)
        at, column = np.nonzero(listed)
        totals = sum(scores[at, column] for scores in local)
        real = _possible(totals)
        return _entries(queries, shard, at[real], column[real], totals[real])

    return run


def _collect_sufficient(k: int):
    def run(key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return _entries(queries.slice(0, 0), shard.slice(0, 0), *[np.empty(0, np.int64)] * 3)
        local = _locals(queries, shard)
        cutoff = numbers(queries, "cutoff")
        enough = np.floor_divide(cutoff, SLICES)[:, None]
        at, column = np.nonzero(np.logical_or.reduce([scores >= enough for scores in local]))
        totals = sum(scores[at, column] for scores in local)
        real = _possible(totals) & (totals >= cutoff[at])
        at, column, totals = at[real], column[real], totals[real]
        order = np.lexsort((numbers(shard, "vec_id")[column], -totals, at))
        at, column, totals = at[order], column[order], totals[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        return _entries(queries, shard, at[place < k], column[place < k], totals[place < k])

    return run


def exact_top_k(table: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other vectors of each query.

    Components become ``floor(scale * x)``; the score is their integer inner
    product, ties go to the smaller vec_id.  ``is_query`` is a condition on vec_id.
    Vectors that are null or hold null or non-finite components take no part.  A
    repeated vec_id is a candidate as often as it occurs, but never for itself.
    """
    v = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = saved(usable(table).select("vec_id", v.alias("v")), "integer-vectors")
    queries = rows.where(is_query).dropDuplicates(["vec_id"]).toDF("vec_id", "v")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))

    def numbered(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """``frame`` dealt into ``n`` parts, a copy for each of the ``m`` parts of the other side.

        Part numbers have one type throughout: a cogroup sends equal numbers of different types to different tasks.
        """
        copies = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, copies).groupBy("shard", "block"))

    candidates = numbered(rows, "shard", shards, "block", blocks)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = numbered(queries, "block", blocks, "shard", shards).cogroup(candidates).applyInArrow(_list_best(k), _SCORES)
    cutoffs = (listed.withColumn("rank", F.row_number().over(place)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    lowest = F.lit(-(1 << 61))
    limited = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    found = (numbered(limited, "block", blocks, "shard", shards).cogroup(candidates)
             .applyInArrow(_collect_sufficient(k), _SCORES))
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
