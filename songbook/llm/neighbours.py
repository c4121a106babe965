"""Approximate nearest neighbours from balanced posting lists.

Centroids are fitted on a bounded sample so that lists get even shares.  Every
vector goes to its nearest list and, if it lies near a boundary, to others too.
A query looks its nearest centroids up in a graph held in memory, keeps the lists
whose distance is within a ratio of the nearest one's, and is compared exactly
with the vectors on them.  If the nearest list holds too few other vectors, the
ratio is taken from the list with which there are enough.  Lists and their queries are split into parts of
bounded size, so a very common vector does not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.llm.frames import saved
from songbook.llm.vectors import matrix, numbers, usable

#: Vectors that the centroids are fitted on, and centroids, at most.
SAMPLE, MAX_LISTS = 32768, 2048
LIST_ROWS = 200
#: Lists that hold a boundary vector, at most, and how much farther than the nearest they may be.
REPLICAS, BOUNDARY_RATIO = 4, 1.15
#: Lists searched for a query, at most, and how much farther than the nearest they may be.
PROBES, SEARCH_RATIO = 128, 1.2
#: Links of a centroid in the graph, and centroids that a search keeps at least.
LINKS, BEAM = 24, 16
PART_ROWS, PART_QUERIES = 4096, 512
_FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Lists:
    """Unit centroids, each with its nearest others as links, and entry points."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, units: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest lists of each vector and their distances, by a beam search from the entries."""
        n, count = len(units), len(self.centroids)
        wanted, most = most, min(max(most, BEAM), count)
        near = np.full((n, count), -np.inf)
        near[:, self.entries] = units @ self.centroids[self.entries].T
        expanded = np.zeros((n, count), bool)
        while True:
            best = np.argpartition(-near, most - 1, axis=1)[:, :most]
            row, place = np.nonzero(~np.take_along_axis(expanded, best, 1) & np.isfinite(np.take_along_axis(near, best, 1)))
            if not len(row):
                break
            centre = best[row, place]
            expanded[row, centre] = True
            seen = np.zeros((n, count), bool)
            seen[np.repeat(row, self.links.shape[1]), self.links[centre].ravel()] = True
            row, centre = np.nonzero(seen & np.isneginf(near))
            near[row, centre] = np.einsum("ij,ij->i", units[row], self.centroids[centre])
        order = np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable")[:, :wanted]
        best = np.take_along_axis(best, order, 1)
        return best, np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, best, 1), 0))

    def all_by_distance(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All lists for each vector, nearest first, and their distances."""
        near = units @ self.centroids.T
        best = np.argsort(-near, axis=1, kind="stable")
        return best, np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, best, 1), 0))


def fit_lists(sample: np.ndarray, count: int, rounds: int = 10) -> Lists:
    """Spherical k-means in which full lists become less attractive."""
    rnd = np.random.default_rng(0)
    distinct = np.unique(sample, axis=0)
    count = max(1, min(count, len(distinct)))
    centroids = distinct[rnd.choice(len(distinct), count, replace=False)] if len(distinct) else np.zeros((1, sample.shape[1]))
    burden = np.zeros(count)
    for _ in range(rounds if count > 1 else 0):
        own = np.concatenate([np.argmax(part @ centroids.T - burden, axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sizes = np.bincount(own, minlength=count)
        burden = np.clip(burden + 0.02 * (sizes / sizes.mean() - 1), 0, 0.2)
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(sample[order], np.concatenate(([0], np.cumsum(sizes)))[filled], axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids[filled] = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centroids[filled])
    like = centroids @ centroids.T
    links = np.argsort(-like, axis=1)[:, :LINKS + 1]
    return Lists(centroids, links, rnd.choice(count, min(count, int(np.sqrt(count)) + 8), replace=False))


def _reach(best: np.ndarray, distance: np.ndarray, held: np.ndarray, wanted: int) -> np.ndarray:
    """The distance of the list with which each row's lists, nearest first, hold ``wanted`` vectors; infinite if they do not."""
    enough = np.cumsum(held[best], axis=1) >= wanted
    return np.where(enough.any(1), distance[np.arange(len(best)), enough.argmax(1)], np.inf)[:, None]


def _placed(lists, most: int, ratio: float, name: str, held: np.ndarray | None = None, wanted: int = 0):
    """Rows of ``vec_id, v`` for each list within ``ratio`` of the nearest one's distance.

    ``held`` counts vectors by list, each vector once.  Lists are then added until
    they hold ``wanted`` vectors, or all lists are taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = matrix(part)
                units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                best, distance = lists.value.nearest(units, most)
                reach = distance[:, :1] if held is None else _reach(best, distance, held, wanted)
                row, place = np.nonzero(np.isfinite(reach) & (distance <= ratio * reach + 1e-9))
                found = [(row, best[row, place])]
                short = np.flatnonzero(np.isinf(reach[:, 0]))
                if len(short):
                    best, distance = lists.value.all_by_distance(units[short])
                    row, place = np.nonzero(distance <= _reach(best, distance, held, wanted) + 1e-9)
                    found.append((short[row], best[row, place]))
                row, chosen = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(chosen.astype(np.int32))], ["vec_id", "v", name])

    return run


def _best(k: int):
    def run(key: tuple, queries: pa.Table, part: pa.Table) -> pa.Table:
        if not queries.num_rows or not part.num_rows:
            return pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64")})
        part = part.sort_by("vec_id")
        q, v = matrix(queries), matrix(part)
        q_length, v_length = np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
        own = numbers(queries, "vec_id")[:, None] == numbers(part, "vec_id")[None, :]
        # equal vectors tie whatever the order of a matrix product's sums
        like = np.where(own, -np.inf, np.round(q @ v.T / (q_length[:, None] * v_length), 12))
        column = np.argsort(-like, axis=1, kind="stable")[:, :k]
        row, place = np.nonzero(np.isfinite(np.take_along_axis(like, column, 1)))
        column = column[row, place]
        score = (q[row] * v[column]).sum(1) / (q_length[row] * v_length[column])
        return pa.table({"query_id": numbers(queries, "vec_id")[row], "vec_id": numbers(part, "vec_id")[column], "score": score})

    return run


def nearest_neighbours(table: DataFrame, is_query, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other vectors found for each query.

    The score is the cosine of the original vectors; ties go to the smaller
    vec_id.  ``is_query`` is a condition on vec_id.  Vectors that are null, zero or
    hold null or non-finite components take no part.
    """
    largest = F.array_max(F.transform("v", F.abs))
    # a power of two changes no cosine, and keeps the squares of very small or large components apart from zero and infinity
    scale = F.pow(F.lit(2.0), F.floor(F.log2(largest)))
    rows = saved(usable(table).where(largest > 0).withColumn("v", F.transform("v", lambda x: x / scale)), "vectors")
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    units = matrix(sample) if count else np.zeros((0, 1))
    units = units / np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
    fitted = fit_lists(units, min(MAX_LISTS, count // LIST_ROWS))
    lists = table.sparkSession.sparkContext.broadcast(fitted)
    columns = "vec_id bigint, v array<double>, list int"
    postings = saved(rows.mapInArrow(_placed(lists, REPLICAS, BOUNDARY_RATIO, "list"), columns), "postings")
    held = np.zeros(len(fitted.centroids), np.int64)
    for at, n in postings.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held[at] = n
    probes = saved(rows.where(is_query).dropDuplicates(["vec_id"])
                   .mapInArrow(_placed(lists, PROBES, SEARCH_RATIO, "list", held, k + 1), columns), "probes")
    parts = postings.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    sizes = F.broadcast(parts.join(probes.groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).alias("blocks")), "list"))

    def dealt(frame: DataFrame, own: str, n: str, other: str, m: str) -> DataFrame:
        return (frame.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(m) - 1)))
                .select("list", "part", "block", "vec_id", "v").groupBy("list", "part", "block"))

    found = (dealt(probes, "block", "blocks", "part", "parts").cogroup(dealt(postings, "part", "parts", "block", "blocks"))
             .applyInArrow(_best(k), _FOUND)).dropDuplicates(["query_id", "vec_id"])
    place = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
