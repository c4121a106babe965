"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

Each fingerprint is mapped to 32 axes, the number of set bits in each of its
2-bit segments.  The Manhattan distance of two such points never exceeds the
Hamming distance of the fingerprints, so fingerprints ``max_bits`` apart lie in
range of each other on this grid.  The axes are dealt into ``max_bits + 3``
groups; two points in range agree on all axes of at least three groups.  Points
are therefore joined on every choice of three groups, and every pair met there
is kept only if its Manhattan distance and then its Hamming distance hold.

Identical fingerprints are joined once, as one point.  A cell with many points
is cut into blocks that are compared two by two in separate tasks, and a task
returns a spanning forest of the links it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songbook.llm.components import connected_components
from songbook.llm.frames import saved

SEED = 42
BITS = 64
LOW_BITS = 0x5555555555555555
#: Points of a cell that one task compares with as many others.
CELL_BLOCK = 2048
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, width: int) -> int:
    """The SimHash of a text's ``width``-word shingles, as an unsigned number.

    Upper-case A-Z become lower case.  A text with fewer words counts as one
    shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        upto = min(n, at + _SHINGLES_AT_ONCE)
        last = ends[at + width - 1:upto + width - 1] if len(words) >= width else ends[-1:]
        hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(starts[at:upto].tolist(), last.tolist())),
                             "<u8", upto - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, print``: the fingerprint of each document as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, print bigint")


def _sorted_segments(column):
    """Each 2-bit segment's number of set bits in unary: as many low bits set."""
    shifted = F.shiftrightunsigned(column, 1)
    some = column.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = column.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def axis_masks(max_bits: int) -> list[int]:
    """Masks of the axes in every choice of three of the ``max_bits + 3`` groups."""
    groups = [sum(3 << (2 * axis) for axis in part.tolist()) for part in np.array_split(np.arange(BITS // 2), max_bits + 3)]
    return [sum(chosen) for chosen in combinations(groups, 3)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest index linked to each of ``n`` indices by the links ``a, b``."""
    root = np.arange(n) if root is None else root
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return root
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _link_cells(cells: np.ndarray, points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the points of each cell as all pairs in range would; cells are in runs."""
    n = len(cells)
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    ends = np.repeat(np.concatenate((starts[1:], [n])), np.diff(np.concatenate((starts, [n]))))
    some = points | (points >> np.uint64(1))
    both = points & (points >> np.uint64(1))
    low = np.uint64(LOW_BITS)
    axes = (some & low) | ((both & low) << np.uint64(1))
    root, left, right, waiting = np.arange(n), [], [], 0
    step, alive = 1, np.flatnonzero(ends - np.arange(n) > 1)
    while len(alive):
        near = alive[np.bitwise_count(axes[alive] ^ axes[alive + step]) <= max_bits]
        near = near[np.bitwise_count(points[near] ^ points[near + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        waiting += len(near)
        if waiting > _PAIRS_AT_ONCE:
            root = _roots(n, np.concatenate(left), np.concatenate(right), root)
            left, right, waiting = [], [], 0
        step += 1
        alive = alive[alive + step < ends[alive]]
    if waiting:
        root = _roots(n, np.concatenate(left), np.concatenate(right), root)
    moved = np.flatnonzero(root != np.arange(n))
    return points[moved], points[root[moved]]


def _linker(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, points = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                cells = np.concatenate((cells, batch.column("cell").to_numpy(zero_copy_only=False)))
                points = np.concatenate((points, batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)))
            if not len(cells):
                continue
            # the last cell may go on in the next batch
            cut = len(cells) if batch is None else int(np.searchsorted(cells, cells[-1]))
            if cut:
                a, b = _link_cells(cells[:cut], points[:cut], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                cells, points = cells[cut:], points[cut:]

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links between distinct fingerprints whose components are those of all
    pairs at most ``max_bits`` apart.  ``prints`` holds each fingerprint once."""
    masks = F.array(*[F.lit(_signed(m)) for m in axis_masks(max_bits)])
    axes = _sorted_segments(F.col("print"))
    cells = (prints.select("print", F.posexplode(masks).alias("choice", "mask"))
             .select("print", F.xxhash64("choice", axes.bitwiseAND(F.col("mask"))).alias("cell")))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL_BLOCK)
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    met = (cells.join(sizes, "cell").withColumn("blocks", blocks)
           .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.when(F.col("blocks") == 1, F.col("cell"))
                   .otherwise(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"),
                   "print"))
    return (met.repartition("cell").sortWithinPartitions("cell", "print")
            .mapInArrow(_linker(max_bits), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, print, component_id`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    the component is the smallest doc_id that links reach.  Null texts count as
    empty, and texts without words share fingerprint 0, so they are linked like
    any other.  Repeated rows are returned as often as they occur; a null doc_id
    never names a component unless nothing else is in it.
    """
    prints = saved(fingerprints(docs, width), "simhash-prints")
    points = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-points")
    roots = connected_components(links(points.select("print"), max_bits)).withColumnRenamed("node", "print")
    placed = points.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(placed.join(first, "root").select("print", "component_id"), "print")
            .select("doc_id", "print", "component_id"))
