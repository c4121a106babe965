"""Set-based building blocks of the loaders: delivery dedup, first-wins and ids.

The loaders replace a row-at-a-time "look up, then insert" loop.  A row wins
its natural key when no stored row holds the key and no eligible row of the
batch with a lower ``seq`` (or ``(seq, position)``) holds it.  That is one
aggregation per key (partial aggregation absorbs hot keys) followed by a join
on the unique order value, so no single task ever sees a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = (1 << 62)


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed deliveries are identical, so any copy will do.

    Keyed on ``seq`` alone; a ``distinct()`` over every column would have to
    hash the genre and track lists of each row as well.
    """
    return feed.dropDuplicates(["seq"])


# List positions per seq when (seq, position) is packed into one number: every array index fits.
POSITIONS = Decimal(1 << 32)


def pack_order(order: Sequence[str]) -> Column:
    """``seq`` alone, or ``seq`` and a list position packed into one decimal.

    A single number keeps the min() aggregation hash-based; a struct would
    force a sort-based aggregation.
    """
    if len(order) == 1:
        return F.col(order[0]).cast("bigint")
    seq, pos = order
    return F.col(seq).cast("decimal(19,0)") * F.lit(POSITIONS) + F.col(pos).cast("decimal(10,0)")


def unpack_order(packed: Column, order: Sequence[str]) -> list[Column]:
    if len(order) == 1:
        return [packed.alias(order[0])]
    seq, pos = order
    position = F.pmod(packed, F.lit(POSITIONS))
    return [F.call_function("div", packed - position, F.lit(POSITIONS)).alias(seq), position.cast("int").alias(pos)]


def first_wins(candidates: DataFrame, keys: dict[str, Column], order: Sequence[str],
               claimed: DataFrame | None = None) -> DataFrame:
    """The ``order`` values of the rows that win their key.

    ``candidates`` holds eligible rows: the raw columns the keys are computed
    from plus the unique order columns.  ``keys`` maps key names to
    expressions over the raw columns (for names, their collation).  Rows are
    first reduced to one per distinct raw value with a hash aggregation, so
    the collated comparison runs once per spelling, not once per row.
    ``claimed`` holds key columns already taken by stored rows; only those that
    a new row asks for go further, so next to a small feed the stored side is
    read where it lies.  Returns one row per winning key with the winner's
    order columns.
    """
    raw = [c for c in candidates.columns if c not in order]
    reduced = candidates.groupBy(*raw).agg(F.min(pack_order(order)).alias("_o"))
    firsts = (reduced.select(*[e.alias(k) for k, e in keys.items()], "_o")
              .groupBy(*keys).agg(F.min("_o").alias("_first")))
    if claimed is not None:
        taken = claimed.select(*keys).join(firsts.select(*keys), [*keys], "left_semi")
        firsts = firsts.join(taken, [*keys], "left_anti")
    return firsts.select(*unpack_order(F.col("_first"), order))


def scalar(df: DataFrame, expr: Column, default: int = 0) -> int:
    """A single aggregate value, fetched to the driver (one number, not data)."""
    v = df.agg(expr.alias("v")).first()["v"]
    return default if v is None else int(v)


class IdBlock:
    """Deterministic new ids for rows identified by ``(seq[, position])``.

    ``id = base + (seq - seq_min) * stride + position + 1`` where ``base`` is
    the largest id already stored.  The id depends only on the row's own
    ``seq`` and position, so it is the same on every run and partitioning, and
    it never collides with a stored id or another new one.  Loading a feed in
    several batches on the same base gives the same ids as one load.
    """

    def __init__(self, base: int, seq_min: int, seq_max: int, stride: int = 1):
        self.base, self.seq_min, self.stride = base, seq_min, max(stride, 1)
        top = base + (seq_max - seq_min + 1) * self.stride + 1
        if top >= _MAX_ID:
            raise OverflowError("id range exhausted; widen ids before loading this feed")

    def id(self, seq: Column | str = "seq", position: Column | str | None = None) -> Column:
        seq = F.col(seq) if isinstance(seq, str) else seq
        pos = F.lit(0) if position is None else (F.col(position) if isinstance(position, str) else position)
        return (F.lit(self.base) + (seq - F.lit(self.seq_min)) * F.lit(self.stride) + pos + F.lit(1)).cast("bigint")


def numbered(rows: DataFrame, order: Sequence[str], base: int, stage, name: str) -> DataFrame:
    """``rows`` with ``id``: the numbers after ``base`` without gaps, in the unique ``order``.

    Rows are sorted by ranges, so that a row's number is its place in its range
    plus the rows of the ranges before, of which the driver adds up one count each.
    ``stage`` writes a step and reads it back.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("*", F.spark_partition_id().alias("_range"), place.alias("_place")), name)
    first, firsts = base + 1, []
    for r in ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect():
        firsts.append((r["_range"], first))
        first += r["n"]
    starts = rows.sparkSession.createDataFrame(firsts, "_range int, _first bigint")
    return (ranges.join(F.broadcast(starts), "_range").withColumn("id", F.col("_first") + F.col("_place"))
            .drop("_range", "_place", "_first"))


def feed_seq_range(feed: DataFrame, list_col: str | None = None) -> tuple[int, int, int]:
    """(lowest seq, highest seq, longest list in ``list_col``) in one aggregation."""
    longest = F.max(F.size(list_col)) if list_col else F.lit(0)
    row = feed.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), longest.alias("n")).first()
    lo = 0 if row["lo"] is None else int(row["lo"])
    hi = lo if row["hi"] is None else int(row["hi"])
    return lo, hi, 0 if row["n"] is None else max(int(row["n"]), 0)


def max_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Largest id of each table, fetched in a single job."""
    parts = [df.agg(F.max("id").alias("m")).select(F.lit(name).alias("t"), "m") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["t"]: (0 if r["m"] is None else int(r["m"])) for r in out.collect()}


def id_block_for(base: int, seq_range: tuple[int, int, int], stride: int = 1) -> IdBlock:
    """An :class:`IdBlock` above ``base`` for a feed's seq range; seqs are not negative."""
    lo, hi, _ = seq_range
    if lo < 0:
        raise ValueError(f"seq {lo} is negative")
    return IdBlock(base, 0, hi, stride)
