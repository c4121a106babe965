"""Document fingerprints that stay comparable between texts of any length.

The words of a text, five at a time, are hashed, and every hash below a fixed
fraction of the hash range is kept (a threshold-scaled sketch, or FracMinHash).
Since the same threshold holds for all texts, the sketch of a union is the
union of the sketches, and the share of one sketch that another holds estimates
how much of the one text stands in the other, however unequal their lengths.

A text too short to have a hash below the threshold keeps its smallest one, so
that only texts without words have an empty fingerprint.  This rule survives
merging, too.  Everything here is a column expression that runs in the JVM.

Null texts count as empty.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in this many is kept.
KEPT_ONE_IN = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where ``value`` is computed once per row, even if used inside a loop over a list."""
    return F.transform(F.array(value), use)[0]


def _scaled(hashes: Column, one_in: int) -> Column:
    """The sorted distinct hashes below the threshold, or else the smallest one."""
    threshold = F.lit((1 << 64) // one_in - (1 << 63))

    def keep(every: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(every, lambda h: h < threshold)))
        return _with(low, lambda kept: F.when((F.size(kept) > 0) | (F.size(every) == 0), kept)
                     .otherwise(F.array(F.array_min(every))))

    return _with(hashes, keep)


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """The sketch of a text as a sorted array of hashes.

    Words are separated by ASCII white space and compared as written.  A text
    of fewer than ``width`` words is one shingle.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")

    def shingles(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(codes) - (width - 1), F.lit(1)))
        return F.when(F.size(codes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, width))))

    return _scaled(_with(F.transform(words, lambda w: F.xxhash64(w)), shingles), one_in)


def merged(a: Column | str, b: Column | str, one_in: int = KEPT_ONE_IN) -> Column:
    """The fingerprint of two texts taken together, from their fingerprints alone."""
    return _scaled(F.array_union(a, b), one_in)


def containment(a: Column | str, b: Column | str) -> Column:
    """The estimated share (0 to 1) of the first text's shingles that the second holds too.

    A text without words counts as contained only in another such text.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    shared = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) == 0, (F.size(b) == 0).cast("double")).otherwise(shared)


def resemblance(a: Column | str, b: Column | str) -> Column:
    """The estimated Jaccard similarity (0 to 1) of two texts' shingles; 1 for two texts without words."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return _with(F.size(F.array_intersect(a, b)), lambda both: F.coalesce(
        F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0)))


def hexadecimal(sketch: Column | str) -> Column:
    """The fingerprint as text, 16 digits a hash."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
