"""Sets of users that overlap most, by comparing blocks of sets.

Joining sets through their users forms a row for every pair of sets that a user
is in, which very active users make far more than the data.  Here sets are dealt
into blocks, and a task counts the shared users of two blocks in memory.  What
is sent is the users of each set, once for every block that it meets, and what
comes back is only the pairs that count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.session import saved

#: Users of all sets of a block: at most so many in large data (a single set may have more), and no fewer than the least in small data.
MOST_MEMBERS, LEAST_MEMBERS = 1 << 22, 1 << 16
#: Blocks that data of medium size is dealt into, so that all cores have work.
BLOCKS = 8
#: Pairs of a set and a shared user's other set that a task holds at once.
HELD_PAIRS = 1 << 22
_PAIRS = "a bigint, b bigint, n_shared bigint, similarity double"


def _sets(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of the sets, their sizes, and their users one set after the other."""
    users = pa.concat_arrays(part.column("users").chunks)
    return part.column("set_id").to_numpy(), pc.list_value_length(users).to_numpy(), users.flatten().to_numpy()


def _matches(users: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``users`` starts in the sorted ``others``, and how often it stands there."""
    order = np.argsort(users)
    start, n = np.empty(len(users), np.int64), np.empty(len(users), np.int64)
    start[order] = np.searchsorted(others, users[order])
    n[order] = np.searchsorted(others, users[order], "right") - start[order]
    return start, n


def _among_best(own: np.ndarray, other: np.ndarray, similarity: np.ndarray, k: int) -> np.ndarray:
    order = np.lexsort((other, -similarity, own))
    ranked = own[order]
    best = np.zeros(len(own), bool)
    best[order[np.arange(len(own)) - np.searchsorted(ranked, ranked) < k]] = True
    return best


def _count_shared(min_shared: int, min_similarity: float, best: int | None, held: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        sides = [table.filter(pc.equal(table.column("own"), block)) for block in (low, high)]
        found = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        if all(side.num_rows for side in sides):
            (a_ids, a_sizes, a_users), (b_ids, b_sizes, b_users) = map(_sets, sides)
            order = np.argsort(b_users)
            b_row = np.repeat(np.arange(len(b_ids)), b_sizes)[order]
            start, n = _matches(a_users, b_users[order])
            a_row = np.repeat(np.arange(len(a_ids)), a_sizes)
            ends = np.cumsum(a_sizes)
            formed = np.cumsum(n)[ends - 1]
            first = 0
            while first < len(a_ids):
                before = formed[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(formed, before + held, "right")))
                part = slice(ends[first - 1] if first else 0, ends[last - 1])
                times = n[part]
                place = np.repeat(start[part] - np.cumsum(times) + times, times) + np.arange(times.sum())
                pairs, shared = np.unique(np.repeat(a_row[part], times) * len(b_ids) + b_row[place], return_counts=True)
                a, b = np.divmod(pairs, len(b_ids))
                similarity = shared / (a_sizes[a] + b_sizes[b] - shared)
                counts = (shared >= min_shared) & (similarity >= min_similarity)
                if low == high:
                    counts &= a < b
                a, b = a_ids[a[counts]], b_ids[b[counts]]
                found.append((np.minimum(a, b), np.maximum(a, b), shared[counts], similarity[counts]))
                first = last
        a, b, shared, similarity = map(np.concatenate, zip(*found))
        if best is not None:
            kept = _among_best(a, b, similarity, best) | _among_best(b, a, similarity, best)
            a, b, shared, similarity = a[kept], b[kept], shared[kept], similarity[kept]
        return pa.table({"a": a, "b": b, "n_shared": shared.astype(np.int64), "similarity": similarity})

    return run


def overlapping_sets(members: DataFrame, min_shared: int, busy: int | None = None, min_similarity: float = 0.0,
                     best: int | None = None) -> DataFrame:
    """``a, b, n_shared, similarity``: the pairs ``a < b`` of sets that share at least ``min_shared`` users.

    ``members`` holds each ``set_id, user_id`` once.  Similarity is the share of the
    users of either set who are in both.  With ``min_similarity``, sets of too
    different sizes are never compared.  With ``best``, pairs may be left out that are
    not among the ``best`` most similar of either set, ties going to the lower id.
    A busy task forms ``busy`` pairs at once, or those of a single set.
    """
    # sizes in binary digits; sets that are alike enough differ by less than ``reach`` digits
    digits = F.length(F.bin("n")) if min_similarity else F.lit(0)
    reach = math.ceil(1 - math.log2(min_similarity)) if min_similarity else 1
    sets = saved(members.groupBy("set_id").agg(F.collect_list("user_id").alias("users"))
                 .withColumn("n", F.size("users")).where(F.col("n") >= min_shared)
                 .select("set_id", "users", digits.alias("digits"), "n"), "user-sets")
    totals = {r["digits"]: r["n"] for r in sets.groupBy("digits").agg(F.sum("n").alias("n")).orderBy("digits").collect()}
    members_each = min(MOST_MEMBERS, max(LEAST_MEMBERS, sum(totals.values()) // BLOCKS))
    blocks, n = {}, 0
    for size, total in totals.items():
        blocks[size] = range(n, n := n - (-total // members_each))
    near = {size: [b for other, own in blocks.items() if abs(other - size) < reach for b in own] for size in blocks}
    dealt = members.sparkSession.createDataFrame([(size, own.start, len(own), near[size]) for size, own in blocks.items()],
                                                 "digits int, first int, parts int, others array<int>")
    own = (F.col("first") + F.pmod(F.xxhash64("set_id"), F.col("parts"))).cast("int")
    met = (sets.join(F.broadcast(dealt), "digits").select("set_id", "users", own.alias("own"), F.explode("others").alias("other"))
           .select("set_id", "users", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    held = HELD_PAIRS if busy is None else busy
    return met.groupBy("low", "high").applyInArrow(_count_shared(min_shared, min_similarity, best, held), _PAIRS)


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair ``a, b`` and its reverse."""
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = [c for c in pairs.columns if c not in ("a", "b")]
    return pairs.select(F.explode(ways).alias("way"), *rest).select("way.a", "way.b", *rest)


def related_artists(ratings: DataFrame, songs: DataFrame, k: int = 10, min_shared: int = 5,
                    busy: int | None = None) -> DataFrame:
    """``artist_id, rank, related_id, n_shared, similarity``: the ``k`` most similar others of each artist.

    Similarity is the share of the listeners of either artist who listen to both;
    pairs with fewer than ``min_shared`` shared listeners don't count, and ties go
    to the lower id.
    """
    owners = songs.select(F.col("id").alias("song_id"), F.col("artist_id").alias("set_id")).where("set_id is not null")
    listens = (ratings.select("song_id", "user_id").where("user_id is not null").distinct()
               .join(owners, "song_id").select("set_id", "user_id").distinct())
    both = both_ways(overlapping_sets(listens, min_shared, busy, best=k)).withColumnsRenamed({"a": "artist_id", "b": "related_id"})
    place = Window.partitionBy("artist_id").orderBy(F.desc("similarity"), "related_id")
    return (both.withColumn("rank", F.row_number().over(place))
            .where(F.col("rank") <= k).select("artist_id", "rank", "related_id", "n_shared", "similarity"))


RELATED_ARTISTS_SQL = """
WITH l AS (SELECT DISTINCT s.artist_id AS a, r.user_id AS u FROM ratings r JOIN songs s ON s.id = r.song_id),
n AS (SELECT a, count(*) AS n FROM l GROUP BY a),
p AS (SELECT x.a AS artist_id, y.a AS related_id, count(*) AS n_shared
      FROM l x JOIN l y ON x.u = y.u AND x.a <> y.a GROUP BY 1, 2 HAVING count(*) >= 5),
j AS (SELECT p.*, n_shared / (n1.n + n2.n - n_shared) AS similarity
      FROM p JOIN n n1 ON n1.a = artist_id JOIN n n2 ON n2.a = related_id)
SELECT artist_id, CAST(rank AS INTEGER) AS rank, related_id, n_shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id) AS rank FROM j)
WHERE rank <= 10
"""
