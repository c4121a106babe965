"""Groups of songs rated by largely the same users, a sign of coordinated ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songbook.operators.related import both_ways, overlapping_sets

Stage = Callable[[DataFrame, str], DataFrame]


def dense_core(links: DataFrame, min_links: int, stage: Stage) -> DataFrame:
    """``links`` (``a, b``, each both ways) without the nodes that have fewer than ``min_links`` links among those left.

    All such nodes are dropped together, again and again until none is left to drop.
    """
    links, left, step = stage(links, "links"), None, 0
    while left != (left := links.count()):
        weak = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < min_links)
        dropped = weak.select("a")
        links = stage(links.join(dropped, "a", "left_anti").join(dropped.toDF("b"), "b", "left_anti"), f"core-{step}")
        step += 1
    return links


def connected_groups(links: DataFrame, stage: Stage) -> DataFrame:
    """``song_id, group_id``: the lowest song that each song of ``links`` (both ways) is connected to.

    Every song takes the lowest group among its neighbours, then the group of that group's song.
    """
    groups, step, changed = stage(links.select(F.col("a").alias("song_id"), F.col("a").alias("group_id")).distinct(), "groups"), 0, True
    while changed:
        near = links.join(groups.toDF("b", "near"), "b").groupBy(F.col("a").alias("song_id")).agg(F.min("near").alias("near"))
        stepped = stage(groups.join(near, "song_id").select("song_id", F.least("group_id", "near").alias("group_id"),
                                                            F.col("group_id").alias("before")), f"near-{step}")
        changed = not stepped.where("group_id < before").isEmpty()
        far = stepped.select(F.col("song_id").alias("group_id"), F.col("group_id").alias("far"))
        groups = stage(stepped.join(far, "group_id").select("song_id", F.col("far").alias("group_id")), f"groups-{step}")
        step += 1
    return groups


def coordinated_rating_groups(ratings: DataFrame, stage: Stage, min_users: int = 5, min_similarity: float = 0.4,
                              min_links: int = 5) -> DataFrame:
    """``song_id, group_id, n_links, n_songs, n_users``: the songs that stay in groups of densely linked songs.

    Two songs are linked if at least ``min_users`` users rated both and these are
    at least ``min_similarity`` of the users who rated either.  Songs with fewer
    than ``min_links`` links to songs that stay are left out.  ``n_users`` counts the
    users who rated at least ``min_users`` songs of the group.  ``stage`` writes a
    step and reads it back.
    """
    rated = ratings.select(F.col("song_id").alias("set_id"), "user_id").dropna().distinct()
    links = dense_core(both_ways(overlapping_sets(rated, min_users, min_similarity=min_similarity).select("a", "b")), min_links, stage)
    groups = connected_groups(links, stage)
    degrees = links.groupBy(F.col("a").alias("song_id")).agg(F.count(F.lit(1)).alias("n_links"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_songs"))
    users = (rated.withColumnRenamed("set_id", "song_id").join(groups, "song_id").groupBy("group_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_users)
             .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_users")))
    return (groups.join(degrees, "song_id").join(sizes, "group_id").join(users, "group_id", "left")
            .select("song_id", "group_id", "n_links", "n_songs", F.coalesce("n_users", F.lit(0)).alias("n_users")))
