"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songbook.llm.frames import saved


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest neighbour of each ``a`` (or ``a`` itself)."""
    lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return pairs.join(lowest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_towards_minimum(both).where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    found = _towards_minimum(links)
    moved = found.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return found.select("a", F.col("low").alias("b")).unionByName(moved).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    links no longer change; every step works on one row per link, is written to
    the shared folder, and keeps no component in one place.  Self-links are
    ignored, so a node linked only to itself has no row.
    """
    links = saved(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while before[0]:
        links = saved(_small_star(_large_star(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
