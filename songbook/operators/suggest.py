"""Suggestions for misspelled ratings: the artist's song whose title takes the fewest edits.

If two titles are at most ``k`` edits apart and one is cut into ``k + 1`` parts,
at least one part stands unchanged in the other, shifted by no more than the
edits before it.  So stored titles are indexed by artist, length and part, and a
title sent looks up only the pieces of itself that such a part could be.  Only
pairs that share a part are compared, and a large artist's titles are spread over
the cluster by their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songbook.functions.text import name_key, plain_letters
from songbook.operators.loads import resolve_rating_keys
from songbook.session import saved
from songbook.sources.catalog import Catalog


def _part(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of part ``i`` of a title; the last parts are one longer if it doesn't divide evenly."""
    size, longer = F.floor(length / parts), length % parts
    extra = F.greatest(i - (parts - longer), F.lit(0))
    return i * size + extra, size + F.when(i >= parts - longer, 1).otherwise(0)


def title_parts(titles: DataFrame, edits: int) -> DataFrame:
    """``titles`` with ``length, i, part`` for each of its ``edits + 1`` parts."""
    parts = titles.select("*", F.length("plain").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("i"))
    start, size = _part(F.col("length"), F.col("i"), edits + 1)
    return parts.withColumn("part", F.substring("plain", (start + 1).cast("int"), size.cast("int")))


def possible_parts(titles: DataFrame, edits: int) -> DataFrame:
    """``titles`` with ``length, i, part`` for every part of a title within ``edits`` that could stand in it."""
    own = F.length("plain")
    rows = titles.select("*", F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)).alias("length"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("i"))
    start, size = _part(F.col("length"), F.col("i"), edits + 1)
    shift = own - F.col("length")
    # No more than i edits lie before part i, and no more than the rest behind it.
    low = F.greatest(F.lit(0), start - F.col("i"), start + shift - (edits - F.col("i")))
    high = F.least(own - size, start + F.col("i"), start + shift + (edits - F.col("i")))
    rows = rows.select("*", size.cast("int").alias("_size"), low.alias("_low"), high.alias("_high")).where("_low <= _high")
    rows = rows.select("*", F.explode(F.sequence("_low", "_high")).alias("_at"))
    return rows.withColumn("part", F.substring("plain", (F.col("_at") + 1).cast("int"), F.col("_size"))) \
        .drop("_size", "_low", "_high", "_at").distinct()


def suggest_rating_songs(catalog: Catalog, feed: DataFrame, edits: int = 3) -> DataFrame:
    """``seq, song_id, title, distance`` for ratings whose artist is stored but has no song of that title.

    Candidates are all songs of the artists that match the name sent; characters
    that differ only in case or accents are equal.  Returned is the candidate with
    the fewest single characters to insert, delete or replace, if there are at most
    ``edits``, and the lowest id on ties.
    """
    exact = catalog.exact_names
    refused = saved(resolve_rating_keys(catalog, feed)
                    .where("user_id is not null and song_id is null and artist is not null and title is not null")
                    .select("seq", "artist", "title"), "refused-titles")
    asked = refused.select("artist", "title").distinct()
    names = asked.select("artist").distinct().withColumn("_k", name_key("artist", exact))
    stored = catalog.artists.select(F.col("id").alias("artist_id"), name_key("name", exact).alias("_k"))
    matches = names.join(stored, "_k").select("artist", "artist_id")
    groups = matches.groupBy("artist").agg(F.min("artist_id").alias("group"))
    members = matches.join(groups, "artist").select("artist_id", "group").distinct()
    wanted = asked.join(groups, "artist").withColumn("plain", plain_letters("title"))
    songs = (catalog.songs.where("title is not null").join(members, "artist_id")
             .select("group", plain_letters("title").alias("plain"), "id", F.col("title").alias("stored_title"))
             .groupBy("group", "plain").agg(F.min(F.struct("id", "stored_title")).alias("song")))
    near = (possible_parts(wanted.select("group", "plain").distinct(), edits)
            .join(title_parts(songs.withColumnRenamed("plain", "stored_plain").withColumn("plain", F.col("stored_plain")), edits)
                  .drop("plain"), ["group", "length", "i", "part"])
            # Compared at once: a pair that shares several parts is compared again, but pairs too far apart are never shuffled.
            .withColumn("distance", F.levenshtein("plain", "stored_plain", edits)).where("distance between 1 and " + str(edits))
            .groupBy("group", "plain").agg(F.min(F.struct("distance", "song")).alias("best")))
    return (refused.join(wanted.join(near, ["group", "plain"]), ["artist", "title"])
            .select("seq", F.col("best.song.id").alias("song_id"), F.col("best.song.stored_title").alias("title"),
                    F.col("best.distance").cast("int").alias("distance")))
