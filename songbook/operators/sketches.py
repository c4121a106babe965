"""Approximate aggregates with stated error bounds.

Distinct counts use mergeable HLL sketches: built once per song (so the hot
single is reduced to one small sketch before any join) and unioned per
artist or month.  Quantiles use Spark's Greenwald-Khanna percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songbook.functions.text import month_start, name_key
from songbook.operators.keys import distinct_deliveries, scalar
from songbook.sources.catalog import Catalog

# HLL precision: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14
# Percentile sketch accuracy: rank error at most 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def approx_monthly_active_users(catalog: Catalog) -> DataFrame:
    return (catalog.ratings.groupBy(month_start("rating_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("est_users")))


def approx_distinct_listeners_per_artist(catalog: Catalog) -> DataFrame:
    """Distinct raters per artist: one sketch per song, joined to songs, unioned per artist."""
    per_song = catalog.ratings.groupBy("song_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sk"))
    songs = catalog.songs.select(F.col("id").alias("song_id"), "artist_id")
    return (per_song.join(songs, "song_id").groupBy("artist_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("est_listeners")))


def approx_heavy_hitter_songs(feed: DataFrame, *, min_share: float = 0.0075,
                              exact_names: bool = False) -> DataFrame:
    """(artist, title) groups holding at least ``min_share`` of the named rating rows.

    Counts come from one aggregation with map-side partial counts, which keeps
    each task's memory bounded and spills when needed; the shares are exact,
    so with the default cut every group of 1% or more is reported and none
    under 0.5%.
    """
    rows = distinct_deliveries(feed).filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
    groups = (rows.groupBy(name_key("artist", exact_names).alias("ak"), name_key("title", exact_names).alias("tk"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "artist", "title")).alias("f")))
    total = scalar(rows, F.count(F.lit(1)), 0)
    if total == 0:
        return groups.select(F.col("f.artist").alias("artist"), F.col("f.title").alias("title"),
                             F.lit(0.0).alias("est_share")).limit(0)
    return (groups.filter(F.col("n") >= F.lit(min_share * total))
            .select(F.col("f.artist").alias("artist"), F.col("f.title").alias("title"),
                    (F.col("n") / F.lit(float(total))).alias("est_share")))


def approx_song_popularity_quantiles(catalog: Catalog) -> DataFrame:
    """Per genre: estimated median and 90th percentile of ratings per linked song (0 if unrated)."""
    counts = catalog.ratings.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    linked = catalog.song_genres.select("song_id", "genre_id").distinct()
    per_song = linked.join(counts, "song_id", "left").select("genre_id", F.coalesce("n", F.lit(0)).alias("n"))
    q = per_song.groupBy("genre_id").agg(
        F.percentile_approx("n", [0.5, 0.9], PERCENTILE_ACCURACY).alias("q"))
    return (q.join(catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
            .select("genre", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")))
