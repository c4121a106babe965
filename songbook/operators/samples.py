"""Small samples from which totals over everything can be estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_rating_sample(ratings: DataFrame, song_genres: DataFrame, size: int = 1000) -> DataFrame:
    """``genre_id, song_id, n_ratings, weight``: up to ``size`` rated songs per genre, often rated ones likelier.

    Priority sampling: a song's priority is its number of ratings divided by a
    number between 0 and 1 that its ids determine.  The songs of highest priority
    are drawn, and each stands for at least as many ratings as the highest
    priority left out.  The weights of any part of a genre then add up to its
    ratings on average.  Every partition keeps only its own best songs of a genre
    before rows are moved, and the sample depends on nothing but the data.
    """
    rated = ratings.groupBy("song_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    draw = (F.shiftrightunsigned(F.xxhash64("genre_id", "song_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    songs = (song_genres.select("genre_id", "song_id").where("genre_id is not null").distinct().join(rated, "song_id")
             .withColumn("_priority", F.col("n_ratings") / draw))
    best_first = Window.partitionBy("genre_id").orderBy(F.desc("_priority"), "song_id")
    best = songs.withColumn("_place", F.row_number().over(best_first)).where(F.col("_place") <= size + 1)
    left_out = F.max(F.when(F.col("_place") > size, F.col("_priority"))).over(Window.partitionBy("genre_id"))
    return (best.withColumn("_left_out", left_out).where(F.col("_place") <= size)
            .select("genre_id", "song_id", "n_ratings",
                    F.greatest(F.col("n_ratings").cast("double"), F.col("_left_out")).alias("weight")))
