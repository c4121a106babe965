"""Places of songs in the monthly charts, looked up as of the time of a rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.functions.text import month_start
from songbook.sources.catalog import Catalog


def monthly_places(ratings: DataFrame, songs: DataFrame) -> DataFrame:
    """``song_id, month, place``: each month's ``songs`` by number of ratings; equally many ratings share a place.

    Places come from how many songs have each number of ratings, so a month's
    songs are never sorted in one task.
    """
    monthly = (ratings.groupBy("song_id", month_start("rating_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
               .join(songs, "song_id", "left_semi"))
    more = Window.partitionBy("month").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    places = (monthly.groupBy("month", "n").agg(F.count(F.lit(1)).alias("songs"))
              .select("month", "n", (F.coalesce(F.sum("songs").over(more), F.lit(0)) + 1).alias("place")))
    return monthly.join(places, ["month", "n"]).select("song_id", "month", "place")


def chart_place_when_rated(catalog: Catalog) -> DataFrame:
    """Every rating of a stored song by a stored artist with the song's place in its latest chart of an earlier month.

    A song stands in the chart of every month in which it is rated.  Its latest
    earlier chart is therefore the same for all its ratings of a month, and is
    found on one row per song and month.  Ratings then meet their song's months,
    which divides the ratings of a much rated song by time.
    """
    artists = catalog.artists.select(F.col("id").alias("artist_id"))
    songs = catalog.songs.join(artists, "artist_id", "left_semi").select(F.col("id").alias("song_id"))
    places = monthly_places(catalog.ratings, songs)
    by_month = Window.partitionBy("song_id").orderBy("month")
    earlier = places.select("song_id", "month", F.lag("month").over(by_month).alias("chart_month"),
                            F.lag("place").over(by_month).alias("place"))
    return (catalog.ratings.withColumn("month", month_start("rating_date")).join(earlier, ["song_id", "month"])
            .select("user_id", "song_id", "rating_date", "chart_month", "place"))


CHART_PLACE_WHEN_RATED_SQL = """
WITH r AS (SELECT user_id, song_id, rating_date, CAST(date_trunc('month', rating_date) AS DATE) AS month FROM ratings
           WHERE song_id IN (SELECT id FROM songs WHERE artist_id IN (SELECT id FROM artists))),
n AS (SELECT song_id, month, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT song_id, month, rank() OVER (PARTITION BY month ORDER BY n DESC) AS place FROM n)
SELECT r.user_id, r.song_id, r.rating_date, p.month AS chart_month, p.place
FROM r ASOF LEFT JOIN p ON r.song_id = p.song_id AND r.month > p.month
"""
