"""Ranked and membership queries over the catalog.

Every ranking aggregates on bigint ids first (hash partial aggregation
absorbs hot songs and genres), joins names only onto the aggregated rows,
and ends in ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-k (``TakeOrderedAndProject``) instead of a global sort.  Year ranges
become date-literal bounds, so the filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.functions.text import month_start, sort_name, year_bounds
from songbook.sources.catalog import Catalog


def _check_n(n: int) -> None:
    if n < 0:
        raise ValueError("n must not be negative")


def _ranked(df: DataFrame, order: list, n: int, cols: list) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    The limit runs before the window, so the window only ever sees n rows.
    """
    _check_n(n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *cols)


def _singles(catalog: Catalog) -> DataFrame:
    return catalog.songs.filter(F.col("album_id").isNull() & F.col("release_date").isNotNull())


def prolific_artists(catalog: Catalog, *, n: int = 10, years: tuple[int, int] = (2015, 2020)) -> DataFrame:
    """Top ``n`` artists by singles released in the inclusive year range; ties by name, then id."""
    lo, hi = year_bounds(*years)
    counts = (_singles(catalog).filter(F.col("release_date").between(lo, hi))
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_singles")))
    named = counts.join(catalog.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")),
                        "artist_id")
    return _ranked(named, [F.desc("n_singles"), sort_name("artist"), "artist_id"], n,
                   ["artist", "n_singles"])


def last_single_in_year(catalog: Catalog, *, year: int = 2022) -> DataFrame:
    """Artists whose latest single of all time falls in ``year`` (tracks ignored)."""
    lo, hi = year_bounds(year, year)
    last = _singles(catalog).groupBy("artist_id").agg(F.max("release_date").alias("last"))
    return (last.filter(F.col("last").between(lo, hi))
            .join(catalog.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")),
                  "artist_id")
            .select("artist_id", "artist"))


def top_genres(catalog: Catalog, *, n: int = 10) -> DataFrame:
    """Top ``n`` genres by linked songs (singles and tracks alike); ties by name, then id."""
    counts = catalog.song_genres.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_songs"))
    named = counts.join(catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")),
                        "genre_id")
    return _ranked(named, [F.desc("n_songs"), sort_name("genre"), "genre_id"], n, ["genre", "n_songs"])


def album_and_single_artists(catalog: Catalog) -> DataFrame:
    """Artists with at least one track and one single, found in one aggregation over songs."""
    flags = (catalog.songs.groupBy("artist_id")
             .agg(F.bool_or(F.col("album_id").isNotNull()).alias("has_track"),
                  F.bool_or(F.col("album_id").isNull()).alias("has_single")))
    return (flags.filter("has_track AND has_single")
            .join(catalog.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")),
                  "artist_id")
            .select("artist_id", "artist"))


def _rated_songs(catalog: Catalog, counts: DataFrame) -> DataFrame:
    songs = catalog.songs.select(F.col("id").alias("song_id"), "title", F.col("artist_id"))
    artists = catalog.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist"))
    return counts.join(songs, "song_id").join(artists, "artist_id")


def most_rated_songs(catalog: Catalog, *, n: int = 10, years: tuple[int, int] = (2020, 2023)) -> DataFrame:
    """Top ``n`` songs by ratings dated in the year range; ties by title, artist, then id."""
    lo, hi = year_bounds(*years)
    counts = (catalog.ratings.filter(F.col("rating_date").between(lo, hi))
              .groupBy("song_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    return _ranked(_rated_songs(catalog, counts),
                   [F.desc("n_ratings"), sort_name("title"), sort_name("artist"), "song_id"], n,
                   ["title", "artist", "n_ratings"])


def most_engaged_users(catalog: Catalog, *, n: int = 10, years: tuple[int, int] = (2020, 2023)) -> DataFrame:
    """Top ``n`` users by ratings dated in the year range; ties by username, then id."""
    lo, hi = year_bounds(*years)
    counts = (catalog.ratings.filter(F.col("rating_date").between(lo, hi))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    named = counts.join(catalog.users.select(F.col("id").alias("user_id"), "username"), "user_id")
    return _ranked(named, [F.desc("n_ratings"), sort_name("username"), "user_id"], n,
                   ["username", "n_ratings"])


def _top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each ``group``; Spark applies the rank limit before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def prolific_artists_by_year(catalog: Catalog, *, k: int = 5) -> DataFrame:
    """For each release year, the ``k`` artists with the most singles that year."""
    counts = (_singles(catalog).groupBy(F.year("release_date").alias("year"), "artist_id")
              .agg(F.count(F.lit(1)).alias("n_singles")))
    named = counts.join(catalog.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")),
                        "artist_id")
    top = _top_per_group(named, "year", [F.desc("n_singles"), sort_name("artist"), "artist_id"], k)
    return top.select(F.col("year").cast("int").alias("year"), "rank", "artist", "n_singles")


def most_rated_songs_by_month(catalog: Catalog, *, k: int = 10) -> DataFrame:
    """For each month of rating dates, the ``k`` most rated songs in it."""
    counts = (catalog.ratings.groupBy(month_start("rating_date").alias("month"), "song_id")
              .agg(F.count(F.lit(1)).alias("n_ratings")))
    top = _top_per_group(_rated_songs(catalog, counts), "month",
                         [F.desc("n_ratings"), sort_name("title"), sort_name("artist"), "song_id"], k)
    return top.select("month", "rank", "title", "artist", "n_ratings")


# Reference SQL (DuckDB dialect) stating each ranking over the raw tables.  Names
# compare case- and accent-blind through lower(strip_accents(...)).
PROLIFIC_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, lower(strip_accents(a.name)), a.id) AS INTEGER) AS rank,
       a.name AS artist, n AS n_singles
FROM (SELECT artist_id, count(*) AS n FROM songs
      WHERE album_id IS NULL AND year(release_date) BETWEEN 2015 AND 2020 GROUP BY artist_id) s
JOIN artists a ON a.id = s.artist_id
ORDER BY rank LIMIT 10
"""

LAST_SINGLE_IN_YEAR_SQL = """
SELECT a.id AS artist_id, a.name AS artist
FROM (SELECT artist_id, max(release_date) AS d FROM songs
      WHERE album_id IS NULL AND release_date IS NOT NULL GROUP BY artist_id) s
JOIN artists a ON a.id = s.artist_id
WHERE year(s.d) = 2022
"""

TOP_GENRES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, lower(strip_accents(g.name)), g.id) AS INTEGER) AS rank,
       g.name AS genre, n AS n_songs
FROM (SELECT genre_id, count(*) AS n FROM song_genres GROUP BY genre_id) c
JOIN genres g ON g.id = c.genre_id
ORDER BY rank LIMIT 10
"""

MOST_RATED_SONGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, lower(strip_accents(s.title)),
                                        lower(strip_accents(a.name)), s.id) AS INTEGER) AS rank,
       s.title, a.name AS artist, n AS n_ratings
FROM (SELECT song_id, count(*) AS n FROM ratings
      WHERE year(rating_date) BETWEEN 2020 AND 2023 GROUP BY song_id) r
JOIN songs s ON s.id = r.song_id JOIN artists a ON a.id = s.artist_id
ORDER BY rank LIMIT 10
"""

MOST_ENGAGED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, lower(strip_accents(u.username)), u.id) AS INTEGER) AS rank,
       u.username, n AS n_ratings
FROM (SELECT user_id, count(*) AS n FROM ratings
      WHERE year(rating_date) BETWEEN 2020 AND 2023 GROUP BY user_id) r
JOIN users u ON u.id = r.user_id
ORDER BY rank LIMIT 10
"""

PROLIFIC_ARTISTS_BY_YEAR_SQL = """
SELECT * FROM (
  SELECT CAST(y AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY y ORDER BY n DESC, lower(strip_accents(a.name)), a.id)
              AS INTEGER) AS rank,
         a.name AS artist, n AS n_singles
  FROM (SELECT year(release_date) AS y, artist_id, count(*) AS n FROM songs
        WHERE album_id IS NULL AND release_date IS NOT NULL GROUP BY 1, 2) s
  JOIN artists a ON a.id = s.artist_id)
WHERE rank <= 5
"""

MOST_RATED_SONGS_BY_MONTH_SQL = """
SELECT * FROM (
  SELECT m AS month,
         CAST(row_number() OVER (PARTITION BY m ORDER BY n DESC, lower(strip_accents(s.title)),
                                 lower(strip_accents(a.name)), s.id) AS INTEGER) AS rank,
         s.title, a.name AS artist, n AS n_ratings
  FROM (SELECT CAST(date_trunc('month', rating_date) AS DATE) AS m, song_id, count(*) AS n
        FROM ratings GROUP BY 1, 2) r
  JOIN songs s ON s.id = r.song_id JOIN artists a ON a.id = s.artist_id)
WHERE rank <= 10
"""
