"""Per-entity statistics and membership reports over the catalog.

Ratings are the large, skewed table (one single draws half of all users), so
where a result only needs per-song totals, ratings are first reduced to one
row per song and only those rows are joined onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.functions.text import month_start, name_key
from songbook.sources.catalog import Catalog


def _artist_names(catalog: Catalog) -> DataFrame:
    return catalog.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist"))


def _links(catalog: Catalog) -> DataFrame:
    """Distinct (song_id, genre_id) links: a song is in a genre once, however often listed."""
    return catalog.song_genres.select("song_id", "genre_id").distinct()


def _per_song(ratings: DataFrame) -> DataFrame:
    """One row per rated song id: count, score sum, low and high counts."""
    return ratings.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.count_if(F.col("rating") <= 2).alias("n_low"),
        F.count_if(F.col("rating") >= 4).alias("n_high"),
    )


def song_rating_stats(catalog: Catalog) -> DataFrame:
    songs = catalog.songs.select(F.col("id").alias("song_id"), "title", "artist_id")
    return (_per_song(catalog.ratings).join(songs, "song_id")
            .join(_artist_names(catalog), "artist_id", "left")
            .select("song_id", "title", "artist", "n_ratings",
                    (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"), "n_low", "n_high"))


def artist_rating_stats(catalog: Catalog) -> DataFrame:
    """Per artist: distinct rated songs, ratings, distinct raters, mean score.

    Two grouped passes (by artist and song, by artist and user) replace two
    COUNT DISTINCTs, which Spark would otherwise run by tripling the rows.
    """
    songs = catalog.songs.select(F.col("id").alias("song_id"), "artist_id")
    rated = (catalog.ratings.select("user_id", "song_id", "rating").join(songs, "song_id")
             .join(catalog.artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi"))
    by_song = (rated.groupBy("artist_id", "song_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
               .groupBy("artist_id")
               .agg(F.count(F.lit(1)).alias("n_songs_rated"), F.sum("n").alias("n_ratings"),
                    F.sum("s").alias("s")))
    raters = (rated.select("artist_id", "user_id").distinct()
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_raters")))
    return (by_song.join(raters, "artist_id").join(_artist_names(catalog), "artist_id")
            .select("artist_id", "artist", "n_songs_rated", "n_ratings", "n_raters",
                    (F.col("s") / F.col("n_ratings")).alias("avg_rating")))


def genre_rating_stats(catalog: Catalog) -> DataFrame:
    """Per genre: ratings of its linked songs, distinct rated songs, mean score."""
    per_song = _per_song(catalog.ratings)
    return (_links(catalog).join(per_song, "song_id")
            .groupBy("genre_id")
            .agg(F.sum("n_ratings").alias("n_ratings"), F.count(F.lit(1)).alias("n_songs"),
                 F.sum("sum_rating").alias("s"))
            .join(catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")),
                  "genre_id")
            .select("genre", "n_ratings", "n_songs", (F.col("s") / F.col("n_ratings")).alias("avg_rating")))


def album_track_counts(catalog: Catalog) -> DataFrame:
    tracks = (catalog.songs.filter(F.col("album_id").isNotNull()).groupBy("album_id")
              .agg(F.count(F.lit(1)).alias("n_tracks")))
    return (catalog.albums.select(F.col("id").alias("album_id"), F.col("name").alias("album"), "artist_id")
            .join(tracks, "album_id", "left")
            .select("album_id", "album", "artist_id", F.coalesce("n_tracks", F.lit(0)).alias("n_tracks")))


def artist_catalog_summary(catalog: Catalog) -> DataFrame:
    songs = catalog.songs.groupBy("artist_id").agg(
        F.count_if(F.col("album_id").isNull()).alias("n_singles"),
        F.count_if(F.col("album_id").isNotNull()).alias("n_tracks"),
        F.min(F.when(F.col("album_id").isNull(), F.col("release_date"))).alias("s_first"),
        F.max(F.when(F.col("album_id").isNull(), F.col("release_date"))).alias("s_last"))
    albums = catalog.albums.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_albums"), F.min("release_date").alias("a_first"),
        F.max("release_date").alias("a_last"))
    z = F.lit(0).cast("bigint")
    return (_artist_names(catalog).join(songs, "artist_id", "left").join(albums, "artist_id", "left")
            .select("artist_id", "artist",
                    F.coalesce("n_singles", z).alias("n_singles"), F.coalesce("n_tracks", z).alias("n_tracks"),
                    F.coalesce("n_albums", z).alias("n_albums"),
                    F.least("s_first", "a_first").alias("first_release"),
                    F.greatest("s_last", "a_last").alias("last_release")))


def unrated_songs(catalog: Catalog) -> DataFrame:
    return (catalog.songs.join(catalog.ratings.select(F.col("song_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("song_id"), "title", "artist_id",
                    F.col("album_id").isNull().alias("is_single")))


def inactive_users(catalog: Catalog) -> DataFrame:
    return (catalog.users.join(catalog.ratings.select(F.col("user_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("user_id"), "username"))


def song_release_dates(catalog: Catalog) -> DataFrame:
    """(song_id, release_date): a single's own date, a track's album date."""
    singles = (catalog.songs.filter(F.col("album_id").isNull() & F.col("release_date").isNotNull())
               .select(F.col("id").alias("song_id"), "release_date"))
    albums = catalog.albums.select(F.col("id").alias("album_id"), "release_date")
    tracks = (catalog.songs.filter(F.col("album_id").isNotNull())
              .select(F.col("id").alias("song_id"), "album_id").join(albums, "album_id")
              .select("song_id", "release_date"))
    return singles.unionByName(tracks)


def ratings_before_release(catalog: Catalog) -> DataFrame:
    return (catalog.ratings.join(song_release_dates(catalog), "song_id")
            .filter(F.col("release_date") > F.col("rating_date"))
            .select("user_id", "song_id", "rating_date", "release_date",
                    F.datediff("release_date", "rating_date").alias("days_early")))


def shared_titles_across_artists(catalog: Catalog) -> DataFrame:
    keyed = catalog.songs.select(F.col("id").alias("song_id"), "title", "artist_id",
                                 name_key("title", catalog.exact_names).alias("tk"))
    shared = (keyed.select("tk", "artist_id").distinct().groupBy("tk")
              .agg(F.count(F.lit(1)).alias("n_artists")).filter(F.col("n_artists") >= 2))
    return keyed.join(shared, "tk").select("song_id", "title", "n_artists")


def user_activity_by_month(catalog: Catalog) -> DataFrame:
    return (catalog.ratings.join(catalog.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .groupBy("user_id", month_start("rating_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def genre_songs_by_decade(catalog: Catalog) -> DataFrame:
    year = F.year("release_date")
    return (catalog.song_genres.join(song_release_dates(catalog), "song_id")
            .groupBy("genre_id", (year - year % 10).alias("decade")).agg(F.count(F.lit(1)).alias("n_songs"))
            .join(catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")),
                  "genre_id")
            .select("genre", F.col("decade").cast("int"), "n_songs"))


def genre_cooccurrence(catalog: Catalog) -> DataFrame:
    """Songs per unordered pair of distinct genres linked to the same song.

    Songs are first grouped by their whole (sorted) genre set, so pairs are
    generated once per distinct set and weighted by its song count; the
    genre set is bounded by the fixed genre table, never by the data.
    """
    sets = (catalog.song_genres.groupBy("song_id")
            .agg(F.array_sort(F.collect_set("genre_id")).alias("g"))
            .filter(F.size("g") >= 2)
            .groupBy("g").agg(F.count(F.lit(1)).alias("n")))
    first = sets.select("n", "g", F.posexplode("g").alias("i", "a"))
    pairs = (first.select("n", "i", "a", F.posexplode("g").alias("j", "b"))
             .filter(F.col("i") < F.col("j")))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("n_songs"))
    g = catalog.genres.select("id", "name")
    return (counts.join(g.select(F.col("id").alias("a"), F.col("name").alias("genre_a")), "a")
            .join(g.select(F.col("id").alias("b"), F.col("name").alias("genre_b")), "b")
            .select("genre_a", "genre_b", "n_songs"))


def artist_genre_mix(catalog: Catalog) -> DataFrame:
    """Per artist and genre: songs of the artist linked to the genre, and their share.

    The share divides by the artist's songs that have any genre link, so a
    song in two genres counts in both and shares may sum above 1.  Artists
    and genres must exist.
    """
    songs = catalog.songs.select(F.col("id").alias("song_id"), "artist_id") \
        .join(catalog.artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    linked = _links(catalog).join(songs, "song_id")
    per = linked.groupBy("artist_id", "genre_id").agg(F.count(F.lit(1)).alias("n_songs"))
    totals = (linked.select("artist_id", "song_id").distinct().groupBy("artist_id")
              .agg(F.count(F.lit(1)).alias("n_linked")))
    return (per.join(totals, "artist_id")
            .join(catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
            .select("artist_id", "genre", "n_songs", (F.col("n_songs") / F.col("n_linked")).alias("share")))


def user_genre_profile(catalog: Catalog) -> DataFrame:
    per = (catalog.ratings.join(catalog.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
           .join(_links(catalog), "song_id")
           .join(catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
           .groupBy("user_id", "genre_id", "genre")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    total = F.sum("n_ratings").over(Window.partitionBy("user_id"))
    return per.select("user_id", "genre", "n_ratings", "avg_rating", (F.col("n_ratings") / total).alias("share"))


def rating_cohort_retention(catalog: Catalog) -> DataFrame:
    """Per month of first rating and months since: the cohort's users and those who rated again then."""
    months = catalog.ratings.select("user_id", month_start("rating_date").alias("month")).distinct()
    starts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    active = (months.join(starts, "user_id")
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    sizes = starts.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_users"))
    return (active.join(sizes, "cohort")
            .select("cohort", "months_after", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("share")))


def rating_score_drift(catalog: Catalog) -> DataFrame:
    """Per song and month, the mean score and its change against all earlier months of the song."""
    monthly = (catalog.ratings.groupBy("song_id", month_start("rating_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total")))
    earlier = Window.partitionBy("song_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_ratings").over(earlier), F.lit(0))
    songs = catalog.songs.select(F.col("id").alias("song_id"), "title")
    return (monthly.withColumn("n_earlier", before).withColumn("earlier", F.sum("total").over(earlier))
            .withColumn("avg_rating", F.col("total") / F.col("n_ratings"))
            .withColumn("avg_earlier", F.when(F.col("n_earlier") > 0, F.col("earlier") / F.col("n_earlier")))
            .join(songs, "song_id")
            .select("song_id", "title", "month", "n_ratings", "avg_rating", "n_earlier", "avg_earlier",
                    (F.col("avg_rating") - F.col("avg_earlier")).alias("change")))


def song_table(catalog: Catalog) -> DataFrame:
    """All songs with artist, album, release date, genres and rating totals, one row each."""
    names = catalog.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre"))
    genres = (_links(catalog).join(names, "genre_id").groupBy("song_id")
              .agg(F.array_sort(F.collect_list(F.struct("genre_id", "genre"))).alias("links")))
    albums = catalog.albums.select(F.col("id").alias("album_id"), F.col("name").alias("album"),
                                   F.col("release_date").alias("album_date"))
    ratings = catalog.ratings.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    return (catalog.songs.withColumnRenamed("id", "song_id").join(_artist_names(catalog), "artist_id", "left")
            .join(albums, "album_id", "left").join(genres, "song_id", "left").join(ratings, "song_id", "left")
            .select("song_id", "title", "artist", "album",
                    F.when(F.col("album_id").isNull(), F.col("release_date")).otherwise(F.col("album_date")).alias("released"),
                    F.coalesce(F.col("links.genre"), F.array().cast("array<string>")).alias("genres"),
                    F.coalesce("n", F.lit(0)).alias("n_ratings"), "avg_rating"))


# Reference SQL (DuckDB dialect) for the statistics above, over the raw tables.
SONG_RATING_STATS_SQL = """
SELECT s.id AS song_id, s.title, a.name AS artist, count(*) AS n_ratings, avg(r.rating) AS avg_rating,
       count(*) FILTER (WHERE r.rating <= 2) AS n_low, count(*) FILTER (WHERE r.rating >= 4) AS n_high
FROM ratings r JOIN songs s ON s.id = r.song_id LEFT JOIN artists a ON a.id = s.artist_id
GROUP BY s.id, s.title, a.name
"""

ARTIST_RATING_STATS_SQL = """
SELECT a.id AS artist_id, a.name AS artist, count(DISTINCT r.song_id) AS n_songs_rated,
       count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_raters, avg(r.rating) AS avg_rating
FROM ratings r JOIN songs s ON s.id = r.song_id JOIN artists a ON a.id = s.artist_id
GROUP BY a.id, a.name
"""

GENRE_RATING_STATS_SQL = """
SELECT g.name AS genre, count(*) AS n_ratings, count(DISTINCT r.song_id) AS n_songs, avg(r.rating) AS avg_rating
FROM ratings r JOIN (SELECT DISTINCT song_id, genre_id FROM song_genres) sg ON sg.song_id = r.song_id
JOIN genres g ON g.id = sg.genre_id
GROUP BY g.id, g.name
"""

ALBUM_TRACK_COUNTS_SQL = """
SELECT al.id AS album_id, al.name AS album, al.artist_id,
       (SELECT count(*) FROM songs s WHERE s.album_id = al.id) AS n_tracks
FROM albums al
"""

ARTIST_CATALOG_SUMMARY_SQL = """
SELECT a.id AS artist_id, a.name AS artist,
       (SELECT count(*) FROM songs s WHERE s.artist_id = a.id AND s.album_id IS NULL) AS n_singles,
       (SELECT count(*) FROM songs s WHERE s.artist_id = a.id AND s.album_id IS NOT NULL) AS n_tracks,
       (SELECT count(*) FROM albums al WHERE al.artist_id = a.id) AS n_albums,
       (SELECT min(d) FROM (SELECT release_date AS d FROM songs s WHERE s.artist_id = a.id AND s.album_id IS NULL
                            UNION ALL SELECT release_date FROM albums al WHERE al.artist_id = a.id)) AS first_release,
       (SELECT max(d) FROM (SELECT release_date AS d FROM songs s WHERE s.artist_id = a.id AND s.album_id IS NULL
                            UNION ALL SELECT release_date FROM albums al WHERE al.artist_id = a.id)) AS last_release
FROM artists a
"""

UNRATED_SONGS_SQL = """
SELECT id AS song_id, title, artist_id, album_id IS NULL AS is_single FROM songs s
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.song_id = s.id)
"""

INACTIVE_USERS_SQL = """
SELECT id AS user_id, username FROM users u WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id)
"""

RATINGS_BEFORE_RELEASE_SQL = """
WITH rel AS (
  SELECT id AS song_id, release_date FROM songs WHERE album_id IS NULL AND release_date IS NOT NULL
  UNION ALL
  SELECT s.id, al.release_date FROM songs s JOIN albums al ON al.id = s.album_id)
SELECT r.user_id, r.song_id, r.rating_date, rel.release_date,
       CAST(rel.release_date - r.rating_date AS INTEGER) AS days_early
FROM ratings r JOIN rel ON rel.song_id = r.song_id WHERE rel.release_date > r.rating_date
"""

SHARED_TITLES_ACROSS_ARTISTS_SQL = """
WITH t AS (SELECT lower(strip_accents(title)) AS k, count(DISTINCT artist_id) AS n FROM songs GROUP BY 1)
SELECT s.id AS song_id, s.title, t.n AS n_artists
FROM songs s JOIN t ON t.k = lower(strip_accents(s.title)) WHERE t.n >= 2
"""

USER_ACTIVITY_BY_MONTH_SQL = """
SELECT r.user_id, CAST(date_trunc('month', r.rating_date) AS DATE) AS month, count(*) AS n_ratings,
       avg(r.rating) AS avg_rating
FROM ratings r WHERE r.user_id IN (SELECT id FROM users) GROUP BY 1, 2
"""

GENRE_SONGS_BY_DECADE_SQL = """
WITH rel AS (
  SELECT id AS song_id, release_date FROM songs WHERE album_id IS NULL AND release_date IS NOT NULL
  UNION ALL
  SELECT s.id, al.release_date FROM songs s JOIN albums al ON al.id = s.album_id)
SELECT g.name AS genre, CAST(year(rel.release_date) - year(rel.release_date) % 10 AS INTEGER) AS decade,
       count(*) AS n_songs
FROM song_genres sg JOIN genres g ON g.id = sg.genre_id JOIN rel ON rel.song_id = sg.song_id
GROUP BY g.id, g.name, 2
"""

GENRE_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT song_id, genre_id FROM song_genres)
SELECT ga.name AS genre_a, gb.name AS genre_b, count(*) AS n_songs
FROM l x JOIN l y ON x.song_id = y.song_id AND x.genre_id < y.genre_id
JOIN genres ga ON ga.id = x.genre_id JOIN genres gb ON gb.id = y.genre_id
GROUP BY ga.id, ga.name, gb.id, gb.name
"""

USER_GENRE_PROFILE_SQL = """
WITH c AS (
  SELECT r.user_id, g.id AS gid, g.name AS genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
  FROM ratings r JOIN (SELECT DISTINCT song_id, genre_id FROM song_genres) sg ON sg.song_id = r.song_id
  JOIN genres g ON g.id = sg.genre_id
  WHERE r.user_id IN (SELECT id FROM users) GROUP BY 1, 2, 3)
SELECT user_id, genre, n_ratings, avg_rating,
       n_ratings / sum(n_ratings) OVER (PARTITION BY user_id) AS share
FROM c
"""

ARTIST_GENRE_MIX_SQL = """
WITH l AS (SELECT DISTINCT sg.song_id, sg.genre_id, s.artist_id
           FROM song_genres sg JOIN songs s ON s.id = sg.song_id WHERE s.artist_id IN (SELECT id FROM artists)),
t AS (SELECT artist_id, count(DISTINCT song_id) AS n FROM l GROUP BY 1)
SELECT l.artist_id, g.name AS genre, count(*) AS n_songs, count(*) / t.n AS share
FROM l JOIN genres g ON g.id = l.genre_id JOIN t ON t.artist_id = l.artist_id
GROUP BY l.artist_id, g.id, g.name, t.n
"""

RATING_COHORT_RETENTION_SQL = """
WITH s AS (SELECT user_id, date_trunc('month', min(rating_date)) AS c FROM ratings GROUP BY 1),
n AS (SELECT c, count(*) AS n_users FROM s GROUP BY 1)
SELECT CAST(c AS DATE) AS cohort, CAST(datediff('month', c, rating_date) AS INTEGER) AS months_after, any_value(n_users) AS n_users,
       count(DISTINCT user_id) AS n_active, count(DISTINCT user_id) / any_value(n_users) AS share
FROM ratings JOIN s USING (user_id) JOIN n USING (c) GROUP BY 1, 2
"""

RATING_SCORE_DRIFT_SQL = """
WITH m AS (SELECT song_id, CAST(date_trunc('month', rating_date) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS avg_rating
           FROM ratings GROUP BY 1, 2),
p AS (SELECT m.song_id, m.month, count(r.rating) AS n_earlier, avg(r.rating) AS avg_earlier
      FROM m LEFT JOIN ratings r ON r.song_id = m.song_id AND r.rating_date < m.month GROUP BY 1, 2)
SELECT song_id, title, month, n_ratings, avg_rating, n_earlier, avg_earlier, avg_rating - avg_earlier AS change
FROM m JOIN p USING (song_id, month) JOIN songs ON songs.id = song_id
"""

SONG_TABLE_SQL = """
SELECT s.id AS song_id, s.title, a.name AS artist, al.name AS album,
       CASE WHEN s.album_id IS NULL THEN s.release_date ELSE al.release_date END AS released,
       coalesce((SELECT list(g.name ORDER BY g.id) FROM genres g
                 WHERE g.id IN (SELECT genre_id FROM song_genres l WHERE l.song_id = s.id)), []) AS genres,
       coalesce(r.n, 0) AS n_ratings, r.m AS avg_rating
FROM songs s LEFT JOIN artists a ON a.id = s.artist_id LEFT JOIN albums al ON al.id = s.album_id
LEFT JOIN (SELECT song_id, count(*) AS n, avg(rating) AS m FROM ratings GROUP BY 1) r ON r.song_id = s.id
"""
