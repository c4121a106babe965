"""Runnable jobs: each takes a session and the folder holding the catalog and
feed tables, runs one query or load over the whole tables, and returns its
result as a DataFrame.  Jobs that write (loads, deletes, snapshots) write into
a new folder under the session's ``spark.checkpoint.dir`` and never touch the
input folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import CI_AI, name_key, star_value, strict_date
from songbook.operators import (
    changes, charts, deletes, graph, integrity, learn, loads, pairs, rankings, rating_groups, related, repair, samples,
    sketches, stats, suggest,
)
from songbook.operators.keys import distinct_deliveries
from songbook.plans import catch_up, nightly
from songbook.plans.publish import publish_load
from songbook.session import checkpoint_root, new_run_folder
from songbook.sources import catalog as catalog_io
from songbook.sources.catalog import Catalog, read_catalog, read_feed, read_snapshot, table_counts, write_catalog
from songbook.sources.schemas import CATALOG_SCHEMAS, CATALOG_TABLES
from songbook.streaming import jobs as sjobs


def _catalog(spark: SparkSession, folder: str, exact: bool = False):
    return read_catalog(spark, folder, exact)


# ----------------------------------------------------------------- rankings

def prolific_artists(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.prolific_artists(_catalog(spark, folder), n=10, years=(2015, 2020))


def last_single_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.last_single_in_year(_catalog(spark, folder), year=2022)


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_genres(_catalog(spark, folder), n=10)


def album_and_single_artists(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.album_and_single_artists(_catalog(spark, folder))


def most_rated_songs(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.most_rated_songs(_catalog(spark, folder), n=10, years=(2020, 2023))


def most_engaged_users(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.most_engaged_users(_catalog(spark, folder), n=10, years=(2020, 2023))


def prolific_artists_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.prolific_artists_by_year(_catalog(spark, folder), k=5)


def most_rated_songs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.most_rated_songs_by_month(_catalog(spark, folder), k=10)


# ----------------------------------------------------------------- single loads

_LOADERS = {
    "single_feed": loads.load_singles,
    "album_feed": loads.load_albums,
    "user_feed": loads.load_users,
    "rating_feed": loads.load_ratings,
}


def _loaded_alone(spark: SparkSession, folder: str, feed: str, job: str) -> loads.LoadResult:
    """The result of loading one feed on the stored catalog; its steps are saved, so no part of it repeats them."""
    stage = nightly.materializer(spark, new_run_folder(spark, job))
    return _LOADERS[feed](_catalog(spark, folder), read_feed(spark, folder, feed), stage=stage)


def _run_load(spark: SparkSession, folder: str, feed: str, job: str):
    base = _catalog(spark, folder)
    run = new_run_folder(spark, job)
    result = _LOADERS[feed](base, read_feed(spark, folder, feed), stage=nightly.materializer(spark, run))
    catalog, outcomes = publish_load(spark, base, result, run, feed)
    return run, catalog, outcomes


def load_singles(spark: SparkSession, folder: str) -> DataFrame:
    _, _, outcomes = _run_load(spark, folder, "single_feed", "load_singles")
    return outcomes.select("seq", "status")


def load_albums(spark: SparkSession, folder: str) -> DataFrame:
    _, _, outcomes = _run_load(spark, folder, "album_feed", "load_albums")
    return outcomes.select("seq", "status", "n_tracks_added")


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    _, _, outcomes = _run_load(spark, folder, "user_feed", "load_users")
    return outcomes.select("seq", "status")


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    _, _, outcomes = _run_load(spark, folder, "rating_feed", "load_ratings")
    return outcomes.select("seq", "status")


def single_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_singles(_catalog(spark, folder), read_feed(spark, folder, "single_feed")).rejects


def album_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_albums(_catalog(spark, folder), read_feed(spark, folder, "album_feed")).rejects


def user_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_users(_catalog(spark, folder), read_feed(spark, folder, "user_feed")).rejects


def rating_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_alone(spark, folder, "rating_feed", "rating_rejects").rejects


# ----------------------------------------------------------------- loader steps

def upsert_artists(spark: SparkSession, folder: str) -> DataFrame:
    r = loads.load_singles(_catalog(spark, folder), read_feed(spark, folder, "single_feed"))
    return r.steps["new_artists"].select("name", "first_seq")


def upsert_genres(spark: SparkSession, folder: str) -> DataFrame:
    r = loads.load_singles(_catalog(spark, folder), read_feed(spark, folder, "single_feed"))
    return r.steps["new_genres"].select("name", "first_seq")


def assign_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    r = loads.load_singles(_catalog(spark, folder), read_feed(spark, folder, "single_feed"))
    return r.steps["new_artists"].select("name", "id")


def link_song_genres(spark: SparkSession, folder: str) -> DataFrame:
    r = loads.load_singles(_catalog(spark, folder), read_feed(spark, folder, "single_feed"))
    return r.steps["links"]


def expand_album_tracks(spark: SparkSession, folder: str) -> DataFrame:
    r = loads.load_albums(_catalog(spark, folder), read_feed(spark, folder, "album_feed"))
    return r.steps["tracks"]


def new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_alone(spark, folder, "rating_feed", "new_ratings").steps["new_ratings"]


def resolve_rating_keys(spark: SparkSession, folder: str) -> DataFrame:
    return loads.resolve_rating_keys(_catalog(spark, folder), read_feed(spark, folder, "rating_feed")) \
        .select("seq", "user_id", "song_id")


# ----------------------------------------------------------------- nightly

def _nightly(spark: SparkSession, folder: str, job: str, exact: bool = False):
    run = new_run_folder(spark, job)
    finished = nightly.run_nightly_load(spark, folder, folder, f"{run}/work", exact)
    nightly.publish_final(spark, folder, finished, f"{run}/snapshot", exact)
    return run, finished


def load_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    _, finished = _nightly(spark, folder, "load_all_feeds")
    return nightly.outcome_summary(spark, finished)


def load_all_feeds_exact_names(spark: SparkSession, folder: str) -> DataFrame:
    _, finished = _nightly(spark, folder, "load_all_feeds_exact_names", exact=True)
    return nightly.outcome_summary(spark, finished)


def feed_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Each loader alone on the stored catalog, none seeing another's additions."""
    out = None
    for feed in _LOADERS:
        part = (_loaded_alone(spark, folder, feed, "feed_rejects").outcomes.groupBy("status")
                .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(feed).alias("feed"), "status", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


# ----------------------------------------------------------------- statistics

def _stat(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_catalog(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


song_rating_stats = _stat(stats.song_rating_stats)
artist_rating_stats = _stat(stats.artist_rating_stats)
genre_rating_stats = _stat(stats.genre_rating_stats)
album_track_counts = _stat(stats.album_track_counts)
artist_catalog_summary = _stat(stats.artist_catalog_summary)
unrated_songs = _stat(stats.unrated_songs)
inactive_users = _stat(stats.inactive_users)
ratings_before_release = _stat(stats.ratings_before_release)
shared_titles_across_artists = _stat(stats.shared_titles_across_artists)
user_activity_by_month = _stat(stats.user_activity_by_month)
genre_songs_by_decade = _stat(stats.genre_songs_by_decade)
genre_cooccurrence = _stat(stats.genre_cooccurrence)
user_genre_profile = _stat(stats.user_genre_profile)
artist_genre_mix = _stat(stats.artist_genre_mix)
rating_cohort_retention = _stat(stats.rating_cohort_retention)
rating_score_drift = _stat(stats.rating_score_drift)
audit_unique_keys = _stat(integrity.audit_unique_keys)
audit_foreign_keys = _stat(integrity.audit_foreign_keys)
audit_row_checks = _stat(integrity.audit_row_checks)
audit_genre_rules = _stat(integrity.audit_genre_rules)
name_case_conflicts = _stat(integrity.name_case_conflicts)


def publish_song_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the flat song table for search and reporting, and returns it as written."""
    path = new_run_folder(spark, "song_table")
    stats.song_table(_catalog(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- deletes and repairs

def _write_and_count(spark: SparkSession, catalog, job: str) -> DataFrame:
    written = write_catalog(catalog, f"{new_run_folder(spark, job)}/snapshot")
    return table_counts(written)


def delete_artists_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Artists named Lumen Vale (collated) or starting with the exact text 'DJ '."""
    cat = _catalog(spark, folder)
    chosen = cat.artists.filter((name_key("name") == F.collate(F.lit("Lumen Vale"), CI_AI))
                                | F.col("name").startswith("DJ "))
    return _write_and_count(spark, deletes.cascade_delete(cat, artists=chosen), "delete_artists_cascade")


def delete_albums_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Albums released before 1990-01-01, with their tracks."""
    cat = _catalog(spark, folder)
    chosen = cat.albums.filter(F.col("release_date") < F.lit(datetime.date(1990, 1, 1)))
    return _write_and_count(spark, deletes.cascade_delete(cat, albums=chosen), "delete_albums_cascade")


def delete_songs_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Singles released before 1980-01-01 and every song titled Glasswing Overture (collated)."""
    cat = _catalog(spark, folder)
    old_single = F.col("album_id").isNull() & (F.col("release_date") < F.lit(datetime.date(1980, 1, 1)))
    hot = name_key("title") == F.collate(F.lit("Glasswing Overture"), CI_AI)
    chosen = cat.songs.filter(F.coalesce(old_single, F.lit(False)) | hot)
    return _write_and_count(spark, deletes.cascade_delete(cat, songs=chosen), "delete_songs_cascade")


def _without_dotted_users(cat: Catalog) -> Catalog:
    return deletes.cascade_delete(cat, users=cat.users.filter(F.col("username").contains(".")))


def delete_users_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose username contains a full stop, with their ratings."""
    return _write_and_count(spark, _without_dotted_users(_catalog(spark, folder)), "delete_users_cascade")


def delete_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres Opera and Chanson, refused as a whole if an album uses either."""
    cat = _catalog(spark, folder)
    res = deletes.delete_genres(cat, ["Opera", "Chanson"])
    report = res.report
    if not res.refused:
        written = write_catalog(res.catalog, f"{new_run_folder(spark, 'delete_genres')}/snapshot",
                                reuse_sources=True)
        table_counts(written).collect()
    return report


def clear_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_count(spark, catalog_io.clear_catalog(_catalog(spark, folder)), "clear_catalog")


def write_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Copy all seven tables into a new snapshot folder; counts are read back from it."""
    written = write_catalog(_catalog(spark, folder), f"{new_run_folder(spark, 'snapshot')}/snapshot")
    return table_counts(written)


def read_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of a catalog opened with schema validation."""
    cat = read_catalog(spark, folder, validate=True)
    counts = table_counts(cat)
    widths = spark.createDataFrame([(t, len(CATALOG_SCHEMAS[t].fields)) for t in CATALOG_TABLES],
                                   "table_name string, n_columns int")
    return counts.join(F.broadcast(widths), "table_name").select("table_name", "n_rows", "n_columns")


def normalize_track_dates(spark: SparkSession, folder: str) -> DataFrame:
    cat = integrity.normalize_track_dates(_catalog(spark, folder))
    written = write_catalog(cat, f"{new_run_folder(spark, 'normalize_track_dates')}/snapshot",
                            reuse_sources=True)
    return written.songs.select("id", "album_id", "release_date")


def merge_duplicate_artists(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "merge_duplicate_artists")
    new, moves, blocked = integrity.merge_duplicate_artists(_catalog(spark, folder))
    moves.write.parquet(f"{run}/merged")
    blocked.write.parquet(f"{run}/unmerged")
    write_catalog(new, f"{run}/snapshot", reuse_sources=True)
    return spark.read.parquet(f"{run}/merged")


# ----------------------------------------------------------------- feed checks

def parse_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for feed, col in (("single_feed", "release_date"), ("album_feed", "release_date"),
                      ("rating_feed", "rating_date")):
        parts.append(distinct_deliveries(read_feed(spark, folder, feed))
                     .select(F.lit(feed).alias("feed"), "seq", strict_date(col).alias("parsed")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def validate_rating_scores(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_deliveries(read_feed(spark, folder, "rating_feed")) \
        .select("seq", star_value("stars").alias("rating"))


def quarantine_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed rows of each feed, loaded alone on the stored catalog; side tables keep all columns."""
    run = new_run_folder(spark, "quarantine")
    out = None
    for feed in _LOADERS:
        q = _loaded_alone(spark, folder, feed, "quarantine").quarantine
        q.write.parquet(f"{run}/{feed}")
        part = spark.read.parquet(f"{run}/{feed}").select(F.lit(feed).alias("feed"), "seq", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def replayed_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for feed in _LOADERS:
        part = (read_feed(spark, folder, feed).groupBy("seq").agg(F.count(F.lit(1)).alias("n_copies"))
                .filter("n_copies > 1").select(F.lit(feed).alias("feed"), "seq", "n_copies"))
        out = part if out is None else out.unionByName(part)
    return out


def repair_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a repaired snapshot and, beside it, the removed rows of each table with the rule they broke."""
    run = new_run_folder(spark, "repair_catalog")
    result = repair.repair_catalog(_catalog(spark, folder), nightly.materializer(spark, run))
    for table, rows in result.removed.items():
        rows.write.parquet(f"{run}/removed/{table}")
    write_catalog(result.catalog, f"{run}/snapshot")
    return result.report


def suggest_rating_songs(spark: SparkSession, folder: str) -> DataFrame:
    return suggest.suggest_rating_songs(_catalog(spark, folder), read_feed(spark, folder, "rating_feed"))


def related_artists(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return related.related_artists(cat.ratings, cat.songs)


def coordinated_rating_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Songs that largely the same users rated, with the group that they form."""
    run = new_run_folder(spark, "coordinated_rating_groups")
    return rating_groups.coordinated_rating_groups(_catalog(spark, folder).ratings, nightly.materializer(spark, run))


def weighted_rating_sample(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return samples.weighted_rating_sample(cat.ratings, cat.song_genres)


def chart_place_when_rated(spark: SparkSession, folder: str) -> DataFrame:
    return charts.chart_place_when_rated(_catalog(spark, folder))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a night's work changes: all feeds loaded, users whose name contains a full stop deleted, track dates repaired.

    The change set of each table stays in the run's folder, for copies of the catalog kept elsewhere.
    """
    run, _ = _nightly(spark, folder, "catalog_changes")
    cleaned = integrity.normalize_track_dates(_without_dotted_users(read_snapshot(spark, f"{run}/snapshot")))
    new = write_catalog(cleaned, f"{run}/cleaned", reuse_sources=True)
    return changes.catalog_changes(_catalog(spark, folder), new, nightly.materializer(spark, run))


def album_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """The albums that the album load accepts, with how many of their listed titles became tracks and why the rest did not."""
    run = new_run_folder(spark, "album_completeness")
    feed = read_feed(spark, folder, "album_feed")
    return loads.album_completeness(loads.load_albums(_catalog(spark, folder), feed, nightly.materializer(spark, run)))


# ----------------------------------------------------------------- restartable loads

def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly load stopped twice (inside the album stage, then before the rating
    stage's marker) and restarted; the final snapshot's table counts."""
    run = new_run_folder(spark, "resume_interrupted_load")
    work = f"{run}/work"
    for stop in (("album_feed", "classified"), ("rating_feed", "published")):
        try:
            nightly.run_nightly_load(spark, folder, folder, work,
                                     stop_after=lambda feed, step, s=stop: (feed, step) == s)
        except nightly.Interrupted:
            pass
    finished = nightly.run_nightly_load(spark, folder, folder, work)
    return table_counts(nightly.publish_final(spark, folder, finished, f"{run}/snapshot"))


def catch_up_nightly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """All days of the feeds loaded in one run, with ratings of unknown users or songs tried again day by day."""
    feeds = {name: read_feed(spark, folder, name) for name, _ in nightly.STAGES}
    return catch_up.catch_up(spark, _catalog(spark, folder), feeds, new_run_folder(spark, "catch_up_nightly_loads"))


def load_ratings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings loaded day by day as they arrived, stopped once after the third day and rerun."""
    cat = _catalog(spark, folder)
    feed = read_feed(spark, folder, "rating_feed")
    work = f"{new_run_folder(spark, 'load_ratings_by_day')}/days"
    seen = []

    def stop_once(tag: str) -> bool:
        seen.append(tag)
        return len(seen) == 3

    try:
        nightly.load_ratings_by_day(spark, cat, feed, work, stop_after=stop_once)
    except nightly.Interrupted:
        pass
    return nightly.load_ratings_by_day(spark, cat, feed, work).select("seq", "status", "arrival_day")


# Reference SQL (DuckDB dialect) for the feed checks and deletes above, over the raw tables.
_STRICT_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")

PARSE_FEED_DATES_SQL = f"""
SELECT DISTINCT 'single_feed' AS feed, seq, {_STRICT_DATE.format(c='release_date')} AS parsed FROM single_feed
UNION ALL SELECT DISTINCT 'album_feed', seq, {_STRICT_DATE.format(c='release_date')} FROM album_feed
UNION ALL SELECT DISTINCT 'rating_feed', seq, {_STRICT_DATE.format(c='rating_date')} FROM rating_feed
"""

VALIDATE_RATING_SCORES_SQL = """
SELECT DISTINCT seq,
       CASE WHEN regexp_full_match(trim(stars, ' '), '[+-]?[0-9]+')
             AND CAST(ltrim(ltrim(trim(stars, ' '), '+'), '0') AS VARCHAR) IN ('1', '2', '3', '4', '5')
            THEN CAST(ltrim(ltrim(trim(stars, ' '), '+'), '0') AS INTEGER) END AS rating
FROM rating_feed
"""

REPLAYED_FEED_ROWS_SQL = """
SELECT 'single_feed' AS feed, seq, count(*) AS n_copies FROM single_feed GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'album_feed', seq, count(*) FROM album_feed GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'user_feed', seq, count(*) FROM user_feed GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'rating_feed', seq, count(*) FROM rating_feed GROUP BY seq HAVING count(*) > 1
"""

READ_CATALOG_SNAPSHOT_SQL = """
SELECT 'artists' AS table_name, count(*) AS n_rows, 2 AS n_columns FROM artists
UNION ALL SELECT 'genres', count(*), 2 FROM genres
UNION ALL SELECT 'users', count(*), 2 FROM users
UNION ALL SELECT 'albums', count(*), 5 FROM albums
UNION ALL SELECT 'songs', count(*), 5 FROM songs
UNION ALL SELECT 'song_genres', count(*), 2 FROM song_genres
UNION ALL SELECT 'ratings', count(*), 4 FROM ratings
"""

WRITE_CATALOG_SNAPSHOT_SQL = """
SELECT 'artists' AS table_name, count(*) AS n_rows FROM artists
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'albums', count(*) FROM albums
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'song_genres', count(*) FROM song_genres
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""

CLEAR_CATALOG_SQL = """
SELECT t AS table_name, CAST(0 AS BIGINT) AS n_rows
FROM (VALUES ('artists'), ('genres'), ('users'), ('albums'), ('songs'), ('song_genres'), ('ratings')) v(t)
"""


def _delete_counts_sql(songs_gone: str, albums_gone: str = "FALSE", artists_gone: str = "FALSE",
                       users_gone: str = "FALSE") -> str:
    """Table counts after deleting the rows the given predicates select, cascading."""
    return f"""
WITH da AS (SELECT id FROM artists WHERE {artists_gone}),
dal AS (SELECT id FROM albums WHERE {albums_gone} OR artist_id IN (SELECT id FROM da)),
ds AS (SELECT id FROM songs WHERE {songs_gone} OR artist_id IN (SELECT id FROM da)
                              OR album_id IN (SELECT id FROM dal)),
du AS (SELECT id FROM users WHERE {users_gone})
SELECT 'artists' AS table_name, count(*) AS n_rows FROM artists WHERE id NOT IN (SELECT id FROM da)
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'users', count(*) FROM users WHERE id NOT IN (SELECT id FROM du)
UNION ALL SELECT 'albums', count(*) FROM albums WHERE id NOT IN (SELECT id FROM dal)
UNION ALL SELECT 'songs', count(*) FROM songs WHERE id NOT IN (SELECT id FROM ds)
UNION ALL SELECT 'song_genres', count(*) FROM song_genres WHERE song_id NOT IN (SELECT id FROM ds)
UNION ALL SELECT 'ratings', count(*) FROM ratings
          WHERE song_id NOT IN (SELECT id FROM ds) AND user_id NOT IN (SELECT id FROM du)
"""


DELETE_ARTISTS_CASCADE_SQL = _delete_counts_sql(
    "FALSE", artists_gone="lower(strip_accents(name)) = 'lumen vale' OR starts_with(name, 'DJ ')")
DELETE_ALBUMS_CASCADE_SQL = _delete_counts_sql("FALSE", albums_gone="release_date < DATE '1990-01-01'")
DELETE_SONGS_CASCADE_SQL = _delete_counts_sql(
    "(album_id IS NULL AND release_date < DATE '1980-01-01') "
    "OR lower(strip_accents(title)) = 'glasswing overture'")
DELETE_USERS_CASCADE_SQL = _delete_counts_sql("FALSE", users_gone="contains(username, '.')")

DELETE_GENRES_SQL = """
WITH req AS (SELECT id, name FROM genres WHERE lower(strip_accents(name)) IN ('opera', 'chanson')),
c AS (SELECT req.name AS genre,
             (SELECT count(*) FROM albums al WHERE al.genre_id = req.id) AS n_albums,
             (SELECT count(*) FROM song_genres sg WHERE sg.genre_id = req.id) AS n_links FROM req)
SELECT genre, n_albums, n_links, (SELECT max(n_albums) FROM c) = 0 AS deleted FROM c
"""


# ----------------------------------------------------------------- sketches, pairs, graph, learning

approx_monthly_active_users = _stat(sketches.approx_monthly_active_users)
approx_distinct_listeners_per_artist = _stat(sketches.approx_distinct_listeners_per_artist)
approx_song_popularity_quantiles = _stat(sketches.approx_song_popularity_quantiles)


def approx_heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_hitter_songs(read_feed(spark, folder, "rating_feed"))


def co_rated_song_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.co_rated_song_pairs(_catalog(spark, folder).ratings, k=100)


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.similar_users(_catalog(spark, folder).ratings)


def artist_listener_rank(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    cat = _catalog(spark, folder)
    return graph.artist_listener_rank(cat.ratings, cat.songs)


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return learn.predict_ratings(_catalog(spark, folder).ratings)


def recommend_songs(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    cat = _catalog(spark, folder)
    return learn.recommend_songs(cat.ratings, cat.songs)


def user_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return learn.user_taste_clusters(cat.ratings, cat.song_genres, cat.genres)


# ----------------------------------------------------------------- streaming

def _stream_work(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)


def stream_daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.daily_rating_counts(spark, folder, _stream_work(spark, "stream_daily_rating_counts"))


def stream_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.rating_sessions(spark, folder, _catalog(spark, folder), _stream_work(spark, "stream_rating_sessions"))


def stream_trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.trending_songs(spark, folder, _stream_work(spark, "stream_trending_songs"))


def stream_feed_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.feed_quality_monitor(spark, folder, _stream_work(spark, "stream_feed_quality_monitor"))


def stream_new_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.new_artist_names(spark, folder, _catalog(spark, folder),
                                  _stream_work(spark, "stream_new_artist_names"))


def stream_signups_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.signups_by_day(spark, folder, _catalog(spark, folder), _stream_work(spark, "stream_signups_by_day"))


def stream_singles_ingest(spark: SparkSession, folder: str) -> DataFrame:
    sink = sjobs.continuous_load(spark, folder, _catalog(spark, folder), "single_feed",
                                 _stream_work(spark, "stream_singles_ingest"))
    return sink.outcomes().select("seq", "status")


def stream_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    sink = sjobs.continuous_load(spark, folder, _catalog(spark, folder), "rating_feed",
                                 _stream_work(spark, "stream_ratings_ingest"))
    return sink.outcomes().select("seq", "status")


def late_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    return sjobs.late_rating_report(read_feed(spark, folder, "rating_feed"))


STREAM_DAILY_RATING_COUNTS_SQL = sjobs.STREAM_DAILY_RATING_COUNTS_SQL
STREAM_RATING_SESSIONS_SQL = sjobs.STREAM_RATING_SESSIONS_SQL
STREAM_FEED_QUALITY_MONITOR_SQL = sjobs.STREAM_FEED_QUALITY_MONITOR_SQL
STREAM_NEW_ARTIST_NAMES_SQL = sjobs.STREAM_NEW_ARTIST_NAMES_SQL
STREAM_TRENDING_SONGS_SQL = sjobs.STREAM_TRENDING_SONGS_SQL

LATE_RATING_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_STRICT_DATE.format(c='rating_date')} AS rating_date,
                  CAST(loaded_at AS DATE) AS arrival_day FROM rating_feed)
SELECT seq, rating_date, arrival_day, CAST(arrival_day - rating_date AS INTEGER) AS days_late
FROM r WHERE arrival_day - rating_date > 7
"""
