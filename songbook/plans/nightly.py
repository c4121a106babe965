"""The nightly load: singles, albums, users, then ratings, restartable at any point.

Each stage runs one loader on the snapshot the previous stage published and
writes into a fresh attempt folder.  Only after the stage's snapshot and
outcomes are complete is a ``done-*`` marker written; a restart reuses the
completed stages and repeats only the unfinished one in a new attempt folder,
so no row is lost or written twice.  New ids depend only on ``seq``, so a
repeated stage hands out the same ids.  The input snapshot is only read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import utc_day
from songbook.operators import loads
from songbook.plans.publish import publish_load
from songbook.sources.catalog import (
    Catalog, _jvm_path, is_complete_snapshot, path_exists, publish_snapshot, read_catalog, read_feed, read_snapshot,
)
from songbook.sources.schemas import CATALOG_TABLES

STAGES: tuple[tuple[str, Callable], ...] = (
    ("single_feed", loads.load_singles),
    ("album_feed", loads.load_albums),
    ("user_feed", loads.load_users),
    ("rating_feed", loads.load_ratings),
)


PAIR = ["user_id", "song_id"]


class Interrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a job stopped part way."""


def materializer(spark: SparkSession, folder: str):
    """A ``stage`` hook that writes an intermediate frame once and reads it back.

    Cutting lineage this way keeps plans short across the chained loads and
    lets a lost executor recompute from the written files, not the feeds.
    """
    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/tmp/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)
    return stage


def _list(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The attempt folder a ``done-*`` marker names, if the stage finished."""
    for name in _list(spark, stage_dir):
        if name.startswith("done-") and path_exists(spark, f"{stage_dir}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{stage_dir}/{name}").first()["attempt"]
    return None


def complete_output(spark: SparkSession, folder: str) -> str | None:
    """The attempt in ``folder`` that Spark finished writing, if there is one."""
    attempts = [f"{folder}/{name}" for name in _list(spark, folder)]
    return next((path for path in attempts if path_exists(spark, f"{path}/_SUCCESS")), None)


def mark_done(spark: SparkSession, stage_dir: str, attempt: str) -> None:
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1) \
        .write.parquet(f"{stage_dir}/done-{uuid.uuid4().hex[:12]}")


def run_nightly_load(spark: SparkSession, catalog_folder: str, feeds_folder: str,
                     work_folder: str, exact_names: bool = False,
                     stop_after: Callable[[str, str], bool] | None = None) -> dict[str, str]:
    """Run (or resume) the four stages; return the completed attempt folder of each feed.

    ``stop_after(feed, step)`` may raise :class:`Interrupted` between steps of
    a stage (after the outcomes or before the marker) to simulate a crash.
    """
    base: Catalog = read_catalog(spark, catalog_folder, exact_names)
    finished = {}
    for i, (feed, loader) in enumerate(STAGES):
        stage_dir = f"{work_folder.rstrip('/')}/{i}-{feed}"
        attempt = completed_attempt(spark, stage_dir)
        if attempt is None:
            attempt = f"{stage_dir}/attempt-{uuid.uuid4().hex[:12]}"
            result = loader(base, read_feed(spark, feeds_folder, feed),
                            stage=materializer(spark, attempt))
            if stop_after and stop_after(feed, "classified"):
                raise Interrupted(feed)
            publish_load(spark, base, result, attempt, feed)
            if stop_after and stop_after(feed, "published"):
                raise Interrupted(feed)
            mark_done(spark, stage_dir, attempt)
        finished[feed] = attempt
        base = read_snapshot(spark, f"{attempt}/snapshot", exact_names)
    return finished


def publish_final(spark: SparkSession, catalog_folder: str, finished: dict[str, str],
                  output_folder: str, exact_names: bool = False) -> Catalog:
    """The output snapshot: all seven tables, written in full into ``output_folder``.

    It needs neither the input files nor the stages' folders.  A stop while it is
    written leaves it incomplete, and the next call writes it anew beside the rest.
    """
    if is_complete_snapshot(spark, output_folder):
        return read_snapshot(spark, output_folder, exact_names)
    last = read_snapshot(spark, f"{finished['rating_feed']}/snapshot", exact_names)
    publish_snapshot(spark, output_folder, {t: [last.table(t)] for t in CATALOG_TABLES})
    return read_snapshot(spark, output_folder, exact_names)


def outcome_summary(spark: SparkSession, finished: dict[str, str]) -> DataFrame:
    """(feed, status, n_rows) over the four stages' written outcomes."""
    out = None
    for feed, attempt in finished.items():
        part = (spark.read.parquet(f"{attempt}/outcomes/{feed}").groupBy("status")
                .agg(F.countDistinct("seq").alias("n_rows"))
                .select(F.lit(feed).alias("feed"), "status", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def load_ratings_by_day(spark: SparkSession, catalog: Catalog, feed: DataFrame, work_folder: str,
                        stop_after: Callable[[str], bool] | None = None) -> DataFrame:
    """Load ratings one arrival day (UTC date of ``loaded_at``) at a time, in day order.

    Users, artists and songs do not change during rating loads, so names are
    resolved to ids once for the whole feed.  A pair of user and song goes to
    its first valid row on the earliest day that has one, unless a stored
    rating holds it.  These rows are marked once, too (all written under
    ``work_folder``), so a day reads its own rows and nothing else.  Arrival order follows ``seq``, so this
    gives the same statuses as one whole load.  A day is finished once its
    outcomes are complete, and a rerun skips it.  Returns seq, status,
    arrival_day, user_id, song_id, rating and date per distinct seq; the
    accepted rows are the new ratings.
    """
    root = work_folder.rstrip("/")
    resolved_dir = f"{root}/resolved"
    attempt = completed_attempt(spark, resolved_dir)
    if attempt is None:
        attempt = f"{resolved_dir}/attempt-{uuid.uuid4().hex[:12]}"
        checked = materializer(spark, attempt)(
            loads.precheck_ratings(catalog, feed, "loaded_at").withColumn("arrival_day", utc_day("loaded_at"))
            .withColumn("_pre", loads.own_status()).select("seq", "arrival_day", "user_id", "song_id", "rating", "date", "_pre"), "checked")
        valid = checked.filter(F.col("_pre").isNull() & F.col("arrival_day").isNotNull())
        daily = (valid.select(*PAIR, "arrival_day", "seq").repartition(*PAIR)
                 .groupBy(*PAIR, "arrival_day").agg(F.min("seq").alias("seq")))
        firsts = (daily.groupBy(*PAIR).agg(F.min_by("seq", "arrival_day").alias("seq"))
                  .join(catalog.ratings.select(*PAIR), PAIR, "left_anti").select("seq", F.lit(True).alias("_wins")))
        (checked.join(firsts, "seq", "left").hint("rebalance", F.col("arrival_day"))
         .write.partitionBy("arrival_day").parquet(f"{attempt}/rows"))
        mark_done(spark, resolved_dir, attempt)
    resolved = spark.read.parquet(f"{attempt}/rows")
    schema = resolved.drop("_pre", "_wins").withColumn("status", F.lit("")).schema
    status = F.coalesce("_pre", F.when(F.col("_wins"), loads.ACCEPTED).otherwise(loads.DUPLICATE))
    finished: list[str] = []
    for row in resolved.select("arrival_day").distinct().orderBy("arrival_day").collect():
        day = row["arrival_day"]
        day_dir = f"{root}/days/{day}"
        done = complete_output(spark, day_dir)
        if done is None:
            done = f"{day_dir}/attempt-{uuid.uuid4().hex[:12]}"
            today = resolved.filter(F.col("arrival_day") == F.lit(day))
            today.withColumn("status", status).select(*schema.names).write.parquet(done)
            if stop_after and stop_after(str(day)):
                raise Interrupted(str(day))
        finished.append(done)
    return spark.read.schema(schema).parquet(*finished) if finished else spark.createDataFrame([], schema)


def main(argv: list[str] | None = None) -> None:
    """Command line: run (or resume) the nightly load from input folders to a new snapshot.

    ``python -m songbook.plans.nightly --catalog IN --feeds IN --work WORK --out OUT``
    Rerunning with the same ``--work`` resumes a stopped run.
    """
    import argparse

    from songbook.session import build_session

    p = argparse.ArgumentParser(description=main.__doc__)
    p.add_argument("--catalog", required=True, help="folder of the stored catalog tables or snapshot")
    p.add_argument("--feeds", required=True, help="folder holding the four feed tables")
    p.add_argument("--work", required=True, help="progress folder; reuse it to resume")
    p.add_argument("--out", required=True, help="new folder for the output snapshot")
    p.add_argument("--exact-names", action="store_true", help="match names exactly, not ignoring case")
    p.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    a = p.parse_args(argv)
    spark = build_session(a.master) if a.master else SparkSession.builder.getOrCreate()
    finished = run_nightly_load(spark, a.catalog, a.feeds, a.work, a.exact_names)
    publish_final(spark, a.catalog, finished, a.out, a.exact_names)
    for feed, attempt in finished.items():
        print(feed, attempt)
    outcome_summary(spark, finished).orderBy("feed", "status").show(truncate=False)


if __name__ == "__main__":
    main()


def nightly_sql(key: str = "lower(strip_accents({c}))", counts: bool = False) -> str:
    """Reference SQL (DuckDB dialect) for the nightly outcome counts.

    Stage by stage: singles against stored songs; albums, whose tracks also
    collide with this run's singles; users; ratings resolved against stored
    and new users and songs.  ``key`` renders the name comparison (the
    default ignores case and accents; ``"{c}"`` compares exactly).  With
    ``counts`` the statement gives the row count of each table after the load.
    """
    k = key.format
    date_ok = ("(regexp_full_match(coalesce({c}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
               "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)").format
    stars = ("CASE WHEN regexp_full_match(trim(stars, ' '), '[+]?0*[1-5]') "
             "THEN CAST(right(trim(stars, ' '), 1) AS INTEGER) END")
    return f"""
WITH
song_keys AS (SELECT DISTINCT {k(c='a.name')} AS ak, {k(c='s.title')} AS tk, s.id AS song_id
              FROM songs s JOIN artists a ON a.id = s.artist_id),
sf AS (SELECT DISTINCT seq, title, genres, artist, release_date FROM single_feed),
sp AS (SELECT *, CASE
         WHEN title IS NULL OR length(title) > 200 OR artist IS NULL OR length(artist) > 100
           OR genres IS NULL OR len(list_filter(genres, lambda g: g IS NULL OR length(g) > 50)) > 0
           OR NOT {date_ok(c='release_date')} THEN 'malformed'
         WHEN len(genres) = 0 THEN 'no_genre' END AS pre,
         {k(c='artist')} AS ak, {k(c='title')} AS tk FROM sf),
s_win AS (SELECT min(seq) AS seq FROM sp WHERE pre IS NULL
          AND NOT EXISTS (SELECT 1 FROM song_keys x WHERE x.ak = sp.ak AND x.tk = sp.tk) GROUP BY ak, tk),
singles AS (SELECT *, coalesce(pre, CASE WHEN seq IN (SELECT seq FROM s_win) THEN 'accepted'
                                         ELSE 'duplicate' END) AS status FROM sp),
af AS (SELECT DISTINCT seq, title, genre, artist, release_date, songs FROM album_feed),
ap AS (SELECT *, CASE
         WHEN title IS NULL OR length(title) > 150 OR artist IS NULL OR length(artist) > 100
           OR genre IS NULL OR length(genre) > 50
           OR songs IS NULL OR len(list_filter(songs, lambda x: x IS NULL OR length(x) > 200)) > 0
           OR NOT {date_ok(c='release_date')} THEN 'malformed' END AS pre,
         {k(c='artist')} AS ak, {k(c='title')} AS nk FROM af),
album_keys AS (SELECT DISTINCT {k(c='a.name')} AS ak, {k(c='al.name')} AS nk
               FROM albums al JOIN artists a ON a.id = al.artist_id),
a_win AS (SELECT min(seq) AS seq FROM ap WHERE pre IS NULL
          AND NOT EXISTS (SELECT 1 FROM album_keys x WHERE x.ak = ap.ak AND x.nk = ap.nk) GROUP BY ak, nk),
albums_s AS (SELECT *, coalesce(pre, CASE WHEN seq IN (SELECT seq FROM a_win) THEN 'accepted'
                                          ELSE 'duplicate' END) AS status FROM ap),
claimed_titles AS (SELECT ak, tk FROM song_keys UNION SELECT ak, tk FROM singles WHERE status = 'accepted'),
tracks AS (SELECT seq, ak, unnest(songs) AS title, unnest(generate_series(1, len(songs))) AS pos
           FROM albums_s WHERE status = 'accepted'),
t_first AS (SELECT ak, {k(c='title')} AS tk, min(seq * 100000 + pos) AS o FROM tracks t
            WHERE NOT EXISTS (SELECT 1 FROM claimed_titles x WHERE x.ak = t.ak AND x.tk = {k(c='t.title')})
            GROUP BY 1, 2),
new_songs AS (SELECT ak, tk FROM singles WHERE status = 'accepted' UNION ALL SELECT ak, tk FROM t_first),
uf AS (SELECT DISTINCT seq, username FROM user_feed),
up AS (SELECT *, CASE WHEN username IS NULL OR length(username) > 50 THEN 'malformed' END AS pre,
              {k(c='username')} AS uk FROM uf),
u_win AS (SELECT min(seq) AS seq FROM up WHERE pre IS NULL
          AND uk NOT IN (SELECT {k(c='username')} FROM users) GROUP BY uk),
users_s AS (SELECT *, coalesce(pre, CASE WHEN seq IN (SELECT seq FROM u_win) THEN 'accepted'
                                         ELSE 'duplicate' END) AS status FROM up),
user_ident AS (SELECT {k(c='username')} AS uk, CAST(min(id) AS VARCHAR) AS ident FROM users GROUP BY 1
               UNION ALL SELECT uk, 'new:' || uk FROM users_s WHERE status = 'accepted'),
song_ident AS (SELECT ak, tk, CAST(min(song_id) AS VARCHAR) AS ident FROM song_keys GROUP BY 1, 2
               UNION ALL SELECT ak, tk, 'new:' || ak || '/' || tk FROM new_songs),
stored_pairs AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS u, CAST(song_id AS VARCHAR) AS s FROM ratings),
rf AS (SELECT DISTINCT seq, username, artist, title, stars, rating_date FROM rating_feed),
rr AS (SELECT f.seq, u.ident AS u, s.ident AS s, {stars} AS v, {date_ok(c='rating_date')} AS date_ok
       FROM rf f LEFT JOIN user_ident u ON u.uk = {k(c='f.username')}
       LEFT JOIN song_ident s ON s.ak = {k(c='f.artist')} AND s.tk = {k(c='f.title')}),
rp AS (SELECT *, CASE WHEN u IS NULL THEN 'unknown_user' WHEN s IS NULL THEN 'unknown_song'
                      WHEN v IS NULL THEN 'invalid_rating' WHEN NOT date_ok THEN 'malformed' END AS pre FROM rr),
r_win AS (SELECT min(seq) AS seq FROM rp WHERE pre IS NULL
          AND NOT EXISTS (SELECT 1 FROM stored_pairs x WHERE x.u = rp.u AND x.s = rp.s) GROUP BY u, s),
ratings_s AS (SELECT *, coalesce(pre, CASE WHEN seq IN (SELECT seq FROM r_win) THEN 'accepted'
                                           ELSE 'duplicate' END) AS status FROM rp)
{_render_keys(_COUNTS, k) if counts else _OUTCOMES}"""


def _render_keys(text: str, k) -> str:
    """Replace ``KEY(x)`` markers with the name comparison ``k`` renders for ``x``."""
    return re.sub(r"KEY\(([^()]+)\)", lambda m: k(c=m.group(1)), text)


_OUTCOMES = """
SELECT 'single_feed' AS feed, status, count(*) AS n_rows FROM singles GROUP BY status
UNION ALL SELECT 'album_feed', status, count(*) FROM albums_s GROUP BY status
UNION ALL SELECT 'user_feed', status, count(*) FROM users_s GROUP BY status
UNION ALL SELECT 'rating_feed', status, count(*) FROM ratings_s GROUP BY status
"""

_COUNTS = """,
artist_names AS (SELECT ak FROM singles WHERE status <> 'malformed'
                 UNION SELECT ak FROM albums_s WHERE status <> 'malformed'),
single_genres AS (SELECT seq, status, unnest(genres) AS g FROM singles WHERE status <> 'malformed'),
genre_names AS (SELECT KEY(g) AS gk FROM single_genres
                UNION SELECT KEY(genre) FROM albums_s WHERE status <> 'malformed')
SELECT 'artists' AS table_name, (SELECT count(*) FROM artists)
       + (SELECT count(*) FROM artist_names WHERE ak NOT IN (SELECT KEY(name) FROM artists)) AS n_rows
UNION ALL SELECT 'genres', (SELECT count(*) FROM genres)
       + (SELECT count(*) FROM genre_names WHERE gk NOT IN (SELECT KEY(name) FROM genres))
UNION ALL SELECT 'users', (SELECT count(*) FROM users) + (SELECT count(*) FROM users_s WHERE status = 'accepted')
UNION ALL SELECT 'albums', (SELECT count(*) FROM albums) + (SELECT count(*) FROM albums_s WHERE status = 'accepted')
UNION ALL SELECT 'songs', (SELECT count(*) FROM songs) + (SELECT count(*) FROM new_songs)
UNION ALL SELECT 'song_genres', (SELECT count(*) FROM song_genres)
       + (SELECT count(DISTINCT (seq, KEY(g))) FROM single_genres WHERE status = 'accepted')
       + (SELECT count(*) FROM t_first)
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings)
       + (SELECT count(*) FROM ratings_s WHERE status = 'accepted')
"""


LOAD_ALL_FEEDS_SQL = nightly_sql()
LOAD_ALL_FEEDS_EXACT_NAMES_SQL = nightly_sql("{c}")
RESUME_INTERRUPTED_LOAD_SQL = nightly_sql(counts=True)
