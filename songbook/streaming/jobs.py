"""Streaming jobs over the rating, single, album and user feeds.

Each job runs a Structured Streaming query to the end of the available input
(``availableNow``) with its checkpoint under ``work``; running it again with
the same ``work`` resumes where it stopped.  Each returns its final result,
read from the sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songbook.functions.text import name_key, sort_name, star_value, strict_date, utc_day
from songbook.operators import loads
from songbook.operators.entities import lowest_ids, resolve_spellings
from songbook.operators.keys import distinct_deliveries
from songbook.plans.nightly import _list, completed_attempt, mark_done
from songbook.sources.catalog import Catalog, path_exists
from songbook.streaming.feeds import (
    append_batches, feed_stream, latest_per_key, once_per_seq, read_batches, run_to_end,
)

LATE_DAYS = 7
SESSION_DAYS = 7


def _valid_rating_rows(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("rd", strict_date("rating_date"))
            .withColumn("stars_v", star_value("stars")))


def _counted_ratings(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Each valid rating once that arrived before 00:00 UTC eight days after its rating day.

    ``ev = least(rating day, arrival day)`` carries the watermark: it trails arrival
    by the lateness limit, so state is dropped once no row can still count for it,
    and a row dated after its arrival cannot push the watermark ahead.
    """
    rows = _valid_rating_rows(feed_stream(spark, source, "rating_feed", max_files))
    counted = rows.filter(F.col("rd").isNotNull() & F.col("stars_v").isNotNull()
                          & (F.col("loaded_at") < F.to_timestamp(F.date_add("rd", LATE_DAYS + 1))))
    ev = F.to_timestamp(F.least(F.col("rd"), utc_day("loaded_at")))
    return counted.withColumn("ev", ev).withWatermark("ev", f"{LATE_DAYS + 2} days").dropDuplicatesWithinWatermark(["seq"])


def daily_rating_counts(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Running count and mean score of valid ratings per rating day.

    State is kept per rating day and ``ev``, see :func:`_counted_ratings`.
    """
    agg = (_counted_ratings(spark, source, max_files)
           .groupBy("ev", F.col("rd").alias("rating_date"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("stars_v").alias("s")))
    sink = f"{work}/counts"
    run_to_end(agg, append_batches(sink), f"{work}/checkpoint")
    final = latest_per_key(read_batches(spark, sink, "ev timestamp, rating_date date, n bigint, s bigint"),
                           ["ev", "rating_date"])
    return (final.groupBy("rating_date").agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
            .select("rating_date", "n_ratings", (F.col("s") / F.col("n_ratings")).alias("avg_stars")))


def rating_sessions(spark: SparkSession, source: str, catalog: Catalog, work: str,
                    max_files: int | None = None) -> DataFrame:
    """Each stored user's periods of rating: ``user_id, first_day, last_day, n_ratings``.

    A period goes on while each rating day is at most ``SESSION_DAYS`` after the one
    before.  The stream counts ratings per spelling of a username and day, and drops
    a day's state once no row can still arrive for it.  Periods are formed from the
    days when they are read, so a late day joins the periods on both its sides.
    """
    days = (_counted_ratings(spark, source, max_files).filter(F.col("username").isNotNull())
            .groupBy("ev", "username", F.col("rd").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    sink = f"{work}/days"
    run_to_end(days, append_batches(sink), f"{work}/checkpoint")
    final = latest_per_key(read_batches(spark, sink, "ev timestamp, username string, day date, n bigint"), ["ev", "username", "day"])
    exact = catalog.exact_names
    users = lowest_ids(catalog.users, "username", exact, "uk", "user_id")
    known = resolve_spellings(final, ["username"], users, {"username": "uk"}, exact, "user_id").filter(F.col("user_id").isNotNull())
    # half a day more than the gap: the next day is either within it or beyond it
    period = F.session_window(F.to_timestamp("day"), f"{24 * SESSION_DAYS + 12} hours")
    return (known.groupBy("user_id", period)
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_ratings"))
            .select("user_id", "first_day", "last_day", "n_ratings"))


def feed_quality_monitor(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Hourly counts of bad rows by arrival hour, from a watermarked hourly window."""
    rows = _valid_rating_rows(once_per_seq(feed_stream(spark, source, "rating_feed", max_files)))
    late = F.col("rd").isNotNull() & (F.datediff(utc_day("loaded_at"), F.col("rd")) > LATE_DAYS)
    agg = (rows.groupBy(F.window("loaded_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("username").isNull()).alias("n_null_user"),
                F.count_if(F.col("stars_v").isNull()).alias("n_bad_stars"),
                F.count_if(F.col("rd").isNull()).alias("n_bad_date"),
                F.count_if(late).alias("n_late"))
           .select(F.col("w.start").alias("hour"), "n_rows", "n_null_user", "n_bad_stars", "n_bad_date", "n_late"))
    sink = f"{work}/hours"
    run_to_end(agg, append_batches(sink), f"{work}/checkpoint")
    schema = ("hour timestamp, n_rows bigint, n_null_user bigint, n_bad_stars bigint, "
              "n_bad_date bigint, n_late bigint")
    return latest_per_key(read_batches(spark, sink, schema), ["hour"])


def _per_batch_partials(work: str, build: Callable[[DataFrame], DataFrame]):
    """foreachBatch writer of per-batch partial aggregates (additive across batches)."""
    write = append_batches(f"{work}/partials")

    def sink(df: DataFrame, batch_id: int) -> None:
        write(build(df), batch_id)
    return sink


def trending_songs(spark: SparkSession, source: str, work: str, k: int = 10,
                   max_files: int | None = None) -> DataFrame:
    """Each arrival day's ``k`` most rated (artist, title) groups, names as sent.

    Collated names cannot key streaming state, so each micro-batch writes its
    partial counts per (day, artist, title) group; partials of all batches
    are merged with collated grouping.  After every batch the rankings of
    days that have ended (an arrival on a later day has been seen) are
    published once under ``work/emitted``.
    """
    rows = once_per_seq(feed_stream(spark, source, "rating_feed", max_files))
    rows = rows.filter(F.col("artist").isNotNull() & F.col("title").isNotNull()
                       & star_value("stars").isNotNull())

    def partial(df: DataFrame) -> DataFrame:
        return (df.groupBy(utc_day("loaded_at").alias("arrival_day"),
                           name_key("artist").alias("ak"), name_key("title").alias("tk"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "artist", "title")).alias("f"))
                .select("arrival_day", "n", F.col("f.seq").alias("seq"), F.col("f.artist").alias("artist"),
                        F.col("f.title").alias("title")))

    emitted = f"{work}/emitted"

    def sink(df: DataFrame, batch_id: int) -> None:
        append_batches(f"{work}/partials")(partial(df), batch_id)
        newest = df.agg(F.max(utc_day("loaded_at"))).first()[0]
        if newest is None:
            return
        done = []
        if path_exists(spark, emitted):
            done = [r[0] for r in spark.read.parquet(emitted).select("arrival_day").distinct().collect()]
        pending = spark.read.parquet(f"{work}/partials").filter(F.col("arrival_day") < F.lit(newest))
        if done:
            pending = pending.filter(~F.col("arrival_day").isin(done))
        _rank_days(pending, k).write.mode("append").parquet(emitted)

    run_to_end(rows, sink, f"{work}/checkpoint", mode="append")
    parts = read_batches(spark, f"{work}/partials",
                         "arrival_day date, n bigint, seq bigint, artist string, title string")
    return _rank_days(parts, k)


def _rank_days(partials: DataFrame, k: int) -> DataFrame:
    one_copy = partials.dropDuplicates(["batch_id", "arrival_day", "seq"])
    groups = (one_copy.groupBy("arrival_day", name_key("artist").alias("ak"), name_key("title").alias("tk"))
              .agg(F.sum("n").alias("n_ratings"), F.min(F.struct("seq", "artist", "title")).alias("f")))
    w = Window.partitionBy("arrival_day").orderBy(F.desc("n_ratings"), sort_name("f.artist"),
                                                  sort_name("f.title"), "f.seq")
    return (groups.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("arrival_day", "rank", F.col("f.artist").alias("artist"), F.col("f.title").alias("title"),
                    "n_ratings"))


def new_artist_names(spark: SparkSession, source: str, catalog: Catalog, work: str,
                     max_files: int | None = None) -> DataFrame:
    """Per arrival day, artist names (collated) first seen that day in either feed and not stored."""
    def names(feed: str) -> DataFrame:
        return feed_stream(spark, source, feed, max_files).select("seq", "artist", "loaded_at")
    both = names("single_feed").unionByName(names("album_feed"))
    both = both.filter(F.col("artist").isNotNull() & (F.char_length("artist") <= 100))

    def partial(df: DataFrame) -> DataFrame:
        return (df.groupBy(name_key("artist").alias("ak"))
                .agg(F.min(F.struct("loaded_at", "artist")).alias("f"))
                .select(F.col("f.artist").alias("artist"), F.col("f.loaded_at").alias("first_at")))

    run_to_end(both, _per_batch_partials(work, partial), f"{work}/checkpoint", mode="append")
    parts = read_batches(spark, f"{work}/partials", "artist string, first_at timestamp")
    first = parts.groupBy(name_key("artist").alias("ak")).agg(F.min("first_at").alias("first_at"))
    stored = catalog.artists.select(name_key("name").alias("ak"))
    return (first.join(stored, "ak", "left_anti").groupBy(utc_day("first_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("n_new_artists")))


# ----------------------------------------------------------------- continuous loads

class IncrementalLoad:
    """A foreachBatch sink that runs a loader on each micro-batch.

    The catalog a batch sees is the stored one plus the rows committed by
    earlier batches; seqs already settled are skipped, so a replay arriving
    in a later batch counts once.  New ids use the stored catalog's bases,
    so they equal those of one whole load.  Each batch writes into a fresh
    attempt folder and commits with a marker; a batch re-run after a crash
    finds its marker and does nothing.
    """

    TABLES_BY_FEED = {
        "single_feed": ("artists", "genres", "songs", "song_genres"),
        "user_feed": ("users",),
        "rating_feed": ("ratings",),
    }

    def __init__(self, spark: SparkSession, catalog: Catalog, feed: str, work: str):
        self.spark, self.base, self.feed, self.work = spark, catalog, feed, work.rstrip("/")
        self.loader = {"single_feed": loads.load_singles, "user_feed": loads.load_users,
                       "rating_feed": loads.load_ratings}[feed]
        self.tables = self.TABLES_BY_FEED[feed]
        self.bases = {t: int(catalog.table(t).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
                      for t in ("artists", "genres", "users", "albums", "songs")}

    def _committed(self) -> list[str]:
        out = []
        for name in _list(self.spark, f"{self.work}/batches"):
            attempt = completed_attempt(self.spark, f"{self.work}/batches/{name}")
            if attempt:
                out.append(attempt)
        return out

    def outcomes(self) -> DataFrame:
        attempts = self._committed()
        if not attempts:
            return self.spark.createDataFrame([], "seq bigint, status string, loaded_at timestamp")
        return self.spark.read.parquet(*[f"{a}/outcomes" for a in attempts])

    def catalog(self) -> Catalog:
        attempts = self._committed()
        changed = {}
        for t in self.tables:
            paths = [f"{a}/added/{t}" for a in attempts if path_exists(self.spark, f"{a}/added/{t}")]
            if paths:
                changed[t] = self.base.table(t).unionByName(self.spark.read.parquet(*paths))
        return self.base.with_tables(**changed)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        stage_dir = f"{self.work}/batches/{batch_id:012d}"
        if completed_attempt(self.spark, stage_dir):
            return
        attempt = f"{stage_dir}/attempt-{uuid.uuid4().hex[:12]}"
        seen = self.outcomes().select("seq")
        rows = df.join(seen, "seq", "left_anti")
        if self.feed == "rating_feed":
            state = self.base.with_tables(ratings=self.catalog().ratings)
        else:
            state = self.catalog()
        result = self.loader(state, rows, bases=self.bases)
        rows_at = rows.dropDuplicates(["seq"]).select("seq", "loaded_at")
        result.outcomes.select("seq", "status").join(rows_at, "seq").write.parquet(f"{attempt}/outcomes")
        for t in self.tables:
            result.added[t].write.parquet(f"{attempt}/added/{t}")
        mark_done(self.spark, stage_dir, attempt)


def continuous_load(spark: SparkSession, source: str, catalog: Catalog, feed: str, work: str,
                    max_files: int | None = None) -> IncrementalLoad:
    """Run the feed's loader continuously over the stream until the input is drained."""
    sink = IncrementalLoad(spark, catalog, feed, work)
    stream = once_per_seq(feed_stream(spark, source, feed, max_files))
    run_to_end(stream, sink, f"{work}/checkpoint", mode="append")
    return sink


def signups_by_day(spark: SparkSession, source: str, catalog: Catalog, work: str,
                   max_files: int | None = None) -> DataFrame:
    """Per arrival day: distinct sign-up rows and how many were accepted, duplicate or malformed."""
    out = continuous_load(spark, source, catalog, "user_feed", work, max_files).outcomes()
    return (out.groupBy(utc_day("loaded_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("status") == loads.ACCEPTED).alias("n_accepted"),
                 F.count_if(F.col("status") == loads.DUPLICATE).alias("n_duplicate"),
                 F.count_if(F.col("status") == loads.MALFORMED).alias("n_malformed")))


def late_rating_report(feed: DataFrame) -> DataFrame:
    """Distinct rows whose valid rating date lies more than a week before their arrival day."""
    rows = distinct_deliveries(feed).select("seq", strict_date("rating_date").alias("rating_date"),
                                            utc_day("loaded_at").alias("arrival_day"))
    return (rows.withColumn("days_late", F.datediff("arrival_day", "rating_date"))
            .filter(F.col("days_late") > LATE_DAYS))





# Reference SQL (DuckDB dialect) for the final results of the streaming jobs, over the raw tables.
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_STARS = ("CASE WHEN regexp_full_match(trim(stars, ' '), '[+]?0*[1-5]') "
          "THEN CAST(right(trim(stars, ' '), 1) AS INTEGER) END")

STREAM_DAILY_RATING_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_DATE.format(c='rating_date')} AS d, {_STARS} AS v, loaded_at FROM rating_feed)
SELECT d AS rating_date, count(*) AS n_ratings, avg(v) AS avg_stars FROM r
WHERE d IS NOT NULL AND v IS NOT NULL AND loaded_at < CAST(d + INTERVAL 8 DAY AS TIMESTAMPTZ)
GROUP BY d
"""

STREAM_RATING_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, username, {_DATE.format(c='rating_date')} AS d, {_STARS} AS v, loaded_at FROM rating_feed),
u AS (SELECT lower(strip_accents(username)) AS k, min(id) AS user_id FROM users GROUP BY 1),
c AS (SELECT user_id, d FROM r JOIN u ON k = lower(strip_accents(r.username))
      WHERE d IS NOT NULL AND v IS NOT NULL AND loaded_at < CAST(d + INTERVAL 8 DAY AS TIMESTAMPTZ)),
g AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY user_id ORDER BY d) <= 7 THEN 0 ELSE 1 END AS starts FROM c),
p AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY d) AS period FROM g)
SELECT user_id, min(d) AS first_day, max(d) AS last_day, count(*) AS n_ratings FROM p GROUP BY user_id, period
"""

STREAM_FEED_QUALITY_MONITOR_SQL = f"""
WITH r AS (SELECT DISTINCT seq, username, {_DATE.format(c='rating_date')} AS d, {_STARS} AS v, loaded_at
           FROM rating_feed)
SELECT CAST(date_trunc('hour', loaded_at) AS TIMESTAMP) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE username IS NULL) AS n_null_user,
       count(*) FILTER (WHERE v IS NULL) AS n_bad_stars,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE d IS NOT NULL AND CAST(loaded_at AS DATE) - d > 7) AS n_late
FROM r GROUP BY 1
"""

STREAM_NEW_ARTIST_NAMES_SQL = """
WITH n AS (SELECT artist, loaded_at FROM single_feed UNION ALL SELECT artist, loaded_at FROM album_feed),
f AS (SELECT lower(strip_accents(artist)) AS k, min(loaded_at) AS t FROM n
      WHERE artist IS NOT NULL AND length(artist) <= 100 GROUP BY 1)
SELECT CAST(t AS DATE) AS arrival_day, count(*) AS n_new_artists FROM f
WHERE k NOT IN (SELECT lower(strip_accents(name)) FROM artists) GROUP BY 1
"""

STREAM_TRENDING_SONGS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, artist, title, {_STARS} AS v, CAST(loaded_at AS DATE) AS day FROM rating_feed),
g AS (SELECT day, lower(strip_accents(artist)) AS ak, lower(strip_accents(title)) AS tk, count(*) AS n,
             arg_min(artist, seq) AS artist, arg_min(title, seq) AS title, min(seq) AS s
      FROM r WHERE artist IS NOT NULL AND title IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, lower(strip_accents(artist)),
                                          lower(strip_accents(title)), s) AS INTEGER) AS rank,
             artist, title, n FROM g)
SELECT day AS arrival_day, rank, artist, title, n AS n_ratings FROM k WHERE rank <= 10
"""
