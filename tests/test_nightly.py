"""The nightly load: chained stages, restarts and day batches agree with one clean run."""

import datetime
import os
import tempfile

import pytest

from songbook.operators import loads
from songbook.plans import jobs, nightly
from songbook.sources.catalog import (
    SchemaMismatch, read_catalog, read_feed, read_snapshot, table_counts, write_catalog,
)
from songbook.sources.schemas import FEED_SCHEMAS
from tests.conftest import read_pandas
from tests.sequential_model import Model
from tests.small_catalog import catalog_of, day

TABLES = ["artists", "genres", "users", "albums", "songs", "song_genres", "ratings"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_nightly_matches_model_and_resume(spark, odd):
    work = tempfile.mkdtemp(prefix="nightly-")
    finished = nightly.run_nightly_load(spark, odd, odd, os.path.join(work, "a"))
    clean = nightly.publish_final(spark, odd, finished, os.path.join(work, "out-a"))
    m = Model({t: read_pandas(odd, t) for t in TABLES})
    want = {"single_feed": m.singles(read_pandas(odd, "single_feed"))}
    albums, _ = m.albums(read_pandas(odd, "album_feed"))
    want["album_feed"] = {k: v[0] for k, v in albums.items()}
    want["user_feed"] = m.users_load(read_pandas(odd, "user_feed"))
    want["rating_feed"] = m.ratings(read_pandas(odd, "rating_feed"))
    for feed, attempt in finished.items():
        got = {r["seq"]: r["status"] for r in spark.read.parquet(f"{attempt}/outcomes/{feed}").collect()}
        assert got == want[feed], feed
    resumed_work = os.path.join(work, "b")
    for stop in (("single_feed", "published"), ("album_feed", "classified"), ("rating_feed", "published")):
        try:
            nightly.run_nightly_load(spark, odd, odd, resumed_work, stop_after=lambda f, s, x=stop: (f, s) == x)
        except nightly.Interrupted:
            pass
    again = nightly.publish_final(spark, odd, nightly.run_nightly_load(spark, odd, odd, resumed_work),
                                  os.path.join(work, "out-b"))
    for t in TABLES:
        assert _rows(again.table(t)) == _rows(clean.table(t)), t


def test_ratings_by_day_equal_one_load(spark, sf001):
    cat = read_catalog(spark, sf001)
    feed = read_feed(spark, sf001, "rating_feed").filter("loaded_at < '2026-01-15'")
    work = tempfile.mkdtemp(prefix="days-")
    days = []

    def stop_on_third(day):
        days.append(day)
        return len(days) == 3

    with pytest.raises(nightly.Interrupted):
        nightly.load_ratings_by_day(spark, cat, feed, work, stop_after=stop_on_third)
    got = nightly.load_ratings_by_day(spark, cat, feed, work, stop_after=lambda day: days.append(day))
    assert days == sorted(set(days)) and len(days) == got.select("arrival_day").distinct().count()
    whole = loads.load_ratings(cat, feed)
    assert _rows(got.select("seq", "status")) == _rows(whole.outcomes.select("seq", "status"))
    new = got.filter("status = 'accepted'").select("user_id", "song_id", "rating", "date")
    assert _rows(new) == _rows(whole.added["ratings"])


def test_a_day_of_ratings_is_settled_from_its_own_rows(spark):
    cat = catalog_of(spark, artists=[(1, "Neve")], songs=[(1, "Tide", 1, None, None)], users=[(1, "ann"), (2, "bob")],
                     ratings=[(2, 1, 3, day("2025-01-01"))])
    rows = [(seq, user, "Neve", "Tide", "4", "2026-01-01", datetime.datetime(2026, 3, arrived, 12))
            for seq, user, arrived in ((1, "ann", 3), (2, "ann", 2), (3, "ann", 2), (4, "bob", 1), (5, "ann", 4), (6, "cy", 4))]
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["rating_feed"])

    def later_days(done):
        spark.sparkContext.setJobGroup("later-days", "days after the first")

    try:
        got = nightly.load_ratings_by_day(spark, cat, feed, tempfile.mkdtemp(prefix="days-"), stop_after=later_days)
        jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("later-days")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert _rows(got.select("seq", "status")) == [(1, "duplicate"), (2, "accepted"), (3, "duplicate"), (4, "duplicate"),
                                                  (5, "duplicate"), (6, "unknown_user")]
    assert len(jobs_run) == 3


def test_snapshot_round_trip_and_refusals(spark, sf001):
    cat = read_catalog(spark, sf001)
    folder = os.path.join(tempfile.mkdtemp(prefix="snap-"), "s")
    written = write_catalog(cat, folder)
    for t in TABLES:
        assert _rows(written.table(t)) == _rows(cat.table(t))
    try:
        write_catalog(cat, folder)
        raise AssertionError("an existing snapshot was overwritten")
    except FileExistsError:
        pass
    assert _rows(table_counts(read_snapshot(spark, folder))) == _rows(table_counts(cat))
    bad = os.path.join(tempfile.mkdtemp(prefix="bad-"), "t")
    spark.read.parquet(os.path.join(sf001, "users.parquet")).selectExpr(
        "CAST(id AS INT) AS id", "username").write.parquet(os.path.join(bad, "users.parquet"))
    for t in TABLES:
        if t != "users":
            spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).write.parquet(os.path.join(bad, f"{t}.parquet"))
    try:
        jobs.read_catalog_snapshot(spark, bad)
        raise AssertionError("a table with a drifted column type was accepted")
    except SchemaMismatch as e:
        assert "users" in str(e)
