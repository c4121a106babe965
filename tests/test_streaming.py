"""Streaming jobs end exactly where the batch jobs do, across stops and restarts."""

import datetime
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from songbook.operators import loads
from songbook.sources.catalog import create_catalog, read_catalog, read_feed
from songbook.sources.schemas import FEED_SCHEMAS
from songbook.streaming import jobs as sjobs


def _deliver(folder, feed, landing, parts, which=None):
    """Copy a feed into ``landing/feed`` as files in arrival order, ``parts`` of them
    (only the chunk numbers in ``which``, when given)."""
    t = pq.read_table(os.path.join(folder, f"{feed}.parquet")).to_pandas()
    t = t.sort_values(["loaded_at", "seq"]).reset_index(drop=True)
    os.makedirs(os.path.join(landing, feed), exist_ok=True)
    chunks = [t.iloc[i * len(t) // parts:(i + 1) * len(t) // parts] for i in range(parts)]
    schema = pq.read_schema(os.path.join(folder, f"{feed}.parquet"))
    for i, c in enumerate(chunks):
        if which is not None and i not in which:
            continue
        pq.write_table(pa.Table.from_pandas(c, schema=schema, preserve_index=False),
                       os.path.join(landing, feed, f"part-{i:03d}.parquet"))
    return chunks


def _statuses(df):
    return {r["seq"]: r["status"] for r in df.select("seq", "status").collect()}


@pytest.mark.parametrize("feed,loader", [("single_feed", loads.load_singles),
                                         ("rating_feed", loads.load_ratings)])
def test_continuous_load_with_restart_equals_batch(spark, odd, feed, loader):
    cat = read_catalog(spark, odd)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = os.path.join(tempfile.mkdtemp(prefix="stream-"), "work")
    # The first run sees half of the files and stops; the rest arrive before the restart.
    chunks = _deliver(odd, feed, landing, 4, which={0, 1})
    sjobs.continuous_load(spark, landing, cat, feed, work, max_files=1)
    _deliver(odd, feed, landing, 4, which={2, 3})
    sink = sjobs.continuous_load(spark, landing, cat, feed, work, max_files=1)
    batch = loader(cat, read_feed(spark, odd, feed))
    assert _statuses(sink.outcomes()) == _statuses(batch.outcomes)
    assert sink.outcomes().count() == len(pd.concat(chunks)["seq"].unique())
    for t in sjobs.IncrementalLoad.TABLES_BY_FEED[feed]:
        got = sorted(map(tuple, sink.catalog().table(t).collect()), key=repr)
        want = sorted(map(tuple, batch.catalog.table(t).collect()), key=repr)
        assert got == want, t


def test_daily_counts_survive_restart(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = os.path.join(tempfile.mkdtemp(prefix="stream-"), "work")
    _deliver(odd, "rating_feed", landing, 6)
    once = sjobs.daily_rating_counts(spark, landing, work, max_files=2)
    rerun = sjobs.daily_rating_counts(spark, landing, work, max_files=2)
    fresh = sjobs.daily_rating_counts(spark, odd, os.path.join(tempfile.mkdtemp(), "w"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(once) == rows(rerun) == rows(fresh)


def test_signups_match_user_load(spark, odd):
    cat = read_catalog(spark, odd)
    work = os.path.join(tempfile.mkdtemp(prefix="stream-"), "work")
    got = sjobs.signups_by_day(spark, odd, cat, work)
    status = loads.load_users(cat, read_feed(spark, odd, "user_feed")).outcomes
    assert got.agg({"n_rows": "sum"}).first()[0] == status.count()
    assert got.agg({"n_accepted": "sum"}).first()[0] == status.filter("status = 'accepted'").count()


def test_trending_emits_each_finished_day_once(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = os.path.join(tempfile.mkdtemp(prefix="stream-"), "work")
    _deliver(sf001, "rating_feed", landing, 5)
    final = sjobs.trending_songs(spark, landing, work, max_files=1)
    emitted = spark.read.parquet(os.path.join(work, "emitted"))
    rows = lambda df: sorted(map(tuple, df.select("arrival_day", "rank", "artist", "title", "n_ratings").collect()),
                             key=repr)
    assert emitted.count() > 0
    assert emitted.groupBy("arrival_day", "rank").count().filter("count > 1").count() == 0
    assert rows(emitted) == rows(final.join(emitted.select("arrival_day").distinct(), "arrival_day", "left_semi"))
    last_day = final.agg({"arrival_day": "max"}).first()[0]
    assert emitted.filter(emitted.arrival_day == last_day).count() == 0


def test_a_late_day_joins_two_periods_after_a_restart(spark, tmp_path):
    """Made-up ratings: the days 1, 8 and 16 leave two periods, until day 9 arrives late."""
    cat = create_catalog(spark).with_tables(users=spark.sql("SELECT 4L id, 'Ana' username UNION ALL SELECT 9L, 'ANA'"))
    source, work = tmp_path / "in", str(tmp_path / "work")

    def deliver(rows):
        feed = [(seq, name, "a", "t", "5", f"2026-03-{day:02d}", datetime.datetime(2026, 3, at)) for seq, name, day, at in rows]
        spark.createDataFrame(feed, FEED_SCHEMAS["rating_feed"]).coalesce(1).write.mode("append").parquet(str(source / "rating_feed"))
        got = sjobs.rating_sessions(spark, str(source), cat, work).collect()
        return sorted((r.user_id, r.first_day.day, r.last_day.day, r.n_ratings) for r in got)

    assert deliver([(1, "ana", 1, 2), (2, "Ana", 8, 8), (2, "Ana", 8, 8), (3, "ána", 16, 16), (4, None, 9, 9), (5, "bo", 9, 9)]) \
        == [(4, 1, 8, 2), (4, 16, 16, 1)]
    assert deliver([(6, "ANA", 9, 16), (3, "ána", 16, 16)]) == [(4, 1, 16, 4)]
