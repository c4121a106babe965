"""Long lists, ranges outside the calendar, repeated links and interrupted snapshots."""

import pytest
from pyspark.sql import functions as F

from songbook.functions.text import utc_day, year_bounds
from songbook.operators import entities, loads
from songbook.operators.keys import first_wins
from songbook.session import new_run_folder
from songbook.sources.catalog import (
    create_catalog, is_complete_snapshot, publish_snapshot, read_catalog, read_snapshot, table_counts,
)
from songbook.sources.schemas import CATALOG_TABLES


def test_positions_beyond_sixteen_bits(spark):
    rows = spark.createDataFrame([(5, 70000, "a"), (1 << 50, 2_000_000_000, "b"), (5, 70001, "a")], "seq bigint, pos int, k string")
    won = first_wins(rows, {"k": F.col("k")}, ["seq", "pos"]).collect()
    assert sorted(map(tuple, won)) == [(5, 70000), (1 << 50, 2_000_000_000)]


def test_years_outside_the_calendar_match_nothing(spark):
    days = spark.sql("SELECT date'9999-06-01' AS d UNION ALL SELECT date'0001-06-01'")
    for years, n in (((10000, 10001), 0), ((-5, 0), 0), ((0, 10000), 2), ((9999, 12000), 1)):
        assert days.where(F.col("d").between(*year_bounds(*years))).count() == n


def test_days_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    at = spark.sql("SELECT timestamp'2026-03-01 02:30:00+00:00' AS t UNION ALL SELECT timestamp'1969-12-31 23:59:59+00:00'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(str(r.day) for r in at.select(utc_day("t").alias("day")).collect()) == ["1969-12-31", "2026-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_unfinished_snapshot_can_be_written_again(spark):
    catalog, folder = create_catalog(spark), f"{new_run_folder(spark, 'interrupted')}/snapshot"
    broken = {t: [catalog.table(t)] for t in CATALOG_TABLES}
    broken["ratings"] = [catalog.ratings.unionByName(
        spark.range(1).select(*[F.raise_error(F.lit("stopped")).cast(f.dataType).alias(f.name) for f in catalog.ratings.schema]))]
    with pytest.raises(Exception, match="stopped"):
        publish_snapshot(spark, folder, broken)
    assert not is_complete_snapshot(spark, folder)
    publish_snapshot(spark, folder, {t: [catalog.table(t)] for t in CATALOG_TABLES})
    assert {r.table_name: r.n_rows for r in table_counts(read_snapshot(spark, folder)).collect()}["genres"] == 1
    with pytest.raises(FileExistsError):
        publish_snapshot(spark, folder, broken)


def test_a_small_feed_leaves_the_stored_keys_in_place(spark, tmp_path):
    """The stored side is read and filtered where it lies; only what new rows ask for is moved."""
    spark.range(3_000_000).selectExpr("id AS k", "id AS other").write.parquet(str(tmp_path / "stored"))
    new = spark.sql("SELECT * FROM VALUES (5L, 1L), (5L, 2L), (-7L, 4L), (-7L, 3L) AS t(k, seq)")
    won = first_wins(new, {"k": F.col("k")}, ["seq"], spark.read.parquet(str(tmp_path / "stored")))
    assert [row["seq"] for row in won.collect()] == [3]
    plan = won._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line)
    semi = max(i for i in range(scan) if "LeftSemi" in plan[i])
    assert "BroadcastHashJoin" in plan[semi]
    assert not [line for line in plan[semi:scan] if "Exchange" in line]


def _moved_whole(df, names):
    """The stored tables among ``names`` whose rows reach an exchange without a semi join before it."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    moved = set()
    for i, line in enumerate(lines):
        table = next((n for n in names if "FileScan parquet" in line and f"/{n}.parquet" in line), None)
        at = i
        while table and "LeftSemi" not in lines[at]:
            if "Exchange" in lines[at]:
                moved.add(table)
                break
            above = [j for j in range(at) if depth[j] < depth[at]]
            if not above:
                break
            at = above[-1]
    return moved


def test_a_small_rating_feed_moves_only_the_names_it_mentions(spark, odd, monkeypatch):
    catalog = read_catalog(spark, odd)
    song = catalog.songs.join(catalog.artists.withColumnRenamed("id", "artist_id"), "artist_id").orderBy("id").first()
    user = catalog.users.orderBy("id").first()
    feed = spark.createDataFrame(
        [(1, user.username.upper(), song["name"], song.title.lower()), (2, "nobody at all", song["name"], "no such title"),
         (3, None, None, None)], "seq bigint, username string, artist string, title string")
    small = loads.resolve_rating_keys(catalog, feed)
    assert _moved_whole(small, ["users", "artists", "songs"]) == set()
    monkeypatch.setattr(entities, "SENT_BYTES", 0)
    large = loads.resolve_rating_keys(catalog, feed)
    assert _moved_whole(large, ["users", "artists", "songs"]) != set()
    found = sorted((r.seq, r.user_id, r.song_id) for r in small.collect())
    assert found == sorted((r.seq, r.user_id, r.song_id) for r in large.collect())
    assert found[0][1:] == (user.id, song.id) and found[1:] == [(2, None, None), (3, None, None)]
