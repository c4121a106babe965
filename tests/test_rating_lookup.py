import pytest
from pyspark.sql import functions as F
from small_catalog import ARRIVAL, catalog_of

from songbook.functions.text import name_key
from songbook.operators import entities, loads
from songbook.sources.schemas import FEED_SCHEMAS

NAMES = {"username", "artist", "title"}


@pytest.fixture
def feed(spark):
    rows = [("ANA", "Björk", "Hunter", "4", "2024-05-01"), ("ana", "bjork", "hunter", "5", "2024-05-02"),
            ("ana", "Björk", "Hunter", "3", "2024-02-30"), ("nobody", "Björk", "Hunter", "3", "2024-05-01"),
            ("ana", None, "Hunter", "3", "2024-05-01"), ("ana", "Björk", "Hunter", "6", "2024-05-01")]
    rows = [(seq, *row, ARRIVAL) for seq, row in enumerate(rows, 1)]
    return spark.createDataFrame(rows + rows[:2], FEED_SCHEMAS["rating_feed"])


@pytest.fixture
def catalog(spark):
    return catalog_of(spark, artists=[(1, "Bjork")], users=[(1, "Ana")], songs=[(1, "Hunter", 1, None, None)])


def test_names_are_not_moved_until_ratings_are_settled(catalog, feed):
    steps = {}

    def stage(rows, name):
        steps[name] = rows
        return rows

    result = loads.load_ratings(catalog, feed, stage)
    assert not NAMES & set(steps["ratings_resolved"].columns)
    assert [r.status for r in result.outcomes.orderBy("seq").collect()] == [
        "accepted", "duplicate", "malformed", "unknown_user", "unknown_song", "invalid_rating"]
    assert [(r.seq, r.stars, r.rating_date, r.loaded_at is None) for r in result.quarantine.collect()] == [(3, "3", "2024-02-30", False)]


def test_names_are_matched_without_sorting_them(catalog, feed, capsys):
    loads.resolve_rating_keys(catalog, feed).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [collationkey" in plan
    assert "SortMergeJoin [collationkey" not in plan


def test_large_feeds_collate_no_name_of_a_row(catalog, feed, monkeypatch, capsys):
    """A collator serves one thread at a time, so rows of a large feed must not ask it."""
    small = sorted(map(tuple, loads.resolve_rating_keys(catalog, feed).select("seq", "user_id", "song_id").collect()))
    monkeypatch.setattr(entities, "SENT_BYTES", 0)
    large = loads.resolve_rating_keys(catalog, feed)
    large.explain()
    assert "collat" not in capsys.readouterr().out.lower()
    assert sorted(map(tuple, large.select("seq", "user_id", "song_id").collect())) == small


def test_printable_ascii_names_are_equal_exactly_in_lower_case(spark):
    chars = spark.range(32, 127).select(F.chr("id").alias("c"))
    assert chars.select(name_key("c")).distinct().count() == chars.select(F.lower("c")).distinct().count() == 95 - 26


def test_one_name_stands_for_all_that_are_equal(spark):
    names = ["Bjork", "Björk", "BJÖRK", "Straße", "strasse", "Éa", "ëA", "naïve\u200b", "日本", "", None]
    twins = dict(map(tuple, entities.name_twins(spark.createDataFrame([(n,) for n in names], "n string")).collect()))
    assert twins["Björk"] == twins["BJÖRK"] == "bjork"
    assert twins["Straße"] == "strasse"
    assert twins["Éa"] == twins["ëA"] in ("Éa", "ëA")
    assert twins["日本"] == "日本"
