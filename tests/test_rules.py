"""One small case for each rule of the loads, deletes, audits and rankings.

All rows are made up for the test.
"""

import pytest

from songbook.operators import  loads, rankings
from tests.small_catalog import catalog_of, counts, day, feed_of, rows_of


def statuses(result) -> list[str]:
    return [r.status for r in result.outcomes.orderBy("seq").collect()]


# ------------------------------------------------------------------ singles

def test_a_malformed_single_creates_nothing_and_is_set_aside(spark):
    good = ("Lantern", ["Dub"], "Owl Parade", "1999-12-31")
    bad = [(None, *good[1:]), ("x" * 201, *good[1:]), (good[0], None, *good[2:]), (good[0], ["Dub", None], *good[2:]),
           (good[0], ["g" * 51], *good[2:]), (*good[:2], None, good[3]), (*good[:2], "y" * 101, good[3]),
           (*good[:3], "1999-02-29"), (*good[:3], "31/12/1999"), (*good[:3], None)]
    result = loads.load_singles(catalog_of(spark), feed_of(spark, "single_feed", bad))
    assert statuses(result) == ["malformed"] * len(bad)
    assert set(counts(result.catalog).values()) == {0}
    assert [r.reason for r in result.quarantine.orderBy("seq").collect()] == \
        ["title"] * 2 + ["genres"] * 3 + ["artist"] * 2 + ["release_date"] * 3


def test_a_single_without_genres_creates_its_artist_but_claims_no_title(spark):
    result = loads.load_singles(catalog_of(spark), feed_of(spark, "single_feed", [
        ("Pebble", [], "Marsh Choir", "2001-05-01"), ("Pebble", ["Skiffle"], "Marsh Choir", "2002-05-01")]))
    assert statuses(result) == ["no_genre", "accepted"]
    assert rows_of(result.catalog.songs, "title", "release_date") == {("Pebble", day("2002-05-01"))}
    assert rows_of(result.catalog.artists, "name") == {("Marsh Choir",)}


def test_titles_and_genres_match_whatever_their_case_and_accents(spark):
    stored = catalog_of(spark, artists=[(4, "Señal Nueve")], genres=[(2, "Électro")],
                        songs=[(9, "Débris", 4, None, day("1990-01-01"))])
    result = loads.load_singles(stored, feed_of(spark, "single_feed", [
        ("DEBRIS", ["electro"], "senal nueve", "2010-10-10"), ("Debris ", ["ELECTRO", "Electro", "Polka"], "SEÑAL NUEVE", "2010-10-10")]))
    assert statuses(result) == ["duplicate", "accepted"]  # a trailing space makes another title
    assert rows_of(result.rejects) == {("DEBRIS", "senal nueve")}
    new = result.catalog.songs.where("id <> 9").first()
    assert new.artist_id == 4 and rows_of(result.steps["links"], "genre") == {("Électro",), ("Polka",)}


# ------------------------------------------------------------------ albums

def test_an_album_adds_the_titles_its_artist_lacks_in_list_order(spark):
    stored = catalog_of(spark, artists=[(1, "Tin Orchard")], genres=[(1, "Unknown"), (5, "Zydeco")],
                        songs=[(3, "Gravel", 1, None, day("1980-08-08"))])
    result = loads.load_albums(stored, feed_of(spark, "album_feed", [
        ("Weather", "Zydeco", "Tin Orchard", "1988-01-01", ["Mist", "GRAVEL", "mist", "Hail"]),
        ("WEATHER", "Zydeco", "Tin Orchard", "1989-01-01", ["Sleet"]),
        ("Climate", "Ska", "Tin Orchard", "1990-01-01", ["Hail", "Thaw"]),
        ("Silence", "Ska", "Tin Orchard", "1991-01-01", []),
        ("Broken", "Ska", "Tin Orchard", "1991-01-01", ["a", None])]))
    assert statuses(result) == ["accepted", "duplicate", "accepted", "accepted", "malformed"]
    assert rows_of(result.steps["tracks"], "seq", "position", "title") == {(1, 1, "Mist"), (1, 4, "Hail"), (3, 2, "Thaw")}
    tracks = result.catalog.songs.where("album_id is not null")
    assert tracks.where("release_date is not null").count() == 0
    genre = result.catalog.genres.withColumnRenamed("id", "genre_id")
    links = result.catalog.song_genres.join(tracks.withColumnRenamed("id", "song_id"), "song_id").join(genre, "genre_id")
    assert rows_of(links, "title", "name") == {("Mist", "Zydeco"), ("Hail", "Zydeco"), ("Thaw", "Ska")}


# ------------------------------------------------------------------ users

def test_a_taken_username_is_refused(spark):
    stored = catalog_of(spark, users=[(70, "Orsolya")])
    result = loads.load_users(stored, feed_of(spark, "user_feed", [("orsolya",), ("Björk42",), ("BJORK42",), (None,), ("n" * 51,), (" Orsolya",)]))
    assert statuses(result) == ["duplicate", "accepted", "duplicate", "malformed", "malformed", "accepted"]
    assert rows_of(result.rejects) == {("orsolya",), ("BJORK42",)}
    assert rows_of(result.catalog.users, "username") == {("Orsolya",), ("Björk42",), (" Orsolya",)}


# ------------------------------------------------------------------ ratings

def rated_catalog(spark, **more):
    return catalog_of(spark, **{
        "artists": [(1, "Velvet Anvil"), (2, "Copper Finch")], "users": [(10, "mina"), (11, "teo")],
        "genres": [(1, "Unknown")],
        "songs": [(20, "Harbor", 1, None, day("2011-01-01")), (21, "Harbor", 2, None, day("2012-01-01"))],
        "ratings": [(10, 20, 3, day("2015-05-05"))]} | more)


def test_the_first_rule_that_a_rating_breaks_names_its_status(spark):
    cases = {
        ("nobody", "No One", "Nothing", "9", "never"): "unknown_user",
        ("mina", "Copper Finch", "Harbour", "9", "never"): "unknown_song",
        ("mina", "Copper Finch", "Harbor", "2.5", "never"): "invalid_rating",
        ("mina", "Copper Finch", "Harbor", "2", "never"): "malformed",
        ("MINA", "velvet anvil", "HARBOR", "5", "2016-01-01"): "duplicate",
        ("mina", "Copper Finch", "Harbor", " +04 ", "2016-01-02"): "accepted",
        ("Mina", "Copper Finch", "Harbor", "1", "2016-01-03"): "duplicate",
    }
    result = loads.load_ratings(rated_catalog(spark), feed_of(spark, "rating_feed", list(cases)))
    assert statuses(result) == list(cases.values())
    assert rows_of(result.catalog.ratings) == {(10, 20, 3, day("2015-05-05")), (10, 21, 4, day("2016-01-02"))}
    assert len(rows_of(result.rejects)) == 5  # all but the accepted and the malformed one


def test_exact_names_keep_other_spellings_apart(spark):
    stored = catalog_of(spark, exact_names=True, users=[(1, "Ida")], artists=[(1, "Moth")], genres=[(1, "Unknown")],
                        songs=[(1, "Wick", 1, None, day("2000-01-01"))])
    assert statuses(loads.load_users(stored, feed_of(spark, "user_feed", [("IDA",), ("Ida",)]))) == ["accepted", "duplicate"]
    assert statuses(loads.load_ratings(stored, feed_of(spark, "rating_feed", [
        ("Ida", "moth", "Wick", "3", "2001-01-01"), ("Ida", "Moth", "Wick", "3", "2001-01-01")]))) == ["unknown_song", "accepted"]


# ------------------------------------------------------------------ deletes

def linked_catalog(spark):
    """Artist 1 has album 5 with track 30 and single 31, artist 2 has single 32; everything is rated once."""
    return catalog_of(
        spark, artists=[(1, "Kelp"), (2, "Fen")], genres=[(1, "Unknown"), (2, "Raga"), (3, "Gnawa")], users=[(8, "jo"), (9, "lu")],
        albums=[(5, "Tides", 1, day("2003-03-03"), 2)],
        songs=[(30, "Ebb", 1, 5, None), (31, "Flow", 1, None, day("2004-01-01")), (32, "Peat", 2, None, day("2005-01-01"))],
        song_genres=[(30, 2), (31, 3), (32, 3)],
        ratings=[(8, 30, 1, day("2010-01-01")), (8, 31, 2, day("2010-01-02")), (9, 32, 3, day("2010-01-03"))])


# ------------------------------------------------------------------ audits and merges

def found(report) -> dict:
    return {(r.table_name, r.rule): r.n_violations for r in report.collect() if r.n_violations}


# ------------------------------------------------------------------ rankings

def test_rankings_break_ties_by_name_and_keep_their_limits(spark):
    songs = [(i, f"t{i}", artist, None, day(f"20{year:02}-06-01")) for i, (artist, year) in enumerate(
        [(1, 1), (1, 2), (2, 1), (2, 3), (3, 3)])]
    cat = catalog_of(spark, artists=[(1, "zinc"), (2, "Ábaco"), (3, "Mica")], songs=songs, users=[(1, "B"), (2, "a")],
                     ratings=[(1, 0, 5, day("2010-12-31")), (2, 1, 5, day("2011-01-01")), (1, 2, 1, day("2011-12-31"))])

    def singles(n, years):
        return [(r.artist, r.n_singles) for r in rankings.prolific_artists(cat, n=n, years=years).collect()]

    assert singles(5, (2001, 2003)) == [("Ábaco", 2), ("zinc", 2), ("Mica", 1)]
    assert singles(1, (2001, 2002)) == [("zinc", 2)] and singles(5, (2003, 2001)) == [] and singles(0, (2001, 2003)) == []
    with pytest.raises(ValueError):
        rankings.prolific_artists(cat, n=-1, years=(2001, 2003))
    assert rows_of(rankings.last_single_in_year(cat, year=2003), "artist") == {("Ábaco",), ("Mica",)}
    assert [r.title for r in rankings.most_rated_songs(cat, n=5, years=(2011, 2011)).collect()] == ["t1", "t2"]
    assert [r.username for r in rankings.most_engaged_users(cat, n=5, years=(2011, 2011)).collect()] == ["a", "B"]
