"""Title suggestions and related artists against searches of all candidates."""

import random

import pytest
from pyspark.sql import functions as F

from songbook.operators import loads, related
from songbook.operators.related import related_artists
from songbook.operators.suggest import possible_parts, suggest_rating_songs, title_parts
from songbook.sources.catalog import read_catalog, read_feed
from tests.conftest import read_pandas
from tests.sequential_model import key
from tests.small_catalog import catalog_of, day, feed_of, rows_of


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_titles_always_share_a_part(spark):
    rng = random.Random(2)
    titles = {"", "a", "ab", *("".join(rng.choice("ab ") for _ in range(rng.randrange(14))) for _ in range(150))}
    df = spark.createDataFrame([(t,) for t in titles], "plain string")
    met = (possible_parts(df, 3).join(title_parts(df.withColumn("other", df.plain), 3).drop("plain"), ["length", "i", "part"])
           .select("plain", "other").distinct())
    found = {tuple(r) for r in met.collect()}
    assert {(a, b) for a in titles for b in titles if edits(a, b) <= 3} <= found


def misspelled(folder):
    """Made-up ratings of stored songs whose titles have up to five edits, with names in capitals."""
    rng = random.Random(4)
    artists = {r.id: r.name for r in read_pandas(folder, "artists").itertuples()}
    user = next(r.username for r in read_pandas(folder, "users").itertuples() if r.username)
    for r in read_pandas(folder, "songs").itertuples():
        if r.title is None or r.artist_id not in artists or rng.random() > 0.1:
            continue
        title = list(r.title)
        for _ in range(rng.randrange(1, 6)):
            at = rng.randrange(len(title) + 1)
            title[at:at + rng.randrange(2)] = rng.choice(["", "x", "é", " "])
        yield user, artists[r.artist_id].upper(), "".join(title), "3", "2020-01-01"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suggestions_equal_a_search_of_all_titles(spark, request, which):
    folder = request.getfixturevalue(which)
    cat, feed = read_catalog(spark, folder), read_feed(spark, folder, "rating_feed")
    feed = feed.unionByName(feed_of(spark, "rating_feed", list(misspelled(folder))).withColumn("seq", -F.col("seq")))
    unknown = {r.seq for r in loads.load_ratings(cat, feed).outcomes.where("status = 'unknown_song'").collect()}
    names = {r.id: key(r.name) for r in read_pandas(folder, "artists").itertuples()}
    songs = {}
    for r in read_pandas(folder, "songs").itertuples():
        if r.title is not None and r.artist_id in names:
            songs.setdefault(names[r.artist_id], []).append((r.id, r.title, key(r.title)))
    want, known = {}, {}
    for r in feed.toPandas().drop_duplicates("seq").itertuples():
        if r.seq not in unknown or r.artist is None or r.title is None:
            continue
        asked = key(r.artist), key(r.title)
        if asked not in known:
            near = [(edits(asked[1], plain), i, t) for i, t, plain in songs.get(asked[0], []) if abs(len(plain) - len(asked[1])) <= 3]
            known[asked] = min(near, default=None)
        if known[asked] and known[asked][0] <= 3:
            want[r.seq] = known[asked]
    got = {r.seq: (r.distance, r.song_id, r.title) for r in suggest_rating_songs(cat, feed).collect()}
    assert got == want and want


@pytest.mark.parametrize("busy", [0, 3, 1000])
def test_related_artists_equal_a_count_of_all_pairs(spark, busy):
    """Made-up ratings: one user rates everything, others rate a few artists each."""
    rng = random.Random(8)
    songs = [(i, i % 40) for i in range(120)] + [(500, None)]
    ratings = {(0, s) for s, _ in songs} | {(1, s) for s, _ in songs[:90]}
    ratings |= {(rng.randrange(2, 60), int(rng.triangular(0, 125, 5))) for _ in range(1500)}
    artists = {s: a for s, a in songs if a is not None}
    fans = {}
    for user, song in ratings:
        if song in artists:
            fans.setdefault(artists[song], set()).add(user)
    want = set()
    for a, own in fans.items():
        near = sorted((-len(own & o) / len(own | o), b, len(own & o)) for b, o in fans.items() if b != a and len(own & o) >= 5)
        want |= {(a, i, b, n, round(-j, 12)) for i, (j, b, n) in enumerate(near[:10], 1)}
    got = related_artists(spark.createDataFrame([(u, s) for u, s in ratings] * 2, "user_id long, song_id long"),
                          spark.createDataFrame(songs, "id long, artist_id long"), busy=busy)
    assert {(r.artist_id, r.rank, r.related_id, r.n_shared, round(r.similarity, 12)) for r in got.collect()} == want


@pytest.mark.parametrize("min_similarity", [0.0, 0.4])
def test_overlaps_across_blocks(spark, monkeypatch, min_similarity):
    """Made-up sets of very different sizes, in many blocks."""
    monkeypatch.setattr(related, "MOST_MEMBERS", 60)
    monkeypatch.setattr(related, "LEAST_MEMBERS", 60)
    rng = random.Random(5)
    sets = {i: set(rng.sample(range(40), rng.choice([2, 4, 7, 8, 9, 16, 31]))) for i in range(50)}
    want = {(a, b, len(x & y), len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items()
            if a < b and len(x & y) >= 3 and len(x & y) / len(x | y) >= min_similarity}
    members = spark.createDataFrame([(i, u) for i, users in sets.items() for u in users], "set_id long, user_id long")
    got = related.overlapping_sets(members, 3, min_similarity=min_similarity)
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == sorted(want)


def test_refused_ratings_are_found_once(spark):
    """Made-up rows: names are resolved and saved before titles are compared, so no later step reads the users again."""
    cat = catalog_of(spark, users=[(1, "ann")], artists=[(1, "Band")],
                     songs=[(1, "Morning Song", 1, None, day("2020-01-01")), (2, "Evening Song", 1, None, day("2020-01-01"))])
    feed = feed_of(spark, "rating_feed", [("ann", "band", "Mornin Song", "5", "2021-01-01"), ("ann", "Band", "Evening Song", "5", "2021-01-01")])
    got = suggest_rating_songs(cat, feed)
    assert "username" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(got) == {(1, 1, "Morning Song", 1)}
