"""Loader statuses against the row-at-a-time model, on clean and odd tables."""

import pytest

from songbook.operators import loads
from songbook.plans import jobs, nightly
from songbook.sources.catalog import read_catalog, read_feed
from tests.conftest import read_pandas
from tests.sequential_model import Model

TABLES = ["artists", "genres", "users", "albums", "songs", "song_genres", "ratings"]


def _model(folder):
    return Model({t: read_pandas(folder, t) for t in TABLES})


def _statuses(df, cols=("seq", "status")):
    return {r["seq"]: (r["status"] if len(cols) == 2 else tuple(r[c] for c in cols[1:]))
            for r in df.select(*cols).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_each_loader_alone_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    cat = read_catalog(spark, folder)
    m = _model(folder)
    assert _statuses(loads.load_singles(cat, read_feed(spark, folder, "single_feed")).outcomes) \
        == m.singles(read_pandas(folder, "single_feed"))
    m = _model(folder)
    exp, tracks = m.albums(read_pandas(folder, "album_feed"))
    r = loads.load_albums(cat, read_feed(spark, folder, "album_feed"))
    got = _statuses(r.outcomes, ("seq", "status", "n_tracks_added"))
    assert got == exp
    got_tracks = {(t["seq"], t["position"]): t["title"] for t in r.steps["tracks"].collect()}
    assert got_tracks == tracks
    m = _model(folder)
    assert _statuses(loads.load_users(cat, read_feed(spark, folder, "user_feed")).outcomes) \
        == m.users_load(read_pandas(folder, "user_feed"))
    m = _model(folder)
    assert _statuses(loads.load_ratings(cat, read_feed(spark, folder, "rating_feed")).outcomes) \
        == m.ratings(read_pandas(folder, "rating_feed"))


def test_chained_loads_match_model(spark, odd):
    cat = read_catalog(spark, odd)
    m = _model(odd)
    r1 = loads.load_singles(cat, read_feed(spark, odd, "single_feed"))
    assert _statuses(r1.outcomes) == m.singles(read_pandas(odd, "single_feed"))
    r2 = loads.load_albums(r1.catalog, read_feed(spark, odd, "album_feed"))
    exp, _ = m.albums(read_pandas(odd, "album_feed"))
    assert _statuses(r2.outcomes, ("seq", "status", "n_tracks_added")) == exp
    r3 = loads.load_users(r2.catalog, read_feed(spark, odd, "user_feed"))
    assert _statuses(r3.outcomes) == m.users_load(read_pandas(odd, "user_feed"))
    r4 = loads.load_ratings(r3.catalog, read_feed(spark, odd, "rating_feed"))
    assert _statuses(r4.outcomes) == m.ratings(read_pandas(odd, "rating_feed"))


def test_partitioning_changes_nothing(spark, odd):
    cat = read_catalog(spark, odd)
    feed = read_feed(spark, odd, "single_feed")
    one = loads.load_singles(cat, feed.coalesce(1))
    many = loads.load_singles(cat, feed.repartition(13))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(one.outcomes.select("seq", "status")) == rows(many.outcomes.select("seq", "status"))
    for t in ("artists", "genres", "songs", "song_genres"):
        assert rows(one.added[t]) == rows(many.added[t]), t


@pytest.mark.parametrize("job", ["new_ratings", "rating_rejects", "feed_rejects_by_reason", "quarantine_malformed_rows"])
def test_results_of_a_load_read_saved_steps(spark, sf001, monkeypatch, job):
    names, make = [], nightly.materializer

    def recording(session, folder):
        stage = make(session, folder)
        return lambda df, name: names.append(name) or stage(df, name)

    monkeypatch.setattr(nightly, "materializer", recording)
    getattr(jobs, job)(spark, sf001)
    assert {"ratings_resolved", "ratings_status"} <= set(names)
