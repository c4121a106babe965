"""Approximate, pair, graph and learning jobs against brute-force answers."""

import numpy as np
import pytest

from songbook.operators import  sketches
from songbook.plans import jobs
from songbook.sources.catalog import read_catalog, read_feed
from tests.compare import duck
from tests.conftest import read_pandas


def test_distinct_estimates_within_five_percent(spark, sf01):
    cat = read_catalog(spark, sf01)
    con = duck(sf01)
    exact = dict(con.sql("SELECT CAST(date_trunc('month', rating_date) AS DATE), count(DISTINCT user_id) "
                         "FROM ratings GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_monthly_active_users(cat).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    exact = dict(con.sql("SELECT s.artist_id, count(DISTINCT r.user_id) FROM ratings r "
                         "JOIN songs s ON s.id = r.song_id GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_distinct_listeners_per_artist(cat).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_heavy_hitters(spark, odd):
    got = sketches.approx_heavy_hitter_songs(read_feed(spark, odd, "rating_feed")).collect()
    con = duck(odd)
    exact = con.sql("""SELECT lower(strip_accents(artist)), lower(strip_accents(title)),
                              count(*) / sum(count(*)) OVER () AS share
                       FROM (SELECT DISTINCT seq, artist, title FROM rating_feed
                             WHERE artist IS NOT NULL AND title IS NOT NULL) GROUP BY 1, 2""").fetchall()
    share = {(a, t): s for a, t, s in exact}
    keys = {(r["artist"].lower().replace("é", "e"), r["title"].lower().replace("é", "e")): r["est_share"]
            for r in got}
    assert all(k in keys for k, s in share.items() if s >= 0.01)
    assert all(share[k] >= 0.005 and abs(share[k] - v) <= 0.001 for k, v in keys.items())


def test_popularity_quantiles_rank_error(spark, sf01):
    cat = read_catalog(spark, sf01)
    got = {r["genre"]: (r["p50"], r["p90"]) for r in sketches.approx_song_popularity_quantiles(cat).collect()}
    con = duck(sf01)
    per = con.sql("""SELECT g.name, coalesce(c.n, 0) FROM (SELECT DISTINCT song_id, genre_id FROM song_genres) sg
                     JOIN genres g ON g.id = sg.genre_id
                     LEFT JOIN (SELECT song_id, count(*) n FROM ratings GROUP BY 1) c ON c.song_id = sg.song_id
                  """).fetchdf()
    per.columns = ["genre", "n"]
    for genre, grp in per.groupby("genre"):
        values = np.sort(grp["n"].to_numpy())
        m = len(values)
        for q, est in zip((0.5, 0.9), got[genre]):
            lo = np.searchsorted(values, est, "left")
            hi = np.searchsorted(values, est, "right")
            target = q * m
            assert lo - 0.01 * m - 1 <= target <= hi + 0.01 * m + 1, (genre, q)


def test_listener_rank_keeps_its_size_estimate_small(spark, sf001):
    """The estimate once doubled its digits with every iteration, until it filled the memory."""
    score = jobs.artist_listener_rank(spark, sf001)
    assert score._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40


def test_listener_rank_equals_dense_power_iteration(spark, sf001):
    cat = read_catalog(spark, sf001)
    got = {r[0]: r[1] for r in jobs.artist_listener_rank(spark, sf001).collect()}
    r = read_pandas(sf001, "ratings")
    s = read_pandas(sf001, "songs")
    ua = r.merge(s.rename(columns={"id": "song_id"})[["song_id", "artist_id"]], on="song_id")[
        ["user_id", "artist_id"]].drop_duplicates()
    nodes = sorted(ua["artist_id"].unique())
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, g in ua.groupby("user_id"):
        ids = [idx[a] for a in g["artist_id"]]
        for i in ids:
            for k in ids:
                if i != k:
                    w[i, k] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        for i in range(n):
            if out[i] > 0:
                nxt += 0.85 * p[i] * w[i] / out[i]
            else:
                nxt += 0.85 * p[i] / n
        p = nxt
    p /= p.sum()
    assert set(got) == set(nodes)
    assert max(abs(got[a] - p[idx[a]]) for a in nodes) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_recommendations_are_unrated(spark, sf001):
    cat = read_catalog(spark, sf001)
    recs = jobs.recommend_songs(spark, sf001).checkpoint()
    assert recs.join(cat.ratings, ["user_id", "song_id"], "left_semi").count() == 0
    per_user = {r["user_id"]: r["count"] for r in recs.groupBy("user_id").count().collect()}
    active = cat.ratings.join(cat.songs.selectExpr("id as song_id"), "song_id", "left_semi").select("user_id").distinct()
    assert per_user == {r["user_id"]: 10 for r in active.collect()}


def test_taste_clusters_cover_the_users(spark, sf001):
    cat = read_catalog(spark, sf001)
    rows = jobs.user_taste_clusters(spark, sf001).collect()
    raters = cat.ratings.join(cat.song_genres, "song_id", "left_semi").select("user_id").distinct()
    assert sorted(r["user_id"] for r in rows) == sorted(r["user_id"] for r in raters.collect())
    assert len({r["cluster"] for r in rows}) > 1
    assert len({(r["cluster"], r["top_genre"]) for r in rows}) == len({r["cluster"] for r in rows})
    assert all(0 <= r["share_in_top_genre"] <= 1 for r in rows)
