"""Each query against its reference SQL in DuckDB, on the clean and odd tables."""

import pytest

from songbook.operators import loads, related, stats
from songbook.plans import jobs
from tests.compare import duck, same_rows


LOAD_CASES = {
    "load_singles": (jobs.load_singles, loads.LOAD_SINGLES_SQL),
    "single_rejects": (jobs.single_rejects, loads.SINGLE_REJECTS_SQL),
    "upsert_artists": (jobs.upsert_artists, loads.UPSERT_ARTISTS_SQL),
    "upsert_genres": (jobs.upsert_genres, loads.UPSERT_GENRES_SQL),
    "link_song_genres": (jobs.link_song_genres, loads.LINK_SONG_GENRES_SQL),
    "load_albums": (jobs.load_albums, loads.LOAD_ALBUMS_SQL),
    "album_rejects": (jobs.album_rejects, loads.ALBUM_REJECTS_SQL),
    "expand_album_tracks": (jobs.expand_album_tracks, loads.EXPAND_ALBUM_TRACKS_SQL),
    "album_completeness": (jobs.album_completeness, loads.ALBUM_COMPLETENESS_SQL),
    "related_artists": (jobs.related_artists, related.RELATED_ARTISTS_SQL),
    "load_users": (jobs.load_users, loads.LOAD_USERS_SQL),
    "user_rejects": (jobs.user_rejects, loads.USER_REJECTS_SQL),
    "load_ratings": (jobs.load_ratings, loads.LOAD_RATINGS_SQL),
    "rating_rejects": (jobs.rating_rejects, loads.RATING_REJECTS_SQL),
    "new_ratings": (jobs.new_ratings, loads.NEW_RATINGS_SQL),
    "resolve_rating_keys": (jobs.resolve_rating_keys, loads.RESOLVE_RATING_KEYS_SQL),
    "load_ratings_by_day": (jobs.load_ratings_by_day, loads.LOAD_RATINGS_BY_DAY_SQL),
    "quarantine_malformed_rows": (jobs.quarantine_malformed_rows, loads.QUARANTINE_MALFORMED_ROWS_SQL),
    "feed_rejects_by_reason": (jobs.feed_rejects_by_reason, loads.FEED_REJECTS_BY_REASON_SQL),
    "stream_signups_by_day": (jobs.stream_signups_by_day, loads.STREAM_SIGNUPS_BY_DAY_SQL),
    "stream_singles_ingest": (jobs.stream_singles_ingest, loads.LOAD_SINGLES_SQL),
    "stream_ratings_ingest": (jobs.stream_ratings_ingest, loads.LOAD_RATINGS_SQL),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_load_queries_match_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = LOAD_CASES[name]
    ok, why = same_rows(job(spark, folder), duck(folder), sql)
    assert ok, f"{name} on {which}: {why}"
