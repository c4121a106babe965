"""Physical plans: filters reach the scan, top-k avoids a global sort, and no
job plans a cartesian product, a nested-loop join or a Python UDF."""

import pytest

from songbook.plans import jobs

READ_ONLY = [
    "prolific_artists", "last_single_in_year", "top_genres", "album_and_single_artists", "most_rated_songs",
    "most_engaged_users", "prolific_artists_by_year", "most_rated_songs_by_month", "song_rating_stats",
    "artist_rating_stats", "genre_rating_stats", "album_track_counts", "artist_catalog_summary",
    "unrated_songs", "inactive_users", "ratings_before_release", "shared_titles_across_artists",
    "user_activity_by_month", "genre_songs_by_decade", "genre_cooccurrence", "user_genre_profile",
    "artist_genre_mix",
    "audit_unique_keys", "audit_foreign_keys", "audit_row_checks", "audit_genre_rules",
    "name_case_conflicts", "single_rejects", "album_rejects", "user_rejects", "rating_rejects",
    "upsert_artists", "upsert_genres", "assign_entity_ids", "link_song_genres", "expand_album_tracks",
    "new_ratings", "resolve_rating_keys", "parse_feed_dates", "validate_rating_scores", "replayed_feed_rows",
    "approx_monthly_active_users", "approx_distinct_listeners_per_artist", "approx_heavy_hitter_songs",
    "approx_song_popularity_quantiles", "co_rated_song_pairs", "similar_users", "late_rating_report",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_or_python(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["prolific_artists", "most_rated_songs", "most_engaged_users"])
def test_rankings_push_date_bounds_and_use_top_k(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(" in text and "GreaterThanOrEqual(" in text
    assert "TakeOrderedAndProject" in text


def test_ratings_aggregate_on_ids_with_hash_aggregation(spark, sf001):
    text = plan(jobs.most_rated_songs(spark, sf001))
    assert "HashAggregate(keys=[song_id" in text
