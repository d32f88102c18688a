"""Listening reports and dimensions against their set-based SQL statements."""

import pytest

from martkit.plans import listening, reference_sql
from tests.oracle import assert_same

JOBS = {
    "user_session_sum": listening.user_session_sum_job,
    "user_time_on_site": listening.user_time_on_site_job,
    "daily_active_listeners": listening.daily_active_listeners_job,
    "top_songs_per_day": listening.top_songs_per_day_job,
    "session_summary": listening.session_summary_job,
    "plays_by_hour_and_weekday": listening.plays_by_hour_and_weekday_job,
    "dim_songs": listening.dim_songs_job,
    "dim_artists": listening.dim_artists_job,
    "dim_users_current": listening.dim_users_current_job,
    "dim_users_by_level": listening.dim_users_by_level_job,
    "dim_time": listening.dim_time_job,
    "unmatched_plays_report": listening.unmatched_plays_report_job,
    "duplicate_song_records": listening.duplicate_song_records_job,
    "song_files_inventory": listening.song_files_inventory_job,
    "user_key_conflicts": listening.user_key_conflicts_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", ["user_session_sum", "dim_users_current", "top_songs_per_day", "session_summary"])
def test_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), reference_sql(name), odd)
