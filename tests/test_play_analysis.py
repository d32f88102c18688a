"""Analyses of plays against their SQL, and the steps that keep them from gathering a hot key."""

import os
import re

import pytest

from martkit.plans import play_analysis, reference_sql
from martkit.sources import read_table
from martkit.sources.tables import ACTIVITY_LOG, SONG_CATALOG
from tests.oracle import assert_same, spark_rows
from tests.test_plans import plan_of

JOBS = {
    "recovered_catalog_matches": play_analysis.recovered_catalog_matches_job,
    "songs_played_next": play_analysis.songs_played_next_job,
    "listener_retention_by_week": play_analysis.listener_retention_by_week_job,
    "accounts_in_shared_use": play_analysis.accounts_in_shared_use_job,
    "plays_by_location": play_analysis.plays_by_location_job,
    "listening_by_gender_and_plan": play_analysis.listening_by_gender_and_plan_job,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root_dir, name, scale):
    base = os.path.join(data_root_dir, scale)
    assert_same(JOBS[name](spark, base), reference_sql(name), base)


def test_short_slices_give_the_same_pairs(spark, sf0001, monkeypatch):
    log = read_table(spark, sf0001, "activity_log")
    whole = spark_rows(play_analysis.songs_played_next(log))
    monkeypatch.setattr(play_analysis, "SLICE", 2)
    assert spark_rows(play_analysis.songs_played_next(log)) == whole


def plays(spark, rows):
    """Made-up plays of (user, session, item, ts, song, length)."""
    base = dict.fromkeys(f.name for f in ACTIVITY_LOG.fields) | {"page": "NextSong", "artist": "A", "log_file": "x"}
    keys = ["userId", "sessionId", "itemInSession", "ts", "song", "length"]
    return spark.createDataFrame([tuple((base | dict(zip(keys, r)))[f.name] for f in ACTIVITY_LOG.fields) for r in rows], ACTIVITY_LOG)


@pytest.mark.parametrize("slice", [10, 1000])
def test_sessions_that_share_a_moment(spark, monkeypatch, slice):
    monkeypatch.setattr(play_analysis, "SHARED_SLICE", slice)
    runs = {
        "1": [(0, 50), (50, 60), (70, 70)],  # two touch, one is apart
        "2": [(0, 100), (20, 30), (25, 90), (200, 210)],
        "3": [(0, 10), (11, 20)],
        "4": [(5, 5), (5, 5)],
    }
    rows = [(u, 10 * int(u) + k, i, t, "T", 1.0) for u, of in runs.items() for k, run in enumerate(of) for i, t in enumerate(run)]
    found = {tuple(r) for r in play_analysis.accounts_in_shared_use(plays(spark, rows + rows[:3])).collect()}
    assert found == {(1, 3, 2, 2, 0), (2, 4, 3, 3, 70), (4, 2, 2, 2, 0)}


def test_nearest_record_wins_and_ties_go_to_the_smaller_id(spark):
    record = dict.fromkeys(f.name for f in SONG_CATALOG.fields) | {"artist_name": "A "}
    made_up = [("S3", " T", 90.0), ("S2", "T", 110.0), ("S9", "T", 110.0), ("S1", "T", 300.0), ("S0", "t", 100.0), ("S5", "U", 1.0)]
    catalog = spark.createDataFrame(
        [tuple((record | {"song_id": i, "title": t, "duration": d})[f.name] for f in SONG_CATALOG.fields) for i, t, d in made_up], SONG_CATALOG
    )
    log = plays(spark, [("1", 1, i, i, s, n) for i, (s, n) in enumerate([("T", 100.0), ("T", 100.0), ("T ", 290.0), ("V", 1.0), ("U", None)])])
    found = {(r.song, r.length): (r.plays, r.song_id, r.duration_gap) for r in play_analysis.recovered_catalog_matches(log, catalog).collect()}
    assert found == {("T", 100.0): (2, "S2", 10.0), ("T ", 290.0): (1, "S1", 10.0)}


def test_weeks_far_apart_and_before_the_epoch_count(spark):
    day = 86_400_000
    log = plays(spark, [("1", 1, 0, 4 * day, "T", 1.0), ("1", 1, 1, (4 + 7 * 200) * day, "T", 1.0), ("2", 2, 0, -9 * day, "T", 1.0), ("2", 2, 1, 10 * day, "T", 1.0)])
    rows = {(str(r.cohort_week), r.weeks_since): (r.cohort_size, r.active) for r in play_analysis.listener_retention_by_week(log).collect()}
    assert rows == {("1970-01-05", 0): (1, 1), ("1970-01-05", 200): (1, 1), ("1969-12-22", 0): (1, 1), ("1969-12-22", 2): (1, 1)}


def test_tables_divided_by_user_join_without_a_shuffle(spark, sf0001):
    plan = plan_of(play_analysis.listening_by_gender_and_plan_job(spark, sf0001, buckets=4))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    moved = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert moved and all("month" in keys for keys in moved)  # only the final sums move
