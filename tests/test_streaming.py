"""Restart, rerun and retry behaviour of the streaming jobs, on small
landing folders built here."""

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from martkit.plans import listening
from martkit.sources.tables import ACTIVITY_LOG, SONG_CATALOG
from martkit.streaming import jobs
from martkit.streaming.log_stream import BatchStore


def _rows(day, items):
    base = {f.name: None for f in ACTIVITY_LOG.fields}
    base.update(page="NextSong", auth="Logged In", method="PUT", status=200, firstName="F", lastName="L", gender="F")
    out = []
    for uid, session, item, ts, level, song in items:
        out.append(
            dict(base, userId=uid, sessionId=session, itemInSession=item, ts=ts, level=level, song=song,
                 artist="A", length=100.0, log_file=f"log_data/2025/01/2025-01-{day:02d}-events.json")
        )
    return out


def _land(spark, landing, day, items, stamp):
    # Made-up daily log file; the modification time orders the stream.
    path = f"{landing}/day={day:02d}"
    spark.createDataFrame([Row(**r) for r in _rows(day, items)], ACTIVITY_LOG).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _catalog(spark):
    # A made-up one-record catalog for the test.
    return spark.createDataFrame(
        [Row(song_id="S1", num_songs=1, artist_id="AR", artist_latitude=None, artist_longitude=None,
             artist_location="", artist_name="A", title="T1", duration=100.0, year=2000, source_file="s/1.json")],
        SONG_CATALOG,
    )


DAY1 = [("1", 10, 0, 1_000, "free", "T1"), ("1", 10, 1, 2_000, "free", "T2"), ("2", 20, 0, 3_000, "paid", "T1")]
DAY2 = [("1", 11, 0, 90_000_000, "paid", "T1"), ("2", 20, 0, 3_000, "paid", "T1")]  # second line re-sent
DAY3 = [("1", 10, 2, 2_500, "free", "T1")]  # a late line, older than the day-2 play


def test_levels_never_roll_back_and_restarts_resume(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, 1, DAY1, 1_700_000_001)
    first = {r.user_id: r.level for r in jobs.stream_latest_user_level(spark, landing, state, 1).collect()}
    assert first == {1: "free", 2: "paid"}
    _land(spark, landing, 2, DAY2, 1_700_000_002)
    _land(spark, landing, 3, DAY3, 1_700_000_003)
    after = {r.user_id: r.level for r in jobs.stream_latest_user_level(spark, landing, state, 1).collect()}
    assert after == {1: "paid", 2: "paid"}
    again = {r.user_id: r.level for r in jobs.stream_latest_user_level(spark, landing, state, 1).collect()}
    assert again == after


def test_dedup_counts_copies_across_files(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for day, items, stamp in [(1, DAY1, 1), (2, DAY2, 2), (3, DAY3, 3)]:
        _land(spark, landing, day, items, 1_700_000_000 + stamp)
    got = {(r.session_id, r.item_in_session, r.ts): (r.copies, r.first_file.rsplit("/", 1)[-1]) for r in
           jobs.stream_dedup_events(spark, landing, state, 2).collect()}
    assert got[(20, 0, 3_000)] == (2, "2025-01-01-events.json")
    assert len(got) == 5


def test_hourly_counts_update_with_late_lines(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, 1, DAY1, 1_700_000_001)
    before = {r.window_start.hour: r.plays for r in jobs.stream_hourly_plays(spark, landing, state, 1).collect()}
    _land(spark, landing, 2, DAY2, 1_700_000_002)
    _land(spark, landing, 3, DAY3, 1_700_000_003)
    after = {r.window_start.hour: (r.plays, r.listeners) for r in jobs.stream_hourly_plays(spark, landing, state, 1).collect()}
    assert before == {0: 3}
    assert after[0] == (4, 2)


def test_incremental_refresh_equals_full_rebuild_and_ids_are_stable(spark, tmp_path):
    cat = _catalog(spark)
    a_land, a_state = str(tmp_path / "a"), str(tmp_path / "a_state")
    b_land, b_state = str(tmp_path / "b"), str(tmp_path / "b_state")
    for day, items, stamp in [(1, DAY1, 1), (2, DAY2, 2), (3, DAY3, 3)]:
        _land(spark, a_land, day, items, 1_700_000_000 + stamp)
    one_run = jobs.refresh_incremental(spark, a_land, cat, a_state, 8)
    _land(spark, b_land, 1, DAY1, 1_700_000_001)
    jobs.refresh_incremental(spark, b_land, cat, b_state, 1)
    _land(spark, b_land, 2, DAY2, 1_700_000_002)
    _land(spark, b_land, 3, DAY3, 1_700_000_003)
    two_runs = jobs.refresh_incremental(spark, b_land, cat, b_state, 1)
    jobs.refresh_incremental(spark, b_land, cat, b_state, 1)  # nothing new: no change
    assert sorted(one_run["songplays"].collect()) == sorted(two_runs["songplays"].collect())
    log = spark.read.parquet(a_land)
    full = listening.fact_plays_lookup(log, cat).drop("songplay_id")
    assert sorted(full.collect()) == sorted(two_runs["songplays"].drop("songplay_id").collect())
    assert sorted(listening.dim_users_current(log).collect()) == sorted(two_runs["users"].collect())


def test_retried_batch_is_not_appended_twice(spark, tmp_path):
    from martkit.streaming.log_stream import BatchStore

    store = BatchStore(spark, str(tmp_path / "fact"))
    df = spark.createDataFrame([(2025, 1, "a"), (2025, 2, "b")], "year int, month int, v string")
    store.write(df, 0, ["year", "month"])
    store.write(df, 0, ["year", "month"])  # a retry of a committed batch
    # An attempt that failed before committing leaves files the store ignores.
    df.write.partitionBy("year", "month").parquet(str(tmp_path / "fact" / "data" / "batch_id=1" / "attempt=aorphan"))
    store.write(df.where(F.col("v") == "b"), 1, ["year", "month"])
    back = store.read()
    assert back.count() == 3 and sorted(back.columns) == ["batch_id", "month", "v", "year"]
    assert store.latest_version().count() == 1


def test_per_file_replay_equals_closed_form(spark, tmp_path):
    from martkit.plans import users

    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # Day 3 carries a late play older than day 2's: replaying files in order lets it set the level.
    for day, items, stamp in [(1, DAY1, 1), (2, DAY2, 2), (3, DAY3, 3)]:
        _land(spark, landing, day, items, 1_700_000_000 + stamp)
    replayed = jobs.replay_users_per_file(spark, landing, state)
    closed = users.replay_daily_batches(spark.read.parquet(landing))
    assert sorted(replayed.collect()) == sorted(closed.collect())
    assert {r.user_id: r.level for r in replayed.collect()} == {1: "free", 2: "paid"}
    again = jobs.replay_users_per_file(spark, landing, state)
    assert sorted(again.collect()) == sorted(replayed.collect())


def test_constraints_report(spark):
    from martkit.operators.quality import check_constraints

    df = spark.createDataFrame([(1, "a"), (1, None), (2, "x" * 300)], "k int, s string")
    got = {r.check: r.observed for r in check_constraints(df, "t", ["k"], ["s"], {"s": 256}).collect()}
    assert got == {"unique_key": 1, "required:s": 1, "width:s": 1}


def test_new_plays_move_each_line_once(spark, tmp_path):
    # Made-up log lines: a play loaded before, a new one in two files, and one without a time.
    keys = BatchStore(spark, str(tmp_path / "keys"))
    loaded = spark.createDataFrame([Row(**r) for r in _rows(1, DAY1[:1])], ACTIVITY_LOG)
    jobs._new_plays(spark, loaded, keys, 0, ["song"]).unpersist()
    lines = _rows(2, DAY1[:2] + [("3", 30, 0, None, "free", "T3")]) + _rows(3, DAY1[1:2])
    found = jobs._new_plays(spark, spark.createDataFrame([Row(**r) for r in lines], ACTIVITY_LOG), keys, 1, ["song", "log_file"])
    assert sorted((r.song, r.log_file[-20:-12]) for r in found.collect()) == [("T2", "25-01-02"), ("T3", "25-01-02")]
    assert "LeftAnti" not in found._jdf.queryExecution().analyzed().toString()
    found.unpersist()


def test_rows_are_written_where_they_are(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "facts"))
    store.write(spark.range(0, 40, 1, 4).withColumn("year", F.col("id") % 2), 0, ["year"], gather=False)
    assert len(store.read().inputFiles()) == 8 and store.read().count() == 40
