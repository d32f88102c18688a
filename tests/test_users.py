"""Users dimension merges and level history."""

import pytest
from pyspark.sql import Row

from martkit.operators.merge import staged_merge, upsert_columns
from martkit.plans import reference_sql, users
from martkit.sources import read_table
from martkit.sources.tables import ACTIVITY_LOG
from martkit.streaming.log_stream import BatchStore
from tests.oracle import spark_rows

JOBS = {
    "upsert_users_latest_level": users.upsert_users_latest_level_job,
    "insert_ignore_users": users.insert_ignore_users_job,
    "merge_users_changed_only": users.merge_users_changed_only_job,
    "changed_user_rows": users.changed_user_rows_job,
    "new_user_rows": users.new_user_rows_job,
    "replay_daily_batches": lambda spark, base: users.replay_daily_batches(read_table(spark, base, "activity_log")),
    "user_level_history": users.user_level_history_job,
}


def test_daily_files_are_applied_one_at_a_time_and_once(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "activity_log").where("log_file < 'log_data/2025/01/2025-01-07'")
    state = str(tmp_path / "state")
    users.apply_daily_files(log.where("log_file < 'log_data/2025/01/2025-01-04'"), state)
    store = BatchStore(spark, f"{state}/users")
    applied = dict(store.attempts)
    day_two = spark_rows(store.version(1))
    table = users.apply_daily_files(log, state)
    assert spark_rows(table) == spark_rows(users.replay_daily_batches(log))
    store = BatchStore(spark, f"{state}/users")
    assert applied.items() < store.attempts.items() and spark_rows(store.version(1)) == day_two
    files = set(tmp_path.rglob("*"))
    assert spark_rows(users.apply_daily_files(log, state)) == spark_rows(table) and set(tmp_path.rglob("*")) == files


def test_store_finds_its_batches_through_manifests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchStore, "GROUP", 2)
    store = BatchStore(spark, str(tmp_path))
    for i in range(5):
        store.write(spark.createDataFrame([(i,)], "x int"), i)
        store.write(spark.createDataFrame([(-1,)], "x int"), i)  # a retry changes nothing
    again = BatchStore(spark, str(tmp_path))
    assert again.attempts == store.attempts and len(again.attempts) == 5
    assert sorted((r.batch_id, r.x) for r in again.read(before=4).collect()) == [(i, i) for i in range(4)]
    assert again.latest_version().collect() == [(4,)] and again.version_before(3).collect() == [(2,)]


def _log(spark, rows):
    # Made-up log lines for the test.
    base = {f.name: None for f in ACTIVITY_LOG.fields}
    base.update(page="NextSong", auth="Logged In", method="PUT", status=200)
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], ACTIVITY_LOG)


def test_history_free_paid_free_across_chunks(spark):
    # Made-up plays of one listener: free, then paid two hours later, then free again.
    day = "log_data/2025/01/2025-01-01-events.json"
    rows = [
        dict(userId="1", level="free", ts=1_000, sessionId=1, itemInSession=0, log_file=day),
        dict(userId="1", level="free", ts=2_000, sessionId=1, itemInSession=1, log_file=day),
        dict(userId="1", level="paid", ts=7_300_000, sessionId=2, itemInSession=0, log_file=day),
        dict(userId="1", level="paid", ts=7_300_000, sessionId=2, itemInSession=0, log_file=day),
        dict(userId="1", level="paid", ts=11_000_000, sessionId=3, itemInSession=0, log_file=day),
        dict(userId="1", level="free", ts=11_000_001, sessionId=3, itemInSession=1, log_file=day),
    ]
    got = users.user_level_history(_log(spark, rows)).orderBy("valid_from").collect()
    assert [(r.level, r.plays, r.is_current) for r in got] == [("free", 2, False), ("paid", 2, False), ("free", 1, True)]
    assert got[0].valid_to == got[1].valid_from and got[2].valid_to is None


def test_upsert_null_level_wins_and_staged_merge_blocks_it(spark):
    target = spark.createDataFrame([(1, "A", "free"), (2, "B", "paid")], "user_id int, name string, level string")
    batch = spark.createDataFrame(
        [(1, "A2", None, 5), (3, "C", "free", 1)], "user_id int, name string, level string, ord int"
    )
    up = {r.user_id: (r.name, r.level) for r in upsert_columns(target, batch, ["user_id"], ["level"], ["ord"]).collect()}
    assert up == {1: ("A", None), 2: ("B", "paid"), 3: ("C", "free")}
    merged = {r.user_id: r.level for r in staged_merge(target, batch.drop("ord"), ["user_id"], ["level"]).collect()}
    assert merged == {1: "free", 2: "paid", 3: "free"}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "A", "free")], "user_id int, name string, level string")
    batch = spark.createDataFrame([(1, "Z", "paid", 1), (2, "B", "free", 2)], "user_id int, name string, level string, ord int")
    once = upsert_columns(target, batch, ["user_id"], ["level"], ["ord"])
    twice = upsert_columns(once, batch, ["user_id"], ["level"], ["ord"])
    assert sorted(once.collect()) == sorted(twice.collect())
