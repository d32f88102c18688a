"""Users dimension maintenance: merging a new batch of plays into an
existing users table, and the history of each listener's plan level.

The existing table and the batch are split from the log by the date in the
log file name: files dated before ``cutoff`` made the target, later files
are the batch. Plays are ordered by (ts, sessionId, itemInSession); copies
of one play in several files tie on that order and the earliest file's copy
wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import file_date, from_epoch_millis
from martkit.operators.joins import changed_rows, new_rows
from martkit.operators.merge import first_and_last, insert_ignore, staged_merge, upsert_columns
from martkit.plans.listening import (
    PLAY_ORDER,
    one_line_per_event,
    plays,
    with_user_id,
)
from martkit.session import new_run_dir, use_utc
from martkit.sinks import write_parquet
from martkit.sources import read_table
from martkit.streaming.log_stream import BatchStore

CUTOFF = dt.date(2025, 2, 15)
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
NAMES = {"firstName": "first_name", "lastName": "last_name"}
FIRST_ORDER = PLAY_ORDER + ["_file_first"]
LAST_ORDER = PLAY_ORDER + ["_file_last"]


def user_plays(log: DataFrame) -> DataFrame:
    """Plays with a decimal-integer user id, names renamed, and tie-break
    columns for first/last ordering."""
    p = with_user_id(plays(log)).where(F.col("user_id").isNotNull()).withColumnsRenamed(NAMES)
    return p.withColumn("_file_first", F.col("log_file")).withColumn(
        "_file_last", -F.unix_date(file_date("log_file"))
    )


def _before(cutoff: dt.date):
    return F.coalesce(file_date("log_file") < F.lit(cutoff), F.lit(False))


def target_plays(log: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    return user_plays(log).where(_before(cutoff))


def batch_plays(log: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    return user_plays(log).where(~_before(cutoff))


def users_from(p: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play, level from
    the last."""
    return first_and_last(
        p, ["user_id"], FIRST_ORDER, ["first_name", "last_name", "gender"], ["level"], last_order=LAST_ORDER
    ).select(*USER_COLUMNS)


def latest_per_user(p: DataFrame) -> DataFrame:
    """Each user's latest play with its names, gender and level."""
    return first_and_last(
        p, ["user_id"], LAST_ORDER, [], ["first_name", "last_name", "gender", "level"], last_order=LAST_ORDER
    ).select(*USER_COLUMNS)


def target_users(log: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    return users_from(target_plays(log, cutoff))


def upsert_users_latest_level(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Known users keep names and gender and take the level of their last
    batch play (null included); new users come from their first batch play."""
    return upsert_columns(target, batch, ["user_id"], ["level"], FIRST_ORDER, last_order=LAST_ORDER)


def insert_ignore_users(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing users unchanged; new users from their first batch play."""
    return insert_ignore(target, batch.select(*USER_COLUMNS, *FIRST_ORDER), ["user_id"], FIRST_ORDER)


def merge_users_changed_only(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Staged merge: a level changes only when both levels are non-null and
    differ; new users are inserted from their latest batch play."""
    return staged_merge(target, latest_per_user(batch), ["user_id"], ["level"])


def changed_user_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing users whose latest batch level differs (both non-null)."""
    latest = latest_per_user(batch)
    changed = changed_rows(target, latest, ["user_id"], ["level"])
    return changed.select("user_id", F.col("level").alias("old_level")).join(
        latest.select("user_id", F.col("level").alias("new_level")), "user_id"
    )


def new_user_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch users the target lacks, from their latest batch play."""
    return new_rows(latest_per_user(batch), target, ["user_id"]).select(*USER_COLUMNS)


def replay_daily_batches(log: DataFrame) -> DataFrame:
    """The users table after applying the upsert once per daily log file in
    file order.

    Applying a file adds unseen users from their first play in it, then sets
    every user with plays in it to the level of their last play in it. The
    table after the last file is therefore: names and gender from the first
    play of a user's earliest file, level from the last play of the user's
    latest file, i.e. first and last by (log_file, ts, sessionId,
    itemInSession), computed here in one aggregation.
    """
    p = user_plays(log)
    order = ["log_file", *PLAY_ORDER]
    return first_and_last(p, ["user_id"], order, ["first_name", "last_name", "gender"], ["level"]).select(
        *USER_COLUMNS
    )


def apply_daily_files(log: DataFrame, state_dir: str) -> DataFrame:
    """The same table, built as the scheduled loads build it: one file at a time.

    The table after each file is stored before the next one is applied. A file that
    was applied in an earlier run with the same ``state_dir`` is left out, so a
    stopped run goes on where it was. New files must sort after those applied."""
    spark = log.sparkSession
    versions = BatchStore(spark, f"{state_dir}/users")
    files = [r.log_file for r in log.select("log_file").distinct().orderBy("log_file").collect()]
    waiting = [(n, f) for n, f in enumerate(files) if not versions.committed(n)]
    if waiting:
        # The files' plays are laid out by file once, so that each step reads its own.
        needed = user_plays(log.where(F.col("log_file") >= waiting[0][1])).select(*USER_COLUMNS, *PLAY_ORDER, "log_file")
        staged = new_run_dir(spark, "daily_files")
        needed.repartition("log_file").write.partitionBy("log_file").parquet(staged)
        plays_by_file = spark.read.schema(needed.schema).parquet(staged)
    for number, file in waiting:
        before = versions.version_before(number)
        table = spark.createDataFrame([], plays_by_file.select(*USER_COLUMNS).schema) if before is None else before
        versions.write(upsert_columns(table, plays_by_file.where(F.col("log_file") == file), ["user_id"], ["level"], PLAY_ORDER), number)
    return versions.latest_version()


def user_level_history(log: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """A dated history of each listener's plan level: one row per maximal
    run of consecutive plays at the same level.

    Runs are found in two steps so no listener's plays are ever gathered in
    one task: first within (user, time chunk) slices, which compresses each
    slice to its few runs, then across a user's compressed runs, where
    adjacent runs with equal levels are merged.
    """
    p = one_line_per_event(
        user_plays(log).where(F.col("level").isNotNull() & F.col("ts").isNotNull()).select(
            "sessionId", "itemInSession", "ts", "user_id", "level", "log_file"
        )
    )
    p = p.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    order = [F.col(c) for c in PLAY_ORDER]
    w_slice = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    starts = p.withColumn(
        "_start", F.coalesce(F.lag("level").over(w_slice) != F.col("level"), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_start").over(w_slice.rowsBetween(Window.unboundedPreceding, 0)))
    slices = starts.groupBy("user_id", "_chunk", "_run").agg(
        F.first("level").alias("level"),
        F.min(F.struct(*order)).alias("_from"),
        F.count(F.lit(1)).alias("plays"),
    )
    w_user = Window.partitionBy("user_id").orderBy("_from")
    merged = slices.withColumn(
        "_start", F.coalesce(F.lag("level").over(w_user) != F.col("level"), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_start").over(w_user.rowsBetween(Window.unboundedPreceding, 0)))
    runs = merged.groupBy("user_id", "_run").agg(
        F.first("level").alias("level"), F.min("_from").alias("_from"), F.sum("plays").alias("plays")
    )
    w_runs = Window.partitionBy("user_id").orderBy("_run")
    nxt = F.lead(F.col("_from.ts")).over(w_runs)
    return runs.select(
        "user_id",
        "level",
        from_epoch_millis(F.col("_from.ts")).alias("valid_from"),
        from_epoch_millis(nxt).alias("valid_to"),
        F.lead(F.lit(1)).over(w_runs).isNull().alias("is_current"),
        F.col("plays").cast("long").alias("plays"),
    )


# --- jobs over the raw tables -------------------------------------------------


def _split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    log = read_table(spark, base_dir, "activity_log")
    return log, target_users(log), batch_plays(log)


def upsert_users_latest_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the target, merge the batch into it, write the merged table to
    a new location and return it read back."""
    _, target, batch = _split(spark, base_dir)
    run = new_run_dir(spark, "users_upsert")
    write_parquet(target, f"{run}/users_v0")
    current = spark.read.parquet(f"{run}/users_v0")
    write_parquet(upsert_users_latest_level(current, batch), f"{run}/users_v1")
    return spark.read.parquet(f"{run}/users_v1")


def insert_ignore_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, target, batch = _split(spark, base_dir)
    return insert_ignore_users(target, batch)


def merge_users_changed_only_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the target, then write only the rows the merge changes or adds
    next to it; the merged table is the untouched target rows plus those."""
    _, target, batch = _split(spark, base_dir)
    run = new_run_dir(spark, "users_merge")
    write_parquet(target, f"{run}/users")
    current = spark.read.parquet(f"{run}/users")
    latest = latest_per_user(batch)
    changed = changed_rows(current, latest, ["user_id"], ["level"]).select("user_id")
    touched = changed.unionByName(new_rows(latest, current, ["user_id"]).select("user_id"))
    merged = merge_users_changed_only(current, batch)
    write_parquet(merged.join(touched, "user_id", "left_semi").select(*USER_COLUMNS), f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    kept = current.join(changes.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(changes)


def changed_user_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, target, batch = _split(spark, base_dir)
    return changed_user_rows(target, batch)


def new_user_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, target, batch = _split(spark, base_dir)
    return new_user_rows(target, batch)


def replay_daily_batches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return apply_daily_files(read_table(spark, base_dir, "activity_log"), new_run_dir(spark, "daily_users"))


def user_level_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return user_level_history(read_table(spark, base_dir, "activity_log"))


def level_changes_by_day(log: DataFrame) -> DataFrame:
    """Plan changes per UTC day and direction (e.g. free to paid): how many
    changes happened and how many listeners made them.

    Built on the level history, so only each listener's compressed runs
    (not their plays) are ordered per listener.
    """
    history = user_level_history(log)
    w = Window.partitionBy("user_id").orderBy("valid_from")
    changes = history.withColumn("from_level", F.lag("level").over(w)).where(F.col("from_level").isNotNull())
    return changes.groupBy(
        F.to_date("valid_from").alias("day"), "from_level", F.col("level").alias("to_level")
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("listeners"))


def level_changes_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return level_changes_by_day(read_table(spark, base_dir, "activity_log"))
