"""Streaming jobs over the daily log files.

Each job takes the landing folder and a state folder; running it again with
the same state folder loads only files that arrived since, and the final
result equals a full batch rebuild over all files loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import file_date, from_epoch_millis, user_id
from martkit.operators.joins import lookup_first
from martkit.operators.merge import upsert_columns
from martkit.plans.listening import EVENT_KEY, plays
from martkit.session import use_utc
from martkit.streaming.log_stream import BATCH, BatchStore, read_log_stream, run_until_caught_up

USERS_SCHEMA = "user_id int, first_name string, last_name string, gender string, level string"
FIRST = ["ts", "sessionId", "itemInSession", "_file_first"]
LAST = ["ts", "sessionId", "itemInSession", "_file_last"]


def _with_event_day(df: DataFrame) -> DataFrame:
    return df.withColumn("event_day", F.to_date(from_epoch_millis("ts")))


# --- de-duplicated events --------------------------------------------------------


def stream_dedup_events(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8) -> DataFrame:
    """One row per distinct (sessionId, itemInSession, ts): the first file
    holding it, its number of copies over all files, and user, page and
    level from the line in the first file.

    Each batch stores its lines reduced per event (earliest file, copies in
    the batch); the result merges those partial rows.
    """
    use_utc(spark)
    store = BatchStore(spark, f"{state_dir}/events")

    def process(batch: DataFrame, batch_id: int) -> None:
        attrs = F.min_by(F.struct("userId", "page", "level"), F.col("log_file")).alias("_a")
        reduced = batch.groupBy(*EVENT_KEY).agg(
            F.min("log_file").alias("first_file"), F.count(F.lit(1)).alias("copies"), attrs
        )
        store.write(reduced.select(*EVENT_KEY, "first_file", "copies", "_a.*"), batch_id)

    run_until_caught_up(read_log_stream(spark, landing_dir, files_per_batch), process, f"{state_dir}/checkpoint")
    parts = store.read()
    if parts is None:
        return spark.createDataFrame(
            [], "session_id bigint, item_in_session bigint, ts bigint, user_id string, page string, "
            "level string, first_file string, copies bigint"
        )
    merged = parts.groupBy(*EVENT_KEY).agg(
        F.min("first_file").alias("first_file"),
        F.sum("copies").alias("copies"),
        F.min_by(F.struct("userId", "page", "level"), F.col("first_file")).alias("_a"),
    )
    return merged.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "ts",
        F.col("_a.userId").alias("user_id"),
        F.col("_a.page").alias("page"),
        F.col("_a.level").alias("level"),
        "first_file",
        F.col("copies").cast("long").alias("copies"),
    )


# --- hourly plays ---------------------------------------------------------------


def stream_hourly_plays(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Plays and distinct listeners per UTC hour, each hour's row updated
    when late lines for it arrive.

    Each batch stores the distinct play keys it saw (partitioned by event
    day), then recounts only the hours it touched, over the keys of all
    batches so far; the result is each hour's latest count.
    """
    use_utc(spark)
    keys = BatchStore(spark, f"{state_dir}/play_keys")
    hours = BatchStore(spark, f"{state_dir}/hours")

    def process(batch: DataFrame, batch_id: int) -> None:
        p = plays(batch).where(F.col("ts").isNotNull())
        k = _with_event_day(
            p.select(*EVENT_KEY, F.when(F.col("userId") != "", F.col("userId")).alias("listener")).distinct()
        ).withColumn("hour", F.date_trunc("hour", from_epoch_millis("ts")))
        keys.write(k, batch_id, ["event_day"])
        stored = keys.read(before=batch_id + 1)
        touched = stored.where(F.col(BATCH) == batch_id).select("event_day", "hour").distinct()
        counts = (
            stored.join(touched, ["event_day", "hour"], "left_semi")
            .groupBy("hour")
            .agg(
                F.count_distinct(*[F.col(c) for c in EVENT_KEY]).alias("plays"),
                F.count_distinct("listener").alias("listeners"),
            )
        )
        hours.write(counts, batch_id)

    run_until_caught_up(read_log_stream(spark, landing_dir, files_per_batch), process, f"{state_dir}/checkpoint")
    versions = hours.read()
    if versions is None:
        return spark.createDataFrame([], "window_start timestamp, plays bigint, listeners bigint")
    latest = versions.groupBy("hour").agg(F.max_by(F.struct("plays", "listeners"), F.col(BATCH)).alias("_v"))
    return latest.select(F.col("hour").alias("window_start"), "_v.plays", "_v.listeners")


# --- latest user level ------------------------------------------------------------


def _order_cols(df: DataFrame) -> DataFrame:
    return df.withColumn("_file_first", F.col("log_file")).withColumn(
        "_file_last", -F.unix_date(file_date("log_file"))
    )


def stream_latest_user_level(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """Each listener's current level: that of their play greatest in (ts,
    sessionId, itemInSession), whatever file it came in.

    After each batch the users table is upserted into a new version: a row
    changes only when the batch holds a later play, compared on the stored
    order columns, so a late line never rolls a level back.
    """
    use_utc(spark)
    versions = BatchStore(spark, f"{state_dir}/users")

    def process(batch: DataFrame, batch_id: int) -> None:
        p = _order_cols(with_uid(plays(batch)).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))
        latest = p.groupBy("user_id").agg(F.max_by(F.struct("level"), F.struct(*LAST)).alias("_v"), F.max(F.struct(*LAST)).alias("_o"))
        latest = latest.select("user_id", F.col("_v.level").alias("level"), "_o")
        prev = versions.version_before(batch_id)
        if prev is not None:
            both = prev.unionByName(latest)
            latest = both.groupBy("user_id").agg(F.max_by(F.struct("level", "_o"), F.col("_o")).alias("_m")).select(
                "user_id", "_m.level", "_m._o"
            )
        versions.write(latest, batch_id)

    run_until_caught_up(read_log_stream(spark, landing_dir, files_per_batch), process, f"{state_dir}/checkpoint")
    table = versions.latest_version()
    if table is None:
        return spark.createDataFrame([], "user_id int, level string, last_play timestamp")
    return table.select("user_id", "level", from_epoch_millis(F.col("_o.ts")).alias("last_play"))


def with_uid(df: DataFrame) -> DataFrame:
    return df.withColumn("user_id", user_id("userId"))


# --- plays appended to the lake fact ------------------------------------------------------


def _new_plays(spark: SparkSession, batch: DataFrame, keys: BatchStore, batch_id: int, cols: list[str]) -> DataFrame:
    """Plays of this batch not loaded by an earlier batch, one line per
    play (earliest file); their keys are recorded for later batches.

    The result is persisted (the caller unpersists it): it feeds both the
    key store and the caller's output. Loaded keys are grouped together with
    the batch's lines, so that finding copies and finding loaded plays moves
    each line once. Only the keys of the days this batch touches take part."""
    lines = plays(batch).select(*EVENT_KEY, F.struct(*cols).alias("_line"), F.col("log_file").alias("_file"), F.lit(False).alias("_seen"))
    seen = keys.read(before=batch_id)
    if seen is not None:
        days = _with_event_day(plays(batch)).select(F.col("event_day").alias("_day")).distinct()
        seen = seen.join(days, F.col("event_day").eqNullSafe(F.col("_day")), "left_semi").select(*EVENT_KEY, F.lit(True).alias("_seen"))
        lines = lines.unionByName(seen, allowMissingColumns=True)
    found = lines.groupBy(*EVENT_KEY).agg(F.min_by("_line", "_file").alias("_c"), F.max("_seen").alias("_seen")).where(~F.col("_seen"))
    p = _with_event_day(found.select(*EVENT_KEY, *[F.col(f"_c.{c}").alias(c) for c in cols])).persist()
    keys.write(p.select("event_day", *EVENT_KEY), batch_id, ["event_day"])
    return p


def _prepared(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a static input once per run into the state folder and read it
    back, so every micro-batch joins the prepared table instead of
    recomputing it."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_plays_to_lake(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    state_dir: str,
    files_per_batch: int = 8,
) -> DataFrame:
    """Append catalog-matched plays to the lake fact, partitioned by year
    and month, exactly once per play; returns the fact."""
    use_utc(spark)
    keys, facts = BatchStore(spark, f"{state_dir}/play_keys"), BatchStore(spark, f"{state_dir}/songplays")
    cols = ["userId", "level", "song", "artist", "location", "userAgent"]

    titles = _prepared(
        spark,
        catalog.select("title", "artist_name", "song_id", "artist_id").where(
            F.col("title").isNotNull() & F.col("artist_name").isNotNull()
        ),
        f"{state_dir}/catalog_run_{uuid.uuid4().hex}",
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = None
        try:
            fresh = _new_plays(spark, batch, keys, batch_id, cols)
            m = fresh.join(titles, (fresh["song"] == titles["title"]) & (fresh["artist"] == titles["artist_name"]))
            start = from_epoch_millis("ts")
            fact = m.select(
                start.alias("start_time"),
                user_id("userId").alias("user_id"),
                "level",
                "song_id",
                "artist_id",
                F.col("sessionId").alias("session_id"),
                "location",
                F.col("userAgent").alias("user_agent"),
                F.year(start).alias("year"),
                F.month(start).alias("month"),
            )
            facts.write(fact, batch_id, ["year", "month"], gather=False)
        finally:
            if fresh is not None:
                fresh.unpersist()
            batch.unpersist()

    run_until_caught_up(read_log_stream(spark, landing_dir, files_per_batch), process, f"{state_dir}/checkpoint")
    fact = facts.read()
    cols_out = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent", "year", "month"]
    if fact is None:
        return spark.createDataFrame(
            [], "start_time timestamp, user_id int, level string, song_id string, artist_id string, "
            "session_id bigint, location string, user_agent string, year int, month int"
        )
    return fact.select(*cols_out)


# --- incremental refresh of the plays fact and users --------------------------------------


def refresh_incremental(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    state_dir: str,
    files_per_batch: int = 8,
) -> dict[str, DataFrame]:
    """Load log files not loaded before into the plays fact (one row per
    play, exact title/artist/duration match) and the users dimension.

    ``songplay_id`` hashes the play's (sessionId, itemInSession, ts), so it
    does not depend on which run loads the play. Users keep the order
    columns of their first and latest plays, so merging a batch keeps names
    from the earliest play and the level of the latest, whatever order
    files arrive in. Returns the fact and the users table.
    """
    use_utc(spark)
    keys, facts = BatchStore(spark, f"{state_dir}/play_keys"), BatchStore(spark, f"{state_dir}/songplays")
    users = BatchStore(spark, f"{state_dir}/users")
    cols = ["userId", "level", "song", "artist", "length", "location", "userAgent"]
    on = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]
    best = F.min(F.struct("song_id", "artist_id")).alias("_best")
    matches = _prepared(
        spark,
        catalog.where(F.col("song_id").isNotNull())
        .groupBy("title", "artist_name", "duration")
        .agg(best)
        .select("title", "artist_name", "duration", "_best.song_id", "_best.artist_id"),
        f"{state_dir}/catalog_run_{uuid.uuid4().hex}",
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = None
        try:
            fresh = _new_plays(spark, batch, keys, batch_id, cols)
            matched = lookup_first(fresh, matches, on, ["song_id", "artist_id"])
            fact = matched.select(
                F.xxhash64(*[F.col(c) for c in EVENT_KEY]).alias("songplay_id"),
                from_epoch_millis("ts").alias("start_time"),
                user_id("userId").alias("user_id"),
                "level",
                "song_id",
                "artist_id",
                F.col("sessionId").alias("session_id"),
                "location",
                F.col("userAgent").alias("user_agent"),
                F.year(from_epoch_millis("ts")).alias("year"),
            )
            facts.write(fact, batch_id, ["year"], gather=False)

            p = _order_cols(with_uid(plays(batch)).where(F.col("user_id").isNotNull()))
            summary = p.groupBy("user_id").agg(
                F.min_by(F.struct("firstName", "lastName", "gender"), F.struct(*FIRST)).alias("_n"),
                F.min(F.struct(*FIRST)).alias("_of"),
                F.max_by(F.struct("level"), F.struct(*LAST)).alias("_l"),
                F.max(F.struct(*LAST)).alias("_ol"),
            )
            prev = users.version_before(batch_id)
            if prev is not None:
                both = prev.unionByName(summary)
                summary = both.groupBy("user_id").agg(
                    F.min_by(F.col("_n"), F.col("_of")).alias("_n"),
                    F.min(F.col("_of")).alias("_of"),
                    F.max_by(F.col("_l"), F.col("_ol")).alias("_l"),
                    F.max(F.col("_ol")).alias("_ol"),
                )
            users.write(summary, batch_id)
        finally:
            if fresh is not None:
                fresh.unpersist()
            batch.unpersist()

    run_until_caught_up(read_log_stream(spark, landing_dir, files_per_batch), process, f"{state_dir}/checkpoint")
    fact = facts.read()
    table = users.latest_version()
    out = {}
    if fact is not None:
        out["songplays"] = fact.select(
            "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
        )
    if table is not None:
        out["users"] = table.select(
            "user_id",
            F.col("_n.firstName").alias("first_name"),
            F.col("_n.lastName").alias("last_name"),
            F.col("_n.gender").alias("gender"),
            F.col("_l.level").alias("level"),
        )
    return out


# --- users rebuilt by applying one daily file at a time --------------------------------


def replay_users_per_file(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Apply the users upsert once per daily file, in arrival order, each
    file's result written as a new table version before the next file is
    read. A user not yet in the table is added from their first play in the
    file; every user with plays in it then takes the level of their last
    play in it. A file already applied is never read again, and a retried
    file replaces its own version."""
    use_utc(spark)
    versions = BatchStore(spark, f"{state_dir}/users")
    order = ["ts", "sessionId", "itemInSession"]

    empty = spark.createDataFrame([], USERS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        p = with_uid(plays(batch)).where(F.col("user_id").isNotNull()).withColumnsRenamed(
            {"firstName": "first_name", "lastName": "last_name"}
        )
        prev = versions.version_before(batch_id)
        merged = upsert_columns(empty if prev is None else prev, p, ["user_id"], ["level"], order)
        versions.write(merged, batch_id)

    run_until_caught_up(read_log_stream(spark, landing_dir, files_per_batch=1), process, f"{state_dir}/checkpoint")
    table = versions.latest_version()
    if table is None:
        return empty
    return table.select("user_id", "first_name", "last_name", "gender", "level")


__all__ = [
    "refresh_incremental",
    "replay_users_per_file",
    "stream_dedup_events",
    "stream_hourly_plays",
    "stream_latest_user_level",
    "stream_plays_to_lake",
]
