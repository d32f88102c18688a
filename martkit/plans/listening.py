"""Listening analytics: the song-play star schema and reports over the
activity log and the song catalog.

Conventions used throughout:

* A play is a log line whose ``page`` is exactly ``'NextSong'``.
* Lines equal in (sessionId, itemInSession, ts) are one event; where a query
  counts events once, the copy from the earliest log file is the one kept.
* "First" and "last" follow (ts, sessionId, itemInSession).
* Timestamps are epoch milliseconds read in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import (
    calendar_parts,
    file_date,
    from_epoch_millis,
    from_epoch_whole_seconds,
    hash_key,
    is_blank,
    seconds_text,
    truncate_to_second,
    user_id,
)
from martkit.operators.clean import stage_text, text_columns
from martkit.operators.joins import lookup_first, match_inner, match_left
from martkit.operators.keys import sequence_key
from martkit.operators.merge import first_and_last, first_by
from martkit.operators.quality import union_all, unpivot_stats
from martkit.session import new_run_dir, use_utc
from martkit.sinks import write_parquet
from martkit.sources import read_table

PLAY_PAGE = "NextSong"
EVENT_KEY = ["sessionId", "itemInSession", "ts"]
PLAY_ORDER = ["ts", "sessionId", "itemInSession"]
WIDTH = 256

FACT_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]


# --- shared steps -----------------------------------------------------------


def plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == PLAY_PAGE)


def one_line_per_event(df: DataFrame) -> DataFrame:
    """Keep one line per (sessionId, itemInSession, ts): the copy from the
    earliest log file. Aggregated with ``min_by``, so repeated lines are
    collapsed map-side before the shuffle."""
    cols = [c for c in df.columns if c not in EVENT_KEY]
    order = ["log_file"] if "log_file" in df.columns else cols[:1]
    return first_by(df, EVENT_KEY, order, cols).select(*df.columns)


def first_and_last_play(
    df: DataFrame, key: list[str], first_cols: list[str], last_cols: list[str]
) -> DataFrame:
    """Per key, ``first_cols`` from the first play and ``last_cols`` from the
    last, in (ts, sessionId, itemInSession) order. Copies of one play in
    several files tie on that order; the copy from the earliest file wins
    in both directions, so a re-sent line never replaces the original."""
    if "log_file" in df.columns:
        df = df.withColumn("_file_first", F.col("log_file")).withColumn(
            "_file_last", -F.unix_date(file_date("log_file"))
        )
        first_order, last_order = PLAY_ORDER + ["_file_first"], PLAY_ORDER + ["_file_last"]
    else:
        first_order = last_order = PLAY_ORDER
    return first_and_last(df, key, first_order, first_cols, last_cols, last_order)


def with_user_id(df: DataFrame, col: str = "userId", out: str = "user_id") -> DataFrame:
    return df.withColumn(out, user_id(col))


def listener(col: str = "userId") -> Column:
    """The user id text, or null when empty (logged-out lines)."""
    c = F.col(col)
    return F.when(c != "", c)


def utc_day(ts_col: str = "ts") -> Column:
    return F.to_date(from_epoch_millis(ts_col))


# --- dimensions -------------------------------------------------------------


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play, plan level
    from the latest play."""
    p = with_user_id(plays(log)).where(F.col("user_id").isNotNull())
    out = first_and_last_play(p, ["user_id"], ["firstName", "lastName", "gender"], ["level"])
    return out.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def dim_users_by_level(log: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) over plays: a user seen at two
    levels has two rows."""
    p = with_user_id(plays(log)).where(F.col("user_id").isNotNull())
    return p.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def time_rows(start_times: DataFrame, col: str = "start_time") -> DataFrame:
    """Calendar parts of each distinct timestamp."""
    d = start_times.select(col).where(F.col(col).isNotNull()).distinct()
    return d.select(F.col(col).alias("start_time"), *[v.alias(k) for k, v in calendar_parts(col).items()])


def dim_time(log: DataFrame) -> DataFrame:
    """Each distinct play timestamp (milliseconds, UTC) with hour, day, ISO
    week, month, year and weekday (1 = Sunday)."""
    ts = plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    return time_rows(ts.select(from_epoch_millis("ts").alias("start_time")))


def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song id; release year from the last record in source-file
    order (a re-sent file corrects it), other fields from the first."""
    c = catalog.where(F.col("song_id").isNotNull())
    out = first_and_last(c, ["song_id"], ["source_file"], ["title", "artist_id", "duration"], ["year"])
    return out.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id; location from the last record in (source_file,
    song_id) order, name and coordinates from the first."""
    c = catalog.where(F.col("artist_id").isNotNull())
    out = first_and_last(
        c,
        ["artist_id"],
        ["source_file", "song_id"],
        ["artist_name", "artist_latitude", "artist_longitude"],
        ["artist_location"],
    )
    return out.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def song_rows(catalog: DataFrame) -> DataFrame:
    """Songs table columns of catalog records (not de-duplicated)."""
    return catalog.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Artists table columns of catalog records (not de-duplicated)."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def user_rows(events: DataFrame) -> DataFrame:
    return events.select(
        user_id("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def _fact_select(df: DataFrame, start_time: Column, id_col: Column) -> DataFrame:
    return df.select(
        id_col.alias("songplay_id"),
        start_time.alias("start_time"),
        user_id("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


# --- facts --------------------------------------------------------------------


def fact_plays_lookup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exactly one fact row per play, with the catalog ids of the record that
    matches title, artist name and duration exactly (smallest song id when
    several do), or nulls.

    The catalog is first reduced to one row per (title, artist, duration),
    so the left join cannot fan out; adaptive execution broadcasts that side
    when its measured size allows, and otherwise splits hot songs.
    """
    needed = [*EVENT_KEY, "log_file", "userId", "level", "location", "userAgent", "song", "artist", "length"]
    lines = plays(log)
    p = one_line_per_event(lines.select(*[c for c in needed if c in lines.columns]))
    matched = lookup_first(
        p,
        catalog,
        [("song", "title"), ("artist", "artist_name"), ("length", "duration")],
        ["song_id", "artist_id"],
    )
    return _fact_select(matched, from_epoch_millis("ts"), F.monotonically_increasing_id())


def fact_plays_distinct(staged_events: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Warehouse fact: every event (any page) inner-joined to each catalog
    record with equal title and artist name, times truncated to the second,
    de-duplicated over all columns and numbered from 0."""
    m = match_inner(staged_events, staged_catalog, [("song", "title"), ("artist", "artist_name")])
    rows = _fact_select(m, truncate_to_second(from_epoch_millis("ts")), F.lit(0)).drop("songplay_id").distinct()
    keyed = sequence_key(rows, [c for c in FACT_COLUMNS if c != "songplay_id"], out="songplay_id")
    return keyed.select(*FACT_COLUMNS)


def fact_plays_hashed(staged_events: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Hourly-reload fact: plays left-joined to every catalog record with
    equal title and artist name and equal duration after rounding to whole
    seconds (half away from zero); whole-second start time; MD5 key of the
    session id and start time."""
    p = plays(staged_events).withColumn("_len", F.round("length", 0))
    cat = staged_catalog.withColumn("_dur", F.round("duration", 0))
    m = match_left(p, cat, [("song", "title"), ("artist", "artist_name"), ("_len", "_dur")])
    start = from_epoch_whole_seconds("ts")
    m = m.withColumn("_start", start)
    key = hash_key(F.col("sessionId"), seconds_text(F.col("_start")))
    return _fact_select(m, F.col("_start"), key)


def fact_plays_matched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake fact: plays inner-joined to every catalog record with equal title
    and artist name, millisecond start time, with year and month."""
    m = match_inner(plays(log), catalog, [("song", "title"), ("artist", "artist_name")])
    fact = _fact_select(m, from_epoch_millis("ts"), F.monotonically_increasing_id())
    return fact.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


# --- staging ------------------------------------------------------------------


def staged_events(log: DataFrame, width: int = WIDTH) -> DataFrame:
    """Log lines with text cut to ``width`` UTF-8 bytes and blanks as null
    (raw field names kept)."""
    return stage_text(log, width)


def staged_log_events(log: DataFrame, width: int = WIDTH) -> DataFrame:
    """The warehouse staging table of the log: every line, text cut to the
    column width then blanks to null, typed snake-case columns."""
    s = staged_events(log.drop("log_file"), width)
    return s.select(
        "artist",
        "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        "length",
        "level",
        "location",
        "method",
        "page",
        "registration",
        F.col("sessionId").alias("session_id"),
        "song",
        F.col("status").cast("int").alias("status"),
        "ts",
        F.col("userAgent").alias("user_agent"),
        user_id("userId").alias("user_id"),
    )


# --- reports ------------------------------------------------------------------


def user_session_sum(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user and name, the sum of session ids over the user's plays joined
    to every catalog record with equal title and artist name.

    Plays are summed per (user, song, artist) and catalog records counted per
    (title, artist) before the join, so the join moves one row per pair
    instead of one per play and a hot song cannot skew it; each pair's sum
    is multiplied by its number of matching records.
    """
    p = with_user_id(plays(log)).where(
        F.col("user_id").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    per_pair = p.groupBy("user_id", "song", "artist").agg(F.sum("sessionId").alias("_s"))
    records = catalog.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("_m"))
    matched = per_pair.join(
        records, (per_pair["song"] == records["title"]) & (per_pair["artist"] == records["artist_name"])
    )
    sums = matched.groupBy("user_id").agg(F.sum(F.col("_s") * F.col("_m")).cast("long").alias("session_sum"))
    users = dim_users_current(log)
    return sums.join(users, "user_id").select("user_id", "first_name", "last_name", "session_sum")


def user_time_on_site(log: DataFrame) -> DataFrame:
    """Per user: sessions with plays and the sum over them of last minus
    first play time (ms)."""
    p = with_user_id(plays(log)).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    spans = p.groupBy("user_id", "sessionId").agg((F.max("ts") - F.min("ts")).alias("span"))
    return spans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("span").cast("long").alias("time_on_site_ms")
    )


def daily_active_listeners(log: DataFrame) -> DataFrame:
    """Per UTC day and plan level: distinct listeners and plays."""
    p = one_line_per_event(
        plays(log).where(F.col("ts").isNotNull()).select(*EVENT_KEY, "level", "userId", "log_file")
    )
    return p.groupBy(utc_day().alias("day"), "level").agg(
        F.count_distinct(listener()).alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def top_songs_per_day(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played (song, artist) pairs of each UTC day.

    Plays are counted per (day, song, artist) first; the ranking window then
    sees one row per pair, and Spark applies the rank limit inside each task
    before the shuffle.
    """
    p = one_line_per_event(
        plays(log)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("ts").isNotNull())
        .select(*EVENT_KEY, "song", "artist", "log_file")
    )
    counts = p.groupBy(utc_day().alias("day"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("day").orderBy(F.desc("plays"), F.asc("song"), F.asc("artist"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "song", "artist", "plays")


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (session, user): events, plays, first and last event time
    and seconds of music."""
    e = one_line_per_event(
        log.select(*EVENT_KEY, "userId", "page", "length", "log_file")
    )
    e = with_user_id(e)
    is_play = F.col("page") == PLAY_PAGE
    return e.groupBy(F.col("sessionId").alias("session_id"), "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        from_epoch_millis(F.min("ts")).alias("first_ts"),
        from_epoch_millis(F.max("ts")).alias("last_ts"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
    )


def plays_by_hour_and_weekday(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners by weekday (1 = Sunday), UTC hour and
    plan level."""
    p = one_line_per_event(
        plays(log).where(F.col("ts").isNotNull()).select(*EVENT_KEY, "level", "userId", "log_file")
    )
    t = from_epoch_millis("ts")
    return p.groupBy(F.dayofweek(t).alias("weekday"), F.hour(t).alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")
    )


def unmatched_plays_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (song, artist) pairs that no catalog record has, with plays
    and distinct listeners. Plays are aggregated per pair before the anti
    join, so the join compares distinct pairs only."""
    p = one_line_per_event(
        plays(log)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select(*EVENT_KEY, "song", "artist", "userId", "log_file")
    )
    per_pair = p.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")
    )
    known = catalog.select("title", "artist_name").distinct()
    cond = (per_pair["song"] == known["title"]) & (per_pair["artist"] == known["artist_name"])
    return per_pair.join(known, cond, "left_anti")


def duplicate_song_records(catalog: DataFrame) -> DataFrame:
    """Song ids found in two or more catalog records, with how many files,
    years, titles and locations their records spread over."""
    c = catalog.where(F.col("song_id").isNotNull())
    return (
        c.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("year").alias("years"),
            F.count_distinct("title").alias("titles"),
            F.count_distinct("artist_location").alias("locations"),
        )
        .where(F.col("records") >= 2)
    )


def song_files_inventory(catalog: DataFrame) -> DataFrame:
    """One row per song file: records, distinct songs, declared song count,
    and whether one of its songs also arrived in another file."""
    per_file = catalog.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("song_id").alias("distinct_songs"),
        F.max("num_songs").alias("declared"),
    )
    song_files = catalog.where(F.col("song_id").isNotNull()).select("song_id", "source_file").distinct()
    multi = song_files.groupBy("song_id").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") > 1)
    flagged = (
        song_files.join(multi, "song_id", "left_semi")
        .select(F.col("source_file").alias("_file"))
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    out = per_file.join(flagged, per_file["source_file"].eqNullSafe(flagged["_file"]), "left")
    return out.select(
        "source_file", "records", "distinct_songs", "declared", F.coalesce("_r", F.lit(False)).alias("redelivered")
    )


def user_key_conflicts(log: DataFrame) -> DataFrame:
    """Users with more than one row in the user-and-level dimension: rows,
    distinct levels and distinct name pairs."""
    u = dim_users_by_level(log)
    return (
        u.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("level").alias("levels"),
            F.count_distinct(F.struct("first_name", "last_name")).alias("names"),
        )
        .where(F.col("rows") >= 2)
    )


def log_null_report(log: DataFrame) -> DataFrame:
    """Per log column: nulls, blank text values, and nulls among plays."""
    cols = log.columns
    text = set(text_columns(log))
    is_play = F.col("page") == PLAY_PAGE
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            (F.count_if(is_blank(c)) if c in text else F.lit(0).cast("long")).alias(f"{c}__blanks"),
            F.count_if(F.col(c).isNull() & is_play).alias(f"{c}__play_nulls"),
        ]
    return unpivot_stats(log.agg(*aggs), cols, ["nulls", "blanks", "play_nulls"])


def text_width_violations(tables: dict[str, DataFrame], width: int = WIDTH) -> DataFrame:
    """Per text column of each table: values wider than ``width`` UTF-8
    bytes and the widest value in bytes."""
    parts = []
    for name, df in tables.items():
        cols = text_columns(df)
        aggs = []
        for c in cols:
            n = F.octet_length(c)
            aggs += [F.count_if(n > width).alias(f"{c}__over_width"), F.max(n).cast("int").alias(f"{c}__max_bytes")]
        stats = unpivot_stats(df.agg(*aggs), cols, ["over_width", "max_bytes"])
        parts.append(stats.select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def audit_reason() -> Column:
    """The first rule that a log line breaks: missing_ts, bad_user_id,
    incomplete_play, bad_level, late; null for a good line."""
    uid = F.col("userId")
    valid_uid = F.coalesce(uid.rlike(r"^[0-9]{1,10}\z"), F.lit(False)) & (
        uid.try_cast("long") <= F.lit(2147483647)
    )
    logged_in = F.coalesce(F.col("auth") == "Logged In", F.lit(False))
    is_play = F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False))
    incomplete = (
        F.col("song").isNull()
        | F.col("artist").isNull()
        | F.col("length").isNull()
        | ~F.coalesce(F.col("length") > 0, F.lit(False))
    )
    good_level = F.coalesce(F.col("level").isin("free", "paid"), F.lit(False))
    late = F.coalesce(file_date("log_file") > utc_day(), F.lit(False))
    return (
        F.when(F.col("ts").isNull(), "missing_ts")
        .when(logged_in & ~F.coalesce(valid_uid, F.lit(False)), "bad_user_id")
        .when(is_play & incomplete, "incomplete_play")
        .when(~good_level, "bad_level")
        .when(late, "late")
    )


def log_event_audit(log: DataFrame) -> DataFrame:
    """Log lines that break a rule, each with the first rule it breaks."""
    return (
        log.select(
            "log_file",
            F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"),
            "ts",
            audit_reason().alias("reason"),
        ).where(F.col("reason").isNotNull())
    )


QUARANTINE_REASONS = ["missing_ts", "bad_user_id", "incomplete_play", "bad_level"]


def approx_daily_listeners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and level: exact play lines and a HyperLogLog++ estimate
    of distinct listeners (relative standard deviation ``rsd``)."""
    p = plays(log).where(F.col("ts").isNotNull())
    return p.groupBy(utc_day().alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct(listener(), rsd).cast("double").alias("listeners_est"),
    )


def approx_play_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: exact play count and approximate 50th, 90th and 99th
    percentiles of play length (rank error about 1 / ``accuracy``)."""
    p = plays(log).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
    return out.select(
        "level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def top_artists_per_month(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with the most plays in each UTC month, from the
    plays fact of exact catalog matches and the artists dimension.

    Plays are counted per (month, artist) before ranking, and the rank limit
    is applied inside each task before the shuffle.
    """
    fact = fact_plays_lookup(log, catalog).where(F.col("artist_id").isNotNull())
    counts = fact.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    w = Window.partitionBy("month").orderBy(F.desc("plays"), F.asc("artist_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = dim_artists(catalog).select("artist_id", F.col("name").alias("artist_name"))
    return top.join(names, "artist_id", "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "artist_id", "artist_name", "plays", "listeners"
    )


# --- jobs over the raw tables -------------------------------------------------


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, base_dir, "activity_log"), read_table(spark, base_dir, "song_catalog")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "activity_log")


def user_session_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_session_sum(*_inputs(spark, base_dir))


def user_time_on_site_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_time_on_site(_log(spark, base_dir))


def daily_active_listeners_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_active_listeners(_log(spark, base_dir))


def top_songs_per_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_songs_per_day(_log(spark, base_dir))


def session_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_summary(_log(spark, base_dir))


def plays_by_hour_and_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plays_by_hour_and_weekday(_log(spark, base_dir))


def dim_songs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_songs(_inputs(spark, base_dir)[1])


def dim_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_artists(_inputs(spark, base_dir)[1])


def dim_users_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_users_current(_log(spark, base_dir))


def dim_users_by_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_users_by_level(_log(spark, base_dir))


def dim_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_time(_log(spark, base_dir))


def unmatched_plays_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_plays_report(*_inputs(spark, base_dir))


def duplicate_song_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_song_records(_inputs(spark, base_dir)[1])


def song_files_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return song_files_inventory(_inputs(spark, base_dir)[1])


def user_key_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_key_conflicts(_log(spark, base_dir))


def log_null_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_null_report(_log(spark, base_dir))


def text_width_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    log, catalog = _inputs(spark, base_dir)
    return text_width_violations({"activity_log": log, "song_catalog": catalog})


def staged_log_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staging table anew and return it read back."""
    path = f"{new_run_dir(spark, 'staged_log_events')}/staging_events"
    staged = staged_log_events(_log(spark, base_dir))
    write_parquet(staged, path)
    return spark.read.schema(staged.schema).parquet(path)


def approx_daily_listeners_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_listeners(_log(spark, base_dir))


def top_artists_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_artists_per_month(*_inputs(spark, base_dir))


def approx_play_length_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_play_length_quantiles(_log(spark, base_dir))
