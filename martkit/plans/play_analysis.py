"""What listeners play, in which order, and whether they come back.

A play is a log line whose page is 'NextSong'; copies of one event count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import from_epoch_millis, is_blank
from martkit.operators.merge import first_and_last
from martkit.plans.listening import EVENT_KEY, PLAY_ORDER, listener, one_line_per_event, plays, with_user_id
from martkit.session import new_run_dir, use_utc
from martkit.sinks import write_with_layout
from martkit.sources import read_table

#: Positions of a session that are put in order together.
SLICE = 500
#: Weeks in one word of a listener's calendar.
WORD = 64
#: Milliseconds of an account's time that are put in order together.
SHARED_SLICE = 86_400_000


def recovered_catalog_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The nearest catalog song for plays that no record matches exactly.

    One row per distinct (song, artist, length) of plays. Candidates are records with
    the same title and artist but for outer spaces; the one with the nearest
    duration is taken, then the smallest song id. Plays and records of a title
    are lined up by length, and each play looks at its neighbours on both sides,
    so a title with many records does not multiply its plays."""
    lines = one_line_per_event(plays(log).select(*EVENT_KEY, "log_file", "song", "artist", "length"))
    played = lines.dropna(subset=["song", "artist", "length"]).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    exact = [F.col("song") == F.col("title"), F.col("artist") == F.col("artist_name"), F.col("length") == F.col("duration")]
    unmatched = played.join(catalog.select("title", "artist_name", "duration").distinct(), exact, "left_anti")
    titles = catalog.groupBy(F.trim("title").alias("title"), F.trim("artist_name").alias("name"), F.col("duration").alias("at"))
    records = titles.agg(F.struct(F.col("duration"), F.min("song_id").alias("song_id")).alias("record")).where("at is not null")
    asked = unmatched.select(F.trim("song").alias("title"), F.trim("artist").alias("name"), F.col("length").alias("at"), F.struct("song", "artist", "length", "plays").alias("asked"))
    line = asked.unionByName(records, allowMissingColumns=True)
    order = Window.partitionBy("title", "name").orderBy("at")
    below = F.last("record", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("record", ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = line.withColumns({"below": below, "above": above}).where("asked is not null")

    def gap(side: str):
        record = F.col(side)
        return F.when(record.isNotNull(), F.struct(F.abs(record["duration"] - F.col("at")).alias("gap"), record["song_id"].alias("song_id")))

    best = near.select("asked.*", F.least(gap("below"), gap("above")).alias("best")).where("best is not null")
    return best.select("song", "artist", "length", "plays", "best.song_id", F.col("best.gap").alias("duration_gap"))


def songs_played_next(log: DataFrame) -> DataFrame:
    """How often each song follows another within a session, and in how many.

    Sessions are put in order in slices of positions, so that a very long one spreads
    over tasks. The step from one slice to the next is taken from the slices' first
    and last songs."""
    lines = one_line_per_event(plays(log).select(*EVENT_KEY, "log_file", "song", "artist"))
    songs = lines.dropna(subset=["song", "artist"]).select(
        "sessionId", F.floor(F.col("itemInSession") / SLICE).alias("slice"), F.struct("itemInSession", "ts").alias("at"), F.struct("song", "artist").alias("song")
    )
    inside = songs.select("sessionId", "song", F.lead("song").over(Window.partitionBy("sessionId", "slice").orderBy("at")).alias("next"))
    ends = songs.groupBy("sessionId", "slice").agg(F.min_by("song", "at").alias("first"), F.max_by("song", "at").alias("song"))
    across = ends.select("sessionId", "song", F.lead("first").over(Window.partitionBy("sessionId").orderBy("slice")).alias("next"))
    pairs = inside.unionByName(across).where("next is not null")
    each = pairs.groupBy("song", "next", "sessionId").agg(F.count("*").alias("n"))
    total = each.groupBy("song", "next").agg(F.sum("n").alias("times"), F.count("*").alias("sessions"))
    return total.select("song.song", "song.artist", F.col("next.song").alias("next_song"), F.col("next.artist").alias("next_artist"), "times", "sessions")


def listener_retention_by_week(log: DataFrame) -> DataFrame:
    """Per week of first play, how many of its listeners played in each later week.

    Each listener's weeks are kept as bits of a few numbers. These have a fixed size,
    so a very active listener is reduced before anything is shuffled."""
    active = plays(log).select(listener("userId").alias("listener"), F.to_date(F.date_trunc("week", from_epoch_millis("ts"))).alias("monday"))
    week = F.floor(F.datediff("monday", F.lit("1970-01-05").cast("date")) / 7)
    marked = active.where("listener is not null and monday is not null").select("listener", week.alias("week"))
    words = marked.groupBy("listener", F.floor(F.col("week") / WORD).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(week, {WORD}) as int)))").alias("bits"), F.min("week").alias("first")
    )
    calendars = words.groupBy("listener").agg(F.min("first").alias("cohort"), F.collect_list(F.struct("word", "bits")).alias("words"))
    weeks = calendars.select("cohort", F.explode("words").alias("w")).select(
        "cohort", F.explode(F.expr(f"transform(filter(sequence(0, {WORD - 1}), i -> (shiftrightunsigned(w.bits, i) & 1L) = 1), i -> w.word * {WORD} + i)")).alias("week")
    )
    counts = weeks.groupBy("cohort", (F.col("week") - F.col("cohort")).cast("int").alias("weeks_since")).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_add(F.lit("1970-01-05").cast("date"), (F.col("cohort") * 7).cast("int")).alias("cohort_week"),
        "weeks_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def store_by_user(log: DataFrame, plays_table: str, users_table: str, root: str, buckets: int) -> None:
    """Store plays and users as two tables that are divided by user in the same way.

    A user's gender is that of their first play, the plan that of their last."""
    needed = [*EVENT_KEY, "log_file", "userId", "length", "gender", "level"]
    lines = with_user_id(one_line_per_event(plays(log).select(*needed))).where("user_id is not null")
    ends = first_and_last(lines, ["user_id"], PLAY_ORDER, ["gender"], ["level"])
    users = ends.select("user_id", "gender", F.col("level").alias("current_level"))
    fact = lines.select("user_id", from_epoch_millis("ts").alias("start_time"), "length")
    write_with_layout(fact, plays_table, f"{root}/plays", ["user_id"], buckets, ["user_id"])
    write_with_layout(users, users_table, f"{root}/users", ["user_id"], buckets, ["user_id"])


def listening_by_gender_and_plan(stored_plays: DataFrame, users: DataFrame) -> DataFrame:
    """Plays, listeners and hours per month, gender and current plan.

    Both tables are read as they are divided: a user's plays are added up and meet
    the user without moving. Only the sums are shuffled."""
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    own = stored_plays.groupBy("user_id", month).agg(F.count("*").alias("plays"), F.sum("length").alias("seconds"))
    return own.join(users.hint("merge"), "user_id").groupBy("month", "gender", "current_level").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"), (F.coalesce(F.sum("seconds"), F.lit(0.0)) / 3600).alias("hours")
    )


def accounts_in_shared_use(log: DataFrame) -> DataFrame:
    """Users with two or more sessions running at one moment, a sign of shared logins.

    A session runs from its first to its last play. Its start and end are put in order
    within slices of a day, so that an account with very many sessions spreads over
    tasks; sums per slice say how many sessions run into it and when the next begins."""
    lines = with_user_id(plays(log).select("userId", "sessionId", "ts")).where("user_id is not null and ts is not null")
    sessions = lines.groupBy("user_id", "sessionId").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    # At one moment, sessions start before others end: they share that moment.
    edges = F.array(F.struct(F.col("start").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("end").alias("ts"), F.lit(-1).alias("change")))
    marks = sessions.select("user_id", F.inline(edges)).withColumn("slice", F.floor(F.col("ts") / SHARED_SLICE))
    at = F.struct("ts", (-F.col("change")).alias("kind"))
    slices = marks.groupBy("user_id", "slice").agg(F.sum("change").alias("change"), F.min(at).alias("first"))
    order = Window.partitionBy("user_id").orderBy("slice")
    into = slices.select("user_id", "slice", (F.sum("change").over(order) - F.col("change")).alias("before"), F.lead("first").over(order).alias("later"))
    within = Window.partitionBy("user_id", "slice").orderBy("ts", F.desc("change"))
    ordered = marks.select(
        "user_id", "slice", "ts", "change", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("running"), F.lead(at).over(within).alias("next")
    )
    known = ordered.join(into, ["user_id", "slice"]).select(
        "user_id", "ts", "change", (F.col("running") + F.col("before")).alias("running"), F.coalesce("next", "later").alias("next")
    )
    # A session is alone if none runs at its start and the next thing to happen is its end.
    alone = (F.col("change") == 1) & (F.col("running") == 1) & (F.col("next.kind") == 1)
    per_user = known.groupBy("user_id").agg(
        F.count_if(F.col("change") == 1).alias("sessions"),
        F.count_if((F.col("change") == 1) & ~alone).alias("overlapping"),
        F.max("running").alias("most_at_once"),
        F.sum(F.when(F.col("running") >= 2, F.col("next.ts") - F.col("ts")).otherwise(0)).alias("shared_ms"),
    )
    return per_user.where("most_at_once >= 2")


def plays_by_location(log: DataFrame) -> DataFrame:
    """Plays and listeners per month and listener location; blank locations count as unknown."""
    lines = one_line_per_event(plays(log).select(*EVENT_KEY, "log_file", "userId", "location"))
    place = F.when(~is_blank("location"), F.col("location")).alias("location")
    month = F.to_date(F.date_trunc("month", from_epoch_millis("ts"))).alias("month")
    each = lines.groupBy(month, place, listener("userId").alias("listener")).agg(F.count("*").alias("plays"))
    return each.groupBy("month", "location").agg(F.sum("plays").alias("plays"), F.count("listener").alias("listeners"))


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "activity_log")


def recovered_catalog_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recovered_catalog_matches(_log(spark, base_dir), read_table(spark, base_dir, "song_catalog"))


def songs_played_next_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return songs_played_next(_log(spark, base_dir))


def listener_retention_by_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return listener_retention_by_week(_log(spark, base_dir))


def accounts_in_shared_use_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts_in_shared_use(_log(spark, base_dir))


def plays_by_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plays_by_location(_log(spark, base_dir))


def listening_by_gender_and_plan_job(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Store both tables, in ``buckets`` parts (the shuffle partition count if not
    given), and report from them."""
    log = _log(spark, base_dir)
    run = new_run_dir(spark, "by_user")
    name = run.rsplit("/", 1)[-1][:12]
    tables = f"listened_plays_{name}", f"listened_users_{name}"
    store_by_user(log, *tables, run, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return listening_by_gender_and_plan(*(spark.table(t) for t in tables))
