"""From raw JSON files to a star schema, and back to one table of plays.

Files are parsed once, into staging tables; every later step reads those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import from_epoch_millis, user_id
from martkit.operators.joins import lookup_first
from martkit.plans.listening import EVENT_KEY, one_line_per_event, plays
from martkit.plans.marts import build_upsert_mart
from martkit.session import use_utc
from martkit.sinks import run_together, write_parquet
from martkit.sources import ACTIVITY_LOG, SONG_CATALOG, read_json_tree

READ_FROM = "read_from"


def fact_plays_by_item(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play, by its place in the session, with the song that matches
    title, artist name and duration exactly (smallest song id), or null."""
    lines = one_line_per_event(plays(log).select(*EVENT_KEY, "log_file", "userId", "level", "song", "artist", "length"))
    matched = lookup_first(lines, catalog, [("song", "title"), ("artist", "artist_name"), ("length", "duration")], ["song_id"])
    return matched.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        from_epoch_millis("ts").alias("start_time"),
        user_id("userId").alias("user_id"),
        "level",
        "song_id",
    )


def load_json_files(spark: SparkSession, log_root: str, song_root: str, out_dir: str) -> dict[str, str]:
    """Read all JSON files below two folders, at any depth, into the star schema.

    Returns the path of each table; ``files_read`` says how many files and records
    each source had."""
    use_utc(spark)
    staged = {"staging_events": (log_root, ACTIVITY_LOG), "staging_songs": (song_root, SONG_CATALOG)}
    run_together([lambda n=n, r=r, s=s: write_parquet(read_json_tree(spark, r, s, READ_FROM), f"{out_dir}/{n}") for n, (r, s) in staged.items()])
    log, catalog = (spark.read.parquet(f"{out_dir}/{n}") for n in staged)
    return build_upsert_mart(log, catalog, out_dir, fact_plays_by_item, (READ_FROM, READ_FROM))


def play_history(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play with its listener, song and artist; null where there is none.

    Songs and artists are joined first, so that plays meet the catalog once."""
    listeners = users.select("user_id", "first_name", "last_name", F.col("level").alias("current_level"))
    names = artists.select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    known = songs.select("song_id", "year", "artist_id").join(names, "artist_id", "left")
    return fact.join(listeners, "user_id", "left").join(known, "song_id", "left").select(
        "session_id", "item_in_session", "start_time", "user_id", "first_name", "last_name", "level", "current_level",
        "song_id", "year", "artist_id", "artist_name", "artist_location",
    )


def play_history_from_json_files(spark: SparkSession, log_root: str, song_root: str, out_dir: str) -> DataFrame:
    """Load the files and return the joined history from the stored tables."""
    paths = load_json_files(spark, log_root, song_root, out_dir)
    return play_history(*(spark.read.parquet(paths[t]) for t in ("songplays", "users", "songs", "artists")))
