"""Hand-written edge cases of matching, keys, ingest, lookups and checks."""

import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from martkit.operators.quality import DataQualityError, check_counts_match, check_keys, check_not_empty, gate, union_all
from martkit.plans import listening
from martkit.sources import read_json_tree
from martkit.sources.tables import ACTIVITY_LOG, SONG_CATALOG


def _log(spark, rows):
    # Made-up log lines for the test.
    base = {f.name: None for f in ACTIVITY_LOG.fields}
    base.update(page="NextSong", auth="Logged In", level="free", log_file="log_data/2025/01/2025-01-01-events.json")
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], ACTIVITY_LOG)


def _catalog(spark, rows):
    # Made-up catalog records for the test.
    base = {f.name: None for f in SONG_CATALOG.fields}
    base.update(num_songs=1, artist_location="", year=0, source_file="song_data/A/a.json")
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], SONG_CATALOG)


@pytest.fixture
def matching(spark):
    log = _log(spark, [
        dict(userId="1", sessionId=1, itemInSession=0, ts=1_000, song="T", artist="A", length=200.4),
        dict(userId="1", sessionId=1, itemInSession=1, ts=1_500, song="T", artist="A", length=200.0),
        dict(userId="2", sessionId=2, itemInSession=0, ts=1_700, song="Nope", artist="A", length=1.0),
        dict(userId="2", sessionId=2, itemInSession=1, ts=1_900, song=None, artist=None, length=None),
    ])
    cat = _catalog(spark, [
        dict(song_id="S2", artist_id="R2", title="T", artist_name="A", duration=200.0),
        dict(song_id="S1", artist_id="R1", title="T", artist_name="A", duration=200.0),
    ])
    return log, cat


def test_four_matching_rules(spark, matching):
    log, cat = matching
    lookup = {(r.session_id, r.start_time.microsecond): r.song_id for r in listening.fact_plays_lookup(log, cat).collect()}
    assert len(lookup) == 4  # one row per play, never more
    assert sorted(v for v in lookup.values() if v) == ["S1"]  # exact duration only, smallest id
    inner = listening.fact_plays_matched(log, cat).collect()
    assert len(inner) == 4  # two plays of T, each fanning out to both records
    hashed = listening.fact_plays_hashed(log, cat).collect()
    matched = [r for r in hashed if r.song_id]
    assert len(matched) == 4 and len(hashed) == 6  # 200.4 rounds to 200; misses keep one row
    assert len({r.songplay_id for r in hashed}) == 2  # the key is (session, second)


def test_warehouse_fact_dedups_at_second_precision(spark, matching):
    log, cat = matching
    staged_log = listening.staged_events(log)
    fact = listening.fact_plays_distinct(staged_log, listening.staged_events(cat)).collect()
    # Both plays of session 1 fall in the same second with the same values: two distinct rows (one per record).
    assert sorted(r.song_id for r in fact) == ["S1", "S2"]
    assert sorted(r.songplay_id for r in fact) == [0, 1]


def test_malformed_json_line_and_multi_record_file(spark, tmp_path):
    os.makedirs(tmp_path / "songs" / "A", exist_ok=True)
    with open(tmp_path / "songs" / "A" / "two.json", "w") as fh:
        fh.write(json.dumps({"song_id": "S1", "title": "T"}) + "\n")
        fh.write("{not json\n")  # made-up broken line
        fh.write(json.dumps({"song_id": "S2", "title": "U"}) + "\n")
    df = read_json_tree(spark, str(tmp_path / "songs"), SONG_CATALOG)
    rows = df.collect()
    assert sorted(r.song_id for r in rows if r.song_id) == ["S1", "S2"]
    assert len(rows) == 3  # the broken line is kept as a row of nulls, not dropped silently


def test_quality_reports_every_failure(spark):
    empty = spark.createDataFrame([], "k int")
    full = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    report = union_all([check_not_empty({"a": empty, "b": full}), check_keys({"b": (full, ["k"])})])
    with pytest.raises(DataQualityError) as err:
        gate(report, ["check", "table_name"])
    assert sorted(err.value.failed) == ["duplicate_key:b", "not_empty:a", "null_key:b"]
    counts = check_counts_match(full, full.where(F.col("k").isNotNull())).first()
    assert (counts.source_rows, counts.target_rows, counts.passed) == (3, 2, False)


def test_not_null_checks_every_column_in_one_pass(spark):
    from martkit.operators.quality import check_not_null

    df = spark.createDataFrame([(1, None), (None, None), (3, "s")], "user_id int, song_id string")
    got = {r.check: (r.observed, r.passed) for r in check_not_null(df, ["user_id", "song_id"], "plays").collect()}
    assert got == {"not_null:user_id": (1, False), "not_null:song_id": (2, False)}
