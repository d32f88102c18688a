"""Loads that start from raw files. All file contents are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from martkit.plans import play_history, raw_staging, visits
from martkit.sources import CITY_DEMOGRAPHICS, read_delimited

LINES = [
    {"page": "NextSong", "userId": "7", "sessionId": 1, "itemInSession": 0, "ts": 1_000, "level": "free", "firstName": "Ann", "song": "T", "artist": "A", "length": 10.5},
    {"page": "NextSong", "userId": "7", "sessionId": 1, "itemInSession": 1, "ts": 2_000, "level": "paid", "firstName": "Anna", "song": "T", "artist": "A", "length": 10.0},
    {"page": "NextSong", "userId": "", "sessionId": 2, "itemInSession": 0, "ts": 3_000, "level": "free"},
    {"page": "Home", "userId": "7", "sessionId": 1, "itemInSession": 2, "ts": 4_000, "level": "free"},
]
SONGS = [
    {"song_id": "S2", "title": "T", "artist_id": "R", "artist_name": "A", "artist_location": "old", "duration": 10.5, "year": 0, "source_file": "a"},
    {"song_id": "S2", "title": "T", "artist_id": "R", "artist_name": "A!", "artist_location": "new", "duration": 10.5, "year": 1999, "source_file": "b"},
]


def write_lines(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(json.dumps, records)), encoding="utf-8")


def test_json_files_at_any_depth_become_a_play_history(spark, tmp_path):
    write_lines(tmp_path / "log/2025/01/a.json", LINES[:2])
    write_lines(tmp_path / "log/b.json", [*LINES[1:], dict(LINES[0], log_file="z")])
    write_lines(tmp_path / "log/2025/notes.txt", LINES)
    for i, song in enumerate(SONGS):
        write_lines(tmp_path / f"songs/A/{i}/s.json", [song])
    out = str(tmp_path / "mart")
    rows = play_history.play_history_from_json_files(spark, str(tmp_path / "log"), str(tmp_path / "songs"), out).collect()
    found = {(r.session_id, r.item_in_session): (r.user_id, r.first_name, r.level, r.current_level, r.song_id, r.year, r.artist_name, r.artist_location) for r in rows}
    assert len(rows) == 3 and found == {
        (1, 0): (7, "Ann", "free", "paid", "S2", 1999, "A", "new"),
        (1, 1): (7, "Ann", "paid", "paid", None, None, None, None),
        (2, 0): (None, None, "free", None, None, None, None, None),
    }
    files = {r.source: (r.files, r.records) for r in spark.read.parquet(f"{out}/files_read").collect()}
    assert files == {"log": (2, 6), "songs": (2, 2)}


def test_cities_from_a_separated_file(spark, tmp_path):
    header = ";".join(f.name for f in CITY_DEMOGRAPHICS.fields)
    cities = ["Salem;OREGON;1;1;1;100;1;7;2;OR;a;1", " salem ;OREGON;1;1;1;90;1;9;2;OR;b;1", "Bend;OREGON;1;1;1;50;1;;2;OR;a;1", "Nowhere;X;1;1;1;0;1;1;2;XX;a;1", "Lost;X;1;1;1;9;1;1;2;;a;1"]
    path = tmp_path / "cities.csv"
    path.write_text("\n".join([header, *cities]) + "\n")
    arrivals = spark.createDataFrame([(1.0, "OR", 1.0), (1.0, "OR", 1.0), (2.0, "OR", None), (3.0, "or", 1.0)], "cicid double, i94addr string, i94mode double")
    codes = spark.createDataFrame([("state", "OR", " OREGON ")], "code_list string, code string, label string")
    rows = {r.state_code: tuple(r)[1:] for r in visits.visits_per_resident_from_file(arrivals, str(path), codes).collect()}
    assert rows == {"OR": ("OREGON", 2, 150, 9, 1, 1000 / 150), "XX": (None, 1, 0, 1, 0, None)}
    path.write_text("\n".join([header.replace("race;", "people;"), *cities]) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, str(path), schema=CITY_DEMOGRAPHICS).collect()


def test_values_that_do_not_fit_are_counted_and_load_as_null(spark, tmp_path):
    lines = [
        {"who": {"id": "12", "since": 1.5e12}, "page": "é" * 200},
        {"who": {"id": "1.5", "since": 1.5}, "page": " "},
        {"who": {"id": "99999999999"}, "page": None},
        {"who": {"id": ""}, "page": "x"},
    ]
    write_lines(tmp_path / "log/a.json", lines)
    write_lines(tmp_path / "songs/a.json", [{"year": 2**40, "title": "T"}, {"year": 1999, "Title": "lost"}])
    paths = {"userId": "who.id", "registration": "who.since", "page": "page"}
    report = raw_staging.stage_raw_files(spark, str(tmp_path / "log"), paths, str(tmp_path / "songs"), str(tmp_path / "out"))
    found = {r.column_name: tuple(r)[2:] for r in report.collect()}
    assert found["userId"] == (0, 1, 2, 0, 1)
    assert found["registration"] == (2, 0, 1, 0, 1)
    assert found["page"] == (1, 1, 0, 1, 2)
    assert found["year"] == (0, 0, 1, 0, 1) and found["title"] == (1, 0, 0, 0, 1)
    staged = spark.read.parquet(str(tmp_path / "out/staging_events"))
    assert staged.count() == 4 and staged.agg(F.max(F.octet_length("page"))).first()[0] == 256
    assert sorted((r.userId for r in staged.collect()), key=str) == [12, None, None, None]
