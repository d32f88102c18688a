"""File readers and writers, by round trips through new folders."""

import gzip
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sinks import create_namespace, load_append, load_replace, reset_tables, write_partitioned
from martkit.sources import read_csv_dir, read_delimited, read_json_tree, stage_json_auto, stage_json_mapped
from martkit.sources.tables import SONG_CATALOG


def _write(path, text):
    """Write a made-up input file for a test."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_tree_reads_nested_and_multi_record_files(spark, tmp_path):
    def rec(i):
        return {"song_id": f"S{i}", "title": f"T{i}", "duration": 1.5 * i, "year": 0, "num_songs": 1}

    _write(f"{tmp_path}/song_data/A/B/C/one.json", json.dumps(rec(1)) + "\n")
    _write(f"{tmp_path}/song_data/A/D/two.json", json.dumps(rec(2)) + "\n" + json.dumps(rec(3)) + "\n")
    _write(f"{tmp_path}/song_data/A/readme.txt", "not json")
    df = read_json_tree(spark, f"{tmp_path}/song_data", SONG_CATALOG)
    rows = df.orderBy("song_id").collect()
    assert [r.song_id for r in rows] == ["S1", "S2", "S3"]
    assert rows[1].source_file.endswith("A/D/two.json") and rows[2].source_file == rows[1].source_file
    assert df.select(F.count_distinct("source_file")).first()[0] == 2


def test_json_tree_reads_compressed_files(spark, tmp_path):
    _write(f"{tmp_path}/songs/one.json", json.dumps({"song_id": "S1"}) + "\n")
    with gzip.open(f"{tmp_path}/songs/two.json.gz", "wt") as fh:
        fh.write(json.dumps({"song_id": "S2"}) + "\n")
    rows = read_json_tree(spark, f"{tmp_path}/songs", SONG_CATALOG).collect()
    assert sorted(r.song_id for r in rows) == ["S1", "S2"]


def test_json_staging_by_name_and_by_mapping(spark, tmp_path):
    _write(f"{tmp_path}/log/2025-01-01-events.json",
           json.dumps({"userId": "39", "ts": 1, "Extra": "x"}) + "\n" + json.dumps({"UserId": "40", "ts": 2}) + "\n")
    schema = T.StructType([T.StructField("userId", T.StringType()), T.StructField("ts", T.LongType())])
    auto = stage_json_auto(spark, f"{tmp_path}/log", schema).orderBy("ts").collect()
    assert [r.userId for r in auto] == ["39", None]  # a differently cased key does not fill the column
    _write(f"{tmp_path}/nested/a.json", json.dumps({"user": {"id": "39"}, "ts": 1}) + "\n")
    raw = spark.read.json(f"{tmp_path}/nested")
    mapped = stage_json_mapped(raw, [("user.id", "user_id", T.IntegerType()), ("missing", "m", T.StringType())])
    assert [(r.user_id, r.m) for r in mapped.collect()] == [(39, None)]


def test_csv_dir_keeps_quotes_commas_and_blanks(spark, tmp_path):
    _write(f"{tmp_path}/ev/2025-01-01-events.csv", 'artist,location\n"Say ""Hi""","Town, ST"\n" padded ",""\n')
    _write(f"{tmp_path}/ev/2025-01-02-events.csv", 'artist,location\n"Two\nLines",X\n')
    schema = "artist string, location string"
    rows = read_csv_dir(spark, f"{tmp_path}/ev", schema).orderBy("artist").collect()
    assert [r.artist for r in rows] == [" padded ", 'Say "Hi"', "Two\nLines"]
    assert rows[1].location == "Town, ST"
    assert len({r.source_file for r in rows}) == 2


def test_delimited_with_inferred_types(spark, tmp_path):
    _write(f"{tmp_path}/cities.csv", "City;State;Median Age;Count\nA;X;30.5;10\nB;Y;31.0;20\n")
    df = read_delimited(spark, f"{tmp_path}/cities.csv")
    assert dict(df.dtypes)["Median Age"] == "double" and dict(df.dtypes)["Count"] == "int"


def test_table_setup_is_idempotent_and_reset_empties(spark, tmp_path):
    db = "setup_check"
    create_namespace(spark, db)
    specs = {"users": "user_id int, level string"}
    reset_tables(spark, specs, db, str(tmp_path / "a"))
    load_replace(spark.createDataFrame([(1, "free")], "user_id int, level string"), f"{db}.users")
    reset_tables(spark, specs, db, str(tmp_path / "a"))  # second setup keeps the rows
    assert spark.table(f"{db}.users").count() == 1
    load_append(spark.createDataFrame([("paid", 2)], "level string, user_id int"), f"{db}.users")
    assert sorted(r.user_id for r in spark.table(f"{db}.users").collect()) == [1, 2]
    load_replace(spark.createDataFrame([(3, "paid")], "user_id int, level string"), f"{db}.users")
    assert [r.user_id for r in spark.table(f"{db}.users").collect()] == [3]
    reset_tables(spark, specs, db, str(tmp_path / "b"), reset=True)
    assert spark.table(f"{db}.users").count() == 0
    spark.catalog.setCurrentDatabase("default")


def test_partitioned_write_layouts(spark, tmp_path):
    df = spark.createDataFrame([(2000, f"A{i % 3}", f"S{i}") for i in range(30)], "year int, artist_id string, song_id string")
    write_partitioned(df, str(tmp_path / "r"), ["year", "artist_id"])
    write_partitioned(df, str(tmp_path / "s"), ["year", "artist_id"], spread_by=["song_id"], tasks=4)
    for name in ["r", "s"]:
        back = spark.read.parquet(str(tmp_path / name))
        assert sorted(back.select("year", "artist_id", "song_id").collect()) == sorted(df.collect())
        assert sorted(os.listdir(tmp_path / name / "year=2000")) == ["artist_id=A0", "artist_id=A1", "artist_id=A2"]
