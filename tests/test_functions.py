"""Column expressions: time, calendar, register dates, codes, text."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from martkit import functions as mf


def test_epoch_conversions_and_calendar(spark):
    df = spark.createDataFrame([(1546214400123,), (1735689600999,), (-1,)], "ts long")
    rows = df.select(
        mf.from_epoch_millis("ts").alias("ms"),
        mf.from_epoch_whole_seconds("ts").alias("s"),
        mf.truncate_to_second(mf.from_epoch_millis("ts")).alias("t"),
        mf.time_of_day(mf.from_epoch_millis("ts")).alias("tod"),
        *[v.alias(k) for k, v in mf.calendar_parts(mf.from_epoch_millis("ts")).items()],
        mf.weekday(mf.from_epoch_millis("ts"), "sunday0").alias("w0"),
        mf.weekday(mf.from_epoch_millis("ts"), "name").alias("wn"),
    ).collect()
    first = rows[0]  # 2018-12-31 00:00:00.123, a Monday in ISO week 1 of 2019
    assert first.ms == dt.datetime(2018, 12, 31, 0, 0, 0, 123000)
    assert first.s == dt.datetime(2018, 12, 31) and first.t == dt.datetime(2018, 12, 31)
    assert first.tod == "00:00:00.123"
    assert (first.week, first.year, first.weekday, first.w0, first.wn) == (1, 2018, 2, 1, "Monday")
    assert rows[2].s == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_sunday_is_one(spark):
    row = spark.createDataFrame([(dt.date(2025, 1, 5),)], "d date").select(mf.weekday("d").alias("w")).first()
    assert row.w == 1


def test_register_dates(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (23512.9,)], "d double")
    got = [r.x for r in df.select(mf.from_sas_date("d").alias("x")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(1959, 12, 31), None, dt.date(2024, 5, 16)]


def test_mode_visa_and_integer_text(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 9.0), (9.0, None), (None, 3.0), (130.5, 2.0)], "m double, v double")
    got = df.select(
        mf.mode_label(mf.whole_number("m")).alias("mode"),
        mf.visa_label(mf.whole_number("v")).alias("visa"),
        mf.integer_text("m").alias("txt"),
    ).collect()
    assert [(r.mode, r.visa, r.txt) for r in got] == [
        ("AIR", "Business", "1"),
        ("Sea", "other", "2"),
        ("other", "other", "9"),
        ("other", "Student", None),
        ("other", "Pleasure", None),
    ]


def test_hash_key_equals_plain_md5(spark):
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 678000)
    row = spark.createDataFrame([(42, ts)], "s long, t timestamp").select(
        mf.hash_key(F.col("s"), mf.seconds_text("t")).alias("h")
    ).first()
    want = duckdb.sql("SELECT md5('422025-01-02 03:04:05')").fetchall()[0][0]
    assert row.h == want
    null = spark.createDataFrame([(None, ts)], "s long, t timestamp").select(
        mf.hash_key(F.col("s"), mf.seconds_text("t")).alias("h")
    ).first()
    assert null.h is None


def test_blank_and_width_rules(spark):
    df = spark.createDataFrame([(" \t\n",), ("",), (" a ",), ("€" * 100,)], "s string")
    got = df.select(mf.blank_to_null("s").alias("b"), mf.utf8_prefix("s", 10).alias("c")).collect()
    assert [r.b for r in got][:3] == [None, None, " a "]
    assert got[3].c == "€" * 3  # 3 bytes each: 9 of the 10 allowed bytes


def test_number_parsing(spark):
    df = spark.createDataFrame([("1.73570E+12",), ("+7",), ("7.5",), ("",), ("1e400",), (" 3",)], "s string")
    got = df.select(mf.parse_integer("s").alias("i"), mf.parse_number("s").alias("d")).collect()
    assert [r.i for r in got] == [1735700000000, 7, None, None, None, None]
    assert got[2].d == 7.5 and got[5].d is None


def test_file_date(spark):
    df = spark.createDataFrame([("log_data/2025/02/2025-02-14-events.json",), ("other.json",), (None,)], "f string")
    assert [r.d for r in df.select(mf.file_date("f").alias("d")).collect()] == [dt.date(2025, 2, 14), None, None]
