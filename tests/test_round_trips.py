"""Values that look like markers or numbers survive writing and reading. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from martkit.functions import user_id
from martkit.plans import visits
from martkit.session import new_run_dir
from martkit.sinks import read_quoted_csv, write_quoted_csv
from martkit.sources import read_table


def test_null_marker_as_text(spark):
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",), ("\\n",)]
    df = spark.createDataFrame(rows, "a string")
    path = f"{new_run_dir(spark, 'test')}/csv"
    write_quoted_csv(df, path)
    assert sorted(read_quoted_csv(spark, path, "a string").collect(), key=str) == sorted(df.collect(), key=str)


def test_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("39\n",), ("39",)], "u string")
    assert [r[0] for r in df.select(user_id("u")).collect()] == [None, 39]


def test_empty_text_is_a_value(spark):
    df = spark.createDataFrame([("",), ("a",)], "a string")
    assert visits.approx_arrival_distinct_profile(df).first().distinct_est == 2


def test_missing_column_fails(spark):
    base = new_run_dir(spark, "test")
    spark.createDataFrame([("port", "XXX")], "code_list string, code string").write.parquet(f"{base}/code_labels.parquet")
    with pytest.raises(ValueError, match="label"):
        read_table(spark, base, "code_labels")


def test_visits_without_known_state(spark, odd):
    arrivals = read_table(spark, odd, "arrivals").limit(200).withColumn("i94addr", F.lit("??"))
    cities = read_table(spark, odd, "city_demographics")
    paths = visits.build_visit_mart(arrivals, cities, new_run_dir(spark, "test"))
    assert {r.state_code for r in visits._visits(spark, paths["visits"]).select("state_code").collect()} == {"99"}
