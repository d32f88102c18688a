"""Lookup tables over the event CSV exports."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from martkit.plans import reference_sql
from martkit.sources.tables import EVENT_CSV_ROWS


def _csv_rows(spark, rows):
    # Made-up CSV export rows for the test.
    base = {c: "" for c in EVENT_CSV_ROWS.fieldNames()}
    data = []
    for i, r in enumerate(rows):
        d = dict(base, line_no=i + 2)
        d.update(r)
        data.append(d)
    return spark.createDataFrame([Row(**d) for d in data], EVENT_CSV_ROWS)


def test_quoted_csv_round_trip_keeps_edge_values(spark, tmp_path):
    from martkit.sinks import read_quoted_csv, write_quoted_csv

    schema = "a string, b string, n int"
    rows = [(" lead", 'say "hi"', 1), ("", None, 2), ("line\nbreak", "comma, here", None), ("naïve ü", "  ", 3)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_quoted_csv(df, path)
    back = read_quoted_csv(spark, path, schema)
    assert sorted(back.collect(), key=lambda r: str(r)) == sorted(df.collect(), key=lambda r: str(r))
    raw = spark.read.text(path).where(F.col("value").contains("lead")).first().value
    assert raw.startswith('" lead"')
