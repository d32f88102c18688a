"""The four song-play builds, staging, the quality gate and SQL checks."""

import pytest
from pyspark.sql import functions as F
from martkit.plans import listening, reference_sql


def test_staged_text_is_cut_on_character_boundaries(spark):
    df = spark.createDataFrame([("a" * 255 + "é",), ("x" * 300,), (" \t",), ("é" * 200,)], "s string")
    got = [r.s for r in listening.staged_events(df).collect()]
    assert got[0] == "a" * 255 and got[1] == "x" * 256 and got[2] is None and got[3] == "é" * 128
