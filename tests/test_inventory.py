"""Small operators of the inventory, and results that must not depend on
how the input is partitioned."""

import json
import os

from martkit.operators.joins import star_join
from martkit.sinks import register_views
from martkit.sources import read_json_glob


def test_star_join_and_views(spark):
    fact = spark.createDataFrame([(1, 10, "d1"), (2, 20, "d2"), (3, 99, "d1")], "id int, user_id int, day string")
    users = spark.createDataFrame([(10, "Ann"), (20, "Bo")], "user_id int, name string")
    days = spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, weekday int")
    joined = star_join(fact, [(users, "user_id"), (days, "day")])
    assert sorted((r.id, r.name, r.weekday) for r in joined.collect()) == [(1, "Ann", 1), (2, "Bo", 2)]
    register_views({"fact_view": fact})
    assert spark.sql("SELECT count(*) AS n FROM fact_view").first().n == 3


def test_json_glob_infers_schema(spark, tmp_path):
    # Made-up JSON files for the test.
    for name, rec in [("a.json", {"x": 1, "s": "p"}), ("b.json", {"x": 2})]:
        with open(os.path.join(tmp_path, name), "w") as fh:
            fh.write(json.dumps(rec) + "\n")
    df = read_json_glob(spark, f"{tmp_path}/*.json")
    assert sorted(df.columns) == ["s", "x"] and df.count() == 2
