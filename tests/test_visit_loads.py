"""Daily loads of arrivals: appended once, never rewritten, totals always current."""

import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import reference_sql, visit_loads
from martkit.sources import read_table
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("at_most", [None, 150])
def test_dashboard_matches_one_query_over_all_records(spark, data_root_dir, scale, at_most):
    base = os.path.join(data_root_dir, scale)
    assert_same(visit_loads.visit_fact_daily_append_job(spark, base, at_most=at_most), reference_sql("visit_fact_daily_append"), base)


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_loads_append_and_reruns_change_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "visits")
    arrivals, cities = read_table(spark, sf001, "arrivals"), read_table(spark, sf001, "city_demographics")
    early = arrivals.where("dtadfile < '20240601'")
    assert visit_loads.append_deliveries(early, cities, table)
    first = files_of(table)
    assert not visit_loads.append_deliveries(early, cities, table)
    assert files_of(table) == first
    assert visit_loads.append_deliveries(arrivals, cities, table)
    both = files_of(table)
    assert first.items() < both.items()  # earlier files are as they were
    fact = visit_loads.visit_fact(spark, table)
    assert fact.count() == visit_loads.visit_rows(arrivals, cities).count()
    per_state = fact.groupBy("added_on", "state_code").agg(F.count("*").alias("new_visits"))
    board = visit_loads.visits_to_date(visit_loads.read_ledger(spark, table)).select("added_on", "state_code", "new_visits")
    assert spark_rows(board) == spark_rows(per_state)


def test_a_load_that_stopped_before_the_ledger_does_not_count(spark, sf001, tmp_path, monkeypatch):
    table = str(tmp_path / "visits")
    arrivals, cities = read_table(spark, sf001, "arrivals").where("dtadfile < '20240201'"), read_table(spark, sf001, "city_demographics")
    with monkeypatch.context() as broken:
        broken.setattr(visit_loads.F, "coalesce", None)  # the visits are written, their entry is not
        with pytest.raises(TypeError):
            visit_loads.append_deliveries(arrivals, cities, table)
    assert visit_loads.visit_fact(spark, table).count() == 0
    assert visit_loads.append_deliveries(arrivals, cities, table)
    assert visit_loads.visit_fact(spark, table).count() == visit_loads.visit_rows(arrivals, cities).count()


def test_a_delivery_without_visits_is_remembered(spark, sf001, tmp_path):
    arrivals = read_table(spark, sf001, "arrivals").limit(5).withColumns({"i94addr": F.lit(None).cast("string"), "dtadfile": F.lit("20240101")})
    cities = read_table(spark, sf001, "city_demographics")
    assert visit_loads.append_deliveries(arrivals, cities, str(tmp_path / "v"))
    assert not visit_loads.append_deliveries(arrivals, cities, str(tmp_path / "v"))
    assert visit_loads.visits_to_date(visit_loads.read_ledger(spark, str(tmp_path / "v"))).count() == 0
