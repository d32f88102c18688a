"""Arrival cleaning, the visit mart and arrival profiles."""

import pytest
from pyspark.sql import functions as F

from martkit.plans import inputs, listening, reference_sql, visits
from tests.oracle import assert_same, duck, duck_rows

JOBS = {
    "clean_arrivals": visits.clean_arrivals_job,
    "clean_cities": visits.clean_cities_job,
    "conform_state_codes": visits.conform_state_codes_job,
    "dim_visitors": visits.dim_visitors_job,
    "dim_dates": visits.dim_dates_job,
    "weekly_air_visitors": visits.weekly_air_visitors_job,
    "visits_by_country_month": visits.visits_by_country_month_job,
    "stay_length_by_visa": visits.stay_length_by_visa_job,
    "port_traffic_by_mode": visits.port_traffic_by_mode_job,
    "arrivals_by_state": visits.arrivals_by_state_job,
    "top_ports_by_arrivals": visits.top_ports_by_arrivals_job,
    "decode_arrival_codes": visits.decode_arrival_codes_job,
    "visit_counts_match": visits.visit_counts_match_job,
    "duplicate_city_rows": visits.duplicate_city_rows_job,
    "arrival_profile": visits.arrival_profile_job,
    "arrival_distinct_counts": visits.arrival_distinct_counts_job,
    "arrivals_schema_check": visits.arrivals_schema_check_job,
    "log_null_report": listening.log_null_report_job,
    "text_width_violations": listening.text_width_violations_job,
    "table_row_counts": inputs.table_row_counts_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize(
    "name", ["clean_arrivals", "conform_state_codes", "weekly_air_visitors", "decode_arrival_codes", "duplicate_city_rows"]
)
def test_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), reference_sql(name), odd)


def test_dim_states_ids_unique(spark, sf001):
    df = visits.dim_states_job(spark, sf001)
    assert_same(df.drop("state_id"), reference_sql("dim_states"), sf001)
    assert df.select("state_id").distinct().count() == df.count()


def test_visit_mart_build_writes_and_checks(spark, sf001):
    fact = visits.visit_mart_build_job(spark, sf001)
    assert_same(fact.drop("visit_id"), reference_sql("visit_mart_build"), sf001)
    assert fact.select("visit_id").distinct().count() == fact.count()


def test_arrival_sketch_profile_within_bounds(spark, sf001):
    got = {r.column_name: r for r in visits.approx_arrival_distinct_profile_job(spark, sf001).collect()}
    exact = duck_rows(duck(sf001), reference_sql("exact_arrival_distinct_profile"), ["column_name", "distinct_est", "nulls"])
    assert len(got) == 28
    for name, est, nulls in exact:
        e = float(est)
        g = got[name]
        assert str(g.nulls) == nulls
        if e < 100:
            assert g.distinct_est == e
        else:
            assert abs(g.distinct_est - e) <= 0.05 * e


def test_schema_check_counts_bad_dates(spark, sf001):
    rows = {r.column_name: r for r in visits.arrivals_schema_check_job(spark, sf001).collect()}
    assert len(rows) == 28 and all(r.present for r in rows.values())
    assert rows["cicid"].actual_type == "double" and rows["i94port"].expected_type == "string"
    ds = duck(sf001).sql(
        "SELECT count(*) FROM arrivals WHERE dtaddto IS NOT NULL AND try_strptime(dtaddto, '%m%d%Y') IS NULL"
    ).fetchall()[0][0]
    assert rows["dtaddto"].uncastable == ds


def test_unknown_state_maps_to_99(spark):
    # Made-up arrivals: a known code, an unknown one, a lower-case one and a null.
    arr = spark.createDataFrame(
        [(1.0, "AA", 1.0), (2.0, "ZZ", 1.0), (3.0, "aa", 2.0), (4.0, None, 1.0)], "cicid double, i94addr string, i94mode double"
    )
    cities = spark.createDataFrame(
        [("C1", "S", "AA"), ("C2", "S", "AA"), ("C3", "S", None)], "city string, state string, state_code string"
    ).withColumns({c: F.lit(None).cast(t) for c, t in [
        ("median_age", "double"), ("male_population", "int"), ("female_population", "int"),
        ("total_population", "int"), ("number_of_veterans", "int"), ("foreign_born", "int"),
        ("average_household_size", "double"), ("race", "string"), ("race_count", "int")]})
    got = sorted((r.cicid, r.state_code) for r in visits.conform_state_codes(arr, cities).collect())
    assert got == [(1, "AA"), (2, "99"), (3, "99")]
