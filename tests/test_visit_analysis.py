"""Reports on stays and ages against their SQL."""

import os

import pytest

from martkit.plans import reference_sql, visit_analysis
from tests.oracle import assert_same

JOBS = {
    "visitors_present_by_day": visit_analysis.visitors_present_by_day_job,
    "overstays_by_country": visit_analysis.overstays_by_country_job,
    "arrivals_by_age_group": visit_analysis.arrivals_by_age_group_job,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root_dir, name, scale):
    base = os.path.join(data_root_dir, scale)
    assert_same(JOBS[name](spark, base), reference_sql(name), base)
