"""Reports added beyond the core builds."""

import pytest

from martkit.plans import listening, reference_sql, users
from tests.oracle import assert_same

JOBS = {
    "level_changes_by_day": users.level_changes_by_day_job,
    "top_artists_per_month": listening.top_artists_per_month_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root_dir, name, scale):
    base = f"{data_root_dir}/{scale}"
    assert_same(JOBS[name](spark, base), reference_sql(name), base)
