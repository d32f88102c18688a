"""Sketch-based estimates stay within their stated error."""

import bisect
from collections import defaultdict

import pytest

from martkit.plans import listening, reference_sql
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_listener_estimates_within_five_percent(spark, data_root_dir, scale):
    base = f"{data_root_dir}/{scale}"
    got = {(r.day.isoformat(), r.level): (r.plays, r.listeners_est) for r in listening.approx_daily_listeners_job(spark, base).collect()}
    exact = duck(base).sql(reference_sql("exact_daily_listeners")).fetchall()
    assert len(got) == len(exact)
    for day, level, plays, listeners in exact:
        g_plays, g_est = got[(day.isoformat(), level)]
        assert g_plays == plays
        assert abs(g_est - listeners) <= 0.05 * listeners


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, data_root_dir, scale):
    base = f"{data_root_dir}/{scale}"
    lengths = defaultdict(list)
    for level, length in duck(base).sql(reference_sql("exact_play_lengths")).fetchall():
        lengths[level].append(length)
    rows = listening.approx_play_length_quantiles_job(spark, base).collect()
    assert len(rows) == len(lengths)
    for r in rows:
        values = sorted(lengths[r.level])
        n = len(values)
        assert r.plays == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n
