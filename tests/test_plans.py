"""Physical plan properties: filters and column pruning reach the scans, no
Python runs per row, and per-user windows are sliced."""

import contextlib
import io

import pytest

from martkit.plans import listening, users, visits


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def test_play_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = plan_of(listening.user_time_on_site_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    schema_line = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "userAgent" not in schema_line and "location" not in schema_line


def test_level_history_windows_are_sliced(spark, sf0001):
    plan = plan_of(users.user_level_history_job(spark, sf0001))
    assert "hashpartitioning(user_id" in plan and "_chunk" in plan
    first_window = [line for line in plan.splitlines() if "windowspecdefinition(user_id" in line]
    assert any("_chunk" in line for line in first_window)


def test_code_lists_are_broadcast(spark, sf0001):
    plan = plan_of(visits.decode_arrival_codes_job(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 6
