"""The marts and reports, as functions of DataFrames, plus jobs of
``(spark, base_dir)`` that read the raw tables under ``base_dir``.

Each query that has a set-based statement of its answer keeps that statement
in a ``.sql`` file beside its code (DuckDB dialect, over views named like the
raw tables); ``reference_sql`` returns it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The set-based SQL statement of one query's answer."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
