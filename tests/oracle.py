"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["activity_log", "song_catalog", "event_csv_rows", "arrivals", "city_demographics", "code_labels"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}"
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return "<null>"
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v).lower()
    if hasattr(v, "item"):
        return _norm(v.item())
    return str(v)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = df.collect()
    pdf = pd.DataFrame([list(r) for r in rows], columns=cols, dtype=object)
    return cols, rows_of(pdf, cols)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    pdf = pd.DataFrame([list(r) for r in data], columns=names, dtype=object)
    return rows_of(pdf, columns)


def assert_same(df, sql: str, base_dir: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(duck(base_dir), sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
