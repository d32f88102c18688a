"""Profiling and data-quality checks.

Checks return report DataFrames of (check, table_name, observed, expected,
passed) built from one-row aggregates, so every check is evaluated and
reported; ``gate`` then raises once, naming every failed check. Only the
small report is brought to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataQualityError(AssertionError):
    """Raised after a report is complete when one or more checks failed."""

    def __init__(self, failed: Sequence[str], details: str = ""):
        self.failed = list(failed)
        super().__init__("data-quality checks failed: " + "; ".join(self.failed) + details)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _report_row(df_one_row: DataFrame, check: str, table: str, expected: int, op: str) -> DataFrame:
    observed = F.col("observed")
    passed = observed >= F.lit(expected) if op == ">=" else observed == F.lit(expected)
    return df_one_row.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        observed.cast("long").alias("observed"),
        F.lit(expected).cast("long").alias("expected"),
        passed.alias("passed"),
    )


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every listed table must hold at least one row."""
    return union_all(
        [
            _report_row(df.agg(F.count(F.lit(1)).alias("observed")), "not_empty", name, 1, ">=")
            for name, df in tables.items()
        ]
    )


def _key_null(key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


def check_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table, rows with a null key column (``null_key``) and rows beyond
    one per distinct non-null key (``duplicate_key``); both must be 0."""
    rows = []
    for name, (df, key) in tables.items():
        nulls = _key_null(key)
        stats = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(nulls).alias("null_rows"),
            F.count_distinct(*[F.col(k) for k in key]).alias("distinct_keys"),
        )
        rows.append(_report_row(stats.select(F.col("null_rows").alias("observed")), "null_key", name, 0, "=="))
        dup = F.col("n") - F.col("distinct_keys") - F.col("null_rows")
        rows.append(_report_row(stats.select(dup.alias("observed")), "duplicate_key", name, 0, "=="))
    return union_all(rows)


def check_constraints(
    df: DataFrame,
    table: str,
    key: Sequence[str],
    required: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """A table's declared constraints in one pass: the key is unique (rows
    minus distinct keys), required columns hold no null, and text columns
    fit their byte widths. Every observed count must be 0."""
    widths = dict(widths or {})
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in key]))).alias("unique_key"),
        *[F.count_if(F.col(c).isNull()).alias(f"required:{c}") for c in required],
        *[F.count_if(F.octet_length(c) > n).alias(f"width:{c}") for c, n in widths.items()],
    ]
    stats = df.agg(*aggs)
    return union_all(
        [_report_row(stats.select(F.col(f"`{name}`").alias("observed")), name, table, 0, "==")
         for name in stats.columns]
    )


def check_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Count nulls of each listed column in one pass; each must be 0."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return union_all(
        [_report_row(stats.select(F.col(c).alias("observed")), f"not_null:{c}", table, 0, "==") for c in cols]
    )


def count_rows(named: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of several DataFrames as the columns of one row, in one
    aggregation over their union."""
    names = list(named)
    marked = union_all(
        [df.select(*[F.lit(1 if n == name else 0).alias(n) for n in names]) for name, df in named.items()]
    )
    return marked.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


def check_counts_match(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row comparing source and target row counts."""
    both = count_rows({"source_rows": source, "target_rows": target})
    return both.withColumn("passed", F.col("source_rows") == F.col("target_rows"))


def check_sql(spark: SparkSession, checks: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Run (name, query, expected) checks: the observed value is the first
    column of the query's first row as text (null for no row), and a check
    passes when it equals ``expected``, two nulls counting as equal."""
    parts = []
    for name, query, expected in checks:
        result = spark.sql(query)
        first = result.columns[0]
        observed = result.limit(1).select(F.col(first).cast("string").alias("observed"))
        one = observed.agg(F.first("observed").alias("observed"))
        exp = F.lit(expected).cast("string")
        parts.append(
            one.select(
                F.lit(name).alias("check_name"),
                F.col("observed"),
                exp.alias("expected"),
                F.col("observed").eqNullSafe(exp).alias("passed"),
            )
        )
    return union_all(parts)


def gate(report: DataFrame, name_cols: Sequence[str]) -> list:
    """Collect a (small) check report and raise once if any check failed.

    Returns the report rows when every check passed.
    """
    rows = report.collect()
    failed = [":".join(str(r[c]) for c in name_cols) for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError(failed)
    return rows


def unpivot_stats(stats: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<field>`` into one row
    per name with one column per field."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{n}__{f}").alias(f) for f in fields])
        for n in names
    ]
    return stats.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, mean, sample standard deviation, min and max of each
    numeric column in one pass; one row per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__non_null"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    return unpivot_stats(df.agg(*aggs), cols, ["non_null", "mean", "stddev", "min", "max"])


def value_text(df: DataFrame, col: str) -> Column:
    """A column's values as comparable text: doubles normalised so that
    -0.0 and 0.0 are one value."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def distinct_and_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values and nulls per column.

    Columns are unpivoted to (column, value) pairs and de-duplicated by a
    grouped aggregation, which de-duplicates map-side before the shuffle;
    this avoids one expanded copy of the data per distinct aggregate.
    """
    cols = list(cols or df.columns)
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(df, c).alias("v")) for c in cols])
        ).alias("p")
    ).select("p.*")
    distinct = (
        pairs.where(F.col("v").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    nulls = unpivot_stats(
        df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols]), cols, ["nulls"]
    )
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "nulls"
    )
