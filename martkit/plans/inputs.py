"""Load completeness over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import union_all
from martkit.session import use_utc
from martkit.sources import read_table

RAW_TABLES = ["activity_log", "song_catalog", "event_csv_rows", "arrivals", "city_demographics", "code_labels"]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each input table, repeated and all-null rows included."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def table_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return table_row_counts({t: read_table(spark, base_dir, t) for t in RAW_TABLES})
